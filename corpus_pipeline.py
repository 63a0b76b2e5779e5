"""Filter out toxic, low-quality, duplicate and contaminated documents, then tokenize the rest.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
the labels and benchmark. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from cartwake.llm import tables
from cartwake.llm.bpe import with_token_ids
from cartwake.llm.decontamination import drop_contaminated
from cartwake.llm.jaccard import drop_near_duplicates
from cartwake.llm.quality_classifier import train_quality_classifier
from cartwake.llm.toxicity import train_toxicity_model
from cartwake.workspace import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a weakly supervised classifier flags as toxic."""
    model = train_toxicity_model(docs, tables.labels(spark, sf_dir, "toxic"))
    return docs.where(model.classifier.chance() < 0.5)


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. If none are labeled, all are kept."""
    classifier = train_quality_classifier(docs, tables.labels(spark, sf_dir, "quality"))
    return docs.where(classifier.chance() >= 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Decontaminate the corpus by dropping documents that quote a benchmark item."""
    return drop_contaminated(docs, tables.benchmark(spark, sf_dir))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``token_ids`` per document. Null text has no tokens."""
    encoded = with_token_ids(docs, tables.load_tokenizer())
    return encoded.select(
        "doc_id", size("token_ids").cast("long").alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_classifier", drop_junk),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to shared storage."""
    docs = tables.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
