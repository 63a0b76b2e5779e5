"""Queries that run each operator over its full input table in a data directory.

Queries that train a model exclude one fold of documents, flagged ``held_out``, for evaluation.
"""

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, crc32, size

from cartwake.functions.measures import null_as_false, alias_columns, null_as_zero
from cartwake.llm import tables, warc
from cartwake.llm.batches import map_column_batches
from cartwake.llm.bpe import encode_text
from cartwake.llm.decontamination import with_benchmark_quotes
from cartwake.llm.jaccard import near_duplicate_components
from cartwake.llm.licenses import LicenseModel
from cartwake.llm.lookups import DocumentBlocks
from cartwake.llm.ppm import PpmModel
from cartwake.llm.quality_classifier import train_quality_classifier
from cartwake.llm.quality_rules import LikelihoodRatio, evaluate_quality
from cartwake.llm.samples import labeled_blocks
from cartwake.llm.toxicity import train_toxicity_model
from cartwake.llm.unigram import UnigramModel
from cartwake.workspace import materialize, new_folder_path


def is_in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string maps to ``fold``. False for null ids."""
    return null_as_false(
        crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the PPM and unigram models."""
    docs = tables.documents(spark, data_dir)
    held_out = is_in_fold(1, 5)
    models = [
        model_cls.train(docs.where(~held_out)) for model_cls in (UnigramModel, PpmModel)
    ]
    scores = DocumentBlocks(docs).look_up(*[model.lookup() for model in models])
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[2:])


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    docs = tables.documents(spark, data_dir)
    held_out = is_in_fold(1, 3)
    labels = tables.labels(spark, data_dir, "quality").where(~held_out)
    scored = train_quality_classifier(docs, labels).score(docs)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer = tables.load_tokenizer()

    def compute_digests(token_ids: pa.Array) -> pa.Array:
        packed = (ids.values.to_numpy().astype("<u4") for ids in token_ids)
        columns = {
            "n_tokens": token_ids.value_lengths().cast(pa.int64()),
            "ids_sha256": [sha256(ids).hexdigest() for ids in packed],
            "decoded_sha256": [
                sha256(t).hexdigest() for t in tokenizer.decode(token_ids).to_pylist()
            ],
        }
        return pa.record_batch(columns).to_struct_array()

    result_type = "struct<n_tokens long, ids_sha256 string, decoded_sha256 string>"
    result = map_column_batches(
        encode_text(tokenizer), compute_digests, result_type
    ).alias("result")
    return (
        tables.documents(spark, data_dir)
        .select("doc_id", result)
        .select("doc_id", "result.*")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and its number of direct matches."""
    return near_duplicate_components(tables.documents(spark, data_dir))


def archived_pages(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write pages to ``store`` as WARC, deduplicating large payloads, and read back the headers."""
    archive_dir = store or new_folder_path(spark, "warc")
    warc.write_archives(
        warc.deduplicate_payloads(
            warc.build_response_records(tables.pages(spark, data_dir))
        ),
        archive_dir,
    )
    headers = materialize(warc.read_archives(spark, archive_dir, payloads=False))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return warc.resolve_revisits(headers).select(columns)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that quote benchmark items, with the match count and maximum similarity."""
    docs = tables.documents(spark, data_dir)
    benchmark = tables.benchmark(spark, data_dir)
    n_items = size("quotes").cast("long")
    max_similarity = null_as_zero(array_max("quotes.similarity"))
    return with_benchmark_quotes(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        *alias_columns(
            contaminated=n_items > 0, n_items=n_items, similarity=max_similarity
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs = tables.documents(spark, data_dir)
    held_out = is_in_fold(0, 5)
    labels = tables.labels(spark, data_dir, "toxic").where(~held_out)
    scored = train_toxicity_model(docs, labels).score(docs)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_verdicts(
    spark: SparkSession, data_dir: str, block_ids: int = 200_000
) -> DataFrame:
    """Return each document's quality metrics and whether it passes the filter.

    The trusted corpus consists of all documents labeled high quality. They are processed in
    blocks of about ``block_ids`` ids; the block size does not affect the result.
    """
    docs = tables.documents(spark, data_dir)
    positive_labels = tables.labels(spark, data_dir, "quality").where("label = 1")
    model = LikelihoodRatio.fit(
        trusted=labeled_blocks(docs, positive_labels, block_ids), raw=docs
    )
    return evaluate_quality(docs, model)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's license families and the paragraphs that declare them."""
    docs = tables.documents(spark, data_dir)
    return LicenseModel.train(docs).scan(docs).select("doc_id", "licenses", "notices")
