"""Loaders for the corpus tables, which share one data directory, and for the default tokenizer."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartwake.llm.bpe import ByteBpe

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text`` and any additional columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (``quality`` or ``toxic``), aliased to ``label``.

    Only a subset of the documents is labeled.
    """
    df = spark.read.parquet(f"{data_dir}/labels.parquet")
    return df.select("doc_id", col(label_col).alias("label"))


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items to exclude from training data: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled web pages: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations, one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def load_tokenizer(tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the multilingual tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return ByteBpe.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )
