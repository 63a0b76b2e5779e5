"""Deterministic, size-bounded samples and blocks for training classifiers."""

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, pmod, xxhash64

from cartwake.llm.columns import sanitize_text
from cartwake.workspace import materialize


def bounded_sample(df: DataFrame, hash_col: Column, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by ``hash_col``, independently of partitioning.

    Rows are prefiltered so that the final sort sees only about twice that many.
    """
    candidates = df.where(pmod(hash_col, lit(max(df.count(), 1))) < 2 * max_rows)
    return candidates.orderBy(hash_col).limit(max_rows)


def mean_labels(labels: DataFrame) -> DataFrame:
    """Return the mean ``label`` (0 to 1) per ``doc_id``, ignoring rows with a null id or label."""
    valid_labels = labels.select("doc_id", col("label").cast("double")).dropna()
    return valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))


def labeled_sample(docs: DataFrame, labels: DataFrame, max_ids: int) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for all rows of at most ``max_ids`` labeled ids.

    The sampled ids are broadcast to avoid shuffling the corpus.
    """
    matched_labels = mean_labels(labels).join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = bounded_sample(matched_labels, xxhash64("doc_id"), max_ids)
    return docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )


def labeled_texts(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Return ``text`` and ``label`` for at most ``max_rows`` documents, deduplicated by id."""
    texts = labeled_sample(docs, labels, max_rows)
    return (
        texts.groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .select("text", "label")
    )


def labeled_blocks(
    docs: DataFrame, labels: DataFrame, block_size: int
) -> Iterator[DataFrame]:
    """Yield all labeled documents in one or more blocks of up to roughly ``block_size`` ids.

    Each block rescans the corpus and broadcasts its ids to avoid shuffling the corpus.
    """
    ids = materialize(mean_labels(labels).select("doc_id"))
    num_blocks = max(math.ceil(ids.count() / block_size), 1)
    for block_index in range(num_blocks):
        ids_in_block = ids.where(
            pmod(xxhash64("doc_id"), lit(num_blocks)) == block_index
        )
        yield docs.join(broadcast(ids_in_block), "doc_id", "left_semi")
