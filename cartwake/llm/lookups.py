"""Look up the words, n-grams or shingles of documents in a table too large to broadcast.

One row per occurrence would make the join many times larger than the corpus. Instead, documents are
hash-partitioned into evenly sized blocks. Each block requests its distinct keys and receives only
the matching table rows. Keys are shuffled as packed arrays, one per block and table bucket. Even
the most frequent key is requested only once per block, so duplicates and common phrases do not
cause skew.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartwake.llm.batches import CHUNK_BYTES, iter_chunks
from cartwake.llm.columns import sanitize_text
from cartwake.llm.ragged import Ragged, is_new, sum_by_key
from cartwake.operators.skew import max_chunks

BLOCK_BYTES = 16 << 20

KeyExtractor = Callable[[pa.Array], np.ndarray]
KeyLookupFn = Callable[[np.ndarray], np.ndarray]

_COUNTS_SCHEMA = "key long, count long"


@dataclass(frozen=True)
class Lookup:
    """Specification of a lookup table and the output columns derived from it.

    Attributes:
        keys_of: Extracts all keys from a batch of texts, as integers in ``[0, 2 ** key_bits)``.
        key_bits: Key width in bits, at most 63.
        table: Builds the ``key`` and ``value`` rows from a DataFrame of each distinct ``key`` in
            the documents and its total ``count``.
        value_type: The NumPy dtype of the values.
        summarize: Computes the output columns for a batch of texts. It receives a function that
            maps keys to values and returns 0 for missing keys.
        columns: DDL schema of the output columns.
    """

    keys_of: KeyExtractor
    key_bits: int
    table: Callable[[DataFrame], DataFrame]
    value_type: type
    summarize: Callable[[pa.Array, KeyLookupFn], Sequence]
    columns: str


def count_keys(docs: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Return each ``key`` with its ``count``, pre-aggregating each batch before the shuffle."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.record_batch(
                list(_count_text_keys(batch["text"], extract_keys)), ["key", "count"]
            )

    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_batches, _COUNTS_SCHEMA
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


class DocumentBlocks:
    """Documents hash-partitioned into ``count`` blocks of about ``block_bytes`` of text each.

    The constructor runs a Spark job to measure the corpus. Block size affects only how work is
    distributed, never the results.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        spark = docs.sparkSession
        total_bytes = (
            docs.agg(F.sum(octet_length(sanitize_text()) + 64)).first()[0] or 0
        )
        parallelism = min(
            spark.sparkContext.defaultParallelism, total_bytes // CHUNK_BYTES
        )
        # An odd count also distributes keys that differ only in their high bytes.
        self.count = max(math.ceil(total_bytes / block_bytes), parallelism - 1) | 1
        self._partitions = min(self.count, max_chunks(spark))
        block = pmod(xxhash64("doc_id", "text"), lit(self.count)).cast("int")
        columns = [xxhash64("text").alias("text_hash"), sanitize_text().alias("text")]
        self._docs = docs.select("doc_id", *columns, block.alias("block"))

    def look_up(self, *lookups: Lookup) -> DataFrame:
        """Return each row's ``doc_id`` and ``text_hash`` with the columns of all ``lookups``.

        The texts are shuffled once, and that shuffle is reused to build requests and to summarize.
        """
        responses = [
            self._replies(lookup).withColumn("lookup", lit(lookup_id))
            for lookup_id, lookup in enumerate(lookups)
        ]
        lookup_schema = StructType.fromDDL(
            ", ".join(lookup.columns for lookup in lookups)
        )
        schema = StructType(
            [*self._docs.select("doc_id", "text_hash").schema, *lookup_schema]
        ).toNullable()
        arrow_schema = to_arrow_schema(lookup_schema)
        steps = [(self._packing(lookup), lookup.summarize) for lookup in lookups]

        def summarize_block(docs: pa.Table, block_responses: pa.Table) -> pa.Table:
            lookup_ids = block_responses["lookup"].to_numpy()
            summarizers = [
                (
                    summarize,
                    packing.finder(block_responses.filter(lookup_ids == lookup_id)),
                )
                for lookup_id, (packing, summarize) in enumerate(steps)
            ]
            batches = [
                pa.record_batch(
                    [
                        column
                        for summarize, lookup_fn in summarizers
                        for column in summarize(texts, lookup_fn)
                    ],
                    arrow_schema,
                )
                for texts in iter_chunks(docs["text"].combine_chunks())
            ]
            result = pa.Table.from_batches(batches, arrow_schema)
            id_columns = {name: docs[name] for name in ("doc_id", "text_hash")}
            return pa.table(
                id_columns | dict(zip(result.column_names, result.columns, strict=True))
            )

        responses_by_block = self._grouped(reduce(DataFrame.union, responses), "block")
        docs_by_block = self._grouped(self._docs, "block")
        return docs_by_block.cogroup(responses_by_block).applyInArrow(
            summarize_block, schema
        )

    def _replies(self, lookup: Lookup) -> DataFrame:
        packing = self._packing(lookup)
        extract_keys = lookup.keys_of

        def build_requests(docs: pa.Table) -> pa.Table:
            keys, counts = _count_text_keys(docs["text"].combine_chunks(), extract_keys)
            return packing.requests(docs["block"][0], keys, counts)

        packed_schema = "block int, bucket int, keys binary, values binary"
        requests = self._grouped(self._docs, "block").applyInArrow(
            build_requests, packed_schema
        )
        key_counts = self._grouped(requests, "bucket").applyInArrow(
            lambda t: packing.totals(t), _COUNTS_SCHEMA
        )
        bucket = (col("key") % self.count).cast("int")
        table = lookup.table(key_counts).select(bucket.alias("bucket"), "key", "value")
        cogrouped = self._grouped(requests, "bucket").cogroup(
            self._grouped(table, "bucket")
        )
        return cogrouped.applyInArrow(
            lambda reqs, rows: packing.replies(reqs, rows), packed_schema
        )

    def _packing(self, lookup: Lookup) -> "_Packing":
        width = math.ceil(((2**lookup.key_bits - 1) // self.count).bit_length() / 8)
        return _Packing(self.count, max(width, 1), lookup.value_type)

    def _grouped(self, df: DataFrame, partition_col: str) -> GroupedData:
        return df.repartitionById(self._partitions, partition_col).groupBy(
            partition_col
        )


def _count_text_keys(
    texts: pa.Array, extract_keys: KeyExtractor
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = zip(
        *(sum_by_key(extract_keys(chunk)) for chunk in iter_chunks(texts)), strict=True
    )
    keys = np.concatenate(keys)
    counts = np.concatenate(counts, dtype=np.int32)
    return sum_by_key(keys, counts)


@dataclass(frozen=True)
class _Packing:
    """Shuffle encoding for keys. The bucket is ``key % buckets``, so only the quotient is sent."""

    buckets: int
    width: int
    value_type: type

    def requests(
        self, block: pa.Scalar, keys: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Pack a block's distinct keys and their counts into one row per bucket."""
        buckets = (keys % self.buckets).astype(np.min_scalar_type(self.buckets))
        order = np.argsort(buckets, kind="stable")
        starts = np.flatnonzero(is_new(buckets := buckets[order]))
        keys_by_bucket = Ragged(keys[order], np.append(starts, len(keys)))
        routing_columns = pa.repeat(block, len(starts)), buckets[starts].astype(
            np.int32
        )
        return self._cells(
            *routing_columns, keys_by_bucket, counts.astype(np.uint32)[order]
        )

    def totals(self, requests: pa.Table) -> pa.Table:
        """Sum the counts of each key in a bucket across all blocks."""
        keys, counts = sum_by_key(
            self._keys(requests).values, _decode_values(requests, np.uint32)
        )
        return pa.table({"key": keys, "count": counts})

    def replies(self, requests: pa.Table, table: pa.Table) -> pa.Table:
        """Return the matching keys and values from the bucket's ``table`` for each request."""
        requested_keys = self._keys(requests)
        rows = pd.Index(table["key"].to_numpy()).get_indexer(requested_keys.values)
        values = table["value"].to_numpy().astype(self.value_type)[rows[rows >= 0]]
        return self._cells(
            requests["block"],
            requests["bucket"],
            requested_keys.where(rows >= 0),
            values,
        )

    def finder(self, responses: pa.Table) -> KeyLookupFn:
        """Build a key-to-value lookup function from a block's responses."""
        index = pd.Index(self._keys(responses).values)
        values = np.append(
            _decode_values(responses, self.value_type), self.value_type(0)
        )
        return lambda keys: values[index.get_indexer(keys)]

    def _cells(
        self, blocks: Sequence, buckets: Sequence, keys: Ragged, values: np.ndarray
    ) -> pa.Table:
        quotients = (
            (keys.values // self.buckets).view(np.uint8).reshape(-1, 8)[:, : self.width]
        )
        packed = [
            Ragged(column, keys.offsets).to_binary() for column in (quotients, values)
        ]
        return pa.table(
            [blocks, buckets, *packed], ["block", "bucket", "keys", "values"]
        )

    def _keys(self, packed_rows: pa.Table) -> Ragged:
        packed = Ragged.from_binary(packed_rows["keys"].combine_chunks())
        padded = np.pad(
            packed.values.reshape(-1, self.width), [(0, 0), (0, 8 - self.width)]
        )
        keys = padded.reshape(-1).view(np.int64)
        keys *= self.buckets
        keys += np.repeat(
            packed_rows["bucket"].to_numpy(), packed.lengths // self.width
        )
        return Ragged(keys, packed.offsets // self.width)


def _decode_values(packed_rows: pa.Table, value_type: type) -> np.ndarray:
    return Ragged.from_binary(packed_rows["values"].combine_chunks()).values.view(
        value_type
    )
