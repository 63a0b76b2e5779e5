"""Run vectorized functions inside Spark tasks on size-bounded batches.

A single text is never split, so a task's memory use is proportional to its longest text.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartwake.llm.columns import sanitize_text
from cartwake.llm.ragged import is_new, lengths_to_offsets

CHUNK_BYTES = 1 << 19

_ROWS_PER_BATCH = 256


def iter_chunks(values: pa.Array, max_size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of a string or list array.

    The total size of each slice, excluding its last element, is at most ``max_size``.
    """
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_func(values).fill_null(0).to_numpy())[:-1]
    for start, end in pairwise(
        [*np.flatnonzero(is_new(offsets // max_size)), len(values)]
    ):
        yield values[start:end]


def map_column_batches(
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    max_size: int = CHUNK_BYTES,
) -> Column:
    """Apply a vectorized function to a string or array column as an Arrow UDF.

    Results are streamed chunk by chunk. Nested calls run in the same Python worker.
    """

    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_chunks(batch, max_size))

    # Marked nondeterministic so that the optimizer never duplicates this expensive call into a
    # filter or a second column.
    return arrow_udf(map_chunks, result_type).asNondeterministic()(column)


def map_texts(
    func: Callable[[pa.Array], pa.Array], result_type: str, max_bytes: int = CHUNK_BYTES
) -> Column:
    """Apply a vectorized function to the ``text`` column. ``func`` never receives nulls."""
    return map_column_batches(sanitize_text(), func, result_type, max_bytes)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[dict]], Iterable[Sequence]],
    schema: StructType,
) -> DataFrame:
    """Stream each partition through a generator that takes row dicts and yields tuples."""
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for output_rows in _batch_rows(func(_iter_row_dicts(batches))):
            yield pa.record_batch(list(zip(*output_rows, strict=True)), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def _iter_row_dicts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _batch_rows(rows: Iterable[Sequence]) -> Iterator[list[Sequence]]:
    batch, estimated_bytes = [], 0
    for row in rows:
        batch.append(row)
        estimated_bytes += sum(
            len(value) + 8 if hasattr(value, "__len__") else 8 for value in row
        )
        if estimated_bytes >= 4 * CHUNK_BYTES:
            yield batch
            batch, estimated_bytes = [], 0
    if batch:
        yield batch
