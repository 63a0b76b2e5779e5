"""Null-safe column expressions for flags, sums and rates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    left,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from cartwake.functions.times import ISO_MICROSECONDS


def null_as_false(condition: Column) -> Column:
    """Return ``condition`` with nulls replaced by false."""
    return coalesce(condition, lit(False))


def one_if(condition: Column) -> Column:
    """Return 1 if ``condition`` is true, otherwise 0."""
    return null_as_false(condition).cast("long")


def null_as_zero(value: Column | str) -> Column:
    """Return ``value`` with nulls replaced by 0."""
    return coalesce(value, lit(0))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Aggregate: sum ``value`` over the rows matching ``where``, or return 0 if there are none."""
    value = col(value) if isinstance(value, str) else value
    return null_as_zero(F.sum(value if where is None else when(where, value)))


def set_fingerprint(column: str) -> Column:
    """Aggregate: return an order-independent 128-bit set hash. ``column`` values must be unique."""
    hashes = [
        bit_xor(xxhash64(lit(half), column)).alias(half) for half in ("high", "low")
    ]
    return struct(*hashes)


def row_digest(*columns: str) -> Column:
    """Return a 16-byte row hash of ``columns``, treating nulls as equal."""
    row_json = to_json(struct(*columns), {"timestampNTZFormat": ISO_MICROSECONDS})
    return unhex(left(sha2(row_json, 256), lit(32)))


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def cast_to_double(df: DataFrame, *columns: str) -> DataFrame:
    """Cast columns to double. This loses precision, so do it after all sums and comparisons."""
    return df.withColumns({name: col(name).cast("double") for name in columns})
