"""Shared column expressions for the operators. All are evaluated in the JVM."""

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_json,
    greatest,
    least,
    lit,
    make_valid_utf8,
    sequence,
    size,
    transform,
    zip_with,
)

_COPIES_PER_BATCH = 10_000


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    value = col(column) if isinstance(column, str) else column
    return make_valid_utf8(coalesce(value.cast("string"), lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def map_adjacent_pairs(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``combine`` to each pair of adjacent array elements."""
    n_pairs = greatest(size(values) - 1, lit(0))
    return zip_with(F.slice(values, 1, n_pairs), F.slice(values, 2, n_pairs), combine)


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Encode a large array or map as a single JSON literal that the optimizer parses once."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any column of the same name."""
    temp_col = f"fields_{uuid.uuid4().hex}"
    df = df.withColumn(temp_col, struct)
    fields = {
        field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names
    }
    return df.drop(*fields).withColumns(fields).drop(temp_col)


def repeated(df: DataFrame, n_copies: Column) -> DataFrame:
    """Replicate rows with a zero-based ``copy`` index, exploding in batches to limit array size."""
    last_index = n_copies - 1
    batch_start = col("first_copy")
    starts = sequence(lit(0), last_index, lit(_COPIES_PER_BATCH))
    indices = sequence(
        batch_start, least(batch_start + _COPIES_PER_BATCH - 1, last_index)
    )
    return df.withColumn("first_copy", explode(starts)).withColumn(
        "copy", explode(indices)
    )
