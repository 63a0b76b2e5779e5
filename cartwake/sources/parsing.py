"""Parse raw file contents into typed rows.

A line or file is treated as malformed if any part of it fails to parse or cast.
"""

import secrets
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    forall,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    regexp_replace,
    size,
    when,
)
from pyspark.sql.types import ArrayType, DataType, DecimalType

from cartwake.functions.measures import null_as_false, alias_columns
from cartwake.functions.times import parse_utc
from cartwake.schemas import (
    COUNT,
    CUSTOMER_FIELDS,
    EVENT_FIELDS,
    EVENT_KEYS,
    TIMESTAMP,
    TEXT,
    struct_of,
)
from cartwake.sources.file_names import extract_batch_date

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_NUMBER_PATTERN = r"\A-?\d+(\.\d+)?([eE][+-]?\d+)?\z"
# Randomized so that input cannot spoof the JSON envelope it is parsed in.
_SENTINEL = f"s{secrets.token_hex(8)}"

# Read all fields as strings first. Spark's own conversion would parse "12,50" as 1250.
_EVENT_JSON_SCHEMA = struct_of(**dict.fromkeys(EVENT_KEYS.values(), TEXT))
_CUSTOMERS_JSON_SCHEMA = ArrayType(struct_of(**CUSTOMER_FIELDS))
_NON_STRING_FIELDS = {
    name: dtype for name, dtype in EVENT_FIELDS.items() if dtype != TEXT
}


def has_content(text: Column) -> Column:
    """Check whether ``text`` contains a non-whitespace character."""
    return text.startswith("{") | text.rlike(r"(?U)\S")


def _prevent_inlining(expr: Column) -> Column:
    """Prevent the optimizer from inlining an expensive ``expr`` into each downstream filter."""
    return explode(array(expr))


def with_parsed_json(df: DataFrame, text: Column, schema: DataType) -> DataFrame:
    """Parse ``text`` into a ``json`` column, null unless it is exactly one value of ``schema``.

    ``schema`` is a string map, a struct with ``user_id``, or an array of either. ``from_json``
    ignores trailing content and returns partial results. To detect both, the text is wrapped in an
    array and followed by a sentinel value, which must parse intact as the second element.
    """
    is_array = isinstance(schema, ArrayType)
    sentinel_json = f'{{"user_id":"{_SENTINEL}"}}'
    if is_array:
        text = regexp_replace(text, f"^{_BYTE_ORDER_MARK}", "")
        sentinel_json = f"[{sentinel_json}]"
    parsed = from_json(
        concat(lit(f'{{"{_SENTINEL}":['), text, lit(f",{sentinel_json}]}}")),
        struct_of(**{_SENTINEL: ArrayType(schema)}, error=TEXT),
        _STRICT_JSON_OPTIONS,
    )
    values = col("json")[_SENTINEL]
    parsed_sentinel = get(get(values, 1), 0) if is_array else get(values, 1)
    is_valid = isnull("json.error") & (parsed_sentinel["user_id"] == _SENTINEL)
    if is_array:
        is_valid &= forall(get(values, 0), lambda record: record.isNotNull())
    envelope_df = df.withColumn("json", _prevent_inlining(parsed))
    return envelope_df.withColumn("json", when(is_valid, values[0]))


def _cast_text(text: Column, dtype: DataType) -> Column:
    if dtype == TIMESTAMP:
        return parse_utc(text)
    if dtype != COUNT:
        return when(text.rlike(_NUMBER_PATTERN), text.try_cast(dtype))
    # Some JSON writers serialize integers as floats, such as 2.0 for 2.
    as_decimal = text.try_cast(DecimalType(38, 18))
    as_int = coalesce(
        text.try_cast(COUNT), when(as_decimal % 1 == 0, as_decimal.try_cast(COUNT))
    )
    return when(text.rlike(_NUMBER_PATTERN), as_int)


def _get_json_field(name: str) -> Column:
    return col("json")[EVENT_KEYS[name]]


@cache
def _build_field_casts() -> dict[str, Column]:
    return {
        name: _cast_text(_get_json_field(name), dtype)
        for name, dtype in _NON_STRING_FIELDS.items()
    }


@cache
def _is_readable_event() -> Column:
    is_valid = col("json").isNotNull()
    for name in _NON_STRING_FIELDS:
        is_valid &= _get_json_field(name).isNull() | isnotnull(name)
    return is_valid


@cache
def _build_event_columns() -> tuple[Column, ...]:
    is_valid = col("readable")
    fields = {
        name: when(
            is_valid, col(name) if name in _NON_STRING_FIELDS else _get_json_field(name)
        )
        for name in EVENT_FIELDS
    }
    return tuple(alias_columns(**fields, unreadable_text=when(~is_valid, col("value"))))


def extract_dated_lines(lines: DataFrame) -> DataFrame:
    """Derive ``batch_date`` from ``source_file``, dropping undated rows and blank lines."""
    batch_date = _prevent_inlining(extract_batch_date(col("source_file")))
    dated_df = lines.where(has_content(col("value"))).select(
        batch_date.alias("batch_date"), "*"
    )
    return dated_df.where(isnotnull("batch_date"))


def parse_activity_lines(lines: DataFrame) -> DataFrame:
    """Parse raw activity lines from a DataFrame with ``value`` and ``source_file`` columns.

    Returns one row per non-blank line in a date directory, with ``batch_date``, all input columns
    except ``value``, and either the event fields or the malformed line in ``unreadable_text``.
    """
    return (
        with_parsed_json(extract_dated_lines(lines), col("value"), _EVENT_JSON_SCHEMA)
        .withColumns(_build_field_casts())
        .withColumn("readable", _is_readable_event())
        .select("batch_date", *lines.drop("value").columns, *_build_event_columns())
    )


def parse_customer_files(files: DataFrame) -> DataFrame:
    """Parse whole customer files from a DataFrame with ``value`` and ``source_file`` columns.

    Returns one row per record in a valid file, with its ``position`` and customer fields, and one
    row with ``unreadable_text`` per non-blank malformed file. All input columns except ``value``
    are passed through.
    """
    text = col("value")
    malformed_text = when(isnull("json"), text).alias("unreadable_text")
    return (
        with_parsed_json(files.where(has_content(text)), text, _CUSTOMERS_JSON_SCHEMA)
        .where(~null_as_false(size("json") == 0))
        .select(
            "*", malformed_text, posexplode_outer("json").alias("position", "record")
        )
        .select(*files.drop("value").columns, "position", "record.*", "unreadable_text")
    )
