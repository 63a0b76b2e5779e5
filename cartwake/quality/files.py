"""Raw file checks: per-file load outcomes and schema drift."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_position,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    left,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, MapType

from cartwake.functions.measures import alias_columns
from cartwake.operators.skew import skew_join
from cartwake.schemas import CUSTOMER_FIELDS, EVENT_KEYS, TEXT, struct_of
from cartwake.sources.file_names import extract_batch_date, extract_source_file
from cartwake.sources.lake import CUSTOMERS, RAW, Lake
from cartwake.sources.parsing import extract_dated_lines, with_parsed_json
from cartwake.sources.raw import scan_activity, scan_customers
from cartwake.sources.storage import Storage
from cartwake.workspace import create_local_df, materialize, stored

log = logging.getLogger(__name__)

ACTIVITY_DATASET = "activity"
CUSTOMER_DATASET = "customers"

_FILE_SCHEMA = struct_of(dataset=TEXT, source_file=TEXT)
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'


@dataclass(frozen=True)
class FileAudit:
    """Stored per-file audit rows, with ``files``, ``loaded_rows`` and ``rejected`` per dataset."""

    files: DataFrame
    totals: dict[str, dict[str, int]]

    @property
    def has_customers(self) -> bool:
        """Whether any customer record is readable. If not, the daily outputs would be empty."""
        return bool(self.totals.get(CUSTOMER_DATASET, {}).get("loaded_rows"))


def audit_files(
    spark: SparkSession, lake: Lake, inventory: DataFrame | None = None
) -> FileAudit:
    """Audit every file in the lake's two raw directories and store the result as ``audit``.

    A file's ``outcome`` is ``marker``, ``stray`` (in a path that no job reads), ``empty``,
    ``unreadable``, ``partial`` or ``loaded``. ``rejected`` counts unreadable lines, and is 1 for an
    unreadable customer file.

    Args:
        spark: The Spark session.
        lake: The data lake whose directories are listed and scanned.
        inventory: The ``dataset`` and ``source_file`` of additional paths to audit, such as
            directory markers and files outside the raw directories.
    """
    listed_files = [
        (dataset, f"{prefix}/{name}")
        for dataset, prefix, directory in [
            (ACTIVITY_DATASET, RAW, lake.path(RAW)),
            (CUSTOMER_DATASET, CUSTOMERS, lake.customer_path(CUSTOMERS)),
        ]
        for name in Storage(spark, directory).all_files(directory)
    ]
    df = create_local_df(spark, listed_files, _FILE_SCHEMA)
    df = df.withColumn("source_file", extract_source_file(col("source_file")))
    df = df if inventory is None else df.union(inventory.select(_FILE_SCHEMA.names))
    df = df.withColumn("readable", lit(None).cast("boolean"))
    for dataset, scan in [
        (ACTIVITY_DATASET, scan_activity),
        (CUSTOMER_DATASET, scan_customers),
    ]:
        if dataset in dict(listed_files):
            audit_cols = alias_columns(
                dataset=lit(dataset), readable=isnull("unreadable_text")
            )
            scanned_df = scan(spark, lake).select("source_file", *audit_cols)
            df = df.unionByName(scanned_df, allowMissingColumns=True)

    files = stored(_aggregate_file_outcomes(df), "audit", lake.path())
    measures = alias_columns(
        files=count("*"), loaded_rows=F.sum("loaded_rows"), rejected=F.sum("rejected")
    )
    totals = files.groupBy("dataset").agg(struct(*measures)).collect()
    audit = FileAudit(files, {dataset: counts.asDict() for dataset, counts in totals})
    log.info("Audited %s: %s", lake.root, audit.totals)
    if not audit.has_customers:
        log.warning("No customer record in %s is readable", lake.customer_path())
    return audit


def _aggregate_file_outcomes(df: DataFrame) -> DataFrame:
    path = col("source_file")
    is_activity = col("dataset") == ACTIVITY_DATASET
    batch_date = when(is_activity, extract_batch_date(path))
    is_valid_path = when(is_activity, batch_date.isNotNull()).otherwise(
        path.startswith(f"{CUSTOMERS}/")
    )
    readable = when(~path.endswith("/"), col("readable"))
    loaded = count_if(readable)
    rejected = count_if(~readable)
    outcome = (
        when(path.endswith("/"), "marker")
        .when(~is_valid_path, "stray")
        .when(loaded + rejected == 0, "empty")
        .when(loaded == 0, "unreadable")
        .when(rejected > 0, "partial")
        .otherwise("loaded")
    )
    columns = alias_columns(
        batch_date=batch_date, outcome=outcome, loaded_rows=loaded, rejected=rejected
    )
    return df.groupBy(_FILE_SCHEMA.names).agg(*columns)


def schema_drift(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Count records by dataset, batch date, top-level JSON key and value type.

    ``is_known`` flags keys in the declared schema, and ``first_seen`` is the first date on which
    the key occurs with that type. Records are counted even if their values fail type conversion.
    A duplicate key within a record is counted once, using its last value.

    Args:
        lines: The ``source_file`` and ``value`` of raw activity lines.
        files: The ``source_file``, ``batch_date`` and full text (``value``) of customer files.
    """
    # Parsing turns every value into a string, so prefix JSON strings first to tell "1" from 1.
    tagged_json = regexp_replace("value", _JSON_STRING, '"s$1"')
    record_type = MapType(TEXT, TEXT)
    path = col("source_file")
    events = with_parsed_json(extract_dated_lines(lines), tagged_json, record_type)
    files = files.where(path.startswith(f"{CUSTOMERS}/") & ~path.endswith("/"))
    customers = with_parsed_json(files, tagged_json, ArrayType(record_type)).withColumn(
        "json", explode("json")
    )
    records = events.select(
        lit(ACTIVITY_DATASET).alias("dataset"), "batch_date", "json"
    ).union(customers.select(lit(CUSTOMER_DATASET), "batch_date", "json"))

    # Append a null sentinel field to each record to get daily record totals in the same pass.
    day_key = ["dataset", "batch_date"]
    field_key = ["field_name", "json_type"]
    fields = inline(array_append(_typed_keys(col("json")), lit(None)))
    exploded = records.where(isnotnull("json")).select(*day_key, fields)
    counts = materialize(
        exploded.groupBy(*day_key, *field_key).agg(count("*").alias("records"))
    )
    daily_totals = counts.where(isnull("json_type")).select(
        *day_key, col("records").alias("of_day")
    )
    is_known = when(
        col("dataset") == ACTIVITY_DATASET, col("field_name").isin(*EVENT_KEYS.values())
    ).otherwise(col("field_name").isin(*CUSTOMER_FIELDS))
    first_seen = F.min("batch_date").over(Window.partitionBy("dataset", *field_key))
    return skew_join(
        counts.where(isnotnull("json_type")), daily_totals, day_key
    ).select(
        *counts.columns,
        *alias_columns(
            share=col("records") / col("of_day"),
            is_known=is_known,
            first_seen=first_seen,
        ),
    )


def _typed_keys(record: Column) -> Column:
    """Return each key's ``field_name`` and ``json_type`` from a map with ``s``-prefixed strings."""

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        position_from_end = array_position(reverse(map_keys(record)), entry["key"])
        return position_from_end == size(record) - index

    def to_typed_field(entry: Column) -> Column:
        first_char = left(entry["value"], lit(1))
        json_type = (
            when(first_char.isNull(), "null")
            .when(first_char == "s", "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        return struct(
            *alias_columns(field_name=substr(entry["key"], lit(2)), json_type=json_type)
        )

    entries = map_entries(record)
    has_duplicate_keys = size(array_distinct(map_keys(record))) < size(record)
    return transform(
        when(has_duplicate_keys, F.filter(entries, is_last_occurrence)).otherwise(
            entries
        ),
        to_typed_field,
    )
