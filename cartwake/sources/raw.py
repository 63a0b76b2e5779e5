"""Readers for the storefront's raw JSON files.

Every non-blank line or file is either fully parsed or quarantined, regardless of file name. Only
metadata files such as ``_SUCCESS`` and checksums are skipped.
"""

import logging
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_distinct, count_if, struct

from cartwake.functions.measures import alias_columns
from cartwake.functions.times import to_utc_ntz
from cartwake.schemas import CUSTOMER_FIELDS, EVENT_FIELDS
from cartwake.sources.file_names import extract_part_sort_key, extract_source_file
from cartwake.sources.lake import CUSTOMERS, RAW, Lake, raw_folder
from cartwake.sources.parsing import parse_activity_lines, parse_customer_files
from cartwake.sources.published import list_published_days, overwrite_day_partitions
from cartwake.sources.storage import Storage, is_hidden
from cartwake.sources.text_files import scan_files, scan_folders
from cartwake.workspace import stored

log = logging.getLogger(__name__)

ACTIVITY_QUARANTINE = "quarantine/activity"
CUSTOMER_QUARANTINE = "quarantine/customers"


class UnreadableInputError(ValueError):
    """Raised in strict mode after malformed input has been quarantined."""


class MissingCustomersError(FileNotFoundError):
    """Raised when the customer directory is missing or contains no files."""


@dataclass(frozen=True)
class LineCounts:
    """File and line counts for one day's raw directory, excluding blank lines."""

    files: int = 0
    readable_lines: int = 0
    unreadable_lines: int = 0


@dataclass(frozen=True)
class ActivityLoad:
    """The valid events from a load, with counts for each day that had input lines."""

    events: DataFrame
    counts: dict[date, LineCounts]

    @property
    def damaged_days(self) -> list[date]:
        """The days with at least one malformed line."""
        return sorted(
            day for day, counts in self.counts.items() if counts.unreadable_lines
        )


@dataclass(frozen=True)
class CustomerCounts:
    """File and record counts for the customer directory."""

    files: int = 0
    unreadable_files: int = 0
    records: int = 0


@dataclass(frozen=True)
class CustomerLoad:
    """The records from valid customer files, including ``record_seq``, and ingestion counts."""

    records: DataFrame
    counts: CustomerCounts


def list_raw_days(spark: SparkSession, lake: Lake) -> list[date]:
    """List the days that have a raw activity directory."""
    days = []
    for name in Storage(spark, lake.root).names(lake.path(RAW)):
        if re.fullmatch("[0-9]{8}", name):
            try:
                days.append(date.fromisoformat(name))
            except ValueError:
                continue
    return sorted(days)


def scan_activity(
    spark: SparkSession, lake: Lake, days: Iterable[date] | None = None
) -> DataFrame:
    """Parse activity lines for ``days`` (default: all), recording input order in ``event_seq``.

    Only the requested directories are listed and read, and days without one are skipped.
    ``event_seq`` sorts by file, then by line, and is only comparable within this scan.
    """
    available_days = set(list_raw_days(spark, lake))
    selected_days = available_days if days is None else available_days & set(days)
    raw_dirs = [raw_folder(day) for day in sorted(selected_days)]
    return _parse_in_order(scan_folders(spark, lake.path(), raw_dirs, lineSep="\n"))


def scan_activity_files(
    spark: SparkSession, lake: Lake, paths: Sequence[str]
) -> DataFrame:
    """Like :func:`scan_activity`, but read specific file ``paths`` relative to the lake root."""
    return _parse_in_order(scan_files(spark, lake.path(), paths, lineSep="\n"))


def _parse_in_order(text_df: DataFrame) -> DataFrame:
    sort_key = struct(
        "source_file", extract_part_sort_key(col("path")).alias("part"), "place.*"
    )
    lines = text_df.withColumn("source_file", extract_source_file(col("path")))
    return parse_activity_lines(
        lines.select("source_file", sort_key.alias("event_seq"), "value")
    )


def load_activity(
    spark: SparkSession,
    lake: Lake,
    days: Iterable[date] | None = None,
    strict: bool = False,
    work_folder: str | None = None,
    fields: Iterable[str] = tuple(EVENT_FIELDS),
) -> ActivityLoad:
    """Parse the activity files for ``days`` once, count lines and quarantine malformed ones.

    Args:
        spark: The Spark session.
        lake: The lake to read. The quarantine partition for each day read is overwritten.
        days: The batch dates to load. Defaults to all that have a raw directory.
        strict: Raise :class:`UnreadableInputError` if any line is malformed.
        work_folder: Where to materialize the parsed lines. Defaults to a new shared directory.
        fields: The event fields to return. The remaining fields are still validated.
    """
    days = set(list_raw_days(spark, lake) if days is None else days)
    excluded_fields = EVENT_FIELDS.keys() - set(fields)
    lines = stored(
        scan_activity(spark, lake, days).drop(*excluded_fields), "activity", work_folder
    )
    is_malformed = col("unreadable_text").isNotNull()
    daily_counts = lines.groupBy("batch_date").agg(
        count_distinct("source_file"), count_if(~is_malformed), count_if(is_malformed)
    )
    load = ActivityLoad(
        events=lines.where(~is_malformed).drop("unreadable_text"),
        counts={day: LineCounts(*counts) for day, *counts in daily_counts.collect()},
    )

    quarantine_path = lake.path(ACTIVITY_QUARANTINE)
    quarantined_days = days.intersection(list_published_days(spark, quarantine_path))
    malformed_df = lines.where(is_malformed).select(
        "batch_date", "source_file", "unreadable_text"
    )
    overwrite_day_partitions(
        malformed_df, quarantine_path, quarantined_days.union(load.damaged_days)
    )
    if strict and load.damaged_days:
        affected_days = ", ".join(map(str, load.damaged_days))
        raise UnreadableInputError(
            f"Unreadable activity lines on {affected_days}; see {quarantine_path}"
        )
    return load


def scan_customers(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return one row per customer record, plus one with ``unreadable_text`` per malformed file.

    JSON arrays are not splittable, so each file is read by one task and accepted or rejected whole.
    ``record_seq`` sorts by file modification time, then file name, then position within the file.

    Raises:
        MissingCustomersError: If there are no customer files.
    """
    return _scan_customers(spark, lake, _list_customer_files(spark, lake))


def _list_customer_files(spark: SparkSession, lake: Lake) -> list[str]:
    customer_dir = lake.customer_path(CUSTOMERS)
    if paths := [
        f"{CUSTOMERS}/{name}"
        for name in Storage(spark, customer_dir).all_files(customer_dir)
    ]:
        return paths
    raise MissingCustomersError(f"No customer files in {customer_dir}")


def _scan_customers(spark: SparkSession, lake: Lake, paths: list[str]) -> DataFrame:
    scan_paths = [CUSTOMERS, *filter(is_hidden, paths)]
    files = scan_files(spark, lake.customer_path(), scan_paths, wholetext="true")
    landed_at = to_utc_ntz(col("changed_at"))
    metadata_cols = alias_columns(
        source_file=extract_source_file(col("path")), landed_at=landed_at
    )
    sort_key = struct("landed_at", "source_file", "position").alias("record_seq")
    records = parse_customer_files(files.select(*metadata_cols, "value"))
    return records.select(sort_key, "source_file", *CUSTOMER_FIELDS, "unreadable_text")


def ingest_customers(
    spark: SparkSession,
    lake: Lake,
    strict: bool = False,
    work_folder: str | None = None,
) -> CustomerLoad:
    """Parse all customer files once, count them and quarantine malformed ones.

    See :func:`load_activity` for the arguments. Logs a warning if there are no valid records.
    """
    paths = _list_customer_files(spark, lake)
    observation = Observation()
    is_malformed = col("unreadable_text").isNotNull()
    metrics = alias_columns(
        unreadable_files=count_if(is_malformed), records=count_if(~is_malformed)
    )
    parsed_df = _scan_customers(spark, lake, paths).observe(observation, *metrics)
    records = stored(parsed_df, "customers", work_folder)
    counts = CustomerCounts(files=len(paths), **observation.get)

    quarantine_path = lake.customer_path(CUSTOMER_QUARANTINE)
    if counts.unreadable_files or Storage(spark, quarantine_path).exists(
        quarantine_path
    ):
        malformed_df = records.where(is_malformed).select(
            "source_file", "unreadable_text"
        )
        stored(malformed_df, CUSTOMER_QUARANTINE, lake.customer_path())
    if strict and counts.unreadable_files:
        raise UnreadableInputError(f"Unreadable customer files; see {quarantine_path}")
    if not counts.records:
        log.warning(
            "None of the %d customer files holds a readable record", counts.files
        )
    return CustomerLoad(records.where(~is_malformed).drop("unreadable_text"), counts)


def load_customers(spark: SparkSession, lake: Lake, strict: bool = False) -> DataFrame:
    """Run :func:`ingest_customers` and return each record's source file and customer fields."""
    return ingest_customers(spark, lake, strict).records.drop("record_seq")
