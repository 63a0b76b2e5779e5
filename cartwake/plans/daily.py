"""Daily jobs that read raw JSON from the lake and publish Parquet outputs.

Input files are parsed once and each output runs as one Spark job, regardless of the number of days.
Rerunning a day overwrites only that day's partitions. All outputs are staged first and then
committed together, so a failure leaves previously published data unchanged.
"""

import logging
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import astuple, dataclass, field, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cartwake import schemas
from cartwake.concurrency import run_concurrently
from cartwake.errors import JOB_ERRORS
from cartwake.functions.times import today_utc
from cartwake.operators.carts import CART_FIELDS
from cartwake.plans.outputs import enriched_activity, promo_segments
from cartwake.sources.lake import ANALYTICS, PROMOTIONAL, SUPERSEDED, Lake
from cartwake.sources.published import (
    day_partition_path,
    read_day_partitions,
    stage_days,
    commit_staged_folders,
)
from cartwake.sources.raw import (
    CustomerCounts,
    CustomerLoad,
    LineCounts,
    UnreadableInputError,
    ingest_customers,
    load_activity,
)
from cartwake.sources.storage import Storage
from cartwake.workspace import create_local_df, scratch_folder, temporary_steps

log = logging.getLogger(__name__)

PUBLISHED = "published"
FAILED = "failed"


@dataclass(frozen=True)
class Partition:
    """Location and row count of an output's daily partition."""

    location: str
    rows: int


@dataclass(frozen=True)
class DailyOutput:
    """A date-partitioned table built from events and customers and published to a lake folder."""

    folder: str
    build: Callable[[DataFrame, DataFrame], DataFrame]
    schema: StructType
    event_fields: tuple[str, ...]

    def read(
        self, spark: SparkSession, lake: Lake, days: Iterable[date] | None = None
    ) -> DataFrame:
        """Read the published partitions for ``days``, or all partitions by default."""
        return read_day_partitions(spark, lake.path(self.folder), days, self.schema)


PROMOTION = DailyOutput(PROMOTIONAL, promo_segments, schemas.SEGMENTS, CART_FIELDS)
TREND = DailyOutput(
    ANALYTICS, enriched_activity, schemas.ENRICHED, tuple(schemas.EVENT_FIELDS)
)
BOTH = (PROMOTION, TREND)


@dataclass(frozen=True)
class DayReport:
    """One day's input counts, and its published partitions keyed by output folder."""

    day: date
    lines: LineCounts = LineCounts()
    customers: CustomerCounts = CustomerCounts()
    published: dict[str, Partition] = field(default_factory=dict)

    @property
    def failed(self) -> bool:
        """Whether the day was not published."""
        return not self.published


class PublishError(RuntimeError):
    """Building or writing an output failed. ``reports`` holds the input counts for each day."""

    def __init__(self, reports: list[DayReport]):
        super().__init__(
            f"Could not publish {', '.join(str(report.day) for report in reports)}"
        )
        self.reports = reports


def report_table(spark: SparkSession, reports: Iterable[DayReport]) -> DataFrame:
    """Return the status and counts for each day. Row counts are null for unpublished outputs."""

    def to_row(report: DayReport) -> tuple:
        row_counts = {
            folder: partition.rows for folder, partition in report.published.items()
        }
        status = FAILED if report.failed else PUBLISHED
        return (
            report.day,
            status,
            *astuple(report.lines),
            *[row_counts.get(o.folder) for o in BOTH],
        )

    return create_local_df(spark, list(map(to_row, reports)), schemas.DAY_REPORTS)


def publish_days(
    spark: SparkSession,
    lake: Lake,
    days: Iterable[date],
    outputs: Sequence[DailyOutput] = BOTH,
    strict: bool = False,
    customers: CustomerLoad | None = None,
) -> list[DayReport]:
    """Build and publish ``outputs`` for ``days``.

    If no customer record is readable, every output would be empty. In that case, days that already
    have published rows are left unchanged and reported as failed.

    Args:
        spark: The Spark session.
        lake: The lake to read from and write to. Unreadable input is quarantined.
        days: The batch dates to process. A day with no input files gets an empty partition.
        outputs: The outputs to publish.
        strict: Report days with unreadable lines as failed and keep their existing output.
        customers: The customer records, if the caller has already loaded them.

    Raises:
        PublishError: If an output could not be built or written. No output is modified.
    """
    days = sorted(set(days))
    fields = {name for output in outputs for name in output.event_fields}
    with scratch_folder(spark) as work_folder, temporary_steps(spark):
        read_customers = partial(ingest_customers, spark, lake, work_folder=work_folder)
        activity, customer_load = run_concurrently(
            spark,
            partial(
                load_activity, spark, lake, days, work_folder=work_folder, fields=fields
            ),
            read_customers if customers is None else lambda: customers,
        )
        reports = [
            DayReport(d, activity.counts.get(d, LineCounts()), customer_load.counts)
            for d in days
        ]
        failed_days = set(activity.damaged_days if strict else [])
        if not customer_load.counts.records:
            failed_days |= _days_with_rows(spark, lake, days, outputs)
        valid_days = [day for day in days if day not in failed_days]
        try:
            partitions_by_day = _overwrite_output_partitions(
                lake, valid_days, outputs, activity.events, customer_load.records
            )
        except JOB_ERRORS as error:
            raise PublishError(reports) from error
    return [
        replace(report, published=partitions_by_day.get(report.day, {}))
        for report in reports
    ]


def _days_with_rows(
    spark: SparkSession,
    lake: Lake,
    days: Sequence[date],
    outputs: Sequence[DailyOutput],
) -> set[date]:
    date_dfs = [
        output.read(spark, lake, days).select("batch_date").distinct()
        for output in outputs
    ]
    return {row.batch_date for df in date_dfs for row in df.collect()}


def _overwrite_output_partitions(
    lake: Lake,
    days: Sequence[date],
    outputs: Sequence[DailyOutput],
    events: DataFrame,
    customers: DataFrame,
) -> dict[date, dict[str, Partition]]:
    if not days:
        return {}
    storage = Storage(events.sparkSession, lake.root)
    events = events.where(col("batch_date").isin(*days))
    with storage.temporary_folder(lake.path()) as staging_path:

        def stage_output(output: DailyOutput) -> dict[date, int]:
            return stage_days(
                output.build(events, customers), f"{staging_path}/{output.folder}", days
            )

        row_counts = run_concurrently(
            events.sparkSession, *[partial(stage_output, output) for output in outputs]
        )
        partitions = [
            day_partition_path(output.folder, day) for output in outputs for day in days
        ]
        commit_staged_folders(
            storage,
            partitions,
            staging_path,
            lake.path(),
            lake.path(SUPERSEDED, uuid.uuid4().hex),
        )
    log.info(
        "Published %d outputs for %d days in %s", len(outputs), len(days), lake.root
    )
    return {
        day: {
            output.folder: Partition(
                day_partition_path(lake.path(output.folder), day), counts_by_day[day]
            )
            for output, counts_by_day in zip(outputs, row_counts, strict=True)
        }
        for day in days
    }


def run_daily_job(
    spark: SparkSession,
    lake: Lake,
    outputs: Sequence[DailyOutput] = BOTH,
    days: Iterable[date] | None = None,
    strict: bool = False,
) -> list[DayReport]:
    """Run :func:`publish_days`, by default for today in UTC. This is the scheduler entry point.

    Raises:
        UnreadableInputError: If a day failed due to bad input. The other days are published first.
        MissingCustomersError: If the lake has no customer file.
    """
    reports = publish_days(
        spark, lake, [today_utc()] if days is None else days, outputs, strict
    )
    if failed_days := [str(report.day) for report in reports if report.failed]:
        raise UnreadableInputError(
            f"Did not publish {', '.join(failed_days)}; see the quarantine"
        )
    return reports
