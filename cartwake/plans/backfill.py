"""Backfill a date range in strict mode, tracking progress in a ledger so runs can be resumed."""

import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartwake.errors import JOB_ERRORS
from cartwake.plans.daily import (
    BOTH,
    PUBLISHED,
    DailyOutput,
    DayReport,
    PublishError,
    publish_days,
    report_table,
)
from cartwake.schemas import DAY_REPORTS
from cartwake.sources.lake import Lake
from cartwake.sources.published import read_day_partitions, write_days
from cartwake.sources.raw import ingest_customers, list_raw_days
from cartwake.workspace import scratch_folder

log = logging.getLogger(__name__)

_LEDGER_FOLDER = "ledger"


def read_ledger(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the latest backfill status of each processed day."""
    return read_day_partitions(spark, lake.path(_LEDGER_FOLDER), schema=DAY_REPORTS)


def pending_days(
    spark: SparkSession, lake: Lake, first: date = date.min, last: date = date.max
) -> list[date]:
    """List days with raw data from ``first`` to ``last`` not marked as published in the ledger."""
    published = read_ledger(spark, lake).where(col("run_status") == PUBLISHED)
    published_days = {
        row.batch_date for row in published.select("batch_date").collect()
    }
    return [
        day
        for day in list_raw_days(spark, lake)
        if first <= day <= last and day not in published_days
    ]


def run_backfill(
    spark: SparkSession,
    lake: Lake,
    first: date = date.min,
    last: date = date.max,
    days_per_wave: int = 7,
    retries: int = 1,
    outputs: Sequence[DailyOutput] = BOTH,
) -> list[date]:
    """Publish ``outputs`` for the pending days, and return the days that failed.

    Days are processed in batches, with one set of Spark jobs per batch. A day is recorded in the
    ledger only after all of its outputs are written, so an interruption loses at most one batch,
    which the next run reprocesses. Failed days do not block other days and are retried at the end.
    """
    days = pending_days(spark, lake, first, last)
    if not days:
        return []
    with scratch_folder(spark) as work_folder:
        customers = ingest_customers(spark, lake, work_folder=work_folder)
        publish = partial(
            publish_days, spark, lake, outputs=outputs, strict=True, customers=customers
        )
        for _ in range(1 + retries):
            failed_days = []
            for batch in batched(days, days_per_wave):
                reports = _publish_batch(publish, batch)
                write_days(report_table(spark, reports), lake.path(_LEDGER_FOLDER))
                failed_days += [report.day for report in reports if report.failed]
            days = failed_days
    return days


def _publish_batch(
    publish: Callable[[Sequence[date]], list[DayReport]], days: Sequence[date]
) -> list[DayReport]:
    """Publish days as a batch. If it fails, retry each day individually to isolate the failure."""
    try:
        return publish(days)
    except (PublishError, *JOB_ERRORS) as error:
        log.exception("Publishing %s failed", ", ".join(map(str, days)))
        if len(days) == 1:
            return (
                error.reports
                if isinstance(error, PublishError)
                else [DayReport(days[0])]
            )
    return [report for day in days for report in _publish_batch(publish, [day])]
