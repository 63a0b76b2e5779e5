"""Insights job that ingests raw lake files and writes reports by region, day and error."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from pyspark.sql.types import BooleanType, DoubleType, IntegerType

from cartwake.concurrency import run_concurrently
from cartwake.operators.skew import skew_join
from cartwake.reports.abandonment import by_region, daily_trend, top_failure_reasons
from cartwake.schemas import COUNT, DATE, TEXT, struct_of
from cartwake.sources.lake import Lake
from cartwake.sources.raw import MissingCustomersError, ingest_customers
from cartwake.streaming.files import RawIngest
from cartwake.workspace import stored

log = logging.getLogger(__name__)

_REPORTS_FOLDER = "insights"
_INSIGHTS_SCHEMA = struct_of(
    report=TEXT,
    region=TEXT,
    batch_date=DATE,
    activity_type=TEXT,
    failure_reason=TEXT,
    carts=COUNT,
    abandoned_carts=COUNT,
    abandoned_units=COUNT,
    abandoned_value=DoubleType(),
    abandoned_checkouts=COUNT,
    abandonment_rate=DoubleType(),
    avg_7d=DoubleType(),
    is_peak=BooleanType(),
    region_rank=IntegerType(),
    failure_rank=IntegerType(),
    failures=COUNT,
    users=COUNT,
    on_abandoned_carts=COUNT,
)


def run_insights(
    spark: SparkSession,
    lake: Lake,
    state: str | None = None,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Incrementally ingest new lake files, overwrite the three reports, and read them back.

    If no customer record is readable, the existing region report is left unchanged.

    Args:
        spark: The Spark session.
        lake: The lake to read from and write the reports to.
        state: The folder for ingested events and customers. Defaults to ``ingested`` in the lake.
        arrivals: ``landed_at`` overrides by ``source_file``, for customer files whose timestamps
            do not reflect arrival order, as in a restored or copied lake.
    """
    state = state or lake.path("ingested")
    ingest = RawIngest(spark, lake, state)
    _, customers = run_concurrently(
        spark,
        ingest.start().awaitTermination,
        partial(_load_customers, spark, lake, state),
    )
    events = ingest.events()
    reports = {"day": daily_trend(events), "error": top_failure_reasons(events)}
    if customers is None:
        log.warning(
            "Keeping the earlier region report, as no customer record is readable"
        )
    else:
        reports["region"] = by_region(events, _with_arrival_order(customers, arrivals))
    folder = lake.path(_REPORTS_FOLDER)
    write_tasks = [
        partial(stored, df, f"report={name}", folder) for name, df in reports.items()
    ]
    run_concurrently(spark, *write_tasks)
    return read_insights(spark, lake)


def read_insights(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read all reports into one DataFrame. Columns that a report lacks are null."""
    return (
        spark.read.schema(_INSIGHTS_SCHEMA)
        .parquet(lake.path(_REPORTS_FOLDER))
        .select(_INSIGHTS_SCHEMA.names)
    )


def _load_customers(spark: SparkSession, lake: Lake, state: str) -> DataFrame | None:
    try:
        customer_load = ingest_customers(spark, lake, work_folder=state)
    except MissingCustomersError:
        return None
    return customer_load.records if customer_load.counts.records else None


def _with_arrival_order(customers: DataFrame, arrivals: DataFrame | None) -> DataFrame:
    if arrivals is None:
        return customers
    arrival_times = arrivals.groupBy("source_file").agg(
        F.max("landed_at").alias("arrival")
    )
    landed_at = coalesce("arrival", "record_seq.landed_at")
    record_seq = col("record_seq").withField("landed_at", landed_at)
    return skew_join(customers, arrival_times, ["source_file"], "left").withColumn(
        "record_seq", record_seq
    )
