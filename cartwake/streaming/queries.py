"""Named queries that run the streaming jobs over the tables in a data directory.

Each query replays historical data through its job in several batches, stopping and restarting the
stream between them, and returns the job's final stored output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cartwake.functions.measures import alias_columns
from cartwake.operators.carts import DAILY
from cartwake.plans.daily import PROMOTION, TREND
from cartwake.sources import archive, tables
from cartwake.sources.lake import Lake
from cartwake.streaming.carts import IdleCartAlerts, OpenCartLines
from cartwake.streaming.files import RawIngest, start_refresh
from cartwake.streaming.journeys import AddToCheckout, Visits
from cartwake.streaming.monitors import FailureWindows, RegionOrders
from cartwake.workspace import new_folder_path

_FILE_DELIVERIES = 3


def stream_open_cart_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line items in each user's open cart."""
    job = OpenCartLines(spark, new_folder_path(spark, "open-carts"))
    return job.replay(tables.activity(spark, data_dir))


def stream_idle_cart_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each cart that is idle for 30 minutes without a purchase."""
    job = IdleCartAlerts(spark, new_folder_path(spark, "idle-carts"))
    return job.replay(tables.activity(spark, data_dir))


def stream_visit_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events into visits and flag those ending in an abandoned cart."""
    job = Visits(spark, new_folder_path(spark, "visits"))
    return job.replay(tables.activity(spark, data_dir))


def stream_add_to_checkout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each add-to-cart event to the next order in its session within an hour, if any."""
    job = AddToCheckout(spark, new_folder_path(spark, "add-to-checkout"))
    return job.replay(tables.activity(spark, data_dir))


def stream_failure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error rates per activity type over one-hour windows that slide every 15 minutes."""
    job = FailureWindows(spark, new_folder_path(spark, "failure-windows"))
    return job.replay(tables.activity(spark, data_dir))


def stream_region_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts and revenue per day, region and payment method."""
    job = RegionOrders(
        spark, new_folder_path(spark, "orders"), tables.customers(spark, data_dir)
    )
    return job.replay(tables.activity(spark, data_dir))


def stream_raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived activity files in arrival order and return a per-file report."""
    lake = Lake(new_folder_path(spark, "lake"))
    ingest = RawIngest(spark, lake, lake.path("ingested"))
    lines = tables.read_archived_activity_lines(spark, data_dir)
    for batch in archive.split_by_arrival(lines, _FILE_DELIVERIES):
        archive.restore_activity_files(batch, lake)
        ingest.start().awaitTermination()
    return ingest.file_report()


def stream_late_file_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh both daily outputs as the archived files arrive, then compare them per cart."""
    lake = Lake(new_folder_path(spark, "lake"))
    archive.restore_customer_files(
        tables.read_archived_customer_files(spark, data_dir), lake
    )
    lines = tables.read_archived_activity_lines(spark, data_dir)
    for batch in archive.split_by_arrival(lines, _FILE_DELIVERIES):
        archive.restore_activity_files(batch, lake)
        start_refresh(spark, lake, lake.path("refresh")).awaitTermination()
    return _compare_daily_outputs(PROMOTION.read(spark, lake), TREND.read(spark, lake))


def _compare_daily_outputs(segments: DataFrame, enriched: DataFrame) -> DataFrame:
    quantity = F.max("total_quantity")
    cart_value = F.max("total_cart_price")
    row_count = count("*")
    promo_aggs = {
        "promo_quantity": quantity,
        "promo_value": cart_value,
        "price_bucket": F.max("price_bucket"),
    }
    trend_aggs = {"trend_quantity": quantity, "trend_value": cart_value}
    promo_totals = segments.groupBy(DAILY.cart_key).agg(
        *alias_columns(segment_rows=row_count, **promo_aggs)
    )
    trend_totals = enriched.groupBy(DAILY.cart_key).agg(
        *alias_columns(enriched_rows=row_count, **trend_aggs)
    )
    count_columns = ["segment_rows", "enriched_rows"]
    joined = promo_totals.join(trend_totals, DAILY.cart_key, "full").fillna(
        0, count_columns
    )
    return joined.select(*DAILY.cart_key, *count_columns, *promo_aggs, *trend_aggs)
