"""The daily outputs and jobs as named queries over the tables in a data directory.

Each job runs in a new subfolder of the shared workspace and returns the data it wrote there.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartwake import schemas
from cartwake.operators import carts
from cartwake.operators.carts import DAILY_TREND, CartRules, Valuation
from cartwake.plans import backfill, dashboard, insights, outputs
from cartwake.plans.codes import CodeLedger
from cartwake.plans.daily import (
    FAILED,
    PROMOTION,
    TREND,
    DailyOutput,
    report_table,
    run_daily_job,
)
from cartwake.plans.merges import CustomerTable, EventTable
from cartwake.sources import published, tables
from cartwake.sources.archive import restore_lake
from cartwake.sources.raw import list_raw_days
from cartwake.workspace import new_folder_path

# Number of incremental loads to split a table's history into.
_NUM_LOADS = 3


def promo_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily customer segments for the 5% and 10% offers."""
    return outputs.promo_segments(
        tables.activity(spark, data_dir), tables.customers(spark, data_dir)
    )


def enriched_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analytics table: events enriched with customer profiles and daily cart totals."""
    return outputs.enriched_activity(
        tables.activity(spark, data_dir), tables.customers(spark, data_dir)
    )


def enriched_activity_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analytics table with a per-event abandonment flag and abandoned cart totals."""
    return outputs.enriched_activity_flagged(
        tables.activity(spark, data_dir), tables.customers(spark, data_dir)
    )


def promo_segments_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare current buckets with ones that exclude failed events and use price times quantity."""
    corrected_rules = CartRules(include_failed=False, valuation=Valuation.EXTENDED)
    return outputs.compare_rules(tables.activity(spark, data_dir), corrected_rules)


def open_carts_across_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the carts not cleared by a purchase on any day."""
    return outputs.open_carts(tables.activity(spark, data_dir))


def trend_cart_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the trend job's cart totals to CSV and read them back."""
    export_path = new_folder_path(spark, "totals")
    totals = carts.cart_totals(tables.activity(spark, data_dir), DAILY_TREND)
    published.write_totals_csv(totals, export_path)
    return published.read_totals_csv(spark, export_path)


def _publish_analytics(spark: SparkSession, data_dir: str, view_name: str) -> str:
    root = new_folder_path(spark, "analytics")
    published.write_days(enriched_activity(spark, data_dir), root)
    published.create_view(spark, view_name, root, schema=schemas.ENRICHED)
    return view_name


def published_output_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the analytics table and run the main dashboard query against its files."""
    return dashboard.query_region_daily_metrics(
        spark, _publish_analytics(spark, data_dir, "cart_analytics")
    )


def published_output_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the analytics table and return ten arbitrary rows from its files."""
    return published.preview(
        spark, _publish_analytics(spark, data_dir, "cart_analytics_preview")
    )


def _reprocess_archive(
    spark: SparkSession, data_dir: str, output: DailyOutput
) -> DataFrame:
    lake = restore_lake(spark, data_dir)
    run_daily_job(spark, lake, [output], list_raw_days(spark, lake))
    return output.read(spark, lake)


def promotion_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the promotion job for every day in the raw file archive."""
    return _reprocess_archive(spark, data_dir, PROMOTION)


def trend_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trend job for every day in the raw file archive."""
    return _reprocess_archive(spark, data_dir, TREND)


def daily_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both outputs in one pass over the archive and return daily input/output counts."""
    lake = restore_lake(spark, data_dir)
    reports = run_daily_job(spark, lake, days=list_raw_days(spark, lake))
    return report_table(spark, reports).where(col("files") > 0).drop("run_status")


def daily_backfill_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the archived days in two runs, the second resuming where the first stopped.

    Returns the ledger entries for days that had input files or failed.
    """
    lake = restore_lake(spark, data_dir)
    if days := list_raw_days(spark, lake):
        backfill.run_backfill(spark, lake, last=days[(len(days) - 1) // 2], retries=0)
    backfill.run_backfill(spark, lake)
    return backfill.read_ledger(spark, lake).where(
        (col("files") > 0) | (col("run_status") == FAILED)
    )


def customer_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current customer profile table with incremental upserts in arrival order."""
    table = CustomerTable(spark, new_folder_path(spark, "customers"))
    arrival_date = col("landed_at").cast("date")
    for batch in tables.split_in_order(
        tables.customers(spark, data_dir), arrival_date, _NUM_LOADS
    ):
        table.merge(batch)
    return table.read()


def activity_dedup_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the deduplicated event table with incremental merges in batch date order."""
    table = EventTable(spark, new_folder_path(spark, "events"))
    events = tables.activity(spark, data_dir)
    for batch in tables.split_in_order(events, col("batch_date"), _NUM_LOADS):
        table.merge(batch)
    return table.read()


def lake_insights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived raw files and write the reports by region, day and error."""
    arrivals = tables.read_archived_customer_files(spark, data_dir)
    return insights.run_insights(
        spark, restore_lake(spark, data_dir), arrivals=arrivals
    )


def promotion_code_ledger(
    spark: SparkSession, data_dir: str, ledger_path: str | None = None
) -> DataFrame:
    """Issue a promo code per offer and match it to later orders, in two incremental batches."""
    ledger = CodeLedger(spark, ledger_path or new_folder_path(spark, "codes"))
    for batch in tables.split_in_order(
        tables.activity(spark, data_dir), col("batch_date"), 2
    ):
        ledger.update(batch, tables.customers(spark, data_dir))
    return ledger.read()
