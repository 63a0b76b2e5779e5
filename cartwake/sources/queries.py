"""Named queries that run the readers and writers on the tables in a data directory.

Each query writes to a new lake in the shared directory and returns the data read back from it.
"""

from pyspark.sql import DataFrame, SparkSession

from cartwake.schemas import CUSTOMER_FIELDS, EVENT_FIELDS
from cartwake.sources import archive, landing, raw, tables, uploads
from cartwake.sources.lake import Lake
from cartwake.workspace import new_folder_path


def load_activity_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived activity files and read them into typed events."""
    lake = Lake(new_folder_path(spark, "lake"))
    archive.restore_activity_files(
        tables.read_archived_activity_lines(spark, data_dir), lake
    )
    return raw.load_activity(spark, lake).events.select(
        "batch_date", "source_file", *EVENT_FIELDS
    )


def load_customer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived customer files and read them into one DataFrame."""
    lake = Lake(new_folder_path(spark, "lake"))
    archive.restore_customer_files(
        tables.read_archived_customer_files(spark, data_dir), lake
    )
    return raw.load_customers(spark, lake)


def land_activity_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all events as JSON Lines by batch date, and read them back as the daily jobs do."""
    lake = Lake(new_folder_path(spark, "lake"))
    landing.land_activity(tables.activity(spark, data_dir), lake)
    return raw.scan_activity(spark, lake).select("batch_date", *EVENT_FIELDS)


def land_customer_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all customer records as JSON arrays, and read them back as the daily jobs do."""
    lake = Lake(new_folder_path(spark, "lake"))
    landing.land_customers(tables.customers(spark, data_dir), lake)
    records = raw.load_customers(spark, lake, strict=True)
    return records.select(*CUSTOMER_FIELDS)


def batch_upload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload all events and customers in batches, and reconcile receipts with the landed data."""
    lake = Lake(new_folder_path(spark, "lake"))
    events = tables.activity(spark, data_dir)
    customers = tables.customers(spark, data_dir)
    reconciled_df = uploads.reconcile_receipts(
        uploads.upload_batches(events, customers, lake), lake
    )
    receipt_cols = [
        "cart_log_path",
        "customer_master_path",
        "active_log_count",
        "master_count",
    ]
    landed_cols = [
        "landed_events",
        "landed_customers",
        "first_event_ts",
        "last_event_ts",
    ]
    return reconciled_df.select(
        "batch_date", "batch_no", "batch_id", "status_code", *receipt_cols, *landed_cols
    )
