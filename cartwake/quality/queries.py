"""Data quality checks exposed as named queries over the tables in a data directory.

Violations are written to ``output_dir``, which defaults to a new shared directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, to_date

from cartwake.quality import delivery, files, rules
from cartwake.sources.archive import restore_lake
from cartwake.sources.tables import (
    activity,
    read_archived_activity_lines,
    read_archived_customer_files,
    customers,
    products,
    receipts,
)
from cartwake.workspace import stored


def validate_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store events that fail schema validation and count violations per day and rule."""
    events = activity(spark, data_dir)
    invalid_events = stored(
        rules.offending_events(events), "offending_events", output_dir
    )
    return rules.count_event_violations(invalid_events, events)


def validate_references(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store IDs that fail integrity or customer record checks and count violations per rule."""
    invalid_ids = rules.offending_ids(
        activity(spark, data_dir), customers(spark, data_dir), products(spark, data_dir)
    )
    return rules.count_integrity_violations(
        stored(invalid_ids, "offending_ids", output_dir)
    )


def batch_receipt_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's landed row count with the count reported by the sender."""
    return delivery.reconcile_receipts(
        receipts(spark, data_dir), activity(spark, data_dir), customers(spark, data_dir)
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each daily partition's share of events from other dates, and their upload lag."""
    return delivery.late_arrivals(activity(spark, data_dir), receipts(spark, data_dir))


def offers_changed_by_redelivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offers inflated or suppressed by duplicate events, with the discount difference."""
    return delivery.offers_changed_by_duplicates(activity(spark, data_dir))


def lake_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived files and report whether each is loaded, rejected or misplaced."""
    lines = read_archived_activity_lines(spark, data_dir)
    customer_files = read_archived_customer_files(spark, data_dir)
    inventory = lines.select(
        lit(files.ACTIVITY_DATASET).alias("dataset"), "source_file"
    ).union(customer_files.select(lit(files.CUSTOMER_DATASET), "source_file"))
    return files.audit_files(spark, restore_lake(spark, data_dir), inventory).files


def raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types in the archived raw JSON for each day."""
    lines = read_archived_activity_lines(spark, data_dir).withColumnRenamed(
        "line_text", "value"
    )
    customer_files = read_archived_customer_files(spark, data_dir).withColumnRenamed(
        "file_text", "value"
    )
    return files.schema_drift(
        lines, customer_files.withColumn("batch_date", to_date("landed_at"))
    )
