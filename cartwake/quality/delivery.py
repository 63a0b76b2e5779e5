"""Completeness, timeliness and duplicate checks for data uploaded by the sender."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, when

from cartwake.functions.events import is_successful_checkout
from cartwake.functions.measures import alias_columns, null_as_zero
from cartwake.functions.offers import NOT_ELIGIBLE, discount
from cartwake.functions.times import seconds_between
from cartwake.operators.carts import CART_FIELDS, DAILY, shapes_carts
from cartwake.operators.timelines import first_deliveries
from cartwake.plans.outputs import daily_offers
from cartwake.schemas import UPLOAD_SENT
from cartwake.workspace import materialize


def _filter_sent_receipts(receipts: DataFrame) -> DataFrame:
    return receipts.where(col("status_code") == UPLOAD_SENT)


def reconcile_receipts(
    receipts: DataFrame, events: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compare reported and landed row counts for every file that has a receipt or has landed."""
    activity_receipts = _filter_sent_receipts(receipts).select(
        "cart_log_path", "active_log_count"
    )
    customer_receipts = _filter_sent_receipts(receipts).select(
        "customer_master_path", "master_count"
    )
    return _reconcile("activity", activity_receipts, events).unionByName(
        _reconcile("customers", customer_receipts, customers)
    )


def _reconcile(dataset: str, receipts: DataFrame, landed_df: DataFrame) -> DataFrame:
    expected_counts = (
        receipts.toDF("source_file", "claim")
        .dropna(subset="source_file")
        .groupBy("source_file")
        .agg(*alias_columns(claimed_rows=F.max("claim"), receipts=count("*")))
    )
    expected = col("claimed_rows")
    actual = null_as_zero("count")
    verdict = (
        when(col("receipts").isNull(), "no_receipt")
        .when(expected.isNull(), "no_claim")
        .when(actual == expected, "ok")
        .when(actual == 0, "missing")
        .when(actual < expected, "short")
        .otherwise("extra")
    )
    return expected_counts.join(
        landed_df.groupBy("source_file").count(), "source_file", "full"
    ).select(
        lit(dataset).alias("dataset"),
        "source_file",
        expected,
        *alias_columns(landed_rows=actual, verdict=verdict),
    )


def late_arrivals(events: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return event counts and the maximum upload lag by batch date and number of days late."""
    days_late = datediff("batch_date", col("event_ts").cast("date")).alias("days_late")
    per_file = events.groupBy("batch_date", days_late, "source_file").agg(
        *alias_columns(
            events=count("*"),
            purchases=count_if(is_successful_checkout()),
            oldest=F.min("event_ts"),
        )
    )
    uploads = (
        _filter_sent_receipts(receipts)
        .groupBy(col("cart_log_path").alias("source_file"))
        .agg(F.min("sent_at").alias("sent_at"))
    )
    daily_total = F.sum(F.sum("events")).over(Window.partitionBy("batch_date"))
    measures = alias_columns(
        event_count=F.sum("events"),
        day_share=F.sum("events") / daily_total,
        successful_checkouts=F.sum("purchases"),
        max_lag_seconds=F.max(seconds_between(col("oldest"), col("sent_at"))).cast(
            "double"
        ),
    )
    with_upload_time = per_file.join(uploads, "source_file", "left")
    return with_upload_time.groupBy("batch_date", "days_late").agg(*measures)


def offers_changed_by_duplicates(events: DataFrame) -> DataFrame:
    """Return the daily offers that would change if redelivered events were deduplicated.

    ``excess_discount`` is the discount with duplicates minus the discount without them.
    """

    def compute_offers(df: DataFrame, bucket_alias: str, cost_alias: str) -> DataFrame:
        discount_amount = discount(col("total_cart_price"), col("price_bucket"))
        offer_cols = [
            col("price_bucket").alias(bucket_alias),
            discount_amount.alias(cost_alias),
        ]
        return daily_offers(df).select(*DAILY.cart_key, *offer_cols)

    deduped = first_deliveries(events.where(shapes_carts()))
    deduped = materialize(deduped.select("event_seq", "batch_date", *CART_FIELDS))
    bucket_cols = ["price_bucket", "deduplicated_bucket"]
    excess = null_as_zero("cost") - null_as_zero("true_cost")
    return (
        compute_offers(events, "price_bucket", "cost")
        .join(
            compute_offers(deduped, "deduplicated_bucket", "true_cost"),
            DAILY.cart_key,
            "full",
        )
        .where(excess != 0)
        .fillna(NOT_ELIGIBLE, bucket_cols)
        .select(
            *DAILY.cart_key,
            *bucket_cols,
            excess.cast("double").alias("excess_discount"),
        )
    )
