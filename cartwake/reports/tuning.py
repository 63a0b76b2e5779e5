"""Parameter sweeps and uplift analysis for the promotion."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    datediff,
    explode,
    grouping,
    lit,
    min_by,
    sqrt,
    when,
)

from cartwake.functions.events import is_cart_event, is_checkout, is_timed, last_day
from cartwake.functions.measures import null_as_false, alias_columns, total
from cartwake.functions.offers import BUCKET_5, BUCKET_10, NOT_ELIGIBLE, discount
from cartwake.functions.times import seconds_between
from cartwake.operators import carts
from cartwake.operators.ordered import following, with_ordered_windows
from cartwake.plans.outputs import daily_offers, with_offer
from cartwake.reports.promotions import days_to_purchase

_Z_95 = 1.96


def sweep_bucket_limit(
    events: DataFrame, limits: Sequence[int] = (50, 75, 100, 150, 200, 300, 500)
) -> DataFrame:
    """Compute offer counts, discount cost and cost change for each upper limit of the 5% bucket."""
    cart_value = col("total_cart_price")
    bucket = col("bucket")
    cost = discount(cart_value, bucket)
    measures = alias_columns(
        bucket5_offers=count_if(bucket == BUCKET_5),
        bucket10_offers=count_if(bucket == BUCKET_10),
        discount=total(cost).cast("double"),
        discount_change=total(cost - col("cost_today")).cast("double"),
    )
    return (
        daily_offers(events)
        .withColumn("cost_today", discount(cart_value, col("price_bucket")))
        .withColumn("bucket_limit", explode(lit(sorted(set(limits)))))
        .withColumn(
            "bucket",
            when(cart_value <= col("bucket_limit"), BUCKET_5).otherwise(BUCKET_10),
        )
        .groupBy("bucket_limit")
        .agg(*measures)
    )


def sweep_reminder_delay(
    events: DataFrame, delay_minutes: Sequence[int] = (1, 5, 15, 30, 60, 240, 1440)
) -> DataFrame:
    """Count total and needless idle-cart reminders for each candidate delay.

    A reminder is needless if the user has a cart event or purchase anyway within an hour after
    it would have been sent.
    """
    events_with_next_ts = with_ordered_windows(
        events.where(carts.shapes_carts() & is_timed()).withColumn(
            "pays", is_checkout()
        ),
        ["user_id"],
        ["event_ts", "pays", "event_seq"],
        {"next_ts": following(col("event_ts"))},
    )
    idle_minutes = col("pause_minutes")
    delay = col("delay_minutes")
    minutes_to_next_event = ceil(seconds_between(col("event_ts"), col("next_ts")) / 60)
    needless_count = total("count", where=idle_minutes <= delay + 60)
    measures = alias_columns(
        reminders=F.sum("count"),
        needless=needless_count,
        needless_share=needless_count / F.sum("count"),
    )
    return (
        events_with_next_ts.where(is_cart_event())
        .groupBy(minutes_to_next_event.alias("pause_minutes"))
        .count()
        .withColumn("delay_minutes", explode(lit(sorted(set(delay_minutes)))))
        .where(~null_as_false(idle_minutes <= delay))
        .groupBy(delay)
        .agg(*measures)
    )


def uplift(
    events: DataFrame, assignments: DataFrame, within_days: int = 7
) -> DataFrame:
    """Compute the conversion uplift of offers over the holdout group, by region and overall.

    Each user counts once, and converts if they purchase within ``within_days`` of their first
    offer-eligible cart. The holdout group receives no offers. Users with no eligible cart or an
    incomplete conversion window are excluded. ``uplift`` is the difference between the two
    conversion rates and is reported with its 95% confidence interval.

    Args:
        events: The activity log.
        assignments: One row per user with ``user_id``, ``region`` and ``is_holdout``.
        within_days: Length of the conversion window in days.
    """
    is_eligible = col("price_bucket") != NOT_ELIGIBLE
    first_carts = (
        with_offer(carts.summarize_carts(events.where(carts.shapes_carts())))
        .withColumn("bought", null_as_false(days_to_purchase() <= within_days))
        .where(is_eligible & (datediff(last_day(events), "batch_date") >= within_days))
        .groupBy("user_id")
        .agg(min_by("bought", "batch_date").cast("double").alias("bought"))
    )
    treatment_outcome = when(~col("is_holdout"), col("bought"))
    holdout_outcome = when(col("is_holdout"), col("bought"))

    def estimate_rate_variance(outcome: Column) -> Column:
        # Add one success and one failure (Agresti-Caffo) to avoid zero variance in small groups.
        sample_size = count(outcome) + 2
        rate = (F.sum(outcome) + 1) / sample_size
        return rate * (1 - rate) / sample_size

    rate_diff = avg(treatment_outcome) - avg(holdout_outcome)
    margin = _Z_95 * sqrt(
        estimate_rate_variance(treatment_outcome)
        + estimate_rate_variance(holdout_outcome)
    )
    measures = alias_columns(
        is_overall=grouping("region") == 1,
        offered_users=count(treatment_outcome),
        holdout_users=count(holdout_outcome),
        offered_rate=avg(treatment_outcome),
        holdout_rate=avg(holdout_outcome),
        uplift=rate_diff,
        uplift_low=rate_diff - margin,
        uplift_high=rate_diff + margin,
    )
    return first_carts.join(assignments, "user_id").rollup("region").agg(*measures)
