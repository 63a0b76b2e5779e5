"""Approximate reports computed from bounded-size sketches."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from cartwake.functions.events import is_cart_event
from cartwake.functions.measures import alias_columns
from cartwake.operators import carts
from cartwake.operators.skew import max_chunks, skew_join
from cartwake.workspace import materialize

# k = 2**14 keeps the standard error below 1% for both HyperLogLog and theta sketches.
_SKETCH_LG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_AUDIENCES = ("shoppers", "abandoners")


def daily_audience_sketches(events: DataFrame) -> DataFrame:
    """Build daily HyperLogLog sketches of ``shoppers`` and ``abandoners``, each at most 16 KB."""
    # Hash the ID because the sketch ignores empty strings, which are valid user IDs.
    user_hash = when(col("user_id").isNotNull(), xxhash64("user_id"))
    members = {
        "shoppers": user_hash,
        "abandoners": when(col("is_abandoned"), user_hash),
    }
    sketches = [
        hll_sketch_agg(members[name], _SKETCH_LG_K).alias(name) for name in _AUDIENCES
    ]
    return carts.user_days(events).groupBy("batch_date").agg(*sketches)


def _audience_estimates() -> list[Column]:
    return [hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in _AUDIENCES]


def audience_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct shoppers and abandoners in an inclusive date range from daily sketches."""
    return sketches.where(col("batch_date").between(start_date, end_date)).agg(
        *_audience_estimates()
    )


def rolling_audiences(
    sketches: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Estimate distinct shoppers and abandoners over rolling windows ending on each sketch date."""
    age = col("age")
    return (
        sketches.withColumn("window_days", explode(lit(list(window_days))))
        .withColumn("age", explode(sequence(lit(0), col("window_days") - 1)))
        .groupBy(date_add("batch_date", age).alias("batch_date"), "window_days")
        .agg(*_audience_estimates(), F.min(age).alias("age"))
        .where(age == 0)
        .drop("age")
    )


def cart_value_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (25, 50, 90, 99)
) -> DataFrame:
    """Compute the daily abandoned cart count and approximate percentiles of cart value."""
    fractions = [percentile / 100 for percentile in percentiles]
    cart_value = col("total_cart_price").cast("double")
    quantiles = percentile_approx(cart_value, fractions, _QUANTILE_ACCURACY)
    columns = [
        quantiles[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]
    carts_by_day = carts.cart_totals(events).groupBy("batch_date")
    return carts_by_day.agg(F.count("*").alias("carts"), *columns)


def heavy_hitters(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find users and products in at least ``min_share`` of cart events where that ID is non-null.

    The first pass (Misra-Gries) uses a fixed number of counters and has no false negatives. The
    second pass counts only those candidates to remove false positives.
    """
    dimension_cols = {"user": "user_id", "product": "product_id"}
    cart_events = events.where(is_cart_event())
    candidates = cart_events.freqItems(
        list(dimension_cols.values()), min_share / 2
    ).first()
    items = [
        struct(
            lit(dimension).alias("dimension"),
            col(column).isNotNull().alias("is_item"),
            when(col(column).isin(candidate_ids), col(column)).alias("item_id"),
        )
        for (dimension, column), candidate_ids in zip(
            dimension_cols.items(), candidates, strict=True
        )
    ]
    count = col("estimated_events")
    return (
        cart_events.select(inline(array(*items)))
        .where("is_item")
        .groupBy("dimension", "item_id")
        .agg(F.count("*").alias("estimated_events"))
        .withColumn("share", count / F.sum(count).over(Window.partitionBy("dimension")))
        .where(col("item_id").isNotNull() & (col("share") >= min_share))
        .drop("share")
    )


def category_overlap(events: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of the abandoners in each pair of categories.

    Each audience is aggregated into one theta sketch, so the self-join is over categories rather
    than users. Category names are paired first, with salting to spread the work across tasks, and
    the sketches are joined on afterward.
    """
    audiences = materialize(
        carts.abandoned_events(events)
        .dropna(subset=["user_id", "category"])
        .groupBy("category")
        .agg(theta_sketch_agg(xxhash64("user_id"), _SKETCH_LG_K).alias("users"))
    )
    num_salts = max_chunks(events.sparkSession)
    left, right = (
        audiences.select(col("category").alias(f"category_{s}")) for s in "ab"
    )
    salted_left = left.withColumn("piece", pmod(F.hash("category_a"), lit(num_salts)))
    replicated_right = right.withColumn(
        "piece", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    pairs = salted_left.repartition(num_salts, "piece").join(
        replicated_right.hint("shuffle_hash"), "piece"
    )
    pairs = pairs.where("category_a < category_b")
    for side in "ab":
        sketches = audiences.toDF(f"category_{side}", f"users_{side}")
        pairs = skew_join(pairs, sketches, [f"category_{side}"])
    union_size = theta_sketch_estimate(theta_union("users_a", "users_b", _SKETCH_LG_K))
    intersection_size = theta_sketch_estimate(theta_intersection("users_a", "users_b"))
    sizes = alias_columns(
        either_users=union_size, both_users=least(intersection_size, union_size)
    )
    return pairs.select("category_a", "category_b", *sizes)
