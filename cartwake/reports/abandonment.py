"""Cart abandonment reports by region, time, product and cause."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    grouping,
    grouping_id,
    hour,
    row_number,
    struct,
    try_divide,
    unix_date,
    weekday,
    when,
)

from cartwake.functions.events import (
    is_abandoned_checkout,
    is_after_checkout,
    is_failure,
    is_timed,
    last_day,
)
from cartwake.functions.measures import (
    cast_to_double,
    null_as_false,
    alias_columns,
    total,
)
from cartwake.operators import carts
from cartwake.operators.carts import DAILY
from cartwake.operators.dimensions import with_profile
from cartwake.operators.skew import skew_join
from cartwake.workspace import materialize

_HOURS_PER_DAY = 24


def _abandonment_aggregates() -> dict[str, Column]:
    """Return :func:`carts.summarize_carts` aggregates shared by the region and trend reports."""
    return {
        "abandoned_carts": count_if("is_abandoned"),
        "abandoned_units": total("total_quantity"),
        "abandoned_value": total("total_cart_price"),
        "abandoned_checkouts": total("abandoned_checkouts"),
    }


def _summarize_cart_abandonment(events: DataFrame) -> DataFrame:
    """Apply :func:`carts.summarize_carts` to only the events relevant to abandonment."""
    user_abandoned_checkout = is_abandoned_checkout() & col("user_id").isNotNull()
    return carts.summarize_carts(
        events.where(carts.shapes_carts() | user_abandoned_checkout)
    )


def by_region(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Total known customers' abandoned carts, units, value and checkouts by region, with a rank."""
    measures = _abandonment_aggregates()
    per_user = (
        _summarize_cart_abandonment(events)
        .groupBy("user_id")
        .agg(*alias_columns(**measures))
    )
    per_user = (
        events.select("user_id").distinct().join(per_user, "user_id", "left").fillna(0)
    )
    per_region = (
        with_profile(per_user, customers, "region", how="inner")
        .groupBy("region")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .withColumn(
            "region_rank", F.rank().over(Window.orderBy(desc("abandoned_carts")))
        )
    )
    return cast_to_double(per_region, "abandoned_value")


def daily_trend(events: DataFrame) -> DataFrame:
    """Return abandonment totals and rate per batch date, with a 7-day average and a peak flag."""
    measures = alias_columns(carts=count_if("has_cart"), **_abandonment_aggregates())
    daily_totals = (
        _summarize_cart_abandonment(events).groupBy("batch_date").agg(*measures)
    )
    all_days = (
        events.select("batch_date")
        .distinct()
        .join(daily_totals, "batch_date", "left")
        .fillna(0)
    )
    abandoned = col("abandoned_carts")
    rolling_7d = Window.orderBy(unix_date("batch_date")).rangeBetween(-6, 0)
    return cast_to_double(all_days, "abandoned_value").withColumns(
        {
            "abandonment_rate": try_divide(abandoned, "carts"),
            "avg_7d": avg(abandoned).over(rolling_7d),
            "is_peak": abandoned == F.max(abandoned).over(Window.partitionBy()),
        }
    )


def top_failure_reasons(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the most frequent errors, with affected users and failures on abandoned-cart days."""
    error_key = ["activity_type", "failure_reason"]
    failures = events.where(is_failure()).groupBy(*DAILY.cart_key, *error_key).count()
    abandoned = carts.user_days(events.where(carts.shapes_carts())).where(
        "is_abandoned"
    )
    errors = (
        skew_join(failures, abandoned, DAILY.cart_key, "left")
        .groupBy(error_key)
        .agg(
            *alias_columns(
                failures=F.sum("count"),
                users=count_distinct("user_id"),
                on_abandoned_carts=total("count", where=col("is_abandoned")),
            )
        )
    )
    sort_order = [desc("failures"), *map(asc_nulls_last, error_key)]
    rank = row_number().over(Window.orderBy(sort_order))
    return (
        errors.orderBy(sort_order).limit(top_n).select(rank.alias("failure_rank"), "*")
    )


def activity_mix(events: DataFrame) -> DataFrame:
    """Return each event type's share of all events and each status's share within its type."""
    counts = events.groupBy("activity_type", "status").agg(
        count("*").alias("event_count")
    )
    type_total = F.sum("event_count").over(Window.partitionBy("activity_type"))
    grand_total = counts.agg(F.sum("event_count")).scalar()
    return counts.withColumns(
        {
            "type_share": type_total / grand_total,
            "status_rate": col("event_count") / type_total,
        }
    )


def dashboard_cube(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Build a cube of cart, shopper and abandonment measures by day, region and device.

    Each shopper has one region, one device and one cart per day. The distinct shopper count
    therefore equals the cart count within a day, or the count of first carts across days. This
    avoids a distinct count and lets the cube run on pre-aggregated data.
    """
    dimensions = ["batch_date", "region", "device_type"]
    first_day = F.min("batch_date").over(Window.partitionBy("user_id"))
    user_carts = (
        carts.summarize_carts(events.where(carts.shapes_carts()))
        .where("has_cart")
        .withColumn("is_first", col("batch_date") == first_day)
    )
    pre_aggregated = (
        with_profile(user_carts, customers, "region", "device_type", how="inner")
        .groupBy(dimensions)
        .agg(
            *alias_columns(
                carts=count("*"),
                first_carts=count_if("is_first"),
                **_abandonment_aggregates()
            )
        )
    )
    is_date_rollup = grouping("batch_date") == 1
    measures = {
        "carts": F.sum("carts"),
        "shoppers": when(is_date_rollup, F.sum("first_carts")).otherwise(
            F.sum("carts")
        ),
        "abandoned_carts": F.sum("abandoned_carts"),
        "abandoned_value": F.sum("abandoned_value").cast("double"),
    }
    return (
        pre_aggregated.cube(dimensions)
        .agg(*alias_columns(grouping_level=grouping_id().cast("int"), **measures))
        .select("grouping_level", *dimensions, *measures)
    )


def top_products(events: DataFrame, products: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most frequently abandoned products in each catalog category."""
    per_product = (
        carts.cart_lines(events)
        .where(col("final_quantity") > 0)
        .groupBy("product_id")
        .agg(
            *alias_columns(
                abandoned_carts=count("*"),
                abandoned_units=F.sum("final_quantity"),
                abandoned_value=F.sum("product_cart_price").cast("double"),
            )
        )
    )
    # Spark also applies the rank limit before the shuffle, so a large category is not a bottleneck.
    category_window = Window.partitionBy("category").orderBy(
        desc("abandoned_carts"), desc("abandoned_units"), "product_id"
    )
    return (
        per_product.join(
            products.select("product_id", "category"), "product_id", "left"
        )
        .withColumn("product_rank", row_number().over(category_window))
        .where(col("product_rank") <= top_n)
        .select("category", "product_rank", *per_product.columns)
    )


def by_last_error(events: DataFrame) -> DataFrame:
    """Group abandoned carts and their value by the latest error since the day's last purchase."""
    error = struct("event_ts", "event_seq", "activity_type", "failure_reason")
    abandoned = carts.summarize_carts(
        events.where(carts.shapes_carts() | is_failure()),
        error=F.max(when(is_failure() & is_timed(), error)),
    ).where("is_abandoned")
    had_error = col("error").isNotNull() & is_after_checkout(col("error.event_ts"))
    cause_cols = alias_columns(
        had_error=had_error,
        activity_type=when(had_error, col("error.activity_type")),
        failure_reason=when(had_error, col("error.failure_reason")),
    )
    measures = alias_columns(
        carts=count("*"), lost_value=total("total_cart_price").cast("double")
    )
    by_cause = materialize(abandoned.groupBy(cause_cols).agg(*measures))
    share = col("carts") / by_cause.agg(F.sum("carts")).scalar()
    return by_cause.withColumn("cart_share", share).select(
        "had_error",
        "activity_type",
        "failure_reason",
        "carts",
        "cart_share",
        "lost_value",
    )


def by_hour_of_week(events: DataFrame) -> DataFrame:
    """Return the abandonment rate for all 168 hours of the week, using each cart's last event."""
    last_cart_ts = col("last_cart_ts")
    hour_of_week = weekday(last_cart_ts.cast("date")) * _HOURS_PER_DAY + hour(
        last_cart_ts
    )
    counts = (
        carts.user_days(events.where(carts.shapes_carts()))
        .where(last_cart_ts.isNotNull())
        .groupBy(hour_of_week.alias("id"))
        .agg(*alias_columns(carts=count("*"), abandoned_carts=count_if("is_abandoned")))
    )
    hour_spine = events.sparkSession.range(0, 7 * _HOURS_PER_DAY, numPartitions=1)
    hourly_counts = hour_spine.join(counts, "id", "left").fillna(0)
    return hourly_counts.select(
        (floor(col("id") / _HOURS_PER_DAY) + 1).cast("int").alias("weekday"),
        (col("id") % _HOURS_PER_DAY).cast("int").alias("hour_of_day"),
        "carts",
        "abandoned_carts",
        try_divide("abandoned_carts", "carts").alias("abandonment_rate"),
    )


def find_abandonment_streaks(events: DataFrame, min_days: int = 2) -> DataFrame:
    """Find streaks of consecutive days on which a shopper abandoned a cart."""
    abandoned = carts.summarize_carts(
        events.where(carts.shapes_carts()), abandoned_events=count_if("abandoned")
    ).where("is_abandoned")
    # Gaps and islands: date minus row number is constant within a streak, so it serves as its key.
    row_num = row_number().over(Window.partitionBy("user_id").orderBy("batch_date"))
    measures = alias_columns(
        first_date=F.min("batch_date"),
        last_date=F.max("batch_date"),
        streak_days=count("*").cast("int"),
        abandoned_events=F.sum("abandoned_events"),
    )
    return (
        abandoned.withColumn("streak", unix_date("batch_date") - row_num)
        .groupBy("user_id", "streak")
        .agg(*measures)
        .where(col("streak_days") >= min_days)
        .withColumn("is_current", null_as_false(col("last_date") == last_day(events)))
        .drop("streak")
    )
