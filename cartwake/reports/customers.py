"""Customer reports: cohort retention, RFM scores and profile history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    datediff,
    floor,
    lit,
    min_by,
    struct,
    trunc,
    when,
)

from cartwake.functions.events import is_successful_checkout, is_timed, last_day
from cartwake.functions.measures import cast_to_double, alias_columns, one_if, total
from cartwake.operators import carts
from cartwake.operators.ordered import (
    as_of_join,
    following,
    previous,
    reverse_running_sum,
    running_sum,
    with_ordered_windows,
)
from cartwake.operators.timelines import TIME_ORDER
from cartwake.schemas import CUSTOMER_FIELDS, MONEY_SUM, PROFILE_FIELDS
from cartwake.workspace import materialize

_SCORE_LEVELS = 5


def weekly_cohorts(events: DataFrame) -> DataFrame:
    """Count active users, buyers and abandoners by first-seen week and weeks since then."""
    user_weeks = (
        carts.user_days(events.where(col("user_id").isNotNull()))
        .repartition("user_id")
        .groupBy("user_id", trunc("batch_date", "week").alias("week"))
        .agg(
            *alias_columns(
                bought=bool_or("has_purchase"), abandoned=bool_or("is_abandoned")
            )
        )
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    week_no = (datediff("week", "cohort_week") / 7).cast("int")
    counts = {
        "active_users": F.count("*"),
        "buyers": count_if("bought"),
        "abandoners": count_if("abandoned"),
    }
    # Every cohort member is active in week 0, so the maximum active user count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        user_weeks.groupBy("cohort_week", week_no.alias("week_no"))
        .agg(*alias_columns(**counts))
        .select("cohort_week", "week_no", cohort_size.alias("cohort_size"), *counts)
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def value_profile(events: DataFrame) -> DataFrame:
    """Compute each buyer's recency, frequency and spend (RFM), with quintile scores from 1 to 5."""
    first_delivery_cols = [
        min_by(name, "event_seq").alias(name)
        for name in ("user_id", "batch_date", "cart_total_amount")
    ]
    measures = alias_columns(
        last_order=F.max("batch_date"),
        order_count=F.count("*"),
        spend=total("cart_total_amount"),
    )
    buyers = materialize(
        events.where(is_successful_checkout())
        .dropna(subset=["user_id", "order_id"])
        .groupBy("order_id")
        .agg(*first_delivery_cols)
        .groupBy("user_id")
        .agg(*measures)
        .withColumn("recency_days", datediff(last_day(events), "last_order"))
        .select("user_id", "recency_days", "order_count", "spend")
    )
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_count"),
        "spend_score": col("spend"),
    }
    return cast_to_double(
        buyers.withColumns(_quintile_scores(buyers, metrics)), "spend"
    )


def _quintile_scores(df: DataFrame, metrics: dict[str, Column]) -> dict[str, Column]:
    """Build a score expression per metric: 1 + floor(5 * fraction of rows with a lower value).

    Score thresholds are derived from exact ranks of the distinct values and collected to the
    driver, so applying the scores needs no sort or join.
    """
    value_counts = (
        df.select(
            [metric.cast(MONEY_SUM).alias(name) for name, metric in metrics.items()]
        )
        .unpivot([], list(metrics), "merit", "value")
        .groupBy("merit", "value")
        .count()
    )
    count = col("count")
    ranked = with_ordered_windows(
        value_counts,
        ["merit"],
        ["value"],
        {"up_to": running_sum(count), "from": reverse_running_sum(count)},
    )
    count_below = col("up_to") - count
    score = 1 + floor(_SCORE_LEVELS * count_below / (count_below + col("from")))
    thresholds = (
        ranked.groupBy("merit", score.alias("score")).agg(F.min("value")).collect()
    )
    scores = dict.fromkeys(metrics, lit(1))
    for name, level, threshold in sorted(thresholds):
        scores[name] = when(metrics[name] >= lit(threshold), level).otherwise(
            scores[name]
        )
    return scores


def profile_history(customers: DataFrame, events: DataFrame) -> DataFrame:
    """Build the SCD Type 2 profile history, with a validity period and event count per version.

    Events from before a customer's first record count toward their first version.
    """
    profile = struct(*PROFILE_FIELDS)
    is_new_version = ~profile.eqNullSafe(col("profile_before"))
    records = with_ordered_windows(
        customers.where(col("user_id").isNotNull()),
        ["user_id"],
        ["landed_at", "record_seq"],
        {"profile_before": previous(profile)},
        {
            "version_no": running_sum(one_if(is_new_version)),
            "valid_to": following(when(is_new_version, col("landed_at"))),
        },
    )
    versions = materialize(
        records.where(is_new_version).select(
            *CUSTOMER_FIELDS,
            col("version_no").cast("int"),
            col("landed_at").alias("valid_from"),
            "valid_to",
        )
    )
    changes = versions.where(col("version_no") > 1).withColumns(
        {"event_ts": col("valid_from"), "event_seq": col("version_no")}
    )
    timed_events = events.where(is_timed() & col("user_id").isNotNull()).select(
        "user_id", *TIME_ORDER
    )
    counts = (
        as_of_join(
            timed_events,
            changes,
            ["user_id"],
            TIME_ORDER,
            col("version_no"),
            "at_or_before",
        )
        .groupBy("user_id", coalesce("match", lit(1)).alias("version_no"))
        .agg(F.count("*").alias("event_count"))
    )
    history = versions.join(counts, ["user_id", "version_no"], "left").fillna(
        {"event_count": 0}
    )
    return history.select(*versions.columns, "event_count")
