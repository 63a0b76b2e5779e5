"""Incident detection: checkout failure spikes, stockouts and suspected bot activity."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from cartwake.functions.events import (
    is_checkout,
    is_failure,
    is_out_of_stock,
    is_successful_add,
    is_timed,
    is_type,
)
from cartwake.functions.measures import null_as_false, alias_columns, one_if, total
from cartwake.functions.times import time_bucket_start, time_bucket
from cartwake.operators.carts import DAILY
from cartwake.operators.ordered import (
    as_of_join,
    previous,
    running_sum,
    with_ordered_windows,
)
from cartwake.operators.skew import salted_join
from cartwake.operators.timelines import TIME_ORDER
from cartwake.workspace import materialize

_HOUR = timedelta(hours=1)
_RAPID_EVENT_WINDOW = timedelta(minutes=1)
_FAILED_LOGIN_WINDOW = timedelta(minutes=10)


def detect_failure_spikes(
    events: DataFrame,
    baseline_hours: int = 24,
    spike_factor: int = 2,
    min_failures: int = 3,
) -> DataFrame:
    """Compute hourly checkout failure rates and flag those over ``spike_factor`` times baseline."""
    hourly_counts = (
        events.where(is_checkout() & is_timed())
        .groupBy(time_bucket(col("event_ts"), _HOUR).alias("hour"))
        .agg(*alias_columns(attempts=count("*"), failures=count_if(is_failure())))
    )
    baseline_window = Window.orderBy("hour").rangeBetween(-baseline_hours, -1)
    attempts = col("attempts")
    failures = col("failures")
    past_attempts = F.sum(attempts).over(baseline_window)
    past_failures = F.sum(failures).over(baseline_window)
    # Cross-multiply the rates so that rounding errors cannot push one over the threshold.
    decimal_type = "decimal(18,0)"
    exceeds_threshold = (
        failures.cast(decimal_type) * past_attempts
        > past_failures.cast(decimal_type) * attempts * spike_factor
    )
    return hourly_counts.select(
        time_bucket_start(col("hour"), _HOUR).alias("hour_start"),
        attempts,
        failures,
        *alias_columns(
            failure_rate=failures / attempts,
            baseline_rate=past_failures / past_attempts,
            is_spike=null_as_false((failures >= min_failures) & exceeds_threshold),
        ),
    )


def detect_stockouts(
    events: DataFrame, max_gap: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return stockout episodes per product, with lost demand and the next successful add's time."""
    product_events = events.where(is_timed() & col("product_id").isNotNull())
    exceeds_max_gap = col("event_ts") > col("previous_ts") + lit(max_gap)
    stockout_events = with_ordered_windows(
        product_events.where(is_out_of_stock()),
        ["product_id"],
        TIME_ORDER,
        {"previous_ts": previous(col("event_ts"))},
        {"episode": running_sum(one_if(exceeds_max_gap))},
    )
    measures = {
        "started_at": F.min("event_ts"),
        "ended_at": F.max("event_ts"),
        "failures": count("*"),
        "users": count_distinct("user_id"),
        "lost_units": total("quantity"),
        "lost_value": total(col("quantity") * col("cart_price")).cast("double"),
    }
    episodes = stockout_events.groupBy("product_id", "episode").agg(
        *alias_columns(
            **measures, event_ts=F.max("event_ts"), event_seq=F.max("event_seq")
        )
    )
    successful_adds = product_events.where(is_successful_add())
    restocked = as_of_join(
        materialize(episodes),
        successful_adds,
        ["product_id"],
        TIME_ORDER,
        col("event_ts"),
        "after",
    )
    return restocked.select("product_id", *measures, col("match").alias("back_at"))


def detect_suspicious_days(
    events: DataFrame, min_events: int = 20, min_failed_logins: int = 5
) -> DataFrame:
    """Find user-days that reach ``min_events`` in one minute or ``min_failed_logins`` in ten.

    Peak sliding-window counts use a sweep line: each event adds +1 at its timestamp and -1 one
    window length later, and the peak is the maximum running sum. User-days whose totals are below
    both thresholds are filtered out first.
    """
    timed_events = events.where(is_timed() & col("user_id").isNotNull())
    is_failed_login = is_type("login") & is_failure()
    candidate_days = (
        timed_events.groupBy(DAILY.cart_key)
        .agg(
            *alias_columns(
                event_count=count("*"), failed_logins=count_if(is_failed_login)
            )
        )
        .where(
            (col("event_count") >= min_events)
            | (col("failed_logins") >= min_failed_logins)
        )
    )

    def build_delta(offset: timedelta, event_delta: int, login_delta: Column) -> Column:
        delta_ts = col("event_ts") + lit(offset)
        return struct(
            *alias_columns(
                at=delta_ts, by_events=lit(event_delta), by_logins=login_delta
            )
        )

    def explode_deltas(df: DataFrame) -> DataFrame:
        window_start = build_delta(timedelta(0), 1, one_if(is_failed_login))
        event_window_end = build_delta(_RAPID_EVENT_WINDOW, -1, lit(0))
        login_window_end = build_delta(_FAILED_LOGIN_WINDOW, 0, lit(-1))
        deltas = when(
            is_failed_login, array(window_start, event_window_end, login_window_end)
        )
        return df.select(
            "*", inline(deltas.otherwise(array(window_start, event_window_end)))
        )

    # Breaking ties on ``by_events`` applies decrements first, so the window end is exclusive.
    running_counts = with_ordered_windows(
        explode_deltas(salted_join(timed_events, candidate_days, DAILY.cart_key)),
        DAILY.cart_key,
        ["at", "by_events", "event_seq"],
        {
            "events": running_sum(col("by_events")),
            "logins": running_sum(col("by_logins")),
        },
        sample_from=explode_deltas(timed_events),
    )
    peaks = alias_columns(
        peak_events_1m=F.max("events"),
        peak_failed_logins_10m=F.max("logins"),
        is_rapid=F.max("events") >= min_events,
        is_login_burst=F.max("logins") >= min_failed_logins,
    )
    daily_peaks = running_counts.groupBy(*DAILY.cart_key, "event_count").agg(*peaks)
    return daily_peaks.where(col("is_rapid") | col("is_login_burst"))
