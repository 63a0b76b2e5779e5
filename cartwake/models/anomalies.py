"""Session anomaly scoring, to catch bots and discount farming that fixed rules miss.

A session's surprisal for a signal is the negative log of the fraction of sessions at or above its
level, and its score is the sum over all signals (based on ECOD; Li et al., 2022). The method needs
no labels or tuning, is robust to outliers, and identifies the signal that contributed most.
"""

import math
from collections import defaultdict
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    lit,
    log2,
    percentile_approx,
    when,
)

from cartwake.functions.events import (
    is_add,
    is_cart_event,
    is_checkout,
    is_failure,
    is_success,
    is_successful_checkout,
    is_type,
)
from cartwake.functions.measures import (
    null_as_false,
    alias_columns,
    null_as_zero,
    total,
)
from cartwake.functions.times import seconds_between
from cartwake.operators.skew import skew_join
from cartwake.reports.sessions import with_product_count
from cartwake.workspace import materialize

SIGNALS = (
    "event_count",
    "events_per_minute",
    "products",
    "failed_logins",
    "cart_errors",
    "lost_checkouts",
    "largest_quantity",
    "unpaid_value",
    "user_sessions_that_day",
)

# Signals are binned on a logarithmic scale, so that a histogram has a few hundred bins at most.
_BINS_PER_DOUBLING = 4


def session_signals(events: DataFrame) -> DataFrame:
    """Return one row per session with its user, earliest batch date and :data:`SIGNALS`."""
    minutes = (
        null_as_zero(
            seconds_between(F.min("event_ts"), F.max("event_ts")).cast("double")
        )
        / 60
    )
    added_value = total(col("quantity") * col("cart_price"), where=is_add()).cast(
        "double"
    )
    measures = alias_columns(
        user_id=F.min("user_id"),
        batch_date=F.min("batch_date"),
        event_count=F.count("*"),
        events_per_minute=F.count("event_ts") / (minutes + 1),
        failed_logins=count_if(is_type("login") & is_failure()),
        cart_errors=count_if(is_cart_event() & is_failure()),
        lost_checkouts=count_if(is_checkout() & ~null_as_false(is_success())),
        largest_quantity=null_as_zero(F.max("quantity")),
        unpaid_value=when(bool_or(is_successful_checkout()), 0.0).otherwise(
            added_value
        ),
    )
    sessions = (
        events.where(col("session_id").isNotNull()).groupBy("session_id").agg(*measures)
    )
    sessions = materialize(with_product_count(sessions, events))
    join_keys = ["user_id", "batch_date"]
    daily_counts = sessions.groupBy(join_keys).agg(
        F.count("*").alias("user_sessions_that_day")
    )
    return skew_join(sessions, daily_counts, join_keys, "left").fillna(
        {"user_sessions_that_day": 1}
    )


def _log_bin(signal: str) -> Column:
    value = greatest(col(signal).cast("double"), lit(0.0))
    return floor(_BINS_PER_DOUBLING * log2(value + 1)).cast("int")


def _fit_surprisal_scores(sessions: DataFrame) -> dict[str, Column]:
    """Build a surprisal expression for each signal from histograms computed in a single pass."""
    binned = sessions.select([_log_bin(signal).alias(signal) for signal in SIGNALS])
    counts = (
        binned.unpivot([], list(SIGNALS), "signal", "bin")
        .groupBy("signal", "bin")
        .count()
    )
    histograms = defaultdict(dict)
    for signal, bin_index, count in counts.collect():
        histograms[signal][bin_index] = count

    def build_surprisal(signal: str) -> Column:
        histogram = histograms[signal] or {0: 1}
        tail_counts = [
            sum(count for bin_index, count in histogram.items() if bin_index >= min_bin)
            for min_bin in range(max(histogram) + 1)
        ]
        return lit([math.log(tail_counts[0] / count) for count in tail_counts])[
            _log_bin(signal)
        ]

    return {signal: build_surprisal(signal) for signal in SIGNALS}


def score_sessions(events: DataFrame, contamination: float = 0.01) -> DataFrame:
    """Return each session's signals, ``anomaly_score`` and ``top_signal``.

    ``is_anomalous`` flags approximately the top ``contamination`` fraction of sessions by score.
    """
    sessions = materialize(session_signals(events))
    surprisal_cols = {signal: f"_surprise_{signal}" for signal in SIGNALS}
    surprisal_exprs = _fit_surprisal_scores(sessions)
    scored = sessions.withColumns(
        {surprisal_cols[signal]: surprisal_exprs[signal] for signal in SIGNALS}
    )
    scored = scored.withColumn(
        "anomaly_score", reduce(add, map(col, surprisal_cols.values()))
    )
    score = col("anomaly_score")
    threshold = scored.agg(percentile_approx(score, 1 - contamination)).first()[0]
    max_surprisal = greatest(*surprisal_cols.values())
    top_signal = coalesce(
        *[when(col(surprisal_cols[name]) == max_surprisal, name) for name in SIGNALS]
    )
    anomaly_cols = alias_columns(
        is_anomalous=null_as_false(score > lit(threshold)),
        top_signal=when(score > 0, top_signal),
    )
    return scored.select(
        "session_id", "user_id", "batch_date", score, *anomaly_cols, *SIGNALS
    )
