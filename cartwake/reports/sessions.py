"""Session and checkout reports."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from cartwake.functions.events import (
    first_event_time,
    is_cart_event,
    is_checkout,
    is_failure,
    is_success,
    is_successful_add,
    is_successful_checkout,
    is_timed,
    last_event_time,
)
from cartwake.functions.measures import (
    null_as_false,
    alias_columns,
    one_if,
    null_as_zero,
)
from cartwake.functions.times import seconds_between
from cartwake.operators import carts
from cartwake.operators.carts import Basis, CartRules, Valuation
from cartwake.operators.dimensions import with_profile
from cartwake.operators.ordered import following, with_ordered_windows
from cartwake.operators.timelines import TIME_ORDER, first_deliveries
from cartwake.workspace import materialize

_ORDER_COLUMNS = ("event_seq", "user_id", "order_id", "item_count", "cart_total_amount")
_PER_ORDER_RULES = CartRules(
    scope=("checkout_seq",), basis=Basis.ALL, valuation=Valuation.EXTENDED
)


def summary(events: DataFrame) -> DataFrame:
    """Return one row per ``session_id`` with its time range, activity counts and outcome."""
    outcome = (
        when(bool_or(is_successful_checkout()), "ordered")
        .when(bool_or(is_checkout()), "checkout_lost")
        .when(bool_or(is_cart_event()), "cart_only")
        .otherwise("no_cart")
    )
    measures = alias_columns(
        user_id=F.min("user_id"),
        started_at=F.min("event_ts"),
        ended_at=F.max("event_ts"),
        event_count=count("*"),
        cart_events=count_if(is_cart_event()),
        failures=count_if(is_failure()),
        outcome=outcome,
        exit_type=max_by("activity_type", when(is_timed(), struct(*TIME_ORDER))),
    )
    sessions = (
        events.where(col("session_id").isNotNull()).groupBy("session_id").agg(*measures)
    )
    activity_cols = [
        "user_id",
        "started_at",
        "ended_at",
        "event_count",
        "cart_events",
        "products",
    ]
    return with_product_count(sessions, events).select(
        "session_id", *activity_cols, "failures", "outcome", "exit_type"
    )


def with_product_count(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Add a ``products`` column with each session's distinct product count.

    Computing it separately shuffles only two columns. Combining it with the other aggregates would
    make Spark shuffle all of them once per product.
    """
    session_products = (
        events.where(is_cart_event())
        .select("session_id", "product_id")
        .dropna()
        .distinct()
    )
    counts = session_products.groupBy("session_id").agg(count("*").alias("products"))
    return sessions.join(counts, "session_id", "left").fillna({"products": 0})


def funnel(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Count sessions at each funnel stage (add, checkout, order) by start date and device."""
    first_add_ts = first_event_time(is_successful_add())
    stages = {
        "sessions": lit(1),
        "added": one_if(first_add_ts.isNotNull()),
        "attempted": one_if(last_event_time(is_checkout()) >= first_add_ts),
        "ordered": one_if(last_event_time(is_successful_checkout()) >= first_add_ts),
    }
    sessions = (
        events.dropna(subset=["event_ts", "user_id", "session_id"])
        .groupBy("user_id", "session_id")
        .agg(*alias_columns(start_date=F.min("event_ts").cast("date"), **stages))
    )
    stage_totals = [F.sum(stage).alias(stage) for stage in stages]
    # Pre-aggregate by user and day so that accounts with many sessions do not skew the join.
    user_days = sessions.groupBy("user_id", "start_date").agg(*stage_totals)
    return (
        with_profile(user_days, customers, "device_type", how="left")
        .groupBy("start_date", "device_type")
        .agg(*stage_totals)
        .withColumn("conversion", try_divide("ordered", "added"))
    )


def checkout_retries(
    events: DataFrame, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Summarize retries within ``max_gap`` of a failed checkout, by payment method and error.

    Checkouts are deduplicated first so that a redelivered event is not counted as a retry.
    """
    checkouts = events.where(is_checkout() & is_timed() & col("user_id").isNotNull())
    attempts = with_ordered_windows(
        first_deliveries(checkouts),
        ["user_id"],
        TIME_ORDER,
        {"next": following(struct("event_ts", "status", "payment_method"))},
        sample_from=checkouts,
    )
    is_retried = col("next.event_ts") <= col("event_ts") + lit(max_gap)
    retry_seconds = when(
        is_retried, seconds_between(col("event_ts"), col("next.event_ts"))
    )
    switched_method = ~col("next.payment_method").eqNullSafe(col("payment_method"))
    measures = alias_columns(
        failures=count("*"),
        retried=count_if(is_retried),
        retry_succeeded=count_if(is_retried & (col("next.status") == "success")),
        switched=count_if(is_retried & switched_method),
        avg_retry_seconds=try_divide(
            F.sum(retry_seconds).cast("double"), count_if(is_retried)
        ),
    )
    return (
        attempts.where(is_failure())
        .groupBy("payment_method", "failure_reason")
        .agg(*measures)
    )


def _order_timeline(events: DataFrame) -> DataFrame:
    """Deduplicate successful events and add the ``checkout_seq`` of the user's next purchase."""
    successful_events = events.where(carts.shapes_carts() & is_success() & is_timed())
    # A cart event with the same timestamp as a checkout belongs to it, so it must sort first.
    timeline = with_ordered_windows(
        first_deliveries(successful_events).withColumn("pays", is_checkout()),
        ["user_id"],
        ["event_ts", "pays", "event_seq"],
        {"checkout_seq": following(when(is_checkout(), col("event_seq")))},
        sample_from=successful_events.withColumn("pays", is_checkout()),
    )
    cart_fields = [
        "event_ts",
        "activity_type",
        "status",
        "product_id",
        "quantity",
        "cart_price",
    ]
    return materialize(
        timeline.select("checkout_seq", "batch_date", *_ORDER_COLUMNS, *cart_fields)
    )


def _filter_purchased_cart_events(timeline: DataFrame) -> DataFrame:
    return timeline.where(is_cart_event() & col("checkout_seq").isNotNull())


def purchased_lines(events: DataFrame) -> DataFrame:
    """Return the products in the cart at each purchase, with the purchase's ``batch_date``."""
    timeline = _order_timeline(events)
    lines = carts.cart_lines(
        _filter_purchased_cart_events(timeline), _PER_ORDER_RULES
    ).where("final_quantity > 0")
    checkout_dates = timeline.where(is_checkout()).selectExpr(
        "event_seq AS checkout_seq", "batch_date"
    )
    return lines.join(checkout_dates, "checkout_seq").select(
        "batch_date", "user_id", "product_id"
    )


def reconcile_checkouts(events: DataFrame) -> DataFrame:
    """Compare each order to the cart rebuilt from successful events since the user's last order."""
    timeline = _order_timeline(events)
    rebuilt_carts = carts.cart_totals(
        _filter_purchased_cart_events(timeline), _PER_ORDER_RULES
    ).withColumnRenamed("checkout_seq", "event_seq")
    units = null_as_zero("total_quantity")
    amount = null_as_zero("total_cart_price")
    amount_diff = col("cart_total_amount") - amount
    comparison_cols = alias_columns(
        rebuilt_units=units,
        rebuilt_amount=amount.cast("double"),
        amount_gap=amount_diff.cast("double"),
        is_match=null_as_false((amount_diff == 0) & (col("item_count") == units)),
    )
    purchases = timeline.where(is_checkout())
    return purchases.join(rebuilt_carts, ["event_seq", "user_id"], "left").select(
        *_ORDER_COLUMNS, *comparison_cols
    )
