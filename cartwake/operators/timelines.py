"""Sessionization and cart line histories over time-ordered events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, when

from cartwake.functions.events import (
    is_add,
    is_cart_event,
    is_reset,
    is_successful_checkout,
    is_timed,
    is_type,
)
from cartwake.functions.measures import (
    null_as_false,
    alias_columns,
    one_if,
    null_as_zero,
)
from cartwake.operators.carts import DAILY, CartRules
from cartwake.operators.ordered import (
    position,
    previous,
    running_sum,
    with_ordered_windows,
)
from cartwake.schemas import EVENT_FIELDS

TIME_ORDER = ("event_ts", "event_seq")


def first_deliveries(events: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the ``event_seq`` and ``batch_date`` of the first delivery."""
    aggregates = alias_columns(
        event_seq=F.min("event_seq"), batch_date=min_by("batch_date", "event_seq")
    )
    return events.groupBy(*EVENT_FIELDS).agg(*aggregates)


def sessionize(events: DataFrame, rules: CartRules = DAILY) -> DataFrame:
    """Number each user's events (``step_no``) and sessions (``session_no``) within a period.

    A session starts at the first event, at any login, and immediately after a logout or purchase.
    The storefront's ``session_id`` is ignored. Rows without a user ID or timestamp get null numbers.
    """
    has_user_and_time = is_timed() & col("user_id").isNotNull()
    ends_session = null_as_false(is_type("logout") | is_successful_checkout())
    starts_session = coalesce("_follows_close", lit(True)) | is_type("login")
    sessionized = with_ordered_windows(
        events.where(has_user_and_time),
        ["user_id", *rules.scope],
        TIME_ORDER,
        {"step_no": position(), "_follows_close": previous(ends_session)},
        {"session_no": running_sum(one_if(starts_session))},
        reads=["activity_type", "status"],
    )
    incomplete_events = events.where(~has_user_and_time)
    return sessionized.drop("_follows_close").unionByName(
        incomplete_events, allowMissingColumns=True
    )


def line_history(events: DataFrame, rules: CartRules = DAILY) -> DataFrame:
    """Return timestamped cart events with ``step_no``, ``quantity_after`` and ``quantity_change``.

    A cart line's quantity is the running sum of added units plus a correction that is recomputed
    at each update or remove event.
    """
    quantity = null_as_zero("quantity")
    added_quantity = when(is_add(), quantity).otherwise(0)
    history = with_ordered_windows(
        events.where(is_cart_event() & is_timed()).dropna(
            subset=["user_id", "product_id"]
        ),
        ["user_id", "product_id", *rules.scope],
        TIME_ORDER,
        {"step_no": position(), "_added": running_sum(added_quantity)},
        {"_correction": previous(when(is_reset(), quantity - col("_added")))},
        reads=["activity_type", "quantity"],
    )
    quantity_before = col("_added") - added_quantity + null_as_zero("_correction")
    quantity_after = when(is_reset(), quantity).otherwise(quantity_before + quantity)
    return history.select(
        *events.columns,
        "step_no",
        *alias_columns(
            quantity_after=quantity_after,
            quantity_change=quantity_after - quantity_before,
        )
    )
