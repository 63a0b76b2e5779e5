"""Predicates on activity events.

Strings are matched exactly. Like any SQL comparison, these return null on null input, which allows
Parquet predicate pushdown. Wrap one in :func:`cartwake.functions.measures.null_as_false` before
negating it. Columns are immutable and each takes dozens of JVM calls to build, so they are cached.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cartwake.functions.measures import null_as_false
from cartwake.schemas import CART_TYPES


@cache
def is_type(*activity_types: str) -> Column:
    """Match events with any of the given activity types."""
    return col("activity_type").isin(*activity_types)


@cache
def is_cart_event() -> Column:
    """Match cart add, update and remove events, regardless of status."""
    return is_type(*CART_TYPES)


@cache
def is_add() -> Column:
    """Match add events, which increment a cart line by the event's quantity."""
    return is_type("cart-add")


@cache
def is_reset() -> Column:
    """Match update and remove events, which both set a cart line to the event's quantity."""
    return is_type("cart-update", "cart-remove")


@cache
def is_checkout() -> Column:
    """Match checkout attempts, regardless of status."""
    return is_type("checkout")


@cache
def is_success() -> Column:
    """Match successful events."""
    return col("status") == "success"


@cache
def is_failure() -> Column:
    """Match failed events."""
    return col("status") == "failed"


@cache
def is_successful_add() -> Column:
    """Match successful add-to-cart events."""
    return is_add() & is_success()


@cache
def is_successful_checkout() -> Column:
    """Match successful checkouts, the only events that clear a cart."""
    return is_checkout() & is_success()


@cache
def is_abandoned_checkout() -> Column:
    """Match checkouts that the customer started but abandoned."""
    return is_checkout() & (col("status") == "abandoned")


@cache
def is_out_of_stock() -> Column:
    """Match add and update events that failed because the item was out of stock."""
    is_add_or_update = is_type("cart-add", "cart-update")
    return is_add_or_update & is_failure() & (col("failure_reason") == "out_of_stock")


@cache
def is_timed() -> Column:
    """Match events with a non-null timestamp."""
    return col("event_ts").isNotNull()


def is_after_checkout(timestamp: Column | None = None) -> Column:
    """Match rows where ``last_checkout_ts`` is null or ``timestamp`` is strictly after it.

    ``timestamp`` defaults to ``event_ts``. The result is never null: a null timestamp is not
    considered later than any checkout.
    """
    timestamp = col("event_ts") if timestamp is None else timestamp
    checkout_ts = col("last_checkout_ts")
    return checkout_ts.isNull() | null_as_false(timestamp > checkout_ts)


def first_event_time(condition: Column) -> Column:
    """Aggregate: return the earliest timestamp of the events matching ``condition``."""
    return F.min(when(condition, col("event_ts")))


def last_event_time(condition: Column) -> Column:
    """Aggregate: return the latest timestamp of the events matching ``condition``."""
    return F.max(when(condition, col("event_ts")))


def last_day(events: DataFrame) -> Column:
    """Return the latest ``batch_date`` in ``events`` as a scalar subquery."""
    return events.agg(F.max("batch_date")).scalar()
