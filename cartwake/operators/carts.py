"""Cart rules for identifying abandoned events and reconstructing cart contents.

A cart has no ID. It consists of one user's events within one period, by default one processing day,
so a single job over many days gives the same results as one run per day.

1. A cart event is *abandoned* if it is strictly later than the user's last successful checkout of
   the period, or there is none. Sessions and unsuccessful checkouts are ignored.
2. Per product, the latest update or remove resets the cart line (ties go to the first in input
   order), and strictly later adds increment it. These are the *effective* events, flagged ``kept``.
   If a line has no reset, all of its events are effective.
3. A cart's quantity and value are sums over its effective events.

Events are not deduplicated. ``event_seq`` gives the input order and may be of any sortable type.
"""

from dataclasses import dataclass
from enum import Enum
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count_if,
    isnull,
    min_by,
    struct,
    when,
)

from cartwake.functions.events import (
    is_abandoned_checkout,
    is_add,
    is_after_checkout,
    is_cart_event,
    is_failure,
    is_reset,
    is_successful_checkout,
    is_timed,
    is_type,
    last_event_time,
)
from cartwake.functions.measures import null_as_false, alias_columns, total
from cartwake.functions.times import descending_time_key
from cartwake.operators.ordered import position, with_ordered_windows
from cartwake.operators.skew import (
    HotGroups,
    find_hot_groups,
    salted_join,
    with_group_aggregates,
)
from cartwake.schemas import CART_TYPES


class Basis(Enum):
    """The cart events from which a cart is rebuilt."""

    ABANDONED = "abandoned events only"
    FLAGGED = (
        "abandoned events, and purchased ones of each type of which none was abandoned"
    )
    ALL = "every cart event, purchased or not"


class Valuation(Enum):
    """How an effective event contributes to the cart's value."""

    UNIT_PRICE = "its unit price, whatever its quantity"
    EXTENDED = "its unit price times its quantity"


@dataclass(frozen=True)
class CartRules:
    """Configuration for cart reconstruction. The defaults match the promotion job.

    Attributes:
        scope: The columns that define a cart's period. If empty, all input is one period.
        basis: Which cart events are eligible.
        include_failed: Whether failed cart events are treated as successful.
        valuation: How effective events are priced.
    """

    scope: tuple[str, ...] = ("batch_date",)
    basis: Basis = Basis.ABANDONED
    include_failed: bool = True
    valuation: Valuation = Valuation.UNIT_PRICE

    @property
    def cart_key(self) -> list[str]:
        """The columns that identify a cart."""
        return [*self.scope, "user_id"]

    @property
    def line_key(self) -> list[str]:
        """The columns that identify one product in a cart."""
        return [*self.cart_key, "product_id"]


DAILY = CartRules()
DAILY_TREND = CartRules(basis=Basis.FLAGGED)
WHOLE_HISTORY = CartRules(scope=())

# The event fields that the cart rules read.
CART_FIELDS = (
    "event_ts",
    "user_id",
    "activity_type",
    "status",
    "product_id",
    "quantity",
    "cart_price",
)

_LAST_TS_COLUMN_BY_TYPE = {
    event_type: f"_last_{event_type.removeprefix('cart-')}_ts"
    for event_type in CART_TYPES
}


@cache
def _has_user() -> Column:
    return col("user_id").isNotNull()


@cache
def _cart_aggregates(rules: CartRules) -> dict[str, Column]:
    """Return the cart-level aggregates that each event is compared against."""
    cart_aggs = {
        "last_checkout_ts": last_event_time(is_successful_checkout() & _has_user())
    }
    if rules.basis is Basis.FLAGGED:
        cart_aggs |= {
            name: last_event_time(is_type(event_type))
            for event_type, name in _LAST_TS_COLUMN_BY_TYPE.items()
        }
    return cart_aggs


@cache
def _is_eligible_event(rules: CartRules) -> Column:
    """Match cart events eligible under ``rules``. Requires the cart-level aggregate columns."""
    is_eligible = is_cart_event()
    if rules.basis is Basis.ABANDONED:
        is_eligible &= is_after_checkout()
    elif rules.basis is Basis.FLAGGED:
        last_ts_for_type = coalesce(
            *[
                when(is_type(event_type), col(name))
                for event_type, name in _LAST_TS_COLUMN_BY_TYPE.items()
            ]
        )
        is_eligible &= is_after_checkout() | ~is_after_checkout(last_ts_for_type)
    return (
        is_eligible
        if rules.include_failed
        else is_eligible & ~null_as_false(is_failure())
    )


@cache
def _is_line_event(rules: CartRules) -> Column:
    return (
        null_as_false(_is_eligible_event(rules))
        & _has_user()
        & col("product_id").isNotNull()
    )


@cache
def _reset_precedence() -> Column:
    """Return a sort key that puts the latest reset first, breaking ties by input order."""
    return struct(
        descending_time_key(col("event_ts")).alias("age"), "event_seq", "event_ts"
    )


@cache
def _latest_reset(rules: CartRules) -> Column:
    """Return an aggregate for a line's latest reset. Requires the cart-level aggregate columns."""
    return F.min(
        when(is_reset() & is_timed() & _is_line_event(rules), _reset_precedence())
    )


@cache
def _is_same_event(reset: str) -> Column:
    return null_as_false(col("event_seq") == col(f"{reset}.event_seq"))


@cache
def _survives_reset(reset: str) -> Column:
    """Match events that remain effective after their line's ``reset``, a nullable column."""
    is_later_add = null_as_false(
        is_add() & (col("event_ts") > col(f"{reset}.event_ts"))
    )
    return isnull(reset) | _is_same_event(reset) | is_later_add


@cache
def kept_sums(rules: CartRules, kept: str = "kept") -> tuple[Column, Column]:
    """Return aggregates for the total quantity and exact value of events flagged by ``kept``."""
    value = col("cart_price")
    if rules.valuation is Valuation.EXTENDED:
        value *= col("quantity")
    return total("quantity", where=col(kept)), total(value, where=col(kept))


@cache
def shapes_carts() -> Column:
    """Match events that can change a cart. Apply this filter before a shuffle."""
    return _has_user() & (is_cart_event() | is_successful_checkout())


def last_checkouts(events: DataFrame, rules: CartRules = DAILY) -> DataFrame:
    """Return ``last_checkout_ts`` for each cart with a timestamped successful checkout."""
    purchases = events.where(is_successful_checkout() & is_timed() & _has_user())
    return purchases.groupBy(rules.cart_key).agg(
        F.max("event_ts").alias("last_checkout_ts")
    )


def abandoned_events(events: DataFrame, rules: CartRules = DAILY) -> DataFrame:
    """Filter to cart events not followed by a successful checkout within ``rules.scope``.

    Events with a null ``user_id`` are always abandoned, since they cannot match a checkout.
    """
    cart_events = events.where(is_cart_event())
    with_checkout = salted_join(
        cart_events, last_checkouts(events, rules), rules.cart_key, "left"
    )
    return with_checkout.where(is_after_checkout()).select(events.columns)


def flag_cart_events(events: DataFrame, rules: CartRules = DAILY_TREND) -> DataFrame:
    """Return the cart events eligible under ``rules``, with an ``abandoned`` flag.

    By default a purchased event is dropped if its user abandoned one of the same type.
    ``Basis.ALL`` keeps it, with ``abandoned`` set to false.
    """
    cart_timestamps = (
        events.where(shapes_carts())
        .groupBy(rules.cart_key)
        .agg(*alias_columns(**_cart_aggregates(rules)))
        .where(col("last_checkout_ts").isNotNull())
    )
    return (
        salted_join(
            events.where(is_cart_event()), cart_timestamps, rules.cart_key, "left"
        )
        .where(_is_eligible_event(rules))
        .select(*events.columns, is_after_checkout().alias("abandoned"))
    )


def _grouping_keys(rules: CartRules) -> tuple[list[str], list[str]]:
    cart_key = ["user_id", *rules.scope]
    return cart_key, [*cart_key, "product_id"]


def find_hot_carts(events: DataFrame, rules: CartRules = DAILY) -> list[HotGroups]:
    """Detect hot cart and line keys so that a job can reuse them across steps."""
    return find_hot_groups(events.where(_has_user()), *_grouping_keys(rules))


def apply_cart_rules(
    events: DataFrame,
    rules: CartRules = DAILY,
    hot: list[HotGroups] | None = None,
    **alternatives: CartRules,
) -> DataFrame:
    """Apply the abandonment and reset rules to every event in a single shuffle.

    Adds ``last_checkout_ts`` and the flags ``abandoned``, ``kept`` and ``sets_line`` (the event is
    the update or remove that its line is rebuilt from). Each entry in ``alternatives`` adds a flag
    of the same name: whether the event would be effective under those rules, within the same scope.
    Events are sampled for hot keys unless ``hot`` is supplied from :func:`find_hot_carts`.
    """
    variants = {"kept": rules, **alternatives}
    cart_aggs = reduce(or_, map(_cart_aggregates, variants.values()))
    reset_aggs = {
        f"_reset_{name}": _latest_reset(variant) for name, variant in variants.items()
    }
    effective_flags = {
        name: _is_line_event(variant) & _survives_reset(f"_reset_{name}")
        for name, variant in variants.items()
    }
    levels = zip(_grouping_keys(rules), [cart_aggs, reset_aggs], strict=True)
    input_cols = ["event_seq", "event_ts", "activity_type", "status", *rules.line_key]
    return with_group_aggregates(
        events, *levels, row_id="event_seq", reads=input_cols, hot=hot
    ).select(
        *events.columns,
        "last_checkout_ts",
        (null_as_false(is_cart_event()) & is_after_checkout()).alias("abandoned"),
        *alias_columns(**effective_flags, sets_line=_is_same_event("_reset_kept")),
    )


def get_effective_events(
    events: DataFrame, rules: CartRules = DAILY, hot: list[HotGroups] | None = None
) -> DataFrame:
    """Return the effective events, with the columns added by :func:`apply_cart_rules`."""
    return apply_cart_rules(events.where(shapes_carts()), rules, hot).where("kept")


def cart_lines(events: DataFrame, rules: CartRules = DAILY) -> DataFrame:
    """Return one row per cart and product with effective events, including zero-quantity lines."""
    quantity, value = kept_sums(rules)

    def value_at_reset(column: Column) -> Column:
        return F.max(when(col("sets_line"), column))

    was_update = value_at_reset(is_type("cart-update"))
    measures = alias_columns(
        final_quantity=quantity,
        product_cart_price=value,
        reset_time=value_at_reset(col("event_ts")),
        reset_action=when(was_update, "cart-update").when(~was_update, "cart-remove"),
        reset_qty=value_at_reset(col("quantity")),
        last_checkout_ts=F.max("last_checkout_ts"),
        last_event_ts=F.max("event_ts"),
        highest_price=F.max("cart_price"),
    )
    return get_effective_events(events, rules).groupBy(rules.line_key).agg(*measures)


def cart_totals(
    events: DataFrame, rules: CartRules = DAILY, hot: list[HotGroups] | None = None
) -> DataFrame:
    """Return ``total_quantity`` and exact ``total_cart_price`` per cart with effective events."""
    quantity, value = kept_sums(rules)
    measures = alias_columns(total_quantity=quantity, total_cart_price=value)
    return (
        get_effective_events(events, rules, hot).groupBy(rules.cart_key).agg(*measures)
    )


@cache
def _outcome_aggregates() -> dict[str, Column]:
    last_cart_ts = last_event_time(is_cart_event())
    last_checkout_ts = last_event_time(is_successful_checkout())
    has_cart = count_if(is_cart_event() & _has_user()) > 0
    return {
        "has_cart": has_cart,
        "is_abandoned": has_cart
        & (last_checkout_ts.isNull() | null_as_false(last_cart_ts > last_checkout_ts)),
        "has_purchase": count_if(is_successful_checkout()) > 0,
        "abandoned_checkouts": count_if(is_abandoned_checkout() & _has_user()),
        "last_cart_ts": last_cart_ts,
        "last_checkout_ts": last_checkout_ts,
    }


def user_days(events: DataFrame, **measures: Column) -> DataFrame:
    """Aggregate cart outcomes to one row per ``batch_date`` and ``user_id``.

    Abandonment is derived from two max timestamps, so this is a plain aggregation and much cheaper
    than :func:`summarize_carts`. Columns: ``has_cart``, ``is_abandoned``, ``has_purchase``,
    ``abandoned_checkouts``, ``last_cart_ts``, ``last_checkout_ts`` and any additional ``measures``.
    Events with a null ``user_id`` form one row per day, with ``has_cart`` set to false.
    """
    return events.groupBy(DAILY.cart_key).agg(
        *alias_columns(**_outcome_aggregates(), **measures)
    )


def summarize_carts(
    events: DataFrame, rules: CartRules = DAILY, **measures: Column
) -> DataFrame:
    """Compute the :func:`user_days` columns and each cart's totals in a single pass.

    Adds ``has_lines``, ``total_quantity`` and ``total_cart_price``. Totals are 0 for carts with no
    effective events. Additional ``measures`` may use the columns added by :func:`apply_cart_rules`.
    """
    quantity, value = kept_sums(rules)
    columns = alias_columns(
        **_outcome_aggregates(),
        has_lines=bool_or("kept"),
        total_quantity=quantity,
        total_cart_price=value,
        **measures,
    )
    return apply_cart_rules(events, rules).groupBy(rules.cart_key).agg(*columns)


def _timestamped_resets(events: DataFrame) -> DataFrame:
    return events.where(is_reset() & is_timed()).dropna(
        subset=["user_id", "product_id"]
    )


def latest_resets(events: DataFrame, rules: CartRules = DAILY) -> DataFrame:
    """Return ``reset_time``, ``reset_action`` and ``reset_qty`` for each line's latest reset."""
    fields = {
        "reset_time": "event_ts",
        "reset_action": "activity_type",
        "reset_qty": "quantity",
    }
    reset_aggs = [
        min_by(field, _reset_precedence()).alias(name) for name, field in fields.items()
    ]
    return _timestamped_resets(events).groupBy(rules.line_key).agg(*reset_aggs)


def rank_resets(events: DataFrame, rules: CartRules = DAILY) -> DataFrame:
    """Rank each line's timestamped updates and removes. ``reset_rank`` 1 is the effective reset."""
    ranked = with_ordered_windows(
        _timestamped_resets(events).withColumn(
            "_age", descending_time_key(col("event_ts"))
        ),
        rules.line_key,
        ["_age", "event_seq"],
        {"reset_rank": position()},
    )
    return ranked.drop("_age")


def user_timeline(events: DataFrame, rules: CartRules = DAILY) -> DataFrame:
    """Sort events by cart and time for export. Range partitioning splits hot user keys evenly."""
    return events.orderBy(
        *map(asc_nulls_last, [*rules.cart_key, "event_ts", "event_seq"])
    )


def product_timeline(events: DataFrame, rules: CartRules = DAILY) -> DataFrame:
    """Sort events by cart line and time for export."""
    return events.orderBy(
        *map(asc_nulls_last, [*rules.line_key, "event_ts", "event_seq"])
    )
