"""Transformations for the two daily output tables: discount segments and enriched events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count

from cartwake.functions.events import is_after_checkout, is_cart_event
from cartwake.functions.measures import cast_to_double, null_as_false, alias_columns
from cartwake.functions.offers import (
    NOT_ELIGIBLE,
    DEFAULT_OFFER_LIMITS,
    OfferLimits,
    cart_status,
    price_bucket,
)
from cartwake.operators import carts
from cartwake.operators.carts import DAILY, DAILY_TREND, WHOLE_HISTORY, CartRules
from cartwake.operators.dimensions import with_customer_records
from cartwake.operators.skew import salted_join
from cartwake.schemas import EVENT_FIELDS, PROFILE_FIELDS

_CONTACT_COLUMNS = ("name", "user_email", "phone_number")
_TOTAL_COLUMNS = ("total_quantity", "total_cart_price")
_OFFER_COLUMNS = ("cart_status", "price_bucket")
_EVENT_DETAIL_COLUMNS = tuple(name for name in EVENT_FIELDS if name != "user_id")


def with_offer(
    totals: DataFrame, limits: OfferLimits = DEFAULT_OFFER_LIMITS
) -> DataFrame:
    """Add ``cart_status`` and ``price_bucket`` to exact cart totals."""
    total_quantity, total_price = map(col, _TOTAL_COLUMNS)
    return totals.withColumns(
        {
            "cart_status": cart_status(total_quantity, limits),
            "price_bucket": price_bucket(total_quantity, total_price, limits),
        }
    )


def daily_offers(
    events: DataFrame, limits: OfferLimits = DEFAULT_OFFER_LIMITS
) -> DataFrame:
    """Return the daily carts eligible for an offer, with their exact totals and price bucket."""
    offers = with_offer(carts.cart_totals(events), limits)
    return offers.where(col("price_bucket") != NOT_ELIGIBLE)


def promo_segments(
    events: DataFrame,
    customers: DataFrame,
    rules: CartRules = DAILY,
    limits: OfferLimits = DEFAULT_OFFER_LIMITS,
) -> DataFrame:
    """Assign each cart a discount bucket, returning one row per matching customer record."""
    offers = with_offer(carts.cart_totals(events, rules), limits)
    segments = with_customer_records(offers, customers, *_CONTACT_COLUMNS)
    return cast_to_double(
        segments.select(
            *rules.cart_key, *_CONTACT_COLUMNS, *_TOTAL_COLUMNS, *_OFFER_COLUMNS
        ),
        "total_cart_price",
    )


def enriched_activity(
    events: DataFrame, customers: DataFrame, rules: CartRules = DAILY_TREND
) -> DataFrame:
    """Enrich the events of users who have a cart with their customer profile and cart totals.

    Totals repeat on every event row, so deduplicate by cart before summing. Profiles are joined
    to the carts first so that the wide event rows are shuffled only once.
    """
    hot_carts = carts.find_hot_carts(events, rules)
    totals = cast_to_double(
        carts.cart_totals(events, rules, hot_carts), "total_cart_price"
    )
    customer_carts = with_customer_records(totals, customers, *PROFILE_FIELDS)
    enriched = salted_join(events, customer_carts, rules.cart_key, hot=hot_carts[0])
    return enriched.select(
        *rules.cart_key, *PROFILE_FIELDS, *_EVENT_DETAIL_COLUMNS, *_TOTAL_COLUMNS
    )


def enriched_activity_flagged(
    events: DataFrame, customers: DataFrame, rules: CartRules = DAILY
) -> DataFrame:
    """Like :func:`enriched_activity`, with an ``abandoned`` flag and the promotion job's totals.

    Fully purchased carts are included with totals of 0. ``event_seq`` and ``record_seq``
    provide lineage to the source event and customer record.
    """
    has_product = bool_or(is_cart_event() & col("product_id").isNotNull())
    totals = (
        carts.summarize_carts(
            events.where(carts.shapes_carts()), rules, has_product=has_product
        )
        .where("has_product")
        .select(*rules.cart_key, *_TOTAL_COLUMNS, "last_checkout_ts")
    )
    customer_carts = with_customer_records(
        totals, customers, "record_seq", *PROFILE_FIELDS
    )
    return salted_join(
        events, cast_to_double(customer_carts, "total_cart_price"), rules.cart_key
    ).select(
        "event_seq",
        "record_seq",
        *rules.cart_key,
        *PROFILE_FIELDS,
        *_EVENT_DETAIL_COLUMNS,
        *_TOTAL_COLUMNS,
        (null_as_false(is_cart_event()) & is_after_checkout()).alias("abandoned"),
    )


def compare_rules(
    events: DataFrame,
    proposed_rules: CartRules,
    limits: OfferLimits = DEFAULT_OFFER_LIMITS,
) -> DataFrame:
    """Return each cart's offer under the proposed rules and limits, with its ``current_bucket``."""
    total_quantity, total_price = carts.kept_sums(proposed_rules)
    agg_exprs = alias_columns(
        has_lines=bool_or("kept"),
        total_quantity=total_quantity,
        total_cart_price=total_price,
        current_bucket=price_bucket(*carts.kept_sums(DAILY, "kept_today")),
    )
    flagged = carts.apply_cart_rules(
        events.where(carts.shapes_carts()), proposed_rules, kept_today=DAILY
    )
    totals = flagged.groupBy(proposed_rules.cart_key).agg(*agg_exprs).where("has_lines")
    offers = cast_to_double(with_offer(totals, limits), "total_cart_price")
    return offers.select(
        *proposed_rules.cart_key, *_TOTAL_COLUMNS, *_OFFER_COLUMNS, "current_bucket"
    )


def open_carts(
    events: DataFrame, limits: OfferLimits = DEFAULT_OFFER_LIMITS
) -> DataFrame:
    """Return carts still open after all ``events``. A purchase on any later day clears a cart."""
    totals = (
        carts.cart_lines(events, WHOLE_HISTORY)
        .groupBy("user_id")
        .agg(
            *alias_columns(
                total_quantity=F.sum("final_quantity"),
                total_cart_price=F.sum("product_cart_price"),
                products=count("*"),
                last_cart_ts=F.max("last_event_ts"),
            )
        )
    )
    offers = cast_to_double(with_offer(totals, limits), "total_cart_price")
    return offers.select(
        "user_id", *_TOTAL_COLUMNS, *_OFFER_COLUMNS, "products", "last_cart_ts"
    )
