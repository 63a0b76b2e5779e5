"""Reports for planning and evaluating discount offers."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    pmod,
    product,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from cartwake.functions.events import is_successful_checkout, last_day
from cartwake.functions.measures import (
    cast_to_double,
    null_as_false,
    alias_columns,
    total,
)
from cartwake.functions.offers import (
    DEFAULT_OFFER_LIMITS,
    OfferLimits,
    discount,
    discount_percent,
)
from cartwake.functions.text import normalize_email
from cartwake.functions.times import time_bucket
from cartwake.operators import carts
from cartwake.operators.carts import DAILY, WHOLE_HISTORY
from cartwake.operators.dimensions import with_profile
from cartwake.operators.ordered import (
    position,
    reverse_running_sum,
    with_ordered_windows,
)
from cartwake.operators.skew import salted_join, skew_join
from cartwake.plans.outputs import daily_offers, with_offer
from cartwake.workspace import materialize


def _bucket_discount_percent() -> Column:
    return discount_percent(col("price_bucket"))


def days_to_purchase(*keys: str) -> Column:
    """Return the days until the next purchase. Expects one row per day, user and ``keys``."""
    later_days_window = (
        Window.partitionBy("user_id", *keys)
        .orderBy(desc("batch_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_purchase = F.min(when(col("has_purchase"), col("batch_date"))).over(
        later_days_window
    )
    return datediff(next_purchase, "batch_date")


def recovery_by_bucket(
    events: DataFrame, within_days: int = 7, limits: OfferLimits = DEFAULT_OFFER_LIMITS
) -> DataFrame:
    """Compute cart recovery by day and price bucket, for days with a full observation window."""
    is_recovered = col("wait_days") <= within_days
    return (
        with_offer(carts.summarize_carts(events.where(carts.shapes_carts())), limits)
        .withColumn("wait_days", days_to_purchase())
        .where(
            col("has_lines") & (datediff(last_day(events), "batch_date") >= within_days)
        )
        .groupBy("batch_date", "price_bucket")
        .agg(
            *alias_columns(
                carts=count("*"),
                recovered_carts=count_if(is_recovered),
                recovery_rate=count_if(is_recovered) / count("*"),
                recovered_value=total("total_cart_price", where=is_recovered).cast(
                    "double"
                ),
            )
        )
    )


def recovery_curve(events: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the unrecovered cart share by days since abandonment."""
    observed_days = datediff(last_day(events), "batch_date")
    duration_counts = (
        carts.user_days(events.where(carts.shapes_carts()))
        .withColumns(
            {"bought_after": days_to_purchase(), "observed_days": observed_days}
        )
        .where(col("is_abandoned") & (col("observed_days") > 0))
        .groupBy(coalesce("bought_after", "observed_days").alias("wait_days"))
        .agg(*alias_columns(carts=count("*"), recovered=count("bought_after")))
    )
    at_risk = F.sum("carts").over(Window.orderBy(desc("wait_days")))
    conditional_survival = 1 - col("recovered") / col("at_risk")
    return duration_counts.withColumn("at_risk", at_risk).select(
        "wait_days",
        "at_risk",
        "recovered",
        (col("carts") - col("recovered")).alias("censored"),
        product(conditional_survival)
        .over(Window.orderBy("wait_days"))
        .alias("still_open"),
    )


def discount_exposure(
    events: DataFrame, customers: DataFrame, limits: OfferLimits = DEFAULT_OFFER_LIMITS
) -> DataFrame:
    """Compute the daily and cumulative cost of offers to known customers if all are redeemed."""
    cart_value = col("total_cart_price")
    cost = discount(cart_value, col("price_bucket"))
    known_users = customers.select("user_id").distinct()
    cumulative_window = Window.partitionBy("price_bucket").orderBy("batch_date")
    daily_exposure = (
        daily_offers(events, limits)
        .join(known_users, "user_id")
        .groupBy("batch_date", "price_bucket")
        .agg(
            *alias_columns(
                offers=count("*"), cart_value=F.sum(cart_value), discount=F.sum(cost)
            )
        )
        .withColumn("running_discount", F.sum("discount").over(cumulative_window))
    )
    return cast_to_double(daily_exposure, "cart_value", "discount", "running_discount")


def send_list(
    events: DataFrame,
    customers: DataFrame,
    limits: OfferLimits = DEFAULT_OFFER_LIMITS,
    holdout: DataFrame | None = None,
) -> DataFrame:
    """Return one offer per email address, for the highest-value eligible cart of its accounts.

    Only an account's latest cart is eligible, and only if the account has no later purchase.
    ``holdout`` is the output of :func:`holdout_sample`; its control group is excluded.
    """

    def get_latest_cart_field(name: str) -> Column:
        return max_by(name, when(col("has_lines"), col("batch_date"))).alias(name)

    latest_carts = (
        carts.summarize_carts(events.where(carts.shapes_carts()))
        .groupBy("user_id")
        .agg(
            *map(
                get_latest_cart_field,
                ["batch_date", "total_quantity", "total_cart_price"],
            ),
            F.max(when(col("has_purchase"), col("batch_date"))).alias("last_purchase"),
        )
    )
    has_later_purchase = null_as_false(col("last_purchase") > col("batch_date"))
    offers = with_offer(latest_carts, limits).where(
        _bucket_discount_percent().isNotNull() & ~has_later_purchase
    )
    if holdout is not None:
        offers = offers.join(holdout.where("is_holdout"), "user_id", "anti")
    cart_value = col("total_cart_price")
    offer = struct(
        "user_id",
        "batch_date",
        *alias_columns(
            cart_value=cart_value.cast("double"),
            discount_percent=_bucket_discount_percent(),
        ),
    )
    return (
        with_profile(offers, customers, "user_email", how="inner")
        .withColumn("email", normalize_email(col("user_email")))
        .where(col("email").isNotNull())
        .groupBy("email")
        .agg(min_by(offer, struct(-cart_value, "user_id")).alias("best"))
        .select("email", "best.*")
    )


def cooldown_schedule(
    events: DataFrame,
    cooldown_days: int = 7,
    limits: OfferLimits = DEFAULT_OFFER_LIMITS,
) -> DataFrame:
    """Flag the daily offers to send under a frequency cap of one per user per ``cooldown_days``.

    Each decision depends on the previous one, so a user's offers are collected into an array and
    folded in date order. The array has at most one element per calendar day, even for high-volume
    accounts.
    """

    def append_if_eligible(sent_dates: Column, offer_date: Column) -> Column:
        in_cooldown = null_as_false(
            datediff(offer_date, try_element_at(sent_dates, lit(-1))) < cooldown_days
        )
        return when(in_cooldown, sent_dates).otherwise(
            array_append(sent_dates, offer_date)
        )

    offers = sort_array(collect_list(struct("batch_date", "price_bucket")))
    sent_dates = aggregate(
        "offers.batch_date", array().cast("array<date>"), append_if_eligible
    )
    offer_date = col("batch_date")
    return (
        daily_offers(events, limits)
        .groupBy("user_id")
        .agg(offers.alias("offers"))
        .withColumn("sent", sent_dates)
        .select("user_id", "sent", inline("offers"))
        .select(
            *DAILY.cart_key,
            "price_bucket",
            array_contains("sent", offer_date).alias("is_sent"),
            array_max(F.filter("sent", lambda sent_date: sent_date < offer_date)).alias(
                "previous_sent_date"
            ),
        )
    )


def holdout_sample(
    events: DataFrame, customers: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Assign ``fraction`` of known abandoners to a control group, stratified by region and device.

    Users are ranked by a seeded hash, so the sample does not depend on row order. Fractional sample
    sizes use stochastic rounding, which keeps the selection probability equal in small strata.
    """
    strata_cols = ["region", "device_type"]
    user_days = carts.user_days(events.where(carts.shapes_carts()))
    abandoners = user_days.where("is_abandoned").select("user_id").distinct()
    population = materialize(
        with_profile(abandoners, customers, *strata_cols, how="inner")
    )
    ranked = with_ordered_windows(
        population.withColumn("lot", xxhash64(lit(seed), "user_id")),
        strata_cols,
        ["lot", "user_id"],
        {"place": position(), "from_end": reverse_running_sum(lit(1))},
    )
    stratum_size = col("place") + col("from_end") - 1
    rounding_offset = (pmod(xxhash64(lit(seed), *strata_cols), lit(1000)) + 0.5) / 1000
    is_holdout = col("place") <= stratum_size * fraction + rounding_offset
    return ranked.select(
        "user_id",
        *strata_cols,
        *alias_columns(stratum_size=stratum_size, is_holdout=is_holdout),
    )


def price_drops(
    events: DataFrame, products: DataFrame, min_drop: Decimal = Decimal("0.1")
) -> DataFrame:
    """Find open cart lines now priced at least a fraction ``min_drop`` below the price seen."""
    seen_price = col("seen_price")
    current_price = col("current_price")
    lines = carts.cart_lines(events, WHOLE_HISTORY).select(
        *WHOLE_HISTORY.line_key,
        *alias_columns(units=col("final_quantity"), seen_price=col("highest_price")),
    )
    prices = products.select("product_id", col("price_per_unit").alias("current_price"))
    saving = (col("units") * (seen_price - current_price)).cast("double")
    return (
        skew_join(lines, prices, ["product_id"])
        .where(
            (col("units") > 0)
            & (current_price > 0)
            & (current_price <= seen_price * lit(1 - min_drop))
        )
        .select(*lines.columns, current_price, saving.alias("saving"))
    )


def find_cross_partition_checkouts(
    events: DataFrame, max_gap: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Find abandoned carts purchased in another partition within ``max_gap`` of their last event.

    The range join is bucketed by time, so each cart is compared with purchases in only two buckets.
    No match can come from the cart's own date partition, or the cart would not count as abandoned.
    """
    last_cart_ts = col("last_cart_ts")
    first_bucket = time_bucket(last_cart_ts, max_gap)
    abandoned_carts = (
        carts.user_days(events.where(carts.shapes_carts()))
        .where(col("is_abandoned") & last_cart_ts.isNotNull())
        .select(*DAILY.cart_key, last_cart_ts)
        .withColumn("slot", explode(array(first_bucket, first_bucket + 1)))
    )
    purchases = events.where(is_successful_checkout()).select(
        "user_id",
        *alias_columns(
            slot=time_bucket(col("event_ts"), max_gap),
            checkout_ts=col("event_ts"),
            checkout_seq=col("event_seq"),
            checkout_batch_date=col("batch_date"),
        ),
    )
    checkout = struct("checkout_seq", "checkout_ts", "checkout_batch_date")
    return (
        salted_join(
            purchases, abandoned_carts, ["user_id", "slot"], row_id="checkout_seq"
        )
        .where(col("checkout_ts").between(last_cart_ts, last_cart_ts + lit(max_gap)))
        .groupBy(*DAILY.cart_key, last_cart_ts)
        .agg(min_by(checkout, struct("checkout_ts", "checkout_seq")).alias("earliest"))
        .select(*DAILY.cart_key, last_cart_ts, "earliest.*")
    )
