"""Reports on product abandonment, recovery and substitution."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    lit,
    row_number,
    struct,
    when,
)

from cartwake.functions.events import (
    is_out_of_stock,
    is_success,
    is_successful_add,
    is_timed,
    is_type,
    last_day,
)
from cartwake.functions.measures import alias_columns, total
from cartwake.operators import carts
from cartwake.operators.carts import DAILY, Basis, CartRules
from cartwake.operators.ordered import following, with_ordered_windows
from cartwake.operators.timelines import TIME_ORDER
from cartwake.reports.promotions import days_to_purchase
from cartwake.reports.sessions import purchased_lines

# Lower bounds of the unit price bands, in dollars.
_PRICE_BANDS = (0, 25, 50, 100, 250)


def _flagged_adds(events: DataFrame) -> DataFrame:
    """Return successful cart adds with a user ID, flagged as ``abandoned`` unless purchased."""
    flagged = carts.flag_cart_events(events, CartRules(basis=Basis.ALL))
    return flagged.where(is_successful_add() & col("user_id").isNotNull())


def by_category_and_price(events: DataFrame) -> DataFrame:
    """Return the abandonment rate of cart adds by category and unit price band.

    ``price_from`` is the band's lower bound, or null for a missing or negative price.
    """
    price = col("cart_price")
    is_abandoned = col("abandoned")
    band = coalesce(*[when(price >= start, start) for start in reversed(_PRICE_BANDS)])
    measures = alias_columns(
        adds=count("*"),
        abandoned_adds=count_if(is_abandoned),
        abandonment_rate=count_if(is_abandoned) / count("*"),
        abandoned_value=total(price * col("quantity"), where=is_abandoned).cast(
            "double"
        ),
    )
    return (
        _flagged_adds(events)
        .groupBy("category", band.alias("price_from"))
        .agg(*measures)
    )


def product_recovery(events: DataFrame, within_days: int = 7) -> DataFrame:
    """Return how often each product is purchased at most ``within_days`` days after abandonment.

    A product is recovered if any quantity of it is in the shopper's cart at a purchase on a later
    day, whether or not it was added again. Each shopper counts once per day. Days whose recovery
    window has not fully elapsed are excluded.
    """
    abandoned = carts.cart_lines(events.where(is_success())).where("final_quantity > 0")
    abandoned = abandoned.select(*DAILY.line_key, lit(True).alias("abandoned"))
    purchased = purchased_lines(events).withColumn("abandoned", lit(False))
    outcomes = alias_columns(
        is_abandoned=bool_or("abandoned"), has_purchase=~bool_and("abandoned")
    )
    recovery_days = when(col("wait_days") <= within_days, col("wait_days"))
    measures = alias_columns(
        times_abandoned=count("*"),
        times_recovered=count(recovery_days),
        recovery_rate=count(recovery_days) / count("*"),
        avg_wait_days=avg(recovery_days),
    )
    return (
        abandoned.unionByName(purchased)
        .groupBy(DAILY.line_key)
        .agg(*outcomes)
        .withColumn("wait_days", days_to_purchase("product_id"))
        .where(
            col("is_abandoned")
            & (datediff(last_day(events), "batch_date") >= within_days)
        )
        .groupBy("product_id")
        .agg(*measures)
    )


def find_substitutes(
    events: DataFrame, max_gap: timedelta = timedelta(minutes=10), top_n: int = 3
) -> DataFrame:
    """Rank the products added next in a session, within ``max_gap`` of a removal or stockout."""
    is_removal_or_stockout = (is_type("cart-remove") & is_success()) | is_out_of_stock()
    add_event = when(is_successful_add(), struct("product_id", "event_ts"))
    with_next_add = with_ordered_windows(
        events.where(
            (is_removal_or_stockout | is_successful_add()) & is_timed()
        ).dropna(subset=["session_id", "product_id"]),
        ["session_id"],
        TIME_ORDER,
        {"next": following(add_event)},
    )
    next_product = col("next.product_id")
    is_within_gap = col("next.event_ts") <= col("event_ts") + lit(max_gap)
    rank_window = Window.partitionBy("product_id").orderBy(
        desc("switches"), "substitute_id"
    )
    return (
        with_next_add.where(
            is_removal_or_stockout & is_within_gap & (next_product != col("product_id"))
        )
        .groupBy("product_id", next_product.alias("substitute_id"))
        .agg(
            *alias_columns(
                switches=count("*"), after_stockout=count_if(is_out_of_stock())
            )
        )
        .withColumn("substitute_rank", row_number().over(rank_window))
        .where(col("substitute_rank") <= top_n)
    )
