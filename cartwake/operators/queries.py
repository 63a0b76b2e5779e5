"""Named queries that apply the cart operators to the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cartwake.functions.events import is_cart_event
from cartwake.functions.measures import cast_to_double, alias_columns
from cartwake.operators import carts, dimensions, timelines
from cartwake.operators.carts import DAILY, Basis, CartRules
from cartwake.sources import tables
from cartwake.workspace import stored


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.activity(spark, data_dir).drop("source_file")


def last_successful_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's last successful checkout time per day, used as the abandonment cutoff."""
    return carts.last_checkouts(_events(spark, data_dir))


def abandoned_cart_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit trail of cart events with no later purchase on the same batch date."""
    return carts.abandoned_events(_events(spark, data_dir))


def flagged_cart_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cart events used in the trend totals, with an abandonment flag."""
    return carts.flag_cart_events(_events(spark, data_dir))


def all_cart_events_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cart events, including purchased ones, with an abandonment flag."""
    return carts.flag_cart_events(_events(spark, data_dir), CartRules(basis=Basis.ALL))


def ranked_cart_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each cart line's update and remove events from newest to oldest."""
    return carts.rank_resets(_events(spark, data_dir)).select(
        "event_seq",
        *DAILY.line_key,
        "event_ts",
        "activity_type",
        "quantity",
        "reset_rank",
    )


def latest_cart_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest update or remove event for each cart line, whether purchased or not."""
    return carts.latest_resets(_events(spark, data_dir))


def kept_cart_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that contribute to each abandoned cart total, for customer inquiries."""
    return carts.get_effective_events(_events(spark, data_dir)).select(
        "event_seq",
        *DAILY.line_key,
        "event_ts",
        "activity_type",
        "quantity",
        "cart_price",
        "sets_line",
    )


def abandoned_cart_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product in each abandoned cart, with its latest reset and checkout."""
    lines = carts.cart_lines(_events(spark, data_dir)).drop(
        "last_event_ts", "highest_price"
    )
    return cast_to_double(lines, "product_cart_price")


def sorted_user_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events sorted by day, user and time, for use by support staff."""
    return carts.user_timeline(_events(spark, data_dir))


def sorted_product_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cart events sorted by day, user, product and time, to trace cart line changes."""
    return carts.product_timeline(_events(spark, data_dir).where(is_cart_event()))


def sessionize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events with step and session numbers assigned per user and day."""
    events = _events(spark, data_dir)
    return timelines.sessionize(
        events.select(
            "event_seq", *DAILY.cart_key, "event_ts", "activity_type", "status"
        )
    )


def cart_line_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running quantity of each cart line after each event."""
    return timelines.line_history(_events(spark, data_dir)).select(
        "event_seq",
        *DAILY.line_key,
        "event_ts",
        "activity_type",
        "step_no",
        "quantity_after",
        "quantity_change",
    )


def catalog_enriched_cart_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich cart events with catalog attributes and the difference between cart and list price."""
    cart_events = _events(spark, data_dir).where(is_cart_event())
    return dimensions.with_catalog(
        cart_events, tables.products(spark, data_dir)
    ).select(
        "event_seq",
        *DAILY.line_key,
        "quantity",
        "cart_price",
        "in_catalog",
        "product_name",
        "category",
        "price_per_unit",
        (col("cart_price") - col("price_per_unit")).cast("double").alias("price_gap"),
    )


def normalize_dimensions(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write normalized copies of the customer and product tables and return the cleaned values."""
    customers = dimensions.normalize_customers(tables.customers(spark, data_dir))
    products = dimensions.normalize_products(tables.products(spark, data_dir))
    addresses = stored(customers, "customers", store).select(
        alias_columns(
            dimension=lit("customer"),
            entity_id=col("user_id"),
            record_seq=col("record_seq"),
            clean_text=col("address"),
        )
    )
    listings = stored(products, "products", store).select(
        alias_columns(
            dimension=lit("product"),
            entity_id=col("product_id"),
            clean_text=col("product_name"),
            clean_price=col("price_per_unit"),
        )
    )
    return addresses.unionByName(listings, allowMissingColumns=True)
