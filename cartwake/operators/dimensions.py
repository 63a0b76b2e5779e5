"""Customer and product attributes for events and carts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bround,
    col,
    initcap,
    lit,
    max_by,
    replace,
    struct,
    when,
)

from cartwake.functions.measures import alias_columns
from cartwake.operators.skew import salted_join, skew_join


def latest_profiles(customers: DataFrame, *fields: str) -> DataFrame:
    """Return ``fields`` from the latest record for each user, preserving null values."""
    latest_record = max_by(struct(*fields), "record_seq").alias("newest")
    valid_customers = customers.where(col("user_id").isNotNull())
    return (
        valid_customers.groupBy("user_id")
        .agg(latest_record)
        .select("user_id", "newest.*")
    )


def with_profile(
    df: DataFrame, customers: DataFrame, *fields: str, how: str
) -> DataFrame:
    """Add ``fields`` from each user's latest record. An ``inner`` join drops unmatched users."""
    return skew_join(df, latest_profiles(customers, *fields), ["user_id"], how)


def with_customer_records(
    df: DataFrame, customers: DataFrame, *fields: str
) -> DataFrame:
    """Join each row to ``fields`` from every customer record with the same ``user_id``.

    Unmatched users are dropped, and duplicate customer records each produce an output row.
    """
    return skew_join(df, customers.select("user_id", *fields), ["user_id"])


def with_catalog(events: DataFrame, products: DataFrame) -> DataFrame:
    """Enrich events with the catalog name and category, ``price_per_unit`` and ``in_catalog``.

    Events with no catalog match keep their original name and category.
    """
    listing = struct("product_name", "category", "price_per_unit").alias("_listing")
    joined = salted_join(
        events, products.select("product_id", listing), ["product_id"], "left"
    )
    in_catalog = col("_listing").isNotNull()
    enriched_columns = {
        name: when(in_catalog, col("_listing")[name]).otherwise(col(name))
        for name in ("product_name", "category")
    }
    return joined.withColumns(enriched_columns).select(
        *events.columns,
        "_listing.price_per_unit",
        *alias_columns(in_catalog=in_catalog)
    )


def normalize_customers(customers: DataFrame) -> DataFrame:
    """Replace newlines in addresses with comma separators."""
    return customers.withColumn("address", replace("address", lit("\n"), lit(", ")))


def normalize_products(products: DataFrame) -> DataFrame:
    """Convert names to title case and round prices to two decimals using half-even rounding."""
    return products.withColumns(
        {
            "product_name": initcap("product_name"),
            "price_per_unit": bround("price_per_unit", 2),
        }
    )
