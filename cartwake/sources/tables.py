"""Readers for the shop's Parquet tables, which share a single data folder."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, percentile_approx
from pyspark.sql.types import StructType

from cartwake import schemas


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cart activity: one row per delivered event, parsed but not cleaned."""
    return _read_table(spark, data_dir, "cart_activity", schemas.ACTIVITY)


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer master: one row per delivered record, possibly several per user."""
    return _read_table(spark, data_dir, "customer_master", schemas.CUSTOMERS)


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product catalog: one row per product."""
    return _read_table(spark, data_dir, "product_catalog", schemas.PRODUCTS)


def receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the receipts reported by the producer for each upload."""
    return _read_table(spark, data_dir, "batch_receipts", schemas.RECEIPTS)


def read_archived_activity_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived raw activity files: one row per line."""
    return _read_table(spark, data_dir, "raw_activity_lines", schemas.ARCHIVED_LINES)


def read_archived_customer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived raw customer files: one row per file."""
    return _read_table(spark, data_dir, "raw_customer_files", schemas.ARCHIVED_FILES)


def split_in_order(df: DataFrame, key: Column, num_splits: int) -> list[DataFrame]:
    """Split ``df`` into up to ``num_splits`` consecutive ``key`` ranges of similar row count.

    ``key`` must be non-null. Each row is in exactly one split, and equal keys share a split.
    """
    fractions = [i / num_splits for i in range(1, num_splits)]
    quantiles = (
        df.agg(percentile_approx(key, fractions, 100)).first()[0] if fractions else None
    )
    if not quantiles:
        return [df]
    bounds = [lit(quantile) for quantile in sorted(set(quantiles))]
    inner_ranges = [(key > low) & (key <= high) for low, high in pairwise(bounds)]
    return [
        df.where(in_range)
        for in_range in [key <= bounds[0], *inner_ranges, key > bounds[-1]]
    ]
