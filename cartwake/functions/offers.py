"""Discount eligibility rules for abandoned carts."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

# The labels that downstream systems expect in ``cart_status`` and ``price_bucket``.
ABANDONED = "Abandoned"
ACTIVE = "Active"
BUCKET_5 = "Bucket5"
BUCKET_10 = "Bucket10"
NOT_ELIGIBLE = "Not_Eligible"


@dataclass(frozen=True)
class OfferLimits:
    """Inclusive thresholds for the discount buckets."""

    min_units: int = 2
    min_value: Decimal = Decimal(1)
    max_bucket5_value: Decimal = Decimal(100)


DEFAULT_OFFER_LIMITS = OfferLimits()


def cart_status(units: Column, limits: OfferLimits = DEFAULT_OFFER_LIMITS) -> Column:
    """Return ``Abandoned`` if the cart has enough units for a reminder, otherwise ``Active``."""
    return when(units >= limits.min_units, ABANDONED).otherwise(ACTIVE)


def price_bucket(
    units: Column, value: Column, limits: OfferLimits = DEFAULT_OFFER_LIMITS
) -> Column:
    """Return the discount bucket. Pass ``value`` as a decimal for exact threshold comparisons."""
    is_eligible = (units >= limits.min_units) & (value >= lit(limits.min_value))
    return (
        when(is_eligible & (value <= lit(limits.max_bucket5_value)), BUCKET_5)
        .when(is_eligible, BUCKET_10)
        .otherwise(NOT_ELIGIBLE)
    )


def discount_percent(bucket: Column) -> Column:
    """Return the bucket's discount percentage (5 or 10), or null if it is not eligible."""
    return when(bucket == BUCKET_5, 5).when(bucket == BUCKET_10, 10)


def discount(value: Column, bucket: Column) -> Column:
    """Return the discount amount for a decimal cart ``value``, rounded half up to the cent."""
    return F.round(value * discount_percent(bucket) * lit(Decimal("0.01")), 2)
