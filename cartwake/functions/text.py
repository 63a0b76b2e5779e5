"""Normalize contact details for matching."""

from pyspark.sql import Column
from pyspark.sql.functions import length, lower, regexp_replace, trim, when

_MIN_PHONE_DIGITS = 7


def normalize_email(email: Column) -> Column:
    """Trim and lowercase an email address, or return null if it has no ``@``."""
    return when(email.contains("@"), lower(trim(email)))


def normalize_phone(phone: Column) -> Column:
    """Return the digits of a phone number, or null for a too-short or all-zero placeholder."""
    digits = regexp_replace(phone, "[^0-9]", "")
    return when((length(digits) >= _MIN_PHONE_DIGITS) & digits.rlike("[1-9]"), digits)
