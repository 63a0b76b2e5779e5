"""Explicit schemas for the storefront data and allowed values for its categorical columns.

Schemas are never inferred, so a day without checkouts still has an ``order_id`` column and phone
numbers keep their leading zeros. Timestamps are timezone-naive UTC and monetary values are decimal.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
COUNT = LongType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(12, 2)
MONEY_SUM = DecimalType(38, 2)


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Fields of a storefront event. Fields that do not apply to the event type are null.
EVENT_FIELDS = {
    "event_ts": TIMESTAMP,
    "user_id": TEXT,
    "session_id": TEXT,
    "activity_type": TEXT,
    "status": TEXT,
    "login_method": TEXT,
    "logout_reason": TEXT,
    "failure_reason": TEXT,
    "product_id": TEXT,
    "product_name": TEXT,
    "category": TEXT,
    "quantity": COUNT,
    "cart_price": MONEY,
    "order_id": TEXT,
    "cart_total_amount": MONEY,
    "item_count": COUNT,
    "payment_method": TEXT,
}

# JSON key for ``event_ts`` in the raw files.
EVENT_TIME_KEY = "timestamp"
EVENT_KEYS = {
    name: EVENT_TIME_KEY if name == "event_ts" else name for name in EVENT_FIELDS
}

# Fields of a storefront customer record.
CUSTOMER_FIELDS = {
    "user_id": TEXT,
    "name": TEXT,
    "user_email": TEXT,
    "phone_number": TEXT,
    "address": TEXT,
    "device_type": TEXT,
    "region": TEXT,
    "ip_address": TEXT,
}
PROFILE_FIELDS = tuple(name for name in CUSTOMER_FIELDS if name != "user_id")

ACTIVITY = struct_of(event_seq=COUNT, batch_date=DATE, source_file=TEXT, **EVENT_FIELDS)
CUSTOMERS = struct_of(
    record_seq=COUNT, source_file=TEXT, landed_at=TIMESTAMP, **CUSTOMER_FIELDS
)
PRODUCTS = struct_of(
    product_id=TEXT, product_name=TEXT, category=TEXT, price_per_unit=DecimalType(14, 4)
)
RECEIPTS = struct_of(
    batch_id=TEXT,
    sent_at=TIMESTAMP,
    status_code=IntegerType(),
    cart_log_path=TEXT,
    active_log_count=COUNT,
    customer_master_path=TEXT,
    master_count=COUNT,
    error_text=TEXT,
)
ARCHIVED_LINES = struct_of(
    source_file=TEXT, line_no=COUNT, landed_at=TIMESTAMP, line_text=TEXT
)
ARCHIVED_FILES = struct_of(source_file=TEXT, landed_at=TIMESTAMP, file_text=TEXT)

# Schemas of the published tables.
_CART_TOTALS = {"total_quantity": COUNT, "total_cart_price": DoubleType()}
TOTALS = struct_of(batch_date=DATE, user_id=TEXT, **_CART_TOTALS)
SEGMENTS = struct_of(
    batch_date=DATE,
    user_id=TEXT,
    name=TEXT,
    user_email=TEXT,
    phone_number=TEXT,
    **_CART_TOTALS,
    cart_status=TEXT,
    price_bucket=TEXT,
)
ENRICHED = struct_of(
    batch_date=DATE, **(CUSTOMER_FIELDS | EVENT_FIELDS), **_CART_TOTALS
)
DAY_REPORTS = struct_of(
    batch_date=DATE,
    run_status=TEXT,
    files=COUNT,
    readable_lines=COUNT,
    unreadable_lines=COUNT,
    segment_rows=COUNT,
    enriched_rows=COUNT,
)

# Allowed values for the storefront's categorical columns.
CART_TYPES = ("cart-add", "cart-update", "cart-remove")
ACTIVITY_TYPES = ("login", "logout", *CART_TYPES, "checkout")
LOGIN_METHODS = ("email", "google", "facebook", "apple")
LOGOUT_REASONS = ("user_initiated", "session_timeout")
LOGIN_FAILURES = ("invalid_credentials", "account_locked", "mfa_failed")
CART_FAILURES = ("out_of_stock", "invalid_quantity", "product_not_found")
CHECKOUT_FAILURES = ("card_declined", "technical_error", "inventory_issue")
FAILURE_REASONS = (*LOGIN_FAILURES, *CART_FAILURES, *CHECKOUT_FAILURES)
CATEGORIES = ("Electronics", "Clothing", "Books", "Home", "Beauty", "Sports")
PAYMENT_METHODS = ("credit_card", "paypal", "apple_pay")
DEVICE_TYPES = ("Desktop", "Mobile", "Tablet")
REGIONS = ("US", "EU", "APAC", "LATAM")

# Inclusive bounds that the storefront allows on a cart event.
MAX_QUANTITY = 5
UNIT_PRICE_RANGE = (10, 500)

# Upload receipt status codes.
UPLOAD_SENT = 200
UPLOAD_FAILED = 500


def select_activity_schema(*names: str) -> StructType:
    """Return the subset of the activity schema with the named columns, in the given order."""
    return StructType([ACTIVITY[name] for name in names])
