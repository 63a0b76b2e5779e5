"""Validation rules for the storefront data.

Each check has two steps: the first returns the invalid records, so that they can be stored and
inspected, and the second counts their violations.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    when,
)

from cartwake import schemas
from cartwake.functions.events import (
    is_abandoned_checkout,
    is_cart_event,
    is_failure,
    is_success,
    is_successful_checkout,
    is_type,
)
from cartwake.functions.measures import alias_columns, row_digest, total
from cartwake.operators.skew import with_group_aggregates
from cartwake.schemas import CUSTOMER_FIELDS, EVENT_FIELDS
from cartwake.workspace import materialize

_ALLOWED_VALUES = {
    "login_method": schemas.LOGIN_METHODS,
    "logout_reason": schemas.LOGOUT_REASONS,
    "failure_reason": schemas.FAILURE_REASONS,
    "category": schemas.CATEGORIES,
    "payment_method": schemas.PAYMENT_METHODS,
}

INTEGRITY_RULES = (
    "unknown_user",
    "unknown_product",
    "shared_session",
    "repeated_order",
    "incomplete_customer",
    "bad_region",
    "bad_device",
    "repeated_customer",
    "conflicting_customer",
)


def _any_null(*names: str) -> Column:
    return reduce(or_, map(isnull, names))


def _is_not_in(name: str, values: Sequence[str]) -> Column:
    return ~col(name).isin(*values)


def _event_rules() -> dict[str, Column]:
    """Return the violation predicate for each event rule. A null result is not a violation."""
    valid_status = (
        is_success() | (is_failure() & ~is_type("logout")) | is_abandoned_checkout()
    )
    min_quantity = when(is_type("cart-remove"), 0).otherwise(1)
    valid_quantity = col("quantity").between(min_quantity, schemas.MAX_QUANTITY)
    return {
        "missing_core": _any_null(
            "event_ts", "user_id", "session_id", "activity_type", "status"
        ),
        "bad_type": _is_not_in("activity_type", schemas.ACTIVITY_TYPES),
        "bad_status": is_type(*schemas.ACTIVITY_TYPES) & ~valid_status,
        "missing_cart_field": is_cart_event()
        & _any_null("product_id", "quantity", "cart_price"),
        "bad_quantity": is_cart_event() & ~valid_quantity,
        "bad_price": is_cart_event()
        & ~col("cart_price").between(*schemas.UNIT_PRICE_RANGE),
        "missing_order_id": is_successful_checkout() & _any_null("order_id"),
        "missing_reason": is_failure() & _any_null("failure_reason"),
        "unlisted_value": reduce(
            or_, [_is_not_in(*item) for item in _ALLOWED_VALUES.items()]
        ),
        "repeated_event": col("event_seq") > col("first_delivery"),
    }


def offending_events(events: DataFrame) -> DataFrame:
    """Return invalid events, with the rules each one violates in ``broken_rules``.

    Duplicates are detected using a hash of the event fields to avoid sorting full rows by content.
    """
    digests = events.select("event_seq", row_digest(*EVENT_FIELDS).alias("digest"))
    agg_spec = ["digest"], {"first_delivery": F.min("event_seq")}
    duplicates = with_group_aggregates(digests, agg_spec, row_id="event_seq").drop(
        "digest"
    )
    duplicates = materialize(duplicates.where("event_seq > first_delivery"))
    flagged_events = events.join(duplicates, "event_seq", "left")
    rules = _event_rules()
    violated_rules = array_compact(
        array(*[when(predicate, rule) for rule, predicate in rules.items()])
    )
    invalid_events = flagged_events.where(reduce(or_, rules.values()))
    return invalid_events.select(*events.columns, violated_rules.alias("broken_rules"))


def count_event_violations(invalid_events: DataFrame, events: DataFrame) -> DataFrame:
    """Count ``violations`` per rule for every batch date in ``events``, including zero counts."""
    rules = list(_event_rules())
    counts = invalid_events.groupBy("batch_date").agg(
        *[count_if(array_contains("broken_rules", rule)).alias(rule) for rule in rules]
    )
    daily_counts = (
        events.select("batch_date")
        .distinct()
        .join(counts, "batch_date", "left")
        .fillna(0)
    )
    return daily_counts.unpivot("batch_date", rules, "rule", "violations")


def _select_violating_keys(
    grouped_df: DataFrame, key: str, **violations: Column
) -> DataFrame:
    counts = grouped_df.select(
        col(key).alias("offending_id"),
        *[count.cast("long").alias(rule) for rule, count in violations.items()],
    )
    unpivoted = counts.unpivot("offending_id", list(violations), "rule", "violations")
    return unpivoted.where(col("violations") > 0)


def offending_ids(
    events: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    regions: Sequence[str] = schemas.REGIONS,
) -> DataFrame:
    """Return each invalid user, product, session or order ID with its violation count per rule."""

    def count_events_by(key: str) -> DataFrame:
        return events.where(col(key).isNotNull()).groupBy(key).count()

    count = col("count")
    session_users = events.select("session_id", "user_id").dropna().distinct()
    users_per_session = session_users.groupBy("session_id").count()
    is_incomplete = reduce(
        or_, [coalesce(name, lit("")) == "" for name in CUSTOMER_FIELDS]
    )
    has_user = col("user_id").isNotNull()
    customer_rules = {
        "incomplete_customer": total(count, where=is_incomplete),
        "bad_region": total(count, where=_is_not_in("region", regions)),
        "bad_device": total(
            count, where=_is_not_in("device_type", schemas.DEVICE_TYPES)
        ),
        "repeated_customer": has_user & (F.sum(count) > 1),
        "conflicting_customer": has_user & (F.count("*") > 1),
    }
    distinct_records = customers.groupBy(*CUSTOMER_FIELDS).count()
    per_customer = distinct_records.groupBy("user_id").agg(
        *alias_columns(**customer_rules)
    )
    unknown_users = count_events_by("user_id").join(
        per_customer.select("user_id"), "user_id", "anti"
    )
    unknown_products = count_events_by("product_id").join(
        products, "product_id", "anti"
    )
    violation_dfs = [
        _select_violating_keys(unknown_users, "user_id", unknown_user=count),
        _select_violating_keys(unknown_products, "product_id", unknown_product=count),
        _select_violating_keys(
            users_per_session, "session_id", shared_session=count > 1
        ),
        _select_violating_keys(
            count_events_by("order_id"), "order_id", repeated_order=count > 1
        ),
        _select_violating_keys(
            per_customer, "user_id", **{rule: col(rule) for rule in customer_rules}
        ),
    ]
    return reduce(DataFrame.unionByName, violation_dfs)


def count_integrity_violations(invalid_ids: DataFrame) -> DataFrame:
    """Sum the ``violations`` from :func:`offending_ids` per rule, including zero counts."""
    sums = [
        total("violations", where=col("rule") == rule).alias(rule)
        for rule in INTEGRITY_RULES
    ]
    return invalid_ids.agg(*sums).unpivot(
        [], list(INTEGRITY_RULES), "rule", "violations"
    )
