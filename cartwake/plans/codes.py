"""Persistent ledger of promo codes and their redemption status."""

import secrets
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    left,
    lit,
    sequence,
    sha2,
    struct,
    to_json,
    upper,
    when,
)
from pyspark.sql.types import BooleanType, IntegerType

from cartwake.functions.events import is_successful_checkout
from cartwake.functions.measures import cast_to_double, alias_columns
from cartwake.functions.offers import discount_percent
from cartwake.operators.carts import DAILY
from cartwake.operators.skew import skew_join
from cartwake.plans.merges import EventTable
from cartwake.plans.outputs import daily_offers
from cartwake.schemas import COUNT, DATE, MONEY, TEXT, struct_of
from cartwake.sources.keyed_table import KeyedTable
from cartwake.sources.storage import Storage
from cartwake.workspace import materialize, temporary_steps

_CODE_COLUMNS = [*DAILY.cart_key, "promo_code", "discount_percent"]
_LEDGER_SCHEMA = struct_of(
    batch_date=DATE,
    user_id=TEXT,
    promo_code=TEXT,
    discount_percent=IntegerType(),
    is_replaced=BooleanType(),
    order_seq=COUNT,
    discount=MONEY,
)
_CODE_DIGITS = 24


class CodeLedger:
    """Ledger with one promo code per daily offer to a known customer, stored under ``root``.

    An order is attributed to the user's latest offer issued 1 to ``valid_days`` days earlier. The
    first attributed order redeems the code. Redelivered orders are deduplicated.
    """

    def __init__(self, spark: SparkSession, root: str, valid_days: int = 7):
        self._spark, self._valid_days = spark, valid_days
        self._codes = KeyedTable(
            spark, f"{root}/codes", _LEDGER_SCHEMA, DAILY.cart_key, cluster_by="user_id"
        )
        self._orders = EventTable(spark, f"{root}/orders")
        self._storage = Storage(spark, root)
        self._days_folder = f"{root}/days"

    def update(self, events: DataFrame, customers: DataFrame) -> None:
        """Issue codes for complete days of events and recompute redemptions for affected users.

        Days can be loaded out of order or reprocessed. Issued codes are never changed or revoked.
        """
        # Hashing with a secret makes codes unguessable but deterministic across task retries.
        secret = secrets.token_hex()
        hash_input = to_json(struct(lit(secret), *DAILY.cart_key))
        code_exprs = alias_columns(
            promo_code=upper(left(sha2(hash_input, 256), lit(_CODE_DIGITS))),
            discount_percent=discount_percent(col("price_bucket")),
        )
        purchases = events.where(is_successful_checkout() & isnotnull("user_id"))
        self._orders.merge(purchases)
        with temporary_steps(self._spark):
            offers = daily_offers(events).join(customers, "user_id", "semi")
            offers = materialize(offers.select(*DAILY.cart_key, *code_exprs))
            users = offers.select("user_id").union(purchases.select("user_id"))
            users = materialize(users.distinct())
            pruning_filter = self._codes.near(users)
            existing = self._codes.lookup(
                lambda df: df.where(pruning_filter).join(users, "user_id", "semi")
            )
            existing = materialize(existing)
            codes = existing.select(_CODE_COLUMNS).unionByName(
                offers.join(existing, DAILY.cart_key, "anti")
            )
            orders = skew_join(self._orders.read(), users, ["user_id"], "semi")
            self._codes.replace(
                secrets.token_hex(8), existing, self._settle(codes, orders)
            )
        max_batch_date = events.agg(F.max("batch_date")).first()[0]
        if max_batch_date and max_batch_date > self._last_day():
            self._storage.make_marker(f"{self._days_folder}/{max_batch_date}")

    def read(self) -> DataFrame:
        """Return each code with its status: ``redeemed``, ``replaced``, ``expired`` or ``open``."""
        age_days = datediff(lit(self._last_day().isoformat()), "batch_date")
        status = (
            when(isnotnull("order_seq"), "redeemed")
            .when(col("is_replaced"), "replaced")
            .when(age_days >= self._valid_days, "expired")
            .otherwise("open")
        )
        codes = cast_to_double(self._codes.read(), "discount")
        return codes.select(
            *_CODE_COLUMNS, status.alias("code_status"), "order_seq", "discount"
        )

    def _last_day(self) -> date:
        days = map(date.fromisoformat, self._storage.names(self._days_folder))
        return max(days, default=date.min)

    def _settle(self, codes: DataFrame, orders: DataFrame) -> DataFrame:
        """Match each code to the first order in its validity window and compute the discount.

        Both join sides have at most one row per user and day, so high-volume users cause no skew.
        """
        day = col("batch_date")
        order = struct(
            day, isnull("event_ts"), "event_ts", "event_seq", "cart_total_amount"
        )
        first_orders = orders.groupBy("user_id", day.alias("order_day")).agg(
            F.min(order).alias("order")
        )
        gap_days = datediff(
            lead(day).over(Window.partitionBy("user_id").orderBy(day)), day
        )
        valid_until = date_add(day, least("gap", lit(self._valid_days)))
        codes_with_orders = (
            codes.withColumn("gap", gap_days)
            .withColumn("order_day", explode(sequence(date_add(day, 1), valid_until)))
            .join(first_orders, ["user_id", "order_day"], "left")
            .groupBy(*_CODE_COLUMNS, "gap")
            .agg(F.min("order").alias("order"))
        )
        order_seq = col("order.event_seq")
        amount = greatest("order.cart_total_amount", lit(0))
        discount = F.round(amount * col("discount_percent") * lit(Decimal("0.01")), 2)
        return codes_with_orders.select(
            *_CODE_COLUMNS,
            (col("gap") < self._valid_days).alias("is_replaced"),
            *alias_columns(
                order_seq=order_seq, discount=when(order_seq.isNotNull(), discount)
            ),
        )
