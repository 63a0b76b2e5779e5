"""Streaming metrics for error rates and revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by, window
from pyspark.sql.streaming import StreamingQuery

from cartwake.functions.events import is_failure, is_successful_checkout, is_timed
from cartwake.functions.measures import cast_to_double, alias_columns, null_as_zero
from cartwake.operators.dimensions import latest_profiles
from cartwake.operators.skew import salted_join
from cartwake.schemas import COUNT, DATE, TIMESTAMP, MONEY, MONEY_SUM, TEXT, struct_of
from cartwake.session import settings
from cartwake.streaming.job import LiveTable, earliest
from cartwake.workspace import stored

_WINDOWS_SCHEMA = struct_of(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    activity_type=TEXT,
    event_count=COUNT,
    failures=COUNT,
)
_SALES_KEY = {"order_date": DATE, "region": TEXT, "payment_method": TEXT}
_ORDERS_SCHEMA = struct_of(
    order_id=TEXT, event_seq=COUNT, **_SALES_KEY, revenue=MONEY, units=COUNT
)
_SALES_SCHEMA = struct_of(
    **_SALES_KEY, order_count=COUNT, revenue=MONEY_SUM, units=COUNT
)


class FailureWindows(LiveTable):
    """Track error rates per activity type over sliding windows.

    Counts use Spark's built-in streaming aggregation. The state holds one row per window and
    activity type, which is small enough to retain without a watermark, so late events always count.

    Args:
        spark: The Spark session.
        root: The job's root directory.
        length: The window duration.
        slide: The interval between window starts.
        state_partitions: The number of state store partitions, each of which commits files in every
            micro-batch. Fixed when the stream first starts, and defaults to the session's shuffle
            partition count. If given, it overrides that session setting while the query starts.
    """

    columns = ("event_ts", "activity_type", "status")
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        length: str = "60 minutes",
        slide: str = "15 minutes",
        state_partitions: int | None = None,
    ):
        super().__init__(spark, root)
        self._state_partitions = state_partitions
        self._window = window("event_ts", length, slide)
        self._counts = self._table(
            "windows", _WINDOWS_SCHEMA, "window_start", "activity_type"
        )

    def start(
        self, events: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        overrides = {"spark.sql.shuffle.partitions": str(self._state_partitions)}
        with settings(events.sparkSession, overrides if self._state_partitions else {}):
            return super().start(events, trigger_interval)

    def prepare(self, events: DataFrame) -> DataFrame:
        return (
            events.where(is_timed())
            .groupBy(self._window, "activity_type")
            .agg(
                *alias_columns(event_count=count("*"), failures=count_if(is_failure()))
            )
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
            .drop("window")
        )

    def apply(self, batch: DataFrame, load_id: str) -> None:
        window_start = col("window_start")
        self._counts.merge(
            load_id, batch, where=window_start >= earliest(batch, window_start)
        )

    def read(self) -> DataFrame:
        """Return the failure rate for each window and activity type with at least one failure."""
        windows_with_failures = self._counts.read().where(col("failures") > 0)
        return windows_with_failures.withColumn(
            "failure_rate", col("failures") / col("event_count")
        )


class RegionOrders(LiveTable):
    """Track order count, revenue and units per day, region and payment method.

    Orders are deduplicated by ``order_id``, keeping the lowest ``event_seq``. Totals are updated
    incrementally from each micro-batch's changes to the orders table.
    """

    columns = (
        "event_seq",
        "event_ts",
        "user_id",
        "activity_type",
        "status",
        "order_id",
        "cart_total_amount",
        "item_count",
        "payment_method",
    )

    def __init__(self, spark: SparkSession, root: str, customers: DataFrame):
        super().__init__(spark, root)
        self._regions = stored(latest_profiles(customers, "region"), "regions", root)
        self._orders = self._table(
            "orders", _ORDERS_SCHEMA, "order_id", cluster_by="order_id"
        )
        self._sales = self._table("sales", _SALES_SCHEMA, *_SALES_KEY)

    def prepare(self, events: DataFrame) -> DataFrame:
        orders = events.where(
            is_successful_checkout() & is_timed() & col("order_id").isNotNull()
        )
        derived_columns = alias_columns(
            order_date=col("event_ts").cast("date"),
            revenue=null_as_zero("cart_total_amount"),
            units=null_as_zero("item_count"),
        )
        return orders.select(
            "order_id", "event_seq", "user_id", "payment_method", *derived_columns
        )

    def apply(self, batch: DataFrame, load_id: str) -> None:
        orders_with_region = salted_join(batch, self._regions, ["user_id"], "left")
        self._orders.merge(load_id, orders_with_region, _deduplicate_orders)
        sign = col("change")
        signed_amounts = {name: sign * col(name) for name in ("revenue", "units")}
        sales_deltas = self._orders.changes(load_id).withColumns(
            {"order_count": sign, **signed_amounts}
        )
        self._sales.merge(load_id, sales_deltas, _aggregate_sales)

    def read(self) -> DataFrame:
        return cast_to_double(self._sales.read(), "revenue")


def _deduplicate_orders(orders: DataFrame) -> DataFrame:
    first_values = [
        min_by(name, "event_seq").alias(name)
        for name in orders.drop("order_id").columns
    ]
    return orders.groupBy("order_id").agg(*first_values)


def _aggregate_sales(sales: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in sales.drop(*_SALES_KEY).columns]
    return sales.groupBy(*_SALES_KEY).agg(*sums).where(col("order_count") > 0)
