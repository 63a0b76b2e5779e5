"""Streaming jobs for open cart contents and idle cart alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, struct, when

from cartwake.functions.events import is_cart_event, is_checkout, is_timed
from cartwake.functions.measures import (
    cast_to_double,
    null_as_false,
    alias_columns,
    one_if,
    total,
)
from cartwake.operators import carts
from cartwake.operators.carts import CART_FIELDS, WHOLE_HISTORY
from cartwake.operators.ordered import (
    following,
    reverse_running_sum,
    with_ordered_windows,
)
from cartwake.operators.skew import salted_join
from cartwake.schemas import (
    COUNT,
    TIMESTAMP,
    MONEY_SUM,
    TEXT,
    select_activity_schema,
    struct_of,
)
from cartwake.streaming.job import LiveTable, earliest

_STEPS_SCHEMA = select_activity_schema(
    "event_seq", "event_ts", "user_id", "session_id", "activity_type"
)
_CART_LINES_SCHEMA = struct_of(
    user_id=TEXT,
    product_id=TEXT,
    final_quantity=COUNT,
    product_cart_price=MONEY_SUM,
    last_event_ts=TIMESTAMP,
)
_ALERTS_SCHEMA = struct_of(
    event_seq=COUNT,
    user_id=TEXT,
    session_id=TEXT,
    alert_at=TIMESTAMP,
    cart_events=COUNT,
    started_at=TIMESTAMP,
)


class OpenCartLines(LiveTable):
    """Maintains each user's current cart contents across the full event history.

    The state holds the events retained by the cart rules and each user's last purchase. A late row
    can drop more events but never restore a dropped one, so state size is bounded by open carts.
    """

    columns = ("event_seq", *CART_FIELDS)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        state_schema = select_activity_schema(*self.columns)
        self._events = self._table(
            "events", state_schema, "event_seq", cluster_by="user_id"
        )
        self._lines = self._table("lines", _CART_LINES_SCHEMA, *WHOLE_HISTORY.line_key)

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.where(carts.shapes_carts())

    def apply(self, batch: DataFrame, load_id: str) -> None:
        users = batch.select("user_id").distinct()
        prefilter = self._events.near(batch)
        stored_events = self._events.lookup(
            lambda df: salted_join(
                df.where(prefilter), users, ["user_id"], "semi", sample_from=batch
            )
        )
        old_state = self._stage("before", stored_events)
        flagged_df = carts.apply_cart_rules(old_state.unionByName(batch), WHOLE_HISTORY)
        is_last_purchase = is_checkout() & (col("event_ts") == col("last_checkout_ts"))
        retained_df = flagged_df.where(col("kept") | is_last_purchase).select(
            *self.columns
        )
        new_state = self._stage("after", retained_df)
        # Write the state last so that a retry after a partial failure reads it unchanged.
        self._lines.replace(
            load_id, _aggregate_cart_lines(old_state), _aggregate_cart_lines(new_state)
        )
        self._events.replace(load_id, old_state, new_state)

    def read(self) -> DataFrame:
        return cast_to_double(self._lines.read(), "product_cart_price")


def _aggregate_cart_lines(state: DataFrame) -> DataFrame:
    aggregates = alias_columns(
        final_quantity=total("quantity"),
        product_cart_price=total("cart_price"),
        last_event_ts=F.max("event_ts"),
    )
    return state.where(is_cart_event()).groupBy(WHOLE_HISTORY.line_key).agg(*aggregates)


def _compute_idle_alerts(events: DataFrame, timeout: timedelta) -> DataFrame:
    """Return an alert for each cart event with no later event by its user within ``timeout``.

    ``events`` holds timestamped cart events and purchases; only rows with ``may_alert`` can trigger
    an alert. Each alert summarizes the user's cart events since their previous alert or purchase:
    ``cart_events`` is their count and ``started_at`` is their earliest timestamp.
    """
    alert_at = col("event_ts") + lit(timeout)
    is_idle = is_cart_event() & ~null_as_false(col("next_ts") <= alert_at)
    sessionized_df = with_ordered_windows(
        events.withColumn("pays", is_checkout()),
        ["user_id"],
        ["event_ts", "pays", "event_seq"],
        {"next_ts": following(col("event_ts"))},
        {"run": reverse_running_sum(one_if(is_idle | col("pays")))},
    )
    details = struct("event_seq", "session_id", alert_at.alias("alert_at"))
    alert = when(is_idle & col("may_alert"), details)
    return (
        sessionized_df.groupBy("user_id", "run")
        .agg(
            *alias_columns(
                alert=F.max(alert), cart_events=count("*"), started_at=F.min("event_ts")
            )
        )
        .where(col("alert").isNotNull())
        .select("user_id", "alert.*", "cart_events", "started_at")
    )


class IdleCartAlerts(LiveTable):
    """Maintains alerts for carts that stay idle for ``timeout`` without a purchase.

    Each micro-batch recomputes one time range per user: the range of their new events, extended
    to cover any affected alerts. Alerts invalidated by late events are removed.
    """

    columns = (*_STEPS_SCHEMA.names, "status")

    def __init__(
        self, spark: SparkSession, root: str, timeout: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, root)
        self._patience = timeout
        self._steps = self._table("steps", _STEPS_SCHEMA, "event_seq")
        self._alerts = self._table("alerts", _ALERTS_SCHEMA, "event_seq")

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.where(carts.shapes_carts() & is_timed()).select(
            _STEPS_SCHEMA.names
        )

    def apply(self, batch: DataFrame, load_id: str) -> None:
        self._steps.append(load_id, batch)
        timeout = lit(self._patience)
        since = col("since")
        until = col("until")
        batch_ranges = _get_user_time_ranges(batch.select("user_id", "event_ts"))
        is_recent = col("alert_at") >= earliest(batch, "event_ts")
        is_affected = (col("alert_at") >= since) & (
            col("started_at") <= until + timeout
        )
        affected = self._alerts.lookup(
            lambda alerts: alerts.where(is_recent)
            .join(batch_ranges, "user_id")
            .where(is_affected)
        )
        affected = self._stage("touched", affected)

        bounds = explode(array("started_at", col("alert_at") - timeout))
        timestamps = batch.select("user_id", "event_ts").union(
            affected.select("user_id", bounds)
        )
        recent = self._steps.appended().where(
            col("event_ts") >= earliest(timestamps, "event_ts")
        )
        # Look ahead past each range only to check whether the cart goes idle after its last event.
        events = salted_join(
            recent, _get_user_time_ranges(timestamps), ["user_id"], sample_from=batch
        )
        events = events.where(col("event_ts").between(since, until + timeout))
        events = self._stage(
            "steps", events.withColumn("may_alert", col("event_ts") <= until)
        )
        self._alerts.replace(
            load_id, affected, _compute_idle_alerts(events, self._patience)
        )

    def read(self) -> DataFrame:
        """Return the current alerts. An alert is due once its ``alert_at`` time has passed."""
        return self._alerts.read().drop("started_at")


def _get_user_time_ranges(df: DataFrame) -> DataFrame:
    return df.groupBy("user_id").agg(
        *alias_columns(since=F.min("event_ts"), until=F.max("event_ts"))
    )
