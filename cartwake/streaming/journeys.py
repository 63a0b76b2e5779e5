"""Streaming jobs for visit sessionization and add-to-checkout matching."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when
from pyspark.sql.types import DoubleType

from cartwake.functions.events import (
    is_add,
    is_after_checkout,
    is_cart_event,
    is_checkout,
    is_successful_add,
    is_successful_checkout,
    is_timed,
    last_event_time,
)
from cartwake.functions.measures import alias_columns, one_if
from cartwake.functions.times import seconds_between, time_bucket
from cartwake.operators.ordered import as_of_join
from cartwake.operators.skew import salted_join
from cartwake.operators.timelines import TIME_ORDER
from cartwake.schemas import COUNT, TIMESTAMP, TEXT, select_activity_schema, struct_of
from cartwake.streaming.job import LiveTable, earliest

_VISITS_SCHEMA = struct_of(
    user_id=TEXT,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    event_count=COUNT,
    cart_events=COUNT,
    last_cart_ts=TIMESTAMP,
    last_checkout_ts=TIMESTAMP,
)
_PURCHASES_SCHEMA = select_activity_schema(
    "event_seq", "event_ts", "session_id", "order_id"
)
_MATCHES_SCHEMA = struct_of(
    event_seq=COUNT,
    session_id=TEXT,
    product_id=TEXT,
    added_at=TIMESTAMP,
    checkout_seq=COUNT,
    order_id=TEXT,
    seconds_to_checkout=DoubleType(),
)


class Visits(LiveTable):
    """Sessionizes each user's events into visits, split on inactivity longer than ``max_gap``.

    Visits can only grow or merge, so the output table also serves as the state. New events are
    pre-aggregated into one interval per time bucket of width ``max_gap``, since events in the same
    bucket always belong to the same visit. This bounds the intervals per user by the number of
    buckets, regardless of event volume.
    """

    columns = ("user_id", "event_ts", "activity_type", "status")

    def __init__(
        self, spark: SparkSession, root: str, max_gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, root)
        self._max_gap = max_gap
        self._visits = self._table("visits", _VISITS_SCHEMA, "user_id", "started_at")

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.where(is_timed() & col("user_id").isNotNull())

    def apply(self, batch: DataFrame, load_id: str) -> None:
        gap = lit(self._max_gap)
        new_intervals = batch.groupBy(
            "user_id", time_bucket(col("event_ts"), self._max_gap)
        ).agg(
            *alias_columns(
                started_at=F.min("event_ts"),
                ended_at=F.max("event_ts"),
                event_count=count("*"),
                cart_events=count_if(is_cart_event()),
                last_cart_ts=last_event_time(is_cart_event()),
                last_checkout_ts=last_event_time(is_successful_checkout()),
            )
        )
        start_times = batch.groupBy("user_id").agg(F.min("event_ts").alias("since"))
        is_recent = col("ended_at") >= earliest(batch, col("event_ts") - gap)
        is_affected = col("ended_at") >= col("since") - gap
        affected = self._visits.lookup(
            lambda visits: visits.where(is_recent)
            .join(start_times, "user_id")
            .where(is_affected)
        )
        all_intervals = affected.union(new_intervals.select(_VISITS_SCHEMA.names))
        self._visits.replace(load_id, affected, self._join_spans(all_intervals))

    def _join_spans(self, intervals: DataFrame) -> DataFrame:
        window = Window.partitionBy("user_id").orderBy("started_at")
        prev_max_end = F.max("ended_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        aggregates = alias_columns(
            started_at=F.min("started_at"),
            ended_at=F.max("ended_at"),
            event_count=F.sum("event_count"),
            cart_events=F.sum("cart_events"),
            last_cart_ts=F.max("last_cart_ts"),
            last_checkout_ts=F.max("last_checkout_ts"),
        )
        new_visit_flag = one_if(col("started_at") > prev_max_end + lit(self._max_gap))
        return (
            intervals.withColumn("after_pause", new_visit_flag)
            .withColumn("visit", F.sum("after_pause").over(window))
            .groupBy("user_id", "visit")
            .agg(*aggregates)
        )

    def read(self) -> DataFrame:
        last_cart_ts = col("last_cart_ts")
        is_abandoned = last_cart_ts.isNotNull() & is_after_checkout(last_cart_ts)
        visits = self._visits.read().withColumn("left_cart", is_abandoned)
        return visits.drop("last_cart_ts", "last_checkout_ts")


class AddToCheckout(LiveTable):
    """Matches each add-to-cart event to the next purchase in its session within ``max_delay``.

    Events may arrive out of order. New adds are matched against stored purchases, and stored adds
    are rematched when a candidate purchase arrives.
    """

    columns = (*_PURCHASES_SCHEMA.names, "activity_type", "status", "product_id")

    def __init__(
        self, spark: SparkSession, root: str, max_delay: timedelta = timedelta(hours=1)
    ):
        super().__init__(spark, root)
        self._within = max_delay
        self._purchases = self._table("purchases", _PURCHASES_SCHEMA, "event_seq")
        self._matches = self._table("matches", _MATCHES_SCHEMA, "event_seq")

    def prepare(self, events: DataFrame) -> DataFrame:
        session_events = events.where(is_timed() & col("session_id").isNotNull())
        return session_events.where(is_successful_add() | is_successful_checkout())

    def apply(self, batch: DataFrame, load_id: str) -> None:
        max_delay = lit(self._within)
        added_at = col("added_at")
        lookback_start = earliest(batch, col("event_ts") - max_delay)
        new_purchases = batch.where(is_checkout())
        self._purchases.append(load_id, new_purchases)

        match_ranges = new_purchases.groupBy("session_id").agg(
            *alias_columns(since=F.min("event_ts") - max_delay, until=F.max("event_ts"))
        )

        def find_affected_matches(matches: DataFrame) -> DataFrame:
            recent = matches.where(added_at >= lookback_start)
            candidates = salted_join(
                recent, match_ranges, ["session_id"], sample_from=batch
            )
            return candidates.where(added_at.between(col("since"), col("until")))

        affected = self._stage("reopened", self._matches.lookup(find_affected_matches))
        cols = ["event_seq", "session_id", "product_id"]
        adds = (
            batch.where(is_add())
            .select(*cols, "event_ts")
            .union(affected.select(*cols, added_at))
        )

        sessions = batch.select("session_id").distinct()
        recent = self._purchases.appended().where(col("event_ts") >= lookback_start)
        purchases = salted_join(
            recent, sessions, ["session_id"], "semi", sample_from=new_purchases
        )
        matches = self._match(adds, self._stage("purchases", purchases))
        self._matches.replace(load_id, affected, matches)

    def _match(self, adds: DataFrame, purchases: DataFrame) -> DataFrame:
        purchase = struct("event_seq", "event_ts", "order_id")
        joined_df = as_of_join(
            adds, purchases, ["session_id"], TIME_ORDER, purchase, "at_or_after"
        )
        added_at = col("event_ts")
        match = when(
            col("match.event_ts") <= added_at + lit(self._within), col("match")
        )
        return joined_df.withColumns(
            {
                "added_at": added_at,
                "checkout_seq": match["event_seq"],
                "order_id": match["order_id"],
                "seconds_to_checkout": seconds_between(added_at, match["event_ts"]),
            }
        )

    def read(self) -> DataFrame:
        return self._matches.read()
