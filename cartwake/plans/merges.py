"""Incremental upserts into the current customer table and the deduplicated event table.

A delivery is an input row, identified by a hash of its input position and content. Counts are
computed from the distinct hashes, and every other aggregate is a min or max. Merges are therefore
idempotent and independent of how loads are split or ordered, so loads can overlap or be replayed.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    pmod,
    struct,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from cartwake.functions.measures import alias_columns, row_digest
from cartwake.operators.skew import split_by_key_bitmap, skew_join
from cartwake.schemas import (
    ACTIVITY,
    COUNT,
    CUSTOMER_FIELDS,
    CUSTOMERS,
    DATE,
    EVENT_FIELDS,
    TIMESTAMP,
    PROFILE_FIELDS,
    TEXT,
    struct_of,
)
from cartwake.sources.keyed_table import KeyedTable
from cartwake.workspace import scratch_folder, stored

_DATE_MODULUS = 3_000
_PROFILES_SCHEMA = struct_of(
    **CUSTOMER_FIELDS,
    record_seq=COUNT,
    landed_at=TIMESTAMP,
    first_landed_at=TIMESTAMP,
    last_landed_at=TIMESTAMP,
    records=COUNT,
)
_EVENTS_SCHEMA = struct_of(
    event_seq=COUNT,
    batch_date=DATE,
    **EVENT_FIELDS,
    deliveries=COUNT,
    fingerprint=BinaryType(),
    event_date=DATE,
)


def _compute_load_id(deliveries: DataFrame) -> str:
    """Return a deterministic load ID from the row count and a content checksum."""
    checksum = F.sum(xxhash64("delivery").cast("decimal(38)"))
    return "x".join(map(str, deliveries.agg(count("*"), checksum).first()))


def _record_deliveries(
    delivery_log: KeyedTable,
    load_id: str,
    deliveries: DataFrame,
    partition_filter: Column | None = None,
    inserts: DataFrame | None = None,
) -> DataFrame:
    """Record ``deliveries`` and return the cumulative ``count`` for each customer or event in them.

    ``inserts`` are also recorded, but need no count because each is the only delivery for its key.
    """
    key_col = delivery_log.cluster_by
    delivery_log.merge(
        load_id,
        deliveries.select(delivery_log.schema.names).distinct(),
        where=partition_filter,
        fresh=inserts,
    )
    pruning_filter = (
        delivery_log.near(deliveries)
        if partition_filter is None
        else delivery_log.near(deliveries) & partition_filter
    )
    affected_keys = deliveries.select(key_col).distinct()

    def filter_to_affected_keys(existing: DataFrame) -> DataFrame:
        candidates, _ = split_by_key_bitmap(
            existing.where(pruning_filter), affected_keys, [key_col]
        )
        return skew_join(candidates, affected_keys, [key_col], "semi")

    return delivery_log.lookup(filter_to_affected_keys).groupBy(key_col).count()


class CustomerTable:
    """Table with one current profile per customer, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        layout = {"cluster_by": "user_id"}
        delivery_schema = struct_of(user_id=TEXT, delivery=BinaryType())
        self._seen = KeyedTable(
            spark, f"{root}/deliveries", delivery_schema, ["delivery"], **layout
        )
        self._profiles = KeyedTable(
            spark, f"{root}/profiles", _PROFILES_SCHEMA, ["user_id"], **layout
        )
        self._rejected = KeyedTable(
            spark, f"{root}/rejected", CUSTOMERS, CUSTOMERS.names
        )

    def merge(self, records: DataFrame) -> None:
        """Upsert customer records by ``user_id``.

        All profile fields come from the record with the highest ``record_seq``. Ties are broken by
        the latest ``landed_at``.
        """
        deliveries = records.withColumn("delivery", row_digest(*CUSTOMERS.names))
        load_id = _compute_load_id(deliveries)
        has_user_id = col("user_id").isNotNull()
        self._rejected.merge(load_id, records.where(~has_user_id).distinct())
        counts = _record_deliveries(self._seen, load_id, deliveries.where(has_user_id))
        timestamp_cols = dict.fromkeys(
            ["first_landed_at", "last_landed_at"], col("landed_at")
        )
        incoming = records.where(has_user_id).withColumns(timestamp_cols)
        self._profiles.merge(
            load_id, incoming, lambda df: _merge_latest_profiles(df, counts)
        )

    def read(self) -> DataFrame:
        """Return the current profiles with first and last arrival times and delivery counts."""
        return self._profiles.read().drop("landed_at")

    def rejected(self) -> DataFrame:
        """Return the records rejected for a null ``user_id``."""
        return self._rejected.read()


def _merge_latest_profiles(profiles: DataFrame, counts: DataFrame) -> DataFrame:
    merged = profiles.groupBy("user_id").agg(
        *alias_columns(
            newest=F.max(struct("record_seq", "landed_at", *PROFILE_FIELDS)),
            first_landed_at=F.min("first_landed_at"),
            last_landed_at=F.max("last_landed_at"),
        )
    )
    return merged.join(counts.toDF("user_id", "records"), "user_id").select(
        "*", "newest.*"
    )


class EventTable:
    """Table of events, deduplicated across all deliveries and batch dates.

    The table is partitioned by event date, which all duplicates of an event share, so a load only
    scans the partitions for its own event dates. Duplicates are detected by fingerprint, and new
    events with no duplicates are inserted without a shuffle.
    """

    def __init__(self, spark: SparkSession, root: str):
        layout = {"partition_by": ["event_date"], "cluster_by": "fingerprint"}
        delivery_schema = struct_of(
            fingerprint=BinaryType(), delivery=BinaryType(), event_date=DATE
        )
        self._seen = KeyedTable(
            spark, f"{root}/deliveries", delivery_schema, ["delivery"], **layout
        )
        self._events = KeyedTable(
            spark, f"{root}/events", _EVENTS_SCHEMA, ["fingerprint"], **layout
        )

    def merge(self, events: DataFrame) -> None:
        """Insert new events and update the delivery counts of existing ones."""
        incoming = events.withColumns(
            {
                "delivery": row_digest(*ACTIVITY.names),
                "fingerprint": row_digest(*EVENT_FIELDS),
                "event_date": col("event_ts").cast("date"),
            }
        )
        with scratch_folder(events.sparkSession) as folder:
            incoming = stored(incoming, "load", folder)
            load_id = _compute_load_id(incoming)
            partition_filter = _event_date_filter(incoming)
            duplicate_keys = stored(
                self._repeated(incoming, partition_filter), "repeated", folder
            )
            duplicate_candidates, inserts = split_by_key_bitmap(
                incoming, duplicate_keys, ["fingerprint"]
            )
            duplicate_candidates = stored(duplicate_candidates, "repeats", folder)
            counts = _record_deliveries(
                self._seen, load_id, duplicate_candidates, partition_filter, inserts
            )
            deduplicate = partial(_deduplicate_events, counts=counts)
            inserts = inserts.withColumn("deliveries", lit(1))
            self._events.merge(
                load_id,
                duplicate_candidates,
                deduplicate,
                where=partition_filter,
                fresh=inserts,
            )

    def read(self) -> DataFrame:
        """Return the first delivery of each event, with its ``deliveries`` count."""
        return self._events.read().drop("fingerprint", "event_date")

    def _repeated(self, incoming: DataFrame, partition_filter: Column) -> DataFrame:
        """Return the incoming fingerprints that are duplicated in the load or already recorded."""
        existing = self._seen.mentions(self._seen.near(incoming) & partition_filter)
        fingerprints = incoming.select("fingerprint", lit(True).alias("in_load"))
        fingerprints = fingerprints.union(existing.select("fingerprint", lit(False)))
        is_duplicate = (bool_or("in_load") & (count("*") > 1)).alias("repeats")
        return (
            fingerprints.groupBy("fingerprint")
            .agg(is_duplicate)
            .where("repeats")
            .select("fingerprint")
        )


def _event_date_filter(events: DataFrame) -> Column:
    """Build a partition filter covering the event dates in a load.

    Dates are compared modulo ``_DATE_MODULUS`` to bound the size of the IN list.
    """
    date_bucket = coalesce(pmod(unix_date("event_date"), lit(_DATE_MODULUS)), lit(-1))
    return date_bucket.isin(events.agg(collect_set(date_bucket)).first()[0])


def _deduplicate_events(events: DataFrame, counts: DataFrame) -> DataFrame:
    first_delivery = F.min(
        struct("event_seq", "batch_date", "event_date", *EVENT_FIELDS)
    ).alias("first")
    deduplicated = (
        events.groupBy("fingerprint")
        .agg(first_delivery)
        .select("fingerprint", "first.*")
    )
    return deduplicated.join(counts.toDF("fingerprint", "deliveries"), "fingerprint")
