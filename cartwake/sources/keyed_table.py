"""Upserts and deletes on plain Parquet, for the incremental and streaming jobs.

Spark's file sources do not support ``MERGE``. To avoid a full table rewrite on every load, each
load writes one directory containing only its inserted and deleted rows::

    version=7/            the changes from one load, with ``change`` 1 (insert) or -1 (delete)
    log/7                 the load ID and the table's active versions after the load
    loads/<load id>/v7    an empty marker, written last, that commits the data and log entry

An interrupted load leaves the previous state intact, and loads are idempotent by load ID. The
top-level ``log`` and ``loads`` directories are never listed in full, so a stream can append to them
for years. Each table supports a single writer at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, pmod, struct
from pyspark.sql.types import IntegerType, StructField, StructType

from cartwake.operators.skew import null_safe_join, split_by_key_bitmap
from cartwake.sources.storage import Storage
from cartwake.workspace import create_local_df

# Reserved load ID for a version produced by compacting earlier versions.
_COMPACTION = "=compaction"
_CHANGE_COLUMNS = [
    StructField(name, IntegerType()) for name in ("change", "bucket", "version")
]
_NUM_BUCKETS = 4096


@dataclass
class KeyedTable:
    """A versioned Parquet table updated by incremental loads.

    Attributes:
        spark: The Spark session.
        root: The table directory. A missing directory is treated as an empty table.
        schema: The table schema.
        key: The primary key columns, compared with null-safe equality.
        partition_by: The partition columns within each version directory.
        cluster_by: The lookup column. Files are sorted by its hash bucket, so a small load reads
            only the Parquet pages for the buckets it touches.
        fan_in: The number of same-tier versions merged by each tiered compaction. Readers open
            few versions, and a row is rewritten only a logarithmic number of times.
    """

    spark: SparkSession
    root: str
    schema: StructType
    key: Sequence[str]
    partition_by: Sequence[str] = ()
    cluster_by: str | None = None
    fan_in: int = 16

    def read(self) -> DataFrame:
        """Return the latest snapshot, including commits made by other jobs."""
        self._catch_up()
        versions = list(self._live)
        changes = self._scan(versions)
        df = changes.where(col("change") > 0)
        if len(versions) > 1:
            deletes = changes.where(col("change") < 0)
            df, unaffected_df = split_by_key_bitmap(df, deletes, self.key)
            deletes = deletes.select(
                struct(*self.key).alias("removed_key"),
                col("version").alias("removed_in"),
            )
            keys_match = struct(*self.key) == col("removed_key")
            df = df.join(
                deletes, keys_match & (col("version") < col("removed_in")), "anti"
            )
            df = df.union(unaffected_df)
        return df.select(self.schema.names)

    def appended(self) -> DataFrame:
        """Read an append-only table with a plain scan, without applying deletes."""
        return self._scan(list(self._live)).select(self.schema.names)

    def mentions(self, where: Column) -> DataFrame:
        """Scan rows matching ``where`` without a shuffle. May include duplicate and stale rows."""
        return self._scan(list(self._live)).where(where).select(self.schema.names)

    def lookup(self, filter_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return the current rows selected by ``filter_fn``, which must not duplicate rows.

        Its filters or joins run before deletes are applied, so only selected rows are shuffled.
        """
        return self._net(filter_fn(self._scan(list(self._live)))).drop("change")

    def near(self, df: DataFrame) -> Column:
        """Build a predicate for :meth:`lookup` that prunes buckets with no rows in ``df``."""
        if not self.cluster_by:
            return lit(True)
        buckets = df.agg(collect_set(self._bucket())).first()[0]
        # Pruning would not skip any pages when a load touches most buckets.
        if len(buckets) > _NUM_BUCKETS / 2:
            return lit(True)
        return expr(f"bucket IN ({', '.join(map(str, [-1, *buckets]))})")

    def changes(self, load_id: str) -> DataFrame:
        """Return the rows that a load inserted (``change`` 1) and deleted (``change`` -1)."""
        return self._scan(self._versions_of(load_id)).select(
            *self.schema.names, "change"
        )

    def append(self, load_id: str, df: DataFrame) -> None:
        """Append rows. Their keys must not already exist in the table."""
        self._apply(load_id, self._signed(df, 1))

    def replace(self, load_id: str, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the existing rows ``old_df`` with ``new_df``, writing only the differences."""
        self._apply(
            load_id, self._net(self._signed(old_df, -1).union(self._signed(new_df, 1)))
        )

    def merge(
        self,
        load_id: str,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        on: Sequence[str] | None = None,
        where: Column | None = None,
        fresh: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` into the table.

        Args:
            load_id: The idempotency key for this load.
            df: The incoming rows.
            combine: Builds the new rows from the union of incoming and matching existing rows.
                If omitted, incoming rows must have unique keys and overwrite existing rows.
            on: The join keys. Defaults to the primary key.
            where: A predicate to prune the scan. Must hold for every existing row that could match.
            fresh: Additional insert-only rows whose keys are new and unique within the load.
                They are written directly, without a shuffle.
        """
        on = on or self.key
        incoming_keys = self._typed(df).select(*on).distinct()
        scan_filter = self.near(df) if where is None else self.near(df) & where

        def filter_matches(existing_df: DataFrame) -> DataFrame:
            candidates, _ = split_by_key_bitmap(
                existing_df.where(scan_filter), incoming_keys, on
            )
            return null_safe_join(candidates, incoming_keys, on, "semi")

        old_df = self.lookup(filter_matches)
        new_df = df if combine is None else combine(old_df.union(self._typed(df)))
        self._apply(
            load_id, self._signed(old_df, -1).union(self._signed(new_df, 1)), fresh
        )

    def compact(self) -> None:
        """Compact all current rows into one version, readable as a plain Parquet table."""
        self._compact(list(self._live))

    def superseded_folders(self) -> list[str]:
        """List version directories made obsolete by compaction, for a retention job to expire."""
        return [
            self._folder(v) for v in range(1, self._next_version) if v not in self._live
        ]

    @cached_property
    def _storage(self) -> Storage:
        return Storage(self.spark, self.root)

    @cached_property
    def _live(self) -> dict[int, int]:
        """The active versions, oldest first, mapped to the number of loads each contains."""

        def is_unused(version: int) -> bool:
            return not self._storage.exists(f"{self.root}/log/{version}")

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        latest_version = bisect_left(range(1, upper_bound), True, key=is_unused)
        active_versions = self._live_after(latest_version) or self._live_after(
            latest_version - 1
        )
        if not active_versions and self._storage.any_file(f"{self.root}/loads"):
            raise FileNotFoundError(f"{self.root} has loads, but no log of them")
        return active_versions

    @property
    def _next_version(self) -> int:
        return max(self._live, default=0) + 1

    def _live_after(self, version: int) -> dict[int, int]:
        """Return the active versions as of ``version``, or an empty dict if it is uncommitted."""
        load_id, _, payload = self._storage.read_note(
            f"{self.root}/log/{version}"
        ).rpartition("\n")
        is_committed = load_id and self._storage.exists(self._marker(load_id, version))
        return dict(json.loads(payload)) if is_committed else {}

    def _versions_of(self, load_id: str) -> list[int]:
        return [
            int(name[1:])
            for name in self._storage.names(f"{self.root}/loads/{load_id}")
        ]

    def _catch_up(self) -> bool:
        """Invalidate the version cache if a newer commit exists. Return whether it was stale."""
        if is_stale := bool(self._live_after(self._next_version)):
            del self._live
        return is_stale

    def _marker(self, load_id: str, version: int) -> str:
        return f"{self.root}/loads/{load_id}/v{version}"

    def _folder(self, version: int) -> str:
        return f"{self.root}/version={version}"

    def _scan(self, versions: list[int]) -> DataFrame:
        schema = StructType([*self.schema, *_CHANGE_COLUMNS])
        if not versions:
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.root)
        return reader.parquet(*map(self._folder, versions))

    def _bucket(self) -> Column:
        return pmod(F.hash(self.cluster_by), lit(_NUM_BUCKETS))

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.to(self.schema)

    def _signed(self, df: DataFrame, sign: int) -> DataFrame:
        return self._typed(df).withColumn("change", lit(sign))

    def _net(self, changes: DataFrame) -> DataFrame:
        net_df = changes.groupBy(self.schema.names).agg(
            F.sum("change").cast("int").alias("change")
        )
        return net_df.where(col("change") != 0)

    def _apply(
        self, load_id: str, changes: DataFrame, fresh: DataFrame | None = None
    ) -> None:
        if self._versions_of(load_id):
            self._catch_up()
            return
        self._commit(load_id, changes, fresh)
        while True:
            recent_versions = dict(list(self._live.items())[-self.fan_in :])
            if (
                len(recent_versions) < self.fan_in
                or len(set(recent_versions.values())) > 1
            ):
                return
            self._compact(list(recent_versions))

    def _compact(self, versions: list[int]) -> None:
        self._commit(_COMPACTION, self._net(self._scan(versions)), replaces=versions)

    def _commit(
        self,
        load_id: str,
        changes: DataFrame,
        fresh: DataFrame | None = None,
        replaces: Sequence[int] = (),
    ) -> None:
        if self._catch_up():
            raise FileExistsError(
                f"{self.root} has changed since it was read; run the load again"
            )
        version = self._next_version
        active_versions = {
            v: num_loads for v, num_loads in self._live.items() if v not in replaces
        }
        active_versions[version] = sum(self._live[v] for v in replaces) or 1
        if self.partition_by:
            changes = changes.hint("rebalance", *self.partition_by)
        if fresh is not None:
            changes = changes.union(self._signed(fresh, 1))
        if self.cluster_by:
            changes = changes.withColumn("bucket", self._bucket())
            changes = changes.sortWithinPartitions(*self.partition_by, "bucket")
        writer = changes.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy(*self.partition_by).parquet(self._folder(version))
        log_entry = f"{load_id}\n{json.dumps(list(active_versions.items()))}"
        self._storage.write_note(f"{self.root}/log/{version}", log_entry)
        self._storage.make_marker(self._marker(load_id, version))
        self._live = active_versions
