"""Streaming jobs that process files as they land in a lake's raw folder."""

import hashlib
import logging
from collections.abc import Callable, Sequence
from threading import Thread

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.streaming import StreamingQuery

from cartwake.errors import JOB_ERRORS
from cartwake.functions.measures import alias_columns, total
from cartwake.plans.daily import BOTH, DailyOutput, run_daily_job
from cartwake.schemas import EVENT_FIELDS
from cartwake.sources.file_names import extract_batch_date
from cartwake.sources.lake import RAW, Lake
from cartwake.sources.raw import scan_activity_files
from cartwake.sources.storage import Storage, is_hidden
from cartwake.sources.text_files import relative_file_path
from cartwake.streaming.job import start_stream

log = logging.getLogger(__name__)

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTING_OPTIONS = {
    "recursiveFileLookup": "true",
    # Include late files. By default, Spark ignores files over a week older than the newest one.
    "maxFileAge": "36500d",
    # Larger backlogs are split across multiple micro-batches.
    "maxFilesPerTrigger": "100000",
}
_SEARCH_INTERVAL_SECONDS = 60


def _watch_raw_files(
    spark: SparkSession,
    lake: Lake,
    state_dir: str,
    handler: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Stream the ``path`` and ``batch_date`` of each new file in a date folder to ``handler``.

    Spark's file listing skips hidden files, so each one's path is written to a visible marker file.
    """
    marker_dir = f"{state_dir}/hidden-files"
    lake_storage = Storage(spark, lake.root)
    lake_storage.make_folder(lake.path(RAW))

    def register_hidden_files() -> None:
        storage = Storage(spark, marker_dir)
        with storage.temporary_folder(marker_dir) as staging_dir:
            existing_markers = set(storage.names(marker_dir))
            for path in filter(is_hidden, lake_storage.all_files(lake.path(RAW))):
                if (
                    name := hashlib.sha256(path.encode()).hexdigest()
                ) not in existing_markers:
                    storage.make_marker(f"{staging_dir}/{name}", f"{RAW}/{path}")
            storage.move_contents(staging_dir, marker_dir)

    def poll_hidden_files() -> None:
        while not query.awaitTermination(_SEARCH_INTERVAL_SECONDS):
            try:
                register_hidden_files()
            except JOB_ERRORS:
                log.exception(
                    "Could not search %s for hidden files; will try again", lake.root
                )

    register_hidden_files()
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_FILE_LISTING_SCHEMA)
        .options(**_LISTING_OPTIONS)
    )
    visible = reader.load(lake.path(RAW)).select(
        relative_file_path(spark, lake.root).alias("path")
    )
    paths = visible.union(reader.load(marker_dir).select(col("content").cast("string")))
    df = paths.withColumn("batch_date", extract_batch_date(col("path"))).dropna()
    query = start_stream(
        df.writeStream.foreachBatch(handler), f"{state_dir}/checkpoint", interval
    )
    if interval:
        Thread(target=poll_hidden_files, daemon=True).start()
    return query


def start_refresh(
    spark: SparkSession,
    lake: Lake,
    state_dir: str,
    interval: str | None = None,
    outputs: Sequence[DailyOutput] = BOTH,
) -> StreamingQuery:
    """Republish ``outputs`` for each day that receives new files, however late they arrive.

    A late checkout invalidates an offer, so each affected day is rebuilt from all of its files;
    other days are unchanged. The stream itself reads only file names. Replaying a micro-batch after
    a restart is idempotent because it overwrites the same days.
    """

    def republish(new_files: DataFrame, _batch_id: int) -> None:
        if days := [
            row.batch_date
            for row in new_files.select("batch_date").distinct().collect()
        ]:
            run_daily_job(spark, lake, outputs, days)

    return _watch_raw_files(spark, lake, state_dir, republish, interval)


class RawIngest:
    """Appends each raw line exactly once, either to a typed event table or to quarantine.

    Both outputs are partitions of one table, subpartitioned by date. Each micro-batch is published
    with a single folder move, so the two are committed together.
    """

    def __init__(self, spark: SparkSession, lake: Lake, root: str):
        self._spark = spark
        self._lake = lake
        self._root = root

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start streaming from the raw folder, resuming after the last ingested file."""
        return _watch_raw_files(
            self._spark, self._lake, self._root, self._append, interval
        )

    def events(self) -> DataFrame:
        """Return ingested events with the sequence number, date and file that reports expect."""
        return self._store("events").select(
            "event_seq", "batch_date", "source_file", *EVENT_FIELDS
        )

    def quarantine(self) -> DataFrame:
        """Return the malformed lines with their batch date and source file."""
        return self._store("quarantine").select(
            "batch_date", "source_file", "unreadable_text"
        )

    def file_report(self) -> DataFrame:
        """Return loaded and quarantined row counts, event time range and total units per file."""
        is_valid = col("unreadable_text").isNull()
        aggregates = alias_columns(
            loaded_rows=count_if(is_valid),
            quarantined_rows=count_if(~is_valid),
            first_event_ts=F.min("event_ts"),
            last_event_ts=F.max("event_ts"),
            loaded_units=total("quantity"),
        )
        lines = self.events().unionByName(self.quarantine(), allowMissingColumns=True)
        return lines.groupBy("source_file", "batch_date").agg(*aggregates)

    def _append(self, new_files: DataFrame, batch_id: int) -> None:
        storage = Storage(self._spark, self._root)
        target = f"{self._root}/lines/batch={batch_id}"
        paths = [row.path for row in new_files.collect()]
        if paths and not storage.exists(target):
            with storage.temporary_folder(self._root) as temp_dir:
                staging_dir = f"{temp_dir}/lines"
                self._lines(paths).write.partitionBy("store", "batch_date").parquet(
                    staging_dir
                )
                storage.move({staging_dir: target})

    def _lines(self, paths: Sequence[str]) -> DataFrame:
        store = when(col("unreadable_text").isNull(), "events").otherwise("quarantine")
        return scan_activity_files(self._spark, self._lake, paths).withColumn(
            "store", store
        )

    def _store(self, name: str) -> DataFrame:
        lines = self._lines([])
        folder = f"{self._root}/lines"
        if Storage(self._spark, folder).exists(folder):
            lines = self._spark.read.schema(lines.schema).parquet(folder)
        return lines.where(col("store") == name)
