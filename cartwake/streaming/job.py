"""Shared logic for starting, resuming and backfilling streaming jobs."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cartwake.sources.keyed_table import KeyedTable
from cartwake.sources.tables import split_in_order
from cartwake.workspace import temporary_steps


def start_stream(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a query with a trigger ``interval`` such as ``"1 minute"``.

    If ``interval`` is None, process all available data and stop.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def earliest(df: DataFrame, timestamp: Column | str) -> Column:
    """Return the minimum ``timestamp`` as a scalar subquery, which lets scans skip older files."""
    return df.agg(F.min(timestamp)).scalar()


class LiveTable(ABC):
    """Base class for tables that are incrementally updated from an event stream.

    The checkpoint and tables are stored under ``root``. Restarting with the same ``root`` resumes
    the job: Spark replays an incomplete micro-batch with its original ID, and the tables skip loads
    they have already committed.

    Attributes:
        columns: The event columns that the job reads.
        output_mode: The output mode of :meth:`prepare`.
    """

    columns: ClassVar[tuple[str, ...]]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def prepare(self, events: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input events."""

    @abstractmethod
    def apply(self, batch: DataFrame, load_id: str) -> None:
        """Update the stored tables with one micro-batch of :meth:`prepare` output."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def start(self, events: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start processing an event stream. See :func:`start_stream` for ``interval``."""
        writer = self.prepare(events.select(*self.columns)).writeStream.outputMode(
            self.output_mode
        )
        return start_stream(
            writer.foreachBatch(self._receive), f"{self.root}/checkpoint", interval
        )

    def replay(self, history: DataFrame, num_splits: int = 2) -> DataFrame:
        """Backfill from a table of historical events and return the result.

        The events are split in input order and appended to the stream's input folder. The stream
        starts and stops once per split, as it would under a scheduler.
        """
        input_dir = f"{self.root}/inbox"
        for split_df in split_in_order(history, col("event_seq"), num_splits):
            split_df.select(*self.columns).write.mode("append").parquet(input_dir)
            stream = self.spark.readStream.schema(history.schema).parquet(input_dir)
            self.start(stream).awaitTermination()
        return self.read()

    def _table(
        self, name: str, schema: StructType, *key: str, cluster_by: str | None = None
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.root}/{name}", schema, key, cluster_by=cluster_by
        )

    def _stage(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize ``df`` for this micro-batch so it is computed once and its size is known."""
        path = f"{self.root}/staged/{name}"
        df.write.mode("overwrite").parquet(path)
        # Read with the job's session, since the stream's may have adaptive execution disabled.
        return self.spark.read.schema(df.schema).parquet(path)

    def _receive(self, batch: DataFrame, batch_id: int) -> None:
        with temporary_steps(self.spark):
            self.apply(self._stage("batch", batch), f"batch{batch_id}")
