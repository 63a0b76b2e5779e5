"""Restore raw files from their archive tables, to reprocess them exactly as they arrived.

Only files under the lake's activity or customer folder are restored.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from cartwake.concurrency import run_concurrently
from cartwake.functions.measures import alias_columns
from cartwake.operators.skew import salted_join
from cartwake.sources import tables
from cartwake.sources.file_names import build_storage_path
from cartwake.sources.lake import CUSTOMERS, RAW, Lake
from cartwake.sources.named_files import write_named_files
from cartwake.workspace import new_folder_path


def restore_activity_files(
    lines: DataFrame, lake: Lake, part_lines: int = 50_000
) -> None:
    """Write archived lines back to their source files, preserving line order.

    Files longer than ``part_lines`` lines are split into parts written by multiple tasks. Readers
    treat the parts as a single logical file.
    """
    source_file = col("source_file")
    path = build_storage_path(source_file, floor((col("line_no") - 1) / part_lines))
    lines_with_paths = lines.where(source_file.startswith(f"{RAW}/")).select(
        "line_no", *alias_columns(path=path, text=col("line_text"))
    )
    write_named_files(lines_with_paths, lake.path())


def restore_customer_files(files: DataFrame, lake: Lake) -> None:
    """Restore archived customer files, skipping directory markers, which have no content."""
    source_file = col("source_file")
    text = col("file_text")
    is_file = (
        source_file.startswith(f"{CUSTOMERS}/")
        & ~source_file.endswith("/")
        & text.isNotNull()
    )
    columns = alias_columns(
        path=build_storage_path(source_file, lit(0)), line_no=lit(1), text=text
    )
    write_named_files(files.where(is_file).select(columns), lake.customer_path())


def restore_lake(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> Lake:
    """Restore all archived raw files in ``data_dir``, by default to a new shared folder."""
    lake = lake or Lake(new_folder_path(spark, "lake"))
    run_concurrently(
        spark,
        lambda: restore_activity_files(
            tables.read_archived_activity_lines(spark, data_dir), lake
        ),
        lambda: restore_customer_files(
            tables.read_archived_customer_files(spark, data_dir), lake
        ),
    )
    return lake


def split_by_arrival(lines: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Split archived lines into consecutive batches of whole files, ordered by ``landed_at``."""
    arrival_times = lines.groupBy("source_file").agg(
        F.min("landed_at").alias("arrival")
    )
    for batch_files in tables.split_in_order(
        arrival_times, col("arrival"), num_batches
    ):
        yield salted_join(lines, batch_files, ["source_file"], "semi", row_id="line_no")
