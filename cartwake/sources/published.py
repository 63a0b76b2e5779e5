"""Date-partitioned Parquet outputs, their SQL views, and the CSV export of cart totals."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.types import StructType

from cartwake.schemas import TOTALS
from cartwake.sources.storage import Storage
from cartwake.workspace import create_local_df

_DAY_PARTITION_PREFIX = "batch_date="
# Up to this many days, the files each task writes per day are large enough to skip rebalancing.
_FEW_DAYS_THRESHOLD = 3

# Use standard CSV quoting, and preserve whitespace and line breaks within values.
_LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def day_partition_path(root: str, day: date) -> str:
    """Return the path of a dataset's partition for ``day``."""
    return f"{root}/{_DAY_PARTITION_PREFIX}{day.isoformat()}"


def list_published_days(spark: SparkSession, root: str) -> list[date]:
    """List a dataset's partition dates, including those of empty partitions."""
    names = [
        name
        for name in Storage(spark, root).names(root)
        if name.startswith(_DAY_PARTITION_PREFIX)
    ]
    return sorted(
        date.fromisoformat(name.removeprefix(_DAY_PARTITION_PREFIX)) for name in names
    )


def write_days(rows: DataFrame, root: str, regroup: bool = True) -> None:
    """Dynamically overwrite the date partitions present in ``rows``.

    ``regroup`` rebalances by date at the cost of a shuffle, still splitting large partitions across
    tasks. Without it, every task writes one file per date in its input.
    """
    rows = rows.hint("rebalance", "batch_date") if regroup else rows
    writer = rows.write.partitionBy("batch_date").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").parquet(root)


def overwrite_day_partitions(rows: DataFrame, root: str, days: Iterable[date]) -> None:
    """Overwrite the partitions for ``days`` with ``rows``, leaving other partitions unchanged.

    Days with no rows get an empty partition. This matters on reruns: a late checkout can remove all
    of a day's rows, and Spark's dynamic overwrite would leave the stale offers in place.
    """
    days = sorted(days)
    if not days:
        return
    storage = Storage(rows.sparkSession, root)
    partition_paths = [day_partition_path(root, day) for day in days]
    old_files = {path: storage.any_file(path) for path in partition_paths}
    write_days(
        rows.where(col("batch_date").isin(days)),
        root,
        regroup=len(days) > _FEW_DAYS_THRESHOLD,
    )

    # File names are unique per write, so a partition that still has an old file received no rows.
    empty_df = create_local_df(rows.sparkSession, [], rows.drop("batch_date").schema)
    for path, old_file in old_files.items():
        was_written = (
            not storage.exists(old_file) if old_file else storage.any_file(path)
        )
        if not was_written:
            empty_df.write.mode("overwrite").parquet(path)


def stage_days(rows: DataFrame, folder: str, days: Sequence[date]) -> dict[date, int]:
    """Stage one partition per day, even if empty, in a new directory and return the row counts."""
    batch_date = col("batch_date")
    observation = Observation()
    rows = rows.where(batch_date.isin(*days))
    rows = (
        rows.hint("rebalance", batch_date) if len(days) > _FEW_DAYS_THRESHOLD else rows
    )
    metrics = [count_if(batch_date == day).alias(str(day)) for day in days]
    rows.observe(observation, *metrics).write.partitionBy("batch_date").parquet(folder)

    written_days = list_published_days(rows.sparkSession, folder)
    empty_df = create_local_df(rows.sparkSession, [], rows.drop(batch_date).schema)
    for empty_day in set(days) - set(written_days):
        empty_df.write.parquet(day_partition_path(folder, empty_day))
    return {
        day: observation.get[str(day)] if day in written_days else 0 for day in days
    }


def commit_staged_folders(
    storage: Storage, paths: Sequence[str], staging_dir: str, root: str, backup_dir: str
) -> None:
    """Move the directories at ``paths`` from ``staging_dir`` to ``root``, all or nothing.

    Replaced directories are kept in ``backup_dir``. If a move fails, earlier moves are rolled back.
    """

    def build_moves(
        relative_paths: Iterable[str], source: str, target: str
    ) -> dict[str, str]:
        return {f"{source}/{path}": f"{target}/{path}" for path in relative_paths}

    def find_existing(base_dir: str) -> set[str]:
        return {path for path in paths if storage.exists(f"{base_dir}/{path}")}

    try:
        storage.move(build_moves(find_existing(root), root, backup_dir))
        storage.move(build_moves(paths, staging_dir, root))
    except BaseException:
        storage.move(
            build_moves(set(paths) - find_existing(staging_dir), root, staging_dir)
        )
        storage.move(build_moves(find_existing(backup_dir), backup_dir, root))
        raise


def read_day_partitions(
    spark: SparkSession,
    root: str,
    days: Iterable[date] | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read the partitions for ``days`` (default: all) without listing files in other partitions.

    If no partition matches, return an empty DataFrame when ``schema`` is given and raise otherwise.
    """
    available_days = set(list_published_days(spark, root))
    selected_days = sorted(
        available_days if days is None else available_days & set(days)
    )
    if not selected_days and schema is None:
        raise FileNotFoundError(f"None of the chosen days is published in {root}")
    if not selected_days:
        return create_local_df(spark, [], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.option("basePath", root).parquet(
        *[day_partition_path(root, day) for day in selected_days]
    )
    return df.select("batch_date", *df.drop("batch_date").columns)


def create_view(
    spark: SparkSession,
    name: str,
    root: str,
    days: Iterable[date] | None = None,
    pattern: str | None = None,
    schema: StructType | None = None,
) -> None:
    """Register a dataset as the temporary view ``name``.

    Select files either by ``days`` or by a glob ``pattern`` relative to ``root``, such as
    ``batch_date=2026-06-*/*.parquet``.
    """
    if pattern is None:
        df = read_day_partitions(spark, root, days, schema)
    elif days is None:
        df = spark.read.option("basePath", root).parquet(f"{root}/{pattern}")
    else:
        raise ValueError("Choose files either by days or by pattern")
    df.createOrReplaceTempView(name)


def preview(spark: SparkSession, view: str, rows: int = 10) -> DataFrame:
    """Return up to ``rows`` arbitrary rows from a view, scanning only as many files as needed."""
    return spark.table(view).limit(rows)


def write_totals_csv(totals: DataFrame, path: str) -> None:
    """Export daily cart totals as CSV files with a header. ``path`` must not already exist."""
    typed_df = totals.select([col(field.name).cast(field.dataType) for field in TOTALS])
    typed_df.write.options(**_LOSSLESS_CSV_OPTIONS).csv(path)


def read_totals_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_totals_csv`, failing on a malformed row."""
    totals = (
        spark.read.schema(TOTALS)
        .options(**_LOSSLESS_CSV_OPTIONS, mode="FAILFAST")
        .csv(path)
    )
    # The CSV reader converts empty strings to null, but a cart's user_id is never null.
    return totals.fillna({"user_id": ""})
