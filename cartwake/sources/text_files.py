"""Read text files, including those that Spark treats as hidden.

Spark's readers skip files and folders whose names start with ``_`` or ``.``, even when given their
exact paths. Producers may use such names, so these files are mounted under visible aliases in
Hadoop ViewFs, which lets the executors read them in place.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    replace,
    split,
    struct,
    substr,
    unhex,
    url_decode,
    when,
)

from cartwake.functions.measures import alias_columns
from cartwake.sources.storage import Storage, is_hidden, escape_glob


def scan_folders(
    spark: SparkSession, root: str, folders: Sequence[str], **options: str
) -> DataFrame:
    """Recursively read all files in ``folders`` under ``root``. See :func:`scan_files`."""
    storage = Storage(spark, root)
    paths = (
        f"{base}/{name}"
        for base in folders
        for name in storage.all_files(f"{root}/{base}")
    )
    return scan_files(spark, root, [*folders, *filter(is_hidden, paths)], **options)


def scan_files(
    spark: SparkSession, root: str, paths: Sequence[str], **options: str
) -> DataFrame:
    """Read the text files at ``paths`` under ``root``, returning each ``value`` and its ``path``.

    ``place`` is the sort key for row order within a file, and ``changed_at`` is the file's
    modification time. ``options`` are passed to Spark's text reader.
    """
    storage = Storage(spark, root)
    visible_paths = [
        escape_glob(f"{root}/{path}") for path in paths if not is_hidden(path)
    ]
    df = _scan(spark, visible_paths, _path_relative_to_uri(storage.uri(root)), options)
    if mounts := {
        _hex_alias(p): storage.uri(f"{root}/{p}") for p in filter(is_hidden, paths)
    }:
        view = f"view{uuid.uuid4().hex}"
        links = {
            f"fs.viewfs.mounttable.{view}.link.{alias}": uri
            for alias, uri in mounts.items()
        }
        mounted_paths = [f"viewfs://{view}{alias}" for alias in mounts]
        path = unhex(split("_metadata.file_path", "/")[3]).cast("string")
        df = df.union(_scan(spark, mounted_paths, path, options | links))
    return df


def relative_file_path(spark: SparkSession, root: str) -> Column:
    """Return each row's file path relative to ``root``. Requires a file scan under ``root``."""
    return _path_relative_to_uri(Storage(spark, root).uri(root))


def _path_relative_to_uri(root_uri: str) -> Column:
    encoded = substr("_metadata.file_path", lit(len(root_uri.rstrip("/")) + 2))
    decoded = url_decode(replace(encoded, lit("+"), lit("%2B")))
    return when(encoded.contains("%"), decoded).otherwise(encoded)


def _hex_alias(path: str) -> str:
    """Build a hex-encoded alias for ``path``, keeping the extension for compression detection."""
    extension = path.rpartition(".")[2]
    return f"/{path.encode().hex()}/file.{extension if extension.isalnum() else 'txt'}"


def _scan(
    spark: SparkSession, locations: list[str], path: Column, options: dict
) -> DataFrame:
    sort_key = struct(
        "_metadata.file_block_start", monotonically_increasing_id().alias("row")
    )
    df = spark.read.load(locations, "text", recursiveFileLookup=True, **options)
    modified_at = col("_metadata.file_modification_time")
    return df.select(
        "value", *alias_columns(path=path, place=sort_key, changed_at=modified_at)
    )
