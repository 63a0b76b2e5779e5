"""Write text files with names taken from a column, which Spark's writers do not support."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, sha2

from cartwake.sources.storage import Storage

_MOVE_BATCH_SIZE = 1_000


def write_named_files(lines: DataFrame, root: str) -> None:
    """Write each row's ``text`` to its ``path`` under ``root``, ordered by ``line_no``.

    Executors write to a hidden staging directory whose contents are then moved into place, so
    readers never see partial files. Fails if a target file already exists.
    """
    with staged_files(lines, root):
        pass


@contextmanager
def staged_files(lines: DataFrame, root: str) -> Iterator[None]:
    """Like :func:`write_named_files`, but commit the files only if the ``with`` block succeeds."""
    storage = Storage(lines.sparkSession, root)
    with storage.temporary_folder(root) as staging_dir:
        if uri := _resolve_arrow_uri(storage, staging_dir):
            _write_directly(lines, uri)
        else:
            _write_and_rename(lines, storage, staging_dir)
        yield
        storage.move_contents(staging_dir, root)


def _resolve_arrow_uri(storage: Storage, directory: str) -> str | None:
    """Return the Arrow URI of ``directory``, or None if it is unsupported or inaccessible."""
    uri = quote(storage.uri(directory), safe="%/:@")
    try:
        fs, path = FileSystem.from_uri(uri)
        return uri if fs.get_file_info(path).type == FileType.Directory else None
    except (OSError, pa.ArrowException):
        return None


def _write_directly(lines: DataFrame, output_uri: str) -> None:
    """Write named files from each task with Arrow. Retries atomically replace the same files."""

    def concat_by_path(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Buffer]]:
        """Concatenate a batch's lines into one buffer per file path."""
        runs = pc.run_end_encode(batch["path"])
        lines_by_file = pa.ListArray.from_arrays(
            [0, *runs.run_ends.to_pylist()], batch["line"]
        )
        chunks = pc.binary_join(lines_by_file, pa.scalar(b"", batch["line"].type))
        return zip(
            runs.values.to_pylist(),
            (chunk.as_buffer() for chunk in chunks),
            strict=True,
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, output_dir = FileSystem.from_uri(output_uri)
        for path, chunks in groupby(
            chain.from_iterable(map(concat_by_path, batches)), itemgetter(0)
        ):
            temp_path = f"{output_dir}/_{uuid.uuid4().hex}"
            target_path = f"{output_dir}/{path}"
            with fs.open_output_stream(temp_path, buffer_size=1 << 20) as file:
                file.writelines(chunk for _, chunk in chunks)
            fs.create_dir(posixpath.dirname(target_path))
            fs.move(temp_path, target_path)
        return iter([])

    line = concat("text", lit("\n")).cast("binary")
    encoded_df = _repartition_and_sort(lines, "path").select("path", line.alias("line"))
    encoded_df.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()


def _write_and_rename(lines: DataFrame, storage: Storage, output_dir: str) -> None:
    """Write one Spark partition per path. Works on any filesystem, but costs a rename per file."""
    staging_dir = f"{output_dir}/_by_path"
    keyed_df = lines.withColumn("key", sha2("path", 256))
    writer = (
        _repartition_and_sort(keyed_df, "key")
        .select("key", "text")
        .write.option("maxRecordsPerFile", 0)
    )
    writer.partitionBy("key").text(staging_dir)
    for batch in batched(
        keyed_df.select("key", "path").distinct().toLocalIterator(), _MOVE_BATCH_SIZE
    ):
        storage.move(
            {
                storage.any_file(f"{staging_dir}/key={k}"): f"{output_dir}/{p}"
                for k, p in batch
            }
        )


def _repartition_and_sort(lines: DataFrame, partition_col: str) -> DataFrame:
    return lines.repartition(partition_col).sortWithinPartitions(
        partition_col, "line_no"
    )
