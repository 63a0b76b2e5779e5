"""File system operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they work with the same paths and credentials as Spark.
"""

import posixpath
import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Spark's readers skip names starting with a dot, or with an underscore unless the name looks like
# a partition. They do recurse into folders named like Parquet summary files.
_HIDDEN_PATH_PATTERN = re.compile(
    r"(^|/)(\.|(?!_(common_)?metadata[^/]*/)_[^=/]*(/|\Z))"
)
# Metadata and temporary files created by Spark, Hadoop and this library.
_INTERNAL_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_scratch-[0-9a-f]{32}|\.spark-staging-.*|\..*\.crc"
    r"|.*\._COPYING_"
)
# Object stores implement a move as a copy, so run several in parallel.
_PARALLEL_MOVES = 8


def is_hidden(path: str) -> bool:
    """Return whether Spark's readers would skip ``path``, given relative to the input folder."""
    return bool(_HIDDEN_PATH_PATTERN.search(path))


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path``, since Spark's readers treat every path as a glob."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


class Storage:
    """Wrapper around the Hadoop FileSystem for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._jvm = spark._jvm
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(location).getFileSystem(hadoop_conf)

    def uri(self, path: str) -> str:
        """Return ``path`` as a qualified, percent-encoded URI, as Spark's file scans report it."""
        qualified = self._files.makeQualified(self._path(path))
        return self._path(qualified.toString()).toUri().toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._files.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """List the visible direct children of ``folder``, sorted; empty if it does not exist."""
        return sorted(name for name, _ in self._entries(folder))

    def any_file(self, folder: str) -> str | None:
        """Search ``folder`` recursively and return the path of any visible file, or None."""
        for name, status in self._entries(folder):
            path = f"{folder}/{name}"
            if file_path := path if status.isFile() else self.any_file(path):
                return file_path
        return None

    def all_files(self, folder: str) -> Iterator[str]:
        """Recursively yield relative file paths, including hidden files but not internal ones."""
        for name, status in self._entries(folder, _INTERNAL_FILE_PATTERN.fullmatch):
            if status.isFile():
                yield name
            else:
                yield from (
                    f"{name}/{subpath}"
                    for subpath in self.all_files(f"{folder}/{name}")
                )

    def make_folder(self, folder: str) -> None:
        """Create ``folder`` and its parents if they do not exist."""
        self._files.mkdirs(self._path(folder))

    def make_marker(self, path: str, text: str = "") -> None:
        """Create a marker file, failing if it already exists."""
        with closing(self._files.create(self._path(path), False)) as file:
            file.write(text.encode())

    def write_note(self, path: str, text: str) -> None:
        """Write a small text file, overwriting any existing file."""
        with closing(self._files.create(self._path(path), True)) as file:
            file.write(text.encode())

    def read_note(self, path: str) -> str:
        """Read a small text file, returning an empty string if it does not exist."""
        if not self.exists(path):
            return ""
        with closing(self._files.open(self._path(path))) as file:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                file, "UTF-8"
            )

    def move(self, source_to_target: Mapping[str, str]) -> None:
        """Move each file or folder to its target path, which must not already exist."""
        for parent in set(map(posixpath.dirname, source_to_target.values())):
            self.make_folder(parent)
        with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
            list(
                pool.map(
                    self._move_one, source_to_target.keys(), source_to_target.values()
                )
            )

    def move_contents(self, source: str, target: str) -> None:
        """Merge the contents of ``source`` into ``target``, moving each new subfolder as a unit."""
        self.move(dict(self._free_targets(source, target)))

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a hidden temporary folder under ``parent`` and delete it on exit."""
        folder = f"{parent}/_scratch-{uuid.uuid4().hex}"
        self.make_folder(folder)
        try:
            yield folder
        finally:
            self._files.delete(self._path(folder), True)

    def _entries(
        self, folder: str, should_skip: Callable[[str], object] = is_hidden
    ) -> Iterator[tuple[str, JavaObject]]:
        location = self._path(folder)
        for status in (
            self._files.listStatus(location) if self._files.exists(location) else []
        ):
            name = status.getPath().getName()
            if not should_skip(name):
                yield name, status

    def _free_targets(self, source: str, target: str) -> Iterator[tuple[str, str]]:
        for name, status in self._entries(source):
            if status.isDirectory() and self.exists(f"{target}/{name}"):
                yield from self._free_targets(f"{source}/{name}", f"{target}/{name}")
            else:
                yield f"{source}/{name}", f"{target}/{name}"

    def _move_one(self, source: str, target: str) -> None:
        destination = self._path(target)
        if self._files.exists(destination):
            raise FileExistsError(target)
        if not self._files.rename(self._path(source), destination):
            raise OSError(f"Could not move {source} to {target}")
