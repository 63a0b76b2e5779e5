"""Convert between raw source file names and storage paths, and extract batch dates.

The name and path differ only for some files restored from the archive:

* Very large files have additional parts, named ``<path>.part0000000000000000001`` and so on.
* Names that Spark would skip, or that a file system could reject, are hex-encoded.

Readers evaluate these expressions once per line, so the common case is kept cheap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    unhex,
    when,
)

from cartwake.sources.lake import RAW

_PART_SUFFIX = ".part"
_PART_SUFFIX_PATTERN = r"\.part\d{19}$"
_HEX_FOLDER = "/name-in-hex/"
_HEX_PATTERN = rf"{_HEX_FOLDER}([0-9A-F/]+)\.json$"
_DAY_FOLDER_PATTERN = rf"{RAW}/\d{{8}}(?=/)"
# Up to 200 printable ASCII characters, with no colons, dotted folder names or hidden path segments.
_PLAIN_NAME_PATTERN = r"^(?=[ -9;-~]{1,200}\z)([^._/][^./]*/)+[^._/][^/]*\.json\z"


def build_storage_path(source_file: Column, part_index: Column) -> Column:
    """Build a storage path that readers can discover for a file part (indexed from 0)."""
    folder = regexp_extract(source_file, f"^({_DAY_FOLDER_PATTERN}|[^/]*)", 1)
    hex_name = regexp_replace(F.hex(source_file), "(.{200})(?=.)", "$1/")
    encoded_path = concat(folder, lit(_HEX_FOLDER), hex_name, lit(".json"))
    suffix = when(
        part_index > 0, format_string(f"{_PART_SUFFIX}%019d", part_index)
    ).otherwise("")
    return concat(
        when(source_file.rlike(_PLAIN_NAME_PATTERN), source_file).otherwise(
            encoded_path
        ),
        suffix,
    )


def extract_source_file(path: Column) -> Column:
    """Return the source file name for ``path``, stripping any part suffix and decoding hex."""
    base_path = regexp_replace(path, _PART_SUFFIX_PATTERN, "")
    hex_name = replace(regexp_extract(base_path, _HEX_PATTERN, 1), lit("/"))
    return (
        when(
            path.contains(_HEX_FOLDER) & (hex_name != ""),
            unhex(hex_name).cast("string"),
        )
        .when(path.contains(_PART_SUFFIX), base_path)
        .otherwise(path)
    )


def extract_part_sort_key(path: Column) -> Column:
    """Return a string sort key that orders the parts of a file."""
    return when(
        path.contains(_PART_SUFFIX), regexp_extract(path, _PART_SUFFIX_PATTERN, 0)
    ).otherwise("")


def extract_batch_date(source_file: Column) -> Column:
    """Parse the batch date from a file's raw folder name, or return null if it is invalid."""
    start = len(RAW) + 2
    year, month, day = (
        source_file.substr(start + offset, length)
        for offset, length in [(0, 4), (4, 2), (6, 2)]
    )
    in_day_folder = source_file.rlike(f"^{_DAY_FOLDER_PATTERN}")
    return when(in_day_folder, concat_ws("-", year, month, day).try_cast("date"))
