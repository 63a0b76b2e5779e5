"""Read and write web archives (WARC) with deduplicated payloads.

All functions work with *records*: DataFrames with the columns of :data:`RECORD_SCHEMA`. To shrink
existing archives, use ``write_archives(deduplicate_payloads(read_archives(spark, old)), new)``.
"""

import gzip
from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    make_valid_utf8,
    md5,
    octet_length,
    regexp_replace,
    sha1,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import BinaryType, LongType, StructType

from cartwake.functions.measures import alias_columns
from cartwake.llm.batches import map_partitions
from cartwake.llm.columns import repeated, sanitize_text
from cartwake.llm.warc_format import (
    RESPONSE,
    REVISIT,
    WarcError,
    decode_records,
    encode_record,
)
from cartwake.operators.skew import skew_join
from cartwake.schemas import TEXT, struct_of
from cartwake.sources.storage import Storage
from cartwake.workspace import materialize

RECORD_SCHEMA = struct_of(
    page_id=LongType(),
    record_type=TEXT,
    record_id=TEXT,
    date=TEXT,
    url=TEXT,
    original_id=TEXT,
    original_url=TEXT,
    original_date=TEXT,
    payload_digest=TEXT,
    payload_bytes=LongType(),
    http_head=BinaryType(),
    payload=BinaryType(),
)

_HEADER_COLUMNS = [name for name in RECORD_SCHEMA.names if name != "payload"]
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def build_response_records(
    pages: DataFrame, captured_at: datetime | None = None
) -> DataFrame:
    """Build a response record for each row of ``page_id``, ``url`` and ``html``.

    ``captured_at`` defaults to the current time. Null HTML becomes an empty payload, a null URL
    becomes ``about:blank``, and a null id stays null.
    """
    payload = sanitize_text("html").cast("binary")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    url = coalesce(make_valid_utf8(col("url").cast("string")), lit("about:blank"))
    records = pages.select(
        col("page_id").cast("long"),
        *alias_columns(
            record_type=lit(RESPONSE), date=lit(date), url=url, payload=payload
        ),
    )
    size = octet_length("payload").cast("long")
    records = records.withColumns(
        {
            "payload_digest": sha1("payload"),
            "payload_bytes": size,
            "http_head": format_string(_HTTP_HEAD, size).cast("binary"),
        }
    )
    record_id = _record_urn("page_id", "url", "date", "payload_digest")
    return records.withColumn("record_id", record_id).to(RECORD_SCHEMA)


def deduplicate_payloads(records: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Keep the response with the largest ``page_id`` per payload and convert the rest to revisits.

    Payloads under ``min_bytes`` are kept, as a revisit would save no space. Null page ids sort
    lowest, and a hash of the header breaks ties. Each duplicate row becomes a separate record with
    a new id. Existing revisits are updated to refer to the retained response.

    Only headers are shuffled by digest. Payloads are shuffled once, on a per-record key.
    """
    keyed_records = records.withColumn("key", md5(to_json(struct(*_HEADER_COLUMNS))))
    is_response = col("record_type") == RESPONSE
    original = col("original")
    headers = materialize(keyed_records.groupBy("key", *_HEADER_COLUMNS).count())
    eligible_headers = headers.where(col("payload_bytes") >= min_bytes)
    originals = _get_original_responses(
        eligible_headers, "key", "record_id", "url", "date"
    )
    output_headers = repeated(
        skew_join(headers, originals, ["payload_digest"], "left"), col("count")
    )

    is_original = (original["key"] == col("key")) & (col("copy") == 0)
    is_duplicate = original.isNotNull() & ~is_original
    needs_new_id = (is_duplicate & is_response) | (col("copy") > 0)
    updates = {
        "record_id": when(needs_new_id, _record_urn("key", "copy")),
        "record_type": when(is_duplicate, REVISIT),
        "original_id": when(is_duplicate, original["record_id"]),
        "original_url": when(is_duplicate, original["url"]),
        "original_date": when(is_duplicate, original["date"]),
    }
    output_headers = output_headers.withColumns(
        {name: coalesce(value, name) for name, value in updates.items()}
    )
    payloads = (
        keyed_records.where(is_response)
        .select("key", "payload")
        .dropDuplicates(["key"])
    )
    responses = output_headers.where(is_response).join(payloads, "key")
    return responses.unionByName(
        output_headers.where(~is_response), allowMissingColumns=True
    ).to(RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response by digest, choosing the largest page id if several match.

    A revisit gets that response's ``page_id`` as ``refers_to``, its ``payload_bytes``, and its
    ``payload`` if the records have that column. These are null if no response matches.
    ``records`` is scanned multiple times.
    """
    is_revisit = col("record_type") == REVISIT
    original = col("original")
    payload_columns = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    records = records.select(
        [name for name in RECORD_SCHEMA.names if name in records.columns]
    )
    originals = _get_original_responses(records, *payload_columns)
    revisits = skew_join(
        records.where(is_revisit), originals, ["payload_digest"], "left"
    )
    resolved_columns = {name: original[name] for name in payload_columns} | {
        "refers_to": original["page_id"]
    }
    revisits = revisits.withColumns(resolved_columns).drop("original")
    return records.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def write_archives(
    records: DataFrame, folder: str, records_per_file: int = 10_000, gzip_level: int = 4
) -> None:
    """Append ``.warc.gz`` files to ``folder``, writing each record as a separate gzip member.

    Spaces and control characters in URLs are percent-encoded. Files go through Spark's text writer,
    so any storage backend works and retried tasks leave no partial output. They are moved into
    ``folder`` only after all have been written.
    """

    def compress_records(rows: Iterator[dict]) -> Iterator[tuple[bytes]]:
        for row in rows:
            member = gzip.compress(encode_record(row), gzip_level, mtime=0)
            # A gzip member ends with the high byte of its uncompressed size, which the writer's NUL
            # separator supplies. At 16 MB and above that byte is nonzero, so append an empty member.
            if not member.endswith(b"\0"):
                member += gzip.compress(b"", mtime=0)
            yield (member[:-1],)

    members = map_partitions(
        records.select(RECORD_SCHEMA.names),
        compress_records,
        struct_of(member=BinaryType()),
    )
    writer = members.select(col("member").cast("string")).write.options(
        lineSep="\0", compression="none", maxRecordsPerFile=records_per_file
    )
    storage = Storage(records.sparkSession, folder)
    with storage.temporary_folder(folder) as staging_dir:
        parts_dir = f"{staging_dir}/parts"
        writer.text(parts_dir)
        stems = [name.removesuffix(".txt") for name in storage.names(parts_dir)]
        storage.move(
            {f"{parts_dir}/{stem}.txt": f"{folder}/{stem}.warc.gz" for stem in stems}
        )


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read records from all ``.warc`` and ``.warc.gz`` files in ``folder``.

    Each task reads one file at a time. If ``payloads`` is false, the ``payload`` column is omitted,
    though digests and sizes are still computed from it. A corrupt file fails the job with a
    :class:`WarcError` that includes its path.
    """
    schema = StructType(
        [field for field in RECORD_SCHEMA if payloads or field.name != "payload"]
    )
    column_names = schema.names

    def parse_files(files: Iterator[dict]) -> Iterator[list]:
        for file in files:
            try:
                for record in decode_records(file["content"]):
                    yield [record[name] for name in column_names]
            except WarcError as error:
                raise WarcError(f"{file['path']}: {error}") from error

    files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    return map_partitions(files.select("path", "content"), parse_files, schema)


def _get_original_responses(records: DataFrame, *fields: str) -> DataFrame:
    """Return the ``page_id`` and ``fields`` of the response with the largest page id per digest."""
    responses_by_digest = records.where(col("record_type") == RESPONSE).groupBy(
        "payload_digest"
    )
    return responses_by_digest.agg(F.max(struct("page_id", *fields)).alias("original"))


def _record_urn(*columns: str) -> Column:
    """Build a record id from a name-based UUID, so it is deterministic across task retries."""
    hex_digest = md5(to_json(struct(*columns)))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
