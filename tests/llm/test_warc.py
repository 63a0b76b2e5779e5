"""Tests for reading and writing WARC files. All pages and corrupt records are synthetic."""

import gzip
import zlib
from datetime import UTC, datetime
from hashlib import sha1

import pytest
from pyspark.sql.functions import lit

from cartwake.llm import sql, warc
from cartwake.llm.queries import archived_pages
from cartwake.llm.warc_format import WarcError, decode_records, encode_record
from tests.compare import assert_matches_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, table, write_corpus

PAGES_SCHEMA = "page_id long, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999
RECORD_LIKE_PAYLOAD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n" * 30
)
EXTERNAL_WARC = (
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: http://a.example/\r\n"
    b"X-Note: one\r\n two\r\nContent-Length: 23\r\n\r\nHTTP/1.0 200 OK\r\n\r\nbody\r\n\r\n"
)


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_pages_match_reference_sql(spark, tmp_path):
    htmls = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        SMALL,
        SMALL,
        RECORD_LIKE_PAYLOAD,
        RECORD_LIKE_PAYLOAD,
        *[LARGE] * 60,
    ]
    pages = [
        (n, f"http://a.example/{n}\r\nWARC-Type: x", html)
        for n, html in enumerate(htmls)
    ]
    pages += [
        pages[-1],
        pages[-1],
        pages[0],
        (None, None, LARGE),
        *[(None, None, "y" * 1000)] * 2,
    ]
    data_dir = write_corpus(tmp_path, pages=pages)
    assert_matches_sql(archived_pages(spark, data_dir), sql.ARCHIVED_PAGES, data_dir)


def test_matches_reference_sql_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    assert_matches_sql(archived_pages(spark, data_dir), sql.ARCHIVED_PAGES, data_dir)


def test_deduplicates_archives_and_restores_all_payloads(spark, tmp_path):
    def make_records(rows, day):
        pages = table(spark, PAGES_SCHEMA, rows).withColumn("payload", lit("extra"))
        return warc.build_response_records(pages, datetime(2026, 6, day, tzinfo=UTC))

    source_dir = str(tmp_path / "old crawl")
    target_dir = str(tmp_path / "new")
    first_crawl = [(1, "http://a.example/1", LARGE), (2, "http://a.example/2", LARGE)]
    second_crawl = [(3, "http://a.example/a b", LARGE), (4, None, "z" * (17 << 20))]
    second_crawl += [(5, None, SMALL)] * 2
    warc.write_archives(
        warc.deduplicate_payloads(make_records(first_crawl, 1)), source_dir
    )
    warc.write_archives(make_records(second_crawl, 2), source_dir, records_per_file=1)
    warc.write_archives(
        warc.deduplicate_payloads(warc.read_archives(spark, source_dir)), target_dir
    )

    resolved = sorted(
        warc.resolve_revisits(warc.read_archives(spark, target_dir)).collect()
    )
    assert [row.payload.decode() for row in resolved] == [
        html for _, _, html in first_crawl + second_crawl
    ]
    assert [row.refers_to for row in resolved] == [3, 3, None, None, None, None]
    assert len({row.record_id for row in resolved}) == 6
    original = resolved[2].record_id, "http://a.example/a%20b", "2026-06-02T00:00:00Z"
    for revisit in resolved[:2]:
        assert (
            revisit.original_id,
            revisit.original_url,
            revisit.original_date,
        ) == original


def test_writes_one_gzip_member_per_record_and_omits_revisit_payload(spark, tmp_path):
    pages = table(
        spark,
        PAGES_SCHEMA,
        [(1, "http://a.example/", LARGE), (2, "http://b.example/", LARGE)],
    )
    warc.write_archives(
        warc.deduplicate_payloads(warc.build_response_records(pages)).coalesce(1),
        str(tmp_path),
    )
    (remaining,), members = [
        path.read_bytes() for path in tmp_path.glob("*.warc.gz")
    ], []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    revisit, response = sorted(members, key=len)
    assert response.startswith(b"WARC/1.1\r\n") and response.endswith(
        LARGE.encode() + b"\r\n\r\n"
    )
    assert b"identical-payload-digest" in revisit and LARGE.encode() not in revisit


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_reads_third_party_archives(pack):
    (record,) = decode_records(pack(EXTERNAL_WARC))
    assert (record["url"], record["page_id"]) == ("http://a.example/", None)
    assert record["payload"] == b"body"
    assert record["payload_digest"] == sha1(b"body").hexdigest()


def test_corrupt_records_raise_warc_error():
    encoded = encode_record(next(decode_records(EXTERNAL_WARC)))
    truncated = [encoded[:-6], encoded[:10], gzip.compress(encoded)[:-9]]
    for corrupt in [*truncated, encoded.replace(b"body", b"bOdy")]:
        with pytest.raises(WarcError):
            list(decode_records(corrupt))
