"""Test reading, landing and restoring raw JSON files. All malformed input is synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from cartwake import schemas
from cartwake.session import settings
from cartwake.sources import archive, landing, raw
from cartwake.sources.lake import Lake
from tests.shop import (
    DAY,
    NEXT_DAY,
    BASE_TIMESTAMP,
    cart,
    customer,
    make_customers_df,
    make_events_df,
    list_files,
    write_customer_file,
    write_raw_file,
    collect_sorted_rows,
)

UNREADABLE_LINES = [
    '{"user_id": "cut',
    "relay restarted",
    '{"user_id": "u"} trailing',
    '{"user_id": "u"}{"user_id": "v"}',
    '{"user_id": "u"}, {"user_id": "v"}',
    '{"user_id": "u"}]}',
    '[{"user_id": "u"}]',
    "{'user_id': 'u'}",
    "null",
    "7",
    '""',
    '{"user_id":"u"}],"x":[1',
    '{"user_id":"u"}],"closed":true} garbage',
    '{"user_id":"u"},null],"x":[1',
    '{"quantity": "several"}',
    '{"quantity": "1,5"}',
    '{"cart_price": "12,50"}',
    '{"cart_total_amount": ""}',
    '{"quantity": 1.5}',
    '{"quantity": 9223372036854775808}',
    '{"item_count": true}',
    '{"cart_price": NaN}',
    '{"cart_price": 1e30}',
    '{"timestamp": "not set"}',
    '{"timestamp": "2026"}',
    '{"timestamp": "2026-02-30T10:00:00"}',
    '{"timestamp": "2026-06-01T10:00:00+02:00"}',
]
UNREADABLE_FILES = [
    '[{"user_id": "u"}, {"us',
    '{"user_id": "u"}',
    "[{}, null]",
    "[{}, 1]",
    "[] []",
]
UNREADABLE_FILES += ['[{"user_id":"c"}]],"x":[1']


def read_quarantined_texts(spark, lake, folder):
    return [
        text
        for (text,) in collect_sorted_rows(
            spark.read.parquet(lake.path(folder)), "unreadable_text"
        )
    ]


def test_values_are_cast_to_schema_types_and_otherwise_unchanged(spark, lake):
    write_raw_file(
        lake,
        "raw/20260601/a.json",
        '{"timestamp": "2026-05-31T23:00:00.000001", "user_id": " \\u00dc\\n", "quantity": 2.0}',
        '{"cart_price": 0.1, "client": {"user_id": "no"}, "timestamp": "2026-06-01T10:00:00"}\r',
        "",
        " \t ",
        '{"user_id": "007", "quantity": 9223372036854775807, "timestamp": null}',
    )
    events_df = raw.load_activity(spark, lake, strict=True).events
    assert collect_sorted_rows(
        events_df, "batch_date", "event_ts", "user_id", "quantity", "cart_price"
    ) == [
        (DAY, datetime(2026, 5, 31, 23, 0, 0, 1), " Ü\n", 2, None),
        (DAY, BASE_TIMESTAMP, None, None, Decimal("0.10")),
        (DAY, None, "007", 2**63 - 1, None),
    ]


def test_every_line_is_loaded_or_quarantined(spark, lake):
    write_raw_file(lake, "raw/20260601/a.json", "{}", *UNREADABLE_LINES)
    result = raw.load_activity(spark, lake)
    assert read_quarantined_texts(spark, lake, raw.ACTIVITY_QUARANTINE) == sorted(
        UNREADABLE_LINES
    )
    assert result.counts == {DAY: raw.LineCounts(1, 1, len(UNREADABLE_LINES))}
    with pytest.raises(raw.UnreadableInputError, match="2026-06-01"):
        raw.load_activity(spark, lake, strict=True)

    write_raw_file(lake, "raw/20260601/a.json", "{}")
    raw.load_activity(spark, lake, strict=True)
    assert read_quarantined_texts(spark, lake, raw.ACTIVITY_QUARANTINE) == []


def test_scans_only_valid_date_partitions_recursively(spark, lake):
    valid_paths = [
        "raw/20260601/a+b 100%.json",
        "raw/20260602/retry/k=1/raw/20260601/b.json",
    ]
    for name in [
        *valid_paths,
        "raw/20260631/c.json",
        "raw/latest/c.json",
        "raw/c.json",
        "tmp/c.json",
    ]:
        write_raw_file(lake, name, "{}")

    def scan_files(days):
        return collect_sorted_rows(
            raw.scan_activity(spark, lake, days), "batch_date", "source_file"
        )

    assert scan_files(None) == [(DAY, valid_paths[0]), (NEXT_DAY, valid_paths[1])]
    assert scan_files([NEXT_DAY]) == [(NEXT_DAY, valid_paths[1])]
    assert len(raw.scan_activity(spark, lake, [DAY]).inputFiles()) == 1


def test_missing_partition_returns_empty_df_with_schema(spark, lake):
    events_df = raw.load_activity(spark, lake, [date(2026, 1, 1)]).events
    assert events_df.count() == 0
    assert {
        f.name: f.dataType for f in events_df.schema
    }.items() >= schemas.EVENT_FIELDS.items()


@pytest.fixture(params=["local", "mounted"])
def any_lake(request, spark, lake, tmp_path):
    """Yield a local lake or a ViewFS lake that is only accessible through Hadoop."""
    mount_table = tmp_path.name.replace("_", "-")
    with settings(
        spark, {f"fs.viewfs.mounttable.{mount_table}.link./data": tmp_path.as_uri()}
    ):
        yield (
            lake
            if request.param == "local"
            else Lake(f"viewfs://{mount_table}/data/lake")
        )


def test_reads_hidden_files_but_skips_markers_and_temp_files(spark, any_lake, tmp_path):
    local_lake = (
        Lake(str(tmp_path / "lake")) if any_lake.root.startswith("viewfs") else any_lake
    )
    names = [
        ".c.json",
        "_a=b.json",
        "_late [1].json",
        "_metadata",
        "_retry/b.json",
        "a.json",
    ]
    for name in [*names, "_SUCCESS", "_temporary/0/a.json", "b.json._COPYING_"]:
        write_raw_file(local_lake, f"raw/20260601/{name}", "{}", "{}")
        write_raw_file(local_lake, f"prod/{name}", "[{}]")
    events = collect_sorted_rows(
        raw.load_activity(spark, any_lake, strict=True).events, "source_file"
    )
    assert events == [(f"raw/20260601/{name}",) for name in sorted(names * 2)]
    result = raw.ingest_customers(spark, any_lake, strict=True)
    assert collect_sorted_rows(result.records, "source_file") == [
        (f"prod/{name}",) for name in names
    ]
    assert result.counts == raw.CustomerCounts(files=6, records=6)


def test_preserves_input_order_across_files_parts_and_splits(spark, any_lake):
    names = ["raw/20260601/a.json", "raw/20260601/a.json-2", "raw/20260601/b.json"]
    lines = [
        (
            name,
            line_no,
            BASE_TIMESTAMP,
            json.dumps({"quantity": 1000 * file_index + line_no}),
        )
        for file_index, name in enumerate(names)
        for line_no in range(1, 301)
    ]
    archived_df = spark.createDataFrame(lines[::-1], schemas.ARCHIVED_LINES)
    archive.restore_activity_files(archived_df, any_lake, part_lines=128)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        events = sorted(
            raw.scan_activity(spark, any_lake).collect(), key=lambda row: row.event_seq
        )
    actual = [(row.source_file, row.quantity) for row in events]
    assert actual == [
        (name, json.loads(text)["quantity"]) for name, _, _, text in lines
    ]


def test_restore_prevents_path_traversal_and_overwrites(spark, lake, tmp_path):
    files = [
        ("../outside.json", BASE_TIMESTAMP, "[]"),
        ("prod/a.json", BASE_TIMESTAMP, "[]"),
    ]
    archived_df = spark.createDataFrame(files, schemas.ARCHIVED_FILES)
    archive.restore_customer_files(archived_df, lake)
    assert list(tmp_path.rglob("[!.]*.json")) == [Path(lake.path("prod/a.json"))]
    with pytest.raises(FileExistsError):
        archive.restore_customer_files(archived_df, lake)


def test_arbitrary_file_names_round_trip_within_lake_root(spark, any_lake, tmp_path):
    names = [
        "_a.json",
        ".late/a.json",
        "a",
        "a/b.json",
        "10:30.json",
        "a.json.gz",
        "b//c.json",
    ]
    names += [
        "../../../a.json",
        "Ünï\n.json",
        "x" * 400,
        "[a]* 5%.json",
        f"a.json.part{1:019}",
    ]
    activity_paths, customer_paths = (
        [f"{prefix}/{name}" for name in names] for prefix in ("raw/20260601", "prod")
    )
    lines = [
        (name, line_no, BASE_TIMESTAMP, "{}")
        for name in activity_paths
        for line_no in (1, 2**62)
    ]
    archive.restore_activity_files(
        spark.createDataFrame(lines, schemas.ARCHIVED_LINES), any_lake
    )
    files = [(name, BASE_TIMESTAMP, "[{}]") for name in customer_paths]
    archive.restore_customer_files(
        spark.createDataFrame(files, schemas.ARCHIVED_FILES), any_lake
    )

    events = collect_sorted_rows(
        raw.scan_activity(spark, any_lake), "source_file", "batch_date"
    )
    assert events == [(name, DAY) for name in sorted(activity_paths * 2)]
    records = collect_sorted_rows(raw.scan_customers(spark, any_lake), "source_file")
    assert records == [(name,) for name in sorted(customer_paths)]
    assert len(list(tmp_path.iterdir())) == 1


def test_customer_files_are_loaded_or_quarantined_in_full(spark, lake):
    valid_json = '\ufeff[\n{"user_id": "u", "phone_number": "007", "x": [1]}, {}]'
    write_raw_file(lake, "prod/old/a.json", valid_json)
    write_raw_file(lake, "prod/empty.json", "[]")
    write_raw_file(lake, "prod/blank.json", " ")
    for i, text in enumerate(UNREADABLE_FILES):
        write_raw_file(lake, f"prod/bad{i}.json", text)
    assert collect_sorted_rows(
        raw.load_customers(spark, lake), "source_file", "user_id", "phone_number"
    ) == [
        ("prod/old/a.json", "u", "007"),
        ("prod/old/a.json", None, None),
    ]
    assert read_quarantined_texts(spark, lake, raw.CUSTOMER_QUARANTINE) == sorted(
        UNREADABLE_FILES
    )
    with pytest.raises(raw.UnreadableInputError):
        raw.load_customers(spark, lake, strict=True)


def test_load_customers_raises_on_empty_directories(spark, lake):
    Path(lake.path("prod/old")).mkdir(parents=True)
    with pytest.raises(raw.MissingCustomersError):
        raw.load_customers(spark, lake)


def test_loads_customers_from_separate_root(spark, tmp_path):
    customer_lake = Lake(str(tmp_path / "private"))
    write_customer_file(customer_lake, "u")
    lake = Lake(str(tmp_path / "shop"), customer_root=f"file://{customer_lake.root}/")
    assert collect_sorted_rows(raw.load_customers(spark, lake), "source_file") == [
        ("prod/a.json",)
    ]
    assert list_files(lake.root) == set()


def test_land_activity_appends_files_and_returns_paths_and_row_count(spark, lake):
    late_event = cart(0.5 + 1e-6 / 60, "u", batch_date=NEXT_DAY)
    first = landing.land_activity(
        make_events_df(spark, [cart(0, "u"), late_event]), lake
    )
    existing_files = list_files(lake.root)
    second = landing.land_activity(make_events_df(spark, [cart(1, "u")] * 3), lake)

    assert (first.rows, second.rows) == (2, 3)
    assert [Path(path).parent.name for path in first.paths] == ["20260601", "20260602"]
    assert existing_files < list_files(lake.root) == list_files(lake.path("raw"))
    (part_file,) = Path(first.paths[1]).glob("part-*")
    assert json.loads(part_file.read_text()) == {
        "timestamp": "2026-06-01T10:00:30.000001",
        "user_id": "u",
        "session_id": "u",
        "activity_type": "cart-add",
        "status": "success",
        "product_id": "p1",
        "quantity": 2,
        "cart_price": 40.0,
    }
    assert raw.load_activity(spark, lake, strict=True).events.count() == 5


def test_land_customers_limits_records_per_file(spark, lake):
    users = ["same"] * 20 + [None, ""] + [f"u{i}" for i in range(15)]
    customers_df = make_customers_df(spark, [customer(user) for user in users])
    results = [
        landing.land_customers(customers_df, lake, max_file_records=4) for _ in range(2)
    ]
    arrays = [
        json.loads(path.read_text())
        for path in Path(results[0].paths[0]).glob("part-*")
    ]
    assert max(map(len, arrays)) == 4
    assert results[0].rows == sum(map(len, arrays)) == len(users)
    expected_df = customers_df.union(customers_df)
    assert collect_sorted_rows(
        raw.load_customers(spark, lake), "user_id"
    ) == collect_sorted_rows(expected_df, "user_id")
