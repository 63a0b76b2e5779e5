"""End-to-end CLI tests, from landing tables to querying the published outputs."""

import json

import pytest

from cartwake.catalog import get_all_queries
from cartwake.cli import main
from tests.shop import (
    cart,
    customer,
    make_events_df,
    write_customer_file,
    write_raw_file,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture
def data_dir(spark, tmp_path):
    rows_by_table = {
        "cart_activity": [cart(0, "u", price="150.00")],
        "customer_master": [customer("u")],
    }
    return write_tables(tmp_path / "tables", **rows_by_table)


def test_land_publish_and_query(data_dir, lake, capsys):
    assert main(["land", "--data", data_dir, "--lake", lake.root]) == 0
    assert [
        json.loads(line)["rows"] for line in capsys.readouterr().out.splitlines()
    ] == [1, 1]

    assert main(["daily", "--lake", lake.root, "--day", "2026-06-01"]) == 0
    assert json.loads(capsys.readouterr().out)["published"]["promotional"]["rows"] == 1

    assert (
        main(["sql", "--lake", lake.root, "SELECT price_bucket FROM promotional"]) == 0
    )
    assert "Bucket10" in capsys.readouterr().out
    assert main(["sql", "--lake", lake.root]) == 0
    assert "cart-add" in capsys.readouterr().out


@pytest.mark.parametrize("command", ["promotion", "backfill", "refresh"])
def test_offer_rules_are_configurable(spark, lake, command):
    command_args = {
        "promotion": ["--day", "2026-06-01"],
        "refresh": ["--state", lake.path("state")],
    }
    write_customer_file(lake, "u")
    write_raw_file(
        lake, "raw/20260601/a.json", cart(0, "u"), cart(1, "u", status="failed")
    )
    rule_args = ["--times-quantity", "--ignore-failed", "--bucket-limit", "79.99"]
    assert (
        main([command, "--lake", lake.root, *command_args.get(command, []), *rule_args])
        == 0
    )
    offers_df = spark.read.parquet(lake.path("promotional"))
    assert collect_sorted_rows(offers_df, "total_quantity", "price_bucket") == [
        (2, "Bucket10")
    ]


def test_upload_audit_ingest_and_report_on_same_lake(
    spark, data_dir, lake, tmp_path, capsys
):
    lake_args = ["--lake", lake.root]
    state_args = ["--state", str(tmp_path / "state")]
    assert main(["upload", "--data", data_dir, *lake_args]) == 0
    assert main(["ingest", *lake_args, *state_args]) == 0
    assert main(["land", "--data", data_dir, *lake_args]) == 0
    capsys.readouterr()
    assert main(["audit", *lake_args]) == 0
    totals = json.loads(capsys.readouterr().out)
    assert list(totals.values()) == [{"files": 2, "loaded_rows": 2, "rejected": 0}] * 2
    assert (
        main(["insights", *lake_args, *state_args, "--output", str(tmp_path / "out")])
        == 0
    )
    reports = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out")), "report", "abandoned_value"
    )
    assert reports == [("day", 300.0), ("region", 300.0)]


def test_merge_is_idempotent_and_exports_result(spark, data_dir, tmp_path):
    load_args = ["--load", f"{data_dir}/cart_activity.parquet"]
    export_dir = str(tmp_path / "export")
    command = [
        "merge",
        "events",
        "--into",
        str(tmp_path / "events"),
        *load_args,
        *load_args,
    ]
    assert main([*command, "--output", export_dir, "--format", "csv"]) == 0
    assert collect_sorted_rows(
        spark.read.csv(export_dir, header=True), "user_id", "deliveries"
    ) == [("u", "1")]


def test_failures_return_nonzero_exit_code(spark, lake, capsys):
    assert main(["promotion", "--lake", lake.root]) == 1
    assert "No customer files" in capsys.readouterr().err

    write_raw_file(lake, "prod/a.json", "[]")
    write_raw_file(lake, "raw/20260601/a.json", "a damaged line, made up for the test")
    assert main(["backfill", "--lake", lake.root]) == 1
    assert json.loads(capsys.readouterr().out) == {"failed_days": ["2026-06-01"]}


def test_query_writes_result_and_side_output(spark, data_dir, tmp_path):
    output_args = ["--output", str(tmp_path / "result"), "--store", str(tmp_path)]
    assert main(["query", "validate_references", "--data", data_dir, *output_args]) == 0
    assert ("unknown_product", 1) in collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "result"))
    )
    assert ("p1", "unknown_product", 1) in collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/offending_ids")
    )


def test_live_processes_available_events_and_prints_table(spark, tmp_path, capsys):
    input_dir = str(tmp_path / "inbox")
    state_dir = str(tmp_path / "state")
    make_events_df(spark, [cart(0, "u")]).write.parquet(input_dir)
    assert (
        main(["live", "idle-carts", "--events", input_dir, "--state", state_dir]) == 0
    )
    assert "2026-06-01 10:30:00" in capsys.readouterr().out


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == get_all_queries().keys()
