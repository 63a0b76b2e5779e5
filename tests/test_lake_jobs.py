"""Tests for uploads, audits, insights and promotional codes. Malformed files are synthetic."""

import json
from decimal import Decimal
from pathlib import Path

from cartwake.plans import sql
from cartwake.plans.codes import CodeLedger
from cartwake.plans.insights import run_insights
from cartwake.plans.queries import promotion_code_ledger
from cartwake.quality.files import audit_files, schema_drift
from cartwake.sources import uploads
from tests.compare import assert_matches_sql
from tests.shop import (
    DAY,
    cart,
    checkout,
    customer,
    make_customers_df,
    make_events_df,
    list_files,
    on_day,
    write_raw_file,
    collect_sorted_rows,
)


def test_uploads_append_sequential_batches_and_reconciliation_flags_modified_file(
    spark, lake
):
    events_df = make_events_df(
        spark, [cart(0, "u", quantity=quantity) for quantity in range(5)]
    )
    customers_df = make_customers_df(spark, [customer("u")])
    first_receipts_df, second_receipts_df = (
        uploads.upload_batches(events_df, customers_df, lake, 3) for _ in range(2)
    )
    receipt_cols = ["batch_no", "batch_id", "active_log_count", "master_count"]
    assert collect_sorted_rows(first_receipts_df, *receipt_cols) == [
        (1, "00000001", 3, 1),
        (2, "00000002", 2, 0),
    ]
    assert collect_sorted_rows(second_receipts_df, "batch_id") == [
        ("00000003",),
        ("00000004",),
    ]

    batch_path = "raw/20260601/cart_data_00000002.json"
    lines = Path(lake.path(batch_path)).read_text().splitlines()
    assert [json.loads(line)["quantity"] for line in lines] == [3, 4]
    write_raw_file(lake, batch_path, lines[0])
    reconciled_df = uploads.reconcile_receipts(uploads.read_receipts(spark, lake), lake)
    mismatched_df = reconciled_df.where("is_contradicted")
    assert collect_sorted_rows(mismatched_df, "cart_log_path", "landed_events") == [
        (batch_path, 1)
    ]


def test_failed_upload_records_error_and_writes_no_events(spark, lake):
    write_raw_file(lake, "prod/customer_master_00000001.json", "[]")
    events_df = make_events_df(spark, [cart(0, "u")])
    customers_df = make_customers_df(spark, [customer("u")])
    (receipt,) = uploads.upload_batches(events_df, customers_df, lake).collect()
    assert (receipt.status_code, receipt.cart_log_path, receipt.master_count) == (
        500,
        None,
        None,
    )
    assert receipt.error_text.startswith("FileExistsError")
    assert list_files(lake.path("raw")) == set()


def test_audit_classifies_externally_written_files(spark, lake):
    files = {
        "prod/_cut.json": ('[{"us', "unreadable"),
        "prod/none.json": ("[]", "empty"),
        "raw/20260601/_a.json": ("{}\n{}", "loaded"),
        "raw/20260601/b.json": ("{}\noops", "partial"),
        "raw/20260601/c.json": ("", "empty"),
        "raw/20260631/d.json": ("{}", "stray"),
    }
    for path, (content, _) in files.items():
        write_raw_file(lake, path, content)
    audit = audit_files(spark, lake)
    expected = [(path, outcome) for path, (_, outcome) in files.items()]
    assert (
        collect_sorted_rows(
            spark.read.parquet(lake.path("audit")), "source_file", "outcome"
        )
        == expected
    )
    assert audit.totals["activity"] == {"files": 4, "loaded_rows": 3, "rejected": 1}
    assert not audit.has_customers


def test_schema_drift_distinguishes_quoted_numbers_and_uses_last_duplicate_key(spark):
    json_lines = [
        '{"quantity": "2", "a\\"b": {"x": 1}, "n": 1, "n": null}',
        '{"quantity": 2}',
    ]
    json_lines += ["{}", "[]"]
    lines_df = spark.createDataFrame(
        [("raw/20260601/a", line) for line in json_lines], ["source_file", "value"]
    )
    customer_file = ("prod/a", DAY, '[{"tags": [], "name": true}]')
    customer_files_df = spark.createDataFrame(
        [customer_file], ["source_file", "batch_date", "value"]
    )
    assert collect_sorted_rows(
        schema_drift(lines_df, customer_files_df),
        "field_name",
        "json_type",
        "share",
        "is_known",
    ) == [
        ('a"b', "object", 1 / 3, False),
        ("n", "null", 1 / 3, False),
        ("name", "boolean", 1.0, True),
        ("quantity", "number", 1 / 3, True),
        ("quantity", "string", 1 / 3, True),
        ("tags", "array", 1.0, False),
    ]


def test_insights_include_late_files_and_preserve_region_report_when_customers_are_unreadable(
    spark, lake
):
    def compute_abandoned_cart_counts():
        return collect_sorted_rows(
            run_insights(spark, lake), "report", "region", "abandoned_carts"
        )

    write_raw_file(
        lake, "prod/a.json", '[{"user_id": "u"}, {"user_id": "u", "region": "EU"}]'
    )
    write_raw_file(
        lake, "prod/older.json", '[{"user_id": "u", "region": "US"}]', age_days=1
    )
    write_raw_file(lake, "raw/20260601/a.json", cart(0, "u"))
    assert compute_abandoned_cart_counts() == [("day", None, 1), ("region", "EU", 1)]

    write_raw_file(lake, "raw/20260601/_late.json", checkout(1, "u"))
    for file_name in ("a.json", "older.json"):
        write_raw_file(lake, f"prod/{file_name}", "[{")
    assert compute_abandoned_cart_counts() == [("day", None, 0), ("region", "EU", 1)]


def test_rerun_preserves_promo_codes_and_updates_status_from_later_events(
    spark, tmp_path
):
    ledger = CodeLedger(spark, str(tmp_path), valid_days=3)
    customers_df = make_customers_df(
        spark, [customer(user) for user in ("buys", "lapses", "returns")]
    )
    first_day_events = [
        cart(0, user) for user in ("buys", "lapses", "returns", "unknown")
    ]
    order = checkout(
        0, "buys", cart_total_amount=Decimal("10.10"), event_seq=9, **on_day(3)
    )

    ledger.update(make_events_df(spark, first_day_events), customers_df)
    issued_codes = set(
        collect_sorted_rows(ledger.read().where("code_status = 'open'"), "promo_code")
    )
    ledger.update(
        make_events_df(
            spark, [*first_day_events, cart(0, "returns", **on_day(2)), order]
        ),
        customers_df,
    )
    assert len(issued_codes) == 3 and issued_codes < set(
        collect_sorted_rows(ledger.read(), "promo_code")
    )
    assert collect_sorted_rows(
        ledger.read(), "user_id", "code_status", "order_seq", "discount"
    ) == [
        ("buys", "redeemed", 9, 0.51),
        ("lapses", "expired", None, None),
        ("returns", "open", None, None),
        ("returns", "replaced", None, None),
    ]


def test_ledger_matches_reference_sql_on_edge_cases(spark, odd_dir):
    ledger_df = promotion_code_ledger(spark, odd_dir)
    assert_matches_sql(ledger_df.drop("promo_code"), sql.SETTLED_OFFERS, odd_dir)
    assert ledger_df.select("promo_code").distinct().count() == ledger_df.count()
