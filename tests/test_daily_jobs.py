"""Tests for daily publishing, backfills and refreshes. Malformed lines are synthetic."""

from datetime import date

import pytest

from cartwake.functions.times import today_utc
from cartwake.plans import backfill, daily
from cartwake.plans.daily import PROMOTION, TREND, run_daily_job
from cartwake.sources import published
from cartwake.sources.raw import CustomerCounts, LineCounts, UnreadableInputError
from cartwake.sources.storage import Storage
from cartwake.streaming.files import RawIngest, start_refresh
from tests.shop import (
    DAY,
    NEXT_DAY,
    cart,
    checkout,
    make_event,
    list_files,
    write_customer_file,
    write_raw_file,
    collect_sorted_rows,
)

THIRD_DAY = date(2026, 6, 3)


class SimulatedCrash(BaseException):
    """Raised to simulate the process being killed."""


@pytest.fixture
def shop(lake):
    write_customer_file(lake, "a", "b")
    write_raw_file(
        lake, "raw/20260601/1.json", cart(0, "a"), make_event(1, "a", "logout")
    )
    write_raw_file(lake, "raw/20260602/1.json", cart(0, "b"))
    write_raw_file(lake, "raw/20260603/1.json", make_event(0, "a", "login"))
    return lake


def offers(spark, lake):
    return collect_sorted_rows(PROMOTION.read(spark, lake), "batch_date", "user_id")


def list_partition_files(lake, day):
    return {path for path in list_files(lake.root) if f"batch_date={day}" in path.parts}


def test_daily_job_reports_published_partitions(spark, shop):
    first_day_report, third_day_report = run_daily_job(
        spark, shop, days=[THIRD_DAY, DAY]
    )
    assert first_day_report.lines == LineCounts(files=1, readable_lines=2)
    assert first_day_report.published == {
        "promotional": daily.Partition(
            shop.path("promotional/batch_date=2026-06-01"), 1
        ),
        "analytics": daily.Partition(shop.path("analytics/batch_date=2026-06-01"), 2),
    }
    empty_df = spark.read.parquet(third_day_report.published["analytics"].location)
    assert (empty_df.count(), empty_df.columns) == (0, TREND.schema.names[1:])
    assert offers(spark, shop) == [(DAY, "a")]


def test_daily_job_defaults_to_current_utc_date(spark, shop):
    start_date = today_utc()
    (report,) = run_daily_job(spark, shop, [PROMOTION])
    assert start_date <= report.day <= today_utc()
    assert list(report.published) == ["promotional"]


def test_rerun_overwrites_only_its_partition_even_with_empty_result(spark, shop):
    run_daily_job(spark, shop, [PROMOTION], [DAY, NEXT_DAY])
    next_day_files = list_partition_files(shop, NEXT_DAY)
    run_daily_job(spark, shop, [PROMOTION], [DAY])
    assert offers(spark, shop) == [(DAY, "a"), (NEXT_DAY, "b")]

    write_raw_file(shop, "raw/20260601/2.json", checkout(5, "a"))
    run_daily_job(spark, shop, [PROMOTION], [DAY])
    assert offers(spark, shop) == [(NEXT_DAY, "b")]
    assert list_partition_files(shop, NEXT_DAY) == next_day_files


def test_reset_ties_are_broken_by_file_then_line(spark, lake):
    write_customer_file(lake, "a")
    write_raw_file(
        lake, "raw/20260601/2.json", *[cart(0, "a", "update", quantity=9)] * 50
    )
    write_raw_file(
        lake,
        "raw/20260601/1.json",
        *[cart(0, "a", "remove", quantity=n) for n in (3, 1, 4)],
    )
    run_daily_job(spark, lake, [PROMOTION], [DAY])
    assert collect_sorted_rows(PROMOTION.read(spark, lake), "total_quantity") == [(3,)]


def test_strict_mode_fails_only_day_with_malformed_input_and_preserves_its_output(
    spark, shop
):
    run_daily_job(spark, shop, [PROMOTION], [DAY])
    write_raw_file(shop, "raw/20260601/2.json", checkout(5, "a"), '{"cut')
    with pytest.raises(UnreadableInputError, match="2026-06-01"):
        run_daily_job(spark, shop, [PROMOTION], [DAY, NEXT_DAY], strict=True)
    assert offers(spark, shop) == [(DAY, "a"), (NEXT_DAY, "b")]


def test_views_select_files_by_day_or_pattern(spark, shop):
    run_daily_job(spark, shop, [TREND], [DAY, NEXT_DAY])
    root = shop.path(TREND.folder)
    published.create_view(spark, "by_day", root, days=[NEXT_DAY, THIRD_DAY])
    published.create_view(spark, "by_pattern", root, pattern="*-01/*.parquet")
    assert collect_sorted_rows(spark.sql("SELECT batch_date, user_id FROM by_day")) == [
        (NEXT_DAY, "b")
    ]
    assert (
        collect_sorted_rows(spark.sql("SELECT batch_date, user_id FROM by_pattern"))
        == [(DAY, "a")] * 2
    )
    assert published.preview(spark, "by_pattern", rows=1).count() == 1


@pytest.mark.parametrize("dies_in", ["analytics", "ledger"])
def test_interrupted_backfill_resumes_with_pending_days(
    spark, shop, monkeypatch, dies_in
):
    def inject_crash(write_fn):
        def write_or_crash(df, root, *args):
            completed_days = published.list_published_days(spark, shop.path("ledger"))
            if root.endswith(dies_in) and DAY in completed_days:
                raise SimulatedCrash
            return write_fn(df, root, *args)

        return write_or_crash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(daily, "stage_days", inject_crash(published.stage_days))
        patch.setattr(backfill, "write_days", inject_crash(published.write_days))
        backfill.run_backfill(spark, shop, days_per_wave=1)
    completed_day_files = list_partition_files(shop, DAY)
    assert backfill.pending_days(spark, shop) == [NEXT_DAY, THIRD_DAY]

    assert backfill.run_backfill(spark, shop) == []
    assert list_partition_files(shop, DAY) == completed_day_files
    assert offers(spark, shop) == [(DAY, "a"), (NEXT_DAY, "b")]
    assert collect_sorted_rows(backfill.read_ledger(spark, shop)) == [
        (DAY, "published", 1, 2, 0, 1, 2),
        (NEXT_DAY, "published", 1, 1, 0, 1, 1),
        (THIRD_DAY, "published", 1, 1, 0, 0, 0),
    ]


def test_failed_day_is_retried_once_and_again_on_next_run(spark, shop, monkeypatch):
    attempts = []

    def publish_days_spy(session, lake, days, **options):
        attempts.append(list(days))
        return daily.publish_days(session, lake, days, **options)

    monkeypatch.setattr(backfill, "publish_days", publish_days_spy)
    write_raw_file(shop, "raw/20260601/2.json", "not JSON")
    assert backfill.run_backfill(spark, shop, last=NEXT_DAY) == [DAY]
    assert attempts == [[DAY, NEXT_DAY], [DAY]]
    assert collect_sorted_rows(backfill.read_ledger(spark, shop))[0] == (
        DAY,
        "failed",
        2,
        2,
        1,
        None,
        None,
    )

    write_raw_file(shop, "raw/20260601/2.json", "{}")
    assert backfill.run_backfill(spark, shop, last=NEXT_DAY) == []
    assert offers(spark, shop) == [(DAY, "a"), (NEXT_DAY, "b")]


def test_spark_job_failure_does_not_block_other_days(spark, shop):
    write_raw_file(shop, "raw/20260601/2.json.gz", "not gzip")
    assert backfill.run_backfill(spark, shop, last=NEXT_DAY, retries=0) == [DAY]
    assert offers(spark, shop) == [(NEXT_DAY, "b")]


@pytest.mark.parametrize("fails_while", ["writing", "swapping"])
def test_failed_publish_preserves_both_outputs_and_records_input_counts(
    spark, shop, monkeypatch, fails_while
):
    run_daily_job(spark, shop, days=[DAY])
    original_files = list_files(shop.path("promotional")) | list_files(
        shop.path("analytics")
    )
    write_raw_file(shop, "raw/20260601/2.json", checkout(5, "a"), cart(6, "b"))
    original_move = Storage._move_one

    def stage_or_fail(df, folder, days):
        if fails_while == "writing" and folder.endswith("analytics"):
            raise OSError("the disk is full")
        return published.stage_days(df, folder, days)

    def move_or_fail(storage, source, target):
        if "_scratch" in source and "analytics" in source:
            raise OSError("the store is gone")
        original_move(storage, source, target)

    monkeypatch.setattr(daily, "stage_days", stage_or_fail)
    monkeypatch.setattr(Storage, "_move_one", move_or_fail)
    assert backfill.run_backfill(spark, shop, last=DAY, retries=0) == [DAY]
    assert (
        list_files(shop.path("promotional")) | list_files(shop.path("analytics"))
        == original_files
    )
    assert collect_sorted_rows(backfill.read_ledger(spark, shop)) == [
        (DAY, "failed", 2, 4, 0, None, None)
    ]


def test_published_partition_is_preserved_when_no_customers_are_readable(
    spark, shop, caplog
):
    run_daily_job(spark, shop, [PROMOTION], [DAY])
    write_raw_file(shop, "prod/a.json", '[{"user_')
    (report,) = daily.publish_days(spark, shop, [DAY], [PROMOTION])
    assert report.failed and report.customers == CustomerCounts(
        files=1, unreadable_files=1
    )
    assert "readable record" in caplog.text
    assert offers(spark, shop) == [(DAY, "a")]


@pytest.mark.parametrize("name", ["retry/2.json", "_retry/2.json"])
def test_late_arriving_file_refreshes_only_its_partition(spark, shop, name):
    def run_refresh():
        start_refresh(spark, shop, shop.path("state")).awaitTermination()

    run_refresh()
    assert offers(spark, shop) == [(DAY, "a"), (NEXT_DAY, "b")]
    next_day_files = list_partition_files(shop, NEXT_DAY)

    write_raw_file(shop, f"raw/20260601/{name}", checkout(5, "a"), age_days=400)
    write_raw_file(shop, "raw/stray.json", checkout(5, "b"))
    run_refresh()
    assert offers(spark, shop) == [(NEXT_DAY, "b")]
    assert TREND.read(spark, shop, [DAY]).count() == 3
    assert list_partition_files(shop, NEXT_DAY) == next_day_files


def test_ingest_writes_each_line_exactly_once(spark, shop):
    ingest = RawIngest(spark, shop, shop.path("state"))
    ingest.start().awaitTermination()
    write_raw_file(shop, "raw/20260601/2.json", checkout(5, "a"), "", '{"cut')
    for _ in range(2):
        ingest.start().awaitTermination()
    assert ingest.events().count() == 5
    assert collect_sorted_rows(ingest.quarantine()) == [
        (DAY, "raw/20260601/2.json", '{"cut')
    ]


def test_ingest_loads_hidden_files_exactly_once(spark, shop):
    ingest = RawIngest(spark, shop, shop.path("state"))
    hidden_paths = [
        "raw/20260601/.c.json",
        "raw/20260601/_late.json",
        "raw/20260601/_retry/b.json",
    ]
    for path in hidden_paths:
        write_raw_file(shop, path, checkout(5, "a"))
        ingest.start().awaitTermination()
    checkouts_df = ingest.events().where("activity_type = 'checkout'")
    assert collect_sorted_rows(checkouts_df, "source_file") == [
        (path,) for path in hidden_paths
    ]
