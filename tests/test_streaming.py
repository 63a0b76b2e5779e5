"""Tests for streaming tables with late data, out-of-order events and mid-batch failures."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from cartwake import schemas
from cartwake.sources import tables
from cartwake.sources.storage import Storage
from cartwake.streaming import sql
from cartwake.streaming.carts import IdleCartAlerts, OpenCartLines
from cartwake.streaming.journeys import AddToCheckout, Visits
from cartwake.streaming.monitors import FailureWindows, RegionOrders
from tests.compare import assert_matches_sql
from tests.shop import at, cart, checkout, make_events_df, collect_sorted_rows

# (job class, last table it commits, SQL for the expected result)
JOBS = [
    (OpenCartLines, "events", sql.STREAM_OPEN_CART_LINES),
    (IdleCartAlerts, "alerts", sql.STREAM_IDLE_CART_ALERTS),
    (Visits, "visits", sql.STREAM_VISIT_WINDOWS),
    (AddToCheckout, "matches", sql.STREAM_ADD_TO_CHECKOUT),
    (FailureWindows, "windows", sql.STREAM_FAILURE_WINDOWS),
    (RegionOrders, "sales", sql.STREAM_REGION_ORDERS),
]


def run_and_read(job):
    stream_df = job.spark.readStream.schema(schemas.ACTIVITY).parquet(
        f"{job.root}/inbox"
    )
    job.start(stream_df).awaitTermination()
    return job.read()


def deliver(job, events):
    events_df = (
        make_events_df(job.spark, events) if isinstance(events, list) else events
    )
    events_df.write.mode("append").parquet(f"{job.root}/inbox")
    return run_and_read(job)


@pytest.mark.parametrize(
    ("kind", "last_table", "expected"), JOBS, ids=[job[1] for job in JOBS]
)
def test_stream_matches_batch_despite_out_of_order_events_and_failures(
    spark, odd_dir, tmp_path, monkeypatch, kind, last_table, expected
):
    def create_job():
        extra_args = [tables.customers(spark, odd_dir)] if kind is RegionOrders else []
        return kind(spark, str(tmp_path), *extra_args)

    original_make_marker = Storage.make_marker

    def fail_before_last_commit(storage, path):
        if f"/{last_table}/loads/" in path:
            raise OSError("stopped")
        original_make_marker(storage, path)

    def fail_after_last_commit(storage, path):
        original_make_marker(storage, path)
        if f"/{last_table}/loads/" in path:
            raise OSError("stopped")

    events_df = tables.activity(spark, odd_dir)
    batches = [
        events_df.where(pmod(F.hash("event_seq"), lit(3)) == bucket)
        for bucket in range(3)
    ]
    deliver(create_job(), batches[0])
    for batch_df, inject_failure in [
        (batches[1], fail_before_last_commit),
        (batches[2], fail_after_last_commit),
    ]:
        with monkeypatch.context() as patch:
            patch.setattr(Storage, "make_marker", inject_failure)
            with pytest.raises(StreamingQueryException, match="stopped"):
                deliver(create_job(), batch_df)
        run_and_read(create_job())
    assert_matches_sql(create_job().read(), expected, odd_dir)


def test_late_checkout_clears_only_earlier_cart_events(spark, tmp_path):
    job = OpenCartLines(spark, str(tmp_path))
    lines_df = deliver(job, [cart(0, "u"), cart(9, "u"), cart(None, "u", product="p2")])
    assert collect_sorted_rows(lines_df, "product_id", "final_quantity") == [
        ("p1", 4),
        ("p2", 2),
    ]
    lines_df = deliver(job, [checkout(5, "u", event_seq=4)])
    assert collect_sorted_rows(lines_df) == [("u", "p1", 2, 40.0, at(9))]
    assert collect_sorted_rows(deliver(job, [cart(5, "u", event_seq=5)])) == [
        ("u", "p1", 2, 40.0, at(9))
    ]


def test_late_events_retract_and_recompute_alerts(spark, tmp_path):
    def ingest_and_get_alerts(*events):
        return collect_sorted_rows(
            deliver(job, list(events)), "alert_at", "cart_events"
        )

    job = IdleCartAlerts(spark, str(tmp_path))
    assert ingest_and_get_alerts(cart(0, "u"), cart(60, "u"), cart(80, "u")) == [
        (at(30), 1),
        (at(110), 2),
    ]
    assert ingest_and_get_alerts(cart(30, "u", event_seq=4)) == [(at(110), 4)]
    assert ingest_and_get_alerts(checkout(0, "u", event_seq=5)) == [(at(110), 3)]
    assert ingest_and_get_alerts(checkout(110, "u", event_seq=6)) == []


def test_late_event_merges_two_visits(spark, tmp_path):
    job = Visits(spark, str(tmp_path))
    visits_df = deliver(job, [cart(0, "u"), checkout(60, "u")])
    assert collect_sorted_rows(visits_df, "started_at", "left_cart") == [
        (at(0), True),
        (at(60), False),
    ]
    visits_df = deliver(job, [cart(30, "u", event_seq=3)])
    assert collect_sorted_rows(visits_df) == [("u", at(0), at(60), 3, 2, False)]


def test_cart_add_matches_earliest_checkout_regardless_of_arrival_order(
    spark, tmp_path
):
    def ingest_and_get_matches(*events):
        return collect_sorted_rows(
            deliver(job, list(events)), "checkout_seq", "seconds_to_checkout"
        )

    job = AddToCheckout(spark, str(tmp_path))
    assert ingest_and_get_matches(checkout(60, "u")) == []
    assert ingest_and_get_matches(cart(0, "u", event_seq=2)) == [(1, 3600.0)]
    assert ingest_and_get_matches(checkout(0, "u", event_seq=3)) == [(3, 0.0)]
