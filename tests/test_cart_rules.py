"""Tests for the cart rules against one day of events with hand-calculated results."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from cartwake import schemas
from cartwake.functions.offers import OfferLimits
from cartwake.operators import carts, timelines
from cartwake.operators.carts import Basis, CartRules, Valuation
from cartwake.plans import outputs
from cartwake.reports import abandonment
from cartwake.sources import tables
from tests.compare import assert_same_rows
from tests.shop import (
    DAY,
    NEXT_DAY,
    at,
    cart,
    checkout,
    customer,
    make_customers_df,
    make_event,
    make_events_df,
    collect_sorted_rows,
)

EVENTS = [
    cart(0, "u01", "add", "p1", 1, "40.00"),
    cart(1, "u01", "add", "p2", 1, "60.00"),
    cart(0, "u02", "add", "p3", 2, "30.00"),
    checkout(1, "u02"),
    cart(2, "u02", "add", "p4", 2, "100.01"),
    cart(0, "u03", "add", "p5", 5, "20.00"),
    cart(1, "u03", "update", "p5", 2, "20.00"),
    cart(2, "u03", "add", "p5", 1, "20.00"),
    cart(0, "u04", "add", "p6", 3, "150.00"),
    cart(1, "u04", "remove", "p6", 0, "150.00"),
    checkout(0, "u05"),
    cart(0, "u05", "add", "p7", 2, "25.00"),
    cart(
        0,
        "u06",
        "add",
        "p8",
        2,
        "70.00",
        status="failed",
        failure_reason="out_of_stock",
    ),
    checkout(1, "u06", status="failed", failure_reason="card_declined"),
    checkout(2, "u06", status="abandoned"),
    cart(0, "u07", "update", "p9", 4, "10.00"),
    cart(0, "u07", "remove", "p9", 1, "10.00"),
    cart(0, "u07", "add", "p9", 5, "10.00"),
    cart(0, "u08", "update", "p10", 3, "80.00"),
    checkout(1, "u08"),
    cart(2, "u08", "add", "p11", 1, "200.00"),
    make_event(0, "u09", "login", status="failed", failure_reason="mfa_failed"),
    checkout(1, "u09", status="failed", failure_reason="card_declined"),
    cart(0, "u10", "add", "p12", 2, "0.50"),
    cart(0, "u11", "add", "p13", 2, "50.00"),
    cart(0, "u12", "add", None, 3, "30.00"),
    cart(1, "u12", "add", "p1", None, None),
    cart(0, None, "add", "p1", 2, "40.00"),
    checkout(1, None),
]
REGIONS = {
    "US": ["u01", "u02", "u08", "u12"],
    "EU": ["u03", "u04", "u09", "u13"],
    "APAC": ["u05", "u06"],
    "LATAM": ["u07", "u10"],
}
ABANDONED = [1, 2, 5, 6, 7, 8, 9, 10, 13, 16, 17, 18, 21, 24, 25, 26, 27, 28]
OFFER_COLUMNS = ("total_quantity", "total_cart_price", "cart_status", "price_bucket")


@pytest.fixture(scope="module")
def events(spark):
    return make_events_df(spark, EVENTS)


@pytest.fixture(scope="module")
def customers(spark):
    records = [
        customer(user, region=region)
        for region, users in REGIONS.items()
        for user in users
    ]
    return make_customers_df(spark, records)


def offers(segments_df):
    return {
        user: tuple(offer)
        for user, *offer in collect_sorted_rows(segments_df, "user_id", *OFFER_COLUMNS)
    }


def test_abandoned_events_are_strictly_after_last_purchase(events):
    abandoned_df = carts.abandoned_events(events)
    assert abandoned_df.columns == events.columns
    assert collect_sorted_rows(abandoned_df, "event_seq") == [
        (seq,) for seq in ABANDONED
    ]


def test_flag_cart_events_excludes_purchased_events_of_abandoned_type(events):
    def collect_purchased_seqs(df):
        return collect_sorted_rows(df.where("NOT abandoned"), "event_seq")

    flagged_df = carts.flag_cart_events(events)
    assert collect_sorted_rows(flagged_df.where("abandoned"), "event_seq") == [
        (seq,) for seq in ABANDONED
    ]
    assert collect_purchased_seqs(flagged_df) == [(12,), (19,)]
    all_flagged_df = carts.flag_cart_events(events, CartRules(basis=Basis.ALL))
    assert collect_purchased_seqs(all_flagged_df) == [(3,), (12,), (19,)]


def test_effective_events_are_latest_reset_and_subsequent_adds(events):
    expected_seqs = [1, 2, 5, 7, 8, 10, 13, 16, 21, 24, 25, 27]
    assert collect_sorted_rows(carts.get_effective_events(events), "event_seq") == [
        (seq,) for seq in expected_seqs
    ]


def test_reset_timestamp_ties_resolve_to_first_event(events):
    tied_df = events.where("user_id = 'u07'")
    assert collect_sorted_rows(
        carts.rank_resets(tied_df), "event_seq", "reset_rank"
    ) == [(16, 1), (17, 2)]
    assert collect_sorted_rows(carts.latest_resets(tied_df)) == [
        (DAY, "u07", "p9", at(0), "cart-update", 4)
    ]


def test_promo_segments(events, customers):
    segments_df = outputs.promo_segments(events, customers)
    assert segments_df.schema.simpleString() == schemas.SEGMENTS.simpleString()
    assert offers(segments_df) == {
        "u01": (2, 100.00, "Abandoned", "Bucket5"),
        "u02": (2, 100.01, "Abandoned", "Bucket10"),
        "u03": (3, 40.00, "Abandoned", "Bucket5"),
        "u04": (0, 150.00, "Active", "Not_Eligible"),
        "u06": (2, 70.00, "Abandoned", "Bucket5"),
        "u07": (4, 10.00, "Abandoned", "Bucket5"),
        "u08": (1, 200.00, "Active", "Not_Eligible"),
        "u10": (2, 0.50, "Abandoned", "Not_Eligible"),
        "u12": (0, 0.00, "Active", "Not_Eligible"),
    }


def test_enriched_totals_include_purchased_and_abandoned_events(events, customers):
    enriched_df = outputs.enriched_activity(events, customers)
    assert enriched_df.schema.simpleString() == schemas.ENRICHED.simpleString()
    assert collect_sorted_rows(
        enriched_df.groupBy("user_id", "total_quantity", "total_cart_price").count()
    ) == [
        ("u01", 2, 100.00, 2),
        ("u02", 2, 100.01, 3),
        ("u03", 3, 40.00, 3),
        ("u04", 0, 150.00, 2),
        ("u05", 2, 25.00, 2),
        ("u06", 2, 70.00, 3),
        ("u07", 4, 10.00, 3),
        ("u08", 4, 280.00, 3),
        ("u10", 2, 0.50, 1),
        ("u12", 0, 0.00, 2),
    ]


def test_flagged_enrichment_totals_include_only_abandoned_events(events, customers):
    flagged_df = outputs.enriched_activity_flagged(events, customers)
    flagged_df = flagged_df.where("user_id IN ('u05', 'u08')")
    assert collect_sorted_rows(
        flagged_df, "event_seq", "total_cart_price", "abandoned"
    ) == [
        (11, 0.0, False),
        (12, 0.0, False),
        (19, 200.0, False),
        (20, 200.0, False),
        (21, 200.0, True),
    ]


def test_rules_and_limits_are_configurable(events, customers):
    def compute_offers(**options):
        return offers(outputs.promo_segments(events, customers, **options))

    extended_offers = compute_offers(rules=CartRules(valuation=Valuation.EXTENDED))
    assert extended_offers["u06"] == (2, 140.0, "Abandoned", "Bucket10")
    assert "u06" not in compute_offers(rules=CartRules(include_failed=False))
    low_limit_offers = compute_offers(
        limits=OfferLimits(1, Decimal("0.5"), Decimal(50))
    )
    assert [low_limit_offers[user][-1] for user in ("u10", "u06", "u08")] == [
        "Bucket5",
        *["Bucket10"] * 2,
    ]


def test_cart_total_at_bucket_limit_has_no_floating_point_error(spark):
    prices = ["16.10", "48.20", "35.70"]
    assert float(prices[0]) + float(prices[1]) + float(prices[2]) > 100
    events_df = make_events_df(
        spark, [cart(n, "u", price=price) for n, price in enumerate(prices)]
    )
    segments_df = outputs.promo_segments(
        events_df, make_customers_df(spark, [customer("u")])
    )
    assert offers(segments_df) == {"u": (6, 100.0, "Abandoned", "Bucket5")}


def test_events_and_customers_are_not_deduplicated(spark):
    events_df = make_events_df(spark, [cart(0, "u")] * 2)
    segments_df = outputs.promo_segments(
        events_df, make_customers_df(spark, [customer("u")] * 2)
    )
    assert collect_sorted_rows(segments_df, "total_quantity") == [(4,), (4,)]


def test_next_day_purchase_clears_open_cart_but_not_daily_totals(spark):
    events_df = make_events_df(
        spark, [cart(0, "u"), checkout(1500, "u", batch_date=NEXT_DAY)]
    )
    assert carts.cart_totals(events_df).count() == 1
    assert outputs.open_carts(events_df).count() == 0


def test_supports_numeric_user_ids(spark):
    events_df = make_events_df(spark, [cart(0, "7")]).withColumn(
        "user_id", col("user_id").cast("int")
    )
    customers_df = make_customers_df(spark, [customer("7")])
    customers_df = customers_df.withColumn("user_id", col("user_id").cast("long"))
    assert collect_sorted_rows(
        outputs.promo_segments(events_df, customers_df), "user_id"
    ) == [(7,)]


@pytest.mark.parametrize("build", [outputs.promo_segments, outputs.enriched_activity])
def test_multi_day_batch_matches_single_day_batches(spark, odd_dir, build):
    days = ["2026-03-07", "2026-03-08", "2026-03-09"]
    events_df = tables.activity(spark, odd_dir)
    customers_df = tables.customers(spark, odd_dir)
    multi_day_df = build(
        events_df.where(col("batch_date").isin(days)).repartition(5), customers_df
    )
    daily_results = [
        build(events_df.where(col("batch_date") == day), customers_df).collect()
        for day in days
    ]
    assert all(daily_results)
    assert_same_rows(
        multi_day_df.collect(), [row for rows in daily_results for row in rows]
    )


def test_abandonment_reports(events, customers):
    assert collect_sorted_rows(abandonment.by_region(events, customers)) == [
        ("APAC", 1, 2, 70.00, 1, 4),
        ("EU", 2, 3, 190.00, 0, 2),
        ("LATAM", 2, 6, 10.50, 0, 2),
        ("US", 4, 5, 400.01, 0, 1),
    ]
    trend_df = abandonment.daily_trend(events)
    assert collect_sorted_rows(trend_df) == [
        (DAY, 11, 10, 18, 720.51, 1, 10 / 11, 10.0, True)
    ]
    assert collect_sorted_rows(abandonment.top_failure_reasons(events)) == [
        (1, "checkout", "card_declined", 2, 2, 1),
        (2, "cart-add", "out_of_stock", 1, 1, 1),
        (3, "login", "mfa_failed", 1, 1, 0),
    ]


def test_sessions_start_at_logins_and_after_logouts_and_purchases(spark):
    rows = [
        cart(0, "u"),
        make_event(1, "u", "login"),
        checkout(2, "u", status="failed"),
        checkout(3, "u"),
        cart(4, "u"),
        make_event(5, "u", "logout"),
        make_event(6, "u", "login", status="failed"),
        make_event(7, "u", "login"),
        cart(None, "u"),
    ]
    session_rows = collect_sorted_rows(
        timelines.sessionize(make_events_df(spark, rows)), "event_seq", "session_no"
    )
    assert [session_no for _, session_no in session_rows] == [
        1,
        2,
        2,
        2,
        3,
        3,
        4,
        5,
        None,
    ]


def test_timelines_are_sorted(spark):
    rows = [
        cart(None, "a"),
        cart(2, "b"),
        cart(1, "a", product="p2"),
        cart(2, "a"),
        cart(0, None),
    ]
    events_df = make_events_df(spark, rows)
    assert [row.event_seq for row in carts.user_timeline(events_df).collect()] == [
        3,
        4,
        1,
        2,
        5,
    ]
    assert [row.event_seq for row in carts.product_timeline(events_df).collect()] == [
        4,
        1,
        3,
        2,
        5,
    ]
