"""Tests comparing sketch estimates and holdout sampling against exact counts."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql.functions import explode, lit, sequence

from cartwake.operators.sql import DAILY_CARTS, PROFILES
from cartwake.reports import promotions, queries, sketches, tuning
from cartwake.reports.sql import USER_DAYS
from cartwake.schemas import CART_TYPES
from cartwake.sources import tables
from tests.compare import run_sql
from tests.shop import (
    DAY,
    NEXT_DAY,
    cart,
    checkout,
    make_events_df,
    read_table,
    collect_sorted_rows,
)


@pytest.fixture(params=["odd", "sf0.01"])
def data_dir(request, odd_dir, data_root):
    return odd_dir if request.param == "odd" else str(data_root / request.param)


def abandoners_by(group_col, data_dir):
    sql = f"WITH {DAILY_CARTS} SELECT {group_col}, user_id FROM abandoned WHERE user_id IS NOT NULL"
    users_by_group = defaultdict(set)
    for group_key, user_id in run_sql(sql, data_dir)[1]:
        users_by_group[group_key].add(user_id)
    return users_by_group


def test_rolling_audiences(spark, data_dir):
    abandoners = abandoners_by("batch_date", data_dir)
    shoppers = defaultdict(set)
    for row in read_table(data_dir, "cart_activity"):
        shoppers[row["batch_date"]] |= {row["user_id"]} - {None}
    actual = collect_sorted_rows(queries.approx_rolling_abandoners(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (day, n) for day in sorted(shoppers) for n in (7, 28)
    ]
    for day, window_days, *estimates in actual:
        window_dates = [day - timedelta(offset) for offset in range(window_days)]
        exact_counts = [
            len(set().union(*(users_by_day[d] for d in window_dates)))
            for users_by_day in (shoppers, abandoners)
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.02)


def test_category_overlap(spark, data_dir):
    abandoners = abandoners_by("category", data_dir)
    assert collect_sorted_rows(
        queries.approx_category_audience_overlap(spark, data_dir)
    ) == [
        (a, b, len(abandoners[a] | abandoners[b]), len(abandoners[a] & abandoners[b]))
        for a, b in combinations(sorted(abandoners.keys() - {None}), 2)
    ]


def test_sketch_size_and_error_are_bounded_at_high_cardinality(spark):
    def make_user_events(start_id, stop_id, **fields):
        template_df = make_events_df(spark, [cart(0, "u", **fields)])
        user_id_col = explode(
            sequence(lit(start_id), lit(stop_id - 1)).cast("array<string>")
        )
        return template_df.withColumn("user_id", user_id_col)

    events_df = (
        make_user_events(0, 150_000, category="Books")
        .union(make_user_events(100_000, 300_000, category="Home", batch_date=NEXT_DAY))
        .union(make_user_events(-1, 0, category="Sports"))
    )
    daily_sketches_df = sketches.daily_audience_sketches(events_df)
    assert max(len(row.shoppers) for row in daily_sketches_df.collect()) <= 17_000
    assert sketches.audience_between(daily_sketches_df, DAY, NEXT_DAY).first()[
        1
    ] == pytest.approx(3e5, 0.03)
    books_home, books_sports, _ = collect_sorted_rows(
        sketches.category_overlap(events_df)
    )
    assert books_home[2:] == pytest.approx((300_000, 50_000), abs=9_000)
    assert books_sports[3] == 0


def test_cart_value_quantiles(spark, data_dir):
    sql = f"WITH {DAILY_CARTS} SELECT batch_date, list(worth::DOUBLE) FROM totals GROUP BY 1"
    values_by_day = dict(run_sql(sql, data_dir)[1])
    actual = queries.approx_cart_value_quantiles(spark, data_dir).collect()
    assert {row[:2] for row in actual} == {
        (day, len(values)) for day, values in values_by_day.items()
    }
    for day, cart_count, *estimates in actual:
        for quantile, estimate in zip((0.25, 0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in values_by_day[day]
            assert (
                sum(value < estimate for value in values_by_day[day]) / cart_count
                <= quantile + 0.005
            )
            assert (
                sum(value <= estimate for value in values_by_day[day]) / cart_count
                >= quantile - 0.005
            )


def test_heavy_hitters(spark, data_dir):
    events = read_table(data_dir, "cart_activity")
    expected = []
    for dimension in ("product", "user"):
        items = [
            row[f"{dimension}_id"]
            for row in events
            if row["activity_type"] in CART_TYPES
        ]
        counts = Counter(item for item in items if item is not None)
        threshold = counts.total() / 200
        expected += sorted(
            (dimension, *pair) for pair in counts.items() if pair[1] >= threshold
        )
    assert (
        collect_sorted_rows(queries.approx_heavy_hitters(spark, data_dir)) == expected
    )


def test_heavy_hitter_at_threshold_is_detected_among_nulls_and_rare_items(spark):
    user_ids = ["heavy"] * 25 + [f"u{i}" for i in range(4_975)] + [None] * 20_000
    events_df = make_events_df(
        spark, [cart(0, user_id, product=None) for user_id in user_ids]
    )
    assert collect_sorted_rows(sketches.heavy_hitters(events_df.repartition(7))) == [
        ("user", "heavy", 25)
    ]


def test_holdout_samples_ten_percent_of_each_stratum(spark, data_dir):
    sql = f"""WITH {DAILY_CARTS}, {PROFILES}
        SELECT user_id, region, device_type, count(*) OVER (PARTITION BY region, device_type)
        FROM profiles SEMI JOIN abandoned USING (user_id)"""
    actual = queries.promotion_holdout_sample(spark, data_dir).collect()
    assert Counter(row[:4] for row in actual) == Counter(run_sql(sql, data_dir)[1])
    holdout_counts = Counter(row[1:4] for row in actual if row.is_holdout)
    assert all(
        abs(holdout_counts[row[1:4]] - row.stratum_size / 10) < 1 for row in actual
    )


def test_holdout_sample_depends_on_seed_but_not_partitioning(spark, data_root, request):
    data_dir = str(data_root / "sf0.01")
    events_df = tables.activity(spark, data_dir)
    customers_df = tables.customers(spark, data_dir)
    baseline_sample = collect_sorted_rows(
        promotions.holdout_sample(events_df, customers_df)
    )
    assert baseline_sample != collect_sorted_rows(
        promotions.holdout_sample(events_df, customers_df, seed=1)
    )
    request.getfixturevalue("as_if_large")
    assert baseline_sample == collect_sorted_rows(
        promotions.holdout_sample(events_df.repartition(5), customers_df)
    )


def test_uplift_detects_only_injected_effect(spark):
    def make_date_fields(day_offset):
        return {"batch_date": DAY + timedelta(day_offset)}

    buyer_counts = {
        ("EU", False): 120,
        ("EU", True): 40,
        (None, False): 60,
        (None, True): 60,
    }
    assignments = [("late", "EU", True)]
    events = [cart(0, "late", **make_date_fields(2)), cart(0, None)]
    for (region, is_holdout), buyer_count in buyer_counts.items():
        for i in range(200):
            user_id = str(len(assignments))
            assignments.append((user_id, region, is_holdout))
            events += [cart(None, user_id), cart(0, user_id, **make_date_fields(1))]
            events.append(
                checkout(None, user_id, **make_date_fields(7 if i < buyer_count else 8))
            )
    assignments_df = spark.createDataFrame(
        assignments, "user_id string, region string, is_holdout boolean"
    )
    result = tuning.uplift(make_events_df(spark, events), assignments_df).collect()
    rows_by_group = {(row.region, row.is_overall): row for row in result}
    with_effect = rows_by_group["EU", False]
    no_effect = rows_by_group[None, False]
    overall = rows_by_group[None, True]
    assert with_effect[2:7] == pytest.approx((200, 200, 0.6, 0.2, 0.4))
    assert (with_effect.uplift_low, with_effect.uplift_high) == pytest.approx(
        (0.313, 0.487), abs=0.001
    )
    assert no_effect.uplift_low < no_effect.uplift == 0 < no_effect.uplift_high
    assert overall[2:7] == pytest.approx((400, 400, 0.45, 0.25, 0.2))


def test_uplift_counts_each_eligible_known_customer_once(spark, odd_dir):
    sql = f"""WITH {USER_DAYS},
        firsts AS (SELECT user_id, min(batch_date) AS day FROM totals
                   WHERE price_bucket <> 'Not_Eligible' GROUP BY 1)
        SELECT count(*), count(*) FILTER (EXISTS (
            FROM purchases p WHERE p.user_id = f.user_id AND batch_date - day BETWEEN 1 AND 7))
        FROM firsts f SEMI JOIN customer_master USING (user_id)
        WHERE day + 7 <= (SELECT max(batch_date) FROM cart_activity)"""
    overall = (
        queries.promotion_uplift(spark, odd_dir).where("is_overall").fillna(0).first()
    )
    buyer_count = (
        overall.offered_users * overall.offered_rate
        + overall.holdout_users * overall.holdout_rate
    )
    expected = run_sql(sql, odd_dir)[1][0]
    assert (
        overall.offered_users + overall.holdout_users,
        buyer_count,
    ) == pytest.approx(expected)
