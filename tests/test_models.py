"""Test the models for holdout accuracy, data leakage and detection of injected effects."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from cartwake.models import anomalies, factors, forecast, outcomes, queries, segments
from cartwake.models.recommendations import recommend
from cartwake.models.report import read_metrics
from cartwake.operators.sql import PROFILES
from cartwake.reports.sql import USER_DAYS
from cartwake.schemas import REGIONS
from cartwake.sources import tables
from tests.compare import assert_same_rows, run_sql
from tests.shop import (
    cart,
    checkout,
    customer,
    make_customers_df,
    make_event,
    make_events_df,
    read_table,
    collect_sorted_rows,
)

AGE_SQL = "(SELECT max(batch_date) FROM cart_activity) - batch_date"
ABANDONMENT_LABELS_SQL = f"""
    WITH {USER_DAYS} SELECT batch_date, user_id, bool_or(is_left) FROM cart_events
    WHERE user_id IS NOT NULL AND {AGE_SQL} < 7 GROUP BY 1, 2 HAVING count(event_ts) > 0"""
RECOVERY_LABELS_SQL = f"""
    WITH {USER_DAYS}
    SELECT batch_date, user_id, EXISTS (SELECT 1 FROM purchases p WHERE p.user_id = a.user_id
                                        AND p.batch_date - a.batch_date BETWEEN 1 AND 3)
    FROM abandoned_days a WHERE {AGE_SQL} BETWEEN 3 AND 9"""
CLASSIFIERS = [
    pytest.param(
        queries.abandonment_propensity_model,
        ABANDONMENT_LABELS_SQL,
        0.62,
        id="abandonment",
    ),
    pytest.param(queries.cart_recovery_model, RECOVERY_LABELS_SQL, 0.67, id="recovery"),
]


@pytest.fixture
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.mark.parametrize(("query", "labels", "min_auc"), CLASSIFIERS)
def test_classifier_meets_min_auc_on_holdout(
    spark, large_dir, tmp_path, query, labels, min_auc
):
    actual = query(spark, large_dir, str(tmp_path)).collect()
    assert_same_rows([row[:3] for row in actual], run_sql(labels, large_dir)[1])
    y_true = np.array([row[2] for row in actual])
    y_score = np.array([row[3] for row in actual])
    auc = (1 + np.sign(y_score[y_true, None] - y_score[~y_true]).mean()) / 2
    assert auc >= min_auc
    assert y_score.mean() == pytest.approx(y_true.mean(), abs=0.05)
    assert read_metrics(spark, str(tmp_path))["roc_auc"] == pytest.approx(
        auc, abs=0.005
    )


@pytest.mark.parametrize(("query", "labels", "_min_auc"), CLASSIFIERS)
def test_classifier_scores_all_edge_case_rows(spark, odd_dir, query, labels, _min_auc):
    actual = query(spark, odd_dir).collect()
    assert_same_rows([row[:3] for row in actual], run_sql(labels, odd_dir)[1])
    assert actual and all(0 <= row.probability <= 1 for row in actual)


def collect_features(examples, day):
    day_df = examples.rows.where(col("batch_date") == day)
    return collect_sorted_rows(day_df, "user_id", *examples.features)


def test_abandonment_features_use_only_prior_days_and_first_cart_event(spark, odd_dir):
    day = date(2026, 3, 9)
    rows = read_table(odd_dir, "cart_activity")
    first_events = {}
    for row in sorted((r for r in rows if r["event_ts"]), key=lambda r: r["event_ts"]):
        if row["batch_date"] == day and (row["activity_type"] or "").startswith(
            "cart-"
        ):
            first_events.setdefault(row["user_id"], row)
    history = [row for row in rows if row["batch_date"] < day] + list(
        first_events.values()
    )
    customers_df = tables.customers(spark, odd_dir)
    full, truncated = [
        outcomes.abandonment_examples(make_events_df(spark, events), customers_df)
        for events in (rows, history)
    ]
    assert collect_features(full, day) == collect_features(truncated, day) != []


def test_recovery_features_do_not_leak_future_data(spark, odd_dir):
    day = date(2026, 3, 9)
    events_df = tables.activity(spark, odd_dir)
    full, truncated = [
        outcomes.recovery_examples(df, tables.customers(spark, odd_dir), within_days=3)
        for df in (events_df, events_df.where(col("batch_date") <= day))
    ]
    assert collect_features(full, day) == collect_features(truncated, day) != []


def test_segments_are_compact_and_assigned_consistently_to_new_users(
    spark, data_root, tmp_path
):
    result_df = queries.shopper_behavior_clusters(
        spark, str(data_root / "sf0.01"), str(tmp_path)
    )
    rows = np.array([row[1:] for row in result_df.collect()])
    points, labels = np.log1p(rows[:, :5]), rows[:, 5]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert ((points - centroids[labels]) ** 2).sum() <= 0.35 * (points**2).sum()
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95

    new_users_df = result_df.withColumnRenamed("segment", "fitted").withColumn(
        "user_id", lit("new")
    )
    assert (
        segments.assign_segments(new_users_df, str(tmp_path))
        .where("segment <> fitted")
        .isEmpty()
    )


def test_user_features_match_sql_on_edge_cases(spark, odd_dir):
    sql = """
        SELECT user_id, count(*) FILTER (activity_type = 'cart-add'),
               count(*) FILTER (activity_type IN ('cart-update', 'cart-remove')),
               count(*) FILTER (activity_type = 'checkout' AND status = 'success'),
               count(*) FILTER (activity_type = 'checkout' AND status IS DISTINCT FROM 'success'),
               count(DISTINCT batch_date)
        FROM cart_activity WHERE user_id IS NOT NULL GROUP BY 1"""
    features_df = segments.build_user_features(tables.activity(spark, odd_dir))
    assert_same_rows(features_df.collect(), run_sql(sql, odd_dir)[1])


@pytest.mark.parametrize("kinds", [1, 3, 6])
def test_creates_five_segments_unless_fewer_distinct_feature_vectors(
    spark, tmp_path, kinds
):
    add_counts = [1] * 300 + [1, 2, 3, 4, 5, 400][:kinds]
    events = [
        cart(0, f"u{user}")
        for user, count in enumerate(add_counts)
        for _ in range(count)
    ]
    result_df = segments.behavior_segments(make_events_df(spark, events), str(tmp_path))
    pairs = collect_sorted_rows(result_df.select("adds", "segment").distinct())
    assert len(pairs) == kinds
    assert {segment for _, segment in pairs} == set(range(min(kinds, 5)))


def adds_by_period(data_dir):
    rows = read_table(data_dir, "cart_activity")
    split_date = max(row["batch_date"] for row in rows) - timedelta(7)
    train_items = defaultdict(set)
    test_items = defaultdict(set)
    for row in rows:
        if row["activity_type"] == "cart-add" and None not in (
            row["user_id"],
            row["product_id"],
        ):
            items_by_user = (
                train_items if row["batch_date"] <= split_date else test_items
            )
            items_by_user[row["user_id"]].add(row["product_id"])
    return train_items, test_items


def validate_recommendations(result_df, train_items):
    """Assert that recommendations are complete and well formed, then return products by user."""
    catalog = set().union(*train_items.values())
    recs_by_user = defaultdict(list)
    for user, *entry in collect_sorted_rows(result_df):
        recs_by_user[user].append(entry)
    assert recs_by_user.keys() <= train_items.keys()
    for user, seen in train_items.items():
        ranks, items, scores = (
            zip(*recs_by_user[user], strict=True)
            if recs_by_user[user]
            else ((), (), ())
        )
        assert ranks == tuple(range(1, min(10, len(catalog) - len(seen)) + 1))
        assert len((set(items) & catalog) - seen) == len(items)
        assert list(scores) == sorted(filter(math.isfinite, scores), reverse=True)
    return {
        user: {item for _, item, _ in entries} for user, entries in recs_by_user.items()
    }


def test_recommendations_beat_popularity_baseline(spark, large_dir, tmp_path):
    train_items, test_items = adds_by_period(large_dir)
    result_df = queries.product_recommendations(spark, large_dir, str(tmp_path))
    recommended = validate_recommendations(result_df, train_items)
    popularity = Counter(item for items in train_items.values() for item in items)
    best_sellers = sorted(popularity, key=lambda item: (-popularity[item], item))
    new_items = {
        user: test_items[user] - seen
        for user, seen in train_items.items()
        if test_items[user] - seen
    }
    hits = sum(bool(recommended[user] & items) for user, items in new_items.items())
    baseline_hits = sum(
        not items.isdisjoint(
            [item for item in best_sellers if item not in train_items[user]][:10]
        )
        for user, items in new_items.items()
    )
    assert hits >= 1.1 * baseline_hits
    assert read_metrics(spark, str(tmp_path)) == {
        "test_users": len(new_items),
        "hit_rate": pytest.approx(hits / len(new_items)),
        "best_seller_hit_rate": pytest.approx(baseline_hits / len(new_items)),
    }


def test_recommendations_fill_top_k_unless_candidates_run_out(
    spark, odd_dir, tmp_path, as_if_large
):
    result_df = recommend(tables.activity(spark, odd_dir), str(tmp_path))
    assert validate_recommendations(result_df, adds_by_period(odd_dir)[0])


def test_forecast_beats_mean_baseline(spark, large_dir, tmp_path):
    sql = f"""WITH {USER_DAYS}, {PROFILES} SELECT region, batch_date, count(*)
        FROM abandoned_days JOIN profiles USING (user_id) WHERE region IN {REGIONS} GROUP BY 1, 2"""
    counts = {(region, day): carts for region, day, carts in run_sql(sql, large_dir)[1]}
    days = sorted({day for _, day in counts})
    means = {
        region: np.mean([counts[region, day] for day in days[:-7]])
        for region in REGIONS
    }
    forecasts = collect_sorted_rows(
        queries.abandonment_forecast(spark, large_dir, str(tmp_path))
    )
    holdout_counts = {key: carts for key, carts in counts.items() if key[1] > days[-8]}
    assert {row[:2]: row[2] for row in forecasts} == holdout_counts
    error = sum(abs(actual - predicted) for _, _, actual, predicted in forecasts)
    baseline_error = sum(
        abs(actual - means[region]) for region, _, actual, _ in forecasts
    )
    assert error <= 0.8 * baseline_error
    metrics = read_metrics(spark, str(tmp_path))
    assert metrics["absolute_error"] == pytest.approx(error)
    assert metrics["constant_absolute_error"] == pytest.approx(baseline_error)


def test_forecast_does_not_leak_holdout_data(spark, odd_dir, tmp_path):
    events_df = tables.activity(spark, odd_dir)
    customers_df = tables.customers(spark, odd_dir)
    split_date = events_df.agg(F.max("batch_date")).first()[0] - timedelta(7)
    masked_df = events_df.withColumn(
        "user_id", when(col("batch_date") <= split_date, col("user_id"))
    )

    def predict(df):
        forecast_df = forecast.forecast_abandonment(df, customers_df, str(tmp_path))
        return [row[3] for row in collect_sorted_rows(forecast_df)]

    assert predict(events_df) == pytest.approx(predict(masked_df))
    assert predict(events_df.where(col("batch_date") == split_date)) == [0.0] * 28


def test_factor_ranking_separates_direct_effect_from_correlation(spark):
    # Errors quadruple the odds of abandonment. Tablets have more errors but no direct effect.
    sizes_in_tens = {("Tablet", True): 60, ("Tablet", False): 30}
    sizes_in_tens |= {("Mobile", True): 20, ("Mobile", False): 190}
    methods = ["paypal", None]
    events = []
    records = []
    for (device, error), count in sizes_in_tens.items():
        for block, offset in product(range(count), range(10)):
            user = str(len(records))
            outcome = "abandoned" if offset < (8 if error else 5) else "success"
            records.append(customer(user, device_type=device))
            events.append(cart(0, user, status="failed" if error else None))
            events.append(
                checkout(1, user, status=outcome, payment_method=methods[block % 2])
            )
    ranked = factors.rank_factors(
        make_events_df(spark, events), make_customers_df(spark, records)
    ).collect()
    effects = {(row.stage, row.factor): row for row in ranked}
    for stage in ("cart", "checkout"):
        error = effects[stage, "cart_error"]
        tablet = effects[stage, "device"]
        assert (error.factor_rank, error.is_significant) == (1, True)
        assert error.odds_ratio == pytest.approx(4, abs=0.01)
        assert error.odds_ratio_low < 4 < error.odds_ratio_high
        assert error.rate_effect == pytest.approx(0.3, abs=0.001)
        assert (tablet.abandonment_rate, tablet.is_significant) == (0.7, False)
        assert tablet.odds_ratio == pytest.approx(1, abs=0.001)
    assert ("cart", "payment_method") not in effects and (
        "checkout",
        "payment_method",
    ) in effects


def test_factor_ranking_handles_all_carts_abandoned(spark):
    events_df = make_events_df(
        spark, [cart(0, "a"), cart(None, "b", status="failed", price="999.00")]
    )
    ranked = factors.rank_factors(events_df, make_customers_df(spark, [])).collect()
    assert {row.factor for row in ranked} == {"cart_error", "cart_value"}
    assert not any(row.is_significant for row in ranked)


def test_injected_outliers_score_highest_with_expected_top_signal(spark):
    rng = random.Random(0)
    events = [
        cart(3 * step, f"u{user}", product=f"p{step}", quantity=rng.randint(1, 3))
        for user in range(600)
        for step in range(rng.randint(1, 5))
    ]
    events += [cart(step / 600, "bot", product=f"p{step}") for step in range(200)]
    events += [
        make_event(9 * step, "attack", "login", status="failed") for step in range(5)
    ]
    events += [
        cart(None, None, quantity=None, price=None, session_id="odd"),
        cart(0, None),
    ]
    scored_df = anomalies.score_sessions(make_events_df(spark, events))
    ranked = sorted(scored_df.collect(), key=lambda row: -row.anomaly_score)
    assert len(ranked) == 603
    top_sessions = [(row.session_id, row.is_anomalous) for row in ranked[:2]]
    assert top_sessions == [("bot", True), ("attack", True)]
    assert ranked[1].top_signal == "failed_logins"
    assert sum(row.is_anomalous for row in ranked) <= 6
