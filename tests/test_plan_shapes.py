"""Test the physical plan properties that the main jobs depend on at scale."""

import re
from unittest.mock import Mock

import pytest

from cartwake.catalog import get_package_queries
from cartwake.operators import carts, ordered, skew, timelines
from cartwake.plans import queries
from cartwake.reports.abandonment import activity_mix
from cartwake.session import settings
from cartwake.sources import tables
from cartwake.workspace import materialize
from tests.shop import cart, get_final_plan, write_tables

FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
)
LAZY_QUERIES = {
    **get_package_queries("operators"),
    **get_package_queries("reports"),
    "promo_segments": queries.promo_segments,
    "enriched_activity": queries.enriched_activity,
}


@pytest.fixture
def events(spark, odd_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield tables.activity(spark, odd_dir)


@pytest.mark.parametrize(
    "operator",
    [carts.cart_totals, carts.cart_lines, timelines.sessionize, timelines.line_history],
)
def test_operator_uses_one_shuffle_and_one_sort(events, operator):
    plan = get_final_plan(operator(events))
    assert plan.count("Exchange") == 1
    assert plan.count("Sort [") == 1


def test_cart_totals_use_predicate_pushdown_and_column_pruning(events):
    plan = get_final_plan(carts.cart_totals(events))
    assert re.search(
        r"PushedFilters: \[IsNotNull\(user_id\), Or\(In\(activity_type", plan
    )
    assert not re.search("session_id|product_name|failure_reason", plan)


def test_user_days_use_partial_aggregation_before_shuffle(events):
    nodes = re.findall(
        "HashAggregate|Exchange|Window|Sort", get_final_plan(carts.user_days(events))
    )
    assert nodes == ["HashAggregate", "Exchange", "HashAggregate"]


def test_activity_mix_reads_two_columns(events):
    assert "struct<activity_type:string,status:string>" in get_final_plan(
        activity_mix(events)
    )


def test_wide_events_are_shuffled_once_for_enrichment(spark, odd_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(queries.enriched_activity(spark, odd_dir))
    assert "Broadcast" not in plan
    plan_above_event_scan = plan[: plan.index("FileScan")]
    assert plan_above_event_scan.count("Exchange") == 1


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_has_no_cross_joins_or_python_udfs(spark, odd_dir, name):
    plan = get_final_plan(LAZY_QUERIES[name](spark, odd_dir))
    assert [node for node in FORBIDDEN_OPERATORS if node in plan] == []


@pytest.mark.parametrize(
    ("name", "most_scans"),
    [
        ("promo_segments", 2),
        # An extra scan, reading only user IDs, finds regions with no carts.
        ("abandonment_by_region", 3),
        ("enriched_activity", 3),
        ("sessionize_events", 3),
    ],
)
@pytest.mark.usefixtures("as_if_large")
def test_skew_handling_adds_one_sample_and_one_scan(
    spark, tmp_path, monkeypatch, name, most_scans
):
    events = [
        cart(minute, user) for minute in range(200) for user in ("bot", f"u{minute}")
    ]
    data_dir = write_tables(tmp_path, cart_activity=events)
    sample_spy = Mock(wraps=skew._largest_groups)
    plans = []

    def materialize_spy(df):
        plans.append(get_final_plan(df))
        return materialize(df)

    monkeypatch.setattr(skew, "_largest_groups", sample_spy)
    for module in (skew, ordered):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plans.append(get_final_plan(LAZY_QUERIES[name](spark, data_dir)))
    assert (sample_spy.call_count, len(plans)) == (1, 2)
    assert "".join(plans).count("cart_activity.parquet") <= most_scans
