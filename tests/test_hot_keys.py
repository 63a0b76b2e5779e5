"""Tests that skew operators match plain windows and joins and spread hot keys across partitions."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    last,
    lit,
    pmod,
    raise_error,
    row_number,
    spark_partition_id,
    when,
)

from cartwake.operators import ordered
from cartwake.operators.skew import (
    MIN_HOT_ROWS_SETTING,
    MIN_SAMPLED_BYTES_SETTING,
    find_hot_groups,
    salted_join,
    skew_join,
    with_group_aggregates,
)
from cartwake.session import settings
from tests.shop import get_final_plan, collect_sorted_rows

NUM_ROWS = 60_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where half the rows have a null key; half of those share a subkey and time."""
    row_id = col("id")
    large_table_conf = {
        MIN_HOT_ROWS_SETTING: "1000",
        MIN_SAMPLED_BYTES_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_table_conf):
        yield spark.range(0, NUM_ROWS, numPartitions=8).withColumns(
            {
                "key": when(row_id % 2 == 1, row_id % 997),
                "sub": when(row_id % 4 == 0, 0).otherwise(row_id % 101),
                "time": when(row_id % 4 == 0, 500).otherwise(
                    pmod(F.hash(row_id), lit(1000))
                ),
                "rare": when(row_id % 9973 == 0, row_id),
            }
        )


def largest_partition_share(df):
    """Return the fraction of rows in the largest partition. Hashing all columns prevents pruning."""
    partition_rows = df.select(spark_partition_id(), F.hash(*df.columns)).collect()
    return (
        max(Counter(partition_id for partition_id, _ in partition_rows).values())
        / NUM_ROWS
    )


def test_only_dominant_groups_are_hot(skewed):
    hot_keys, hot_subkeys, hot_ids = find_hot_groups(
        skewed, ["key"], ["key", "sub"], ["id"]
    )
    assert collect_sorted_rows(
        skewed.where(hot_keys.contains_row()).select("key").distinct()
    ) == [(None,)]
    assert len(hot_subkeys.sizes) == 1
    assert not hot_ids


@pytest.mark.parametrize("key", ["id % 997", "key"])
def test_sort_parallelism_scales_with_table_size(spark, skewed, monkeypatch, key):
    monkeypatch.setattr(ordered, "_ROWS_PER_SORT", 2000, raising=False)
    df = skewed.withColumn("key", expr(key))
    expected_position = row_number().over(Window.partitionBy("key").orderBy("id"))
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        numbered_df = ordered.with_ordered_windows(
            df, ["key"], ["id"], {"place": ordered.position()}
        )
        assert largest_partition_share(numbered_df) < 0.3
        actual = dict(numbered_df.select("id", "place").collect())
    assert actual == dict(df.select("id", expected_position).collect())


def test_hot_group_sampling_is_deterministic(skewed):
    assert find_hot_groups(skewed, ["key"], ["sub"]) == find_hot_groups(
        skewed, ["key"], ["sub"]
    )


def test_small_table_is_not_sampled(spark):
    failing_df = spark.range(10).withColumn("key", raise_error("sampled"))
    assert not any(find_hot_groups(failing_df, ["key"]))


def test_salted_aggregates_match_windows_and_balance_partitions(skewed):
    key_agg = F.max("rare")
    subkey_agg = F.sum(when(col("id") > col("top"), col("time")))
    levels = (["key"], {"top": key_agg}), (["key", "sub"], {"late": subkey_agg})
    salted_df = with_group_aggregates(skewed, *levels, row_id="id")
    baseline_df = skewed.withColumn(
        "top", key_agg.over(Window.partitionBy("key"))
    ).withColumn("late", subkey_agg.over(Window.partitionBy("key", "sub")))
    assert collect_sorted_rows(salted_df, *baseline_df.columns) == collect_sorted_rows(
        baseline_df
    )
    assert (
        largest_partition_share(salted_df)
        < 0.25
        < 0.5
        < largest_partition_share(baseline_df)
    )


def test_hash_collision_with_hot_key_does_not_split_group(spark, as_if_large):
    # Spark's hash skips nulls, so (null, 7) and (7, null) collide.
    keys = [(None, 7)] * 200 + [(7, None)] * 3
    df = spark.createDataFrame(
        [(n, *key) for n, key in enumerate(keys)], "id int, a int, b int"
    )
    levels = (["a"], {"of_a": count("*")}), (["a", "b"], {"of_both": count("*")})
    counts_df = with_group_aggregates(df, *levels, row_id="id").drop("id").distinct()
    assert collect_sorted_rows(counts_df) == [(7, None, 3, 3), (None, 7, 200, 200)]


def test_ordered_scans_match_windows_and_balance_partitions(skewed):
    rare_col, time_col = col("rare"), col("time")
    actual_df = ordered.with_ordered_windows(
        skewed,
        ["key"],
        ["time", "id"],
        {
            "place": ordered.position(),
            "before": ordered.previous(rare_col),
            "after": ordered.following(rare_col),
            "to_come": ordered.reverse_running_sum(time_col),
        },
        {"chained": ordered.running_sum(col("before"))},
    )
    asc_window = Window.partitionBy("key").orderBy("time", "id")
    desc_window = Window.partitionBy("key").orderBy(desc("time"), desc("id"))
    preceding_frame = (Window.unboundedPreceding, -1)
    baseline_df = skewed.withColumns(
        {
            "place": row_number().over(asc_window),
            "before": last(rare_col, ignorenulls=True).over(
                asc_window.rowsBetween(*preceding_frame)
            ),
            "after": last(rare_col, ignorenulls=True).over(
                desc_window.rowsBetween(*preceding_frame)
            ),
            "to_come": F.sum(time_col).over(desc_window),
        }
    ).withColumn("chained", coalesce(F.sum("before").over(asc_window), lit(0)))
    assert actual_df.columns == baseline_df.columns
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(baseline_df)
    assert (
        largest_partition_share(actual_df)
        < 0.3
        < 0.5
        < largest_partition_share(baseline_df)
    )


@pytest.mark.parametrize(
    ("direction", "search", "offset"),
    [
        ("before", bisect_left, -1),
        ("at_or_before", bisect_right, -1),
        ("at_or_after", bisect_left, 0),
        ("after", bisect_right, 0),
    ],
)
def test_as_of_join_matches_binary_search(
    spark, as_if_large, direction, search, offset
):
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot", "hot", None, f"k{n % 9}"]), rng.randrange(40), n)
        for n in range(500)
    ]
    left, right = rows[:440], rows[440:]

    def find_expected_match(key, time):
        candidates = sorted(
            (right_time, seq)
            for right_key, right_time, seq in right
            if right_key == key
        )
        index = search([right_time for right_time, _ in candidates], time) + offset
        return candidates[index][1] if 0 <= index < len(candidates) else None

    input_dfs = [
        spark.createDataFrame(side, "key string, time int, seq int")
        for side in (left, right)
    ]
    joined_df = ordered.as_of_join(
        *input_dfs, ["key"], ("time", "seq"), col("seq"), direction
    )
    assert collect_sorted_rows(joined_df, "seq", "match") == [
        (seq, find_expected_match(key, time)) for key, time, seq in left
    ]


def test_skew_join_triggers_aqe_skew_handling_unlike_plain_join(spark, skewed):
    facts_df = skewed.fillna({"key": -1})
    latest_df = facts_df.groupBy("key").agg(F.max("time").alias("latest"))
    aqe_skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, aqe_skew_conf):
        baseline_df, actual_df = [
            joined_df.groupBy("key").agg(F.sum(col("latest") - col("id")))
            for joined_df in (
                facts_df.join(latest_df, "key"),
                skew_join(facts_df, latest_df, ["key"]),
            )
        ]
        assert sorted(actual_df.collect()) == sorted(baseline_df.collect())
    assert "skew=true" in get_final_plan(actual_df)
    assert "skew=true" not in get_final_plan(baseline_df)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join_and_balances_partitions(spark, skewed, how):
    facts_df = skewed.withColumn("key", when(col("key") != 5, col("key")))
    facts_df = facts_df.withColumn(
        "key", when(col("id") % 2 == 0, -1).otherwise(col("key"))
    )
    lookup_keys_df = spark.range(0 if how == "anti" else -1, 700)
    lookup_df = lookup_keys_df.select(
        col("id").cast("int").alias("key"), F.hash("id").alias("value")
    )
    salted_df = salted_join(facts_df, lookup_df, ["key"], how, "id")
    baseline_df = facts_df.join(lookup_df, "key", how)
    assert salted_df.columns == baseline_df.columns
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(baseline_df)
    assert (
        largest_partition_share(salted_df)
        < 0.25
        < 0.5
        < largest_partition_share(baseline_df)
    )
