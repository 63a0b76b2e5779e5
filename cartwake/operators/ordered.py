"""Skew-tolerant ordered window functions and as-of joins.

``Window.partitionBy(user).orderBy(time)`` sorts all of a user's rows in one task. This module splits
a hot group into consecutive chunks of similar size. The window is evaluated per chunk, and a small
table of chunk summaries carries values across chunk boundaries. Without hot groups, a plain window
is used. In both cases the rows are shuffled once, and the number of sort tasks scales with table size.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    last,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cartwake.functions.measures import null_as_zero
from cartwake.operators.skew import (
    HotGroups,
    find_hot_groups,
    max_chunks,
    null_safe_join,
)
from cartwake.workspace import checkpoint, materialize

_SAMPLED_PER_PIECE = 20
_ROWS_PER_SORT = 500_000
_PIECE = "_piece"


@dataclass(frozen=True)
class WindowStep:
    """A window function that can be evaluated in chunks.

    Attributes:
        value: The input expression.
        fold: The aggregate function applied over the window frame.
        summarize: Aggregates an entire chunk, given each row's value and sort key.
        combine: Merges the chunk-local result with the carryover from preceding chunks.
        includes_row: Whether the frame includes the current row.
        backward: Whether the window is sorted in descending order.
    """

    value: Column
    fold: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    includes_row: bool = False
    backward: bool = False

    def frame(
        self, keys: Sequence[str], order: Sequence[str], includes_row: bool
    ) -> WindowSpec:
        """Build a cumulative window spec in this step's sort direction."""
        direction = desc if self.backward else asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order))
        return window.rowsBetween(Window.unboundedPreceding, 0 if includes_row else -1)


def running_sum(value: Column) -> WindowStep:
    """Sum ``value`` up to and including each row, treating nulls as 0."""
    return WindowStep(
        null_as_zero(value),
        fold=F.sum,
        summarize=lambda values, _: F.sum(values),
        combine=lambda local_sum, carryover: local_sum + null_as_zero(carryover),
        includes_row=True,
    )


def reverse_running_sum(value: Column) -> WindowStep:
    """Sum ``value`` from each row to the end of its group, treating nulls as 0."""
    return replace(running_sum(value), backward=True)


def position() -> WindowStep:
    """Compute the 1-based row number within each group."""
    return running_sum(lit(1))


def previous(value: Column) -> WindowStep:
    """Find the nearest non-null ``value`` before each row."""
    return _nearest_non_null(value, max_by, backward=False)


def following(value: Column) -> WindowStep:
    """Find the nearest non-null ``value`` after each row."""
    return _nearest_non_null(value, min_by, backward=True)


def _nearest_non_null(
    value: Column, agg_fn: Callable[[Column, Column], Column], backward: bool
) -> WindowStep:
    return WindowStep(
        value,
        fold=lambda values: last(values, ignorenulls=True),
        summarize=lambda values, sort_key: agg_fn(
            values, when(values.isNotNull(), sort_key)
        ),
        combine=coalesce,
        backward=backward,
    )


def with_ordered_windows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *passes: Mapping[str, WindowStep],
    sample_from: DataFrame | None = None,
    reads: Sequence[str] | None = None,
) -> DataFrame:
    """Add window columns partitioned by ``keys`` and sorted ascending by ``order``.

    Args:
        rows: The input DataFrame. ``order`` should uniquely identify rows within a group.
        keys: The grouping columns. Null is a valid key value.
        order: The sort columns.
        passes: Mappings of output column names to steps. A pass may reference columns added by
            earlier passes.
        sample_from: A cheaper DataFrame with similar key and sort values, sampled for hot groups
            when ``rows`` is expensive to recompute.
        reads: The columns the steps use in addition to ``keys`` and ``order``. If given, these
            columns are materialized once for the hot rows to avoid rescanning the input per pass.
    """
    sample_from = rows if sample_from is None else sample_from
    (hot,) = find_hot_groups(sample_from, keys)
    # An input that is too expensive to sample may come from a shuffle that the window can reuse.
    row_count = hot.table_rows if sample_from is rows else 0
    if not hot:
        rows = _repartition_by_row_count(rows, keys, row_count)
        return reduce(
            lambda df, steps: _apply_window_steps(df, keys, order, steps), passes, rows
        )

    hot_rows = rows.where(hot.contains_row())
    if reads is not None:
        hot_rows = sample_from = materialize(hot_rows.select(*keys, *order, *reads))
    boundaries = _sample_range_boundaries(sample_from, hot, order)
    rows, hot_rows = (
        _with_chunk_id(df, boundaries, keys, order) for df in (rows, hot_rows)
    )
    rows = _repartition_by_row_count(rows, [*keys, _PIECE], row_count)
    for steps in passes:
        carryover = _carried(hot_rows, hot, order, steps)
        rows, hot_rows = (
            _apply_carryover(
                _apply_window_steps(df, [*keys, _PIECE], order, steps),
                carryover,
                hot,
                steps,
            )
            for df in (rows, hot_rows)
        )
    return rows.drop(_PIECE)


def _repartition_by_row_count(
    rows: DataFrame, partition_keys: Sequence[str], row_count: float
) -> DataFrame:
    """Repartition a large window input based on its estimated row count.

    Spark never exceeds the configured number of shuffle partitions, and coalesces them by
    compressed size, which is a poor estimate of the memory needed to sort them.
    """
    spark = rows.sparkSession
    required_partitions = math.ceil(row_count / _ROWS_PER_SORT)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if required_partitions <= min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    ):
        return rows
    return rows.repartition(
        max(required_partitions, shuffle_partitions), *partition_keys
    )


def _apply_window_steps(
    rows: DataFrame,
    partition_keys: Sequence[str],
    order: Sequence[str],
    steps: Mapping[str, WindowStep],
) -> DataFrame:
    return rows.withColumns(
        {
            name: step.fold(step.value).over(
                step.frame(partition_keys, order, step.includes_row)
            )
            for name, step in steps.items()
        }
    )


def _sample_range_boundaries(
    rows: DataFrame, hot: HotGroups, order: Sequence[str]
) -> DataFrame:
    """Compute sorted chunk boundaries for each hot group from a sample of bounded size."""
    fraction = min(1.0, _SAMPLED_PER_PIECE / hot.piece_rows)
    stride = max(1, round(hot.piece_rows * fraction))
    sort_keys = sort_array(collect_list("place"))
    boundaries = (
        rows.where(hot.contains_row())
        .sample(fraction=fraction, seed=0)
        .select(xxhash64(*hot.keys).alias("_group"), struct(*order).alias("place"))
        .limit(2 * stride * max_chunks(rows.sparkSession))
        .groupBy("_group")
        .agg(
            F.filter(sort_keys, lambda _, index: index % stride == stride - 1).alias(
                "_cuts"
            )
        )
    )
    # Any boundaries give correct results, but every branch of the plan must use the same ones.
    return checkpoint(boundaries)


def _with_chunk_id(
    rows: DataFrame, boundaries: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Assign each row a chunk ID by binary search over its group's boundaries."""
    rows = rows.join(broadcast(boundaries), xxhash64(*keys) == col("_group"), "left")
    rows = rows.withColumn(_PIECE, lit(0))
    max_boundaries = 2 * max_chunks(rows.sparkSession)
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate_id = col(_PIECE) + (1 << bit)
        is_past_boundary = get("_cuts", candidate_id - 1) < struct(*order)
        rows = rows.withColumn(
            _PIECE, when(is_past_boundary, candidate_id).otherwise(col(_PIECE))
        )
    return rows.drop("_group", "_cuts")


def _carried(
    hot_rows: DataFrame,
    hot: HotGroups,
    order: Sequence[str],
    steps: Mapping[str, WindowStep],
) -> DataFrame:
    """Compute each chunk's carryover from the chunks that precede it in each step's direction."""
    sort_key = struct(*order)
    summaries = hot_rows.groupBy(*hot.keys, _PIECE).agg(
        *[
            step.summarize(step.value, sort_key).alias(name)
            for name, step in steps.items()
        ]
    )
    carryover_columns = [
        step.fold(col(name))
        .over(step.frame(hot.keys, [_PIECE], includes_row=False))
        .alias(name)
        for name, step in steps.items()
    ]
    return summaries.select(
        *hot.keys, _PIECE, struct(*carryover_columns).alias("_carried")
    )


def _apply_carryover(
    rows: DataFrame,
    carryover: DataFrame,
    hot: HotGroups,
    steps: Mapping[str, WindowStep],
) -> DataFrame:
    combined_columns = {
        name: step.combine(col(name), col("_carried")[name])
        for name, step in steps.items()
    }
    joined = null_safe_join(rows, broadcast(carryover), [*hot.keys, _PIECE], "left")
    return joined.withColumns(combined_columns).drop("_carried")


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    order: tuple[str, str],
    match: Column,
    direction: Literal["before", "at_or_before", "at_or_after", "after"],
) -> DataFrame:
    """Add a ``match`` column to each ``left`` row from the nearest ``right`` row with the same key.

    Both sides are unioned into one timeline, which needs a single sort and avoids a pairwise join.

    Args:
        left: The rows to preserve. ``match`` is null for unmatched rows.
        right: The rows to look up.
        keys: The join keys, compared with null-safe equality.
        order: The time and tie-breaker columns, present on both sides. When candidates tie on
            time, a forward join takes the lowest tie-breaker and a backward join the highest.
        match: The non-null value to select from the matching ``right`` row.
        direction: The search direction relative to the ``left`` row.
    """
    time_column, tie_breaker = order
    left_sorts_first, find_nearest = {
        "before": (True, previous),
        "at_or_before": (False, previous),
        "at_or_after": (True, following),
        "after": (False, following),
    }[direction]
    left_side = 0 if left_sorts_first else 1
    timeline = left.withColumn("_side", lit(left_side)).unionByName(
        right.select(
            *keys, *order, lit(1 - left_side).alias("_side"), match.alias("_offered")
        ),
        allowMissingColumns=True,
    )
    matched = with_ordered_windows(
        timeline,
        keys,
        [time_column, "_side", tie_breaker],
        {"match": find_nearest(col("_offered"))},
    )
    return matched.where(col("_side") == left_side).drop("_side", "_offered")
