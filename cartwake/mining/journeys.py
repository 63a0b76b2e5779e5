"""Session sequence analysis: product flows, conversion probabilities and abandonment paths."""

from fractions import Fraction
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_position,
    bool_or,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    explode,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from cartwake.functions.events import (
    is_cart_event,
    is_successful_add,
    is_successful_checkout,
    is_timed,
)
from cartwake.functions.measures import alias_columns, one_if, total
from cartwake.mining.chains import LOST, WON, compute_win_probabilities
from cartwake.mining.graphs import page_rank
from cartwake.operators.ordered import (
    as_of_join,
    following,
    previous,
    running_sum,
    with_ordered_windows,
)
from cartwake.operators.skew import salted_join, skew_join
from cartwake.operators.timelines import TIME_ORDER
from cartwake.workspace import materialize

_SESSION = ["session_id"]
_STATE = ("activity_type", "status", "failure_reason")


def _filter_session_events(events: DataFrame) -> DataFrame:
    return events.where(is_timed() & col("session_id").isNotNull())


def product_flow_rank(events: DataFrame) -> DataFrame:
    """Compute product PageRank over transitions between consecutive cart adds in a session."""
    adds = _filter_session_events(events).where(
        is_successful_add() & col("product_id").isNotNull()
    )
    transitions = materialize(
        with_ordered_windows(
            adds, _SESSION, TIME_ORDER, {"target": following(col("product_id"))}
        )
        .groupBy(col("product_id").alias("source"), "target")
        .agg(F.count("*").alias("weight"))
    )
    edges = transitions.where(col("source") != col("target"))
    nodes = transitions.select(col("source").alias("node"))
    return page_rank(edges, nodes).withColumnRenamed("node", "product_id")


def conversion_probabilities(events: DataFrame) -> DataFrame:
    """Compute the probability that a session converts after each kind of event or error.

    Sessions up to their first purchase are modeled as walks in a Markov chain whose states are
    combinations of activity type, status and failure reason.
    """
    event_cols = alias_columns(
        kind=array(*_STATE), pays=one_if(is_successful_checkout())
    )
    state = col("kind")
    prev_state = col("before")
    count = col("count")
    # Both window expressions look backward, so the events are sorted only once.
    steps = with_ordered_windows(
        _filter_session_events(events).select(*_SESSION, *TIME_ORDER, *event_cols),
        _SESSION,
        TIME_ORDER,
        {"purchases": running_sum(col("pays")), "before": previous(state)},
    )
    # Aggregate first so that few rows need hashing. Events after the first purchase are ignored.
    visit_counts = materialize(
        steps.where("purchases = pays").groupBy(prev_state, state, "pays").count()
    )

    def hash_state(state: Column) -> Column:
        return sha2(to_json(state), 256)

    next_state = when(col("pays") == 1, WON).otherwise(hash_state(state))
    continuations = visit_counts.where(prev_state.isNotNull())
    state_fields = {name: state[i] for i, name in enumerate(_STATE)}
    # A state's transition count to LOST is its visits minus its outgoing transitions.
    transition_counts = materialize(
        continuations.select(
            *alias_columns(kind=prev_state, next_state=next_state), count
        )
        .union(visit_counts.where("pays = 0").select(state, lit(LOST), count))
        .union(continuations.select(prev_state, lit(LOST), -count))
        .groupBy(*alias_columns(**state_fields, state=hash_state(state)), "next_state")
        .agg(F.sum(count).alias("count"))
        .where(count > 0)
    )
    conversions = total("count", where=col("next_state") == WON)
    states = transition_counts.groupBy("state", *_STATE).agg(
        *alias_columns(
            visits=F.sum("count"), direct_chance=conversions / F.sum("count")
        )
    )
    transitions = skew_join(
        transition_counts, states.select("state", "visits"), ["state"]
    ).withColumn("chance", col("count") / col("visits"))
    return states.join(compute_win_probabilities(transitions), "state").select(
        *_STATE, "visits", "direct_chance", col("chance").alias("conversion_chance")
    )


def abandonment_paths(
    events: DataFrame, min_support: Fraction = Fraction(1, 100), max_length: int = 4
) -> DataFrame:
    """Find frequent step sequences, allowing gaps, in sessions with a cart but no order."""
    valid_events = _filter_session_events(events).dropna(
        subset=["activity_type", "status"]
    )
    abandoned = (
        valid_events.groupBy(_SESSION)
        .agg(
            (bool_or(is_cart_event()) & ~bool_or(is_successful_checkout())).alias(
                "is_lost"
            )
        )
        .where("is_lost")
    )
    step = concat_ws(":", "activity_type", "status").alias("step")
    steps = salted_join(valid_events, abandoned, _SESSION, "left_semi").select(
        *_SESSION, *TIME_ORDER, step
    )
    path_cols = alias_columns(path=array_join("steps", ">"), path_length=size("steps"))
    return frequent_paths(steps, min_support, max_length).select(
        *path_cols, "sessions", "support"
    )


def frequent_paths(
    steps: DataFrame,
    min_support: Fraction,
    max_length: int,
    prune_threshold: int = 1_000,
) -> DataFrame:
    """Find all subsequences of 2 to ``max_length`` steps in at least ``min_support`` of sessions.

    Uses prefix projection (PrefixSpan; Pei et al., 2001) over the distinct sequences: each path
    keeps the suffix after its earliest match, and only frequent paths are extended. Sessions with
    more than ``prune_threshold`` steps are pruned losslessly before being collected into arrays.

    ``steps`` has ``session_id``, ``event_ts``, ``event_seq`` and ``step``. The result has
    ``steps``, ``sessions`` and ``support``.
    """
    steps = materialize(steps)
    session_lengths = steps.groupBy(_SESSION).count()
    num_sessions, max_session_length = session_lengths.agg(
        F.count("*"), F.max("count")
    ).first()
    min_sessions = ceil(min_support * num_sessions)
    if num_sessions and max_session_length > prune_threshold:
        frequent_steps = steps.groupBy("step").agg(
            count_distinct(*_SESSION).alias("sessions")
        )
        frequent_steps = frequent_steps.where(col("sessions") >= min_sessions)
        long_sessions = session_lengths.where(col("count") > prune_threshold)
        long_session_steps = salted_join(steps, long_sessions, _SESSION, "semi")
        candidates = salted_join(
            long_session_steps, frequent_steps, ["step"], "semi", sample_from=steps
        )
        pruned = _prune_steps(materialize(candidates), max_length)
        steps = salted_join(steps, long_sessions, _SESSION, "anti").unionByName(pruned)

    ordered_steps = sort_array(collect_list(struct(*TIME_ORDER, "step")))["step"]
    sequences = materialize(
        steps.groupBy(_SESSION).agg(ordered_steps.alias("rest")).groupBy("rest").count()
    )
    # Projection multiplies rows, so repartition the compact sequences across all cores first.
    num_partitions = max(
        len(sequences.inputFiles()), steps.sparkSession.sparkContext.defaultParallelism
    )
    empty_path = array().cast("array<string>")
    matches = sequences.repartition(num_partitions, "rest").withColumn(
        "steps", empty_path
    )
    levels = []
    for _ in range(max_length):
        matches = _extend_paths(matches)
        path_counts = matches.groupBy("steps").agg(F.sum("count").alias("sessions"))
        levels.append(materialize(path_counts.where(col("sessions") >= min_sessions)))
        matches = skew_join(matches, levels[-1], ["steps"], "left_semi")
    return reduce(DataFrame.union, levels[1:]).withColumn(
        "support", col("sessions") / num_sessions
    )


def _extend_paths(matches: DataFrame) -> DataFrame:
    """Extend each matched path with every distinct step in its remaining suffix."""
    position = array_position("rest", col("step")).cast("int")
    return matches.withColumn("step", explode(array_distinct("rest"))).select(
        array_append("steps", col("step")).alias("steps"),
        F.slice("rest", position + 1, size("rest")).alias("rest"),
        "count",
    )


def _prune_steps(steps: DataFrame, max_length: int) -> DataFrame:
    """Keep only rows that can be in the earliest match of a path of up to ``max_length`` steps.

    Such a match starts at a step's first occurrence and continues with a step's first occurrence
    after an already matched row. The output size depends on the number of distinct steps rather
    than the number of rows.
    """

    def get_first_occurrences(df: DataFrame, *extra_keys: str) -> DataFrame:
        first = F.min(struct(*TIME_ORDER)).alias("first")
        grouped = df.groupBy(*_SESSION, *extra_keys, "step")
        return grouped.agg(first).select(*_SESSION, "first.*", "step")

    retained = materialize(get_first_occurrences(steps))
    for _ in range(max_length - 1):
        with_predecessor = as_of_join(
            steps.withColumn("place", struct(*TIME_ORDER)),
            retained.withColumn("place", struct(*TIME_ORDER)),
            _SESSION,
            ("place", "step"),
            col("event_seq"),
            "before",
        )
        retained = materialize(
            retained.union(get_first_occurrences(with_predecessor, "match")).distinct()
        )
    return retained
