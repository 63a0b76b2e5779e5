"""Iterative graph algorithms implemented with joins and aggregations.

Intermediate results are checkpointed to shared storage, so losing an executor costs at most a few
iterations. Adjacency lists are never collected, so high-degree nodes are not a bottleneck.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
)

from cartwake.functions.measures import alias_columns, total
from cartwake.operators.skew import (
    HotGroups,
    find_hot_groups,
    skew_join,
    replicated_join,
)
from cartwake.workspace import materialize

# A multiple of the lengths of short cycles, where scores converge most slowly.
_STEPS_PER_CHECKPOINT = 12


def connected_components(links: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its ``component``, labeled by the component's smallest node.

    ``links`` is a two-column edge list. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until every component is a star, which takes a logarithmic number of iterations even
    for a long chain.
    """
    directed = links.select(
        alias_columns(node=greatest(*links.columns), smaller=least(*links.columns))
    )
    edges = materialize(directed.where(col("node") != col("smaller")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    members = edges.toDF("node", "component")
    return members.union(members.select("component", "component").distinct())


def _min_neighbors(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("node").alias(join_key)).agg(
        F.min("smaller").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the smallest node in its neighborhood."""
    with_min = skew_join(edges, _min_neighbors(edges, "smaller"), ["smaller"], "left")
    return with_min.select("node", coalesce("least", "smaller").alias("smaller"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    with_min = skew_join(edges, _min_neighbors(edges, "node"), ["node"])
    source = when(col("smaller") == col("least"), col("node")).otherwise(col("smaller"))
    return with_min.select(
        source.alias("node"), col("least").alias("smaller")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has no other neighbor."""
    endpoints = edges.select(
        posexplode(array("smaller", "node")).alias("is_larger", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        *alias_columns(degree=count("*"), points_down=F.max("is_larger"))
    )
    return degrees.where("points_down = 1 AND degree > 1").isEmpty()


def page_rank(
    edges: DataFrame, nodes: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute weighted PageRank, returning ``node``, ``in_weight``, ``out_weight`` and ``score``.

    Args:
        edges: ``source``, ``target`` and a positive ``weight``. Read several times.
        nodes: A ``node`` column, used to include isolated nodes. A node without outgoing edges
            distributes its score over all nodes.
        damping: The fraction of its score that a node propagates.
        tolerance: A guaranteed bound on every score's relative error.
    """
    weight, zero = col("weight"), lit(0)
    endpoints = (
        edges.select(
            col("target").alias("node"),
            *alias_columns(in_weight=weight, out_weight=zero)
        )
        .union(edges.select("source", zero, weight))
        .union(nodes.select("node", zero, zero))
    )
    node_weights = (
        endpoints.groupBy("node")
        .sum("in_weight", "out_weight")
        .toDF(*endpoints.columns)
    )
    # Shuffle numeric IDs instead of names. Materializing first makes ID assignment safe to retry.
    degrees = materialize(
        materialize(node_weights).withColumn("id", monotonically_increasing_id())
    )
    with_source = skew_join(
        edges.withColumnRenamed("source", "node"), degrees, ["node"]
    )
    targets = degrees.select(col("node").alias("target"), col("id").alias("target_id"))
    transitions = skew_join(with_source, targets, ["target"]).select(
        "id", "target_id", (damping * weight / col("out_weight")).alias("share")
    )
    # Zero-weight self-loops keep nodes without incoming edges from being dropped.
    transitions = materialize(transitions.union(degrees.select("id", "id", lit(0.0))))
    initial_ranks = degrees.select("id", lit(1 / (1 - damping)).alias("score"))
    scores = _power_iteration(transitions, initial_ranks, damping, tolerance)
    return degrees.join(scores, "id").select(*endpoints.columns, "score")


def _power_iteration(
    transitions: DataFrame, ranks: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Solve ``score = 1 + inflow`` for every node and normalize the scores to sum to 1.

    Redistributing the scores of dangling nodes changes only the scale. An iteration therefore needs
    no global sum from the previous one, and several can run in one query plan. As the constant term
    is 1, the largest absolute change in an iteration bounds every score's relative error.
    """
    (hot_groups,) = find_hot_groups(transitions, ["id"])
    score = col("score")
    # The slowest error terms decay by exactly this factor between checkpoints, so they can be
    # removed (power extrapolation; Haveliwala et al., 2003). Convergence is guaranteed below 1/3.
    decay = damping**_STEPS_PER_CHECKPOINT
    extrapolated = (
        (score - decay * col("start")) / (1 - decay) if decay < 1 / 3 else score
    )
    next_score = score
    while True:
        ranks = materialize(_propagate_scores(transitions, ranks, hot_groups))
        total_score, max_delta = ranks.agg(
            total(score), F.max(F.abs(score - col("before")))
        ).first()
        # Dividing by the sum can double the relative error.
        if not total_score or max_delta <= tolerance / (2 + tolerance):
            return ranks.select("id", (score / total_score).alias("score"))
        ranks = ranks.withColumn("score", next_score)
        next_score = extrapolated


def _propagate_scores(
    transitions: DataFrame, ranks: DataFrame, hot_groups: HotGroups
) -> DataFrame:
    """Run PageRank iterations up to the next checkpoint.

    Returns each node's final ``score``, previous score (``before``) and initial score (``start``).
    """
    score = col("score")
    is_self_loop = col("id") == col("target_id")
    aggregations = alias_columns(
        score=1 + F.sum(score * col("share")),
        before=F.max(when(is_self_loop, score)),
        start=F.max(when(is_self_loop, col("start"))),
    )
    ranks = ranks.withColumn("start", score)
    for _ in range(_STEPS_PER_CHECKPOINT):
        # No partition has more ranks than transitions, and a hash join avoids sorting the latter.
        ranks = ranks.hint("shuffle_hash")
        if hot_groups:
            contributions = replicated_join(
                transitions, ranks, ["id"], hot_groups.pieces_of_row(), "target_id"
            )
        else:
            contributions = transitions.join(ranks, "id")
        ranks = (
            contributions.groupBy("target_id")
            .agg(*aggregations)
            .withColumnRenamed("target_id", "id")
        )
    return ranks
