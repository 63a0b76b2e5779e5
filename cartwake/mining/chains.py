"""Solve an absorbing Markov chain exactly by state elimination.

Eliminating a state replaces each of its incoming transitions with its outgoing transitions.
Non-adjacent states are eliminated in the same iteration, so the number of iterations depends on the
chain's structure, not on the time to absorption. Hubs are eliminated last, since removing one early
would connect all its neighbors. Probabilities are only added, multiplied and divided (Grassmann,
Taksar and Heyman, 1985). This preserves precision for rare transitions and gives exactly 0 for
states that cannot reach :data:`WON`.
"""

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from cartwake.functions.measures import total
from cartwake.operators.skew import skew_join
from cartwake.workspace import materialize

# The two absorbing states.
WON = "won"
LOST = "lost"


def compute_win_probabilities(transitions: DataFrame, num_hubs: int = 256) -> DataFrame:
    """Return each ``state`` with its probability (``chance``) of absorption in :data:`WON`.

    Args:
        transitions: One ``chance`` per ``state`` and ``next_state``. Every walk must end in
            :data:`WON` or :data:`LOST`.
        num_hubs: Number of states with the highest in-degree to solve last, as a dense matrix in a
            single task. Does not affect the result.
    """
    transitions = materialize(_remove_self_loops(transitions))
    in_degrees = (
        transitions.where(~col("next_state").isin(WON, LOST))
        .groupBy("next_state")
        .count()
    )
    hubs = [
        row.next_state
        for row in in_degrees.orderBy(desc("count"), "next_state").take(num_hubs)
    ]
    for iteration in count():
        pending = transitions.where(~col("next_state").isin(WON, LOST, *hubs))
        if pending.isEmpty():
            break
        transitions = materialize(
            _remove_self_loops(
                _eliminate_states(
                    transitions, _select_independent_states(pending, iteration)
                )
            )
        )

    hub_probs = _solve_block(transitions.where(col("state").isin(hubs)), hubs)
    next_win_prob = when(col("next_state") == WON, 1.0).otherwise(col("onward"))
    win_prob = least(total(col("chance") * next_win_prob), lit(1.0)).alias("chance")
    return (
        transitions.join(broadcast(hub_probs), "next_state", "left")
        .groupBy("state")
        .agg(win_prob)
    )


def _remove_self_loops(transitions: DataFrame) -> DataFrame:
    """Drop self-loops, merge duplicate transitions and renormalize each state's probabilities."""
    outgoing = transitions.where("state != next_state").groupBy("state", "next_state")
    outgoing = outgoing.agg(F.sum("chance").alias("weight"))
    totals = outgoing.groupBy("state").agg(F.sum("weight").alias("of_all"))
    probability = (col("weight") / col("of_all")).alias("chance")
    return skew_join(outgoing, totals, ["state"]).select(
        "state", "next_state", probability
    )


def _select_independent_states(pending: DataFrame, iteration: int) -> DataFrame:
    """Select an independent set: each ``next_state`` hashing lower than all adjacent candidates."""
    candidates = pending.select(col("next_state").alias("state")).distinct()
    priorities = [
        struct(
            xxhash64(lit(iteration), endpoint).alias("lot"),
            col(endpoint).alias("state"),
        )
        for endpoint in ("state", "next_state")
    ]
    edges = skew_join(pending, candidates, ["state"], "semi")
    return candidates.subtract(edges.select(greatest(*priorities)["state"]).distinct())


def _eliminate_states(transitions: DataFrame, states: DataFrame) -> DataFrame:
    outgoing = skew_join(transitions, states, ["state"], "semi").toDF(
        "next_state", "beyond", "onward"
    )
    return skew_join(transitions, outgoing, ["next_state"], "left").select(
        "state",
        coalesce("beyond", "next_state").alias("next_state"),
        (col("chance") * coalesce("onward", lit(1.0))).alias("chance"),
    )


def _solve_block(transitions: DataFrame, states: list[str]) -> DataFrame:
    """Compute the win probability (``onward``) of each of ``states`` using a dense matrix.

    The states must transition only to each other or to an absorbing state.
    """
    state_index = {state: i for i, state in enumerate([*states, WON, LOST])}

    def eliminate(pdf: pd.DataFrame) -> pd.DataFrame:
        matrix = np.zeros((len(states), len(state_index)))
        matrix[pdf.state.map(state_index), pdf.next_state.map(state_index)] = pdf.chance
        for i, row in enumerate(matrix):
            row[i] = 0
            row /= row.sum()
            matrix += np.outer(matrix[:, i], row)
            matrix[:, i] = 0
        return pd.DataFrame(
            {"next_state": states, "onward": matrix[:, state_index[WON]]}
        )

    return transitions.groupBy().applyInPandas(
        eliminate, "next_state string, onward double"
    )
