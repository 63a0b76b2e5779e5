"""Product recommendations that blend item co-occurrence with overall popularity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    date_sub,
    desc,
    explode,
    least,
    lit,
    row_number,
    sequence,
)

from cartwake.concurrency import run_concurrently
from cartwake.functions.events import is_add
from cartwake.functions.measures import alias_columns, total
from cartwake.mining.baskets import session_baskets, top_partners
from cartwake.models.report import write_metrics
from cartwake.operators.ordered import position, with_ordered_windows
from cartwake.operators.skew import salted_join, skew_join
from cartwake.workspace import materialize, stored

_PAIR = ["user_id", "product_id"]
_MIN_COOCCURRENCES = 2
# Pseudo-count added to each product's basket count to shrink the confidence for rare products.
_SHRINKAGE = 10
_RANKS_PER_ROW = 1_000


def _select_top_candidates(
    candidates: DataFrame, top_k: int, score: Column
) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("user_id").orderBy(desc("score"), "product_id")
    )
    ranked = candidates.withColumn("score", score).withColumn("rec_rank", rank)
    top_candidates = ranked.where(col("rec_rank") <= top_k)
    return top_candidates.select("user_id", "rec_rank", "product_id", "score")


def _compute_product_popularity(interactions: DataFrame) -> DataFrame:
    """Compute each product's ``share`` of distinct user-product pairs and its rank (``place``)."""
    products = materialize(
        interactions.groupBy("product_id").agg((-count("*")).alias("rarity"))
    )
    with_constant_key = products.withColumn("shop", lit(0))
    ranked = with_ordered_windows(
        with_constant_key, ["shop"], ["rarity", "product_id"], {"place": position()}
    )
    share = col("rarity") / products.agg(F.sum("rarity")).scalar()
    return materialize(ranked.select("product_id", "place", share.alias("share")))


def _top_cooccurring_products(adds: DataFrame, top_k: int) -> DataFrame:
    """Return each product's top session co-occurrences with smoothed confidence (``chance``)."""
    pair_count = col("together")
    smoothed_confidence = pair_count / (pair_count / col("confidence") + _SHRINKAGE)
    cooccurrences = top_partners(session_baskets(adds), _MIN_COOCCURRENCES, top_k)
    return materialize(
        cooccurrences.select(
            "product_id", "other_id", smoothed_confidence.alias("chance")
        )
    )


def _popular_product_candidates(
    user_counts: DataFrame, popularity: DataFrame, top_k: int
) -> DataFrame:
    """Return enough of the most popular products per user to include ``top_k`` unseen ones."""
    start_rank = col("first")
    max_rank = col("count") + top_k
    end_rank = least(start_rank + _RANKS_PER_ROW - 1, max_rank)
    range_starts = explode(sequence(lit(1), max_rank, lit(_RANKS_PER_ROW)))
    ranges = user_counts.withColumn("first", range_starts)
    user_ranks = ranges.withColumn("place", explode(sequence(start_rank, end_rank)))
    return salted_join(user_ranks, popularity, ["place"], row_id="user_id").select(
        *_PAIR, "share"
    )


def score_candidates(adds: DataFrame, top_k: int) -> DataFrame:
    """Score at least ``top_k`` products each user in ``adds`` has not added, if that many exist.

    ``affinity`` is the probability that a session containing one of the user's products also
    contains the candidate, averaged over those products. ``share`` is its overall popularity.
    """
    interactions = materialize(adds.select(_PAIR).distinct())
    popularity, cooccurrences = run_concurrently(
        adds.sparkSession,
        lambda: _compute_product_popularity(interactions),
        lambda: _top_cooccurring_products(adds, top_k),
    )
    user_counts = interactions.groupBy("user_id").count()
    # Join the scoring inputs before the fan-out, since candidates far outnumber their source rows.
    shares = popularity.select(col("product_id").alias("other_id"), "share")
    related_products = skew_join(cooccurrences, shares, ["other_id"])
    interactions_with_counts = salted_join(
        interactions, user_counts, ["user_id"], row_id="product_id"
    )
    related_candidates = salted_join(
        interactions_with_counts,
        related_products,
        ["product_id"],
        row_id="user_id",
        sample_from=interactions,
    ).select(
        "user_id",
        "share",
        *alias_columns(
            product_id=col("other_id"), affinity=col("chance") / col("count")
        ),
    )
    return (
        related_candidates.unionByName(
            _popular_product_candidates(user_counts, popularity, top_k),
            allowMissingColumns=True,
        )
        .unionByName(
            interactions.withColumn("is_owned", lit(True)), allowMissingColumns=True
        )
        .groupBy(_PAIR)
        .agg(
            *alias_columns(
                affinity=total("affinity"),
                share=F.max("share"),
                owned=count("is_owned"),
            )
        )
        .where(col("owned") == 0)
        .drop("owned")
    )


def recommend(
    events: DataFrame, model_dir: str, top_k: int = 10, holdout_days: int = 7
) -> DataFrame:
    """Save each shopper's ``top_k`` recommendations, trained on all but the last ``holdout_days``.

    The holdout period measures the hit rate, the share of shoppers who went on to add a recommended
    product, against a popularity-only baseline.
    """
    adds = events.where(is_add()).dropna(subset=_PAIR)
    last_training_day = events.agg(date_sub(F.max("batch_date"), holdout_days)).first()[
        0
    ]
    is_train = col("batch_date") <= lit(last_training_day)
    training = adds.where(is_train)
    candidates = materialize(score_candidates(training, top_k))
    blended = _select_top_candidates(candidates, top_k, col("affinity") + col("share"))
    recommended = stored(blended, "recommendations", model_dir)

    new_interactions = (
        adds.groupBy(_PAIR).agg(bool_or(is_train).alias("known")).where("NOT known")
    )
    baseline = _select_top_candidates(candidates, top_k, col("share")).select(
        *_PAIR, lit(True).alias("is_popular")
    )
    user_hits = (
        skew_join(
            new_interactions,
            recommended.where(col("rec_rank") == 1),
            ["user_id"],
            "left_semi",
        )
        .join(recommended, _PAIR, "left")
        .join(baseline, _PAIR, "left")
        .groupBy("user_id")
        .agg(
            *alias_columns(
                hit=count("rec_rank") > 0, popular_hit=count("is_popular") > 0
            )
        )
    )
    metric_exprs = alias_columns(
        test_users=count("*"),
        hit_rate=avg(col("hit").cast("int")),
        best_seller_hit_rate=avg(col("popular_hit").cast("int")),
    )
    write_metrics(
        events.sparkSession, model_dir, **user_hits.agg(*metric_exprs).first().asDict()
    )
    return recommended
