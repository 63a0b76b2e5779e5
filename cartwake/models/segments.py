"""Shopper segmentation using k-means on cart and checkout behavior."""

from functools import partial, reduce
from operator import add

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count_distinct,
    count_if,
    lit,
    log1p,
    stddev_pop,
    struct,
)
from pyspark.sql.types import ArrayType, DoubleType

from cartwake.concurrency import run_concurrently
from cartwake.functions.events import is_add, is_checkout, is_reset, is_success
from cartwake.functions.measures import null_as_false, alias_columns
from cartwake.schemas import TEXT, struct_of
from cartwake.workspace import cached, create_local_df, materialize

BEHAVIOR_FEATURES = ("adds", "edits", "purchases", "lost_checkouts", "active_days")

# One row per feature: its scaling parameters and its coordinate in each segment's centroid.
_MODEL_SCHEMA = struct_of(
    habit=TEXT,
    mean=DoubleType(),
    deviation=DoubleType(),
    segment_means=ArrayType(DoubleType()),
)


def build_user_features(events: DataFrame) -> DataFrame:
    """Compute the :data:`BEHAVIOR_FEATURES` counts for each user."""
    counts = alias_columns(
        adds=count_if(is_add()),
        edits=count_if(is_reset()),
        purchases=count_if(is_checkout() & is_success()),
        lost_checkouts=count_if(is_checkout() & ~null_as_false(is_success())),
        active_days=count_distinct("batch_date"),
    )
    return events.where(col("user_id").isNotNull()).groupBy("user_id").agg(*counts)


def _standardize(feature: str, mean: float, stddev: float) -> Column:
    return (log1p(feature) - mean) / stddev if stddev else lit(0.0)


def fit_segments(
    user_features: DataFrame, model_dir: str, num_segments: int = 5, num_runs: int = 3
) -> None:
    """Fit the scaling parameters and centroids, and save them under ``model_dir``.

    Users with identical features become one weighted point, which shrinks the input by orders of
    magnitude. The best of ``num_runs`` fits is kept, since k-means finds only a local optimum.
    """
    moments = [struct(avg(log1p(c)), stddev_pop(log1p(c))) for c in BEHAVIOR_FEATURES]
    scaling = [
        (c, *moment)
        for c, moment in zip(
            BEHAVIOR_FEATURES, user_features.agg(*moments).first(), strict=True
        )
    ]
    feature_vector = array_to_vector(
        array(*[_standardize(*params) for params in scaling])
    )
    weighted = materialize(user_features.groupBy(*BEHAVIOR_FEATURES).count())
    with cached(weighted.select(feature_vector.alias("features"), "count")) as points:
        centroids = [row.features.tolist() for row in points.take(num_segments + 1)]
        if len(centroids) > num_segments:
            centroids = _fit_best_centroids(points, num_segments, num_runs)
    centroids = sorted(centroids)
    model = [
        (*params, [centroid[axis] for centroid in centroids])
        for axis, params in enumerate(scaling)
    ]
    model_df = create_local_df(user_features.sparkSession, model, _MODEL_SCHEMA)
    model_df.coalesce(1).write.mode("overwrite").json(f"{model_dir}/segments")


def _fit_best_centroids(
    points: DataFrame, num_segments: int, num_runs: int
) -> list[list[float]]:
    kmeans = partial(KMeans, k=num_segments, weightCol="count", maxIter=50, tol=0.01)
    runs = [partial(kmeans(seed=seed).fit, points) for seed in range(num_runs)]
    models = run_concurrently(points.sparkSession, *runs)

    def selection_key(model: KMeansModel) -> tuple[int, float]:
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        return num_segments - num_nonempty, model.summary.trainingCost

    return [
        centroid.tolist()
        for centroid in min(models, key=selection_key).clusterCenters()
    ]


def assign_segments(user_features: DataFrame, model_dir: str) -> DataFrame:
    """Add the ``segment`` of the nearest saved centroid, including for users unseen in training."""
    model = (
        user_features.sparkSession.read.schema(_MODEL_SCHEMA)
        .json(f"{model_dir}/segments")
        .collect()
    )
    squared_diffs = [
        [
            (_standardize(feature, mean, stddev) - coord) ** 2
            for coord in centroid_coords
        ]
        for feature, mean, stddev, centroid_coords in model
    ]
    distances = array(
        *[reduce(add, diffs) for diffs in zip(*squared_diffs, strict=True)]
    )
    distances = distances.cast("array<double>")
    nearest = array_position(distances, array_min(distances)) - 1
    return user_features.withColumn("segment", nearest.cast("int"))


def behavior_segments(
    events: DataFrame, model_dir: str, num_segments: int = 5
) -> DataFrame:
    """Fit and save a segmentation model, then return each shopper's features and segment."""
    user_features = materialize(build_user_features(events))
    fit_segments(user_features, model_dir, num_segments)
    return assign_segments(user_features, model_dir)
