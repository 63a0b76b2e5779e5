"""Named queries that run the models on the tables in a data directory.

Models and evaluation metrics are saved under ``store``, which defaults to a new shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from cartwake.models import (
    anomalies,
    factors,
    forecast,
    outcomes,
    recommendations,
    segments,
)
from cartwake.sources.tables import activity, customers
from cartwake.workspace import new_folder_path


def abandonment_propensity_model(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Predict abandonment probability for each cart in the last week, as of its first event."""
    return outcomes.abandonment_propensity(
        activity(spark, data_dir),
        customers(spark, data_dir),
        store or new_folder_path(spark, "model"),
    )


def cart_recovery_model(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Predict which abandoned carts will be recovered within three days and so need no discount."""
    return outcomes.cart_recovery(
        activity(spark, data_dir),
        customers(spark, data_dir),
        store or new_folder_path(spark, "model"),
    )


def shopper_behavior_clusters(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Cluster shoppers into five segments by cart and checkout behavior."""
    model_dir = store or new_folder_path(spark, "model")
    return segments.behavior_segments(activity(spark, data_dir), model_dir)


def product_recommendations(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Recommend ten additional products per shopper for cart reminders."""
    model_dir = store or new_folder_path(spark, "model")
    return recommendations.recommend(activity(spark, data_dir), model_dir)


def abandonment_forecast(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return a week of forecast and actual daily abandoned carts per region, for budgeting."""
    return forecast.forecast_abandonment(
        activity(spark, data_dir),
        customers(spark, data_dir),
        store or new_folder_path(spark, "model"),
    )


def abandonment_driver_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank errors, cart value, device, region and payment method by their effect on abandonment."""
    return factors.rank_factors(activity(spark, data_dir), customers(spark, data_dir))


def session_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's anomaly score and its most anomalous signal."""
    return anomalies.score_sessions(activity(spark, data_dir))
