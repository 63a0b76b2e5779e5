"""Read and write the evaluation metrics stored alongside each model."""

import logging

from pyspark.sql import SparkSession
from pyspark.sql.types import DoubleType

from cartwake.schemas import TEXT, struct_of
from cartwake.workspace import create_local_df

log = logging.getLogger(__name__)

_METRICS_SCHEMA = struct_of(metric=TEXT, value=DoubleType())


def write_metrics(spark: SparkSession, model_dir: str, **metrics: float | None) -> None:
    """Log a model's holdout metrics and write them as JSON under ``model_dir``."""
    log.info("Quality of %s: %s", model_dir, metrics)
    metrics_df = create_local_df(spark, list(metrics.items()), _METRICS_SCHEMA)
    metrics_df.coalesce(1).write.mode("overwrite").json(f"{model_dir}/quality")


def read_metrics(spark: SparkSession, model_dir: str) -> dict[str, float | None]:
    """Read the metrics written by :func:`write_metrics`."""
    return dict(
        spark.read.schema(_METRICS_SCHEMA).json(f"{model_dir}/quality").collect()
    )
