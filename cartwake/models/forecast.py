"""A short-term forecast of abandoned carts per region."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    greatest,
    lit,
    median,
    sequence,
    try_divide,
    weekday,
    when,
)

from cartwake.functions.measures import alias_columns, null_as_zero
from cartwake.models.report import write_metrics
from cartwake.operators import carts
from cartwake.operators.dimensions import with_profile
from cartwake.schemas import REGIONS
from cartwake.workspace import stored

# Half-life of the exponential decay weights used to estimate a region's level.
_HALF_LIFE_DAYS = 14


def daily_series(
    events: DataFrame, customers: DataFrame, regions: Sequence[str], min_days: int
) -> DataFrame:
    """Return zero-filled abandoned cart counts (``actual_carts``) per region and day.

    ``age`` is the number of days before the latest batch date.
    """
    abandoned = carts.user_days(events.where(carts.shapes_carts())).where(
        "is_abandoned"
    )
    counts = (
        with_profile(abandoned, customers, "region", how="inner")
        .groupBy("region", "batch_date")
        .agg(count("*").alias("actual_carts"))
    )
    max_age = greatest(
        datediff(F.max("batch_date"), F.min("batch_date")), lit(min_days - 1)
    )
    date_spine = (
        events.agg(*alias_columns(last_day=F.max("batch_date"), oldest=max_age))
        .dropna()
        .withColumn("age", explode(sequence(lit(0), "oldest")))
        .withColumn("region", explode(lit(list(regions))))
        .select("region", date_sub("last_day", "age").alias("batch_date"), "age")
    )
    return date_spine.join(counts, ["region", "batch_date"], "left").fillna(
        {"actual_carts": 0}
    )


def forecast_abandonment(
    events: DataFrame,
    customers: DataFrame,
    model_dir: str,
    horizon_days: int = 7,
    regions: Sequence[str] = REGIONS,
) -> DataFrame:
    """Forecast the last ``horizon_days`` from earlier days and return forecasts with actuals.

    The forecast is a region's recent level times a weekday factor. The factors are medians of the
    totals across regions, so they are robust to noise in small regions and to one-day sales.
    """
    training_actuals = when(col("age") >= horizon_days, col("actual_carts"))
    region_window = Window.partitionBy("region")
    weekday_median = median("all_regions").over(
        Window.partitionBy(weekday("batch_date"))
    )
    factor = coalesce(weekday_median, median("all_regions").over(Window.partitionBy()))
    weight = when(
        training_actuals.isNotNull(), F.pow(0.5, col("age") / _HALF_LIFE_DAYS)
    )
    level = try_divide(
        F.sum(weight * training_actuals).over(region_window),
        F.sum(weight * col("factor")).over(region_window),
    )
    forecasts = alias_columns(
        forecast_carts=null_as_zero(level * col("factor")),
        constant_carts=null_as_zero(avg(training_actuals).over(region_window)),
    )
    predictions = stored(
        daily_series(events, customers, regions, horizon_days)
        .withColumn(
            "all_regions",
            F.sum(training_actuals).over(Window.partitionBy("batch_date")),
        )
        .withColumn("factor", factor)
        .select("region", "batch_date", "age", "actual_carts", *forecasts)
        .where(col("age") < horizon_days),
        "forecast",
        model_dir,
    )
    metric_exprs = alias_columns(
        actual_carts=F.sum("actual_carts"),
        absolute_error=F.sum(F.abs(col("forecast_carts") - col("actual_carts"))),
        constant_absolute_error=F.sum(
            F.abs(col("constant_carts") - col("actual_carts"))
        ),
    )
    write_metrics(
        events.sparkSession,
        model_dir,
        **predictions.agg(*metric_exprs).first().asDict()
    )
    return predictions.drop("age", "constant_carts")
