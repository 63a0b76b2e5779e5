"""Predict cart outcomes: whether a cart is abandoned, and whether it is later recovered.

Both models are logistic regressions on features available at prediction time. They are trained on
earlier days and scored on later ones, as they would be in production.
"""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    floor,
    greatest,
    hour,
    lit,
    log,
    log1p,
    min_by,
    struct,
    weekday,
    when,
)

from cartwake import schemas
from cartwake.functions.events import (
    is_cart_event,
    is_checkout,
    is_failure,
    is_timed,
    last_day,
)
from cartwake.functions.measures import (
    null_as_false,
    alias_columns,
    one_if,
    null_as_zero,
)
from cartwake.models.report import write_metrics
from cartwake.operators import carts
from cartwake.operators.carts import DAILY
from cartwake.operators.dimensions import with_profile
from cartwake.operators.timelines import TIME_ORDER
from cartwake.reports.promotions import days_to_purchase
from cartwake.workspace import materialize

_REGULARIZATION = 0.01
# Pseudo-count, in days, for smoothing each user's rates toward a prior of 0.5.
_PRIOR_DAYS = 2


def _log_amount(value: Column) -> Column:
    """Return ``log1p`` of an amount, treating nulls and invalid negative values as 0."""
    return log1p(greatest(value.cast("double"), lit(0.0)))


def _one_hot_encode(name: str, value: Column, levels: tuple) -> dict[str, Column]:
    return {
        f"{name}_{index}": one_if(value == level) for index, level in enumerate(levels)
    }


def _history_features() -> dict[str, Column]:
    """Build user behavior features from strictly earlier days. Expects one row per user and day."""
    history_window = (
        Window.partitionBy("user_id")
        .orderBy("batch_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def count_prior_days(condition: Column) -> Column:
        return null_as_zero(F.sum(one_if(condition)).over(history_window))

    def smoothed_rate(condition: Column) -> Column:
        return (count_prior_days(condition) + _PRIOR_DAYS / 2) / (
            cart_days + _PRIOR_DAYS
        )

    def days_since(day: Column) -> Column:
        return datediff("batch_date", day.over(history_window))

    cart_days = count_prior_days(col("has_cart"))
    purchase_days = count_prior_days(col("has_purchase"))
    return {
        "is_new": one_if(cart_days == 0),
        "abandons": smoothed_rate(col("is_abandoned")),
        "buys": smoothed_rate(col("has_purchase")),
        "walks_away": smoothed_rate(col("abandoned_checkouts") > 0),
        "carts_per_day": log((cart_days + 1) / (col("days_on_record") + 7)),
        "purchases_per_day": log((purchase_days + 0.5) / (col("days_on_record") + 7)),
        "days_away": _log_amount(days_since(F.max("batch_date"))),
    }


def _context_features() -> dict[str, Column]:
    return {
        **_one_hot_encode("weekday", weekday("batch_date"), tuple(range(7))),
        **_one_hot_encode("device", col("device_type"), schemas.DEVICE_TYPES),
        **_one_hot_encode("region", col("region"), schemas.REGIONS),
    }


@dataclass(frozen=True)
class LabeledExamples:
    """A labeled dataset with one row per user and day.

    Attributes:
        rows: ``batch_date``, ``user_id``, the label, the features and ``age``, the number of days
            before the latest batch date.
        label: The name of the boolean label column.
        features: The names of the numeric feature columns.
    """

    rows: DataFrame
    label: str
    features: list[str]


def _build_examples(
    user_days: DataFrame,
    events: DataFrame,
    customers: DataFrame,
    is_example: Column,
    label: str,
    model_features: dict[str, Column],
) -> LabeledExamples:
    first_day = events.agg(F.min("batch_date")).scalar()
    history = _history_features()
    features = model_features | _context_features()
    with_day_offsets = user_days.withColumns(
        {
            "age": datediff(last_day(events), "batch_date"),
            "days_on_record": datediff("batch_date", first_day),
        }
    )
    filtered = with_day_offsets.withColumns(history).where(is_example)
    rows = with_profile(
        filtered, customers, "device_type", "region", how="left"
    ).select(*DAILY.cart_key, "age", label, *history, *alias_columns(**features))
    return LabeledExamples(materialize(rows), label, [*history, *features])


def abandonment_examples(events: DataFrame, customers: DataFrame) -> LabeledExamples:
    """Build one example per cart as of its first timestamped event, with label ``abandoned``."""
    event_cols = [
        "event_ts",
        "activity_type",
        "status",
        "category",
        "quantity",
        "cart_price",
    ]
    first_event = min_by(
        struct(*event_cols), when(is_cart_event() & is_timed(), struct(*TIME_ORDER))
    )
    user_days = carts.user_days(
        events.where(col("user_id").isNotNull()), first=first_event
    )
    features = {
        "price": _log_amount(col("first.cart_price")),
        "quantity": _log_amount(col("first.quantity")),
        "failed": one_if(col("first.status") == "failed"),
        "arrived_late": one_if(col("first.event_ts").cast("date") != col("batch_date")),
        **_one_hot_encode("type", col("first.activity_type"), schemas.CART_TYPES),
        **_one_hot_encode("category", col("first.category"), schemas.CATEGORIES),
        **_one_hot_encode(
            "time_of_day", floor(hour("first.event_ts") / 3), tuple(range(8))
        ),
    }
    labeled = user_days.withColumn("abandoned", col("is_abandoned"))
    return _build_examples(
        labeled, events, customers, col("first").isNotNull(), "abandoned", features
    )


def recovery_examples(
    events: DataFrame, customers: DataFrame, within_days: int
) -> LabeledExamples:
    """Build one example per abandoned cart as of the end of its day.

    The ``recovered`` label is true if a purchase followed at most ``within_days`` days later.
    """
    user_days = carts.summarize_carts(
        events.where(col("user_id").isNotNull()),
        cart_events=count_if(is_cart_event()),
        cart_errors=count_if(is_cart_event() & is_failure()),
        checkout_errors=count_if(is_checkout() & is_failure()),
    )
    count_cols = [
        "cart_events",
        "cart_errors",
        "checkout_errors",
        "abandoned_checkouts",
    ]
    features = {
        "value": _log_amount(col("total_cart_price")),
        "units": _log_amount(col("total_quantity")),
        "bought_today": one_if(col("has_purchase")),
        **{f"log_{name}": _log_amount(col(name)) for name in count_cols},
    }
    labeled = user_days.withColumn(
        "recovered", null_as_false(days_to_purchase() <= within_days)
    )
    return _build_examples(
        labeled, events, customers, col("is_abandoned"), "recovered", features
    )


def train(examples: LabeledExamples, where: Column, model_dir: str) -> None:
    """Fit a model on the examples matching ``where`` and save it under ``model_dir``."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=examples.features, outputCol="features"),
            LogisticRegression(
                regParam=_REGULARIZATION, tol=1e-4, probabilityCol="chances"
            ),
        ]
    )
    training = examples.rows.where(where).withColumn(
        "label", one_if(col(examples.label))
    )
    pipeline.fit(training).write().overwrite().save(f"{model_dir}/model")


def score(df: DataFrame, model_dir: str) -> DataFrame:
    """Add a ``probability`` column predicted by the model saved under ``model_dir``."""
    scored = PipelineModel.load(f"{model_dir}/model").transform(df)
    return scored.select(
        *df.columns, vector_to_array("chances")[1].alias("probability")
    )


def _backtest(
    examples: LabeledExamples, is_train: Column, is_test: Column, model_dir: str
) -> DataFrame:
    """Train on the ``is_train`` split, score the ``is_test`` split and write evaluation metrics."""
    training_count = examples.rows.where(is_train).count()
    if not training_count:
        # No training data: skip fitting and predict 0.5. The metrics show zero training examples.
        scored = examples.rows.where(is_test).withColumn("probability", lit(0.5))
    else:
        train(examples, is_train, model_dir)
        scored = score(examples.rows.where(is_test), model_dir)
    predictions = materialize(
        scored.select(*DAILY.cart_key, examples.label, "probability")
    )

    outcomes = predictions.select(
        one_if(col(examples.label)).alias("label"), "probability"
    )
    metric_exprs = alias_columns(
        examples=count("*"),
        true_share=avg("label"),
        mean_probability=avg("probability"),
        brier_score=avg((col("probability") - col("label")) ** 2),
    )
    metrics = outcomes.agg(*metric_exprs).first().asDict() | {
        "training_examples": training_count
    }
    if metrics["examples"]:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
        metrics["roc_auc"] = evaluator.evaluate(outcomes)
    write_metrics(predictions.sparkSession, model_dir, **metrics)
    return predictions


def abandonment_propensity(
    events: DataFrame, customers: DataFrame, model_dir: str, scored_days: int = 7
) -> DataFrame:
    """Predict cart abandonment probability for the last ``scored_days``, training on prior days."""
    is_test = col("age") < scored_days
    return _backtest(
        abandonment_examples(events, customers), ~is_test, is_test, model_dir
    )


def cart_recovery(
    events: DataFrame,
    customers: DataFrame,
    model_dir: str,
    within_days: int = 3,
    scored_days: int = 7,
) -> DataFrame:
    """Predict the probability of a purchase at most ``within_days`` days after abandonment.

    The test period covers the latest days whose outcome is known. Training ends ``within_days``
    before it, so that training labels cannot leak information from the test period.
    """
    age = col("age")
    is_test = (age >= within_days) & (age < within_days + scored_days)
    is_train = age >= 2 * within_days + scored_days
    return _backtest(
        recovery_examples(events, customers, within_days), is_train, is_test, model_dir
    )
