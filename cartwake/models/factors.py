"""Estimate each factor's effect on cart abandonment, controlling for the other factors.

The payment method is known only for carts that reach checkout, and all other carts are abandoned by
definition. A single model would attribute abandonment to the missing method, so there are two
stages: ``cart`` covers all carts and excludes payment features, and ``checkout`` covers carts with
a checkout attempt and adds the payment method and error flag of the first attempt.
"""

from functools import reduce

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    exp,
    isnull,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import DoubleType

from cartwake import schemas
from cartwake.functions.events import (
    is_add,
    is_cart_event,
    is_checkout,
    is_failure,
    is_type,
)
from cartwake.functions.measures import null_as_false, alias_columns, one_if, total
from cartwake.operators import carts
from cartwake.operators.dimensions import with_profile
from cartwake.schemas import TEXT, struct_of
from cartwake.workspace import create_local_df, materialize

_CART_FACTORS = ("cart_error", "login_error", "cart_value", "device", "region")
_CHECKOUT_FACTORS = ("payment_method", "checkout_error")
# Bucket upper bounds for the total price of added items, in dollars.
_VALUE_BANDS = (50, 100, 250, 500)
# Just enough to keep the estimates finite when all carts of a level have the same outcome.
_REGULARIZATION = 1e-5
_Z_95 = 1.96

_EFFECTS_SCHEMA = struct_of(
    factor=TEXT,
    level=TEXT,
    baseline=TEXT,
    log_odds=DoubleType(),
    standard_error=DoubleType(),
)


def _level_or_other(value: Column, levels: tuple[str, ...]) -> Column:
    return when(value.isin(*levels), value).otherwise("other")


def _yes_or_no(condition: Column) -> Column:
    return when(condition, "yes").otherwise("no")


def count_carts_by_factors(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Count ``carts`` and ``abandoned_carts`` for each combination of factor levels.

    Every factor has low cardinality, so the result stays small regardless of the number of carts.
    The counts are sufficient statistics for a logistic regression.
    """
    sort_key = struct(isnull("event_ts"), "event_ts", "event_seq")
    user_days = carts.user_days(
        events,
        added=total("cart_price", where=is_add()),
        cart_errors=count_if(is_cart_event() & is_failure()),
        login_errors=count_if(is_type("login") & is_failure()),
        attempt=min_by(
            struct("payment_method", "status"), when(is_checkout(), sort_key)
        ),
    )
    bands = [when(col("added") <= bound, f"up to {bound}") for bound in _VALUE_BANDS]
    has_checkout = col("attempt").isNotNull()
    method = _level_or_other(col("attempt.payment_method"), schemas.PAYMENT_METHODS)
    levels = alias_columns(
        cart_error=_yes_or_no(col("cart_errors") > 0),
        login_error=_yes_or_no(col("login_errors") > 0),
        cart_value=coalesce(*bands, lit(f"over {_VALUE_BANDS[-1]}")),
        device=_level_or_other(col("device_type"), schemas.DEVICE_TYPES),
        region=_level_or_other(col("region"), schemas.REGIONS),
        payment_method=when(has_checkout, method),
        checkout_error=when(
            has_checkout, _yes_or_no(col("attempt.status") == "failed")
        ),
    )
    return (
        with_profile(
            user_days.where("has_cart"), customers, "device_type", "region", how="left"
        )
        .groupBy(levels)
        .agg(*alias_columns(carts=count("*"), abandoned_carts=count_if("is_abandoned")))
    )


def rank_factors(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per stage and factor level, using the most common level as the baseline.

    ``odds_ratio`` is reported with its 95% confidence interval. ``rate_effect`` is the level's
    effect on the abandonment rate of its carts, and ``excess_carts`` is that effect as a cart
    count. Factors are ranked by the sum of absolute ``excess_carts`` over their levels.
    """
    cart_counts = materialize(count_carts_by_factors(events, customers))
    checkout_counts = cart_counts.where(col("payment_method").isNotNull())
    stages = [
        _estimate_factor_effects(cart_counts, _CART_FACTORS).withColumn(
            "stage", lit("cart")
        ),
        _estimate_factor_effects(
            checkout_counts, _CART_FACTORS + _CHECKOUT_FACTORS
        ).withColumn("stage", lit("checkout")),
    ]
    total_impact = F.sum(F.abs("excess_carts")).over(
        Window.partitionBy("stage", "factor")
    )
    rank = dense_rank().over(
        Window.partitionBy("stage").orderBy(desc("moved"), "factor")
    )
    log_odds = col("log_odds")
    margin = _Z_95 * col("standard_error")
    estimates = alias_columns(
        odds_ratio=exp(log_odds),
        odds_ratio_low=exp(log_odds - margin),
        odds_ratio_high=exp(log_odds + margin),
        is_significant=null_as_false(F.abs(log_odds) > margin),
        rate_effect=col("excess_carts") / col("carts"),
    )
    level_cols = ["factor", "level", "baseline", "carts", "abandonment_rate"]
    ranked = reduce(DataFrame.unionByName, stages).withColumn("moved", total_impact)
    return ranked.select(
        "stage", rank.alias("factor_rank"), *level_cols, *estimates, "excess_carts"
    )


def _fit_logistic_regression(
    cart_counts: DataFrame, terms: list[tuple[str, str]]
) -> tuple[DataFrame, dict[tuple, tuple]]:
    """Return the counts with a fitted ``logit``, and each term's log odds and standard error."""
    training = cart_counts.withColumn("label", col("abandoned_carts") / col("carts"))
    if not terms or training.agg(F.min("label") == F.max("label")).first()[0]:
        # With a constant label, no level has an effect and there is no standard error to estimate.
        return cart_counts.withColumn("logit", lit(0.0)), dict.fromkeys(
            terms, (0.0, None)
        )

    indicators = array(*[one_if(col(factor) == level) for factor, level in terms])
    training = training.withColumn("features", array_to_vector(indicators))
    model = GeneralizedLinearRegression(
        family="binomial",
        weightCol="carts",
        regParam=_REGULARIZATION,
        linkPredictionCol="logit",
    ).fit(training)
    *std_errors, _intercept_std_error = model.summary.coefficientStandardErrors
    estimates = zip(model.coefficients.tolist(), std_errors, strict=True)
    return model.transform(training), dict(zip(terms, estimates, strict=True))


def _estimate_factor_effects(
    cart_counts: DataFrame, factors: tuple[str, ...]
) -> DataFrame:
    """Fit one stage and estimate each level's marginal effect relative to the baseline level."""
    count_cols = ["carts", "abandoned_carts"]
    by_level = cart_counts.unpivot(
        count_cols, list(factors), "factor", "level"
    ).groupBy("factor", "level")
    level_counts = sorted(
        by_level.sum("carts").collect(), key=lambda row: (row[2], row.level)
    )
    baselines = {row.factor: row.level for row in level_counts}
    terms = sorted(
        (row.factor, row.level)
        for row in level_counts
        if row.level != baselines[row.factor]
    )

    fitted, estimates = _fit_logistic_regression(cart_counts, terms)
    effects = [(*term, baselines[term[0]], *estimates[term]) for term in terms]

    def sigmoid(logit: Column) -> Column:
        return 1 / (1 + exp(-logit))

    marginal_effect = sigmoid(col("logit")) - sigmoid(col("logit") - col("log_odds"))
    measures = alias_columns(
        carts=F.sum("carts"),
        abandonment_rate=F.sum("abandoned_carts") / F.sum("carts"),
        excess_carts=F.sum(col("carts") * marginal_effect),
    )
    return (
        fitted.unpivot([*count_cols, "logit"], list(factors), "factor", "level")
        .join(
            create_local_df(cart_counts.sparkSession, effects, _EFFECTS_SCHEMA),
            ["factor", "level"],
        )
        .groupBy(_EFFECTS_SCHEMA.names)
        .agg(*measures)
    )
