"""Named report queries over the tables in a data directory.

Queries that persist a table write it under ``output_dir``, by default a new shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from cartwake.reports import (
    abandonment,
    assortment,
    incidents,
    promotions,
    sessions,
    sketches,
    tuning,
)
from cartwake.reports.customers import profile_history, value_profile, weekly_cohorts
from cartwake.sources.tables import activity, customers, products
from cartwake.workspace import stored


def abandonment_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize abandoned carts and their contents by region."""
    return abandonment.by_region(activity(spark, data_dir), customers(spark, data_dir))


def abandonment_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily abandonment trend and its peak."""
    return abandonment.daily_trend(activity(spark, data_dir))


def top_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent failure reasons."""
    return abandonment.top_failure_reasons(activity(spark, data_dir))


def activity_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share and success rate of each event type, including checkout conversion."""
    return abandonment.activity_mix(activity(spark, data_dir))


def abandonment_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dashboard cube of abandonment by day, region and device, with all subtotals."""
    return abandonment.dashboard_cube(
        activity(spark, data_dir), customers(spark, data_dir)
    )


def top_abandoned_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently abandoned products in each category."""
    return abandonment.top_products(
        activity(spark, data_dir), products(spark, data_dir)
    )


def last_error_before_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate abandoned cart count and value by the last error before abandonment."""
    return abandonment.by_last_error(activity(spark, data_dir))


def abandonment_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the abandonment rate by weekday and hour, for scheduling reminders."""
    return abandonment.by_hour_of_week(activity(spark, data_dir))


def repeat_abandoner_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who abandon carts on consecutive days and so qualify for a discount every day."""
    return abandonment.find_abandonment_streaks(activity(spark, data_dir))


def cart_recovery_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 7-day cart recovery rate for each discount bucket."""
    return promotions.recovery_by_bucket(activity(spark, data_dir))


def cart_recovery_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of carts still unrecovered by days since abandonment."""
    return promotions.recovery_curve(activity(spark, data_dir))


def promotion_discount_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum daily and cumulative cost of the offers."""
    return promotions.discount_exposure(
        activity(spark, data_dir), customers(spark, data_dir)
    )


def promotion_send_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the current send list for the email system, overwriting the previous one."""
    offers = promotions.send_list(activity(spark, data_dir), customers(spark, data_dir))
    return stored(offers, "send_list", output_dir)


def promotion_cooldown_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the daily offers to send under a frequency cap of one per user per week."""
    return promotions.cooldown_schedule(activity(spark, data_dir))


def promotion_holdout_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a deterministic 10% holdout of abandoners, stratified by region and device."""
    return promotions.holdout_sample(
        activity(spark, data_dir), customers(spark, data_dir)
    )


def price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find open cart lines whose product price has dropped by at least 10%."""
    return promotions.price_drops(activity(spark, data_dir), products(spark, data_dir))


def carts_cleared_in_other_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find carts misclassified as abandoned because their checkout is in another date partition."""
    return promotions.find_cross_partition_checkouts(activity(spark, data_dir))


def bucket_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare offer costs across alternative cart value limits for the 5% bucket."""
    return tuning.sweep_bucket_limit(activity(spark, data_dir))


def reminder_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reminders each delay would send, and those sent to users about to return."""
    return tuning.sweep_reminder_delay(activity(spark, data_dir))


def promotion_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the purchase rates of abandoners who receive offers and the control group."""
    events = activity(spark, data_dir)
    return tuning.uplift(
        events, promotions.holdout_sample(events, customers(spark, data_dir))
    )


def abandonment_by_category_and_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize abandonment of added items by category and price band."""
    return assortment.by_category_and_price(activity(spark, data_dir))


def abandoned_product_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7-day recovery per abandoned product, to identify those that need no discount."""
    return assortment.product_recovery(activity(spark, data_dir))


def product_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent substitutes for each removed or out-of-stock product."""
    return assortment.find_substitutes(activity(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session's time range, activity, errors and outcome."""
    return sessions.summary(activity(spark, data_dir))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the session conversion funnel by day and device."""
    return sessions.funnel(activity(spark, data_dir), customers(spark, data_dir))


def checkout_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retries, payment method switches and successful retries after failed checkouts."""
    return sessions.checkout_retries(activity(spark, data_dir))


def checkout_cart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's reported amount and item count with its reconstructed cart."""
    return sessions.reconcile_checkouts(activity(spark, data_dir))


def failure_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours whose checkout failure rate is over twice that of the previous 24 hours."""
    return incidents.detect_failure_spikes(activity(spark, data_dir))


def out_of_stock_lost_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's stockout episodes and the resulting lost demand."""
    return incidents.detect_stockouts(activity(spark, data_dir))


def suspicious_account_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with bot-like activity or failed login bursts, to exclude from promotions."""
    return incidents.detect_suspicious_days(activity(spark, data_dir))


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users in each weekly cohort who return, buy and abandon in later weeks."""
    return weekly_cohorts(activity(spark, data_dir))


def customer_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score buyers by recency, frequency and spend (RFM) for discount targeting."""
    return value_profile(activity(spark, data_dir))


def customer_profile_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each customer's profile with its validity period (SCD Type 2)."""
    history = profile_history(customers(spark, data_dir), activity(spark, data_dir))
    return stored(history, "profile_history", output_dir)


def approx_rolling_abandoners(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate rolling 7- and 28-day distinct user counts."""
    daily_sketches = sketches.daily_audience_sketches(activity(spark, data_dir))
    return sketches.rolling_audiences(
        stored(daily_sketches, "audience_sketches", output_dir)
    )


def approx_cart_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of abandoned cart value, for tuning the bucket limit."""
    return sketches.cart_value_quantiles(activity(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts and products that dominate cart traffic, using bounded memory."""
    return sketches.heavy_hitters(activity(spark, data_dir))


def approx_category_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the campaign audience overlap for each pair of categories."""
    return sketches.category_overlap(activity(spark, data_dir))
