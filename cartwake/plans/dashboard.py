"""Dashboard SQL over the published analytics files."""

from pyspark.sql import DataFrame, SparkSession

# Cart totals repeat on every event row, so the CTE aggregates per user to avoid double counting.
_REGION_DAILY_METRICS_SQL = """
WITH shoppers AS (
    SELECT batch_date, region, user_id,
           count(*) AS event_rows,
           count_if(activity_type = 'checkout' AND status = 'abandoned') AS abandoned_checkouts,
           max(total_quantity) AS units,
           CAST(max(total_cart_price) AS DECIMAL(28, 2)) AS worth
    FROM IDENTIFIER(:view)
    GROUP BY batch_date, region, user_id
)
SELECT batch_date, region,
       sum(event_rows) AS event_rows,
       count(*) AS customers,
       sum(abandoned_checkouts) AS abandoned_checkouts,
       sum(units) AS cart_units,
       CAST(sum(worth) AS DOUBLE) AS cart_value
FROM shoppers
GROUP BY batch_date, region
"""


def query_region_daily_metrics(spark: SparkSession, view_name: str) -> DataFrame:
    """Query the analytics view for event and customer counts and cart totals by day and region."""
    return spark.sql(_REGION_DAILY_METRICS_SQL, args={"view": view_name})
