"""DuckDB reference queries for the daily outputs and jobs, used to verify Spark results in tests."""

from cartwake.operators.sql import (
    DAILY_CARTS,
    EVENT_COLUMNS,
    EVENT_DETAILS,
    IS_PURCHASE,
    OPEN_CARTS,
    PROFILE_COLUMNS,
    TREND_CARTS,
    abandonment_ctes,
    effective_events_cte,
    cart_totals_cte,
)
from cartwake.reports.sql import (
    ABANDONMENT_BY_REGION,
    ABANDONMENT_DAILY_TREND,
    TOP_FAILURE_REASONS,
)
from cartwake.sources.sql import RAW_CUSTOMERS, RAW_EVENTS

_TOTAL_COLUMNS = "units AS total_quantity, worth::DOUBLE AS total_cart_price"


def _daily_output_ctes(events: str, customers: str) -> str:
    """Return the CTEs that define ``segments`` and ``enriched``."""
    return f"""
{abandonment_ctes(events)},
{effective_events_cte()}, {cart_totals_cte()},
{effective_events_cte("flagged", name="trend_kept")}, {cart_totals_cte("trend_kept", name="trend_totals")},
segments AS (
    SELECT batch_date, user_id, name, user_email, phone_number, {_TOTAL_COLUMNS}, cart_status, price_bucket
    FROM totals JOIN {customers} USING (user_id)
),
enriched AS (
    SELECT batch_date, user_id, {PROFILE_COLUMNS}, event_ts, {EVENT_DETAILS}, {_TOTAL_COLUMNS}
    FROM {events} JOIN trend_totals USING (batch_date, user_id) JOIN {customers} USING (user_id)
)"""


_TABLE_OUTPUTS = _daily_output_ctes("cart_activity", "customer_master")
RAW_OUTPUTS = f"{RAW_EVENTS}, {RAW_CUSTOMERS}, {_daily_output_ctes('raw_events', 'raw_customers')}"

PROMO_SEGMENTS = f"WITH {_TABLE_OUTPUTS} SELECT * FROM segments"

ENRICHED_ACTIVITY = f"WITH {_TABLE_OUTPUTS} SELECT * FROM enriched"

PROMOTION_DAILY_JOB = f"WITH {RAW_OUTPUTS} SELECT * FROM segments"

TREND_DAILY_JOB = f"WITH {RAW_OUTPUTS} SELECT * FROM enriched"

ENRICHED_ACTIVITY_FLAGGED = f"""
WITH {DAILY_CARTS},
carts AS (SELECT DISTINCT batch_date, user_id FROM cart_events WHERE product_id IS NOT NULL)
SELECT event_seq, record_seq, batch_date, user_id, {PROFILE_COLUMNS}, event_ts, {EVENT_DETAILS},
       coalesce(units, 0) AS total_quantity, coalesce(worth, 0)::DOUBLE AS total_cart_price,
       event_seq IN (SELECT event_seq FROM abandoned) AS abandoned
FROM cart_activity JOIN carts USING (batch_date, user_id)
LEFT JOIN totals USING (batch_date, user_id)
JOIN customer_master USING (user_id)"""

PROMO_SEGMENTS_CORRECTED = f"""
WITH {DAILY_CARTS},
unfailed AS (SELECT * FROM abandoned WHERE status IS DISTINCT FROM 'failed'),
{effective_events_cte("unfailed", name="corrected_kept")},
{cart_totals_cte("corrected_kept", name="corrected", price="quantity * cart_price")}
SELECT batch_date, user_id, c.units AS total_quantity, c.worth::DOUBLE AS total_cart_price,
       c.cart_status, c.price_bucket, totals.price_bucket AS current_bucket
FROM corrected c JOIN totals USING (batch_date, user_id)"""

OPEN_CARTS_ACROSS_DAYS = f"""
WITH {OPEN_CARTS},
contents AS (
    SELECT user_id, count(DISTINCT product_id) AS products, max(event_ts) AS last_cart_ts
    FROM kept GROUP BY user_id
)
SELECT user_id, {_TOTAL_COLUMNS}, cart_status, price_bucket, products, last_cart_ts
FROM totals JOIN contents USING (user_id)"""

TREND_CART_TOTALS = (
    f"WITH {TREND_CARTS} SELECT batch_date, user_id, {_TOTAL_COLUMNS} FROM totals"
)

PUBLISHED_OUTPUT_SQL = f"""
WITH {_TABLE_OUTPUTS},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY batch_date, region, user_id) AS nth FROM enriched
)
SELECT batch_date, region, count(*) AS event_rows, count(DISTINCT user_id) AS customers,
       count(*) FILTER (activity_type = 'checkout' AND status = 'abandoned') AS abandoned_checkouts,
       (sum(total_quantity) FILTER (nth = 1))::BIGINT AS cart_units,
       (sum(total_cart_price::DECIMAL(28, 2)) FILTER (nth = 1))::DOUBLE AS cart_value
FROM numbered GROUP BY batch_date, region"""

DAILY_RUN_COUNTS = f"""
WITH {RAW_OUTPUTS},
days AS (
    SELECT batch_date, count(DISTINCT source_file) AS files,
           count(*) FILTER (readable) AS readable_lines,
           count(*) FILTER (NOT readable) AS unreadable_lines
    FROM converted_lines GROUP BY batch_date
),
segment_days AS (SELECT batch_date, count(*) AS stored FROM segments GROUP BY batch_date),
enriched_days AS (SELECT batch_date, count(*) AS stored FROM enriched GROUP BY batch_date)
SELECT days.*, coalesce(segment_days.stored, 0) AS segment_rows,
       coalesce(enriched_days.stored, 0) AS enriched_rows
FROM days LEFT JOIN segment_days USING (batch_date) LEFT JOIN enriched_days USING (batch_date)"""

DAILY_BACKFILL_RESTART = f"""
SELECT batch_date, CASE WHEN unreadable_lines = 0 THEN 'published' ELSE 'failed' END AS run_status,
       files, readable_lines, unreadable_lines,
       CASE WHEN unreadable_lines = 0 THEN segment_rows END AS segment_rows,
       CASE WHEN unreadable_lines = 0 THEN enriched_rows END AS enriched_rows
FROM ({DAILY_RUN_COUNTS})"""

CUSTOMER_MASTER_UPSERT = f"""
SELECT user_id, {PROFILE_COLUMNS}, record_seq,
       min(landed_at) OVER person AS first_landed_at, max(landed_at) OVER person AS last_landed_at,
       count(*) OVER person AS records
FROM customer_master WHERE user_id IS NOT NULL
WINDOW person AS (PARTITION BY user_id)
QUALIFY record_seq = max(record_seq) OVER person"""

ACTIVITY_DEDUP_MERGE = f"""
SELECT event_seq, batch_date, {EVENT_COLUMNS}, count(*) OVER copies AS deliveries
FROM cart_activity
WINDOW copies AS (PARTITION BY {EVENT_COLUMNS})
QUALIFY event_seq = min(event_seq) OVER copies"""

LAKE_INSIGHTS_JOB = f"""
WITH {RAW_EVENTS}, {RAW_CUSTOMERS},
cart_activity AS (FROM raw_events), customer_master AS (FROM raw_customers)
SELECT report, region, batch_date, activity_type, failure_reason, carts, abandoned_carts,
       abandoned_units, abandoned_value, abandoned_checkouts, abandonment_rate, avg_7d, is_peak,
       region_rank, failure_rank, failures, users, on_abandoned_carts
FROM (
    SELECT 'region' AS report, * FROM ({ABANDONMENT_BY_REGION})
    UNION ALL BY NAME SELECT 'day' AS report, * FROM ({ABANDONMENT_DAILY_TREND})
    UNION ALL BY NAME SELECT 'error' AS report, * FROM ({TOP_FAILURE_REASONS})
)"""

# The promo code ledger, excluding the randomly generated promo_code column.
SETTLED_OFFERS = f"""
WITH {DAILY_CARTS},
offers AS (
    SELECT batch_date, user_id, if(price_bucket = 'Bucket5', 5, 10) AS discount_percent,
           lead(batch_date) OVER (PARTITION BY user_id ORDER BY batch_date) AS next_date
    FROM totals SEMI JOIN customer_master USING (user_id) WHERE price_bucket <> 'Not_Eligible'
),
orders AS (
    SELECT *, (SELECT max(batch_date) FROM offers
               WHERE offers.user_id = e.user_id AND e.batch_date - offers.batch_date BETWEEN 1 AND 7
              ) AS offer_date
    FROM (FROM cart_activity WHERE {IS_PURCHASE}
          QUALIFY row_number() OVER (PARTITION BY {EVENT_COLUMNS} ORDER BY event_seq) = 1) e
),
redeeming AS (
    SELECT offer_date AS batch_date, user_id, event_seq AS order_seq,
           greatest(cart_total_amount, 0) AS amount
    FROM orders QUALIFY row_number() OVER (
        PARTITION BY user_id, offer_date ORDER BY orders.batch_date, event_ts, event_seq) = 1
)
SELECT batch_date, user_id, discount_percent,
       CASE WHEN order_seq IS NOT NULL THEN 'redeemed'
            WHEN next_date - batch_date < 7 THEN 'replaced'
            WHEN batch_date + 7 <= (SELECT max(batch_date) FROM cart_activity) THEN 'expired'
            ELSE 'open' END AS code_status,
       order_seq, round(amount * discount_percent * 0.01, 2)::DOUBLE AS discount
FROM offers LEFT JOIN redeeming USING (batch_date, user_id)"""
