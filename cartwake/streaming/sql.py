"""Reference batch SQL for DuckDB, used by tests to verify the streaming jobs' final results."""

from cartwake.operators.sql import IS_CART_EVENT, IS_PURCHASE, OPEN_CARTS, PROFILES
from cartwake.plans.sql import RAW_OUTPUTS
from cartwake.sources.sql import RAW_EVENTS

STREAM_OPEN_CART_LINES = f"""
WITH {OPEN_CARTS}
SELECT user_id, product_id, coalesce(sum(quantity), 0)::BIGINT AS final_quantity,
       coalesce(sum(cart_price), 0)::DOUBLE AS product_cart_price, max(event_ts) AS last_event_ts
FROM kept GROUP BY user_id, product_id"""

STREAM_IDLE_CART_ALERTS = f"""
WITH steps AS (
    SELECT *, row_number() OVER history AS nth, event_ts + INTERVAL 30 MINUTE AS alert_at,
           {IS_CART_EVENT} AND coalesce(lead(event_ts) OVER history > alert_at, true) AS is_idle
    FROM cart_activity
    WHERE user_id IS NOT NULL AND event_ts IS NOT NULL AND ({IS_CART_EVENT} OR {IS_PURCHASE})
    WINDOW history AS (
        PARTITION BY user_id ORDER BY event_ts, activity_type = 'checkout', event_seq)
)
SELECT event_seq, user_id, session_id, alert_at,
       nth - lag(nth, 1, 0) OVER (PARTITION BY user_id ORDER BY nth) AS cart_events
FROM steps WHERE is_idle OR activity_type = 'checkout' QUALIFY is_idle"""

STREAM_VISIT_WINDOWS = f"""
WITH pauses AS (
    SELECT *, event_ts > lag(event_ts) OVER history + INTERVAL 30 MINUTE AS after_pause
    FROM cart_activity WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
    WINDOW history AS (PARTITION BY user_id ORDER BY event_ts)
),
visits AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY event_ts) AS visit
    FROM pauses
),
paid AS (
    SELECT *, max(event_ts) FILTER ({IS_PURCHASE}) OVER (PARTITION BY user_id, visit) AS paid_at
    FROM visits
)
SELECT user_id, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS event_count,
       count(*) FILTER ({IS_CART_EVENT}) AS cart_events,
       count(*) FILTER ({IS_CART_EVENT} AND (paid_at IS NULL OR paid_at < event_ts)) > 0
           AS left_cart
FROM paid GROUP BY user_id, visit"""

STREAM_ADD_TO_CHECKOUT = f"""
SELECT a.event_seq, a.session_id, a.product_id, a.event_ts AS added_at, c.event_seq AS checkout_seq,
       c.order_id, (epoch_us(c.event_ts) - epoch_us(a.event_ts)) / 1e6 AS seconds_to_checkout
FROM cart_activity a LEFT JOIN (SELECT * FROM cart_activity WHERE {IS_PURCHASE}) c
  ON c.session_id = a.session_id
 AND c.event_ts BETWEEN a.event_ts AND a.event_ts + INTERVAL 60 MINUTE
WHERE a.activity_type = 'cart-add' AND a.status = 'success'
  AND a.event_ts IS NOT NULL AND a.session_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY a.event_seq ORDER BY c.event_ts, c.event_seq) = 1"""

STREAM_FAILURE_WINDOWS = """
WITH windows AS (
    SELECT activity_type, status,
           time_bucket(INTERVAL 15 MINUTE, event_ts) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM cart_activity WHERE event_ts IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 60 MINUTE AS window_end, activity_type,
       count(*) AS event_count, count(*) FILTER (status = 'failed') AS failures,
       failures / event_count AS failure_rate
FROM windows GROUP BY window_start, activity_type HAVING failures > 0"""

STREAM_REGION_ORDERS = f"""
WITH {PROFILES},
orders AS (
    SELECT * FROM cart_activity
    WHERE {IS_PURCHASE} AND event_ts IS NOT NULL AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_seq) = 1
)
SELECT event_ts::DATE AS order_date, region, payment_method, count(*) AS order_count,
       coalesce(sum(cart_total_amount), 0)::DOUBLE AS revenue,
       coalesce(sum(item_count), 0)::BIGINT AS units
FROM orders LEFT JOIN profiles USING (user_id) GROUP BY 1, 2, 3"""

STREAM_RAW_INGEST = f"""
WITH {RAW_EVENTS}
SELECT source_file, batch_date, count(*) FILTER (readable) AS loaded_rows,
       count(*) FILTER (NOT readable) AS quarantined_rows,
       min(event_ts) FILTER (readable) AS first_event_ts,
       max(event_ts) FILTER (readable) AS last_event_ts,
       coalesce(sum(quantity) FILTER (readable), 0)::BIGINT AS loaded_units
FROM converted_lines GROUP BY source_file, batch_date"""

STREAM_LATE_FILE_REFRESH = f"""
WITH {RAW_OUTPUTS},
promo AS (
    SELECT batch_date, user_id, total_quantity, total_cart_price, price_bucket, count(*) AS stored
    FROM segments GROUP BY ALL
),
trend AS (
    SELECT batch_date, user_id, total_quantity, total_cart_price, count(*) AS stored
    FROM enriched GROUP BY ALL
)
SELECT batch_date, user_id, coalesce(promo.stored, 0) AS segment_rows,
       coalesce(trend.stored, 0) AS enriched_rows, promo.total_quantity AS promo_quantity,
       promo.total_cart_price AS promo_value, price_bucket, trend.total_quantity AS trend_quantity,
       trend.total_cart_price AS trend_value
FROM promo FULL JOIN trend USING (batch_date, user_id)"""
