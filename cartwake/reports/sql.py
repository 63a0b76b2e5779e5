"""DuckDB SQL reference implementations of the reports, used in tests to verify Spark results."""

from cartwake.operators.sql import (
    DAILY_CARTS,
    DAILY_OFFERS,
    EVENT_COLUMNS,
    IS_CART_EVENT,
    IS_PURCHASE,
    OPEN_CARTS,
    PROFILE_COLUMNS,
    PROFILES,
    abandonment_ctes,
    effective_events_cte,
    cart_totals_cte,
)

_LAST_DAY = "(SELECT max(batch_date) FROM cart_activity)"

USER_DAYS = f"""
{DAILY_CARTS},
abandoned_days AS (
    SELECT batch_date, user_id, count(*) AS abandoned_events, max(event_ts) AS last_cart_ts
    FROM abandoned WHERE user_id IS NOT NULL GROUP BY ALL
),
purchases AS (SELECT * FROM cart_activity WHERE {IS_PURCHASE}),
user_days AS (
    SELECT batch_date, user_id, has_cart, walked_away, abandoned_events IS NOT NULL AS is_left,
           coalesce(units, 0) AS units, coalesce(worth, 0) AS worth
    FROM (SELECT batch_date, user_id, count(*) FILTER ({IS_CART_EVENT}) > 0 AS has_cart,
                 count(*) FILTER (activity_type = 'checkout' AND status = 'abandoned')
                     AS walked_away
          FROM cart_activity WHERE user_id IS NOT NULL GROUP BY ALL)
    LEFT JOIN abandoned_days USING (batch_date, user_id)
    LEFT JOIN totals USING (batch_date, user_id)
)"""

_ABANDONMENT_AGGREGATES = """
    count(*) FILTER (is_left) AS abandoned_carts,
    coalesce(sum(units), 0)::BIGINT AS abandoned_units,
    coalesce(sum(worth), 0)::DOUBLE AS abandoned_value,
    coalesce(sum(walked_away), 0)::BIGINT AS abandoned_checkouts"""

_DEDUPLICATED_EVENTS = f"""
first_deliveries AS (
    SELECT * FROM cart_activity WHERE event_ts IS NOT NULL AND user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {EVENT_COLUMNS} ORDER BY event_seq) = 1
)"""

ABANDONMENT_BY_REGION = f"""
WITH {USER_DAYS}, {PROFILES}
SELECT *, rank() OVER (ORDER BY abandoned_carts DESC)::INT AS region_rank
FROM (SELECT region, {_ABANDONMENT_AGGREGATES} FROM user_days JOIN profiles USING (user_id) GROUP BY region)"""

ABANDONMENT_DAILY_TREND = f"""
WITH {USER_DAYS},
days AS (
    SELECT batch_date, count(*) FILTER (has_cart) AS carts, {_ABANDONMENT_AGGREGATES}
    FROM (SELECT DISTINCT batch_date FROM cart_activity) LEFT JOIN user_days USING (batch_date)
    GROUP BY batch_date
)
SELECT *, abandoned_carts / nullif(carts, 0) AS abandonment_rate,
       (SELECT avg(abandoned_carts) FROM days w
        WHERE w.batch_date BETWEEN days.batch_date - 6 AND days.batch_date) AS avg_7d,
       abandoned_carts = (SELECT max(abandoned_carts) FROM days) AS is_peak
FROM days"""

TOP_FAILURE_REASONS = f"""
WITH {USER_DAYS}
SELECT row_number() OVER (
           ORDER BY count(*) DESC, activity_type NULLS LAST, failure_reason NULLS LAST
       )::INT AS failure_rank,
       activity_type, failure_reason, count(*) AS failures, count(DISTINCT user_id) AS users,
       count(abandoned_events) AS on_abandoned_carts
FROM cart_activity LEFT JOIN abandoned_days USING (batch_date, user_id)
WHERE status = 'failed' GROUP BY activity_type, failure_reason QUALIFY failure_rank <= 10"""

ACTIVITY_MIX = """
SELECT activity_type, status, count(*) AS event_count,
       sum(count(*)) OVER of_type / sum(count(*)) OVER () AS type_share,
       count(*) / sum(count(*)) OVER of_type AS status_rate
FROM cart_activity GROUP BY activity_type, status WINDOW of_type AS (PARTITION BY activity_type)"""

ABANDONMENT_DASHBOARD_CUBE = f"""
WITH {USER_DAYS}, {PROFILES}
SELECT grouping(batch_date, region, device_type)::INT AS grouping_level,
       batch_date, region, device_type, count(*) AS carts, count(DISTINCT user_id) AS shoppers,
       count(*) FILTER (is_left) AS abandoned_carts, sum(worth)::DOUBLE AS abandoned_value
FROM user_days JOIN profiles USING (user_id) WHERE has_cart
GROUP BY CUBE (batch_date, region, device_type) HAVING count(*) > 0"""

TOP_ABANDONED_PRODUCTS = f"""
WITH {DAILY_CARTS},
lines AS (
    SELECT product_id, sum(quantity) AS units, coalesce(sum(cart_price), 0) AS worth
    FROM kept GROUP BY batch_date, user_id, product_id HAVING units > 0
)
SELECT category,
       row_number() OVER (
           PARTITION BY category ORDER BY count(*) DESC, sum(units) DESC, product_id
       )::INT AS product_rank,
       product_id, count(*) AS abandoned_carts, sum(units)::BIGINT AS abandoned_units,
       sum(worth)::DOUBLE AS abandoned_value
FROM lines LEFT JOIN product_catalog USING (product_id)
GROUP BY category, product_id QUALIFY product_rank <= 10"""

LAST_ERROR_BEFORE_ABANDONMENT = f"""
WITH {USER_DAYS},
errors AS (
    SELECT * FROM cart_activity LEFT JOIN checkouts USING (batch_date, user_id)
    WHERE status = 'failed' AND event_ts IS NOT NULL
      AND (last_checkout_ts IS NULL OR event_ts > last_checkout_ts)
    QUALIFY row_number() OVER (
        PARTITION BY batch_date, user_id ORDER BY event_ts DESC, event_seq DESC) = 1
)
SELECT event_seq IS NOT NULL AS had_error, activity_type, failure_reason, count(*) AS carts,
       count(*) / sum(count(*)) OVER () AS cart_share, sum(worth)::DOUBLE AS lost_value
FROM user_days LEFT JOIN errors USING (batch_date, user_id) WHERE is_left GROUP BY 1, 2, 3"""

ABANDONMENT_HOUR_OF_WEEK = f"""
WITH {DAILY_CARTS},
carts AS (
    SELECT isodow(max(event_ts)) AS weekday, hour(max(event_ts)) AS hour_of_day,
           bool_or(is_left) AS is_left
    FROM cart_events WHERE user_id IS NOT NULL GROUP BY batch_date, user_id
),
week AS (SELECT range // 24 + 1 AS weekday, range % 24 AS hour_of_day FROM range(168))
SELECT weekday::INT AS weekday, hour_of_day::INT AS hour_of_day, count(is_left) AS carts,
       count(*) FILTER (is_left) AS abandoned_carts, avg(is_left::INT) AS abandonment_rate
FROM week LEFT JOIN carts USING (weekday, hour_of_day) GROUP BY 1, 2"""

REPEAT_ABANDONER_STREAKS = f"""
WITH {USER_DAYS},
breaks AS (
    SELECT *, coalesce(batch_date - lag(batch_date) OVER days > 1, true)::INT AS starts
    FROM abandoned_days WINDOW days AS (PARTITION BY user_id ORDER BY batch_date)
),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY batch_date) AS run FROM breaks)
SELECT user_id, min(batch_date) AS first_date, max(batch_date) AS last_date,
       count(*)::INT AS streak_days, sum(abandoned_events)::BIGINT AS abandoned_events,
       max(batch_date) = {_LAST_DAY} AS is_current
FROM runs GROUP BY user_id, run HAVING count(*) >= 2"""

CART_RECOVERY_BY_BUCKET = f"""
WITH {USER_DAYS},
carts AS (
    SELECT *, EXISTS (SELECT 1 FROM purchases p WHERE p.user_id = t.user_id
                      AND p.batch_date - t.batch_date BETWEEN 1 AND 7) AS recovered
    FROM totals t WHERE batch_date <= {_LAST_DAY} - 7
)
SELECT batch_date, price_bucket, count(*) AS carts, count(*) FILTER (recovered) AS recovered_carts,
       avg(recovered::INT) AS recovery_rate,
       coalesce(sum(worth) FILTER (recovered), 0)::DOUBLE AS recovered_value
FROM carts GROUP BY ALL"""

CART_RECOVERY_CURVE = f"""
WITH {USER_DAYS},
carts AS (
    SELECT batch_date, (SELECT min(batch_date) FROM purchases p
                        WHERE p.user_id = a.user_id AND p.batch_date > a.batch_date) AS bought_on
    FROM abandoned_days a WHERE batch_date < {_LAST_DAY}
),
waits AS (
    SELECT wait_days, sum(count(*)) OVER (ORDER BY wait_days DESC)::BIGINT AS at_risk,
           count(bought_on) AS recovered, count(*) - count(bought_on) AS censored
    FROM (SELECT *, (coalesce(bought_on, {_LAST_DAY}) - batch_date)::INT AS wait_days FROM carts)
    GROUP BY wait_days
)
SELECT *, product(1 - recovered / at_risk) OVER (ORDER BY wait_days) AS still_open FROM waits"""

PROMOTION_DISCOUNT_EXPOSURE = f"""
WITH {DAILY_CARTS},
offers AS (SELECT * FROM ({DAILY_OFFERS}) SEMI JOIN customer_master USING (user_id))
SELECT batch_date, price_bucket, count(*) AS offers, sum(worth)::DOUBLE AS cart_value,
       sum(cost)::DOUBLE AS discount,
       sum(sum(cost)) OVER (PARTITION BY price_bucket ORDER BY batch_date)::DOUBLE
           AS running_discount
FROM offers GROUP BY batch_date, price_bucket"""

PROMOTION_SEND_LIST = f"""
WITH {USER_DAYS}, {PROFILES},
latest AS (SELECT * FROM totals QUALIFY batch_date = max(batch_date) OVER (PARTITION BY user_id))
SELECT lower(trim(user_email, ' ')) AS email, user_id, batch_date, worth::DOUBLE AS cart_value,
       CASE WHEN worth <= 100 THEN 5 ELSE 10 END AS discount_percent
FROM latest JOIN profiles USING (user_id)
WHERE units > 1 AND worth >= 1 AND contains(user_email, '@')
  AND NOT EXISTS (SELECT 1 FROM purchases p
                  WHERE p.user_id = latest.user_id AND p.batch_date > latest.batch_date)
QUALIFY row_number() OVER (PARTITION BY email ORDER BY worth DESC, user_id) = 1"""

PROMOTION_COOLDOWN_SCHEDULE = f"""
WITH RECURSIVE {DAILY_CARTS},
offers AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY batch_date) AS nth
    FROM totals WHERE price_bucket <> 'Not_Eligible'
),
decided AS (
    SELECT batch_date, user_id, price_bucket, true AS is_sent, NULL::DATE AS previous_sent_date, nth
    FROM offers WHERE nth = 1
    UNION ALL
    SELECT o.batch_date, o.user_id, o.price_bucket,
           o.batch_date - if(d.is_sent, d.batch_date, d.previous_sent_date) >= 7,
           if(d.is_sent, d.batch_date, d.previous_sent_date), o.nth
    FROM decided d JOIN offers o ON o.user_id = d.user_id AND o.nth = d.nth + 1
)
SELECT * EXCLUDE (nth) FROM decided"""

PRICE_DROP_ALERTS = f"""
WITH {OPEN_CARTS},
lines AS (
    SELECT user_id, product_id, sum(quantity)::BIGINT AS units, max(cart_price) AS seen_price
    FROM kept GROUP BY ALL
)
SELECT user_id, product_id, units, seen_price, price_per_unit AS current_price,
       (units * (seen_price - price_per_unit))::DOUBLE AS saving
FROM lines JOIN product_catalog USING (product_id)
WHERE units > 0 AND price_per_unit > 0 AND price_per_unit <= 0.9 * seen_price"""

CARTS_CLEARED_IN_OTHER_FOLDER = f"""
WITH {USER_DAYS}
SELECT a.batch_date, a.user_id, last_cart_ts, event_seq AS checkout_seq, event_ts AS checkout_ts,
       p.batch_date AS checkout_batch_date
FROM abandoned_days a JOIN purchases p ON p.user_id = a.user_id AND p.batch_date <> a.batch_date
 AND event_ts BETWEEN last_cart_ts AND last_cart_ts + INTERVAL 60 MINUTE
QUALIFY row_number() OVER (PARTITION BY a.batch_date, a.user_id ORDER BY event_ts, event_seq) = 1"""

SESSION_SUMMARY = f"""
WITH exits AS (
    SELECT session_id, activity_type AS exit_type FROM cart_activity WHERE event_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY event_ts DESC, event_seq DESC) = 1
)
SELECT session_id, min(user_id) AS user_id, min(event_ts) AS started_at, max(event_ts) AS ended_at,
       count(*) AS event_count, count(*) FILTER ({IS_CART_EVENT}) AS cart_events,
       count(DISTINCT product_id) FILTER ({IS_CART_EVENT}) AS products,
       count(*) FILTER (status = 'failed') AS failures,
       CASE WHEN bool_or({IS_PURCHASE}) THEN 'ordered'
            WHEN bool_or(activity_type = 'checkout') THEN 'checkout_lost'
            WHEN bool_or({IS_CART_EVENT}) THEN 'cart_only' ELSE 'no_cart' END AS outcome,
       exit_type
FROM cart_activity LEFT JOIN exits USING (session_id)
WHERE session_id IS NOT NULL GROUP BY session_id, exit_type"""

SESSION_FUNNEL = f"""
WITH {PROFILES},
steps AS (
    SELECT *, min(event_ts) FILTER (activity_type = 'cart-add' AND status = 'success')
                  OVER (PARTITION BY user_id, session_id) AS added_at
    FROM cart_activity WHERE event_ts IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL
),
visits AS (
    SELECT user_id, min(event_ts)::DATE AS start_date, count(added_at) > 0 AS has_added,
           bool_or(activity_type = 'checkout' AND event_ts >= added_at) AS has_attempted,
           bool_or({IS_PURCHASE} AND event_ts >= added_at) AS has_ordered
    FROM steps GROUP BY user_id, session_id
)
SELECT start_date, device_type, count(*) AS sessions, count(*) FILTER (has_added) AS added,
       count(*) FILTER (has_attempted) AS attempted, count(*) FILTER (has_ordered) AS ordered,
       ordered / nullif(added, 0) AS conversion
FROM visits LEFT JOIN profiles USING (user_id) GROUP BY start_date, device_type"""

CHECKOUT_RETRY_OUTCOMES = f"""
WITH {_DEDUPLICATED_EVENTS},
attempts AS (
    SELECT *, lead(status) OVER history AS next_status,
           lead(payment_method) OVER history AS next_method,
           epoch_us(lead(event_ts) OVER history) - epoch_us(event_ts) AS micros,
           micros <= 1800 * 1000000 AS is_retried
    FROM first_deliveries WHERE activity_type = 'checkout'
    WINDOW history AS (PARTITION BY user_id ORDER BY event_ts, event_seq)
)
SELECT payment_method, failure_reason, count(*) AS failures,
       count(*) FILTER (is_retried) AS retried,
       count(*) FILTER (is_retried AND next_status = 'success') AS retry_succeeded,
       count(*) FILTER (is_retried AND next_method IS DISTINCT FROM payment_method) AS switched,
       avg(micros) FILTER (is_retried) / 1e6 AS avg_retry_seconds
FROM attempts WHERE status = 'failed' GROUP BY ALL"""

_PURCHASED_EVENTS = f"""
{_DEDUPLICATED_EVENTS},
orders AS (SELECT * FROM first_deliveries WHERE {IS_PURCHASE}),
bought AS (
    SELECT e.*, checkout_seq
    FROM (SELECT * FROM first_deliveries WHERE {IS_CART_EVENT} AND status = 'success') e
    ASOF JOIN (SELECT user_id, event_ts, min(event_seq) AS checkout_seq FROM orders GROUP BY ALL) o
      ON e.user_id = o.user_id AND e.event_ts <= o.event_ts
)"""

CHECKOUT_CART_RECONCILIATION = f"""
WITH {_PURCHASED_EVENTS},
{effective_events_cte("bought", key="checkout_seq")},
{cart_totals_cte(key="checkout_seq", price="quantity * cart_price")}
SELECT event_seq, user_id, order_id, item_count, cart_total_amount,
       coalesce(units, 0) AS rebuilt_units, coalesce(worth, 0)::DOUBLE AS rebuilt_amount,
       (cart_total_amount - coalesce(worth, 0))::DOUBLE AS amount_gap,
       coalesce(amount_gap = 0 AND item_count = rebuilt_units, false) AS is_match
FROM orders LEFT JOIN totals ON checkout_seq = event_seq"""

FAILURE_SPIKE_ALERTS = """
WITH hours AS (
    SELECT date_trunc('hour', event_ts) AS hour_start, count(*) AS attempts,
           count(*) FILTER (status = 'failed') AS failures
    FROM cart_activity WHERE activity_type = 'checkout' AND event_ts IS NOT NULL GROUP BY 1
)
SELECT h.hour_start, h.attempts, h.failures, h.failures / h.attempts AS failure_rate,
       sum(b.failures) / sum(b.attempts) AS baseline_rate,
       coalesce(h.failures >= 3
                AND h.failures * sum(b.attempts) > 2 * sum(b.failures) * h.attempts,
                false) AS is_spike
FROM hours h LEFT JOIN hours b
  ON b.hour_start >= h.hour_start - INTERVAL 24 HOUR AND b.hour_start < h.hour_start
GROUP BY h.hour_start, h.attempts, h.failures"""

OUT_OF_STOCK_LOST_DEMAND = """
WITH misses AS (
    SELECT *, event_ts > lag(event_ts) OVER shelf + INTERVAL 24 HOUR AS after_gap
    FROM cart_activity
    WHERE activity_type IN ('cart-add', 'cart-update') AND status = 'failed'
      AND failure_reason = 'out_of_stock' AND event_ts IS NOT NULL AND product_id IS NOT NULL
    WINDOW shelf AS (PARTITION BY product_id ORDER BY event_ts)
),
episodes AS (
    SELECT product_id, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS failures,
           count(DISTINCT user_id) AS users, coalesce(sum(quantity), 0)::BIGINT AS lost_units,
           coalesce(sum(quantity * cart_price), 0)::DOUBLE AS lost_value
    FROM (SELECT *, count(*) FILTER (after_gap)
                        OVER (PARTITION BY product_id ORDER BY event_ts) AS episode FROM misses)
    GROUP BY product_id, episode
)
SELECT *, (SELECT min(event_ts) FROM cart_activity a
           WHERE a.product_id = episodes.product_id AND event_ts > ended_at
             AND activity_type = 'cart-add' AND status = 'success') AS back_at
FROM episodes"""

SUSPICIOUS_ACCOUNT_DAYS = """
WITH spans AS (
    SELECT batch_date, user_id,
           count(*) OVER (day RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS in_minute,
           count(*) FILTER (activity_type = 'login' AND status = 'failed')
               OVER (day RANGE BETWEEN CURRENT ROW AND 599999999 FOLLOWING) AS logins
    FROM cart_activity WHERE event_ts IS NOT NULL AND user_id IS NOT NULL
    WINDOW day AS (PARTITION BY batch_date, user_id ORDER BY epoch_us(event_ts))
)
SELECT batch_date, user_id, count(*) AS event_count, max(in_minute) AS peak_events_1m,
       max(logins) AS peak_failed_logins_10m, max(in_minute) >= 20 AS is_rapid,
       max(logins) >= 5 AS is_login_burst
FROM spans GROUP BY batch_date, user_id HAVING is_rapid OR is_login_burst"""

WEEKLY_COHORT_RETENTION = f"""
WITH {USER_DAYS},
members AS (
    SELECT user_id, cohort_week, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM (SELECT user_id, date_trunc('week', min(batch_date))::DATE AS cohort_week
          FROM user_days GROUP BY user_id)
)
SELECT cohort_week, ((batch_date - cohort_week) // 7)::INT AS week_no, cohort_size,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER ({IS_PURCHASE}) AS buyers,
       count(DISTINCT user_id) FILTER (abandoned_events > 0) AS abandoners,
       active_users / cohort_size AS retention
FROM cart_activity JOIN members USING (user_id)
LEFT JOIN abandoned_days USING (batch_date, user_id) GROUP BY 1, 2, 3"""

CUSTOMER_VALUE_PROFILE = f"""
WITH orders AS (
    SELECT * FROM cart_activity WHERE {IS_PURCHASE} AND user_id IS NOT NULL AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_seq) = 1
),
buyers AS (
    SELECT user_id, ({_LAST_DAY} - max(batch_date))::INT AS recency_days, count(*) AS order_count,
           coalesce(sum(cart_total_amount), 0) AS paid, count(*) OVER () AS n
    FROM orders GROUP BY user_id
)
SELECT user_id, recency_days, order_count, paid::DOUBLE AS spend,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // n)::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY paid) - 1) // n)::INT AS spend_score
FROM buyers"""

CUSTOMER_PROFILE_HISTORY = f"""
WITH starts AS (
    SELECT * FROM customer_master WHERE user_id IS NOT NULL
    QUALIFY [{PROFILE_COLUMNS}] IS DISTINCT FROM
            lag([{PROFILE_COLUMNS}]) OVER (PARTITION BY user_id ORDER BY landed_at, record_seq)
),
versions AS (
    SELECT user_id, {PROFILE_COLUMNS}, row_number() OVER history::INT AS version_no,
           landed_at AS valid_from, lead(landed_at) OVER history AS valid_to
    FROM starts WINDOW history AS (PARTITION BY user_id ORDER BY landed_at, record_seq)
)
SELECT *, (SELECT count(event_ts) FROM cart_activity e
           WHERE e.user_id = v.user_id AND (version_no = 1 OR event_ts >= valid_from)
             AND (valid_to IS NULL OR event_ts < valid_to)) AS event_count
FROM versions v"""

BUCKET_LIMIT_SWEEP = f"""
WITH {DAILY_CARTS},
tried AS (
    SELECT *, unnest([50, 75, 100, 150, 200, 300, 500]) AS bucket_limit FROM ({DAILY_OFFERS})
),
priced AS (
    SELECT *, round(worth * CASE WHEN worth > bucket_limit THEN 0.10 ELSE 0.05 END, 2) AS new_cost
    FROM tried
)
SELECT bucket_limit, count(*) FILTER (worth <= bucket_limit) AS bucket5_offers,
       count(*) FILTER (worth > bucket_limit) AS bucket10_offers, sum(new_cost)::DOUBLE AS discount,
       (sum(new_cost) - sum(cost))::DOUBLE AS discount_change
FROM priced GROUP BY bucket_limit"""

REMINDER_DELAY_SWEEP = f"""
WITH steps AS (
    SELECT *, lead(event_ts) OVER (
        PARTITION BY user_id ORDER BY event_ts, activity_type = 'checkout', event_seq) AS next_ts
    FROM cart_activity
    WHERE user_id IS NOT NULL AND event_ts IS NOT NULL AND ({IS_CART_EVENT} OR {IS_PURCHASE})
),
tried AS (
    SELECT *, unnest([1, 5, 15, 30, 60, 240, 1440]) AS delay_minutes
    FROM steps WHERE {IS_CART_EVENT}
)
SELECT delay_minutes, count(*) AS reminders,
       count(*) FILTER (next_ts <= event_ts + to_minutes(delay_minutes + 60)) AS needless,
       needless / reminders AS needless_share
FROM tried WHERE next_ts IS NULL OR next_ts > event_ts + to_minutes(delay_minutes)
GROUP BY delay_minutes"""

_FLAGGED_ADDS = f"""
{abandonment_ctes()},
adds AS (
    SELECT * FROM cart_events
    WHERE activity_type = 'cart-add' AND status = 'success' AND user_id IS NOT NULL
)"""

ABANDONMENT_BY_CATEGORY_AND_PRICE = f"""
WITH {_FLAGGED_ADDS}
SELECT category,
       list_max([low FOR low IN [0, 25, 50, 100, 250] IF low <= cart_price]) AS price_from,
       count(*) AS adds, count(*) FILTER (is_left) AS abandoned_adds,
       avg(is_left::INT) AS abandonment_rate,
       coalesce(sum(quantity * cart_price) FILTER (is_left), 0)::DOUBLE AS abandoned_value
FROM adds GROUP BY 1, 2"""

ABANDONED_PRODUCT_RECOVERY = f"""
WITH successes AS (SELECT * FROM cart_activity WHERE status = 'success'),
{abandonment_ctes("successes")}, {effective_events_cte()},
{_PURCHASED_EVENTS}, {effective_events_cte("bought", key="checkout_seq", name="paid")},
left_behind AS (
    SELECT batch_date, user_id, product_id FROM kept GROUP BY ALL HAVING sum(quantity) > 0
),
sold AS (
    SELECT orders.batch_date, paid.user_id, paid.product_id, checkout_seq
    FROM paid JOIN orders ON checkout_seq = orders.event_seq
    GROUP BY ALL HAVING sum(paid.quantity) > 0
),
waits AS (
    SELECT a.product_id, min(b.batch_date - a.batch_date) AS wait
    FROM left_behind a LEFT JOIN sold b
      ON a.user_id = b.user_id AND a.product_id = b.product_id
     AND b.batch_date - a.batch_date BETWEEN 1 AND 7
    WHERE a.batch_date + 7 <= {_LAST_DAY}
    GROUP BY a.batch_date, a.user_id, a.product_id
)
SELECT product_id, count(*) AS times_abandoned, count(wait) AS times_recovered,
       count(wait) / count(*) AS recovery_rate, avg(wait) AS avg_wait_days
FROM waits GROUP BY product_id"""

PRODUCT_SUBSTITUTES = """
WITH switches AS (
    SELECT a.product_id, b.product_id AS substitute_id, a.status
    FROM cart_activity a JOIN cart_activity b
      ON a.session_id = b.session_id
     AND b.event_ts BETWEEN a.event_ts AND a.event_ts + INTERVAL 10 MINUTE
     AND (b.event_ts > a.event_ts OR b.event_seq > a.event_seq)
    WHERE b.activity_type = 'cart-add' AND b.status = 'success' AND b.product_id IS NOT NULL
      AND (a.activity_type = 'cart-remove' AND a.status = 'success'
           OR a.activity_type IN ('cart-add', 'cart-update') AND a.status = 'failed'
              AND a.failure_reason = 'out_of_stock')
    QUALIFY row_number() OVER (PARTITION BY a.event_seq ORDER BY b.event_ts, b.event_seq) = 1
)
SELECT product_id, substitute_id, count(*) AS switches,
       count(*) FILTER (status = 'failed') AS after_stockout,
       row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, substitute_id)::INT
           AS substitute_rank
FROM switches WHERE product_id <> substitute_id
GROUP BY product_id, substitute_id QUALIFY substitute_rank <= 3"""
