"""DuckDB SQL reference implementations of the operator queries, used to verify Spark's results.

The fragments at the top express the cart rules with joins and ranks, independently of the Spark
implementation. The SQL in other packages builds on them.
"""

IS_CART_EVENT = "activity_type IN ('cart-add', 'cart-update', 'cart-remove')"
IS_PURCHASE = "activity_type = 'checkout' AND status = 'success'"
EVENT_DETAILS = """
    session_id, activity_type, status, login_method, logout_reason, failure_reason, product_id,
    product_name, category, quantity, cart_price, order_id, cart_total_amount, item_count,
    payment_method"""
EVENT_COLUMNS = f"event_ts, user_id, {EVENT_DETAILS}"
PROFILE_COLUMNS = (
    "name, user_email, phone_number, address, device_type, region, ip_address"
)

PROFILES = """
profiles AS (
    SELECT * FROM customer_master WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY record_seq DESC) = 1
)"""


def abandonment_ctes(
    events: str = "cart_activity", key: str = "batch_date, user_id"
) -> str:
    """Build the ``checkouts``, ``cart_events``, ``abandoned`` and ``flagged`` CTEs over ``events``."""
    return f"""
checkouts AS (
    SELECT {key}, max(event_ts) AS last_checkout_ts FROM {events}
    WHERE {IS_PURCHASE} AND user_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY {key}
),
cart_events AS (
    SELECT *, coalesce(last_checkout_ts IS NULL OR event_ts > last_checkout_ts, false) AS is_left
    FROM {events} LEFT JOIN checkouts USING ({key}) WHERE {IS_CART_EVENT}
),
abandoned AS (SELECT * FROM cart_events WHERE is_left),
flagged AS (
    SELECT * FROM abandoned
    UNION ALL
    SELECT * FROM cart_events ANTI JOIN abandoned USING ({key}, activity_type) WHERE NOT is_left
)"""


def effective_events_cte(
    events: str = "abandoned", key: str = "batch_date, user_id", name: str = "kept"
) -> str:
    """Build the CTE ``name`` with each cart line's latest reset in ``events`` and any later adds."""
    return f"""
{name} AS (
    SELECT * FROM {events} LEFT JOIN (
        SELECT {key}, product_id, event_seq AS reset_seq, event_ts AS reset_time,
               activity_type AS reset_action, quantity AS reset_qty
        FROM {events} WHERE activity_type <> 'cart-add' AND event_ts IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY {key}, product_id ORDER BY event_ts DESC, event_seq) = 1
    ) USING ({key}, product_id)
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL
      AND (reset_seq IS NULL OR event_seq = reset_seq
           OR (activity_type = 'cart-add' AND event_ts > reset_time))
)"""


def cart_totals_cte(
    events: str = "kept",
    key: str = "batch_date, user_id",
    name: str = "totals",
    price: str = "cart_price",
) -> str:
    """Build the CTE ``name`` with each cart's ``units``, exact value (``worth``), status and bucket."""
    return f"""
{name} AS (
    SELECT *, CASE WHEN units > 1 THEN 'Abandoned' ELSE 'Active' END AS cart_status,
           CASE WHEN units > 1 AND worth BETWEEN 1 AND 100 THEN 'Bucket5'
                WHEN units > 1 AND worth > 100 THEN 'Bucket10'
                ELSE 'Not_Eligible' END AS price_bucket
    FROM (SELECT {key}, coalesce(sum(quantity), 0)::BIGINT AS units,
                 coalesce(sum({price}), 0) AS worth
          FROM {events} GROUP BY {key})
)"""


DAILY_CARTS = f"{abandonment_ctes()}, {effective_events_cte()}, {cart_totals_cte()}"
TREND_CARTS = (
    f"{abandonment_ctes()}, {effective_events_cte('flagged')}, {cart_totals_cte()}"
)
OPEN_CARTS = f"{abandonment_ctes(key='user_id')}, {effective_events_cte(key='user_id')}, {cart_totals_cte(key='user_id')}"
DAILY_OFFERS = """
SELECT *, round(worth * CASE price_bucket WHEN 'Bucket5' THEN 0.05 ELSE 0.10 END, 2) AS cost
FROM totals WHERE price_bucket <> 'Not_Eligible'"""

LAST_SUCCESSFUL_CHECKOUTS = f"WITH {abandonment_ctes()} SELECT * FROM checkouts"

ABANDONED_CART_EVENTS = f"""
WITH {abandonment_ctes()} SELECT event_seq, batch_date, {EVENT_COLUMNS} FROM abandoned"""

FLAGGED_CART_EVENTS = f"""
WITH {abandonment_ctes()}
SELECT event_seq, batch_date, {EVENT_COLUMNS}, is_left AS abandoned FROM flagged"""

ALL_CART_EVENTS_FLAGGED = f"""
WITH {abandonment_ctes()}
SELECT event_seq, batch_date, {EVENT_COLUMNS}, is_left AS abandoned FROM cart_events"""

RANKED_CART_RESETS = """
SELECT event_seq, batch_date, user_id, product_id, event_ts, activity_type, quantity,
       row_number() OVER (PARTITION BY batch_date, user_id, product_id
                          ORDER BY event_ts DESC, event_seq) AS reset_rank
FROM cart_activity
WHERE activity_type IN ('cart-update', 'cart-remove')
  AND event_ts IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL"""

LATEST_CART_RESETS = f"""
SELECT batch_date, user_id, product_id, event_ts AS reset_time, activity_type AS reset_action,
       quantity AS reset_qty
FROM ({RANKED_CART_RESETS}) WHERE reset_rank = 1"""

KEPT_CART_EVENTS = f"""
WITH {DAILY_CARTS}
SELECT event_seq, batch_date, user_id, product_id, event_ts, activity_type, quantity, cart_price,
       coalesce(event_seq = reset_seq, false) AS sets_line
FROM kept"""

ABANDONED_CART_LINES = f"""
WITH {DAILY_CARTS}
SELECT batch_date, user_id, product_id, coalesce(sum(quantity), 0)::BIGINT AS final_quantity,
       coalesce(sum(cart_price), 0)::DOUBLE AS product_cart_price,
       reset_time, reset_action, reset_qty, last_checkout_ts
FROM kept GROUP BY ALL"""

SORTED_USER_TIMELINE = f"""
SELECT event_seq, batch_date, {EVENT_COLUMNS} FROM cart_activity
ORDER BY batch_date, user_id NULLS LAST, event_ts NULLS LAST, event_seq"""

SORTED_PRODUCT_TIMELINE = f"""
SELECT event_seq, batch_date, {EVENT_COLUMNS} FROM cart_activity WHERE {IS_CART_EVENT}
ORDER BY batch_date, user_id NULLS LAST, product_id NULLS LAST, event_ts NULLS LAST, event_seq"""

SESSIONIZE_EVENTS = f"""
WITH steps AS (
    SELECT event_seq, batch_date, user_id, row_number() OVER day AS step_no,
           lag(coalesce(activity_type = 'logout' OR ({IS_PURCHASE}), false), 1, true) OVER day
               OR coalesce(activity_type = 'login', false) AS starts
    FROM cart_activity WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
    WINDOW day AS (PARTITION BY batch_date, user_id ORDER BY event_ts, event_seq)
),
sessions AS (
    SELECT event_seq, step_no,
           sum(starts::INT) OVER (PARTITION BY batch_date, user_id ORDER BY step_no) AS session_no
    FROM steps
)
SELECT event_seq, batch_date, user_id, event_ts, activity_type, status, step_no,
       session_no::BIGINT AS session_no
FROM cart_activity LEFT JOIN sessions USING (event_seq)"""

CART_LINE_TIMELINE = f"""
WITH steps AS (
    SELECT *, row_number() OVER line AS step_no,
           sum((activity_type <> 'cart-add')::INT) OVER line AS resets
    FROM cart_activity
    WHERE {IS_CART_EVENT}
      AND event_ts IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL
    WINDOW line AS (PARTITION BY batch_date, user_id, product_id ORDER BY event_ts, event_seq)
),
levels AS (
    SELECT *, sum(coalesce(quantity, 0)) OVER (
        PARTITION BY batch_date, user_id, product_id, resets ORDER BY step_no
    )::BIGINT AS quantity_after
    FROM steps
)
SELECT event_seq, batch_date, user_id, product_id, event_ts, activity_type, step_no, quantity_after,
       quantity_after - lag(quantity_after, 1, 0) OVER (
           PARTITION BY batch_date, user_id, product_id ORDER BY step_no) AS quantity_change
FROM levels"""

CATALOG_ENRICHED_CART_EVENTS = f"""
SELECT event_seq, batch_date, user_id, e.product_id, quantity, cart_price,
       p.product_id IS NOT NULL AS in_catalog,
       CASE WHEN p.product_id IS NULL THEN e.product_name ELSE p.product_name END AS product_name,
       CASE WHEN p.product_id IS NULL THEN e.category ELSE p.category END AS category,
       price_per_unit, (cart_price - price_per_unit)::DOUBLE AS price_gap
FROM cart_activity e LEFT JOIN product_catalog p ON e.product_id = p.product_id
WHERE {IS_CART_EVENT}"""

NORMALIZE_DIMENSIONS = """
WITH prices AS (
    SELECT *, (abs(price_per_unit)::DECIMAL(30, 4) * 10000)::BIGINT AS fine FROM product_catalog
)
SELECT 'customer' AS dimension, user_id AS entity_id, record_seq,
       replace(address, chr(10), ', ') AS clean_text, NULL::DECIMAL(13, 2) AS clean_price
FROM customer_master
UNION ALL
SELECT 'product', product_id, NULL,
       array_to_string(
           [upper(word[1]) || lower(word[2:]) FOR word IN string_split(product_name, ' ')], ' '),
       (sign(price_per_unit) * ((fine + 49 + fine // 100 % 2) // 100) * 0.01)::DECIMAL(13, 2)
FROM prices"""
