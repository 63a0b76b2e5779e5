"""DuckDB SQL equivalents of the data quality checks, used in tests to verify the Spark results."""

from cartwake import schemas
from cartwake.operators.sql import (
    DAILY_CARTS,
    DAILY_OFFERS,
    EVENT_COLUMNS,
    IS_CART_EVENT,
    IS_PURCHASE,
    PROFILE_COLUMNS,
    abandonment_ctes,
    effective_events_cte,
    cart_totals_cte,
)
from cartwake.sources.sql import RAW_CUSTOMERS, RAW_EVENTS

VALIDATE_ACTIVITY = f"""
WITH checked AS (
    SELECT batch_date,
           event_ts IS NULL OR user_id IS NULL OR session_id IS NULL OR activity_type IS NULL
               OR status IS NULL AS missing_core,
           activity_type NOT IN {schemas.ACTIVITY_TYPES} AS bad_type,
           CASE WHEN activity_type = 'logout' THEN status <> 'success'
                WHEN activity_type = 'checkout'
                    THEN status NOT IN ('success', 'failed', 'abandoned')
                WHEN activity_type = 'login' OR {IS_CART_EVENT}
                    THEN status NOT IN ('success', 'failed') END AS bad_status,
           {IS_CART_EVENT} AND (product_id IS NULL OR quantity IS NULL OR cart_price IS NULL)
               AS missing_cart_field,
           {IS_CART_EVENT} AND (quantity > 5 OR quantity < (activity_type <> 'cart-remove')::INT)
               AS bad_quantity,
           {IS_CART_EVENT} AND (cart_price < 10 OR cart_price > 500) AS bad_price,
           {IS_PURCHASE} AND order_id IS NULL AS missing_order_id,
           status = 'failed' AND failure_reason IS NULL AS missing_reason,
           login_method NOT IN {schemas.LOGIN_METHODS}
               OR logout_reason NOT IN {schemas.LOGOUT_REASONS}
               OR failure_reason NOT IN {schemas.FAILURE_REASONS}
               OR category NOT IN {schemas.CATEGORIES}
               OR payment_method NOT IN {schemas.PAYMENT_METHODS} AS unlisted_value,
           row_number() OVER (PARTITION BY {EVENT_COLUMNS} ORDER BY event_seq) > 1 AS repeated_event
    FROM cart_activity
)
SELECT batch_date, rule, count(*) FILTER (broken) AS violations
FROM checked UNPIVOT INCLUDE NULLS (broken FOR rule IN (
    missing_core, bad_type, bad_status, missing_cart_field, bad_quantity, bad_price,
    missing_order_id, missing_reason, unlisted_value, repeated_event))
GROUP BY batch_date, rule"""

VALIDATE_REFERENCES = f"""
SELECT 'unknown_user' AS rule, count(user_id) AS violations
FROM cart_activity ANTI JOIN customer_master USING (user_id)
UNION ALL
SELECT 'unknown_product', count(product_id)
FROM cart_activity ANTI JOIN product_catalog USING (product_id)
UNION ALL
SELECT 'shared_session', count(session_id)
FROM (SELECT session_id FROM cart_activity GROUP BY 1 HAVING count(DISTINCT user_id) > 1)
UNION ALL
SELECT 'repeated_order', count(order_id)
FROM (SELECT order_id FROM cart_activity GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'incomplete_customer', count(*) FROM customer_master
WHERE len([field FOR field IN [user_id, {PROFILE_COLUMNS}] IF field <> '']) < 8
UNION ALL
SELECT 'bad_region', count(*) FROM customer_master WHERE region NOT IN {schemas.REGIONS}
UNION ALL
SELECT 'bad_device', count(*) FROM customer_master WHERE device_type NOT IN {schemas.DEVICE_TYPES}
UNION ALL
SELECT 'repeated_customer', count(user_id)
FROM (SELECT user_id FROM customer_master GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'conflicting_customer', count(user_id)
FROM (SELECT user_id FROM customer_master GROUP BY 1
      HAVING count(DISTINCT [{PROFILE_COLUMNS}]) > 1)"""

BATCH_RECEIPT_RECONCILIATION = """
WITH claims AS (
    SELECT 'activity' AS dataset, cart_log_path AS source_file, active_log_count AS claim
    FROM batch_receipts WHERE status_code = 200
    UNION ALL
    SELECT 'customers', customer_master_path, master_count
    FROM batch_receipts WHERE status_code = 200
),
mentions AS (
    SELECT *, true AS is_receipt FROM claims WHERE source_file IS NOT NULL
    UNION ALL SELECT 'activity', source_file, NULL, false FROM cart_activity
    UNION ALL SELECT 'customers', source_file, NULL, false FROM customer_master
)
SELECT dataset, source_file, max(claim) AS claimed_rows,
       count(*) FILTER (NOT is_receipt) AS landed_rows,
       CASE WHEN NOT bool_or(is_receipt) THEN 'no_receipt'
            WHEN claimed_rows IS NULL THEN 'no_claim'
            WHEN landed_rows = claimed_rows THEN 'ok'
            WHEN landed_rows = 0 THEN 'missing'
            WHEN landed_rows < claimed_rows THEN 'short' ELSE 'extra' END AS verdict
FROM mentions GROUP BY dataset, source_file"""

LATE_ARRIVAL_PROFILE = f"""
WITH uploads AS (
    SELECT cart_log_path AS source_file, min(sent_at) AS sent_at
    FROM batch_receipts WHERE status_code = 200 GROUP BY 1
)
SELECT batch_date, (batch_date - event_ts::DATE)::INT AS days_late, count(*) AS event_count,
       count(*) / sum(count(*)) OVER (PARTITION BY batch_date) AS day_share,
       count(*) FILTER ({IS_PURCHASE}) AS successful_checkouts,
       max(epoch_us(sent_at) - epoch_us(event_ts)) / 1e6 AS max_lag_seconds
FROM cart_activity LEFT JOIN uploads USING (source_file) GROUP BY 1, 2"""

OFFERS_CHANGED_BY_REDELIVERY = f"""
WITH firsts AS (
    SELECT * FROM cart_activity
    QUALIFY row_number() OVER (PARTITION BY {EVENT_COLUMNS} ORDER BY event_seq) = 1
),
sent AS (WITH {DAILY_CARTS} {DAILY_OFFERS}),
due AS (WITH {abandonment_ctes("firsts")}, {effective_events_cte()}, {cart_totals_cte()} {DAILY_OFFERS})
SELECT batch_date, user_id, coalesce(sent.price_bucket, 'Not_Eligible') AS price_bucket,
       coalesce(due.price_bucket, 'Not_Eligible') AS deduplicated_bucket,
       (coalesce(sent.cost, 0) - coalesce(due.cost, 0))::DOUBLE AS excess_discount
FROM sent FULL JOIN due USING (batch_date, user_id) WHERE sent.cost IS DISTINCT FROM due.cost"""

LAKE_FILE_AUDIT = rf"""
WITH {RAW_EVENTS}, {RAW_CUSTOMERS},
files AS (
    SELECT 'activity' AS dataset, source_file,
           try_strptime(regexp_extract(source_file, '^raw/([0-9]{{8}})/', 1), '%Y%m%d')::DATE
               AS day,
           day IS NULL AS is_stray,
           count(*) FILTER (readable) AS loaded_rows, count(*) FILTER (NOT readable) AS rejected
    FROM (SELECT DISTINCT source_file FROM raw_activity_lines)
    LEFT JOIN converted_lines USING (source_file) GROUP BY source_file
    UNION ALL
    SELECT 'customers', source_file, NULL, source_file NOT LIKE 'prod/%', count(record_seq),
           (count(record_seq) = 0 AND source_file IN (
               SELECT source_file FROM raw_files
               WHERE regexp_matches(file_text, '\S') AND json(doc) <> '[]'))::BIGINT
    FROM raw_customer_files LEFT JOIN raw_customers USING (source_file) GROUP BY source_file
)
SELECT dataset, source_file, day AS batch_date,
       CASE WHEN source_file LIKE '%/' THEN 'marker' WHEN is_stray THEN 'stray'
            WHEN loaded_rows + rejected = 0 THEN 'empty' WHEN loaded_rows = 0 THEN 'unreadable'
            WHEN rejected > 0 THEN 'partial' ELSE 'loaded' END AS outcome,
       loaded_rows, rejected
FROM files"""

RAW_SCHEMA_DRIFT = f"""
WITH {RAW_EVENTS}, {RAW_CUSTOMERS},
records AS (
    SELECT 'activity' AS dataset, batch_date, doc::JSON AS doc FROM raw_lines
    WHERE batch_date IS NOT NULL AND json_type(doc) = 'OBJECT'
    UNION ALL
    SELECT 'customers', landed_at::DATE, unnest(json_extract(doc, '$[*]'))
    FROM raw_files SEMI JOIN raw_customers USING (source_file)
),
fields AS (
    SELECT dataset, batch_date, count(*) OVER (PARTITION BY dataset, batch_date) AS of_day,
           unnest(json_keys(doc)) AS field_name, unnest(json_type(doc, '$.*')) AS kind
    FROM records
)
SELECT dataset, batch_date, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS records, count(*) / max(of_day) AS share,
       if(dataset = 'activity', field_name IN {tuple(schemas.EVENT_KEYS.values())},
          field_name IN {tuple(schemas.CUSTOMER_FIELDS)}) AS is_known,
       min(batch_date) OVER (PARTITION BY dataset, field_name, json_type) AS first_seen
FROM fields GROUP BY dataset, batch_date, field_name, json_type"""
