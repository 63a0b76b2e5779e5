"""DuckDB SQL equivalents of the source queries, used in tests to validate Spark's results."""

from cartwake.operators.sql import EVENT_COLUMNS, PROFILE_COLUMNS
from cartwake.schemas import CUSTOMER_FIELDS, EVENT_FIELDS, TEXT


def _json_extract_sql(json_column: str, fields: list[str]) -> str:
    return ", ".join(
        f"json_extract_string({json_column}, '$.{name}') AS {name}" for name in fields
    )


_EVENT_STRING_FIELDS = [
    name for name, data_type in EVENT_FIELDS.items() if data_type == TEXT
]

RAW_EVENTS = rf"""
raw_lines AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY source_file, line_no) AS event_seq, source_file,
           try_strptime(regexp_extract(source_file, '^raw/([0-9]{{8}})/', 1), '%Y%m%d')::DATE
               AS batch_date,
           CASE WHEN json_valid(line_text) THEN line_text ELSE 'null' END AS doc
    FROM raw_activity_lines WHERE regexp_matches(line_text, '\S')
),
converted_lines AS (
    SELECT event_seq, batch_date, source_file, {_json_extract_sql("doc", _EVENT_STRING_FIELDS)},
           json_extract_string(doc, '$.timestamp') AS time_text,
           json_extract_string(doc, '$.quantity') AS quantity_text,
           json_extract_string(doc, '$.cart_price') AS price_text,
           json_extract_string(doc, '$.cart_total_amount') AS amount_text,
           json_extract_string(doc, '$.item_count') AS count_text,
           TRY_CAST(time_text AS TIMESTAMP) AS event_ts,
           TRY_CAST(quantity_text AS BIGINT) AS quantity,
           TRY_CAST(price_text AS DECIMAL(12, 2)) AS cart_price,
           TRY_CAST(amount_text AS DECIMAL(12, 2)) AS cart_total_amount,
           TRY_CAST(count_text AS BIGINT) AS item_count,
           json_type(doc) = 'OBJECT'
               AND (time_text IS NULL) = (event_ts IS NULL)
               AND (quantity_text IS NULL) = (quantity IS NULL)
               AND (price_text IS NULL) = (cart_price IS NULL)
               AND (amount_text IS NULL) = (cart_total_amount IS NULL)
               AND (count_text IS NULL) = (item_count IS NULL) AS readable
    FROM raw_lines WHERE batch_date IS NOT NULL
),
raw_events AS (
    SELECT event_seq, batch_date, source_file, {EVENT_COLUMNS} FROM converted_lines WHERE readable
)"""

RAW_CUSTOMERS = f"""
raw_files AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(file_text) THEN file_text ELSE 'null' END AS doc
    FROM raw_customer_files WHERE source_file LIKE 'prod/%' AND source_file NOT LIKE '%/'
),
raw_customers AS (
    SELECT source_file, {_json_extract_sql("record", list(CUSTOMER_FIELDS))},
           row_number() OVER (ORDER BY landed_at, source_file, place) AS record_seq
    FROM (SELECT source_file, landed_at, unnest(json_extract(doc, '$[*]')) AS record,
                 unnest(range(json_array_length(doc)::BIGINT)) AS place
          FROM raw_files WHERE json_type(doc) = 'ARRAY')
    QUALIFY bool_and(coalesce(json_type(record) = 'OBJECT', false)) OVER (PARTITION BY source_file)
)"""

LOAD_ACTIVITY_FILES = f"WITH {RAW_EVENTS} SELECT * EXCLUDE (event_seq) FROM raw_events"

LOAD_CUSTOMER_FILES = (
    f"WITH {RAW_CUSTOMERS} SELECT * EXCLUDE (record_seq) FROM raw_customers"
)

LAND_ACTIVITY_BATCHES = f"SELECT batch_date, {EVENT_COLUMNS} FROM cart_activity"

LAND_CUSTOMER_BATCHES = f"SELECT user_id, {PROFILE_COLUMNS} FROM customer_master"

BATCH_UPLOAD_JOB = """
WITH logs AS (
    SELECT batch_date, batch_no, count(*) AS n_events, min(event_ts) AS first_event_ts,
           max(event_ts) AS last_event_ts
    FROM (SELECT *, (row_number() OVER (PARTITION BY batch_date ORDER BY event_seq) + 999) // 1000
              AS batch_no FROM cart_activity)
    GROUP BY ALL
),
masters AS (
    SELECT batch_date, batch_no, count(*) AS n_customers
    FROM (SELECT landed_at::DATE AS batch_date,
                 (row_number() OVER (PARTITION BY landed_at::DATE ORDER BY record_seq) + 99) // 100
              AS batch_no FROM customer_master)
    GROUP BY ALL
),
batches AS (
    SELECT *, printf('%08x', row_number() OVER (ORDER BY batch_date, batch_no)) AS batch_id
    FROM logs FULL JOIN masters USING (batch_date, batch_no)
)
SELECT batch_date, batch_no, batch_id, 200 AS status_code,
       if(n_events > 0, strftime(batch_date, 'raw/%Y%m%d/cart_data_') || batch_id || '.json', NULL)
           AS cart_log_path,
       if(n_customers > 0, 'prod/customer_master_' || batch_id || '.json', NULL)
           AS customer_master_path,
       coalesce(n_events, 0) AS active_log_count, coalesce(n_customers, 0) AS master_count,
       active_log_count AS landed_events, master_count AS landed_customers,
       first_event_ts, last_event_ts
FROM batches"""
