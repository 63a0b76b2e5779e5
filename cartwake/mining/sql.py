"""Brute-force DuckDB SQL reference implementations of the exact mining jobs, used in tests."""

from cartwake.operators.sql import (
    DAILY_CARTS,
    DAILY_OFFERS,
    IS_CART_EVENT,
    IS_PURCHASE,
    abandonment_ctes,
)

PRODUCT_PAIR_AFFINITY = """
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT session_id, product_id FROM cart_activity
          WHERE activity_type = 'cart-add' AND status = 'success'
            AND session_id IS NOT NULL AND product_id IS NOT NULL)
)
SELECT a.product_id, b.product_id AS other_id,
       row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)::INT
           AS pair_rank,
       count(*) AS together, count(*) / a.baskets AS confidence,
       count(*) / a.baskets / (b.baskets / (SELECT count(DISTINCT session_id) FROM items)) AS lift
FROM items a JOIN items b ON a.session_id = b.session_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 3 QUALIFY pair_rank <= 10"""


def _itemsets_cte(size: int) -> str:
    return f"""
sets{size} AS MATERIALIZED (
    SELECT session_id, itemset || ',' || product_id AS itemset, product_id AS last,
           {size} AS set_size
    FROM sets{size - 1} JOIN items USING (session_id) WHERE product_id > last
    QUALIFY count(*) OVER (PARTITION BY sets{size - 1}.itemset, product_id) >= 5
)"""


FREQUENT_ABANDONED_ITEMSETS = f"""
WITH {abandonment_ctes()},
items AS MATERIALIZED (
    SELECT DISTINCT session_id, product_id FROM abandoned
    WHERE activity_type = 'cart-add' AND session_id IS NOT NULL AND product_id IS NOT NULL
),
sets1 AS (SELECT session_id, product_id AS itemset, product_id AS last FROM items),
{_itemsets_cte(2)}, {_itemsets_cte(3)}, {_itemsets_cte(4)}
SELECT itemset, set_size, count(*) AS baskets,
       count(*) / (SELECT count(DISTINCT session_id) FROM items) AS support
FROM (FROM sets2 UNION ALL FROM sets3 UNION ALL FROM sets4) GROUP BY itemset, set_size"""


def _paths_cte(length: int) -> str:
    return f"""
paths{length} AS MATERIALIZED (
    SELECT session_id, p.path || '>' || step AS path, min(nth) AS ends_at, {length} AS path_length
    FROM paths{length - 1} p JOIN steps USING (session_id) WHERE nth > p.ends_at
    GROUP BY session_id, p.path, step
)"""


FREQUENT_ABANDONMENT_PATHS = f"""
WITH steps AS MATERIALIZED (
    SELECT session_id, activity_type || ':' || status AS step,
           row_number() OVER (PARTITION BY session_id ORDER BY event_ts, event_seq) AS nth
    FROM cart_activity WHERE session_id IS NOT NULL AND event_ts IS NOT NULL AND step IS NOT NULL
    QUALIFY bool_or({IS_CART_EVENT}) OVER (PARTITION BY session_id)
        AND NOT bool_or({IS_PURCHASE}) OVER (PARTITION BY session_id)
),
lost AS (SELECT count(DISTINCT session_id) AS n FROM steps),
paths1 AS (SELECT session_id, step AS path, min(nth) AS ends_at FROM steps GROUP BY ALL),
{_paths_cte(2)}, {_paths_cte(3)}, {_paths_cte(4)}
SELECT path, path_length, count(*) AS sessions, count(*) / (FROM lost) AS support
FROM (FROM paths2 UNION ALL FROM paths3 UNION ALL FROM paths4)
GROUP BY path, path_length HAVING 100 * count(*) >= (FROM lost)"""


def _identity_clusters_sql(phone_contacts: str) -> str:
    """Build SQL that clusters accounts by email and by a list of phone-based match keys."""
    return f"""
WITH RECURSIVE records AS (
    SELECT user_id, name, address, lower(trim(user_email, ' ')) AS email,
           regexp_replace(phone_number, '[^0-9]', '', 'g') AS digits
    FROM customer_master WHERE user_id IS NOT NULL
),
contacts AS MATERIALIZED (
    SELECT user_id, email AS contact FROM records WHERE contains(email, '@')
    UNION
    SELECT user_id, unnest({phone_contacts})
    FROM records WHERE length(digits) >= 7 AND trim(digits, '0') <> ''
),
reached AS (
    SELECT user_id, user_id AS other_id FROM records
    UNION
    SELECT r.user_id, b.user_id
    FROM reached r JOIN contacts a ON a.user_id = r.other_id JOIN contacts b USING (contact)
)
SELECT user_id, min(other_id) AS cluster_id,
       count(*) OVER (PARTITION BY min(other_id)) AS cluster_size
FROM reached GROUP BY user_id"""


CUSTOMER_IDENTITY_CLUSTERS = _identity_clusters_sql("[digits]")

_PHONE_WITH_DETAIL = """[
    digits || ' name ' || nullif(lower(trim(name, ' ')), ''),
    digits || ' address ' || nullif(lower(trim(address, ' ')), '')]"""

OFFERS_TO_LINKED_ACCOUNTS = f"""
WITH {DAILY_CARTS}
SELECT batch_date, cluster_id, count(*) AS offers,
       (sum(cost) - max(cost))::DOUBLE AS surplus_discount
FROM ({DAILY_OFFERS}) JOIN ({_identity_clusters_sql(_PHONE_WITH_DETAIL)}) USING (user_id)
GROUP BY batch_date, cluster_id HAVING count(*) > 1"""
