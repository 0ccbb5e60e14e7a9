"""DuckDB reference queries for the ``maintenance`` jobs with exact results."""

from tastemap.plans.common_sql import DAY, NEW_PURCHASES, PURCHASES

COMPACT_LANDED_TRANSACTIONS = f"""
SELECT {DAY} AS day, count(*) AS purchases, count(DISTINCT user_id) AS buyers, count(DISTINCT product_id) AS products
FROM {PURCHASES} GROUP BY ALL
"""

MERGE_NEW_PURCHASES = f"""
SELECT *, NULL::TIMESTAMP AS first_arrived_at FROM {PURCHASES}
UNION ALL
SELECT * FROM {NEW_PURCHASES} ANTI JOIN {PURCHASES} USING (transaction_id, product_id, user_id, timestamp)
"""
