"""DuckDB reference queries for the exact final output of ``monitoring``."""

from tastemap.plans.common_sql import (
    BOUGHT_AT,
    DECODED,
    FIELDS,
    NEW_PURCHASES,
    all_null,
)

STREAM_TRENDING_PRODUCTS = f"""
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, product_id)::INT AS rank,
       product_id, count(*) AS purchases
FROM (SELECT product_id,
             time_bucket(INTERVAL 30 MINUTE, {BOUGHT_AT}) - to_minutes(unnest([0, 30, 60, 90])) AS window_start
      FROM {NEW_PURCHASES})
WHERE window_start IS NOT NULL GROUP BY window_start, product_id QUALIFY rank <= 10
"""

STREAM_VOCABULARY_ENTRIES = f"""
SELECT product_id, min(first_arrived_at) AS first_seen_at,
       list(first_arrived_at ORDER BY first_arrived_at)[3] AS entered_at, count(*) AS purchases
FROM {NEW_PURCHASES} ANTI JOIN stored_product_vectors USING (product_id)
GROUP BY product_id HAVING count(*) >= 3
"""

_IS_LATE = {"transactions": f"{BOUGHT_AT} < arrived_at - INTERVAL 30 MINUTE"}

STREAM_INGEST_HEALTH = " UNION ALL ".join(f"""
    SELECT '{entity}' AS entity, time_bucket(INTERVAL 30 MINUTE, arrived_at) AS window_start, count(*) AS messages,
           coalesce(sum(octet_length(value)), 0)::BIGINT AS total_bytes,
           count(*) FILTER ({all_null(*fields)}) AS unreadable,
           count(*) FILTER ({_IS_LATE.get(entity, "false")}) AS late
    FROM {DECODED[entity]} GROUP BY window_start
    """ for entity, fields in FIELDS.items())
