"""DuckDB reference queries that produce the exact results of the ``users`` plans."""

from tastemap.plans.common_sql import (
    VECTOR_COMPONENTS,
    NEW_PURCHASES,
    PURCHASES,
    REQUESTS,
    USER_VECTORS,
    mean_user_vectors,
)

POOL_USER_VECTORS = f"SELECT user_id, purchases, known_purchases, {VECTOR_COMPONENTS} FROM {mean_user_vectors(PURCHASES)}"

LOOKUP_USER_VECTORS = f"""
SELECT user_id, requests, vector IS NOT NULL AS found, history_length, {VECTOR_COMPONENTS}
FROM (SELECT user_id, count(*) AS requests FROM {REQUESTS} WHERE user_id IS NOT NULL GROUP BY user_id)
LEFT JOIN {USER_VECTORS} USING (user_id)
"""

UPSERT_USER_VECTORS = f"""
WITH added AS (SELECT user_id, product_id FROM {NEW_PURCHASES}),
histories AS (
    SELECT user_id, unnest(buyed_products)::BIGINT AS product_id
    FROM stored_user_vectors SEMI JOIN added USING (user_id)
    UNION ALL
    SELECT * FROM added)
SELECT user_id, if(user_id IN (SELECT user_id FROM stored_user_vectors), 'updated', 'inserted') AS action,
       purchases AS history_length, {VECTOR_COMPONENTS}
FROM {mean_user_vectors("histories")}
UNION ALL
SELECT user_id, 'kept', history_length, {VECTOR_COMPONENTS} FROM {USER_VECTORS} ANTI JOIN added USING (user_id)
"""
