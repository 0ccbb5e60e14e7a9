"""DuckDB reference queries for the data that readers must see in ``drills``."""

from tastemap.plans.common_sql import (
    VECTOR_COMPONENTS,
    DECODED,
    IS_COMPLETE,
    PURCHASES,
    USER_VECTORS,
    mean_user_vectors,
)

INGEST_RESTART = " UNION ALL ".join(f"""
    SELECT {run} AS run, count(*) AS landed_rows,
           count(quantity) FILTER ({IS_COMPLETE["transactions"]}) AS complete_rows,
           count(DISTINCT (transaction_id, product_id, user_id, timestamp))
               FILTER ({IS_COMPLETE["transactions"]}) AS purchases
    FROM {DECODED["transactions"]} WHERE {run} > 1 OR arrived_at < TIMESTAMP '2024-04-16'
    """ for run in (1, 2, 3))

REPUBLISH_AFTER_FAILURE = f"""
SELECT 'after_failure' AS stage, user_id, 1 AS run, history_length, {VECTOR_COMPONENTS} FROM {USER_VECTORS}
UNION ALL
SELECT 'after_retry', user_id, 2, purchases, {VECTOR_COMPONENTS} FROM {mean_user_vectors(PURCHASES)}
"""
