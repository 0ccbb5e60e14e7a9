"""DuckDB reference queries for the final output of the streaming jobs in ``visits``."""

from tastemap.plans.common_sql import (
    BOUGHT_AT,
    HISTORY_WINDOW,
    NEW_PURCHASES,
    REQUESTS,
    closest,
)

_TIMESTAMPED_PURCHASES = f"(SELECT *, {BOUGHT_AT} AS bought_at FROM {NEW_PURCHASES} WHERE bought_at IS NOT NULL)"

STREAM_SHOPPING_SESSIONS = f"""
WITH marked AS (
    SELECT *, coalesce(bought_at > lag(bought_at) OVER ({HISTORY_WINDOW}) + INTERVAL 30 MINUTE, true) AS opens FROM {_TIMESTAMPED_PURCHASES}),
numbered AS (SELECT *, sum(opens::INT) OVER ({HISTORY_WINDOW}) AS visit FROM marked)
SELECT user_id, min(bought_at) AS started_at, max(bought_at) AS ended_at, count(*) AS purchases,
       count(DISTINCT product_id) AS products
FROM numbered GROUP BY user_id, visit
"""

STREAM_REQUEST_CONVERSIONS = f"""
SELECT request_id, user_id, product_id, rank, count(*) AS purchases, min(bought_at) AS first_bought_at
FROM {REQUESTS} JOIN {closest()} USING (user_id) JOIN {_TIMESTAMPED_PURCHASES} USING (user_id, product_id)
WHERE bought_at BETWEEN received_at AND received_at + INTERVAL 30 MINUTE
GROUP BY ALL
"""
