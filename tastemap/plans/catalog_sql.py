"""DuckDB reference queries for ``catalog``."""

from tastemap.plans.common_sql import (
    BOUGHT_AT,
    CLEAN,
    DECODED,
    IS_COMPLETE,
    NEWEST_MESSAGE_FIRST,
    all_present,
)

_PRICE_UPDATES = (
    f"(SELECT * FROM {DECODED['products']} WHERE {all_present('product_id', 'price')})"
)

UPSERT_CATALOG = f"""
WITH stored AS {CLEAN["products"]},
winners AS (
    SELECT product_id, name, category, price FROM {DECODED["products"]} WHERE {IS_COMPLETE["products"]}
    QUALIFY row_number() OVER (PARTITION BY product_id {NEWEST_MESSAGE_FIRST}) = 1)
SELECT *, if(product_id IN (SELECT product_id FROM stored), 'updated', 'inserted') AS action FROM winners
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN winners USING (product_id)
"""

PRODUCT_PRICE_HISTORY = f"""
SELECT product_id, row_number() OVER openings AS version, price, arrived_at AS valid_from,
       lead(arrived_at) OVER openings AS valid_to
FROM (SELECT * FROM {_PRICE_UPDATES}
      QUALIFY price IS DISTINCT FROM
              lag(price) OVER (PARTITION BY product_id ORDER BY arrived_at, msg_shard, msg_offset))
WINDOW openings AS (PARTITION BY product_id ORDER BY arrived_at, msg_shard, msg_offset)
"""

PRICE_PURCHASES_AS_OF = f"""
WITH purchases AS (
    SELECT transaction_id, product_id, user_id, timestamp, {BOUGHT_AT} AS bought_at,
           first(quantity ORDER BY arrived_at, msg_shard, msg_offset) AS quantity
    FROM {DECODED["transactions"]} WHERE {IS_COMPLETE["transactions"]} GROUP BY ALL)
SELECT transaction_id, p.product_id, user_id, timestamp, quantity, price, quantity * price::DOUBLE AS amount
FROM purchases p LEFT JOIN {_PRICE_UPDATES} q ON p.product_id = q.product_id AND arrived_at <= bought_at
QUALIFY row_number() OVER (PARTITION BY transaction_id, p.product_id, user_id, timestamp {NEWEST_MESSAGE_FIRST}) = 1
"""
