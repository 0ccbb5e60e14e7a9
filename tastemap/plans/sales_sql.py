"""DuckDB reference queries that produce the exact results of the ``sales`` plans."""

from tastemap.plans.common_sql import CLEAN, HISTORY_WINDOW, COOCCURRENCES, PURCHASES

PURCHASE_HISTORIES = f"""
SELECT user_id, list(product_id::VARCHAR ORDER BY timestamp, transaction_id, product_id) AS products,
       count(*) AS purchases
FROM {PURCHASES} GROUP BY user_id
"""

PRODUCT_VOCABULARY = f"""
SELECT product_id, count(*) AS purchases, count(DISTINCT user_id) AS buyers
FROM {PURCHASES} GROUP BY product_id HAVING count(*) >= 3
"""

VOCABULARY_THRESHOLDS = f"""
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS sold FROM {PURCHASES})
SELECT min_count, count(DISTINCT product_id) AS products, count(product_id) AS purchases_covered,
       count(DISTINCT user_id) AS users_covered,
       (SELECT count(DISTINCT user_id) FROM counted) - count(DISTINCT user_id) AS users_lost
FROM (SELECT unnest([1, 2, 3, 5, 10, 30, 100]) AS min_count) LEFT JOIN counted ON sold >= min_count
GROUP BY min_count
"""

BOUGHT_TOGETHER = f"""
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY meetings DESC, partner_id)::INT AS rank,
       partner_id, meetings, meetings / sum(meetings) OVER (PARTITION BY product_id) AS share
FROM {COOCCURRENCES} QUALIFY rank <= 10
"""

SEGMENT_BESTSELLERS = f"""
SELECT gender, age_band,
       row_number() OVER (PARTITION BY gender, age_band ORDER BY buyers DESC, product_id)::INT AS rank,
       product_id, buyers
FROM (SELECT gender, (floor(age / 10) * 10)::INT AS age_band, product_id, count(DISTINCT user_id) AS buyers
      FROM {PURCHASES} JOIN {CLEAN["users"]} USING (user_id) GROUP BY ALL)
QUALIFY rank <= 10
"""

_PAGE_RANK_ITERATIONS = ", ".join(f"""
    scores{iteration + 1} AS MATERIALIZED (
        SELECT product_id, n, 0.15 / n + 0.85 * (coalesce(received, 0) + stuck / n) AS score
        FROM scores{iteration}
        LEFT JOIN (SELECT target AS product_id, sum(share * score) AS received
                   FROM edges JOIN scores{iteration} ON product_id = source GROUP BY target) USING (product_id),
        (SELECT coalesce(sum(score), 0) AS stuck FROM scores{iteration} ANTI JOIN edges ON product_id = source))
    """ for iteration in range(20))

PRODUCT_CENTRALITY = f"""
WITH steps AS (SELECT product_id AS source, lead(product_id) OVER ({HISTORY_WINDOW}) AS target FROM {PURCHASES}),
edges AS MATERIALIZED (
    SELECT source, target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM steps WHERE source != target GROUP BY source, target),
scores0 AS MATERIALIZED (
    SELECT source AS product_id, count(*) OVER () AS n, 1 / count(*) OVER () AS score FROM steps GROUP BY source),
{_PAGE_RANK_ITERATIONS}
SELECT product_id, score FROM scores20
"""
