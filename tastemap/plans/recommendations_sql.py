"""DuckDB reference queries that produce the exact results of the ``recommendations`` plans."""

from tastemap.plans.common_sql import (
    CATEGORIES,
    CLEAN,
    HISTORY_WINDOW,
    PRODUCT_VECTORS,
    PURCHASES,
    REQUESTS,
    bestsellers,
    closest,
    cosine,
    expand_dimensions,
    is_nonzero,
    mean_user_vectors,
    with_text_ids,
)

RECOMMEND_ALL_USERS = with_text_ids(closest())

ANSWER_REQUESTS = f"""
SELECT request_id,
       CASE WHEN user_id IS NULL THEN 'invalid'
            WHEN user_id NOT IN (SELECT user_id FROM stored_user_vectors) THEN 'unknown_user'
            WHEN rank IS NULL THEN 'no_result'
            ELSE 'ok' END AS status,
       user_id, coalesce(rank, 0) AS rank, product_id::VARCHAR AS product_id, similarity
FROM {REQUESTS} LEFT JOIN {closest()} USING (user_id)
"""

RECOMMEND_FROM_PURCHASES = with_text_ids(closest(mean_user_vectors(PURCHASES)))

_BUYERS = f"""(
    SELECT * FROM {mean_user_vectors(PURCHASES)}
    JOIN (SELECT user_id, list(DISTINCT product_id) AS bought FROM {PURCHASES} GROUP BY user_id) USING (user_id))"""

RECOMMEND_UNBOUGHT = with_text_ids(
    closest(_BUYERS, allowed="NOT list_contains(bought, product_id)")
)

_RECENCY_WEIGHTED_VECTORS = f"""(
    SELECT user_id, [{expand_dimensions("sum(vector[{i}] * pow(0.8, newer))")}] AS vector
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id) - row_number() OVER ({HISTORY_WINDOW}) AS newer
          FROM {PURCHASES} JOIN {PRODUCT_VECTORS} USING (product_id) WHERE {is_nonzero("vector")})
    GROUP BY user_id)"""

RECOMMEND_RECENT_TASTE = with_text_ids(closest(_RECENCY_WEIGHTED_VECTORS))

_CATEGORISED_VECTORS = (
    f"(SELECT * FROM {PRODUCT_VECTORS} JOIN {CATEGORIES} USING (product_id))"
)

RECOMMEND_PER_CATEGORY = with_text_ids(
    closest(items=_CATEGORISED_VECTORS, k=3, per="user_id, category")
)

RECOMMEND_LISTED_PRODUCTS = f"""
WITH listed AS (
    SELECT * FROM {CLEAN["products"]} JOIN {PRODUCT_VECTORS} USING (product_id)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY price, name, category) = 1)
SELECT user_id, rank, product_id::VARCHAR AS product_id, similarity, name, category, price
FROM {closest(items="listed")} JOIN listed USING (product_id)
"""

RECOMMEND_WITH_FALLBACK = f"""
WITH personal AS {closest()},
everyone AS (
    SELECT user_id FROM landed_users WHERE user_id IS NOT NULL
    UNION SELECT user_id FROM {PURCHASES}
    UNION SELECT user_id FROM stored_user_vectors)
SELECT user_id, rank, product_id::VARCHAR AS product_id, similarity, 'vectors' AS source FROM personal
UNION ALL
SELECT user_id, rank, product_id::VARCHAR, NULL, 'bestsellers'
FROM (SELECT user_id FROM everyone EXCEPT SELECT user_id FROM personal), {bestsellers(PURCHASES)}
"""

EXPLAIN_RECOMMENDATIONS = f"""
WITH lists AS {closest()},
owned AS (
    SELECT user_id, product_id AS owned_id, vector AS owned_vector
    FROM (SELECT DISTINCT user_id, unnest(buyed_products)::BIGINT AS product_id FROM stored_user_vectors)
    JOIN {PRODUCT_VECTORS} USING (product_id) WHERE {is_nonzero("vector")}),
reasons AS (
    SELECT user_id, rank, owned_id, round({cosine("owned_vector", "vector")}, 6) AS because_similarity
    FROM lists JOIN {PRODUCT_VECTORS} USING (product_id) JOIN owned USING (user_id) WHERE owned_id != product_id
    QUALIFY row_number() OVER (PARTITION BY user_id, rank ORDER BY because_similarity DESC, owned_id) = 1)
SELECT user_id, rank, product_id::VARCHAR AS product_id,
       list_contains(buyed_products, product_id::VARCHAR) AS already_bought,
       owned_id::VARCHAR AS because_of, because_similarity
FROM lists JOIN stored_user_vectors USING (user_id) LEFT JOIN reasons USING (user_id, rank)
"""

RECOMMEND_DIVERSE = f"""
WITH RECURSIVE candidates AS MATERIALIZED (SELECT * FROM {closest(k=30)} JOIN {PRODUCT_VECTORS} USING (product_id)),
turns AS (
    SELECT user_id, 1 AS turn, product_id, similarity, vector, -1::DOUBLE AS overlap, rank = 1 AS is_pick
    FROM candidates
    UNION ALL
    SELECT *, row_number() OVER (
        PARTITION BY user_id ORDER BY round(0.7 * similarity - 0.3 * overlap, 7) DESC, product_id) = 1
    FROM (SELECT user_id, rest.turn + 1, rest.product_id, rest.similarity, rest.vector,
                 greatest(rest.overlap, round(list_cosine_similarity(rest.vector, pick.vector), 6)) AS overlap
          FROM turns rest JOIN turns pick USING (user_id)
          WHERE pick.is_pick AND NOT rest.is_pick AND rest.turn < 10))
SELECT user_id, turn AS rank, product_id::VARCHAR AS product_id, similarity FROM turns WHERE is_pick
"""
