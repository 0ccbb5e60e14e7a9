"""DuckDB reference queries for the ``evaluation`` jobs with exact results."""

from tastemap.plans.common_sql import (
    CATEGORIES,
    DAY,
    NUMBERED_PURCHASES,
    PRODUCT_VECTORS,
    PURCHASES,
    USER_VECTORS,
    bestsellers,
    closest,
    nearest_other_products,
    cosine,
    expand_dimensions,
    is_nonzero,
    mean_user_vectors,
)

EVALUATE_STORED_MODEL = f"""
WITH marked AS (
    SELECT *, position > 1 AND position = count(*) OVER (PARTITION BY user_id) AS is_held_out
    FROM {NUMBERED_PURCHASES}),
remaining AS (SELECT * FROM marked WHERE NOT is_held_out),
held_out AS (SELECT * FROM marked WHERE is_held_out)
""" + " UNION ALL ".join(
    f"""
    SELECT '{method}' AS method, count(*) AS users, count(rank) AS hits, avg((rank IS NOT NULL)::INT) AS hit_rate,
           avg(coalesce(1 / rank, 0)) AS mrr, avg(coalesce(1 / log2(rank + 1), 0)) AS ndcg
    FROM held_out LEFT JOIN {recommendations} USING ({join_keys})
    """
    for method, recommendations, join_keys in (
        ("vectors", closest(mean_user_vectors("remaining")), "user_id, product_id"),
        ("bestsellers", bestsellers("remaining"), "product_id"),
    )
)

BACKTEST_PURCHASE_AFFINITY = f"""
SELECT user_id, position, product_id, known_before, {cosine("taste", "vector")} AS affinity
FROM (SELECT *, count(vector) OVER earlier AS known_before,
             [{expand_dimensions("coalesce(sum(vector[{i}]) OVER earlier, 0)")}] AS taste
      FROM {NUMBERED_PURCHASES} LEFT JOIN {PRODUCT_VECTORS} USING (product_id)
      WINDOW earlier AS (PARTITION BY user_id ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
"""

RECOMMENDATION_EXPOSURE = f"""
WITH entries AS {closest()},
sold AS (SELECT product_id, count(*) AS purchases FROM {PURCHASES} GROUP BY product_id)
SELECT product_id, count(rank) AS lists, count(*) FILTER (rank = 1) AS first_places, avg(rank) AS mean_rank,
       count(rank) / (SELECT nullif(count(*), 0) FROM entries) AS exposure_share,
       coalesce(any_value(purchases), 0) AS purchases
FROM stored_product_vectors LEFT JOIN entries USING (product_id) LEFT JOIN sold USING (product_id)
GROUP BY product_id
"""

RECOMMENDATION_CHANGES = f"""
WITH fresh AS {mean_user_vectors(PURCHASES)},
old_lists AS {closest()},
new_lists AS {closest("fresh")},
entries AS (
    SELECT user_id, a.rank IS NOT NULL AS in_old, b.rank IS NOT NULL AS in_new
    FROM old_lists a FULL JOIN new_lists b USING (user_id, product_id))
SELECT user_id, count(*) FILTER (in_old AND in_new)::INT AS kept, count(*) FILTER (NOT in_old)::INT AS added,
       count(*) FILTER (NOT in_new)::INT AS dropped, any_value({cosine("a.vector", "b.vector")}) AS vector_cosine
FROM {USER_VECTORS} a FULL JOIN fresh b USING (user_id) LEFT JOIN entries USING (user_id)
GROUP BY user_id
"""

MODEL_COVERAGE_DAILY = f"""
SELECT {DAY} AS day, count(*) AS purchases, count(p.product_id) AS known_product, count(u.user_id) AS known_user,
       count(DISTINCT b.product_id) FILTER (p.product_id IS NULL) AS missing_products,
       avg((p.product_id IS NOT NULL AND u.user_id IS NOT NULL)::INT) AS coverage
FROM {PURCHASES} b
LEFT JOIN stored_product_vectors p ON b.product_id = p.product_id
LEFT JOIN stored_user_vectors u ON b.user_id = u.user_id
GROUP BY ALL
"""

CATEGORY_COHERENCE = f"""
WITH counted AS (SELECT * FROM {PRODUCT_VECTORS} JOIN {CATEGORIES} USING (product_id) WHERE {is_nonzero("vector")})
SELECT own.category, count(DISTINCT own.product_id) AS products, count(rank) AS neighbours,
       count(*) FILTER (own.category = other.category) AS same_category,
       avg((own.category = other.category)::INT) AS coherence
FROM counted own
LEFT JOIN {nearest_other_products("counted", 10)} nearest ON nearest.product_id = own.product_id
LEFT JOIN counted other ON other.product_id = similar_id
GROUP BY own.category
"""
