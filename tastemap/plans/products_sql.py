"""DuckDB reference queries for the ``products`` jobs with exact results."""

from tastemap.plans.common_sql import (
    CATEGORIES,
    VECTOR_COMPONENTS,
    COOCCURRENCES,
    PRODUCT_VECTORS,
    PURCHASES,
    USER_VECTORS,
    closest,
    nearest_other_products,
    expand_dimensions,
    is_nonzero,
)

SIMILAR_PRODUCTS = f"SELECT * FROM {nearest_other_products(PRODUCT_VECTORS, 10)}"

PRODUCT_AUDIENCES = "SELECT * FROM " + closest(
    PRODUCT_VECTORS,
    USER_VECTORS,
    k=20,
    per="product_id",
    item="user_id",
    allowed="NOT list_contains(buyed_products, product_id::VARCHAR)",
)

PRODUCT_FAMILIES = f"""
WITH RECURSIVE nearest AS MATERIALIZED {nearest_other_products(PRODUCT_VECTORS, 3)},
links AS (SELECT product_id AS a, similar_id AS b FROM nearest INTERSECT SELECT similar_id, product_id FROM nearest),
relatives AS (
    SELECT product_id, product_id AS a FROM stored_product_vectors
    UNION
    SELECT product_id, b FROM relatives JOIN links USING (a))
SELECT product_id, min(a) AS family_id, count(*) AS family_size FROM relatives GROUP BY product_id
"""

COLD_PRODUCT_VECTORS = f"""
WITH means AS (
    SELECT category, count(*) AS peers, {expand_dimensions("avg(vector[{i}]) AS v{i}")}
    FROM {CATEGORIES} JOIN {PRODUCT_VECTORS} USING (product_id) WHERE {is_nonzero("vector")} GROUP BY category)
SELECT product_id, category, coalesce(peers, 0) AS peers, {expand_dimensions("v{i}")}
FROM {CATEGORIES} ANTI JOIN stored_product_vectors USING (product_id) LEFT JOIN means USING (category)
"""

PROPAGATE_PRODUCT_VECTORS = f"""
WITH RECURSIVE met AS MATERIALIZED {COOCCURRENCES},
reached (product_id, wave, vector) USING KEY (product_id) AS (
    SELECT product_id, 0, vector FROM {PRODUCT_VECTORS}
    UNION ALL
    SELECT met.product_id, max(wave) + 1, [{expand_dimensions("sum(vector[{i}] * meetings) / sum(meetings)")}]
    FROM met JOIN recurring.reached partner ON partner.product_id = partner_id
    WHERE met.product_id NOT IN (SELECT product_id FROM recurring.reached)
    GROUP BY met.product_id)
SELECT product_id, wave AS assigned_round, {VECTOR_COMPONENTS}
FROM (SELECT product_id FROM {PURCHASES} EXCEPT SELECT product_id FROM stored_product_vectors)
LEFT JOIN reached USING (product_id)
"""
