"""DuckDB reference query for the final output of ``serving``.

The response body is excluded because its exact formatting is unspecified.
"""

from tastemap.plans.common_sql import REQUESTS, closest

RESPONSE_STATUSES = f"""
WITH lists AS (
    SELECT user_id, coalesce(string_agg(product_id::VARCHAR, ',' ORDER BY rank), '') AS product_ids
    FROM stored_user_vectors LEFT JOIN {closest()} USING (user_id) GROUP BY user_id)
SELECT request_id, if(product_ids IS NULL, 400, 200) AS status_code, product_ids
FROM {REQUESTS} LEFT JOIN lists USING (user_id)
"""
