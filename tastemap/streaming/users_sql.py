"""DuckDB reference queries for the final output of ``users``."""

from tastemap.plans.common_sql import (
    VECTOR_COMPONENTS,
    DECODED,
    IS_COMPLETE,
    NEW_PURCHASES,
    NEWEST_MESSAGE_FIRST,
    closest,
    mean_user_vectors,
    with_text_ids,
)

STREAM_USER_PROFILES = f"""
SELECT user_id, name, age, gender, arrived_at AS updated_at, count(*) OVER (PARTITION BY user_id) AS messages
FROM {DECODED["users"]} WHERE {IS_COMPLETE["users"]}
QUALIFY row_number() OVER (PARTITION BY user_id {NEWEST_MESSAGE_FIRST}) = 1
"""

STREAM_USER_VECTORS = f"SELECT user_id, purchases, known_purchases, {VECTOR_COMPONENTS} FROM {mean_user_vectors(NEW_PURCHASES)}"

STREAM_RECOMMENDATIONS = with_text_ids(closest(mean_user_vectors(NEW_PURCHASES)))
