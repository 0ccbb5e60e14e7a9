"""DuckDB reference queries for the final output of ``validation``."""

from tastemap.plans.common_sql import (
    BOUGHT_AT,
    DECODED,
    FIELDS,
    IS_COMPLETE,
    REQUIRED,
    all_null,
    all_present,
)

_INVALID_FIELDS = {
    entity: ", ".join(
        f"CASE WHEN NOT ({all_present(field)}) THEN '{field}' END" for field in fields
    )
    for entity, fields in REQUIRED.items()
}

QUARANTINE_MESSAGES = " UNION ALL ".join(f"""
    SELECT '{entity}' AS entity, msg_shard, msg_offset, if({all_null(*fields)}, 'unreadable', 'incomplete') AS reason,
           concat_ws(',', {_INVALID_FIELDS[entity]}) AS bad_fields
    FROM {DECODED[entity]} WHERE NOT ({IS_COMPLETE[entity]})
    """ for entity, fields in FIELDS.items())

STREAM_CLEAN_PURCHASES = f"""
SELECT DISTINCT transaction_id, product_id, user_id, timestamp FROM {DECODED["transactions"]}
WHERE {IS_COMPLETE["transactions"]}
  AND {BOUGHT_AT} BETWEEN arrived_at - INTERVAL 30 MINUTE AND arrived_at + INTERVAL 30 MINUTE
"""
