"""DuckDB reference queries for the output of ``ingest``."""

from tastemap.plans.common_sql import DECODED, FIELDS, all_null

_RECORDS = {
    entity: f"SELECT {', '.join(fields)} FROM {DECODED[entity]}"
    for entity, fields in FIELDS.items()
}

INGEST_USERS = _RECORDS["users"]
INGEST_PRODUCTS = _RECORDS["products"]
INGEST_TRANSACTIONS = _RECORDS["transactions"]

INGEST_ALL_TOPICS = " UNION ALL ".join(f"""
    SELECT '{entity}' AS entity, (SELECT count(*) FROM landed_{entity}) AS rows_before, count(*) AS rows_after,
           count(*) FILTER ({all_null(id_col, *other_cols)}) AS empty_rows, count(DISTINCT {id_col}) AS distinct_ids
    FROM (SELECT * FROM landed_{entity} UNION ALL BY NAME {_RECORDS[entity]})
    """ for entity, (id_col, *other_cols) in FIELDS.items())
