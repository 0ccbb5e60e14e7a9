"""DuckDB reference queries for ``quality``."""

from tastemap.plans.common_sql import CLEAN, IS_COMPLETE, PURCHASES, REQUIRED

CLEAN_USERS = f"SELECT * FROM {CLEAN['users']}"
CLEAN_PRODUCTS = f"SELECT * FROM {CLEAN['products']}"
CLEAN_TRANSACTIONS = f"SELECT * FROM {PURCHASES}"

CLEANING_REPORT = " UNION ALL ".join(f"""
    SELECT '{entity}' AS entity, landed_rows, landed_rows - complete_rows AS incomplete_rows,
           complete_rows - clean_rows AS repeated_rows, clean_rows, clean_ids
    FROM (SELECT count(*) AS landed_rows, count(*) FILTER ({IS_COMPLETE[entity]}) AS complete_rows
          FROM landed_{entity}),
         (SELECT count(*) AS clean_rows, count(DISTINCT {id_column}) AS clean_ids FROM {CLEAN[entity]})
    """ for entity, (id_column, *_) in REQUIRED.items())

CONFLICTING_IDS = " UNION ALL ".join(
    """
    SELECT '{entity}' AS entity, {id_column} AS id, count(*) AS versions, concat_ws(',', {names}) AS differing_fields
    FROM {rows} GROUP BY {id_column} HAVING count(*) > 1
    """.format(
        entity=entity,
        id_column=id_column,
        names=", ".join(
            f"CASE WHEN count(DISTINCT {name}) > 1 THEN '{name}' END"
            for name in value_columns
        ),
        rows=CLEAN[entity],
    )
    for entity, (id_column, *value_columns) in REQUIRED.items()
)

ORPHAN_PURCHASES = f"""
SELECT * FROM (
    SELECT *, user_id NOT IN (SELECT user_id FROM {CLEAN["users"]}) AS user_missing,
           product_id NOT IN (SELECT product_id FROM {CLEAN["products"]}) AS product_missing
    FROM {PURCHASES})
WHERE user_missing OR product_missing
"""
