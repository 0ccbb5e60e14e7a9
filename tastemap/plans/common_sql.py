"""SQL fragments shared by the DuckDB reference queries. They use brute force, favouring clear correctness over scale."""

_PURCHASE_COLUMNS = "transaction_id, product_id, user_id, timestamp"

HISTORY_WINDOW = "PARTITION BY user_id ORDER BY timestamp, transaction_id, product_id"
NEWEST_MESSAGE_FIRST = "ORDER BY arrived_at DESC, msg_shard DESC, msg_offset DESC"


def all_present(*columns: str) -> str:
    return " AND ".join(
        "isnan(price) IS FALSE" if name == "price" else f"{name} IS NOT NULL"
        for name in columns
    )


def all_null(*columns: str) -> str:
    return " AND ".join(f"{name} IS NULL" for name in columns)


def expand_dimensions(template: str) -> str:
    return ", ".join(template.format(i=i) for i in range(1, 6))


FIELDS = {
    "users": {
        "user_id": "BIGINT",
        "name": "VARCHAR",
        "age": "INT",
        "gender": "VARCHAR",
    },
    "products": {
        "product_id": "BIGINT",
        "name": "VARCHAR",
        "category": "VARCHAR",
        "price": "FLOAT",
    },
    "transactions": {
        "transaction_id": "BIGINT",
        "product_id": "BIGINT",
        "user_id": "BIGINT",
        "quantity": "INT",
        "timestamp": "VARCHAR",
    },
}
REQUIRED = {
    entity: [name for name in fields if name != "quantity"]
    for entity, fields in FIELDS.items()
}
IS_COMPLETE = {entity: all_present(*names) for entity, names in REQUIRED.items()}


def _json_field(name: str, sql_type: str) -> str:
    raw_value = f"json_extract_string(doc, '$.{name}')"
    json_type = f"json_type(doc, '$.{name}')"
    type_check = {
        "VARCHAR": "true",
        "FLOAT": f"{json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR {raw_value} = 'NaN'",
    }.get(sql_type, f"{json_type} IN ('BIGINT', 'UBIGINT')")
    return (
        f"CASE WHEN {type_check} THEN TRY_CAST({raw_value} AS {sql_type}) END AS {name}"
    )


def _decode_json_sql(table: str, json_expr: str, fields: dict[str, str]) -> str:
    columns = ", ".join(
        _json_field(name, sql_type) for name, sql_type in fields.items()
    )
    documents = f"SELECT *, CASE WHEN json_valid({json_expr}) THEN {json_expr} END AS doc FROM {table}"
    return f"(SELECT * EXCLUDE (doc), {columns} FROM ({documents}))"


DECODED = {
    entity: _decode_json_sql(f"{entity[:-1]}_messages", "try(decode(value))", fields)
    for entity, fields in FIELDS.items()
}
REQUESTS = _decode_json_sql("recommend_requests", "body", {"user_id": "BIGINT"})

CLEAN = {
    entity: f"(SELECT DISTINCT {', '.join(names)} FROM landed_{entity} WHERE {IS_COMPLETE[entity]})"
    for entity, names in REQUIRED.items()
}
PURCHASES = CLEAN["transactions"]
NEW_PURCHASES = f"""(
    SELECT {_PURCHASE_COLUMNS}, min(arrived_at) AS first_arrived_at
    FROM {DECODED["transactions"]} WHERE {IS_COMPLETE["transactions"]} GROUP BY ALL)"""
NUMBERED_PURCHASES = (
    f"(SELECT *, row_number() OVER ({HISTORY_WINDOW}) AS position FROM {PURCHASES})"
)

_PARSED_TIME = "try_strptime(timestamp, '%Y-%m-%d %H:%M:%S')"
BOUGHT_AT = f"""(CASE WHEN strftime({_PARSED_TIME}, '%Y-%m-%d %H:%M:%S') = timestamp AND length(timestamp) = 19
    AND timestamp >= '0001' THEN {_PARSED_TIME} END)"""
DAY = f"(CASE WHEN {BOUGHT_AT} IS NULL THEN 'invalid' ELSE timestamp[:10] END)"

PRODUCT_VECTORS = (
    "(SELECT product_id, vector::DOUBLE[] AS vector FROM stored_product_vectors)"
)
USER_VECTORS = """(
    SELECT user_id, buyed_products, len(buyed_products) AS history_length, product_embeddings."values" AS vector
    FROM stored_user_vectors)"""
VECTOR_COMPONENTS = expand_dimensions("vector[{i}] AS v{i}")

CATEGORIES = """(
    SELECT product_id, category FROM landed_products WHERE product_id IS NOT NULL AND category IS NOT NULL
    GROUP BY product_id, category
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, category) = 1)"""

COOCCURRENCES = f"""(
    WITH numbered AS {NUMBERED_PURCHASES},
    reaching AS (SELECT *, position + unnest([-5, -4, -3, -2, -1, 1, 2, 3, 4, 5]) AS reached FROM numbered)
    SELECT a.product_id, b.product_id AS partner_id, count(*) AS meetings
    FROM reaching a JOIN numbered b ON a.user_id = b.user_id AND a.reached = b.position
    WHERE a.product_id != b.product_id GROUP BY ALL)"""


def is_nonzero(vector: str) -> str:
    return f"list_dot_product({vector}, {vector}) > 0"


def cosine(left: str, right: str) -> str:
    return f"(CASE WHEN {is_nonzero(left)} AND {is_nonzero(right)} THEN list_cosine_similarity({left}, {right}) END)"


def mean_user_vectors(purchases: str) -> str:
    """Build a subquery for each user's total and in-vocabulary purchase counts and mean ``vector``."""
    return f"""(
        SELECT user_id, count(*) AS purchases, count(v.vector) AS known_purchases,
               [{expand_dimensions("coalesce(sum(v.vector[{i}]), 0) / count(*)")}] AS vector
        FROM {purchases} LEFT JOIN {PRODUCT_VECTORS} v USING (product_id) GROUP BY user_id)"""


def closest(
    queries: str = USER_VECTORS,
    items: str = PRODUCT_VECTORS,
    k: int = 10,
    per: str = "user_id",
    item: str = "product_id",
    allowed: str = "true",
) -> str:
    """Build a cross join of ``queries`` and ``items`` that keeps the top ``k`` by cosine similarity ``per`` group."""
    return f"""(
        SELECT {per}, row_number() OVER (PARTITION BY {per} ORDER BY similarity DESC, {item})::INT AS rank,
               {item}, similarity
        FROM (SELECT {per}, {item}, round(list_cosine_similarity(q.vector, i.vector), 6) AS similarity
              FROM {queries} q, {items} i WHERE {is_nonzero("q.vector")} AND {is_nonzero("i.vector")} AND {allowed})
        QUALIFY rank <= {k})"""


def nearest_other_products(products: str, k: int) -> str:
    candidates = f"(SELECT product_id AS similar_id, vector FROM {products})"
    return closest(
        products,
        candidates,
        k,
        per="product_id",
        item="similar_id",
        allowed="product_id != similar_id",
    )


def bestsellers(purchases: str) -> str:
    return f"""(
        SELECT row_number() OVER (ORDER BY count(*) DESC, product_id)::INT AS rank, product_id
        FROM {purchases} GROUP BY product_id QUALIFY rank <= 10)"""


def with_text_ids(recommendations: str) -> str:
    return (
        f"SELECT * REPLACE (product_id::VARCHAR AS product_id) FROM {recommendations}"
    )
