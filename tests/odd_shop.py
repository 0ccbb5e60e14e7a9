"""A small synthetic shop dataset covering edge cases: nulls, duplicates, ties, skew and malformed messages."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_MESSAGE_SCHEMA = {
    "msg_offset": pa.int64(),
    "msg_shard": pa.int64(),
    "arrived_at": pa.timestamp("us"),
    "value": pa.binary(),
}

SCHEMAS = {
    "user_messages": _MESSAGE_SCHEMA,
    "product_messages": _MESSAGE_SCHEMA,
    "transaction_messages": _MESSAGE_SCHEMA,
    "landed_users": {
        "user_id": pa.int64(),
        "name": pa.string(),
        "age": pa.int32(),
        "gender": pa.string(),
    },
    "landed_products": {
        "product_id": pa.int64(),
        "name": pa.string(),
        "category": pa.string(),
        "price": pa.float32(),
    },
    "landed_transactions": {
        "transaction_id": pa.int64(),
        "product_id": pa.int64(),
        "user_id": pa.int64(),
        "quantity": pa.int32(),
        "timestamp": pa.string(),
    },
    "stored_product_vectors": {
        "product_id": pa.int64(),
        "vector": pa.list_(pa.float32()),
    },
    "stored_user_vectors": {
        "user_id": pa.int64(),
        "buyed_products": pa.list_(pa.string()),
        "product_embeddings": pa.struct(
            {"type": pa.int32(), "values": pa.list_(pa.float64())}
        ),
    },
    "recommend_requests": {
        "request_id": pa.int64(),
        "received_at": pa.timestamp("us"),
        "body": pa.string(),
    },
}

GUEST, BESTSELLER, UNDECIDED = 7, 2, 99
USER_IDS = [-3, 0, 2**40, *range(1, 30)]
PRODUCT_IDS = [-5, 0, 2**53 + 1, 2**53 + 2, *range(1, 45), 100]

# Synthetic dirty data. The two spellings of the accented name differ only in Unicode normalization form.
_NAMES = [
    "Ada",
    "ada",
    " Ada ",
    "",
    "Zoë",
    "Zoë",
    'a "b"\\c',
    "two\nlines",
    "\U0001f600",
    "～",
]
_CATEGORIES = ["Audio", "audio", "Audio ", "", "Games", "Games", "Toys", "Toys"]
_PRICES = [19.99, 19.99, 5.0, 0.0, -1.0, 99999.99, float("nan")]
_EDGE_CASE_TIMESTAMPS = [
    "",
    "2024-02-30 10:00:00",
    "2024-04-07 24:00:00",
    "2024-04-07 10:00:60",
    "2024-04-07T10:00:00Z",
    "2024-04-07 10:00:00 ",
    "2024-04-07 10:00:00\n",
    "2024-4-7 10:00:00",
    "07/04/2024 10:00",
    "1970-01-01 00:00:00",
    "2037-12-31 23:59:59",
]
_BAD_VALUES = [None, "7", 1.5, 10**20, True, 40417]
_MALFORMED_PAYLOADS = [None, b"", b"ping", b"\x80\xff", b"{}", b"null", b"7"]

# Events cluster around two DST transitions in the test time zone, and around the midnight between two batch loads.
_PEAK_TIMES = [
    datetime(2024, 4, 7, 1),
    datetime(2024, 4, 15, 21),
    datetime(2024, 9, 29, 1),
]


def write(rows_by_table: dict[str, list], data_dir: Path) -> str:
    """Write every shop table to ``data_dir`` as Parquet. Tables missing from ``rows_by_table`` are empty."""
    for name, columns in SCHEMAS.items():
        write_table(name, rows_by_table.get(name, []), data_dir / f"{name}.parquet")
    return str(data_dir)


def write_table(name: str, rows: list[tuple], path: Path) -> None:
    records = [dict(zip(SCHEMAS[name], row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(SCHEMAS[name])), path)


def generate_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    transactions = [_random_transaction(rng) for _ in range(900)]
    # This user buys two products with opposite vectors, which sum to zero.
    zero_sum_purchases = [
        (0, product_id, UNDECIDED, 1, f"2024-04-{day} 12:00:00")
        for product_id, day in ((3, 10), (4, 20))
    ]
    users, products = (
        [make_row(rng) for _ in range(260)]
        for make_row in (_random_user, _random_product)
    )
    vectors = _random_product_vectors(rng)
    return {
        "landed_users": _add_nulls_and_duplicates(rng, users[:60]),
        "landed_products": _add_nulls_and_duplicates(rng, products[:110]),
        "landed_transactions": _add_nulls_and_duplicates(rng, transactions[:500])
        + zero_sum_purchases,
        "user_messages": _messages(rng, "landed_users", users[50:]),
        "product_messages": _messages(rng, "landed_products", products[100:]),
        "transaction_messages": _messages(
            rng, "landed_transactions", transactions[480:] + zero_sum_purchases * 3
        ),
        "stored_product_vectors": list(vectors.items()),
        "stored_user_vectors": _random_user_vectors(rng, vectors),
        "recommend_requests": [
            (request_id, _random_time(rng), _random_request(rng))
            for request_id in range(200)
        ],
    }


def _random_skewed_id(
    dice: random.Random, hot_key: int, candidate_ids: list[int]
) -> int:
    return hot_key if dice.random() < 1 / 3 else dice.choice(candidate_ids)


def _random_time(dice: random.Random) -> datetime:
    """Return a timestamp, usually on a 10-minute boundary so that ties and exact 30-minute gaps are common."""
    return dice.choice(_PEAK_TIMES) + timedelta(
        minutes=10 * dice.randrange(40), seconds=dice.choice([0, 0, 0, 1])
    )


def _random_user(dice: random.Random) -> tuple:
    age = dice.choice([-1, 0, 19, 20, 25, 240])
    gender = dice.choice(["M", "F", "F", "f", ""])
    return (
        _random_skewed_id(dice, GUEST, [*USER_IDS, 500]),
        dice.choice(_NAMES),
        age,
        gender,
    )


def _random_product(dice: random.Random) -> tuple:
    product_id = _random_skewed_id(dice, BESTSELLER, [*PRODUCT_IDS, 500])
    return (
        product_id,
        dice.choice(_NAMES),
        dice.choice(_CATEGORIES),
        dice.choice(_PRICES),
    )


def _random_transaction(dice: random.Random) -> tuple:
    timestamp = (
        dice.choice(_EDGE_CASE_TIMESTAMPS)
        if dice.random() < 0.08
        else str(_random_time(dice))
    )
    product_id = _random_skewed_id(dice, BESTSELLER, PRODUCT_IDS)
    user_id = _random_skewed_id(dice, GUEST, USER_IDS)
    return (
        dice.randrange(150),
        product_id,
        user_id,
        dice.choice([1, 2, 0, -1, 5000]),
        timestamp,
    )


def _add_nulls_and_duplicates(dice: random.Random, rows: list[tuple]) -> list[tuple]:
    rows_with_nulls = [
        tuple(None if dice.random() < 0.03 else value for value in row) for row in rows
    ]
    return [
        *rows_with_nulls,
        *dice.choices(rows + rows_with_nulls, k=len(rows) // 5),
        *[(None,) * len(rows[0])] * 2,
    ]


def _messages(dice: random.Random, table: str, rows: list[tuple]) -> list[tuple]:
    messages = []
    for index, row in enumerate(rows + dice.choices(rows, k=len(rows) // 4)):
        record = dict(zip(SCHEMAS[table], row))
        arrived_at = _random_time(dice)
        if record.get("timestamp", "") not in _EDGE_CASE_TIMESTAMPS:
            delay = timedelta(
                minutes=dice.choice([0, 1, 30, -30, 600]),
                milliseconds=dice.choice([0, 0, 1, -1]),
            )
            arrived_at = datetime.fromisoformat(record["timestamp"]) + delay
            record["quantity"] = dice.choice([record["quantity"], 3])
        messages.append(
            (index // 3 + 10, index % 3, arrived_at, _random_payload(dice, record))
        )
    return messages


def _random_request(dice: random.Random) -> str | None:
    payload = _random_payload(
        dice, {"user_id": _random_skewed_id(dice, GUEST, USER_IDS)}
    )
    return None if payload is None else payload.decode(errors="replace")


def _random_payload(dice: random.Random, record: dict) -> bytes | None:
    """Serialize the record as JSON, deliberately corrupting it with 20% probability."""
    field = dice.choice(list(record))
    payload = json.dumps(
        record, ensure_ascii=dice.random() < 0.5, indent=dice.choice([None, None, 2])
    ).encode()
    if dice.random() < 0.8:
        return payload
    variants = [
        {**record, field: dice.choice(_BAD_VALUES)},
        {key.upper() if key == field else key: value for key, value in record.items()},
        {"origin": {field: 0}, **record},
        [record],
    ]
    truncated = payload[: dice.randrange(1, len(payload))]
    return dice.choice(
        [
            *(json.dumps(variant).encode() for variant in variants),
            truncated,
            dice.choice(_MALFORMED_PAYLOADS),
        ]
    )


def _random_product_vectors(dice: random.Random) -> dict[int, list[float]]:
    vectors = {
        product_id: [dice.uniform(-1, 1) for _ in range(5)]
        for product_id in [*PRODUCT_IDS[:38], 100, 900]
    }
    for product_id, factor in (
        (4, -1),
        (9, 1),
        (10, 1),
        (100, 2),
        (2**53 + 1, 1),
        (2**53 + 2, 1),
        (11, 0),
        (12, 0),
    ):
        vectors[product_id] = [factor * value for value in vectors[3]]
    return vectors


def _random_user_vectors(
    dice: random.Random, product_vectors: dict[int, list[float]]
) -> list[tuple]:
    vector_overrides = {
        1: [0.0] * 5,
        2: product_vectors[3],
        3: product_vectors[3],
        GUEST: product_vectors[BESTSELLER],
    }
    rows = []
    for user_id in [*USER_IDS[:26], 600]:
        purchased_ids = dice.choices(
            PRODUCT_IDS[:-6], k=2_500 if user_id == GUEST else dice.randint(1, 8)
        )
        values = vector_overrides.get(user_id) or [
            dice.uniform(-1, 1) for _ in range(5)
        ]
        rows.append(
            (
                user_id,
                [str(product_id) for product_id in purchased_ids],
                {"type": 1, "values": values},
            )
        )
    return rows
