"""Small test corpora. All texts, labels and credentials are synthetic."""

import random
import re
import string
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import assert_same_rows

SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = [
    "score",
    "label",
    "part",
    "count",
    "fields",
    "Fields_",
    "identity",
    "fingerprint",
    "component",
    "n_words",
    "kept",
    "secrets",
    "items",
    "earlier",
    "token_tree",
    "edited",
    "digest",
    "payload",
    "document",
    "fold",
    "point",
    "a.b",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sa", "né", "dor", "vi", "ba", "zu", "el"]
_COMMON_WORDS = ["the", "of", "and", "to", "in", "is", "a", "it"]


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fold(doc_id: int | None) -> int | None:
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % 5


def generate_text(seed: int, length: int = 120) -> str:
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        word = (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.35
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        return word + (
            ".\n" if position % 40 == 39 else ". " if position % 10 == 9 else " "
        )

    return "".join(map(generate_word, range(length))).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "Two WORDS",
    "two  words\n",
    "ÉCOLE école İstanbul K ß 梦梦 🙂 no break wide \x00 \x1c\x85 </s> <s>",
    "again and " * 40,
    "line\nline\n\n \n \nline\r\nline\r\n",
    "z" * 200_000,
    " " * 50_000 + "far",
    generate_text(0, 60_000),
]

EDGE_CASE_DOCUMENTS = [
    *enumerate(EDGE_CASE_TEXTS),
    *((100 + seed, generate_text(seed)) for seed in range(1, 60)),
    (101, generate_text(1)),
    (101, generate_text(1)),
    (102, generate_text(999)),
    (200, generate_text(3).upper()),
    (None, generate_text(4)),
    (None, generate_text(998)),
    (None, None),
    (-(2**63), generate_text(997)),
    (2**63 - 1, generate_text(5)),
]


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all four tables as Parquet, adding ``CONFLICTING_COLUMNS`` to each. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        columns = {
            column: pa.array([row[i] for row in rows], dtype)
            for i, (column, dtype) in enumerate(schema.items())
        }
        extra_columns = {
            column: pa.array(["extra"] * len(rows), pa.string())
            for column in CONFLICTING_COLUMNS
        }
        pq.write_table(pa.table(columns | extra_columns), folder / f"{name}.parquet")
    return str(folder)


def assert_matches_sql(df, data_dir: str, sql: str) -> None:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        expected = conn.execute(sql)
        assert df.columns == [column[0] for column in expected.description]
        assert_same_rows(df, expected.fetchall())
