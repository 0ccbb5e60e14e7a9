import base64
import random
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql import functions as F

from tastemap.llm.queries import TOKEN_RANKS_FILE, token_counts
from tastemap.llm.segment_tree import SegmentTree
from tastemap.llm.token_counts import PRE_TOKEN_PATTERN, TokenCounter
from tastemap.llm.tokenizer_files import default_path
from tastemap.sources.scratch import materialize
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_text, write_tables

EDITS = "doc_id bigint, edits array<struct<start: int, end: int, replacement: string>>"
FRAGMENTS = [
    *"aelrst   \n\n'.12é梦🙂 \x1c",
    "'ll",
    "'re",
    " the",
    "ing",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def count():
    lines = (
        Path(default_path(TOKEN_RANKS_FILE).removeprefix("file://"))
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


@pytest.fixture(scope="module")
def counter(spark):
    return TokenCounter(spark, default_path(TOKEN_RANKS_FILE), leaf_chars=4)


def test_segment_tree_locates_leaves_and_updates_sums():
    tree = SegmentTree.over([(3, 1), (0, 0), (5, 2)])
    assert [tree.locate(position) for position in (-1, 2, 3, 99)] == [
        (0, 0, 3),
        (0, 0, 3),
        (2, 3, 8),
        (2, 3, 8),
    ]
    tree.update(1, (4, 4))
    assert tree == SegmentTree.over([(3, 1), (4, 4), (5, 2)])


def test_materialized_trees_stay_exact_after_successive_edits(
    spark, as_documents, counter, count
):
    rng = random.Random(10)

    def generate_random_text(fragment_limit: int) -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(fragment_limit)))

    def generate_random_edits(text: str) -> list[tuple]:
        starts = sorted(rng.choices(range(len(text) + 1), k=rng.randrange(4)))
        ends = (
            min(start + rng.choice([0, 1, 2, 30]), limit)
            for start, limit in zip(starts, [*starts[1:], 999])
        )
        return [
            (start, end, generate_random_text(rng.choice([1, 3, 40])))
            for start, end in zip(starts, ends)
        ]

    texts = [generate_random_text(60) for _ in range(1_500)]
    indexed_df = counter.index(as_documents(texts))
    for _ in range(3):
        edits = list(enumerate(map(generate_random_edits, texts)))
        for doc_id, doc_edits in edits:
            for start, end, replacement in reversed(doc_edits):
                texts[doc_id] = (
                    texts[doc_id][:start] + replacement + texts[doc_id][end:]
                )
        edited_df = counter.edit(
            indexed_df.join(spark.createDataFrame(edits, EDITS), "doc_id").coalesce(2),
            "edits",
        )
        indexed_df = materialize(edited_df.drop("edits"))
        rows = indexed_df.orderBy("doc_id").collect()
        assert [(row.text, row.n_tokens) for row in rows] == [
            (text, count(text)) for text in texts
        ]
        assert all(
            SegmentTree.over(SegmentTree(*row.token_tree).leaves()) == row.token_tree
            for row in rows
        )


def test_handles_edge_case_edits(spark, as_documents, counter, count):
    cases = [
        (None, None, None),
        (None, [(0, 0, "new")], "new"),
        ("one two", [None, (None, 2, "x")], "one two"),
        ("one two", [(-5, 3, None), (99, 50, "!")], " two!"),
        ("one two", [(3, 3, "b"), (3, 3, "a")], "oneba two"),
        ("one two three", [(2, 9, "y"), (0, 5, "x"), (0, 5, "z")], "xhree"),
        ("one two", [(0, 7, "")], ""),
    ]
    edits_df = spark.createDataFrame(
        [(doc_id, case[1]) for doc_id, case in enumerate(cases)], EDITS
    )
    indexed_df = counter.index(
        as_documents([case[0] for case in cases]).withColumn("edited", F.lit("mine"))
    )
    result_df = counter.edit(indexed_df.join(edits_df, "doc_id"), "edits").select(
        "text", "n_tokens", "edited"
    )
    assert_same_rows(result_df, [(text, count(text), "mine") for _, _, text in cases])


def test_redacting_a_long_text_recounts_only_around_the_secret(spark, tmp_path, count):
    # The password is synthetic test data.
    original, redacted = (
        f"{generate_text(1, 9_000)} password: {value} {generate_text(2, 9_000)}"
        for value in ("f0" * 20, "[REDACTED]")
    )
    rows = token_counts(
        spark, write_tables(tmp_path, documents=[*EDGE_CASE_DOCUMENTS, (500, original)])
    ).collect()
    expected = [
        (doc_id, count(text), count(text)) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(
        (row[:3] for row in rows), [*expected, (500, count(original), count(redacted))]
    )
    assert 0 < sum(row.recounted_chars for row in rows) < 800
