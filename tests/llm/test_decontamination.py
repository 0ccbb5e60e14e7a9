import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tastemap.llm import queries_sql
from tastemap.llm.decontamination import decontaminate, remove_passages
from tastemap.llm.queries import benchmark_overlap, table
from tastemap.llm.suffix_automaton import SuffixAutomaton
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_matches_sql,
    generate_text,
    words,
    write_tables,
)

BENCHMARK_ITEMS = [
    (9, " ".join(words(generate_text(1))[10:40]).upper()),
    (10, " ".join(words(generate_text(1))[25:60])),
    (10, " -- ".join(words(generate_text(2))[:10])),
    (11, " ".join(words(generate_text(5))[:9]) + " otherwise"),
    (12, "two, words"),
    (12, "two, words"),
    (13, "again and " * 9),
    (14, "梦梦"),
    (None, "one"),
    (15, "?!"),
    (16, None),
]

sequences = st.lists(st.integers(0, 2), max_size=14)


@pytest.fixture(scope="module")
def leaky_corpus(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("leaky"),
        documents=EDGE_CASE_DOCUMENTS,
        benchmark=BENCHMARK_ITEMS,
    )


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    st.lists(sequences, max_size=5),
    sequences,
    st.integers(1, 6),
    st.sampled_from([0.5, 1.0]),
)
def test_suffix_automaton_matches_brute_force_search(items, text, window, coverage):
    def occurs_in(ngram: list[int], item: list[int]) -> bool:
        return any(
            item[start : start + len(ngram)] == ngram for start in range(len(item))
        )

    def longest_match_length(end: int) -> int:
        return max(
            end - start
            for start in range(end)
            for item in items
            if occurs_in(text[start:end], item)
        )

    window_sizes = [min(window, math.ceil(coverage * len(item))) for item in items]
    expected = {
        (end - size, end, longest_match_length(end), item_id)
        for item_id, size in enumerate(window_sizes)
        for end in range(size, len(text) + 1)
        if size and occurs_in(text[end - size : end], items[item_id])
    }
    matches = SuffixAutomaton(list(enumerate(items)), window, coverage).occurrences(
        text
    )
    assert {
        (*span, item_id) for *span, item_ids in matches for item_id in item_ids
    } == expected


@pytest.mark.parametrize("corpus", ["leaky_corpus", "small_dir"])
def test_benchmark_overlap_matches_reference_sql(spark, corpus, request):
    data_dir = request.getfixturevalue(corpus)
    assert_matches_sql(
        benchmark_overlap(spark, data_dir), data_dir, queries_sql.BENCHMARK_OVERLAP
    )


def test_removes_spans_reaching_length_or_coverage_threshold(spark, as_documents):
    benchmark = spark.createDataFrame(
        [("long", "a b c d e f g h"), ("short", "w x y z")], ["item_id", "text"]
    )
    texts = ["é🙂 A b, c d e f! Then x y z.", "a b c d and w x", None]
    cleaned = decontaminate(as_documents(texts), benchmark, window=5, coverage=0.75)
    assert_same_rows(
        cleaned.select("doc_id", "n_hit", "longest_match", "items", "clean_text"),
        [
            (0, 9, 6, ["long", "short"], "é🙂 \n! Then \n."),
            (1, 0, 0, [], texts[1]),
            (2, 0, 0, [], None),
        ],
    )


def test_splitting_benchmark_into_blocks_does_not_change_results(
    spark, leaky_corpus, tight_limits
):
    documents, benchmark = (
        table(spark, leaky_corpus, name) for name in ("documents", "benchmark")
    )
    expected = decontaminate(documents, benchmark)
    assert_same_rows(decontaminate(documents, benchmark, block_bytes=300), expected)


def test_removes_nested_passages_and_drops_documents_exceeding_max_cuts(
    spark, as_documents
):
    benchmark = spark.createDataFrame([(1, "a b")], ["item_id", "text"])
    texts = ["x a b y", "x a a b b y", "x a a a b b b y", "b a", "", None]
    cleaned = remove_passages(
        as_documents(texts).withColumn("items", F.lit("own")), benchmark, max_cuts=2
    )
    expected = [
        (0, "x \n y", 2),
        (1, "x \n y", 4),
        (3, "b a", 0),
        (4, "", 0),
        (5, None, 0),
    ]
    assert_same_rows(
        cleaned, [(doc_id, text, "own", n_cut) for doc_id, text, n_cut in expected]
    )
