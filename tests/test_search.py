"""Tests comparing vector search with a brute-force baseline."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemap import limits
from tastemap.kernels.matching import Bar, ItemIndex, TopKConfig
from tastemap.kernels.search_tasks import further_probes, search_shelves, search_tile
from tastemap.operators import search
from tastemap.operators.search import VectorSearch
from tests.helpers import assert_same_rows, settings_changed

NO_EXCLUSIONS = np.empty(0, int), np.empty(0, int)


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_top_k(queries, ids, items, k, decimals=6, banned=()):
    """Return the top k matches for each query as (query row, rank, item ID, score) tuples."""
    matches, banned = [], set(banned)
    for row, scores in enumerate(queries @ items.T):
        scores = scores if decimals is None else scores.round(decimals)
        ranked = (i for i in np.lexsort((ids, -scores)) if (row, ids[i]) not in banned)
        matches += [
            (row, rank, int(ids[i]), float(scores[i]))
            for rank, i in zip(range(1, k + 1), ranked)
        ]
    return matches


def make_clustered_vectors(rng, count, dim):
    """Generate tightly clustered vectors, the first third of which are identical."""
    vectors = (
        rng.normal(size=(4, dim))[rng.integers(4, size=count)]
        + rng.normal(size=(count, dim)) / 5
    )
    vectors[: count // 3] = vectors[0]
    return vectors


def as_rows(matches):
    return zip(
        *(
            column.tolist()
            for column in (matches.rows, matches.ranks, matches.ids, matches.scores)
        )
    )


def table(spark, id_column, ids, vectors):
    return spark.createDataFrame(
        list(zip(map(int, ids), vectors.tolist())),
        f"{id_column} bigint, vector array<double>",
    )


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(
    seed=st.integers(0, 999),
    count=st.sampled_from([1, 9, 513, 3_000]),
    size=st.sampled_from([2, 5, 16]),
    k=st.sampled_from([1, 10, 700]),
)
def test_index_search_matches_brute_force(seed, count, size, k):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(count) + 2**60
    items = l2_normalize(make_clustered_vectors(rng, count, size))
    queries = np.vstack(
        [items[:1], items[-5:], l2_normalize(rng.normal(size=(10, size)))]
    )
    # For the first query, exclude all items identical to it, along with most other items.
    rows = np.r_[np.zeros(count * 9 // 10, int), 3, 3]
    excluded_ids = np.r_[ids[: count * 9 // 10], ids[-1], -1]
    matches = ItemIndex(ids, items).search(
        queries, Bar.lowest(TopKConfig(k, 6), len(queries)), rows, excluded_ids
    )
    assert_same_rows(
        as_rows(matches),
        brute_force_top_k(queries, ids, items, k, banned=zip(rows, excluded_ids)),
    )


@pytest.mark.parametrize("size", [1, 3, 16])
def test_inner_products_are_exact_for_zero_and_opposite_vectors(size):
    rng = np.random.default_rng(size)
    ids = rng.permutation(4_000)
    items = np.abs(rng.normal(size=(4_000, size))) * rng.lognormal(size=(4_000, 1))
    items[:4] = 0
    queries = np.vstack([np.zeros(size), -np.ones(size), rng.normal(size=(20, size))])
    matches = ItemIndex(ids, items).search(
        queries, Bar.lowest(TopKConfig(10, None), len(queries)), *NO_EXCLUSIONS
    )
    assert_same_rows(as_rows(matches), brute_force_top_k(queries, ids, items, 10, None))


@pytest.fixture
def share_scored(monkeypatch):
    """Return a function that runs a search and reports the fraction of query-item pairs scored."""
    pair_counts = []
    original_score_cell = ItemIndex._score_cell

    def score_cell_spy(index, cell, rows, *args):
        pair_counts.append(len(rows) * len(index._members[cell]))
        return original_score_cell(index, cell, rows, *args)

    def measure_scored_fraction(queries, items, decimals=6):
        pair_counts.clear()
        threshold = Bar.lowest(TopKConfig(10, decimals), len(queries))
        ItemIndex(np.arange(len(items)), items).search(
            queries, threshold, *NO_EXCLUSIONS
        )
        return sum(pair_counts) / len(queries) / len(items)

    monkeypatch.setattr(ItemIndex, "_score_cell", score_cell_spy)
    return measure_scored_fraction


def test_search_scores_small_fraction_of_large_index_with_duplicates(share_scored):
    items = l2_normalize(make_clustered_vectors(np.random.default_rng(0), 150_000, 5))
    assert share_scored(items[::100], items) < 1 / 50


def test_high_dimensional_search_scores_smaller_fraction_as_catalog_grows(share_scored):
    rng = np.random.default_rng(0)
    cosine_fracs = []
    dot_fracs = []
    for count in (20_000, 160_000):
        centroids = rng.normal(size=(count // 60, 16))
        items = l2_normalize(
            centroids[rng.integers(len(centroids), size=count)]
            + 0.3 * rng.normal(size=(count, 16))
        )
        cosine_fracs.append(share_scored(items[:300], items))
        dot_fracs.append(
            share_scored(items[:300], items * rng.lognormal(0, 0.5, (count, 1)), None)
        )
    assert cosine_fracs[1] < min(0.7 * cosine_fracs[0], 0.25) and dot_fracs[1] < min(
        0.7 * dot_fracs[0], 0.1
    )


def test_probe_batch_size_is_bounded_by_query_count():
    items = l2_normalize(np.random.default_rng(0).normal(size=(20_000, 16)))
    layout = SimpleNamespace(
        value=(ItemIndex(np.arange(len(items)), items)._tree, [""])
    )
    thresholds = {
        "query_id": range(50),
        "shelf": [""] * 50,
        "item_id": [0] * 50,
        "score": [-1.0] * 50,
        "cell": [-1] * 50,
    }
    batch = pa.record_batch(thresholds | {"vector": items[:50].tolist()})
    assert [
        len(probes) for probes in further_probes(layout, TopKConfig(10, 6), [batch])
    ] == [50] * 64


@pytest.mark.parametrize("index_rows", [10_000, 100], ids=["broadcast", "cells"])
@pytest.mark.parametrize(
    "inner_product", [False, True], ids=["cosine", "inner_product"]
)
def test_distributed_search_matches_brute_force(spark, index_rows, inner_product):
    rng = np.random.default_rng(1)
    ids = rng.permutation(1_500) - 20
    items = make_clustered_vectors(rng, 1_500, 5)
    queries = make_clustered_vectors(rng, 400, 5)
    queries[-1] = items[0]
    exclusions = [(399, int(item)) for item in ids[:1_495]] + [
        (5, int(item)) for item in ids[::2]
    ]
    with settings_changed(spark, {limits.INDEX_ROWS.setting: index_rows}):
        vector_search = VectorSearch(
            table(spark, "item", ids, items), "item", inner_product=inner_product
        )
        exclusions_df = spark.createDataFrame(exclusions, ["query", "item"])
        actual = vector_search.top(
            table(spark, "query", range(400), queries),
            "query",
            10,
            excluded=exclusions_df,
        )
    baseline_args = (
        (queries, ids, items, 10, None)
        if inner_product
        else (l2_normalize(queries), ids, l2_normalize(items), 10, 6)
    )
    assert_same_rows(actual, brute_force_top_k(*baseline_args, exclusions))


def test_search_handles_more_groups_than_per_tree_limit(
    spark, tight_limits, monkeypatch
):
    monkeypatch.setattr(search, "_MAX_SHELVES", 4)
    rng = np.random.default_rng(2)
    ids = np.arange(140)
    items = l2_normalize(rng.normal(size=(140, 3)))
    queries = l2_normalize(rng.normal(size=(20, 3)))
    items_df = table(spark, "item", ids, items).selectExpr(
        "*", "string(item % 7) AS aisle"
    )
    actual = VectorSearch(items_df, "item", shelf="aisle").top(
        table(spark, "query", range(20), queries), "query", 3
    )
    expected = [
        (row, str(aisle), *match)
        for aisle in range(7)
        for row, *match in brute_force_top_k(queries, ids[aisle::7], items[aisle::7], 3)
    ]
    assert_same_rows(actual, expected)


def test_cosine_search_ignores_magnitude_and_drops_zero_vectors(spark):
    items = table(
        spark,
        "item",
        [1, 2, 3, 10],
        np.array([[0, 1e-300], [1e300, 0], [0, 0], [-2.0, 0]]),
    )
    queries = table(
        spark,
        "query",
        [1, 2, 3],
        np.array([[4e-200, 3e-200], [4e200, 3e200], [0, -0.0]]),
    )
    expected = [
        (query, *match)
        for query in (1, 2)
        for match in [(1, 2, 0.8), (2, 1, 0.6), (3, 10, -0.8)]
    ]
    assert_same_rows(VectorSearch(items, "item").top(queries, "query", 10), expected)


def test_search_rejects_zero_k(spark):
    items = table(spark, "item", [1], np.ones((1, 2)))
    with pytest.raises(ValueError, match="k=0"):
        VectorSearch(items, "item").top(items, "item", 0)


def test_high_dimensional_search_sorts_few_extra_candidates(monkeypatch):
    rng = np.random.default_rng(0)
    sort_sizes = []
    original_lexsort = np.lexsort
    items = l2_normalize(rng.normal(size=(30_000, 16)))
    queries = l2_normalize(rng.normal(size=(200, 16)))
    monkeypatch.setattr(
        np,
        "lexsort",
        lambda keys: sort_sizes.append(len(keys[0])) or original_lexsort(keys),
    )
    ItemIndex(np.arange(len(items)), items).search(
        queries, Bar.lowest(TopKConfig(10, 6), len(queries)), *NO_EXCLUSIONS
    )
    assert max(sort_sizes) < 11 * len(queries)


def test_search_resolves_score_differences_below_float32_precision():
    rng = np.random.default_rng(0)
    ids = np.arange(3_000)
    items = 1 + rng.normal(size=(3_000, 16)) / 1e9
    queries = rng.normal(size=(30, 16))
    matches = ItemIndex(ids, items).search(
        queries, Bar.lowest(TopKConfig(10, None), len(queries)), *NO_EXCLUSIONS
    )
    assert_same_rows(as_rows(matches), brute_force_top_k(queries, ids, items, 10, None))


def test_groups_that_fit_in_one_task_skip_top_k_merge(spark):
    rng = np.random.default_rng(3)
    ids = np.arange(140)
    items = l2_normalize(rng.normal(size=(140, 3)))
    queries = l2_normalize(rng.normal(size=(20, 3)))
    items_df = table(spark, "item", ids, items).selectExpr(
        "*", "string(least(item DIV 20, 4)) AS aisle"
    )
    queries_df = table(spark, "query", range(20), queries)
    exclusions = [(3, item) for item in range(1, 139)]
    with settings_changed(spark, {limits.INDEX_ROWS.setting: 45}):
        small, mixed = (
            VectorSearch(df, "item", shelf="aisle")
            for df in (items_df.where("item < 80"), items_df)
        )
        assert (
            "Window"
            not in small.top(queries_df, "query", 3)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        actual = mixed.top(
            queries_df,
            "query",
            3,
            excluded=spark.createDataFrame(exclusions, ["query", "item"]),
        )
        assert mixed.top(queries_df.limit(0), "query", 3).isEmpty()
    expected = [
        (row, str(aisle), *match)
        for aisle, item_ids in enumerate(np.split(ids, [20, 40, 60, 80]))
        for row, *match in brute_force_top_k(
            queries, item_ids, items[item_ids], 3, banned=exclusions
        )
    ]
    assert_same_rows(actual, expected)


def test_large_k_reduces_query_batch_size(monkeypatch):
    vectors = l2_normalize(np.random.default_rng(0).normal(size=(3_000, 3))).tolist()
    batch_sizes = []
    original_search = ItemIndex.search
    monkeypatch.setattr(
        ItemIndex,
        "search",
        lambda *args: batch_sizes.append(len(args[1])) or original_search(*args),
    )
    queries = pa.table(
        {
            "query_id": range(3_000),
            "vector": vectors,
            "banned": pa.nulls(3_000, pa.list_(pa.int64())),
        }
    )
    items = pa.table(
        {"item_id": range(300), "shelf": [""] * 300, "vector": vectors[:300]}
    )
    assert (
        len(search_tile(search_shelves, TopKConfig(250, 6), queries, items))
        == 3_000 * 250
    )
    assert batch_sizes == [1_000] * 3
