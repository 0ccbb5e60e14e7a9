"""Operator tests with inputs small enough to verify by hand."""

import random

import pytest

from tastemap.entities import TRANSACTIONS
from tastemap.model import Model, SkipGram
from tastemap.operators.cleaning import clean
from tastemap.operators.graphs import connected_components, page_rank, propagate_vectors
from tastemap.operators.histories import (
    chunk_histories,
    hold_out_last,
    merge_history_chunks,
)
from tastemap.operators.pooling import compute_user_vectors
from tastemap.operators.recommend import find_nearest_products
from tests.helpers import assert_same_rows, collect_rows


@pytest.fixture
def model(spark):
    vectors = [
        (1, [0.0, 1.0]),
        (2, [1.0, 0.0]),
        (3, [1.0, 1.0]),
        (4, [-1.0, 0.0]),
        (10, [2.0, 0.0]),
    ]
    return Model(
        spark.createDataFrame(vectors, "product_id bigint, vector array<double>"),
        SkipGram(size=2),
    )


def make_purchases(spark, histories):
    rows = [
        (position, item, user, "t")
        for user, items in histories.items()
        for position, item in enumerate(items)
    ]
    return spark.createDataFrame(rows, TRANSACTIONS.required_schema)


def test_history_deduplicates_ignoring_quantity_and_keeps_reused_ids(spark):
    transactions = [
        (0, 2, 1, 1, "2024-06-01 10:00:00"),
        (0, 2, 1, 1, "2024-06-01 10:00:00"),
        (0, 2, 1, 9, "2024-06-01 10:00:00"),
        (0, 10, 1, 1, "2024-06-02 10:00:00"),
        (0, 9, 1, 1, "2024-06-02 10:00:00"),
        (1, 2, 1, None, "2024-06-01 11:00:00"),
        (2, None, 1, 1, "2024-06-01 12:00:00"),
    ]
    chunks = chunk_histories(
        clean(spark.createDataFrame(transactions, TRANSACTIONS.schema), TRANSACTIONS),
        length=3,
    )
    assert_same_rows(chunks, [(1, 0, [2, 2, 9]), (1, 1, [10])])
    assert_same_rows(merge_history_chunks(chunks), [(1, ["2", "2", "9", "10"], 4)])


def test_hold_out_last_skips_single_purchase_histories(spark):
    remaining, held_out = hold_out_last(make_purchases(spark, {1: [5, 6, 5], 2: [7]}))
    assert_same_rows(
        remaining.select("user_id", "product_id"), [(1, 5), (1, 6), (2, 7)]
    )
    assert_same_rows(
        held_out.select("user_id", "product_id", "train_purchases"), [(1, 5, 2)]
    )


def test_pooling_and_ranking(spark, model):
    users = compute_user_vectors(
        make_purchases(spark, {1: [2, 2, 1], 2: [1, 99], 3: [99], 4: [2, 4]}), model
    )
    zero = [0.0, 0.0]
    assert_same_rows(
        users,
        [
            (1, 3, 3, [2 / 3, 1 / 3]),
            (2, 2, 1, [0.0, 0.5]),
            (3, 1, 0, zero),
            (4, 2, 2, zero),
        ],
    )
    assert sorted(collect_rows(find_nearest_products(users, model, k=3))) == [
        (1, 1, 3, 0.948683),
        (1, 2, 2, 0.894427),
        (1, 3, 10, 0.894427),
        (2, 1, 1, 1.0),
        (2, 2, 3, 0.707107),
        (2, 3, 2, 0.0),
    ]


def test_connected_components_handles_long_chains(spark):
    shuffled = random.Random(0).sample(range(1_000, 1_300), 300)
    edges = [(a, a + 1) for a in range(499)] + list(zip(shuffled, shuffled[1:]))
    nodes = spark.createDataFrame(
        [(node,) for node in [*range(501), *shuffled]], "id bigint"
    )
    expected = [
        *((node, 0, 500) for node in range(500)),
        (500, 500, 1),
        *((node, 1_000, 300) for node in shuffled),
    ]
    assert_same_rows(
        connected_components(nodes, spark.createDataFrame(edges, "a bigint, b bigint")),
        expected,
    )


def test_page_rank_redistributes_dangling_node_scores_uniformly(spark):
    edges = spark.createDataFrame(
        [(0, 1, 3), (0, 2, 1)], "source bigint, target bigint, weight bigint"
    )
    scores = page_rank(spark.range(4), edges, iterations=1, damping=0.5)
    base_score = 0.5 / 4 + 0.5 * (3 / 4) / 4
    assert_same_rows(
        scores,
        [
            (0, base_score),
            (1, base_score + 3 / 32),
            (2, base_score + 1 / 32),
            (3, base_score),
        ],
    )


def test_vectors_propagate_one_hop_per_iteration(spark, model):
    edges = [(20, 1, 3), (20, 2, 1), (21, 20, 1), (22, 21, 1), (30, 31, 1)]
    symmetric_edges = edges + [(b, a, count) for a, b, count in edges]
    cooccurrences = spark.createDataFrame(
        symmetric_edges, "product_id bigint, partner_id bigint, meetings bigint"
    )
    expected = [(19 + hop, [0.25, 0.75], hop) for hop in (1, 2, 3)]
    assert_same_rows(propagate_vectors(cooccurrences, model), expected)
