"""Check that large-table code paths return correct results without shuffling or retaining unnecessary data."""

import re

import numpy as np
import pyarrow as pa
import pytest
from tastemap.model import Model, SkipGram
from tastemap.operators.histories import chunk_histories, hold_out_last, sort_histories
from tastemap.operators.pooling import compute_user_vectors
from tastemap.sources.scratch import materialize
from tests.helpers import assert_same_rows, settings_changed
from tests.test_physical_plans import get_physical_plan


def test_large_model_pooling_avoids_per_purchase_vectors(spark, tight_limits):
    vectors_df = spark.range(100).selectExpr(
        "id AS product_id", "array(double(id), 1D) AS vector"
    )
    purchase_rows = [(7, product_id) for product_id in range(200)] + [
        (1, 4),
        (1, 4),
        (1, None),
        (1, 1),
        (2**60, 999),
        (None, 3),
    ]
    pooled_df = compute_user_vectors(
        spark.createDataFrame(purchase_rows, ["user_id", "product_id"]),
        Model(vectors_df, SkipGram(size=2)),
    )
    assert "FlatMapCoGroupsInArrow" in get_physical_plan(
        pooled_df
    ) and "partial_count" not in get_physical_plan(pooled_df)
    expected = [
        (7, 200, 100, [24.75, 0.5]),
        (1, 4, 3, [2.25, 0.75]),
        (2**60, 1, 0, [0, 0]),
        (None, 1, 1, [3, 1]),
    ]
    assert_same_rows(pooled_df, expected)


@pytest.fixture
def sentences(spark):
    products_expr = (
        "transform(sequence(1, 10), place -> pmod(xxhash64(id, place), 20)) AS products"
    )
    return materialize(
        spark.range(40 * spark.sparkContext.defaultParallelism).selectExpr(
            products_expr
        )
    )


@pytest.fixture
def purchases(spark):
    """Return skewed purchases: one for user 0, two for user 1 and the rest for user 2."""
    user_expr = "least((id + 1) DIV 2, 2) AS user_id"
    timestamp_expr = "'2024-01-01 00:00:00' AS timestamp"
    return spark.range(500).selectExpr(
        "id AS transaction_id", "id % 9 AS product_id", user_expr, timestamp_expr
    )


def test_hold_out_last_joins_only_history_tails(purchases, tight_limits):
    train_df, held_out_df = hold_out_last(purchases)
    assert_same_rows(
        held_out_df.select("user_id", "transaction_id", "train_purchases"),
        [(1, 2, 1), (2, 499, 496)],
    )
    assert_same_rows(train_df, purchases.where("transaction_id NOT IN (2, 499)"))
    assert "Union" in get_physical_plan(train_df).partition("Join")[0]


def test_chunks_long_histories_across_unaligned_batch_boundaries(
    spark, purchases, tight_limits
):
    with settings_changed(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 17}):
        chunks_df = chunk_histories(purchases, length=7, entry="transaction_id")
    long_history_chunks = [
        (2, chunk_index, list(range(start, min(start + 7, 500))))
        for chunk_index, start in enumerate(range(3, 500, 7))
    ]
    assert_same_rows(chunks_df, [(0, 0, [0]), (1, 0, [1, 2]), *long_history_chunks])
    assert "Range (" not in get_physical_plan(chunks_df)


@pytest.mark.parametrize("batch_rows", [1, 17])
def test_holds_out_only_last_purchase_of_sorted_histories(
    spark, any_limits, batch_rows
):
    lengths = {user: 1 + user % 9 for user in range(40)} | {2**60: 151}
    histories = {
        user: [i * 7 % 11 for i in range(length)] for user, length in lengths.items()
    }
    rows = [
        (i % 2, item, user, f"{i // 2:03}")
        for user, items in histories.items()
        for i, item in enumerate(items)
    ]
    purchases_df = spark.createDataFrame(
        rows[::-1], ["transaction_id", "product_id", "user_id", "timestamp"]
    )
    with settings_changed(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        train_histories, held_out_df = hold_out_last(sort_histories(purchases_df))
    assert_same_rows(
        held_out_df,
        [
            (user, items[-1], len(items) - 1)
            for user, items in histories.items()
            if items[1:]
        ],
    )
    expected_histories = {
        user: items[:-1] or items for user, items in histories.items()
    }
    expected_chunks = [
        (user, i // 3, items[i : i + 3])
        for user, items in expected_histories.items()
        for i in range(0, len(items), 3)
    ]
    assert_same_rows(chunk_histories(train_histories, length=3), expected_chunks)
    with pytest.raises(ValueError, match="only product_id"):
        chunk_histories(train_histories, entry="transaction_id")
