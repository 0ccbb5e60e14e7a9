"""End-to-end job tests on synthetic datasets small enough to verify by hand."""

import json
from datetime import datetime

import pytest

from tastemap.plans.catalog import price_purchases_as_of, product_price_history
from tastemap.plans.recommendations import explain_recommendations, recommend_diverse
from tests import odd_shop
from tests.helpers import assert_same_rows


def at(hour: int) -> datetime:
    return datetime(2024, 4, 1, hour)


def messages(*arrivals: tuple[int, dict]) -> list[tuple]:
    return [
        (offset, 0, at(hour), json.dumps(record).encode())
        for offset, (hour, record) in enumerate(arrivals)
    ]


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory) -> str:
    prices = [(2, 10), (3, 10), (4, 12), (4, 8), (5, float("nan")), (6, 10)]
    transactions = [
        (1, str(at(1)), 1),
        (2, str(at(2)), 2),
        (3, str(at(5)), 3),
        (3, str(at(5)), 9),
        (4, "noon", 1),
    ]
    fields = ("transaction_id", "timestamp", "quantity")
    product_vectors = {1: (4, 3), 2: (8, 6), 3: (3, -4), 4: (0, 0)}
    tables = {
        "product_messages": messages(
            *((hour, {"product_id": 1, "price": price}) for hour, price in prices)
        ),
        "transaction_messages": messages(
            *(
                (9, dict(zip(fields, row), product_id=1, user_id=5))
                for row in transactions
            )
        ),
        "stored_product_vectors": [
            (product_id, [x, y, 0, 0, 0])
            for product_id, (x, y) in product_vectors.items()
        ],
        "stored_user_vectors": [
            (5, ["2", "4", "9", "2"], {"type": 1, "values": [2, 0, 0, 0, 0]})
        ],
    }
    return odd_shop.write(tables, tmp_path_factory.mktemp("by-hand"))


def test_price_history_closes_interval_on_price_change(spark, shop_dir):
    intervals = [
        (10.0, at(2), at(4)),
        (12.0, at(4), at(4)),
        (8.0, at(4), at(6)),
        (10.0, at(6), None),
    ]
    expected = [
        (1, version, *interval) for version, interval in enumerate(intervals, 1)
    ]
    assert_same_rows(product_price_history(spark, shop_dir), expected)


def test_as_of_join_uses_latest_price_at_purchase_time(spark, shop_dir):
    priced_df = price_purchases_as_of(spark, shop_dir).select(
        "transaction_id", "quantity", "price", "amount"
    )
    assert_same_rows(
        priced_df,
        [(1, 1, None, None), (2, 2, 10.0, 20.0), (3, 3, 8.0, 24.0), (4, 1, None, None)],
    )


def test_explanation_is_most_similar_other_purchased_product(spark, shop_dir):
    expected = [
        (5, 1, "1", False, "2", 1.0),
        (5, 2, "2", True, None, None),
        (5, 3, "3", False, "2", 0.0),
    ]
    assert_same_rows(explain_recommendations(spark, shop_dir), expected)


def test_diversity_reranking_prefers_dissimilar_product(spark, shop_dir):
    # MMR scores after selecting product 1: collinear product 2 gets 0.7 * 0.8 - 0.3 * 1, product 3 gets 0.7 * 0.6 - 0.3 * 0.
    assert_same_rows(
        recommend_diverse(spark, shop_dir),
        [(5, 1, "1", 0.8), (5, 2, "3", 0.6), (5, 3, "2", 0.8)],
    )
