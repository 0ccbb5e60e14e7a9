"""Check that approximate results match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tastemap.plans.common_sql import (
    DECODED,
    NEW_PURCHASES,
    PURCHASES,
    USER_VECTORS,
    closest,
    nearest_other_products,
)
from tastemap.plans.recommendations import recommend_approximate
from tastemap.plans.sales import (
    PERMILLES,
    history_length_quantiles,
    product_reach_approximate,
)
from tastemap.plans.users import similar_users_approximate
from tastemap.streaming.monitoring import stream_heavy_buyers
from tests.helpers import collect_rows, sql_rows

_USERS_AS_PRODUCTS = f"(SELECT user_id AS product_id, vector FROM {USER_VECTORS})"


@pytest.fixture(params=["sf0.01", pytest.param("sf0.1", marks=pytest.mark.thorough)])
def data_dir(request, sample_data):
    return str(sample_data / request.param)


@pytest.mark.parametrize(
    ("job", "exact_sql"),
    [
        (recommend_approximate, closest(k=60)),
        (similar_users_approximate, nearest_other_products(_USERS_AS_PRODUCTS, 60)),
    ],
    ids=["products", "users"],
)
def test_approximate_top_k_is_complete_with_exact_scores_and_high_recall(
    spark, data_dir, job, exact_sql
):
    exact_rows = sql_rows(data_dir, f"FROM {exact_sql}")
    exact_scores = {
        (query, item): similarity for query, _, item, similarity in exact_rows
    }
    cutoff_scores = {
        query: similarity for query, rank, _, similarity in exact_rows if rank == 10
    }
    actual = sorted(
        (query, rank, int(item), score)
        for query, rank, item, score in collect_rows(job(spark, data_dir))
    )
    assert [row[:2] for row in actual] == sorted(
        row[:2] for row in exact_rows if row[1] <= 10
    )
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert len({(query, item) for query, _, item, _ in actual}) == len(actual)
    assert all(
        similarity == exact_scores[query, item] for query, _, item, similarity in actual
    )
    assert sum(
        similarity >= cutoff_scores[query] for query, *_, similarity in actual
    ) >= 0.97 * len(actual)


def test_reach_is_within_five_percent(spark, data_dir):
    exact_sql = f"""
        SELECT product_id, coalesce(period, 'all'), count(DISTINCT user_id)
        FROM (SELECT product_id, user_id, 'landed' AS period FROM {PURCHASES}
              UNION ALL SELECT product_id, user_id, 'new' FROM {NEW_PURCHASES})
        GROUP BY product_id, ROLLUP (period)"""
    exact_counts = {
        (product, period): buyers
        for product, period, buyers in sql_rows(data_dir, exact_sql)
    }
    actual = collect_rows(product_reach_approximate(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(exact_counts)
    assert all(
        buyers == pytest.approx(exact_counts[product, period], rel=0.05)
        for product, period, buyers in actual
    )


def test_quantile_rank_error_is_within_one_permille(spark, data_dir):
    sql_by_measure = {
        "purchases_per_user": f"SELECT count(*) FROM {PURCHASES} GROUP BY user_id",
        "products_per_user": f"SELECT count(DISTINCT product_id) FROM {PURCHASES} GROUP BY user_id",
        "purchases_per_product": f"SELECT count(*) FROM {PURCHASES} GROUP BY product_id",
    }
    sorted_counts = {
        measure: sorted(count for (count,) in sql_rows(data_dir, sql))
        for measure, sql in sql_by_measure.items()
    }
    actual = collect_rows(history_length_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in actual) == [
        (measure, permille)
        for measure in sorted(sorted_counts)
        for permille in PERMILLES
    ]
    for measure, permille, population, estimate in actual:
        min_rank = bisect_left(sorted_counts[measure], estimate) + 1
        max_rank = bisect_right(sorted_counts[measure], estimate)
        tolerance = 0 if permille == 1000 else population / 1000 + 1
        assert population == len(sorted_counts[measure]) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= population * permille / 1000 <= max_rank + tolerance
        )


def test_reports_all_heavy_hitters_and_no_users_below_threshold(spark, data_dir):
    exact_sql = f"SELECT user_id, count(*) FROM {DECODED['transactions']} WHERE user_id IS NOT NULL GROUP BY ALL"
    exact_counts = Counter(dict(sql_rows(data_dir, exact_sql)))
    actual = collect_rows(stream_heavy_buyers(spark, data_dir))
    error_bound = exact_counts.total() / 1000
    assert {
        user for user, count in exact_counts.items() if count >= 2 * error_bound
    } <= {row[0] for row in actual}
    for user, estimate, total in actual:
        assert (
            total == exact_counts.total()
            and exact_counts[user] >= error_bound
            and abs(estimate - exact_counts[user]) <= error_bound
        )
