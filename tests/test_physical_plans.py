"""Tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest

from tastemap.entities import TRANSACTIONS
from tastemap.operators.messages import decode_purchases
from tastemap.plans import quality, recommendations, sales, users
from tastemap.sources.shop import Shop
from tests.helpers import settings_changed


def get_physical_plan(df):
    with settings_changed(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": 1_000}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(plan):
    return len(re.findall(r"(?<!Broadcast)Exchange ", plan))


def test_cleaning_pushes_down_filters_and_shuffles_once(spark, small_dir):
    plan = get_physical_plan(quality.clean_transactions(spark, small_dir))
    assert "IsNotNull(timestamp)" in plan and "quantity" not in plan
    assert count_shuffles(plan) == 1


def test_decode_purchases_parses_json_once_despite_filters(spark, small_dir):
    assert (
        get_physical_plan(
            decode_purchases(Shop(spark, small_dir).messages(TRANSACTIONS))
        ).count("from_json(")
        == 1
    )


def test_scoring_repartitions_users_once_and_prunes_history_column(spark, small_dir):
    plan = get_physical_plan(recommendations.recommend_all_users(spark, small_dir))
    assert (
        count_shuffles(plan) == 1
        and "REPARTITION_BY_NUM" in plan
        and "buyed_products" not in plan
    )


def test_pooling_uses_partial_aggregation_before_shuffle(spark, small_dir):
    plan = get_physical_plan(users.pool_user_vectors(spark, small_dir))
    assert (
        "partial_sum" in plan
        and "BroadcastHashJoin" in plan
        and count_shuffles(plan) == 2
    )


def test_top_k_applies_group_limit_before_shuffle(spark, small_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_physical_plan(sales.segment_bestsellers(spark, small_dir)),
    )


@pytest.mark.parametrize(
    "job",
    [users.pool_user_vectors, quality.orphan_purchases, sales.segment_bestsellers],
)
def test_table_above_threshold_is_not_broadcast(spark, small_dir, tight_limits, job):
    assert not re.search(
        "Broadcast|Cartesian", get_physical_plan(job(spark, small_dir))
    )
