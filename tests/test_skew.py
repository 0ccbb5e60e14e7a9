"""Tests that skew handling splits hot keys across tasks and matches standard join and window results."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tastemap import limits
from tastemap.entities import TRANSACTIONS
from tastemap.operators import ordered
from tastemap.operators.ordered import ordered_groups
from tastemap.operators.skew import skew_aware_join
from tastemap.plans.sales import bought_together
from tests.helpers import assert_same_rows, collect_rows, settings_changed

NUM_ROWS = 3_000


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where key 0 has a third of the rows, nearly all with the same time value."""
    return spark.range(NUM_ROWS).selectExpr(
        "IF(id % 3 = 0, 0, id % 200) AS key",
        "IF(id % 3 = 0 AND id % 50 > 0, 'noon', string(hash(id) % 20)) AS time",
        "id",
        "IF(id % 97 = 0, id, NULL) AS rare",
    )


@pytest.mark.parametrize("backwards", [False, True])
def test_running_aggregates_match_standard_window(rows, any_limits, backwards):
    order = map(F.desc if backwards else F.asc, ["time", "id"])
    window = (
        Window.partitionBy("key")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = rows.withColumns(
        {
            "total": F.coalesce(F.sum("rare").over(window), F.lit(0)),
            "seen": F.last("rare", True).over(window),
        }
    )
    groups = ordered_groups(rows, ["key"], ["time", "id"])
    assert_same_rows(
        groups.running(
            {"total": F.col("rare")}, {"seen": F.col("rare")}, backwards
        ).rows,
        expected,
    )


def test_preceding_values_span_multiple_range_partitions(spark, rows, tight_limits):
    window = Window.partitionBy("key").orderBy("time", "id").rowsBetween(-40, -1)
    with settings_changed(spark, {limits.GROUP_ROWS.setting: 16}):
        actual = (
            ordered_groups(rows, ["key"], ["time", "id"])
            .preceding("id", 40, "before")
            .rows
        )
    assert_same_rows(
        actual, rows.withColumn("before", F.collect_list("id").over(window))
    )


@pytest.mark.parametrize("count", [2_000, 8_000])
@pytest.mark.parametrize(
    "key", ["id DIV 10", "IF(id % 5 = 0, -1, id DIV 10)"], ids=["even", "hot"]
)
def test_preceding_keeps_partition_size_bounded_as_table_grows(spark, count, key):
    df = spark.range(count).selectExpr(f"{key} AS key", "id")
    with settings_changed(
        spark,
        {
            limits.GROUP_ROWS.setting: 2_000
            // (2 * spark.sparkContext.defaultParallelism)
        },
    ):
        actual = ordered_groups(df, ["key"], ["id"]).preceding("id", 5, "before").rows
        row_counts = Counter(
            partition
            for partition, _ in collect_rows(
                actual.select(F.spark_partition_id(), "before")
            )
        )
        assert row_counts.total() == count and max(
            row_counts.values()
        ) <= 6 * limits.GROUP_ROWS.of(df)


def test_bought_together_ignores_duplicate_and_incomplete_rows_under_any_partitioning(
    spark, tmp_path, any_limits
):
    # Synthetic data: a guest alternating between two products, duplicates, a reused ID, nulls and empty strings.
    guest_rows = [(i, 1 + i % 2, 7, 1, "t") for i in range(1_000)]
    edge_cases = [
        (0, 3, 1, 1, ""),
        (0, 3, 1, 2, ""),
        (0, 1, 1, None, "t"),
        (0, 3, 1, 1, "u"),
        (0, 4, 2, 1, "t"),
    ]
    incomplete = [
        (None, 5, 1, 1, "t"),
        (1, None, 1, 1, "t"),
        (1, 5, None, 1, "t"),
        (1, 5, 1, 1, None),
        (None,) * 5,
    ]
    transactions = spark.createDataFrame(
        guest_rows * 2 + edge_cases + incomplete, TRANSACTIONS.schema
    )
    transactions.write.parquet(str(tmp_path / "landed_transactions.parquet"))
    count = 999 + 997 + 995
    expected = [
        (1, 1, 2, count, count / (count + 2)),
        (1, 2, 3, 2, 2 / (count + 2)),
        (2, 1, 1, count, 1.0),
        (3, 1, 1, 2, 1.0),
    ]
    assert_same_rows(bought_together(spark, str(tmp_path)), expected)


def test_chunk_boundaries_use_position_in_full_group(rows, any_limits):
    groups = defaultdict(list)
    for key, _, row_id, _ in sorted(collect_rows(rows)):
        groups[key].append(row_id)
    expected = [
        (key, i // 7, ids[i : i + 7])
        for key, ids in groups.items()
        for i in range(0, len(ids), 7)
    ]
    assert_same_rows(
        ordered_groups(rows, ["key"], ["time", "id"]).in_parts("id", 7, "ids"), expected
    )


def test_chained_running_aggregates_do_not_grow_query_plan(rows, tight_limits):
    first_pass = ordered_groups(rows, ["key"], ["time", "id"]).running(
        {"first": F.lit(1)}
    )
    third_pass = (
        first_pass.running({"second": F.col("first")})
        .running({"third": F.col("second")})
        .rows
    )
    assert third_pass._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 2
    assert all(
        third == math.comb(first, 3)
        for first, third in collect_rows(third_pass.select("first", "third"))
    )


def test_range_partition_size_is_at_most_twice_the_limit(rows, tight_limits):
    groups = ordered_groups(rows, ["key"], ["time", "id"])
    max_size = (
        groups.table.groupBy("key", "_stretch").count().agg(F.max("count")).first()[0]
    )
    assert max_size <= 2 * limits.GROUP_ROWS.of(rows)


def test_split_point_count_is_bounded(rows, tight_limits, monkeypatch):
    monkeypatch.setattr(ordered, "_MAX_CUTS", 4)
    numbered = ordered_groups(rows, ["key"], ["time", "id"]).running(
        {"earlier": F.lit(1)}
    )
    hot_key_df = numbered.table.where("key = 0")
    assert 1 < hot_key_df.select("_stretch").distinct().count() <= 6
    assert sorted(collect_rows(hot_key_df.select("earlier"))) == [
        (position,) for position in range(hot_key_df.count())
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, rows, tight_limits, how):
    rows = rows.withColumn("key", F.expr("IF(id % 7 = 1, NULL, key)"))
    lookup = spark.range(200).selectExpr("id DIV 2 AS key", "id AS label")
    assert_same_rows(
        skew_aware_join(rows, lookup, ["key"], how), rows.join(lookup, "key", how)
    )


def test_salted_join_splits_only_hot_key_across_partitions(spark, rows, tight_limits):
    with settings_changed(
        spark, {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 16}
    ):
        joined = skew_aware_join(rows, spark.range(200).toDF("key"), ["key"]).select(
            "key", F.spark_partition_id()
        )
        key_partitions = set(collect_rows(joined))
    assert sum(key == 0 for key, _ in key_partitions) >= 8
    assert sum(key == 1 for key, _ in key_partitions) == 1
