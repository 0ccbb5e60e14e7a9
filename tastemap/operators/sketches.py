"""Bounded-size sketches that can be persisted and merged later."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog with 2^13 registers: a standard error of 1.2%, in at most 4 KB.
_REGISTER_BITS = 13


def build_buyer_sketches(purchases: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of distinct buyers per product. Duplicate rows have no effect."""
    return purchases.groupBy("product_id").agg(
        F.hll_sketch_agg("user_id", _REGISTER_BITS).alias("sketch")
    )


def merge_buyer_sketches(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("product_id").agg(F.hll_union_agg("sketch").alias("sketch"))


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    return sketches.withColumn("buyers", F.hll_sketch_estimate("sketch")).drop("sketch")


def prune_frequent_users(counts: DataFrame, capacity: int) -> DataFrame:
    """Reduce (``user_id``, ``messages``) counts to at most ``capacity`` heavy hitters (Misra and Gries, 1982).

    Every count is decremented by that of the user ranked ``capacity + 1``. A row with a null ``user_id``
    accumulates the removed counts, so the total stays exact. The result can be merged with new counts and
    pruned repeatedly: no user is undercounted by more than that row's count divided by ``capacity + 1``.
    """
    totals = counts.groupBy("user_id").agg(F.sum("messages").alias("messages"))
    top_users = (
        totals.dropna().orderBy(F.desc("messages"), "user_id").limit(capacity + 1)
    )
    summary = top_users.agg(
        F.sort_array(F.collect_list(F.struct("messages", "user_id")), asc=False).alias(
            "leaders"
        )
    )
    return (
        summary.withColumn(
            "total", counts.agg(F.coalesce(F.sum("messages"), F.lit(0))).scalar()
        )
        .selectExpr("*", f"coalesce(get(leaders, {capacity}).messages, 0) AS cut")
        .selectExpr(
            "total",
            "transform(leaders, u -> (u.user_id, u.messages - cut AS messages)) AS kept",
        )
        .selectExpr(
            "kept", "total - aggregate(kept, 0L, (sum, u) -> sum + u.messages) AS rest"
        )
        .selectExpr(
            "inline(array_append(kept, (CAST(NULL AS BIGINT) AS user_id, rest AS messages)))"
        )
        .where("messages > 0")
    )
