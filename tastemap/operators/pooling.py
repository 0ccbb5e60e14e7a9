"""User vectors computed by pooling the vectors of purchased products."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.functions.vectors import (
    cosine,
    is_nonzero,
    map_dimensions,
    vector_mean,
    vector_sum,
)
from tastemap.kernels.pooling import sum_vectors_by_user
from tastemap.limits import BLOCK_ROWS, GROUP_ROWS
from tastemap.model import Model
from tastemap.operators.histories import group_purchases_by_user
from tastemap.operators.skew import (
    KeySalter,
    skew_aware_join,
    fits_broadcast,
    fits_one_task,
)
from tastemap.sources.scratch import materialize


def compute_user_vectors(
    purchases: DataFrame, model: Model, purchase_count: int | None = None
) -> DataFrame:
    """Return ``purchases``, ``known_purchases`` and the mean product ``vector`` for each buyer.

    Repeat purchases add weight. Out-of-vocabulary products count toward the denominator, so a user with no
    known products gets the zero vector.

    For large models, the purchases are first materialized and counted. If they are read directly from a
    materialized table, pass its row count as ``purchase_count`` to skip both steps.
    """
    if not fits_broadcast(
        model.vectors.select("product_id", "vector")
    ) and not fits_one_task(purchases):
        return _compute_user_vectors_in_blocks(purchases, model, purchase_count)
    return (
        _with_vectors(purchases, model, "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("purchases"),
            F.count("vector").alias("known_purchases"),
            vector_mean("vector", model.settings.size).alias("vector"),
        )
    )


def update_user_vectors(
    user_vectors: DataFrame, purchases: DataFrame, model: Model
) -> DataFrame:
    """Merge new ``purchases`` into ``user_vectors``, this function's previous output for those buyers.

    This is the incremental form of ``compute_user_vectors``. Rows also keep the vector sum, ``total``, so
    the result doesn't depend on how purchases were batched.
    """
    previous_totals = user_vectors.drop("vector")
    increments = _with_vectors(purchases, model, "left").selectExpr(
        "user_id",
        "1 AS purchases",
        "nvl2(vector, 1, 0) AS known_purchases",
        "vector AS total",
    )
    totals = (
        increments.unionByName(previous_totals)
        .groupBy("user_id")
        .agg(
            F.sum("purchases").alias("purchases"),
            F.sum("known_purchases").alias("known_purchases"),
            vector_sum("total", model.settings.size).alias("total"),
        )
    )
    return totals.withColumn(
        "vector", map_dimensions("total[{i}] / purchases", model.settings.size)
    )


def compute_decayed_user_vectors(
    purchases: DataFrame, model: Model, decay: float
) -> DataFrame:
    """Return a recency-weighted ``vector`` per buyer, where each purchase has ``decay`` times the next one's weight.

    Only purchases of products with a nonzero vector are included.
    """
    nonzero_model = Model(model.vectors.where(is_nonzero("vector")), model.settings)
    ranked = group_purchases_by_user(
        _with_vectors(purchases, nonzero_model, "inner")
    ).running(sums={"newer": F.lit(1)}, backwards=True)
    weighted = ranked.rows.withColumn("weight", F.pow(decay, "newer"))
    return weighted.groupBy("user_id").agg(
        vector_sum("vector", model.settings.size, "weight").alias("vector")
    )


def running_affinity(purchases: DataFrame, model: Model) -> DataFrame:
    """Compute the cosine similarity between each purchased product and the user's vector before that purchase."""
    dim = model.settings.size
    sums = {f"taste{i}": F.expr(f"vector[{i}]") for i in range(dim)}
    sums |= {
        "earlier": F.lit(1),
        "known_before": F.col("vector").isNotNull().cast("int"),
    }
    running_totals = (
        group_purchases_by_user(_with_vectors(purchases, model, "left"))
        .running(sums)
        .rows
    )
    return running_totals.withColumn("taste", map_dimensions("taste{i}", dim)).select(
        "user_id",
        (F.col("earlier") + 1).alias("position"),
        "product_id",
        "known_before",
        cosine("taste", "vector", dim).alias("affinity"),
    )


def _compute_user_vectors_in_blocks(
    purchases: DataFrame, model: Model, purchase_count: int | None
) -> DataFrame:
    """Pool by block of users, shuffling each required vector once per block rather than once per purchase."""
    user_products = purchases.select("user_id", "product_id")
    dim = model.settings.size
    if purchase_count is None:
        user_products = materialize(user_products)
        purchase_count = user_products.count()
    num_cores = user_products.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        math.ceil(purchase_count / BLOCK_ROWS.of(user_products)),
        min(purchase_count // GROUP_ROWS.of(user_products) + 1, num_cores),
    )
    block_id = (
        F.pmod(F.xxhash64("user_id", "_salt"), F.lit(num_blocks))
        .cast("int")
        .alias("block")
    )
    partitioned = (
        KeySalter(user_products, ["user_id"])
        .spread(user_products)
        .select(block_id, *user_products.columns)
        .repartitionById(num_blocks, "block")
    )

    vector = map_dimensions("coalesce(vector[{i}], 0D)", dim).alias("vector")
    vectors = (
        model.vectors.where("vector IS NOT NULL")
        .select("product_id", vector)
        .hint("merge")
    )
    block_vectors = (
        partitioned.select("block", "product_id").distinct().join(vectors, "product_id")
    )
    # Both sides share lineage; toDF re-aliases the columns so that cogroup can resolve them unambiguously.
    block_vectors = (
        block_vectors.toDF(*block_vectors.columns)
        .repartitionById(num_blocks, "block")
        .groupBy("block")
    )
    schema = f"user_id {user_products.dtypes[0][1]}, purchases bigint, known_purchases bigint, total array<double>"
    partial_sums = (
        partitioned.groupBy("block")
        .cogroup(block_vectors)
        .applyInArrow(lambda left, right: sum_vectors_by_user(dim, left, right), schema)
    )
    counts = (F.sum(name).alias(name) for name in ("purchases", "known_purchases"))
    totals = partial_sums.groupBy("user_id").agg(
        *counts, vector_sum("total", dim).alias("total")
    )
    return totals.withColumn(
        "vector", map_dimensions("total[{i}] / purchases", dim)
    ).drop("total")


def _with_vectors(purchases: DataFrame, model: Model, how: str) -> DataFrame:
    return skew_aware_join(
        purchases, model.vectors.select("product_id", "vector"), ["product_id"], how
    )
