"""Sales aggregations by product, user segment and co-purchase."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.entities import USERS
from tastemap.operators.cleaning import drop_incomplete
from tastemap.operators.ranking import top_k_per_group
from tastemap.operators.skew import skew_aware_join
from tastemap.sources.scratch import materialize

# A quantile's rank error is at most the population size divided by this value.
_QUANTILE_ACCURACY = 10_000


def product_sales(purchases: DataFrame) -> DataFrame:
    """Count ``purchases`` and distinct ``buyers`` per product."""
    return purchases.groupBy("product_id").agg(
        F.count("*").alias("purchases"), F.count_distinct("user_id").alias("buyers")
    )


def top_co_purchased_products(cooccurrences: DataFrame, k: int) -> DataFrame:
    """Return each product's top ``k`` co-purchased products, with their ``share`` of its total co-occurrences."""
    cooccurrences = materialize(cooccurrences)
    totals = cooccurrences.groupBy("product_id").agg(F.sum("meetings").alias("total"))
    top_pairs = top_k_per_group(
        cooccurrences, ["product_id"], [F.desc("meetings"), "partner_id"], k
    )
    return top_pairs.join(totals, "product_id").selectExpr(
        "product_id", "rank", "partner_id", "meetings", "meetings / total AS share"
    )


def bestsellers_by_segment(purchases: DataFrame, users: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` products by distinct ``buyers`` for each gender and age band.

    A user with conflicting records counts once in each of their segments.
    """
    complete_users = drop_incomplete(users, USERS)
    segments = complete_users.selectExpr(
        "user_id", "gender", "try_cast(floor(age / 10) * 10 AS INT) AS age_band"
    ).distinct()
    segment_purchases = skew_aware_join(
        purchases.select("user_id", "product_id").distinct(), segments, ["user_id"]
    )
    buyer_counts = segment_purchases.groupBy("gender", "age_band", "product_id").agg(
        F.count("*").alias("buyers")
    )
    top_products = top_k_per_group(
        buyer_counts, ["gender", "age_band"], [F.desc("buyers"), "product_id"], k
    )
    return top_products.select("gender", "age_band", "rank", "product_id", "buyers")


def coverage_by_threshold(purchases: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Count the products, purchases and users covered by the vocabulary at each ``min_count`` threshold."""
    purchase_counts = materialize(purchases.groupBy("user_id", "product_id").count())
    products = purchase_counts.groupBy("product_id").agg(F.sum("count").alias("sold"))
    # A user is covered if the best-selling product they purchased meets the threshold.
    users = (
        skew_aware_join(purchase_counts, products, ["product_id"])
        .groupBy("user_id")
        .agg(F.max("sold").alias("best"))
    )
    coverage_metrics = (
        F.struct(
            F.lit(min_count).alias("min_count"),
            F.expr(f"count_if(sold >= {min_count}) AS products"),
            F.expr(
                f"coalesce(sum(sold) FILTER (WHERE sold >= {min_count}), 0) AS purchases_covered"
            ),
            F.expr(f"count_if(best >= {min_count}) AS users_covered"),
            F.expr(f"count_if(best < {min_count}) AS users_lost"),
        )
        for min_count in thresholds
    )
    combined = products.select("sold").unionByName(
        users.select("best"), allowMissingColumns=True
    )
    return combined.agg(F.array(*coverage_metrics).alias("costs")).select(
        F.inline("costs")
    )


def size_quantiles(purchases: DataFrame, permilles: Sequence[int]) -> DataFrame:
    """Estimate quantiles of purchases per user, products per user and purchases per product.

    A permille of 1000 returns the exact maximum.
    """
    purchase_counts = purchases.groupBy("user_id", "product_id").count()
    per_user = purchase_counts.groupBy("user_id").agg(
        F.sum("count").alias("purchases"), F.count("*").alias("products")
    )
    per_product = purchase_counts.groupBy("product_id").agg(
        F.sum("count").alias("size")
    )
    sizes = per_user.selectExpr(
        "stack(2, 'purchases_per_user', purchases, 'products_per_user', products) AS (measure, size)"
    ).unionByName(per_product.selectExpr("'purchases_per_product' AS measure", "size"))
    summaries = sizes.groupBy("measure").agg(
        F.count("*").alias("population"),
        F.percentile_approx(
            "size", [permille / 1000 for permille in permilles], _QUANTILE_ACCURACY
        ).alias("found"),
        F.max("size").alias("greatest"),
    )
    return summaries.select(
        "*", F.posexplode(F.lit(list(permilles))).alias("place", "permille")
    ).selectExpr(
        "measure",
        "permille",
        "population",
        "IF(permille = 1000, greatest, found[place]) AS estimate",
    )
