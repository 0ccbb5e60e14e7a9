"""Ranked product recommendations, with columns ``user_id``, ``rank``, ``product_id`` and ``similarity``."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.functions.vectors import cosine, is_nonzero, rounded
from tastemap.kernels.diversity import pick_diverse
from tastemap.model import Model
from tastemap.operators.ordered import collect_in_order
from tastemap.operators.search import SIMILARITY_DECIMALS, VectorSearch
from tastemap.operators.skew import skew_aware_join, skew_aware_semi_join
from tastemap.sources.scratch import materialize

DEFAULT_TOP_K = 10


def build_product_search(model: Model) -> VectorSearch:
    return VectorSearch(model.vectors, "product_id")


def find_nearest_products(
    user_vectors: DataFrame, model: Model, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each user's top ``k`` products by cosine similarity.

    Previously purchased products remain eligible. Users with a zero vector get no results.
    """
    return build_product_search(model).top(user_vectors, "user_id", k)


def format_recommendations(recommendations: DataFrame) -> DataFrame:
    """Format recommendations for clients by casting ``product_id`` to a string."""
    return recommendations.withColumn("product_id", F.col("product_id").cast("string"))


def lookup_users(requests: DataFrame, user_vectors: DataFrame) -> DataFrame:
    """Look up each user in the decoded requests, returning their row, ``requests`` count and ``found`` flag."""
    request_counts = (
        requests.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count("*").alias("requests"))
    )
    return request_counts.join(user_vectors, "user_id", "left").withColumn(
        "found", F.col("vector").isNotNull()
    )


def answer(
    requests: DataFrame,
    user_vectors: DataFrame,
    search: VectorSearch,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Add a ``status`` to each decoded request and, for known users, an array of recommended ``products``.

    The status is 'ok', 'invalid', 'unknown_user' or 'no_result'. Users with multiple requests are scored once.
    """
    requested_users = skew_aware_semi_join(
        user_vectors.select("user_id", "vector"), requests, ["user_id"]
    )
    entry = F.struct("product_id", "similarity")
    recommendations = format_recommendations(
        search.top(requested_users, "user_id", k)
    ).groupBy("user_id")
    known_users = requested_users.join(
        recommendations.agg(collect_in_order(entry, ["rank"]).alias("products")),
        "user_id",
        "left",
    )
    known_users = materialize(
        known_users.select(
            "user_id", F.coalesce("products", F.array()).alias("products")
        )
    )
    status = (
        F.when(F.col("user_id").isNull(), "invalid")
        .when(F.col("products").isNull(), "unknown_user")
        .when(F.size("products") == 0, "no_result")
        .otherwise("ok")
    )
    return skew_aware_join(requests, known_users, ["user_id"], "left").withColumn(
        "status", status
    )


def bestsellers(purchases: DataFrame, k: int = DEFAULT_TOP_K) -> list[int]:
    """Return the ids of the ``k`` most purchased products, breaking ties by ascending id."""
    ranked = (
        purchases.groupBy("product_id").count().orderBy(F.desc("count"), "product_id")
    )
    return [row.product_id for row in ranked.take(k)]


def assign_static_list(users: DataFrame, product_ids: list[int]) -> DataFrame:
    """Assign the same ranked products to every row of ``users``, without similarity scores."""
    exploded = users.select(
        "user_id", F.posexplode(F.lit(product_ids).cast("array<bigint>"))
    )
    return exploded.selectExpr("user_id", "pos + 1 AS rank", "col AS product_id")


def with_fallback(
    recommendations: DataFrame, users: DataFrame, product_ids: list[int]
) -> DataFrame:
    """Fall back to ``product_ids`` for ``users`` with no recommendations; ``source`` records each row's origin."""
    recommendations = materialize(recommendations)
    unmatched_users = (
        users.select("user_id")
        .distinct()
        .join(recommendations.where("rank = 1"), "user_id", "left_anti")
    )
    fallback = assign_static_list(unmatched_users, product_ids).withColumn(
        "source", F.lit("bestsellers")
    )
    return recommendations.withColumn("source", F.lit("vectors")).unionByName(
        fallback, allowMissingColumns=True
    )


def explain(
    recommendations: DataFrame, purchases: DataFrame, model: Model
) -> DataFrame:
    """Annotate each recommendation with ``already_bought`` and the most similar other product the user purchased."""
    vectors = model.vectors.where(is_nonzero("vector")).select("product_id", "vector")
    recommended = materialize(
        skew_aware_join(recommendations.drop("similarity"), vectors, ["product_id"])
    )
    purchased = skew_aware_join(
        purchases.select("user_id", "product_id").distinct(), vectors, ["product_id"]
    )
    purchased = purchased.selectExpr(
        "user_id", "product_id AS owned_id", "vector AS owned"
    )

    is_same_product = F.col("owned_id") == F.col("product_id")
    similarity = rounded(
        cosine("owned", "vector", model.settings.size), SIMILARITY_DECIMALS
    )
    explanations = (
        skew_aware_join(purchased, recommended, ["user_id"])
        .select(
            "user_id",
            "rank",
            is_same_product.alias("is_same"),
            (-similarity).alias("unlikeness"),
            "owned_id",
        )
        .groupBy("user_id", "rank")
        .agg(
            F.bool_or("is_same").alias("already_bought"),
            F.expr(
                "min(struct(unlikeness, owned_id)) FILTER (WHERE NOT is_same)"
            ).alias("reason"),
        )
    )
    return recommended.join(explanations, ["user_id", "rank"], "left").selectExpr(
        "user_id",
        "rank",
        "product_id",
        "coalesce(already_bought, false) AS already_bought",
        "CAST(reason.owned_id AS STRING) AS because_of",
        "0 - reason.unlikeness AS because_similarity",
    )


def diversify(
    candidates: DataFrame,
    model: Model,
    k: int = DEFAULT_TOP_K,
    relevance_weight: float = 0.7,
) -> DataFrame:
    """Greedily select ``k`` of each user's ``candidates`` by maximal marginal relevance (MMR).

    Each step maximises ``relevance_weight * similarity - (1 - relevance_weight) * redundancy``, where
    redundancy is the highest cosine similarity to an already selected product.
    """
    entries = F.sort_array(
        F.collect_list(F.struct("product_id", "similarity", "vector"))
    )
    with_vectors = skew_aware_join(
        candidates, model.vectors.select("product_id", "vector"), ["product_id"]
    )
    per_user = with_vectors.groupBy("user_id").agg(entries.alias("candidates"))
    return per_user.mapInArrow(
        partial(pick_diverse, k, relevance_weight, SIMILARITY_DECIMALS),
        "user_id bigint, rank int, product_id bigint, similarity double",
    )
