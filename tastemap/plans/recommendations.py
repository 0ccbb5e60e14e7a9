"""Batch recommendations for all users from the serving model."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.entities import PRODUCTS, USERS
from tastemap.operators import recommend
from tastemap.operators.catalog import select_listings, get_primary_categories
from tastemap.operators.histories import entries
from tastemap.operators.messages import decode_requests
from tastemap.operators.pooling import (
    compute_user_vectors,
    compute_decayed_user_vectors,
)
from tastemap.operators.recommend import (
    DEFAULT_TOP_K,
    format_recommendations,
    find_nearest_products,
    build_product_search,
)
from tastemap.operators.search import VectorSearch
from tastemap.operators.skew import skew_aware_join, skew_aware_semi_join
from tastemap.sources.models import load_model, load_users
from tastemap.sources.scratch import materialize
from tastemap.sources.shop import Shop

PRODUCTS_PER_CATEGORY = 3
RECENCY_DECAY = 0.8
DIVERSE_CANDIDATES = 30


def recommend_stored(
    spark: SparkSession,
    model_path: str,
    users_path: str,
    k: int = DEFAULT_TOP_K,
    user_filter: DataFrame | None = None,
) -> DataFrame:
    """Return the ``k`` nearest products for each stored user, optionally limited to ``user_filter.user_id``."""
    model = load_model(spark, model_path)
    user_vectors = load_users(spark, users_path).vectors
    if user_filter is not None:
        user_vectors = skew_aware_semi_join(user_vectors, user_filter, ["user_id"])
    return format_recommendations(find_nearest_products(user_vectors, model, k))


def recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest products for each stored user vector."""
    shop = Shop(spark, data_dir)
    return recommend_stored(
        spark, shop.path("stored_product_vectors"), shop.path("stored_user_vectors")
    )


def answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten products per logged request, or a single rank-0 row whose status explains why there are none."""
    shop = Shop(spark, data_dir)
    responses = recommend.answer(
        decode_requests(shop.requests()),
        shop.users.vectors,
        build_product_search(shop.model),
    )
    exploded = responses.select(
        "request_id",
        "status",
        "user_id",
        F.posexplode_outer("products").alias("place", "entry"),
    )
    return exploded.selectExpr(
        "request_id", "status", "user_id", "coalesce(place + 1, 0) AS rank", "entry.*"
    )


def recommend_from_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's top ten products from the landed purchases, without retraining."""
    shop = Shop(spark, data_dir)
    return format_recommendations(
        find_nearest_products(
            compute_user_vectors(shop.purchases, shop.model), shop.model
        )
    )


def recommend_unbought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's top ten products, excluding all previous purchases regardless of history length."""
    shop = Shop(spark, data_dir)
    user_vectors = compute_user_vectors(shop.purchases, shop.model)
    return format_recommendations(
        build_product_search(shop.model).top(
            user_vectors, "user_id", DEFAULT_TOP_K, excluded=shop.purchases
        )
    )


def recommend_recent_taste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's top ten products, weighting recent purchases more heavily."""
    shop = Shop(spark, data_dir)
    return format_recommendations(
        find_nearest_products(
            compute_decayed_user_vectors(shop.purchases, shop.model, RECENCY_DECAY),
            shop.model,
        )
    )


def recommend_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's three nearest products in every category."""
    shop = Shop(spark, data_dir)
    products = shop.model.vectors.join(
        get_primary_categories(shop.landed(PRODUCTS)), "product_id"
    )
    category_search = VectorSearch(products, "product_id", shelf="category")
    return format_recommendations(
        category_search.top(shop.users.vectors, "user_id", PRODUCTS_PER_CATEGORY)
    )


def recommend_listed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten products among those in the catalogue, with name, category and price for display."""
    shop = Shop(spark, data_dir)
    listed_products = materialize(
        shop.model.vectors.join(select_listings(shop.landed(PRODUCTS)), "product_id")
    )
    recommendations = VectorSearch(listed_products, "product_id").top(
        shop.users.vectors, "user_id", DEFAULT_TOP_K
    )
    enriched = skew_aware_join(
        recommendations, listed_products.drop("vector"), ["product_id"]
    )
    return format_recommendations(
        enriched.select(*recommendations.columns, "name", "category", "price")
    )


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recommendations for every known user: personalized where available, otherwise the bestsellers."""
    shop = Shop(spark, data_dir)
    user_id_dfs = (
        df.select("user_id")
        for df in (shop.landed(USERS), shop.purchases, shop.users.vectors)
    )
    all_user_ids = reduce(DataFrame.union, user_id_dfs).dropna()
    personalized = find_nearest_products(shop.users.vectors, shop.model)
    return format_recommendations(
        recommend.with_fallback(
            personalized, all_user_ids, recommend.bestsellers(shop.purchases)
        )
    )


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten recommendations, each with a "because you bought" product."""
    shop = Shop(spark, data_dir)
    recommendations = find_nearest_products(shop.users.vectors, shop.model)
    return format_recommendations(
        recommend.explain(recommendations, entries(shop.users.histories), shop.model)
    )


def recommend_diverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ten of each user's thirty nearest products, reranking for diversity to avoid near-duplicates."""
    shop = Shop(spark, data_dir)
    candidates = find_nearest_products(
        shop.users.vectors, shop.model, DIVERSE_CANDIDATES
    )
    return format_recommendations(recommend.diversify(candidates, shop.model))


def recommend_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten products without scoring every user-product pair.

    The pruned search is exact, so no error tolerance is needed.
    """
    shop = Shop(spark, data_dir)
    return format_recommendations(
        build_product_search(shop.model).top(
            shop.users.vectors, "user_id", DEFAULT_TOP_K
        )
    )
