"""Product analyses based on the stored model, and vector imputation for cold-start products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.entities import PRODUCTS
from tastemap.functions.vectors import vector_to_columns
from tastemap.learning.categories import predict_categories
from tastemap.operators.catalog import (
    impute_vectors_by_category,
    get_primary_categories,
)
from tastemap.operators.graphs import (
    connected_components,
    find_mutual_links,
    propagate_vectors,
)
from tastemap.operators.histories import entries, meetings
from tastemap.operators.recommend import DEFAULT_TOP_K
from tastemap.operators.search import VectorSearch, find_nearest_neighbours
from tastemap.sources.shop import Shop

AUDIENCE_SIZE = 20
FAMILY_NEIGHBOURS = 3


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar other products for each product in the model."""
    return find_nearest_neighbours(
        Shop(spark, data_dir).model.vectors, "product_id", DEFAULT_TOP_K
    )


def product_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a campaign audience for each product from the twenty nearest users who have not bought it."""
    shop = Shop(spark, data_dir)
    user_search = VectorSearch(shop.users.vectors, "user_id")
    return user_search.top(
        shop.model.vectors,
        "product_id",
        AUDIENCE_SIZE,
        excluded=entries(shop.users.histories),
    )


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group interchangeable products into families: connected components of the mutual 3-nearest-neighbour graph."""
    vectors = Shop(spark, data_dir).model.vectors
    edges = find_mutual_links(
        find_nearest_neighbours(vectors, "product_id", FAMILY_NEIGHBOURS),
        "product_id",
        "similar_id",
    )
    families = connected_components(
        vectors.select(F.col("product_id").alias("id")), edges
    )
    return families.toDF("product_id", "family_id", "family_size")


def cold_product_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute vectors for catalogue products missing from the model, using the mean vector of their category."""
    shop = Shop(spark, data_dir)
    imputed = impute_vectors_by_category(shop.landed(PRODUCTS), shop.model)
    return imputed.select(
        "product_id",
        "category",
        "peers",
        *vector_to_columns("vector", shop.model.settings.size)
    )


def propagate_product_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sold products missing from the model, with vectors propagated from co-occurring products, if any."""
    shop = Shop(spark, data_dir)
    settings = shop.model.settings
    propagated = propagate_vectors(
        meetings(shop.purchases, settings.window), shop.model
    )
    missing_products = (
        shop.purchases.select("product_id")
        .distinct()
        .join(shop.model.vectors, "product_id", "left_anti")
    )
    return missing_products.join(propagated, "product_id", "left").select(
        "product_id",
        F.col("wave").alias("assigned_round"),
        *vector_to_columns("vector", settings.size)
    )


def predict_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its vector, to fill missing categories and flag suspect labels."""
    shop = Shop(spark, data_dir)
    return predict_categories(shop.model, get_primary_categories(shop.landed(PRODUCTS)))
