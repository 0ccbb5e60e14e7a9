"""Cleaned views and data quality reports for the landed tables."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.entities import ENTITIES, PRODUCTS, USERS, Entity
from tastemap.operators.cleaning import (
    clean,
    cleaning_counts,
    conflicts,
    find_orphan_purchases,
)
from tastemap.sources.shop import Shop


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed users without incomplete or duplicate rows."""
    return clean(Shop(spark, data_dir).landed(USERS), USERS)


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed products without incomplete or duplicate rows."""
    return clean(Shop(spark, data_dir).landed(PRODUCTS), PRODUCTS)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchases used for training: complete, deduplicated transactions, ignoring quantity."""
    return Shop(spark, data_dir).purchases


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed rows per entity that cleaning keeps, drops as incomplete or drops as duplicates."""
    return _union_entity_reports(Shop(spark, data_dir), cleaning_counts)


def conflicting_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IDs that still have multiple versions after cleaning and would cause join fan-out."""
    return _union_entity_reports(Shop(spark, data_dir), conflicts)


def orphan_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases whose user or product has no valid record."""
    shop = Shop(spark, data_dir)
    return find_orphan_purchases(
        shop.purchases, shop.landed(USERS), shop.landed(PRODUCTS)
    )


def _union_entity_reports(
    shop: Shop, build_report: Callable[[DataFrame, Entity], DataFrame]
) -> DataFrame:
    reports = (
        build_report(shop.landed(entity), entity).select(
            F.lit(entity.name).alias("entity"), "*"
        )
        for entity in ENTITIES
    )
    return reduce(DataFrame.unionByName, reports)
