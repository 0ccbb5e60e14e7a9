"""Deduplicate raw records, drop incomplete ones, and report on data quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.entities import PRODUCTS, PURCHASE_COLUMNS, USERS, Entity
from tastemap.functions.records import is_complete
from tastemap.operators.skew import skew_aware_join


def drop_incomplete(records: DataFrame, entity: Entity) -> DataFrame:
    """Drop records with a null or NaN in any required field."""
    return records.where(is_complete(entity))


def clean(records: DataFrame, entity: Entity) -> DataFrame:
    """Return distinct, complete records with required fields only. Conflicting versions of an id are all retained."""
    return drop_incomplete(records, entity).select(*entity.required).distinct()


def cleaning_counts(records: DataFrame, entity: Entity) -> DataFrame:
    """Return a single-row breakdown of the landed rows into incomplete, duplicate and clean counts."""
    complete = is_complete(entity)
    # All incomplete rows fall into a single group with a null id.
    version_counts = records.groupBy(
        *(F.when(complete, F.col(name)).alias(name) for name in entity.required)
    ).count()
    counts_per_id = version_counts.groupBy(F.col(entity.id_column).alias("id")).agg(
        F.sum("count").alias("landed"), F.count(entity.id_column).alias("versions")
    )
    return counts_per_id.selectExpr(
        "coalesce(sum(landed), 0) AS landed_rows",
        "coalesce(sum(landed) FILTER (WHERE id IS NULL), 0) AS incomplete_rows",
        "coalesce(sum(landed - versions) FILTER (WHERE id IS NOT NULL), 0) AS repeated_rows",
        "coalesce(sum(versions), 0) AS clean_rows",
        "count(id) AS clean_ids",
    )


def conflicts(records: DataFrame, entity: Entity) -> DataFrame:
    """Return the ids that have multiple clean ``versions``, along with their ``differing_fields``."""
    differing_fields = (
        F.when(F.min(name) != F.max(name), name)
        for name in entity.required
        if name != entity.id_column
    )
    return (
        clean(records, entity)
        .groupBy(F.col(entity.id_column).alias("id"))
        .agg(
            F.count("*").alias("versions"),
            F.concat_ws(",", *differing_fields).alias("differing_fields"),
        )
        .where("versions > 1")
    )


def find_orphan_purchases(
    purchases: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Return purchases lacking a complete user or product record, flagged by ``user_missing`` and ``product_missing``."""

    def find_unmatched(records: DataFrame, entity: Entity) -> DataFrame:
        valid_ids = drop_incomplete(records, entity).select(entity.id_column).distinct()
        return skew_aware_join(
            purchases, valid_ids, [entity.id_column], "left_anti"
        ).withColumn("is_user", F.lit(entity is USERS))

    return (
        find_unmatched(users, USERS)
        .unionByName(find_unmatched(products, PRODUCTS))
        .groupBy(*PURCHASE_COLUMNS)
        .agg(
            F.bool_or("is_user").alias("user_missing"),
            F.bool_or(~F.col("is_user")).alias("product_missing"),
        )
    )
