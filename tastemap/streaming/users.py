"""Streaming jobs that maintain per-user tables: profiles, vectors and top-ten recommendations.

Updates are incremental: each micro-batch reads, recomputes and upserts only the affected users.
"""

from pyspark.sql import DataFrame, SparkSession

from tastemap.entities import TRANSACTIONS, USERS
from tastemap.functions.vectors import vector_to_columns
from tastemap.model import Model
from tastemap.operators.messages import decode_purchases, get_latest_records
from tastemap.operators.pooling import update_user_vectors
from tastemap.operators.recommend import (
    DEFAULT_TOP_K,
    format_recommendations,
    build_product_search,
)
from tastemap.sources.scratch import materialize, scratch_folder
from tastemap.sources.shop import Shop
from tastemap.sources.versioned import Delivery, VersionedTable
from tastemap.streaming.runner import StreamJob, for_each_batch

_PROFILES_SCHEMA = "user_id bigint, name string, age int, gender string, updated_at timestamp_ntz, messages bigint"
_VECTORS_SCHEMA = "user_id bigint, purchases bigint, known_purchases bigint, total array<double>, vector array<double>"
_RECOMMENDATIONS_SCHEMA = (
    "user_id bigint, rank int, product_id string, similarity double"
)


def start_profiles(
    user_messages: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Maintain the latest complete record for each user. Out-of-order messages never overwrite newer ones."""
    table = VersionedTable(
        user_messages.sparkSession,
        f"{folder}/profiles",
        _PROFILES_SCHEMA,
        key=["user_id"],
    )
    profiles = get_latest_records(user_messages, USERS).withColumnRenamed(
        "arrived_at", "updated_at"
    )
    return StreamJob(for_each_batch(profiles, table.upsert, folder, every), table)


def start_vectors(
    transaction_messages: DataFrame, model: Model, folder: str, every: str | None = None
) -> StreamJob:
    """Maintain each buyer's mean vector, computed from the product vectors in ``model``."""
    vectors_table = _vector_table(transaction_messages.sparkSession, folder)

    def upsert_vectors(purchases: DataFrame, delivery: Delivery) -> None:
        vectors_table.upsert(
            update_user_vectors(vectors_table.read_keys(purchases), purchases, model),
            delivery,
        )

    return StreamJob(
        for_each_batch(
            decode_purchases(transaction_messages), upsert_vectors, folder, every
        ),
        vectors_table,
    )


def start_lists(
    transaction_messages: DataFrame,
    model: Model,
    folder: str,
    every: str | None = None,
    k: int = DEFAULT_TOP_K,
) -> StreamJob:
    """Refresh the top ``k`` recommendations for each user with new purchases.

    If a user's vector becomes zero, their recommendations are deleted.
    """
    vectors_table = _vector_table(transaction_messages.sparkSession, folder)
    recs_table = VersionedTable(
        transaction_messages.sparkSession,
        f"{folder}/lists",
        _RECOMMENDATIONS_SCHEMA,
        key=["user_id"],
    )
    search = build_product_search(model)

    def upsert_recommendations(purchases: DataFrame, delivery: Delivery) -> None:
        user_vectors = materialize(
            update_user_vectors(vectors_table.read_keys(purchases), purchases, model)
        )
        # Commit the vectors last, so a retry of the recommendations write still starts from the previous vectors.
        recs_table.upsert(
            format_recommendations(search.top(user_vectors, "user_id", k)),
            delivery,
            cleared=user_vectors,
        )
        vectors_table.upsert(user_vectors, delivery)

    return StreamJob(
        for_each_batch(
            decode_purchases(transaction_messages),
            upsert_recommendations,
            folder,
            every,
        ),
        recs_table,
    )


def stream_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest profile for each user in the user message backlog."""
    return start_profiles(
        Shop(spark, data_dir).message_stream(USERS), scratch_folder(spark, "profiles")
    ).finish()


def stream_user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vector for each buyer in the transaction backlog, using the stored model."""
    shop = Shop(spark, data_dir)
    vectors = start_vectors(
        shop.message_stream(TRANSACTIONS), shop.model, scratch_folder(spark, "vectors")
    ).finish()
    return vectors.select(
        "user_id",
        "purchases",
        "known_purchases",
        *vector_to_columns("vector", shop.model.settings.size),
    )


def stream_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten recommendations for each buyer in the transaction backlog, using the stored model."""
    shop = Shop(spark, data_dir)
    return start_lists(
        shop.message_stream(TRANSACTIONS), shop.model, scratch_folder(spark, "lists")
    ).finish()


def _vector_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, f"{folder}/vectors", _VECTORS_SCHEMA, key=["user_id"])
