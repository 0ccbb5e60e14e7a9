"""User vector plans: mean pooling, lookup, incremental updates between training runs, and segmentation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.entities import PURCHASE_COLUMNS, TRANSACTIONS
from tastemap.functions.vectors import vector_to_columns
from tastemap.learning.segments import segment
from tastemap.model import Model, UserTable
from tastemap.operators.histories import entries, chunk_histories
from tastemap.operators.messages import decode_purchases, decode_requests
from tastemap.operators.pooling import compute_user_vectors
from tastemap.operators.recommend import DEFAULT_TOP_K, lookup_users
from tastemap.operators.search import find_nearest_neighbours
from tastemap.operators.skew import skew_aware_join
from tastemap.sources.scratch import materialize, scratch_folder
from tastemap.sources.shop import Shop
from tastemap.sources.versioned import VersionedTable

# Part -1 holds a user's vector; the others hold history chunks. ``receipts`` tracks added purchases for deduplication.
_VECTOR_PART = -1
_LIVE_USERS_SCHEMA = (
    "user_id bigint, part bigint, action string, purchases bigint, vector array<double>, products array<bigint>, "
    "receipts array<struct<transaction_id: bigint, product_id: bigint, timestamp: string>>"
)


class LiveUsers:
    """Serving user table, updated incrementally between training runs. Vectors and histories commit atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(
            spark, path, _LIVE_USERS_SCHEMA, key=["user_id", "part"]
        )

    def create(self, users: UserTable) -> None:
        vectors = users.vectors.withColumns(
            {"part": F.lit(_VECTOR_PART), "action": F.lit("kept")}
        )
        histories = users.histories.withColumn("receipts", F.lit(None))
        self._table.replace(vectors.unionByName(histories, allowMissingColumns=True))

    def add(self, purchases: DataFrame, model: Model) -> None:
        """Append purchases not previously added and recompute the affected users' vectors from their full histories."""
        purchases = materialize(purchases)
        existing = self._table.read_keys(purchases)
        new_purchases = purchases.join(
            existing.select("user_id", F.inline("receipts")),
            PURCHASE_COLUMNS,
            "left_anti",
        )
        part_offsets = existing.groupBy("user_id").agg(
            (F.max("part") + 1).alias("stored_parts")
        )
        new_chunks = chunk_histories(
            new_purchases, entry=F.struct("transaction_id", "product_id", "timestamp")
        )
        new_chunks = materialize(
            skew_aware_join(new_chunks, part_offsets, ["user_id"], "left").selectExpr(
                "user_id",
                "part + coalesce(stored_parts, 0) AS part",
                "products.product_id AS products",
                "products AS receipts",
            )
        )

        buyers = new_chunks.groupBy("user_id").agg(
            F.expr("IF(min(part) = 0, 'inserted', 'updated') AS action")
        )
        old_chunks = existing.where(F.col("part") != _VECTOR_PART).select(
            "user_id", "part", "products"
        )
        old_chunks = skew_aware_join(old_chunks, buyers, ["user_id"], "left_semi")
        vectors = compute_user_vectors(
            entries(old_chunks.unionByName(new_chunks.drop("receipts"))), model
        ).join(buyers, "user_id")
        self._table.upsert(
            new_chunks.unionByName(
                vectors.withColumn("part", F.lit(_VECTOR_PART)),
                allowMissingColumns=True,
            )
        )

    def read(self) -> UserTable:
        """Return the current snapshot. Each vector row includes the latest ``action`` applied to that user."""
        df = self._table.read()
        is_vector = F.col("part") == _VECTOR_PART
        return UserTable(
            df.where(is_vector).select("user_id", "action", "purchases", "vector"),
            df.where(~is_vector).select("user_id", "part", "products"),
        )


def pool_user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's mean product vector from the landed purchases, using the stored model."""
    shop = Shop(spark, data_dir)
    user_vectors = compute_user_vectors(shop.purchases, shop.model)
    return user_vectors.select(
        "user_id",
        "purchases",
        "known_purchases",
        *vector_to_columns("vector", shop.model.settings.size)
    )


def lookup_user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored vector for each user in a valid request. Unknown users are included in the result."""
    shop = Shop(spark, data_dir)
    requested_users = lookup_users(decode_requests(shop.requests()), shop.users.vectors)
    history_length = F.col("purchases").alias("history_length")
    return requested_users.select(
        "user_id", "requests", "found", history_length, *vector_to_columns("vector")
    )


def upsert_user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all user vectors after applying the transaction backlog, recomputing only users with new purchases."""
    shop = Shop(spark, data_dir)
    users = LiveUsers(spark, scratch_folder(spark, "users"))
    users.create(shop.users)
    users.add(decode_purchases(shop.messages(TRANSACTIONS)), shop.model)
    return users.read().vectors.select(
        "user_id",
        "action",
        F.col("purchases").alias("history_length"),
        *vector_to_columns("vector", shop.model.settings.size)
    )


def similar_users_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ten nearest neighbours. The search prunes most pairs with no loss of recall."""
    return find_nearest_neighbours(
        Shop(spark, data_dir).users.vectors, "user_id", DEFAULT_TOP_K
    )


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored user vectors into eight segments."""
    return segment(Shop(spark, data_dir).users.vectors)
