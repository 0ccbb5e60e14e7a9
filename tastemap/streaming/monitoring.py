"""Streaming monitors for trending products, out-of-vocabulary products, heavy buyers and ingestion health."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.entities import ENTITIES, PURCHASE_COLUMNS, TRANSACTIONS, Entity
from tastemap.functions.records import is_all_null
from tastemap.functions.times import floor_to_half_hour, minutes, parse_purchase_time
from tastemap.model import Model
from tastemap.operators.cleaning import drop_incomplete
from tastemap.operators.messages import decode, decode_purchases
from tastemap.operators.ranking import top_k_per_group
from tastemap.operators.sketches import prune_frequent_users
from tastemap.operators.skew import skew_aware_join
from tastemap.operators.visits import with_purchase_time
from tastemap.sources import files
from tastemap.sources.purchase_log import PurchaseLog
from tastemap.sources.scratch import materialize, scratch_folder
from tastemap.sources.shop import Shop
from tastemap.sources.topics import Topic
from tastemap.sources.versioned import Delivery, VersionedTable
from tastemap.streaming.runner import StreamJob, for_each_batch
from tastemap.streaming.validation import MAX_LATENESS_MINUTES

# With this many counters, the sketch undercounts a user by at most 0.05% of all messages.
HEAVY_BUYER_COUNTERS = 2_000
HEAVY_BUYER_SHARE = 0.002

_WINDOW_MINUTES = 120
_SLIDE_MINUTES = 30

_TRENDS_SCHEMA = (
    "window_start timestamp_ntz, rank int, product_id bigint, purchases bigint"
)
_CANDIDATES_SCHEMA = (
    "product_id bigint, purchases bigint, "
    "earliest array<struct<arrived_at: timestamp_ntz, transaction_id: bigint, user_id: bigint, timestamp: string>>"
)
_ENTRIES_SCHEMA = "product_id bigint, first_seen_at timestamp_ntz, entered_at timestamp_ntz, purchases bigint"
_HEALTH_SCHEMA = "entity string, window_start timestamp_ntz, messages bigint, total_bytes bigint, unreadable bigint, late bigint"


def start_trends(
    transaction_messages: DataFrame, folder: str, every: str | None = None, k: int = 10
) -> StreamJob:
    """Maintain the top ``k`` products by purchase count over two-hour windows that slide every 30 minutes.

    There is no watermark, so late purchases still update their windows. Counts for consecutive windows are stored
    as columns of one row, so each purchase is shuffled to at most two state rows instead of four.
    """
    table = VersionedTable(
        transaction_messages.sparkSession,
        f"{folder}/trends",
        _TRENDS_SCHEMA,
        key=["window_start"],
    )
    stride = (
        _windows_per_row(transaction_messages.sparkSession, folder) * _SLIDE_MINUTES
    )
    state_window = F.window(
        "bought_at",
        f"{stride - _SLIDE_MINUTES + _WINDOW_MINUTES} minutes",
        f"{stride} minutes",
    )
    offsets = {
        f"from_{offset}": minutes(offset) for offset in range(0, stride, _SLIDE_MINUTES)
    }
    count_exprs = (
        F.count_if(
            (F.col("elapsed") >= offset)
            & (F.col("elapsed") < offset + minutes(_WINDOW_MINUTES))
        ).alias(name)
        for name, offset in offsets.items()
    )
    counts = with_purchase_time(decode_purchases(transaction_messages)).withColumn(
        "first_start", state_window["start"]
    )
    counts = counts.withColumn("elapsed", F.col("bought_at") - F.col("first_start"))
    counts = counts.groupBy("first_start", "product_id").agg(*count_exprs)

    def get_top_products(product_counts: DataFrame) -> DataFrame:
        return top_k_per_group(
            product_counts, ["window_start"], [F.desc("purchases"), "product_id"], k
        )

    def update_rankings(batch: DataFrame, delivery: Delivery) -> None:
        windows = (
            batch.select(F.col("first_start") + offset, "product_id", name)
            for name, offset in offsets.items()
        )
        updates = reduce(DataFrame.union, windows).toDF(
            "window_start", "product_id", "purchases"
        )
        updates = updates.where("purchases > 0")
        # Counts only increase, so the new top k must come from the stored top k or the top k updated products.
        candidates = (
            table.read_keys(updates)
            .unionByName(get_top_products(updates))
            .groupBy("window_start", "product_id")
        )
        table.upsert(
            get_top_products(candidates.agg(F.max("purchases").alias("purchases"))),
            delivery,
        )

    return StreamJob(for_each_batch(counts, update_rankings, folder, every), table)


def start_vocabulary_watch(
    transaction_messages: DataFrame, model: Model, folder: str, every: str | None = None
) -> StreamJob:
    """Track out-of-vocabulary (OOV) products whose purchase count has reached the model's ``min_count``.

    Stores a count and the earliest ``min_count`` purchases per product. Purchases are deduplicated against
    a log partitioned by day.
    """
    spark = transaction_messages.sparkSession
    min_count = model.settings.min_count
    purchase_log = PurchaseLog(spark, f"{folder}/purchases")
    candidates_table = VersionedTable(
        spark, f"{folder}/candidates", _CANDIDATES_SCHEMA, key=["product_id"]
    )
    entries_table = VersionedTable(
        spark, f"{folder}/entries", _ENTRIES_SCHEMA, key=["product_id"]
    )

    # Commit order matters: each table is committed before its inputs, so a replayed batch still sees their prior state.
    def update_counts(batch: DataFrame, delivery: Delivery) -> None:
        oov_purchases = materialize(
            skew_aware_join(
                batch, model.vectors.select("product_id"), ["product_id"], "left_anti"
            )
        )
        new_purchases = materialize(purchase_log.unseen(oov_purchases))
        previous = candidates_table.read_keys(oov_purchases)
        counts = new_purchases.selectExpr("product_id", "1L AS purchases").unionByName(
            previous.drop("earliest")
        )
        counts = counts.groupBy("product_id").agg(F.sum("purchases").alias("purchases"))
        purchases = oov_purchases.select(*PURCHASE_COLUMNS, "arrived_at").unionByName(
            previous.select("product_id", F.inline("earliest"))
        )
        purchases = purchases.groupBy(*PURCHASE_COLUMNS).agg(
            F.min("arrived_at").alias("arrived_at")
        )
        sorted_purchases = F.sort_array(
            F.collect_list(
                F.struct("arrived_at", "transaction_id", "user_id", "timestamp")
            )
        )
        earliest = top_k_per_group(
            purchases, ["product_id"], ["arrived_at"], min_count
        ).groupBy("product_id")
        updated = materialize(
            earliest.agg(sorted_purchases.alias("earliest")).join(counts, "product_id")
        )
        time_cols = {
            "first_seen_at": F.array_min("earliest.arrived_at"),
            "entered_at": F.array_max("earliest.arrived_at"),
        }
        entries_table.upsert(
            updated.where(F.col("purchases") >= min_count).withColumns(time_cols),
            delivery,
        )
        candidates_table.upsert(updated, delivery)
        purchase_log.table.append(new_purchases, delivery)

    records = drop_incomplete(
        decode(transaction_messages, TRANSACTIONS, ["arrived_at"]), TRANSACTIONS
    )
    return StreamJob(
        for_each_batch(records, update_counts, folder, every), entries_table
    )


def start_health_monitor(
    spark: SparkSession,
    topics: Mapping[str, Topic],
    folder: str,
    every: str | None = None,
) -> StreamJob:
    """Track message volume and counts of unreadable and late messages per entity and 30-minute arrival window."""
    table = VersionedTable(
        spark, f"{folder}/health", _HEALTH_SCHEMA, key=["entity", "window_start"]
    )
    metrics = reduce(
        DataFrame.unionByName,
        (
            _compute_message_metrics(topics[entity.name].stream(spark), entity)
            for entity in ENTITIES
        ),
    )
    health = metrics.groupBy("entity", "window_start").agg(
        F.count("*").alias("messages"),
        F.sum("size").alias("total_bytes"),
        F.count_if("is_unreadable").alias("unreadable"),
        F.count_if("is_late").alias("late"),
    )
    return StreamJob(for_each_batch(health, table.upsert, folder, every), table)


def start_buyer_summary(
    transaction_messages: DataFrame,
    folder: str,
    every: str | None = None,
    counters: int = HEAVY_BUYER_COUNTERS,
) -> StreamJob:
    """Maintain a heavy-hitters sketch of message counts for up to ``counters`` users, read by ``find_heavy_buyers``."""
    table = VersionedTable(
        transaction_messages.sparkSession,
        f"{folder}/summary",
        "user_id bigint, messages bigint",
    )

    def update_sketch(batch: DataFrame, delivery: Delivery) -> None:
        table.replace(
            prune_frequent_users(batch.unionByName(table.read()), counters), delivery
        )

    user_counts = (
        decode(transaction_messages, TRANSACTIONS)
        .selectExpr("user_id", "1L AS messages")
        .dropna()
    )
    return StreamJob(for_each_batch(user_counts, update_sketch, folder, every), table)


def find_heavy_buyers(
    sketch: DataFrame,
    share: float = HEAVY_BUYER_SHARE,
    counters: int = HEAVY_BUYER_COUNTERS,
) -> DataFrame:
    """Return every user who may have sent at least ``share`` of all messages, given the sketch's error bound."""
    total, untracked = (
        sketch.selectExpr("sum(messages)", "sum(nvl2(user_id, 0, messages))")
        .na.fill(0)
        .first()
    )
    heavy_buyers = sketch.dropna().where(
        F.col("messages") + untracked / (counters + 1) >= round(share * total, 6)
    )
    return heavy_buyers.withColumn("total_messages", F.lit(total).cast("bigint"))


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products in the transaction backlog per two-hour window, sliding every 30 minutes."""
    return start_trends(
        Shop(spark, data_dir).message_stream(TRANSACTIONS),
        scratch_folder(spark, "trends"),
    ).finish()


def stream_vocabulary_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products missing from the stored model that have reached its ``min_count``, a signal to retrain."""
    shop = Shop(spark, data_dir)
    messages = shop.message_stream(TRANSACTIONS)
    return start_vocabulary_watch(
        messages, shop.model, scratch_folder(spark, "entries")
    ).finish()


def stream_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume and counts of unreadable messages and late purchases per topic and 30-minute window."""
    return start_health_monitor(
        spark, Shop(spark, data_dir).topics(), scratch_folder(spark, "health")
    ).finish()


def stream_heavy_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with an estimated 0.2% or more of all transactions, which are likely shared or automated."""
    messages = Shop(spark, data_dir).message_stream(TRANSACTIONS)
    return find_heavy_buyers(
        start_buyer_summary(messages, scratch_folder(spark, "buyers")).finish()
    )


def _windows_per_row(spark: SparkSession, folder: str) -> int:
    """Return the number of windows per state row, persisting it on first use.

    The state layout is fixed when the query first starts. A checkpoint without this metadata has one row per window.
    """
    metadata_path = f"{folder}/windows_per_row.json"
    if not files.exists(spark, metadata_path):
        has_checkpoint = files.exists(spark, f"{folder}/checkpoint")
        files.create_json(
            spark,
            metadata_path,
            1 if has_checkpoint else _WINDOW_MINUTES // _SLIDE_MINUTES,
        )
    return files.read_json(spark, metadata_path)


def _compute_message_metrics(messages: DataFrame, entity: Entity) -> DataFrame:
    event_time = (
        parse_purchase_time() if entity is TRANSACTIONS else F.col("arrived_at")
    )
    is_late = F.col("arrived_at") > event_time + minutes(MAX_LATENESS_MINUTES)
    return decode(messages, entity, ["arrived_at", "value"]).select(
        F.lit(entity.name).alias("entity"),
        floor_to_half_hour(F.col("arrived_at")).alias("window_start"),
        F.coalesce(F.length("value"), F.lit(0)).alias("size"),
        is_all_null(entity).alias("is_unreadable"),
        is_late.alias("is_late"),
    )
