"""Maintenance jobs for landed data: replay to topics, compaction and incremental merges."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.concurrency import map_concurrently
from tastemap.entities import ENTITIES, TRANSACTIONS
from tastemap.functions.times import format_day, parse_purchase_time
from tastemap.operators.cleaning import clean
from tastemap.operators.messages import decode, encode
from tastemap.sources.landed import load_history, read_landed
from tastemap.sources.purchase_log import PurchaseLog
from tastemap.sources.scratch import scratch_folder
from tastemap.sources.shop import Shop
from tastemap.sources.topics import JsonLines, Topic
from tastemap.sources.versioned import VersionedTable

# Arrival time cutoff for splitting a backlog into two deliveries.
SECOND_DELIVERY_FROM = "2024-04-16"

_PURCHASES_BY_DAY_SCHEMA = "transaction_id bigint, product_id bigint, user_id bigint, timestamp string, day string"


def publish_records(records: DataFrame, topic: Topic) -> None:
    """Publish each row as a JSON message with no key."""
    topic.publish(encode(records))


def compact_purchases(
    spark: SparkSession, landed_folder: str, target_path: str
) -> DataFrame:
    """Compact landed purchases into a Parquet table partitioned by day, and return that table.

    Partitions for the days in the input are replaced atomically, and only after the written row count has
    been validated. Other partitions are unchanged.
    """
    purchases = clean(
        read_landed(spark, landed_folder, TRANSACTIONS.required_schema), TRANSACTIONS
    ).persist()
    table = VersionedTable(
        spark, target_path, _PURCHASES_BY_DAY_SCHEMA, partition_by="day"
    )

    def validate_row_count(written: DataFrame) -> None:
        if (actual := written.count()) != (expected := purchases.count()):
            raise RuntimeError(
                f"Read back {actual} of {expected} purchases; {target_path} is left as it was"
            )

    try:
        table.replace_partitions(
            purchases.withColumn("day", format_day(parse_purchase_time())),
            check=validate_row_count,
        )
    finally:
        purchases.unpersist()
    return table.read()


def split_deliveries(
    messages: DataFrame, cutoff: str = SECOND_DELIVERY_FROM
) -> tuple[DataFrame, DataFrame]:
    """Split messages into those that arrived before ``cutoff`` and those that arrived at or after it."""
    is_before_cutoff = F.col("arrived_at") < F.lit(cutoff).cast("timestamp_ntz")
    return messages.where(is_before_cutoff), messages.where(~is_before_cutoff)


def publish_messages(
    spark: SparkSession, data_dir: str, topics: Mapping[str, Topic] | None = None
) -> DataFrame:
    """Replay the three landed tables to their topics (new scratch folders by default) and return the topic contents."""
    shop = Shop(spark, data_dir)
    topics = topics or {
        entity.name: JsonLines(scratch_folder(spark, entity.topic))
        for entity in ENTITIES
    }
    map_concurrently(
        spark,
        lambda entity: publish_records(shop.landed(entity), topics[entity.name]),
        ENTITIES,
    )
    payload = F.col("value").cast("string")
    published = (
        topics[entity.name]
        .read(spark)
        .select(
            F.lit(entity.topic).alias("topic"),
            F.get_json_object(payload, f"$.{entity.id_column}")
            .cast("bigint")
            .alias("record_id"),
            F.array_join(F.json_object_keys(payload), ",").alias("fields"),
            payload,
        )
        for entity in ENTITIES
    )
    return reduce(DataFrame.unionByName, published)


def compact_landed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landed transactions from JSON, and count purchases, buyers and products per day partition."""
    root = scratch_folder(spark, "compaction")
    load_history(Shop(spark, data_dir).landed(TRANSACTIONS), f"{root}/landed")
    purchases_by_day = compact_purchases(
        spark, f"{root}/landed", f"{root}/purchases"
    ).groupBy("day")
    return purchases_by_day.agg(
        F.count("*").alias("purchases"),
        F.count_distinct("user_id").alias("buyers"),
        F.count_distinct("product_id").alias("products"),
    )


def merge_new_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the transaction backlog into the landed purchases in two deliveries, and return the stored result."""
    shop = Shop(spark, data_dir)
    purchase_log = PurchaseLog(spark, scratch_folder(spark, "purchases"))
    purchase_log.merge(shop.landed(TRANSACTIONS))
    for delivery in split_deliveries(shop.messages(TRANSACTIONS)):
        purchase_log.merge(decode(delivery, TRANSACTIONS, keep=["arrived_at"]))
    return purchase_log.read()
