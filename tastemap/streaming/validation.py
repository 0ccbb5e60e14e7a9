"""Streaming jobs that validate incoming messages and route invalid ones to quarantine or dead-letter tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.concurrency import map_concurrently
from tastemap.entities import ENTITIES, PURCHASE_COLUMNS, TRANSACTIONS, Entity
from tastemap.functions.records import is_complete
from tastemap.functions.times import minutes, parse_purchase_time
from tastemap.operators.cleaning import drop_incomplete
from tastemap.operators.messages import decode, get_rejected_records
from tastemap.sources.purchase_log import PurchaseLog
from tastemap.sources.scratch import scratch_folder
from tastemap.sources.shop import Shop
from tastemap.sources.topics import MESSAGE_COLUMNS, MESSAGE_SCHEMA, Topic
from tastemap.sources.versioned import Delivery, VersionedTable
from tastemap.streaming.runner import StreamJob, for_each_batch

MAX_LATENESS_MINUTES = 30


def accepted_table(spark: SparkSession, folder: str, entity: Entity) -> VersionedTable:
    return VersionedTable(
        spark, f"{folder}/accepted/{entity.name}", entity.schema.toDDL()
    )


def start_quarantine(
    spark: SparkSession,
    topics: Mapping[str, Topic],
    folder: str,
    every: str | None = None,
) -> StreamJob:
    """Append valid records to their entity's ``accepted_table`` and quarantine the rest with their raw payloads.

    The returned job's table is the quarantine table.
    """
    quarantine_table = VersionedTable(
        spark,
        f"{folder}/quarantine",
        f"entity string, {MESSAGE_SCHEMA}, reason string, bad_fields string",
    )

    def route_batch(batch: DataFrame, delivery: Delivery) -> None:
        writes, rejected_dfs = [], []
        for entity in ENTITIES:
            records = batch.where(F.col("entity") == entity.name).select(
                *MESSAGE_COLUMNS, *entity.schema.names
            )
            writes.append(
                (
                    accepted_table(spark, folder, entity),
                    drop_incomplete(records, entity),
                )
            )
            rejected_dfs.append(get_rejected_records(records, entity))
        writes.append((quarantine_table, reduce(DataFrame.unionByName, rejected_dfs)))
        map_concurrently(
            spark, lambda write: write[0].append(write[1], delivery), writes
        )

    streams = (
        decode(topics[entity.name].stream(spark), entity, MESSAGE_COLUMNS).withColumn(
            "entity", F.lit(entity.name)
        )
        for entity in ENTITIES
    )
    messages = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), streams
    )
    return StreamJob(
        for_each_batch(messages, route_batch, folder, every), quarantine_table
    )


def dead_letter_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{folder}/set_aside", f"{MESSAGE_SCHEMA}, reason string"
    )


def start_cleaning(
    transaction_messages: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Deduplicate and store valid, on-time purchases, and route rejected messages to the ``dead_letter_table``.

    A message is on time if it arrived within 30 minutes of its event time. Lateness is checked per message and
    deduplication uses the stored table, so there is no watermark for clock skew to advance.
    """
    spark = transaction_messages.sparkSession
    purchase_log = PurchaseLog(spark, f"{folder}/purchases")
    dead_letters = dead_letter_table(spark, folder)
    delay = F.col("arrived_at") - parse_purchase_time()
    reason = (
        F.when(~is_complete(TRANSACTIONS), "incomplete")
        .when(F.col("delay").isNull(), "invalid_time")
        .when(F.col("delay") > minutes(MAX_LATENESS_MINUTES), "late")
        .when(F.col("delay") < minutes(-MAX_LATENESS_MINUTES), "early")
    )
    records = decode(transaction_messages, TRANSACTIONS, MESSAGE_COLUMNS).withColumn(
        "delay", delay
    )

    def route_batch(batch: DataFrame, delivery: Delivery) -> None:
        dead_letters.append(batch.where("reason IS NOT NULL"), delivery)
        purchase_log.merge(batch.where("reason IS NULL"))

    return StreamJob(
        for_each_batch(
            records.withColumn("reason", reason), route_batch, folder, every
        ),
        purchase_log.table,
    )


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all three topic backlogs and return the rejected messages with their rejection reasons."""
    job = start_quarantine(
        spark, Shop(spark, data_dir).topics(), scratch_folder(spark, "quarantine")
    )
    return job.finish().select(
        "entity", "msg_shard", "msg_offset", "reason", "bad_fields"
    )


def stream_clean_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the transaction backlog as a stream and return the deduplicated, on-time purchases."""
    messages = Shop(spark, data_dir).message_stream(TRANSACTIONS)
    return (
        start_cleaning(messages, scratch_folder(spark, "cleaning"))
        .finish()
        .select(*PURCHASE_COLUMNS)
    )
