"""Streaming session and conversion jobs that stay exact regardless of how late a purchase arrives.

Spark's session windows and stream-stream joins drop data older than the watermark, and they send all of a
user's rows to one task. These jobs instead store purchases in a table partitioned by day, and recompute only
the time ranges affected by each micro-batch.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemap.entities import PURCHASE_COLUMNS, TRANSACTIONS
from tastemap.functions.times import (
    format_day,
    floor_to_half_hour,
    minutes,
    parse_purchase_time,
)
from tastemap.model import Model
from tastemap.operators.cleaning import drop_incomplete
from tastemap.operators.messages import decode, decode_requests
from tastemap.operators.recommend import DEFAULT_TOP_K, build_product_search
from tastemap.operators.skew import skew_aware_join
from tastemap.operators.visits import (
    CONVERSION_MINUTES,
    conversions,
    aggregate_half_hour_spans,
    sessionize,
    with_purchase_time,
)
from tastemap.sources.buckets import BucketedLookupTable
from tastemap.sources.purchase_log import PurchaseLog
from tastemap.sources.scratch import materialize, scratch_folder
from tastemap.sources.shop import Shop
from tastemap.sources.versioned import Delivery, VersionedTable
from tastemap.streaming.runner import StreamJob, for_each_batch

_SESSIONS_SCHEMA = "user_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, purchases bigint, products bigint"
_OCCURRENCES_SCHEMA = (
    "pair bigint, user_id bigint, product_id bigint, half_hour timestamp_ntz"
)
_REQUESTS_SCHEMA = (
    "request_id bigint, user_id bigint, received_at timestamp_ntz, day string"
)
_CONVERSIONS_SCHEMA = "request_id bigint, user_id bigint, product_id bigint, rank int, purchases bigint, first_bought_at timestamp_ntz"


def start_sessions(
    transaction_messages: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Incrementally maintain each user's shopping sessions. A late purchase can extend a session or merge two.

    When a batch merges stored sessions, the largest is updated from its aggregates, and only the others' purchases
    are reread. This keeps the cost constant as a session grows, even for a continuously active guest account.
    """
    spark = transaction_messages.sparkSession
    purchase_log = PurchaseLog(spark, f"{folder}/purchases")
    occurrence_key = ["pair", "user_id", "product_id", "half_hour"]
    occurrences = VersionedTable(
        spark, f"{folder}/sightings", _OCCURRENCES_SCHEMA, key=occurrence_key
    )
    sessions_table = VersionedTable(
        spark, f"{folder}/sessions", _SESSIONS_SCHEMA, key=["user_id", "started_at"]
    )

    # Commit order matters: a replayed batch must still find the inputs that each table is derived from.
    def update_sessions(batch: DataFrame, delivery: Delivery) -> None:
        new_purchases = materialize(
            with_purchase_time(purchase_log.unseen(batch)).withColumn(
                "half_hour", floor_to_half_hour(F.col("bought_at"))
            )
        )
        spans = materialize(
            _find_affected_spans(sessions_table.read_keys(new_purchases), new_purchases)
        )
        totals = spans.groupBy("user_id", "session").agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("purchases").alias("purchases"),
            F.expr("sum(IF(is_base, products, 0)) AS base_products"),
        )
        totals = totals.join(
            _count_additional_products(spans, new_purchases, purchase_log, occurrences),
            ["user_id", "session"],
            "left",
        )
        updated_sessions = totals.selectExpr(
            "*",
            "session AS started_at",
            "base_products + coalesce(count, 0) AS products",
        )
        sessions_table.upsert(
            updated_sessions, delivery, cleared=spans.where("is_stored")
        )
        occurrences.upsert(
            _with_pair_key(new_purchases).select(occurrence_key).distinct(), delivery
        )
        purchase_log.table.append(new_purchases, delivery)

    return StreamJob(
        for_each_batch(
            _decode_timestamped_transactions(transaction_messages),
            update_sessions,
            folder,
            every,
        ),
        sessions_table,
    )


def start_conversions(
    requests: DataFrame,
    transaction_messages: DataFrame,
    model: Model,
    user_vectors: DataFrame,
    folder: str,
    every: str | None = None,
) -> StreamJob:
    """Track recommended products bought within the conversion window, whether the request or purchase arrives first."""
    spark = requests.sparkSession
    purchase_log = PurchaseLog(spark, f"{folder}/purchases")
    requests_table = VersionedTable(
        spark, f"{folder}/requests", _REQUESTS_SCHEMA, partition_by="day"
    )
    conversions_table = VersionedTable(
        spark,
        f"{folder}/conversions",
        _CONVERSIONS_SCHEMA,
        key=["request_id", "product_id"],
    )
    search = build_product_search(model)
    vector_lookup = BucketedLookupTable(
        user_vectors.select("user_id", "vector"), "user_id"
    )
    received_at = F.col("received_at")
    bought_at = F.col("bought_at")
    conversion_window = minutes(CONVERSION_MINUTES)

    def update_conversions(batch: DataFrame, delivery: Delivery) -> None:
        purchase_log.merge(batch)
        requests_table.append(
            batch.dropna(subset="request_id").withColumn(
                "day", format_day(received_at)
            ),
            delivery,
        )
        affected_half_hours = _overlapping_half_hours(
            batch,
            F.coalesce(received_at, bought_at - conversion_window),
            F.coalesce(received_at, bought_at),
        )
        affected_requests = materialize(
            _read_half_hours(requests_table, received_at, affected_half_hours)
        )
        purchases = _read_half_hours(
            purchase_log.table,
            parse_purchase_time(),
            _overlapping_half_hours(
                affected_requests, received_at, received_at + conversion_window
            ),
        )
        users = vector_lookup.read_keys(affected_requests)
        recommendations = skew_aware_join(
            affected_requests,
            materialize(search.top(users, "user_id", DEFAULT_TOP_K)),
            ["user_id"],
        )
        conversions_table.upsert(conversions(recommendations, purchases), delivery)

    valid_requests = decode_requests(requests).dropna(subset="user_id")
    events = valid_requests.unionByName(
        _decode_timestamped_transactions(transaction_messages), allowMissingColumns=True
    )
    return StreamJob(
        for_each_batch(events, update_conversions, folder, every), conversions_table
    )


def stream_shopping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the transaction backlog by user, allowing gaps of at most 30 minutes between purchases."""
    messages = Shop(spark, data_dir).message_stream(TRANSACTIONS)
    return start_sessions(messages, scratch_folder(spark, "sessions")).finish()


def stream_request_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommended products that users bought within 30 minutes of their request."""
    shop = Shop(spark, data_dir)
    streams = shop.request_stream(), shop.message_stream(TRANSACTIONS)
    return start_conversions(
        *streams, shop.model, shop.users.vectors, scratch_folder(spark, "conversions")
    ).finish()


def _decode_timestamped_transactions(messages: DataFrame) -> DataFrame:
    return with_purchase_time(
        drop_incomplete(decode(messages, TRANSACTIONS), TRANSACTIONS).select(
            *PURCHASE_COLUMNS
        )
    )


def _find_affected_spans(
    stored_sessions: DataFrame, new_purchases: DataFrame
) -> DataFrame:
    """Return the spans of each ``session`` that has new purchases, flagging its largest stored span as ``is_base``."""
    spans = sessionize(
        stored_sessions.unionByName(
            aggregate_half_hour_spans(new_purchases), allowMissingColumns=True
        )
    )
    is_stored = F.col("products").isNotNull()
    session_window = Window.partitionBy("user_id", "session")
    is_largest = (
        F.row_number().over(
            session_window.orderBy(is_stored.desc(), F.desc("purchases"), "started_at")
        )
        == 1
    )
    flags = {
        "is_stored": is_stored,
        "is_base": is_stored & is_largest,
        "is_old": F.every(is_stored).over(session_window),
    }
    return spans.withColumns(flags).where("NOT is_old").drop("is_old")


def _count_additional_products(
    spans: DataFrame,
    new_purchases: DataFrame,
    purchase_log: PurchaseLog,
    occurrences: VersionedTable,
) -> DataFrame:
    """Return each session's ``count`` of distinct products that are not already in its base span."""
    first_half_hour = floor_to_half_hour(F.col("started_at"))
    last_half_hour = floor_to_half_hour(F.col("ended_at"))
    non_base_spans = spans.where("NOT is_base").withColumn(
        "half_hour", F.explode(F.sequence(first_half_hour, last_half_hour, minutes(30)))
    )
    stored_purchases = _read_half_hours(
        purchase_log.table,
        parse_purchase_time(),
        non_base_spans.where("is_stored").select("user_id", "half_hour"),
    )
    purchases = new_purchases.unionByName(stored_purchases, allowMissingColumns=True)
    session_purchases = skew_aware_join(
        purchases,
        non_base_spans.select("user_id", "half_hour", "session").distinct(),
        ["user_id", "half_hour"],
    )
    products = materialize(
        _with_pair_key(
            session_purchases.select("user_id", "session", "product_id").distinct()
        )
    )
    base_products = occurrences.read_keys(products).join(
        spans.where("is_base"), "user_id"
    )
    base_products = base_products.where(
        F.col("half_hour").between(first_half_hour, last_half_hour)
    )
    additional_products = products.join(
        base_products, ["user_id", "session", "product_id"], "left_anti"
    )
    return additional_products.groupBy("user_id", "session").count()


def _with_pair_key(purchases: DataFrame) -> DataFrame:
    """Add a ``pair`` hash key that distributes even a single user's or product's rows across all buckets."""
    return purchases.withColumn("pair", F.xxhash64("user_id", "product_id"))


def _overlapping_half_hours(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Return the distinct (``user_id``, ``half_hour``) pairs the spans overlap. Spans must not exceed 30 minutes."""
    half_hour = F.explode(F.array(floor_to_half_hour(start), floor_to_half_hour(end)))
    return df.select("user_id", half_hour.alias("half_hour")).distinct()


def _read_half_hours(
    table: VersionedTable, event_time: Column, half_hours: DataFrame
) -> DataFrame:
    """Read the rows of a day-partitioned table whose user and ``event_time`` match ``half_hours``."""
    df = table.read(
        partitions_of=half_hours.select(format_day(F.col("half_hour")).alias("day"))
    )
    return skew_aware_join(
        df.withColumn("half_hour", floor_to_half_hour(event_time)),
        half_hours,
        ["user_id", "half_hour"],
        "left_semi",
    )
