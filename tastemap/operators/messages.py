"""Serialization between messages and records, for both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tastemap.entities import ARRIVAL_ORDER, PURCHASE_COLUMNS, TRANSACTIONS, Entity
from tastemap.functions.records import (
    bad_fields,
    float_fields,
    format_record,
    is_all_null,
    is_complete,
    parse_record,
    parse_unquoted_float,
)
from tastemap.operators.cleaning import drop_incomplete

_REQUEST_SCHEMA = StructType([StructField("user_id", LongType())])


def decode(messages: DataFrame, entity: Entity, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each message's ``value`` into a record, preceded by the ``keep`` columns. Unparseable fields are null."""
    return _parse(messages, "value", entity.schema, keep)


def decode_purchases(
    transaction_messages: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return complete, deduplicated purchases, with the ``keep`` columns from the first occurrence read.

    Streaming deduplication deliberately has no watermark, because duplicates can arrive arbitrarily late.
    """
    records = drop_incomplete(
        decode(transaction_messages, TRANSACTIONS, keep), TRANSACTIONS
    )
    return records.select(*PURCHASE_COLUMNS, *keep).dropDuplicates(PURCHASE_COLUMNS)


def get_latest_records(messages: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest complete record and the count of complete ``messages`` per id. Supports streaming."""
    fields = [name for name in entity.schema.names if name != entity.id_column]
    return (
        drop_incomplete(decode(messages, entity, ARRIVAL_ORDER), entity)
        .groupBy(entity.id_column)
        .agg(
            F.max(F.struct(*ARRIVAL_ORDER, *fields)).alias("last"),
            F.count("*").alias("messages"),
        )
        .select(entity.id_column, "last.*", "messages")
    )


def encode(records: DataFrame) -> DataFrame:
    """Serialize each record to a UTF-8 JSON object in ``value``, omitting null fields."""
    return records.select(format_record(records.schema).cast("binary").alias("value"))


def decode_requests(requests: DataFrame) -> DataFrame:
    """Replace each request's ``body`` with the parsed ``user_id``, which is null if the request is invalid."""
    return _parse(
        requests,
        "body",
        _REQUEST_SCHEMA,
        [name for name in requests.columns if name != "body"],
    )


def get_rejected_records(records: DataFrame, entity: Entity) -> DataFrame:
    """Return incomplete decoded messages, with the record fields replaced by ``reason`` and ``bad_fields``."""
    return records.where(~is_complete(entity)).select(
        F.lit(entity.name).alias("entity"),
        *(name for name in records.columns if name not in entity.schema.names),
        F.when(is_all_null(entity), "unreadable")
        .otherwise("incomplete")
        .alias("reason"),
        bad_fields(entity).alias("bad_fields"),
    )


def split_by_time(
    df: DataFrame, timestamp_column: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into chronological batches of roughly equal size for ordered replay."""
    fractions = [i / num_batches for i in range(1, num_batches + 1)]
    bounds = (
        df.agg(
            F.percentile_approx(timestamp_column, fractions).cast("array<string>")
        ).first()[0]
        or []
    )
    batch_index = sum(
        (
            (F.col(timestamp_column) > F.lit(end).cast("timestamp_ntz")).cast("int")
            for end in bounds[:-1]
        ),
        F.lit(0),
    )
    return [df.where(batch_index == i) for i in range(num_batches)]


def _parse(
    df: DataFrame, payload: str, schema: StructType, keep: Sequence[str]
) -> DataFrame:
    # Use a generator to parse the JSON only once; in a projection, every pushed-down filter would parse it again.
    parsed = df.select(
        "*",
        F.inline_outer(F.array(parse_record(F.col(payload), schema))).alias(
            "record", "is_whole"
        ),
    )
    records = parsed.withColumns(
        {name: F.expr(f"IF(is_whole, record.{name}, NULL)") for name in schema.names}
    )
    validated = records.withColumns(
        {
            name: parse_unquoted_float(F.col(payload), name)
            for name in float_fields(schema)
        }
    )
    return validated.select(*keep, *schema.names)
