"""Access to a shop's dataset: one directory of Parquet tables named ``<table>.parquet`` (files or directories)."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tastemap.entities import ENTITIES, TRANSACTIONS, Entity
from tastemap.model import Model, UserTable
from tastemap.operators.cleaning import clean
from tastemap.sources.landed import read_landed
from tastemap.sources.models import load_model, load_users
from tastemap.sources.topics import MessageLog, stream_files

REQUEST_SCHEMA = "request_id bigint, received_at timestamp_ntz, body string"

_BACKLOG_TABLES = {
    "users": "user_messages",
    "products": "product_messages",
    "transactions": "transaction_messages",
}


@dataclass(frozen=True)
class Shop:
    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def landed(self, entity: Entity) -> DataFrame:
        """Read the raw, unfiltered records ingested so far for ``entity``."""
        return read_landed(
            self.spark, self.path(f"landed_{entity.name}"), entity.schema
        )

    def topic(self, entity: Entity) -> MessageLog:
        """Return the backlog of messages not yet ingested for ``entity``."""
        return MessageLog(self.path(_BACKLOG_TABLES[entity.name]))

    def topics(self) -> dict[str, MessageLog]:
        return {entity.name: self.topic(entity) for entity in ENTITIES}

    def messages(self, entity: Entity) -> DataFrame:
        return self.topic(entity).read(self.spark)

    def message_stream(self, entity: Entity) -> DataFrame:
        return self.topic(entity).stream(self.spark)

    def requests(self) -> DataFrame:
        """Read the raw, unvalidated log of recommendation requests."""
        return self.spark.read.schema(REQUEST_SCHEMA).parquet(
            self.path("recommend_requests")
        )

    def request_stream(self) -> DataFrame:
        return stream_files(
            self.spark, self.path("recommend_requests"), "parquet", REQUEST_SCHEMA
        )

    @cached_property
    def purchases(self) -> DataFrame:
        """Landed transactions with duplicates and incomplete rows removed."""
        return clean(self.landed(TRANSACTIONS), TRANSACTIONS)

    @cached_property
    def model(self) -> Model:
        """The product vectors currently being served."""
        return load_model(self.spark, self.path("stored_product_vectors"))

    @cached_property
    def users(self) -> UserTable:
        """The user table currently being served."""
        return load_users(self.spark, self.path("stored_user_vectors"))
