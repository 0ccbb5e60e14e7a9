"""Jobs for catalogue upserts, price history and as-of pricing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.entities import ARRIVAL_ORDER, PRODUCTS, TRANSACTIONS
from tastemap.operators.catalog import build_price_history, join_prices_as_of
from tastemap.operators.cleaning import clean
from tastemap.operators.messages import get_latest_records
from tastemap.sources.scratch import scratch_folder
from tastemap.sources.shop import Shop
from tastemap.sources.versioned import VersionedTable

_ARRIVAL_TYPE = (
    "struct<arrived_at: timestamp_ntz, msg_shard: bigint, msg_offset: bigint>"
)
_CATALOG_SCHEMA = f"product_id bigint, name string, category string, price float, action string, arrival {_ARRIVAL_TYPE}"


class Catalog:
    """The stored product catalogue. ``action`` records each row's merge outcome: 'kept', 'updated' or 'inserted'."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, _CATALOG_SCHEMA, key=["product_id"])

    def create(self, landed_products: DataFrame) -> None:
        """Initialize from the cleaned landed rows. Their order is unknown, so all conflicting versions are kept."""
        cleaned_products = clean(landed_products, PRODUCTS)
        self._table.replace(
            cleaned_products.withColumns(
                {"action": F.lit("kept"), "arrival": F.lit(None)}
            )
        )

    def merge(self, product_messages: DataFrame) -> None:
        """Upsert each product's latest complete message, unless the same or a later message is already stored."""
        latest = get_latest_records(product_messages, PRODUCTS).withColumn(
            "arrival", F.struct(*ARRIVAL_ORDER)
        )
        stored = (
            self._table.read()
            .groupBy("product_id")
            .agg(F.max("arrival").alias("stored_arrival"))
        )
        joined = latest.join(
            stored.withColumn("action", F.lit("updated")), "product_id", "left"
        )
        changes = joined.where("stored_arrival IS NULL OR arrival > stored_arrival")
        self._table.upsert(changes.fillna({"action": "inserted"}))

    def read(self) -> DataFrame:
        return self._table.read().drop("arrival")


def upsert_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the product backlog into the landed products and return the resulting catalogue."""
    shop = Shop(spark, data_dir)
    catalog = Catalog(spark, scratch_folder(spark, "catalog"))
    catalog.create(shop.landed(PRODUCTS))
    catalog.merge(shop.messages(PRODUCTS))
    return catalog.read()


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a price history with validity intervals (SCD Type 2) from the product backlog."""
    return build_price_history(Shop(spark, data_dir).messages(PRODUCTS))


def price_purchases_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount of each purchase in the backlog from the product's price as of the purchase time."""
    shop = Shop(spark, data_dir)
    return join_prices_as_of(shop.messages(TRANSACTIONS), shop.messages(PRODUCTS))
