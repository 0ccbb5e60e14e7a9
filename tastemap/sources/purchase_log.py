"""A deduplicated table that stores each purchase exactly once, even with late or repeated delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.entities import PURCHASE_COLUMNS, TRANSACTIONS
from tastemap.functions.times import format_day, parse_purchase_time
from tastemap.operators.cleaning import drop_incomplete
from tastemap.operators.skew import fits_broadcast
from tastemap.sources.scratch import materialize
from tastemap.sources.versioned import VersionedTable

_SCHEMA = (
    "transaction_id bigint, product_id bigint, user_id bigint, timestamp string, "
    "first_arrived_at timestamp_ntz, day string"
)


class PurchaseLog:
    """Purchases partitioned by ``day``. Duplicates share a timestamp, so a merge reads only the affected partitions."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, _SCHEMA, partition_by="day")

    def read(self) -> DataFrame:
        return self.table.read().drop("day")

    def merge(self, transactions: DataFrame) -> None:
        """Insert the new purchases in ``transactions``, each with its earliest ``arrived_at`` if available."""
        self.table.append(self.unseen(transactions))

    def unseen(self, transactions: DataFrame) -> DataFrame:
        """Return the new, deduplicated purchases that ``merge`` would insert."""
        arrived_at = (
            F.col("arrived_at")
            if "arrived_at" in transactions.columns
            else F.lit(None).cast("timestamp_ntz")
        )
        purchases = (
            drop_incomplete(transactions, TRANSACTIONS)
            .groupBy(*PURCHASE_COLUMNS)
            .agg(F.min(arrived_at).alias("first_arrived_at"))
            .withColumn("day", format_day(parse_purchase_time()))
        )
        if self.table.exists():
            purchases = materialize(purchases)
            existing = self.table.read(partitions_of=purchases)
            if fits_broadcast(purchases):
                # Broadcast a small batch so that the affected partitions are scanned but not shuffled.
                existing = existing.join(
                    F.broadcast(purchases), PURCHASE_COLUMNS, "left_semi"
                )
            purchases = purchases.join(existing, PURCHASE_COLUMNS, "left_anti")
        return purchases
