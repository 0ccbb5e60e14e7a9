"""Sales analytics computed directly from purchases, without a trained model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.entities import TRANSACTIONS, USERS
from tastemap.model import SkipGram
from tastemap.operators import sales
from tastemap.operators.cleaning import drop_incomplete
from tastemap.operators.graphs import page_rank
from tastemap.operators.histories import (
    chunk_histories,
    meetings,
    count_transitions,
    merge_history_chunks,
)
from tastemap.operators.messages import decode
from tastemap.operators.recommend import DEFAULT_TOP_K
from tastemap.operators.sketches import (
    build_buyer_sketches,
    estimate_buyers,
    merge_buyer_sketches,
)
from tastemap.sources.scratch import scratch_folder
from tastemap.sources.shop import Shop
from tastemap.sources.versioned import VersionedTable

MIN_COUNT_CHOICES = (1, 2, 3, 5, 10, 30, 100)
PERMILLES = (100, 250, 500, 750, 900, 990, 999, 1000)


class ReachTable:
    """Stored distinct-buyer sketches, one per product and period, that can be merged across periods."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "product_id bigint, period string, sketch binary"
        self._table = VersionedTable(spark, path, schema, partition_by="period")

    def record(self, period: str, transactions: DataFrame) -> None:
        """Build buyer sketches from ``transactions`` and overwrite the partition for ``period``."""
        sketches = build_buyer_sketches(drop_incomplete(transactions, TRANSACTIONS))
        self._table.replace_partitions(sketches.withColumn("period", F.lit(period)))

    def buyers(self) -> DataFrame:
        """Estimate distinct ``buyers`` per product and period, plus an 'all' rollup across periods."""
        sketches = self._table.read()
        return estimate_buyers(
            sketches.unionByName(
                merge_buyer_sketches(sketches).withColumn("period", F.lit("all"))
            )
        )


def purchase_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's full purchase history as an ordered list of products."""
    return merge_history_chunks(chunk_histories(Shop(spark, data_dir).purchases))


def product_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that meet the minimum purchase count for the model vocabulary."""
    return sales.product_sales(Shop(spark, data_dir).purchases).where(
        F.col("purchases") >= SkipGram.min_count
    )


def vocabulary_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product, purchase and user coverage for each candidate ``min_count`` threshold."""
    return sales.coverage_by_threshold(
        Shop(spark, data_dir).purchases, MIN_COUNT_CHOICES
    )


def history_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quantiles of history length and purchases per product, for sizing a training run."""
    return sales.size_quantiles(Shop(spark, data_dir).purchases, PERMILLES)


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top ten co-occurring products within the model's context window."""
    return sales.top_co_purchased_products(
        meetings(Shop(spark, data_dir).purchases, SkipGram.window), DEFAULT_TOP_K
    )


def segment_bestsellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by distinct buyers per gender and age band, for cold-start users."""
    shop = Shop(spark, data_dir)
    return sales.bestsellers_by_segment(
        shop.purchases, shop.landed(USERS), DEFAULT_TOP_K
    )


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by PageRank on the graph of consecutive purchases, as a prior to complement sales counts."""
    purchases = Shop(spark, data_dir).purchases
    products = purchases.select(F.col("product_id").alias("id")).distinct()
    return page_rank(products, count_transitions(purchases)).toDF("product_id", "score")


def product_reach_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per product from stored sketches, for landed rows, new messages and both combined."""
    shop = Shop(spark, data_dir)
    reach_table = ReachTable(spark, scratch_folder(spark, "reach"))
    reach_table.record("landed", shop.landed(TRANSACTIONS))
    reach_table.record("new", decode(shop.messages(TRANSACTIONS), TRANSACTIONS))
    return reach_table.buyers()
