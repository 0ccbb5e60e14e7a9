"""Ordered purchase histories per user, and the transition and co-occurrence counts derived from them.

Histories are sorted by timestamp (as a string), then transaction id, then product id, so they are
deterministic regardless of input order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemap.entities import HISTORY_ORDER, PURCHASE_COLUMNS
from tastemap.operators.ordered import (
    OrderedGroups,
    SortedRuns,
    collect_in_order,
    ordered_groups,
)
from tastemap.operators.skew import KeySalter
from tastemap.sources.scratch import materialize

PART_LENGTH = 1_000


def group_purchases_by_user(purchases: DataFrame) -> OrderedGroups:
    return ordered_groups(purchases, ["user_id"], HISTORY_ORDER)


def sort_histories(purchases: DataFrame) -> SortedRuns:
    """Sort each user's purchased products once, for reuse by both ``hold_out_last`` and ``chunk_histories``."""
    return group_purchases_by_user(purchases).in_runs("product_id")


def chunk_histories(
    purchases: DataFrame | SortedRuns,
    length: int = PART_LENGTH,
    entry: Column | str = "product_id",
) -> DataFrame:
    """Split histories into one row per chunk: ``user_id``, ``part`` and up to ``length`` ``products``.

    Chunks are numbered from 0, and only the last may be shorter. ``entry`` is the value collected for each purchase.
    """
    if not isinstance(purchases, SortedRuns):
        return group_purchases_by_user(purchases).in_parts(entry, length, "products")
    if isinstance(entry, Column) or entry != "product_id":
        raise ValueError(f"Sorted histories hold only product_id, not {entry}")
    return purchases.in_parts(length, "products")


def merge_history_chunks(chunks: DataFrame) -> DataFrame:
    """Merge chunks into one row per user, with all ``products`` as strings and the number of ``purchases``.

    Chunks are sorted in parallel and only concatenated here. Rows are limited to 2 GB, so this format is
    intended for export; all other operators work on chunks or individual purchases.
    """
    products = F.flatten(collect_in_order("products", ["part"])).cast("array<string>")
    histories = chunks.groupBy("user_id").agg(products.alias("products"))
    return histories.withColumn("purchases", F.size("products").cast("bigint"))


def entries(chunks: DataFrame) -> DataFrame:
    """Explode history chunks into one row per entry: ``user_id``, ``part``, ``place`` and ``product_id``."""
    return chunks.select(
        "user_id", "part", F.posexplode("products").alias("place", "product_id")
    )


def hold_out_last(
    purchases: DataFrame | SortedRuns,
) -> tuple[DataFrame | SortedRuns, DataFrame]:
    """Hold out the last purchase of each user who has at least two.

    Returns the training purchases, and the held-out ones with the user's remaining count as ``train_purchases``.
    ``purchases`` must be distinct. They are sorted once, with long histories split across salt buckets. Only a bucket's
    last row can be the user's last purchase, so all other rows bypass the join.

    Output of ``sort_histories`` is not re-sorted and stays a ``SortedRuns``, which holds only each purchase's
    ``product_id``.
    """
    if isinstance(purchases, SortedRuns):
        return purchases.split_last("product_id", "train_purchases")
    salter = KeySalter(purchases, ["user_id"])
    bucket_window = Window.partitionBy(*salter.keys).orderBy(*HISTORY_ORDER)
    bucket_size = F.when(
        F.lead("_salt").over(bucket_window).isNull(), F.row_number().over(bucket_window)
    )
    flagged = materialize(
        salter.spread(purchases).select(
            *purchases.columns, bucket_size.alias("_length")
        )
    )
    non_candidates = flagged.where("_length IS NULL")
    candidates = materialize(flagged.where("_length IS NOT NULL"))
    last_purchases = candidates.groupBy("user_id").agg(
        F.max(F.struct(*HISTORY_ORDER)).alias("last"),
        (F.sum("_length") - 1).alias("train_purchases"),
    )
    held_out = materialize(
        last_purchases.where("train_purchases > 0").select(
            "user_id", "last.*", "train_purchases"
        )
    )
    return (
        non_candidates.unionByName(
            candidates.join(held_out.hint("merge"), PURCHASE_COLUMNS, "left_anti")
        ).drop("_length"),
        held_out,
    )


def count_transitions(purchases: DataFrame) -> DataFrame:
    """Count how many ``times`` product ``later`` was bought immediately after a different product, ``earlier``."""
    return (
        _pairs_within_window(purchases, window=1)
        .groupBy("earlier", "later")
        .agg(F.count("*").alias("times"))
    )


def meetings(purchases: DataFrame, window: int) -> DataFrame:
    """Count co-occurrences of products bought within ``window`` positions of each other, in either order.

    Each pair is emitted in both directions: ``product_id``, ``partner_id``, ``meetings``.
    """
    pair_keys = F.least("earlier", "later").alias("a"), F.greatest(
        "earlier", "later"
    ).alias("b")
    pair_counts = (
        _pairs_within_window(purchases, window)
        .groupBy(*pair_keys)
        .agg(F.count("*").alias("meetings"))
    )
    return pair_counts.selectExpr(
        "stack(2, a, b, b, a) AS (product_id, partner_id)", "meetings"
    )


def _pairs_within_window(purchases: DataFrame, window: int) -> DataFrame:
    """Pair each purchased product (``later``) with up to ``window`` preceding ones (``earlier``), excluding self-pairs."""
    with_preceding = (
        group_purchases_by_user(purchases)
        .preceding("product_id", window, "before")
        .rows
    )
    return with_preceding.selectExpr(
        "explode(before) AS earlier", "product_id AS later"
    ).where("earlier != later")
