"""Product catalogue transformations that resolve conflicting records and track price changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.entities import ARRIVAL_ORDER, PRODUCTS, PURCHASE_COLUMNS, TRANSACTIONS
from tastemap.functions.times import parse_purchase_time
from tastemap.functions.vectors import is_nonzero, vector_mean
from tastemap.model import Model
from tastemap.operators.cleaning import drop_incomplete
from tastemap.operators.messages import decode
from tastemap.operators.ordered import ordered_groups
from tastemap.operators.skew import skew_aware_join
from tastemap.sources.scratch import materialize


def get_primary_categories(products: DataFrame) -> DataFrame:
    """Return each product's most frequent ``category``, breaking ties in ascending lexicographic order."""
    category_counts = (
        products.select("product_id", "category")
        .dropna()
        .groupBy("product_id", "category")
        .count()
    )
    return category_counts.groupBy("product_id").agg(
        F.expr("min(struct(-count, category)).category AS category")
    )


def select_listings(products: DataFrame) -> DataFrame:
    """Select each product's cheapest complete record for display, breaking ties by name and then category."""
    cheapest = F.min(F.struct("price", "name", "category")).alias("listing")
    listings = drop_incomplete(products, PRODUCTS).groupBy("product_id").agg(cheapest)
    return listings.select(
        "product_id", "listing.name", "listing.category", "listing.price"
    )


def impute_vectors_by_category(products: DataFrame, model: Model) -> DataFrame:
    """Impute a ``vector`` for each categorised product missing from the model, as the mean of its category ``peers``."""
    categorised = materialize(
        get_primary_categories(products).join(model.vectors, "product_id", "left")
    )
    category_means = (
        categorised.where(is_nonzero("vector"))
        .groupBy("category")
        .agg(
            F.count("*").alias("peers"),
            vector_mean("vector", model.settings.size).alias("vector"),
        )
    )
    cold_start_products = categorised.where(F.col("vector").isNull()).select(
        "product_id", "category"
    )
    return skew_aware_join(
        cold_start_products, category_means, ["category"], "left"
    ).fillna({"peers": 0})


def build_price_history(product_messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per product: ``version``, ``price``, ``valid_from`` and ``valid_to``."""
    periods = (
        ordered_groups(
            materialize(_decode_price_updates(product_messages)),
            ["product_id"],
            ARRIVAL_ORDER,
        )
        .running(nearest={"previous": F.col("price")})
        .where("price IS DISTINCT FROM previous")
        .running(sums={"earlier": F.lit(1)})
        .running(nearest={"valid_to": F.col("arrived_at")}, backwards=True)
    )
    return periods.rows.selectExpr(
        "product_id",
        "earlier + 1 AS version",
        "price",
        "arrived_at AS valid_from",
        "valid_to",
    )


def join_prices_as_of(
    transaction_messages: DataFrame, product_messages: DataFrame
) -> DataFrame:
    """Return each purchase with its first received ``quantity``, the ``price`` as of purchase time, and the ``amount``.

    Price updates and purchases are unioned into one timeline per product to avoid a many-to-many join.
    """
    purchases = (
        drop_incomplete(
            decode(transaction_messages, TRANSACTIONS, ARRIVAL_ORDER), TRANSACTIONS
        )
        .groupBy(*PURCHASE_COLUMNS)
        .agg(F.min_by("quantity", F.struct(*ARRIVAL_ORDER)).alias("quantity"))
        .withColumn("time", parse_purchase_time())
        .selectExpr(
            "*", "true AS is_purchase", "transaction_id AS major", "user_id AS minor"
        )
    )
    price_updates = _decode_price_updates(product_messages).selectExpr(
        "product_id",
        "price AS quoted",
        "arrived_at AS time",
        "false AS is_purchase",
        "msg_shard AS major",
        "msg_offset AS minor",
    )
    events = materialize(purchases.unionByName(price_updates, allowMissingColumns=True))
    timeline = ordered_groups(
        events.dropna(subset="time"),
        ["product_id"],
        ["time", "is_purchase", "major", "minor"],
    )
    priced_purchases = timeline.running(nearest={"price": F.col("quoted")}).rows.where(
        "is_purchase"
    )
    return priced_purchases.unionByName(
        events.where("time IS NULL"), allowMissingColumns=True
    ).selectExpr(
        *PURCHASE_COLUMNS,
        "quantity",
        "price",
        "quantity * CAST(price AS DOUBLE) AS amount"
    )


def _decode_price_updates(product_messages: DataFrame) -> DataFrame:
    return (
        decode(product_messages, PRODUCTS, ARRIVAL_ORDER)
        .select("product_id", *ARRIVAL_ORDER, "price")
        .dropna()
    )
