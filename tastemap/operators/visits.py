"""Sessionization of purchases and conversion attribution for recommendations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemap.functions.times import floor_to_half_hour, minutes, parse_purchase_time
from tastemap.operators.ordered import ordered_groups
from tastemap.operators.skew import skew_aware_semi_join
from tastemap.sources.scratch import materialize

SESSION_GAP_MINUTES = 30
CONVERSION_MINUTES = 30


def with_purchase_time(purchases: DataFrame) -> DataFrame:
    """Add the parsed timestamp as ``bought_at`` and drop purchases where it is invalid."""
    return purchases.withColumn("bought_at", parse_purchase_time()).dropna(
        subset="bought_at"
    )


def aggregate_half_hour_spans(purchases: DataFrame) -> DataFrame:
    """Compute ``started_at``, ``ended_at`` and the purchase count per user and half hour.

    Expects the output of ``with_purchase_time``. A span never contains a gap long enough to end a session,
    and even the most active user has at most 48 spans a day.
    """
    grouped = purchases.groupBy(
        "user_id", floor_to_half_hour(F.col("bought_at")).alias("half_hour")
    )
    span_bounds = F.min("bought_at").alias("started_at"), F.max("bought_at").alias(
        "ended_at"
    )
    return grouped.agg(*span_bounds, F.count("*").alias("purchases")).drop("half_hour")


def sessionize(spans: DataFrame) -> DataFrame:
    """Add each span's session start time as ``session``. A gap over ``SESSION_GAP_MINUTES`` starts a new session."""
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    previous_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = F.col("started_at") <= previous_end + minutes(
        SESSION_GAP_MINUTES
    )
    with_session_starts = spans.withColumn(
        "session", F.when(continues_session, None).otherwise(F.col("started_at"))
    )
    return with_session_starts.withColumn("session", F.max("session").over(user_window))


def conversions(
    offers: DataFrame, purchases: DataFrame, within_minutes: int = CONVERSION_MINUTES
) -> DataFrame:
    """Return the ``offers`` whose user bought the product from ``received_at`` to ``within_minutes`` later, inclusive.

    An offer is keyed by ``request_id`` and ``product_id``, and has ``user_id``, ``rank`` and ``received_at``.
    A range join would be quadratic for a very active account, so offers and purchases are unioned into one
    timeline per user and product. An offer's purchase count is the number of purchases after its
    attribution window starts minus the number after it ends.
    """
    keys = ["user_id", "product_id"]
    purchases = with_purchase_time(purchases)
    offers = skew_aware_semi_join(offers, purchases, keys)
    boundary_events = offers.withColumn(
        "closes_at", F.col("received_at") + minutes(within_minutes)
    ).selectExpr(
        *keys,
        "request_id AS number",
        "rank",
        "stack(2, received_at, -1, closes_at, 1) AS (time, side)"
    )
    purchase_events = purchases.selectExpr(
        *keys, "transaction_id AS number", "bought_at AS time", "0 AS side"
    )
    events = materialize(
        boundary_events.unionByName(purchase_events, allowMissingColumns=True)
    )

    is_purchase = F.col("side") == 0
    timeline = ordered_groups(events, keys, ["time", "side", "number"]).running(
        sums={"later": is_purchase.cast("int")},
        nearest={"next_at": F.when(is_purchase, F.col("time"))},
        backwards=True,
    )
    return (
        timeline.rows.where(~is_purchase)
        .groupBy(F.col("number").alias("request_id"), *keys, "rank")
        .agg(
            F.expr("sum(-side * later) AS purchases"),
            F.min("next_at").alias("first_bought_at"),
        )
        .where("purchases > 0")
    )
