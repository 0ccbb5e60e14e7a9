"""Product category prediction by k-nearest-neighbour (k-NN) classification of product vectors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.model import Model
from tastemap.operators.search import VectorSearch
from tastemap.operators.skew import skew_aware_join
from tastemap.sources.scratch import materialize


def predict_categories(model: Model, categories: DataFrame, k: int = 11) -> DataFrame:
    """Return the ``category``, ``predicted`` category and ``confidence`` (vote share) of each product in the model.

    A product is excluded from its own neighbours, so a mismatch flags a possibly wrong label. A zero vector has no
    neighbours and falls back to the majority vote of all other labelled products.
    """
    products = materialize(
        model.vectors.select("product_id", "vector").join(
            categories, "product_id", "left"
        )
    )
    labelled = products.dropna(subset="category").selectExpr(
        "*", "product_id AS voter_id"
    )
    neighbours = VectorSearch(labelled, "voter_id").top(
        products, "product_id", k, excluded=labelled
    )
    votes = (
        skew_aware_join(
            neighbours, labelled.select("voter_id", "category"), ["voter_id"]
        )
        .groupBy("product_id", "category")
        .agg(F.count("*").alias("votes"), F.min("rank").alias("closest"))
    )
    prediction_expr = "(max_by(category, (votes, -closest)) AS predicted, max(votes) / sum(votes) AS confidence)"
    predictions = votes.groupBy("product_id").agg(
        F.expr(prediction_expr).alias("verdict")
    )
    with_predictions = products.join(predictions, "product_id", "left")
    return with_predictions.withColumn(
        "verdict", F.coalesce("verdict", _leave_one_out_majority(labelled))
    ).select("product_id", "category", "verdict.predicted", "verdict.confidence")


def _leave_one_out_majority(labelled: DataFrame) -> Column:
    """Return the majority category and its share, excluding the current product.

    Only the two most common categories are needed, since leaving out one product can at most swap them.
    """
    top_categories = (
        labelled.groupBy("category")
        .count()
        .orderBy(F.desc("count"), "category")
        .take(2)
    )
    num_others = F.lit(labelled.count()) - F.col("category").isNotNull().cast("int")
    negated_shares = [
        F.struct(
            -F.try_divide(
                count - F.col("category").eqNullSafe(name).cast("int"), num_others
            ),
            F.lit(name),
        )
        for name, count in top_categories
    ]
    best = F.array_min(
        F.array(*negated_shares).cast(
            "array<struct<negated: double, predicted: string>>"
        )
    )
    return F.when(
        num_others > 0,
        F.struct(
            best["predicted"].alias("predicted"), (-best["negated"]).alias("confidence")
        ),
    )
