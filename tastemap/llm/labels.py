"""Helpers for joining human labels to documents and calibrating scores against them."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.operators.skew import skew_aware_join


class _IsotonicBlock(NamedTuple):
    first: float
    last: float
    level: float
    weight: float


def join_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join ``df`` with ``labels`` on ``doc_id``, adding a ``label`` column.

    Labels other than 0 and 1 are ignored. Multiple labels for a document are resolved by majority vote; ties go to 1.
    """
    label = F.col("label").try_cast("double")
    majority_labels = (
        labels.where(label.isin(0, 1))
        .groupBy("doc_id")
        .agg((F.avg(label) >= 0.5).cast("int").alias("label"))
    )
    return skew_aware_join(df, majority_labels, ["doc_id"])


def fit_isotonic(
    points: list[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression to (x, y, weight) points by pooling adjacent violators, and return its knots (x, y).

    The curve is non-decreasing, and constant from the first to the last x of each pooled block.
    """
    blocks = []
    for x, y, weight in sorted(points):
        block = _IsotonicBlock(x, x, y, weight)
        while blocks and blocks[-1].level > block.level:
            prev = blocks.pop()
            total_weight = prev.weight + block.weight
            block = _IsotonicBlock(
                prev.first,
                x,
                (prev.level * prev.weight + block.level * block.weight) / total_weight,
                total_weight,
            )
        blocks.append(block)
    knots = {x: block.level for block in blocks for x in (block.first, block.last)}
    return np.array(list(knots)), np.clip(list(knots.values()), 0, 1)
