"""A quality classifier over text statistics: kernel ridge regression, calibrated by isotonic regression.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel, so fitting solves a fixed-size linear
system regardless of the number of labeled documents. Each partition computes partial sums for that system.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.kernels.arrays import to_matrix
from tastemap.llm.labels import fit_isotonic, join_labels
from tastemap.llm.text_statistics import normalized_metrics
from tastemap.sources.scratch import materialize

# For calibration, ridge scores are clipped to these bounds and grouped into bins of width 0.001.
_SCORE_STEPS = 1_000
_LOWEST_SCORE, _HIGHEST_SCORE = -1.0, 2.0


@dataclass(frozen=True)
class KernelRidgeConfig:
    """Kernel ridge hyperparameters. The kernel ``bandwidth`` is in standard deviations of the text statistics."""

    features: int = 256
    bandwidth: float = 4.0
    ridge: float = 0.1
    folds: int = 4
    seed: int = 42


class FourierFeatures:
    """A random feature map whose dot products approximate the Gaussian kernel on standardized inputs."""

    def __init__(
        self, mean: np.ndarray, stddev: np.ndarray, settings: KernelRidgeConfig
    ):
        rng = np.random.default_rng(settings.seed)
        bandwidths = settings.bandwidth * np.where(stddev > 1e-9, stddev, 1)
        self._frequencies = (
            rng.standard_normal((len(mean), settings.features)) / bandwidths[:, None]
        )
        self._phases = (
            rng.uniform(0, 2 * math.pi, settings.features) - mean @ self._frequencies
        )

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return math.sqrt(2 / len(self._phases)) * np.cos(
            vectors @ self._frequencies + self._phases
        )


@dataclass(frozen=True)
class QualityClassifier:
    features: FourierFeatures
    base_rate: float
    weights: np.ndarray
    calibration: tuple[np.ndarray, np.ndarray]

    def apply(self, counts_df: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, to every row of ``counts_df`` (see ``with_text_counts``).

        Null and empty texts are scored normally, using their zero counts. An existing ``score`` is overwritten.
        """

        @F.arrow_udf("double")
        def predict_probability(vectors: pa.Array) -> pa.Array:
            ridge_scores = (
                self.base_rate + self.features(to_matrix(vectors)) @ self.weights
            )
            return pa.array(np.interp(ridge_scores, *self.calibration))

        return counts_df.withColumn(
            "score", predict_probability(_build_feature_vector())
        )


def fit_quality_classifier(
    counts_df: DataFrame,
    labels_df: DataFrame,
    settings: KernelRidgeConfig = KernelRidgeConfig(),
) -> QualityClassifier:
    """Fit on all rows of ``counts_df`` (see ``with_text_counts``) that have a label in ``labels_df`` (doc_id, label).

    Calibration uses out-of-fold scores. Rows are not deduplicated.
    If all labels are equal, every score is that label; with no labels, every score is 0.5.
    """
    fold = F.pmod(F.xxhash64("point"), F.lit(settings.folds))
    vectors_df = counts_df.select("doc_id", _build_feature_vector().alias("point"))
    train_df = materialize(
        join_labels(vectors_df, labels_df).select("point", "label", fold.alias("fold"))
    )

    metric_cols = [F.col("point")[i] for i in range(len(normalized_metrics()))]
    moments = (
        F.array(*(F.coalesce(agg(col), F.lit(0.0)) for col in metric_cols))
        for agg in (F.avg, F.stddev_pop)
    )
    base_rate, mean, stddev = train_df.agg(
        F.coalesce(F.avg("label"), F.lit(0.5)), *moments
    ).first()
    feature_map = FourierFeatures(np.array(mean), np.array(stddev), settings)

    def solve_ridge(system: np.ndarray) -> np.ndarray:
        return np.linalg.solve(
            system[:, :-1] + settings.ridge * np.eye(settings.features), system[:, -1]
        )

    fold_systems = _build_normal_equations(train_df, feature_map, base_rate, settings)
    full_system = fold_systems.sum(axis=0)
    out_of_fold_weights = np.array(
        [solve_ridge(full_system - system) for system in fold_systems]
    )

    @F.arrow_udf("double")
    def predict_out_of_fold(vectors: pa.Array, folds: pa.Array) -> pa.Array:
        return pa.array(
            base_rate
            + np.vecdot(
                feature_map(to_matrix(vectors)), out_of_fold_weights[folds.to_numpy()]
            )
        )

    clipped_score = F.least(
        F.greatest(predict_out_of_fold("point", "fold"), F.lit(_LOWEST_SCORE)),
        F.lit(_HIGHEST_SCORE),
    )
    scored_df = train_df.select(
        (F.round(clipped_score * _SCORE_STEPS) / _SCORE_STEPS).alias("score"), "label"
    )
    bins = scored_df.groupBy("score").agg(F.avg("label"), F.count("*")).collect()
    return QualityClassifier(
        feature_map,
        base_rate,
        solve_ridge(full_system),
        fit_isotonic(bins or [(base_rate, base_rate, 1)]),
    )


def _build_feature_vector() -> Column:
    """Build a vector of log-scaled metrics, so an outlier such as one very long word cannot dominate a metric's scale."""
    return F.array(*(F.log1p(metric) for metric in normalized_metrics().values()))


def _build_normal_equations(
    train_df: DataFrame,
    feature_map: FourierFeatures,
    base_rate: float,
    settings: KernelRidgeConfig,
) -> np.ndarray:
    """Return each fold's feature Gram matrix, augmented with the right-hand side as the last column."""
    shape = (settings.folds, settings.features, settings.features + 1)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            rows = np.column_stack(
                [
                    feature_map(to_matrix(batch["point"])),
                    batch["label"].to_numpy() - base_rate,
                ]
            )
            for fold, system in enumerate(sums):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                system += fold_rows[:, :-1].T @ fold_rows
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": sums.ravel()[nonzero_indices]}
        )

    # A partition's partial sums are larger than thousands of input rows, so coalesce to at most one partition per core.
    train_df = train_df.coalesce(train_df.sparkSession.sparkContext.defaultParallelism)
    totals = (
        train_df.mapInArrow(aggregate_partition, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    return np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), math.prod(shape)
    ).reshape(shape)
