import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tastemap.llm.labels import fit_isotonic, join_labels
from tastemap.llm.quality_classifier import (
    FourierFeatures,
    KernelRidgeConfig,
    fit_quality_classifier,
)
from tastemap.llm.quality_rules import fit_label_model
from tastemap.llm.queries import quality_rule_verdicts, quality_scores, table
from tastemap.llm.text_statistics import (
    COUNT_COLUMNS,
    normalized_metrics,
    with_text_counts,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, fold, generate_text, words


def base_counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated_tokens = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    base_failed = len(tokens) < 20 or 100 * n_repeated_tokens > 30 * len(tokens)
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_tokens,
        base_failed,
    )


def test_base_counts_match_reference_implementation(spark, odd_corpus):
    verdicts = quality_rule_verdicts(spark, odd_corpus).collect()
    assert_same_rows(
        (row[:7] for row in verdicts),
        [(i, *base_counts(text)) for i, text in EDGE_CASE_DOCUMENTS],
    )
    assert all(
        row.kept == (not row.base_failed and row.quality_probability >= 0.5)
        for row in verdicts
    )
    assert all(row.kept for row in verdicts if row.doc_id in range(100, 160))


def test_text_counts_match_hand_computed_values(as_documents):
    [row] = with_text_counts(
        as_documents(["to to be, OK!\n#1 é\n#1 é"]).withColumn("n_lines", F.lit("x"))
    ).collect()
    assert {name: row[name] for name in COUNT_COLUMNS if row[name]} == {
        "n_words": 8,
        "word_chars": 16,
        "n_symbols": 2,
        "n_letters": 10,
        "n_digits": 2,
        "n_exclamations": 1,
        "n_distinct_words": 5,
        "n_top_word": 2,
        "n_doubled_words": 1,
        "n_plain_words": 4,
        "n_short_words": 4,
        "n_shouted_words": 1,
        "n_lines": 3,
        "n_dup_lines": 1,
        "n_closed_lines": 1,
    }


def test_rule_accuracies_are_recovered_without_labels(spark):
    rng = np.random.default_rng(1)
    true_accuracies = {
        "sharp": (0.97, 0.9),
        "fair": (0.8, 0.8),
        "lenient": (0.95, 0.4),
        "strict": (0.6, 0.95),
    }
    true_labels = rng.random(40_000) < 0.7
    votes = {
        name: pa.array(
            true_labels
            == (
                rng.random(len(true_labels)) < np.where(true_labels, *class_accuracies)
            ),
            mask=rng.random(len(true_labels)) < 0.2,
        )
        for name, class_accuracies in true_accuracies.items()
    }
    model = fit_label_model(
        spark.createDataFrame(pa.table(votes)),
        {name: F.col(name) for name in true_accuracies},
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert np.allclose(
        list(model.accuracies.values()), list(true_accuracies.values()), atol=0.03
    )


def test_weighted_votes_match_labels_and_tolerate_a_rule_violation(spark, medium_dir):
    verdicts = quality_rule_verdicts(spark, medium_dir).where("NOT base_failed")
    rows = verdicts.join(table(spark, medium_dir, "labels"), "doc_id").collect()
    assert np.mean([row.kept == row.quality for row in rows]) > 0.97
    assert any(row.kept and row.objections for row in rows)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(2).normal(5, 3, (20, 4))
    features = FourierFeatures(
        np.full(4, 5), np.full(4, 3), KernelRidgeConfig(features=20_000, bandwidth=2)
    )(points)
    squared_distances = (((points[:, None] - points) / 3) ** 2).sum(axis=2)
    assert np.allclose(features @ features.T, np.exp(-squared_distances / 8), atol=0.04)


def test_isotonic_regression_pools_adjacent_violators():
    x, y = fit_isotonic([(4, 0.9, 1), (1, 0.1, 1), (2, 0.8, 1), (3, 0.4, 3)])
    assert (x, y) == (pytest.approx([1, 2, 3, 4]), pytest.approx([0.1, 0.5, 0.5, 0.9]))


def test_join_labels_uses_majority_vote(spark):
    votes = [(1, 0), (1, 0), (1, 1), (2, 0), (2, 1), (3, None), (3, 7), (None, 1)]
    labels = spark.createDataFrame(votes, "doc_id bigint, label int")
    assert_same_rows(
        join_labels(spark.range(5).toDF("doc_id"), labels), [(1, 0), (2, 1)]
    )


def test_aggregated_normal_equations_match_direct_ridge_fit(spark, as_documents):
    texts = [
        generate_text(seed) if seed % 3 else generate_text(seed).upper()
        for seed in range(60)
    ]
    labels = spark.range(60).selectExpr(
        "id AS doc_id", "CAST(id % 3 > 0 AS INT) AS label"
    )
    counts_df = with_text_counts(as_documents(texts))
    config = KernelRidgeConfig(features=32)
    classifier = fit_quality_classifier(counts_df, labels, config)

    features = classifier.features(
        np.log1p(
            counts_df.orderBy("doc_id").select(*normalized_metrics().values()).collect()
        )
    )
    targets = (np.arange(60) % 3 > 0) - 2 / 3
    expected_weights = np.linalg.solve(
        features.T @ features + config.ridge * np.eye(32), features.T @ targets
    )
    assert np.allclose(classifier.weights, expected_weights)
    assert_same_rows(
        fit_quality_classifier(counts_df, labels.limit(0), config)
        .apply(counts_df)
        .select("score"),
        [(0.5,)] * 60,
    )


def test_classifier_predicts_held_out_labels(spark, medium_dir):
    held_out_df = (
        quality_scores(spark, medium_dir)
        .where("held_out")
        .join(table(spark, medium_dir, "labels"), "doc_id")
    )
    recall_by_class = dict(
        held_out_df.groupBy("quality")
        .agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")))
        .collect()
    )
    assert recall_by_class[0] > 0.85 and recall_by_class[1] > 0.97


def test_classifier_scores_all_edge_case_documents(spark, odd_corpus):
    rows = quality_scores(spark, odd_corpus).collect()
    assert_same_rows(
        (row[:2] for row in rows), [(i, fold(i) == 0) for i, _ in EDGE_CASE_DOCUMENTS]
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
