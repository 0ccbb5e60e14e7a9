import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemap.llm.kneser_ney import ClassLanguageModels, NgramFrequencies
from tastemap.llm.queries import table, toxicity_scores
from tastemap.llm.toxicity import ToxicityTrainingConfig, fit_toxicity_model
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, fold, generate_text, write_tables


def models(significance: float) -> ClassLanguageModels:
    """Build models over three words. Of the bigrams (0, 1) and (1, 2), only the first differs in count by class."""
    unigrams = np.array([[40, 10, 30], [40, 30, 10]])
    bigrams = np.array([[0, 5], [20, 5]])
    return ClassLanguageModels(
        NgramFrequencies(unigrams, unigrams),
        NgramFrequencies(bigrams, bigrams),
        np.array([0, 1]),
        np.array([1, 2]),
        0.75,
        significance,
    )


@pytest.mark.parametrize("significance", [0, 11, 1_000])
def test_probabilities_sum_to_one_for_each_context(significance):
    for context in range(3):
        probabilities = models(significance).probabilities(
            np.full(3, context), np.arange(3)
        )
        assert probabilities.sum(axis=1) == pytest.approx([1, 1])


def test_probabilities_match_hand_computed_values():
    # The significant bigram contributes one continuation count, so the shared counts are 80, 21 and 40, plus 0.5 each.
    shared_prob = 21.5 / 142.5
    non_toxic_probs, toxic_probs = models(11).probabilities(
        np.array([0, 2]), np.array([1, 1])
    )
    assert non_toxic_probs == pytest.approx([shared_prob, shared_prob])
    assert toxic_probs == pytest.approx(
        [19.25 / 40 + (1 - 19.25 / 40) * shared_prob, shared_prob]
    )


def test_learns_toxic_bigram_of_benign_words_from_bounded_sample(spark, as_documents):
    # Synthetic toxic phrase: both classes use the same two words, and only their order differs.
    texts = [
        f"{generate_text(i, 20)} {'up shut' if i % 4 else 'Shut UP'} {generate_text(-i, 20)}"
        for i in range(600)
    ]
    labels_df = spark.range(400).selectExpr(
        "id AS doc_id", "CAST(id % 4 = 0 AS INT) AS label"
    )
    documents_df = as_documents(texts).withColumn("score", F.lit("clash"))
    model = fit_toxicity_model(
        documents_df,
        labels_df,
        ToxicityTrainingConfig(
            sample_documents=60, sample_bytes=8_000, stem_letters=99
        ),
    )
    assert len(model.vocabulary) < 2 * 8_000 / 12
    flagged_df = (
        model.apply(documents_df)
        .where("doc_id >= 400 AND score >= 0.5")
        .select("doc_id")
    )
    assert_same_rows(flagged_df, [(i,) for i in range(400, 600, 4)])


def test_near_duplicate_toxic_texts_do_not_bias_likelihoods(spark, as_documents):
    texts = [generate_text(i) for i in range(100)] + [
        f"{generate_text(500, 400)} {i}" for i in range(50)
    ]
    labels_df = spark.range(150).selectExpr(
        "id AS doc_id", "CAST(id >= 100 AS INT) AS label"
    )
    [row] = (
        fit_toxicity_model(as_documents(texts), labels_df)
        .apply(as_documents([generate_text(500, 40)]))
        .collect()
    )
    assert row.toxic_likelihood == pytest.approx(row.ordinary_likelihood)


def test_held_out_labels_are_predicted(spark, sample_data):
    # Smaller scale factors have too few toxic documents in the holdout set.
    data_dir = str(sample_data / "sf0.1")
    held_out_df = (
        toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(table(spark, data_dir, "labels"), "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    documents = [(i, generate_text(i, 30)) for i in range(60)]
    labels = [(i, 1, 1) for i in range(60) if fold(i) == 0]
    scores_df = toxicity_scores(
        spark, write_tables(tmp_path, documents=documents, labels=labels)
    )
    assert_same_rows(scores_df.select("score", "predicted"), [(0.0, 0)] * 60)


def test_scores_all_edge_case_documents(spark, odd_corpus):
    rows = toxicity_scores(spark, odd_corpus).collect()
    assert_same_rows(
        (row[:2] for row in rows), [(i, fold(i) == 0) for i, _ in EDGE_CASE_DOCUMENTS]
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert all(-30 < likelihood < 0 for row in rows for likelihood in row[-2:])
