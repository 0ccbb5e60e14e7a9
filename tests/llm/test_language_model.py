import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemap.llm.language_model import (
    BUCKETS_PER_LENGTH,
    InterpolatedModel,
    fit_mixture_weights,
)
from tastemap.llm.queries import language_model_scores
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, fold, lower, words

START, END = "start mark", "end mark"


def ngrams_per_token(text: str | None) -> list[list[tuple]]:
    """Return the unigram, bigram and trigram ending at each token."""
    tokens = [START, START, *words(lower(text)), END]
    return [
        [tuple(tokens[end - n : end]) for n in (1, 2, 3)]
        for end in range(3, len(tokens) + 1)
    ]


def expected_scores(
    documents: list[tuple], is_training_doc, weights: np.ndarray
) -> list[tuple]:
    ngram_counts = Counter(
        ngram
        for doc_id, text in documents
        if is_training_doc(doc_id)
        for ngrams in ngrams_per_token(text)
        for ngram in ngrams
    )
    context_counts = Counter()
    for ngram, count in ngram_counts.items():
        context_counts[ngram[:-1]] += count
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)

    def interpolate_probability(ngrams: list[tuple]) -> float:
        known_context_ngrams = [ngram for ngram in ngrams if context_counts[ngram[:-1]]]
        bucket = (
            BUCKETS_PER_LENGTH * (len(known_context_ngrams) - 1)
            + context_counts[known_context_ngrams[-1][:-1]].bit_length()
        )
        estimates = [
            1 / (vocab_size + 1),
            *(
                ngram_counts[ngram] / context_counts[ngram[:-1]]
                for ngram in known_context_ngrams
            ),
        ]
        return sum(
            weight * estimate
            for weight, estimate in zip(weights[bucket].tolist(), estimates)
        )

    def score_document(doc_id: int | None, token_ngrams: list[list[tuple]]) -> tuple:
        unigram_counts = [ngram_counts[ngrams[0]] for ngrams in token_ngrams]
        base_score = sum(
            math.log10((count + 0.5) / (context_counts[()] + 0.5 * (vocab_size + 1)))
            for count in unigram_counts
        )
        score = sum(
            math.log10(interpolate_probability(ngrams)) for ngrams in token_ngrams
        )
        return (
            doc_id,
            is_training_doc(doc_id),
            len(token_ngrams),
            sum(map(bool, unigram_counts)),
            context_counts[()],
            base_score,
            score,
        )

    return [
        score_document(doc_id, ngrams_per_token(text)) for doc_id, text in documents
    ]


def test_scores_match_reference_implementation(odd_documents):
    model = InterpolatedModel(
        odd_documents.repartition(3), F.col("doc_id") % 3 != 0, block_bytes=5_000
    )
    expected = expected_scores(
        EDGE_CASE_DOCUMENTS, lambda doc_id: bool(doc_id and doc_id % 3), model.weights
    )
    assert_same_rows(model.scores().drop("perplexity"), expected)

    assert np.allclose(model.weights.sum(axis=1), 1)
    assert (
        not model.weights[:BUCKETS_PER_LENGTH, 2:].any()
        and not model.weights[: 2 * BUCKETS_PER_LENGTH, 3].any()
    )


def test_interpolation_weights_are_fitted_on_held_out_documents(as_documents):
    # Every word is unique, so n-gram counts predict a document perfectly if they include it, and not at all otherwise.
    texts = [
        " ".join(f"w{doc_id}x{position}" for position in range(30))
        for doc_id in range(100)
    ]
    weights = InterpolatedModel(as_documents(texts), F.lit(True), order=2).weights
    assert weights[(90 * 31).bit_length(), 0] > 0.9


def test_expectation_maximisation_recovers_mixture_weights():
    components = np.array(
        [[0.7, 0.2, 0.1, 0.0], [0.1, 0.1, 0.8, 0.0], [0.25, 0.25, 0.25, 0.25]]
    )
    true_weights = np.array([0.5, 0.3, 0.2])
    assert fit_mixture_weights(
        components, 1e6 * true_weights @ components, np.full(3, 1 / 3)
    ) == pytest.approx(true_weights, abs=1e-3)


def test_scores_are_zero_without_training_data(as_documents):
    scores = InterpolatedModel(
        as_documents(["a b", None]), F.lit(False), order=1
    ).scores()
    assert_same_rows(
        scores, [(0, False, 3, 0, 0, 0.0, 0.0, 1.0), (1, False, 1, 0, 0, 0.0, 0.0, 1.0)]
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    rows = language_model_scores(spark, medium_dir).collect()
    assert all(row.held_out == (fold(row.doc_id) == 1) for row in rows)
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
