"""Text scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates the uniform distribution and the maximum-likelihood estimates of every order. The
weights are bucketed by the length of the longest context seen in training and by that context's count, in powers of
two. They are learned by expectation-maximisation (EM) on training texts held out from the counts.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.llm.ngram_counts import (
    DELETED,
    KEPT,
    UNCOUNTED,
    CountedBlock,
    CountedCorpus,
    CorpusTotals,
)
from tastemap.llm.text import to_valid_utf8, lengths_to_offsets

MAX_ORDER = 7
BUCKETS_PER_LENGTH = 64

# Held-out tokens are binned on a log-scale grid by each estimate's ratio to the largest. The last level means zero.
_LEVELS_PER_OCTAVE = 4
_LEVELS = 20 * _LEVELS_PER_OCTAVE + 1

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-6

_SCORES_SCHEMA = (
    "doc_id bigint, in_training boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "unigram_score double, score double, perplexity double"
)


class InterpolatedModel:
    """An n-gram model that trains on the ``documents`` (doc_id, text) where ``training`` is true and scores every row.

    To score one corpus against another, pass their union. One training text in ``holdout_one_in`` is held out to
    learn the weights, selected by hash so that duplicates fall in the same split; the final counts include it again.
    ``weights[BUCKETS_PER_LENGTH * context length + bit length of the context count]`` is one mixture, uniform first.

    A null text is treated as empty, and an empty text has only the end-of-text token. Duplicate rows are each counted
    and scored, a null ``doc_id`` stays null, and a null ``training`` is false. Without training texts every score
    is 0. Other columns are ignored. A task holds about ``block_bytes`` of text, or a single longer text.
    """

    def __init__(
        self,
        documents: DataFrame,
        training: Column,
        order: int = 3,
        holdout_one_in: int = 10,
        block_bytes: int = 6 << 20,
    ):
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"The order must be from 1 to {MAX_ORDER}, not {order}")
        text = to_valid_utf8("text")
        is_held_out = F.pmod(F.xxhash64(text), F.lit(holdout_one_in)) == 0
        split = F.when(
            training, F.when(is_held_out, DELETED).otherwise(KEPT)
        ).otherwise(UNCOUNTED)
        texts = documents.select(
            F.col("doc_id").cast("bigint"), text.alias("text"), split.alias("part")
        )
        self._corpus = CountedCorpus(texts, order, block_bytes)
        self.weights = _learn_weights(self._corpus)

    def scores(self) -> DataFrame:
        """Return one row per document, with its log10 probability as ``score`` and its ``perplexity``.

        ``n_known`` counts how many of its ``n_tokens`` were seen in training, and ``train_tokens`` is the training
        token count. ``unigram_score`` is a baseline: the log10 probability under an add-0.5 smoothed unigram model.
        """
        corpus = self._corpus
        return corpus.map_all(
            partial(_score_block, corpus.training, corpus.vocabulary, self.weights),
            _SCORES_SCHEMA,
        )


def _estimate_probabilities(
    totals: CorpusTotals, vocabulary: int, block: CountedBlock
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bucket and its probability estimates, with one row per n-gram order.

    Row 0 is the uniform distribution, with one extra slot for out-of-vocabulary words.
    """
    num_tokens = block.lengths.sum()
    doc_starts = lengths_to_offsets(block.lengths)[:-1]
    buckets = np.zeros(num_tokens, np.int32)
    estimates = np.full((len(block.counts) + 1, num_tokens), 1 / (vocabulary + 1))
    context_counts = np.full(num_tokens, totals.tokens)
    for context_length, ngram_counts in enumerate(block.counts):
        estimates[context_length + 1] = ngram_counts / np.maximum(context_counts, 1)
        buckets = np.where(
            context_counts > 0,
            BUCKETS_PER_LENGTH * context_length + np.frexp(context_counts)[1],
            buckets,
        )
        # The n-gram that ends at one token is the next token's context.
        context_counts = np.roll(ngram_counts, 1)
        context_counts[doc_starts] = totals.texts
    return buckets, estimates


def _score_block(
    totals: CorpusTotals, vocabulary: int, weights: np.ndarray, block: CountedBlock
) -> pa.Table:
    buckets, estimates = _estimate_probabilities(totals, vocabulary, block)
    probabilities = sum(
        weight[buckets] * estimate for weight, estimate in zip(weights.T, estimates)
    )
    sum_by_doc = partial(
        np.add.reduceat, indices=lengths_to_offsets(block.lengths)[:-1]
    )
    scores = sum_by_doc(np.log10(probabilities))
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "in_training": np.full(len(scores), block.part != UNCOUNTED),
            "n_tokens": block.lengths,
            "n_known": sum_by_doc(np.sign(block.counts[0])),
            "train_tokens": np.full(len(scores), totals.tokens),
            "unigram_score": sum_by_doc(
                np.log10(
                    (block.counts[0] + 0.5) / (totals.tokens + 0.5 * (vocabulary + 1))
                )
            ),
            "score": scores,
            "perplexity": 10 ** (-scores / block.lengths),
        }
    )


def _learn_weights(corpus: CountedCorpus) -> np.ndarray:
    """Fit mixture weights per bucket. Binning bounds a bucket's held-out data, so its EM iterations run in one task."""
    order = corpus.order
    retained_totals = corpus.kept
    vocabulary = corpus.vocabulary
    grid_shape = (BUCKETS_PER_LENGTH * order, *[_LEVELS] * (order + 1))

    def count_cells(block: CountedBlock) -> pa.Table:
        buckets, estimates = _estimate_probabilities(retained_totals, vocabulary, block)
        ratios = np.maximum(
            estimates / estimates.max(axis=0), 2 ** ((1 - _LEVELS) / _LEVELS_PER_OCTAVE)
        )
        levels = np.rint(-_LEVELS_PER_OCTAVE * np.log2(ratios, out=ratios)).astype(
            np.int8
        )
        cells, token_counts = np.unique(
            np.ravel_multi_index((buckets, *levels), grid_shape), return_counts=True
        )
        return pa.table(
            {
                "bucket": np.unravel_index(cells, grid_shape)[0],
                "cell": cells,
                "tokens": token_counts,
            }
        )

    def fit_bucket(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by("cell")
        buckets, *levels = np.unravel_index(cells["cell"].to_numpy(), grid_shape)
        levels = np.array(levels)
        estimates = np.where(
            levels < _LEVELS - 1, 2 ** (-levels / _LEVELS_PER_OCTAVE), 0
        )
        weights = fit_mixture_weights(
            estimates, cells["tokens"].to_numpy(), _uniform_weights(buckets[0], order)
        )
        return pa.table({"bucket": buckets[:1], "weights": [weights]})

    cells = corpus.map_deleted(count_cells, "bucket bigint, cell bigint, tokens bigint")
    cells = cells.groupBy("bucket", "cell").agg(F.sum("tokens").alias("tokens"))
    fitted_weights = dict(
        cells.groupBy("bucket")
        .applyInArrow(fit_bucket, "bucket bigint, weights array<double>")
        .collect()
    )

    # A bucket without held-out tokens falls back to the next lower count bucket of the same context length.
    weights = []
    for bucket in range(grid_shape[0]):
        is_lowest_count = bucket % BUCKETS_PER_LENGTH <= 1
        weights.append(
            fitted_weights.get(
                bucket,
                _uniform_weights(bucket, order) if is_lowest_count else weights[-1],
            )
        )
    return np.array(weights)


def _uniform_weights(bucket: int, order: int) -> np.ndarray:
    """Return equal weights for the orders whose context was seen. Other orders have no distribution and get zero."""
    num_components = bucket // BUCKETS_PER_LENGTH + 2 if bucket else 1
    return (np.arange(order + 1) < num_components) / num_components


def fit_mixture_weights(
    estimates: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit mixture weights for the rows of ``estimates`` by EM, given events (columns) observed ``counts`` times.

    ``prior`` provides the initial weights and acts as one pseudo-observation, so no nonzero weight falls to zero.
    """
    weights = prior
    for _ in range(_MAX_ITERATIONS):
        expected_counts = (
            weights * (estimates @ (counts / (weights @ estimates))) + prior
        )
        prev_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return weights
