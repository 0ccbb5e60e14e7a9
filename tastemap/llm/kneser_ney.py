"""Interpolated Kneser-Ney bigram models for two text classes, with backoff to shared counts.

A class keeps its own discounted count only for n-grams whose frequency differs significantly between the classes.
As in standard Kneser-Ney, these contribute one continuation count to the next lower order: bigrams to unigrams, and
unigrams to the shared distribution. All other n-grams, including every rare one, are pruned and contribute their
full count (Siivola, Hirsimäki and Virpioja, 2007). Both models then give them nearly the same probability, so
sampling noise doesn't outweigh the significant differences.
"""

from typing import NamedTuple

import numpy as np

# Minimum document frequency for an n-gram to be considered significant.
MIN_DOCUMENTS = 3


class NgramFrequencies(NamedTuple):
    """Term and document frequencies, with one row per class and one column per n-gram."""

    tokens: np.ndarray
    documents: np.ndarray


class ClassLanguageModels:
    """Per-class bigram models over integer word ids.

    ``contexts`` and ``next_words`` identify the ``bigrams``, which must be in ascending order. Each text ends with an
    end-of-text token, which is also the context of its first word. ``significance`` is the minimum G statistic,
    computed on document frequencies, for an n-gram to be significant.
    """

    def __init__(
        self,
        words: NgramFrequencies,
        bigrams: NgramFrequencies,
        contexts: np.ndarray,
        next_words: np.ndarray,
        discount: float,
        significance: float,
    ):
        self._size = vocab_size = words.tokens.shape[1]
        class_priors = (words.documents.sum(axis=1, keepdims=True) + 1) / (
            words.documents.sum() + 2
        )

        def is_significant(freqs: NgramFrequencies) -> np.ndarray:
            total = freqs.documents.sum(axis=0)
            g_terms = freqs.documents * np.log(
                np.maximum(freqs.documents, 1) / (class_priors * np.maximum(total, 1))
            )
            return (total >= MIN_DOCUMENTS) & (2 * g_terms.sum(axis=0) >= significance)

        def sum_by_word(word_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
            return np.array([np.bincount(word_ids, row, vocab_size) for row in values])

        keep_mask = is_significant(bigrams)
        contexts = contexts[keep_mask]
        next_words = next_words[keep_mask]
        counts = bigrams.tokens[:, keep_mask]
        bigram_probs = np.maximum(counts - discount, 0) / np.maximum(
            words.tokens[:, contexts], 1
        )
        # The last entry is a sentinel for all pruned or unseen bigrams.
        self._pairs = np.append(
            contexts * vocab_size + next_words, vocab_size * vocab_size
        )
        self._own_pairs = np.pad(bigram_probs, ((0, 0), (0, 1)))
        self._backoff = 1 - sum_by_word(contexts, bigram_probs)

        keep_mask = is_significant(words)
        continuations = words.tokens - sum_by_word(
            next_words, np.maximum(counts - 1, 0)
        )
        unigram_probs = (
            keep_mask
            * np.maximum(continuations - discount, 0)
            / np.maximum(continuations.sum(axis=1)[:, None], 1)
        )
        shared_counts = (
            np.where(keep_mask, np.minimum(continuations, 1), continuations).sum(axis=0)
            + 0.5
        )
        self._words = (
            unigram_probs
            + (1 - unigram_probs.sum(axis=1, keepdims=True))
            * shared_counts
            / shared_counts.sum()
        )

    def probabilities(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the probability of each word given its context, with one row per class."""
        bigram_keys = contexts * self._size + words
        indices = np.searchsorted(self._pairs, bigram_keys)
        indices[self._pairs[indices] != bigram_keys] = -1
        backoff_probs = self._backoff.take(contexts, axis=1) * self._words.take(
            words, axis=1
        )
        return self._own_pairs.take(indices, axis=1) + backoff_probs
