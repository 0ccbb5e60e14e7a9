"""Combine quality rules using weak supervision (Dawid and Skene, 1979), without labeled data.

Each rule votes for a document, against it, or abstains. Expectation-maximization estimates each rule's accuracy on
good and bad documents from the agreement between rules, and Bayes' rule converts the votes into a probability.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.llm.text_statistics import normalized_metrics

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Fitting collects one count per vote pattern to the driver, and n rules produce up to 3 ** n patterns.
MAX_RULES = 13

# Pseudocounts of correct and incorrect votes, applied to every rule in both classes.
_PRIOR_RIGHT, _PRIOR_WRONG = 3.0, 1.0

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-9


def vote(negative_condition: Column, positive_condition: Column) -> Column:
    """Return false if the negative condition holds, else true if the positive one does, else null (abstain)."""
    return F.when(negative_condition, False).when(positive_condition, True)


def prose_rules() -> dict[str, Column]:
    """Return rules that vote on whether a text is natural prose, using the columns added by ``with_text_counts``."""
    m = normalized_metrics()
    return {
        "few_symbols": vote(m["symbols"] > 0.1, m["symbols"] < 0.05),
        "mostly_letters": vote(m["letters"] < 0.85, m["letters"] > 0.9),
        "plain_words": vote(m["plain_words"] < 0.5, m["plain_words"] > 0.6),
        "function_words": vote(m["short_words"] < 0.05, m["short_words"] > 0.1),
        "usual_word_length": vote(
            ~m["word_length"].between(3, 10), m["word_length"].between(4, 8)
        ),
        "no_shouting": vote(m["shouted_words"] > 0.4, m["shouted_words"] < 0.15),
        "few_exclamations": vote(m["exclamations"] > 0.2, m["exclamations"] < 0.05),
        "varied_words": vote(
            (m["top_word"] > 0.3) | (m["doubled_words"] > 0.2), m["top_word"] < 0.2
        ),
        "fresh_lines": vote(m["dup_lines"] > 0.3, m["dup_lines"] < 0.1),
        "fresh_passages": vote(m["repeat_words"] > 0.2, m["repeat_words"] < 0.1),
        "whole_sentences": vote(m["closed_lines"] < 0.2, m["closed_lines"] > 0.6),
    }


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model. ``accuracies`` maps each rule to its accuracy on good and on bad documents."""

    rules: Mapping[str, Column]
    good_share: float
    accuracies: dict[str, tuple[float, float]]

    def apply(self, counts_df: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``quality_probability``, ``objections``, ``base_failed`` and ``kept`` to every row of ``counts_df``.

        ``objections`` lists the rules that voted against. Texts with fewer than ``MIN_WORDS`` words (including null or
        empty texts) or over ``MAX_REPEAT_PERCENT`` repeated words are flagged ``base_failed`` and never kept. Others
        are kept if their probability is at least ``threshold``. Existing columns with these names are overwritten.
        """
        log_odds = F.lit(float(_logit(self.good_share)))
        for name, accuracy in self.accuracies.items():
            pos_weight, neg_weight = map(float, _log_likelihood_ratios(*accuracy))
            log_odds += (
                F.when(self.rules[name], pos_weight)
                .when(~self.rules[name], neg_weight)
                .otherwise(0.0)
            )
        probability = 1 / (1 + F.exp(-log_odds))
        n_words = F.col("n_words")
        base_failed = (n_words < MIN_WORDS) | (
            100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
        )
        return counts_df.withColumns(
            {
                "quality_probability": probability,
                "objections": F.array_compact(
                    F.array(*(F.when(~rule, name) for name, rule in self.rules.items()))
                ),
                "base_failed": base_failed,
                "kept": ~base_failed & (probability >= threshold),
            }
        )


def fit_label_model(
    counts_df: DataFrame, rules: Mapping[str, Column] | None = None
) -> LabelModel:
    """Estimate the accuracies of ``rules`` from their votes on all rows of ``counts_df`` (see ``with_text_counts``).

    Rows are not deduplicated. Accuracies stay at the prior if the input is empty or a rule always abstains.
    """
    rules = rules or prose_rules()
    if len(rules) > MAX_RULES:
        raise ValueError(
            f"At most {MAX_RULES} rules can be weighed together, not {len(rules)}"
        )
    votes_df = counts_df.select(
        *(F.coalesce(rule.cast("tinyint"), F.lit(-1)) for rule in rules.values())
    )
    votes_df = votes_df.toDF(*(f"vote_{i}" for i in range(len(rules))))
    *patterns, doc_counts = (
        column.to_numpy()
        for column in votes_df.groupBy(votes_df.columns).count().toArrow()
    )
    pos_votes = np.array(patterns) == 1
    neg_votes = np.array(patterns) == 0

    # Initialize with a soft "all rules must pass", which also determines which latent class is the good one.
    p_good = 0.5 ** neg_votes.sum(axis=0)
    for _ in range(_MAX_ITERATIONS):
        class_prior = (doc_counts @ p_good + 1) / (doc_counts.sum() + 2)
        sensitivity = _estimate_accuracy(pos_votes, neg_votes, doc_counts * p_good)
        # Clamp so that a rule can be uninformative, but its vote is never inverted.
        specificity = np.maximum(
            _estimate_accuracy(neg_votes, pos_votes, doc_counts * (1 - p_good)),
            1 - sensitivity,
        )
        pos_weights, neg_weights = _log_likelihood_ratios(sensitivity, specificity)
        log_odds = (
            _logit(class_prior) + pos_weights @ pos_votes + neg_weights @ neg_votes
        )
        prev_p_good = p_good
        p_good = 1 / (1 + np.exp(-log_odds))
        if np.allclose(p_good, prev_p_good, rtol=0, atol=_TOLERANCE):
            break
    return LabelModel(
        rules,
        float(class_prior),
        dict(zip(rules, zip(sensitivity.tolist(), specificity.tolist()))),
    )


def _estimate_accuracy(
    correct_votes: np.ndarray, incorrect_votes: np.ndarray, doc_counts: np.ndarray
) -> np.ndarray:
    n_correct = correct_votes @ doc_counts + _PRIOR_RIGHT
    n_incorrect = incorrect_votes @ doc_counts + _PRIOR_WRONG
    return n_correct / (n_correct + n_incorrect)


def _log_likelihood_ratios(sensitivity, specificity):
    """Return the contributions of a positive and a negative vote to the log odds that a document is good."""
    return np.log(sensitivity / (1 - specificity)), np.log(
        (1 - sensitivity) / specificity
    )


def _logit(probability: float) -> float:
    return np.log(probability / (1 - probability))
