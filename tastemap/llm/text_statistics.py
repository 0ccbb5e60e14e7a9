"""Language-agnostic document-level counts and the derived ratios used as features by quality models."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.llm.text import Words, byte_class, make_text_udf, expand_struct

_BYTE_COUNTS = {
    "word_chars": byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]"),
    "n_symbols": byte_class(rb"[#*$%&|<>]"),
    "n_letters": byte_class(rb"[A-Za-z\xC3-\xFF]"),
    "n_digits": byte_class(rb"[0-9]"),
    "n_exclamations": byte_class(rb"!"),
}
_NON_NEWLINE = byte_class(rb"[^\n]")
_CLOSING_MARKS = list(b".!?\"'):")

# Half-window size in words at each doubling step. Repetition is detected in windows of twice the last value.
_WINDOW_HALVES = (1, 2, 4)

COUNT_COLUMNS = (
    "n_words",
    *_BYTE_COUNTS,
    "n_distinct_words",
    "n_top_word",
    "n_doubled_words",
    "n_repeat_words",
    "n_plain_words",
    "n_short_words",
    "n_shouted_words",
    "n_lines",
    "n_dup_lines",
    "n_closed_lines",
)


def with_text_counts(documents: DataFrame) -> DataFrame:
    """Add the ``COUNT_COLUMNS`` computed from ``text``, overwriting existing columns with the same names.

    Words are split on ASCII whitespace, and lines without words are ignored. The counts include:

    - ``word_chars``: code points in words.
    - ``n_top_word``: occurrences of the most frequent word.
    - ``n_doubled_words``: words equal to the previous word.
    - ``n_repeat_words``: words in any 8-gram that occurs more than once.
    - ``n_plain_words``: alphabetic words.
    - ``n_short_words``: lowercase alphabetic words of at most three characters.
    - ``n_shouted_words``: uppercase words of at least two characters.
    - ``n_dup_lines``: lines that duplicate an earlier line.
    - ``n_closed_lines``: lines that end in closing punctuation.

    All counts are 0 for null or empty text. No rows are dropped.
    """
    return_type = (
        "struct<" + ", ".join(f"{name}: bigint" for name in COUNT_COLUMNS) + ">"
    )
    return expand_struct(documents, make_text_udf(_compute_counts, return_type)("text"))


def normalized_metrics() -> dict[str, Column]:
    """Return expressions over ``COUNT_COLUMNS`` that are comparable across text lengths. Ratios of 0/0 evaluate to 0."""

    def safe_divide(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / F.greatest(denominator, F.lit(1))

    return {
        "log_words": F.log1p("n_words"),
        "word_length": safe_divide("word_chars", "n_words"),
        "letters": safe_divide("n_letters", "word_chars"),
        "digits": safe_divide("n_digits", "word_chars"),
        "symbols": safe_divide("n_symbols", "n_words"),
        "exclamations": safe_divide("n_exclamations", "n_words"),
        "distinct_words": safe_divide("n_distinct_words", "n_words"),
        "top_word": safe_divide("n_top_word", "n_words"),
        "doubled_words": safe_divide("n_doubled_words", "n_words"),
        "repeat_words": safe_divide("n_repeat_words", "n_words"),
        "plain_words": safe_divide("n_plain_words", "n_words"),
        "short_words": safe_divide("n_short_words", "n_words"),
        "shouted_words": safe_divide("n_shouted_words", "n_words"),
        "dup_lines": safe_divide("n_dup_lines", "n_lines"),
        "closed_lines": safe_divide("n_closed_lines", "n_lines"),
    }


def _compute_counts(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    counts = (
        _byte_counts(words)
        | _word_counts(words)
        | _line_counts(Words(texts, _NON_NEWLINE), words)
    )
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in COUNT_COLUMNS], COUNT_COLUMNS
    )


def _byte_counts(words: Words) -> dict[str, np.ndarray]:
    data = words.data.tobytes()
    return {
        name: np.diff(
            np.searchsorted(
                np.flatnonzero(np.frombuffer(data.translate(lookup_table), bool)),
                words.offsets,
            )
        )
        for name, lookup_table in _BYTE_COUNTS.items()
    }


def _word_counts(words: Words) -> dict[str, np.ndarray]:
    text_indices = words.owners()
    word_ids, vocabulary = words.numbered()
    # Assign IDs per (text, word) pair so that words and windows never match across texts.
    text_word_ids = _factorize_pairs(text_indices, word_ids)
    top_word_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(
        top_word_counts, text_indices, np.bincount(text_word_ids)[text_word_ids]
    )
    lengths, is_alpha, is_lower, is_upper = (
        func(vocabulary).to_numpy(zero_copy_only=False)
        for func in (
            pc.utf8_length,
            pc.utf8_is_alpha,
            pc.utf8_is_lower,
            pc.utf8_is_upper,
        )
    )
    flags = {
        "n_distinct_words": _is_first_occurrence(text_word_ids),
        "n_doubled_words": np.diff(text_word_ids, prepend=-1) == 0,
        "n_repeat_words": _in_repeated_window(text_word_ids),
        "n_plain_words": is_alpha[word_ids],
        "n_short_words": (is_alpha & is_lower & (lengths <= 3))[word_ids],
        "n_shouted_words": (is_upper & (lengths >= 2))[word_ids],
    }
    return {
        "n_words": words.counts,
        "n_top_word": top_word_counts,
    } | _count_flags_per_text(flags, text_indices, len(words.counts))


def _line_counts(lines: Words, words: Words) -> dict[str, np.ndarray]:
    text_indices = lines.owners()
    words_before_end = np.searchsorted(words.starts, lines.ends)
    has_word = words_before_end > np.searchsorted(words.starts, lines.starts)
    ends_with_punctuation = np.concatenate(
        [[False], np.isin(words.data[words.ends - 1], _CLOSING_MARKS)]
    )
    flags = {
        "n_lines": has_word,
        "n_dup_lines": has_word
        & ~_is_first_occurrence(_factorize_pairs(text_indices, lines.numbered()[0])),
        "n_closed_lines": has_word & ends_with_punctuation[words_before_end],
    }
    return _count_flags_per_text(flags, text_indices, len(lines.counts))


def _in_repeated_window(word_ids: np.ndarray) -> np.ndarray:
    """Flag words in a repeated window. Each window gets a collision-free ID from the IDs of its two halves."""
    window_ids = word_ids
    for half_size in _WINDOW_HALVES:
        window_ids = _factorize_pairs(window_ids[:-half_size], window_ids[half_size:])
    repeated_starts = np.flatnonzero(np.bincount(window_ids)[window_ids] > 1)
    is_covered = np.zeros(len(word_ids), bool)
    for offset in range(2 * _WINDOW_HALVES[-1]):
        is_covered[repeated_starts + offset] = True
    return is_covered


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign each distinct pair a zero-based ID in order of first appearance."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _is_first_occurrence(ids: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(ids), prepend=-1) > 0


def _count_flags_per_text(
    flags: dict[str, np.ndarray], text_indices: np.ndarray, texts: int
) -> dict[str, np.ndarray]:
    return {
        name: np.bincount(text_indices[mask], minlength=texts)
        for name, mask in flags.items()
    }
