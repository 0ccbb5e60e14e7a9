"""Benchmark decontamination: remove benchmark passages from training texts using a word-level suffix automaton."""

from collections.abc import Iterator
from functools import reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tastemap.kernels import BroadcastWrapper
from tastemap.llm.suffix_automaton import SuffixAutomaton
from tastemap.llm.text import (
    ALPHANUMERIC,
    Words,
    to_valid_utf8,
    merge_spans,
    apply_text_edits,
    make_text_udf,
    unique_column_name,
    expand_struct,
)
from tastemap.operators.skew import skew_aware_join
from tastemap.sources.scratch import materialize

WINDOW_WORDS = 10

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_MATCH_FIELDS = {
    "word_spans": _SPANS_TYPE,
    "items": pa.list_(pa.string()),
    "longest_match": pa.int64(),
}
_FINDINGS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        **_MATCH_FIELDS,
        "spans": _SPANS_TYPE,
        "clean_text": pa.string(),
    }
)


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    coverage: float = 1.0,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Annotate each row of ``documents`` (doc_id, text) with its overlap with the ``benchmark`` items (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A match must be at least
    ``window`` words long or cover at least the fraction ``coverage`` of its item's words. The following columns are
    added, replacing any with the same names:

    - ``n_words``, ``n_hit`` and ``longest_match``: total words, matched words and the longest match in words;
    - ``items``: the distinct ids of the matched items, as sorted strings;
    - ``word_spans`` and ``spans``: the matched spans (start, end), as word and code point offsets;
    - ``clean_text``: the text with each span replaced by a newline.

    Null and empty texts have no words, match nothing and are unchanged. An item with a null id matches but is not
    listed. The benchmark is broadcast in blocks of ``block_bytes``, and each costs one pass over the documents.
    """
    if window < 1 or not 0 < coverage <= 1:
        raise ValueError(
            "The window must be positive, and the coverage above 0 and at most 1"
        )
    digest = F.sha2(to_valid_utf8("text"), 256).alias("digest")
    prior_matches_col = unique_column_name(documents, "earlier")
    null_matches = F.lit(None).cast(from_arrow_type(pa.list_(pa.struct(_MATCH_FIELDS))))

    def find_overlaps(items: list[Row], prior_matches: Column | str) -> Column:
        scanner = documents.sparkSession.sparkContext.broadcast(
            BroadcastWrapper(_OverlapScanner(items, window, coverage))
        )
        scan_udf = make_text_udf(
            lambda *columns: scanner.value(*columns), from_arrow_type(_FINDINGS_TYPE)
        )
        return scan_udf("text", prior_matches)

    # For all blocks but the last, materialize only the matches. The final pass merges them with its own.
    block_matches = []
    for items, next_block in pairwise(chain(_blocks(benchmark, block_bytes), [None])):
        if next_block:
            overlaps = expand_struct(
                documents.select(digest, "text"), find_overlaps(items, null_matches)
            )
            block_matches.append(
                materialize(
                    overlaps.where("n_hit > 0").select(
                        "digest", F.struct(*_MATCH_FIELDS).alias(prior_matches_col)
                    )
                )
            )
    if not block_matches:
        scanned = expand_struct(documents, find_overlaps(items, null_matches))
    else:
        matches = (
            reduce(DataFrame.union, block_matches)
            .groupBy("digest")
            .agg(F.collect_set(prior_matches_col).alias(prior_matches_col))
        )
        packed = documents.select(digest, "doc_id", F.array(F.struct("*")).alias("row"))
        joined = skew_aware_join(
            packed, materialize(matches), ["digest"], "left"
        ).select(F.inline("row"), prior_matches_col)
        scanned = expand_struct(joined, find_overlaps(items, prior_matches_col)).drop(
            prior_matches_col
        )
    return scanned.withColumn(
        "clean_text", F.coalesce("clean_text", F.col("text").cast("string"))
    )


def remove_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    max_removed_fraction: float = 1.0,
    max_cuts: int = 3,
    **match_options,
) -> DataFrame:
    """Remove benchmark passages from ``documents`` (doc_id, text) until ``decontaminate`` finds no matches.

    ``match_options`` are passed to ``decontaminate``. Removing a passage can join the halves of another, so modified
    texts, and only those, are rescanned. A row is dropped if it loses more than ``max_removed_fraction`` of its words,
    or still matches after ``max_cuts`` passes. ``n_cut`` is the number of words removed and replaces any column of
    that name; other columns are preserved. Null and empty texts are unchanged.
    """
    row = F.struct("*").withField("text", F.lit("")).alias("row")
    pending = documents.select("doc_id", "text", row, F.lit(0).alias("n_cut"))
    clean_dfs = []
    for _ in range(max_cuts + 1):
        num_removed = F.col("n_cut") + F.col("n_hit")
        num_original = F.col("n_cut") + F.col("n_words")
        scanned = decontaminate(pending, benchmark, **match_options).where(
            num_removed <= max_removed_fraction * num_original
        )
        scanned = materialize(
            scanned.select(
                "doc_id",
                F.col("clean_text").alias("text"),
                "row",
                num_removed.alias("n_cut"),
                "n_hit",
            )
        )
        clean_dfs.append(scanned.where("n_hit = 0"))
        if (pending := scanned.where("n_hit > 0")).isEmpty():
            break
    row = (
        F.col("row").withField("text", F.col("text")).withField("n_cut", F.col("n_cut"))
    )
    return reduce(DataFrame.union, clean_dfs).select(row.alias("row")).select("row.*")


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[Row]]:
    """Yield the distinct items in blocks of up to ``block_bytes``, fetching one partition at a time.

    Always yields at least one block. An oversized item gets its own block.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), to_valid_utf8("text").alias("text")
    ).distinct()
    block, size = [], 0
    for item in items.withColumn("bytes", F.octet_length("text") + 1).toLocalIterator():
        if block and size + item.bytes > block_bytes:
            yield block
            block, size = [], 0
        block.append(item)
        size += item.bytes
    yield block


class _OverlapScanner:
    def __init__(self, items: list[Row], window: int, coverage: float):
        words = _words(pa.array([item.text for item in items], pa.large_string()))
        word_ids, self._vocabulary = words.numbered()
        sequences = (
            word_ids[start:end].tolist() for start, end in pairwise(words.firsts)
        )
        self._automaton = SuffixAutomaton(
            list(zip((item.item_id for item in items), sequences)), window, coverage
        )
        self._window = window

    def __call__(self, texts: pa.Array, earlier: pa.Array) -> pa.Array:
        words = _words(texts)
        word_ids = memoryview(
            pc.index_in(words.strings(), self._vocabulary).fill_null(-1).to_numpy()
        )
        findings = []
        for row, ((doc_start, doc_end), prior_matches) in enumerate(
            zip(pairwise(words.firsts.tolist()), earlier.to_pylist())
        ):
            matches = self._matches(word_ids[doc_start:doc_end], prior_matches or [])
            word_spans = matches["word_spans"]
            spans = _to_code_point_spans(words, row, word_spans) if word_spans else []
            clean_text = (
                apply_text_edits(texts[row].as_py(), ((*span, "\n") for span in spans))
                if word_spans
                else None
            )
            num_matched = sum(stop - start for start, stop in word_spans)
            findings.append(
                matches
                | {
                    "n_words": doc_end - doc_start,
                    "n_hit": num_matched,
                    "spans": spans,
                    "clean_text": clean_text,
                }
            )
        return pa.array(findings, _FINDINGS_TYPE)

    def _matches(self, word_ids: memoryview, earlier: list[dict]) -> dict:
        word_spans = [
            (span["start"], span["end"])
            for matches in earlier
            for span in matches["word_spans"]
        ]
        item_id_sets = {frozenset(matches["items"]) for matches in earlier}
        longest = max((matches["longest_match"] for matches in earlier), default=0)
        for start, end, match_length, item_ids in self._automaton.occurrences(word_ids):
            word_spans.append((start, end))
            item_id_sets.add(item_ids)
            longest = max(
                longest, match_length if match_length >= self._window else end - start
            )
        item_ids = sorted(set().union(*item_id_sets) - {None})
        return {
            "word_spans": list(map(tuple, merge_spans(word_spans))),
            "items": item_ids,
            "longest_match": longest,
        }


def _words(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts), ALPHANUMERIC)


def _to_code_point_spans(
    words: Words, row: int, word_spans: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    starts, ends = np.transpose(word_spans) + words.firsts[row]
    byte_offsets = (
        np.array([words.starts[starts], words.ends[ends - 1]]) - words.offsets[row]
    )
    continuation_offsets = np.flatnonzero(
        words.data[words.offsets[row] : words.offsets[row + 1]] & 0xC0 == 0x80
    )
    return list(
        zip(
            *(
                byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            ).tolist()
        )
    )
