"""Incremental token counting that avoids re-tokenizing whole documents after edits.

A byte-level BPE tokenizer splits text into pre-tokens and encodes each one independently. Every document stores a
segment tree whose leaves cover whole pre-tokens. An edit re-tokenizes only the leaves it overlaps, including one
character of context on each side, and updates their ancestors' sums. The root always holds the exact token count.
"""

import base64
import math
from typing import NamedTuple

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tastemap.kernels import BroadcastWrapper
from tastemap.llm.segment_tree import Leaf, SegmentTree
from tastemap.llm.text import apply_text_edits, make_text_udf, unique_column_name
from tastemap.llm.tokenizer_files import read_vocabulary

# The pre-tokenization regex used by GPT-2 and tokenizers based on it.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions that are pre-token boundaries regardless of the surrounding text. Leaves are split only here.
_SAFE_BOUNDARY_PATTERN = r"(?<=\S)(?=\s)|(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})"

# Edits may grow leaves to this multiple of their target size before new leaves are added to the tree.
_MAX_GROWTH = 4
_MAX_CACHED_CHARS = 4 << 20

_TREE_TYPE = pa.struct({"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())})
_EDIT_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "token_tree": _TREE_TYPE, "recounted_chars": pa.int64()}
)

Edit = tuple[int, int, str]


class _EditRegion(NamedTuple):
    first_leaf: int
    last_leaf: int
    start: int
    end: int
    edits: list[Edit]


class TokenCounter:
    """An incremental token counter that uses the tiktoken ranks file at ``path``.

    Each tree leaf covers about ``leaf_chars`` characters. Special tokens are treated as plain text.
    """

    def __init__(self, spark: SparkSession, path: str, leaf_chars: int = 256):
        lines = map(bytes.split, read_vocabulary(spark, path).strip().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._trees = spark.sparkContext.broadcast(
            BroadcastWrapper(_TokenTreeBuilder(_PreTokenCountCache(ranks), leaf_chars))
        )

    def index(self, documents: DataFrame) -> DataFrame:
        """Add ``n_tokens`` and ``token_tree`` for each row's ``text``. Store the tree to allow incremental updates.

        Null or empty text has 0 tokens. Existing columns with these names are overwritten.
        """
        builder_bc = self._trees

        def build_trees(texts: pa.Array) -> pa.Array:
            return pa.array(
                [tuple(builder_bc.value.build(text)) for text in texts.to_pylist()],
                _TREE_TYPE,
            )

        return _with_token_count(
            documents.withColumn(
                "token_tree",
                make_text_udf(build_trees, from_arrow_type(_TREE_TYPE))("text"),
            )
        )

    def edit(self, indexed_df: DataFrame, edits: Column | str) -> DataFrame:
        """Apply ``edits``, an array of (start, end, replacement) per row, to ``text``, ``token_tree`` and ``n_tokens``.

        ``recounted_chars`` reports how many characters were re-tokenized. Positions are code point offsets into the
        original text, end exclusive, and are clamped to its bounds. Edits are applied by start, then end, then input
        order. An edit that starts inside an earlier one only extends the earlier edit's range.

        A null replacement deletes the range, and an edit with a null position is ignored. Rows without edits are
        unchanged, even if their text is null. For rows with edits, the tree is rebuilt if it is null or was built
        for text of a different length.
        """
        builder_bc = self._trees

        def apply_edits(
            texts: pa.Array, old_trees: pa.Array, edit_lists: pa.Array
        ) -> pa.Array:
            rows = zip(texts, old_trees, edit_lists.to_pylist())
            results = [
                (
                    builder_bc.value.edit(text.as_py(), tree.as_py(), row_edits)
                    if row_edits
                    else None
                )
                for text, tree, row_edits in rows
            ]
            return pa.array(results, _EDIT_RESULT_TYPE)

        temp_col = unique_column_name(indexed_df, "edited")
        edited_df = indexed_df.withColumn(
            temp_col,
            make_text_udf(apply_edits, from_arrow_type(_EDIT_RESULT_TYPE))(
                "text", "token_tree", edits
            ),
        )
        fallbacks = {
            "text": "text",
            "token_tree": "token_tree",
            "recounted_chars": F.lit(0),
        }
        columns = {
            field: F.coalesce(F.col(temp_col)[field], fallback)
            for field, fallback in fallbacks.items()
        }
        return _with_token_count(edited_df.withColumns(columns).drop(temp_col))


def _with_token_count(indexed_df: DataFrame) -> DataFrame:
    return indexed_df.withColumn(
        "n_tokens", F.col("token_tree.tokens")[1].cast("bigint")
    )


class _PreTokenCountCache(dict):
    """A size-bounded cache of token counts, keyed by pre-token."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self._ranks = ranks
        self._encoding = None
        self._chars = 0

    def __missing__(self, pre_token: str) -> int:
        if not self._encoding:
            self._encoding = tiktoken.Encoding(
                "bpe", pat_str="(?s).+", mergeable_ranks=self._ranks, special_tokens={}
            )
        if self._chars > _MAX_CACHED_CHARS:
            self.clear()
            self._chars = 0
        self._chars += len(pre_token)
        count = self[pre_token] = len(self._encoding.encode_ordinary(pre_token))
        return count


class _TokenTreeBuilder:
    def __init__(self, counts: _PreTokenCountCache, leaf_chars: int):
        self._counts = counts
        self._leaf_chars = leaf_chars
        self._pre_token = regex.compile(PRE_TOKEN_PATTERN)
        self._border = regex.compile(_SAFE_BOUNDARY_PATTERN)

    def build(self, text: str) -> SegmentTree:
        return SegmentTree.over(self._leaves(text, self._leaf_chars))

    def edit(
        self, text: str, stored_tree: dict | None, raw_edits: list[dict]
    ) -> tuple | None:
        edits = _normalize_edits(raw_edits, len(text))
        if not edits:
            return None
        is_current = stored_tree and stored_tree["chars"][1] == len(text)
        tree, recounted_chars = (
            (SegmentTree(**stored_tree), 0)
            if is_current
            else (self.build(text), len(text))
        )
        overflow_leaves = {}
        for first_leaf, last_leaf, start, end, region_edits in _find_edit_regions(
            tree, edits
        ):
            region_text = apply_text_edits(
                text[start:end],
                (
                    (low - start, high - start, replacement)
                    for low, high, replacement in region_edits
                ),
            )
            num_slots = last_leaf - first_leaf + 1
            leaf_size = max(self._leaf_chars, math.ceil(len(region_text) / num_slots))
            leaves = self._leaves(
                region_text,
                (
                    leaf_size
                    if leaf_size <= _MAX_GROWTH * self._leaf_chars
                    else self._leaf_chars
                ),
            )
            for slot, leaf in zip(
                range(first_leaf, last_leaf + 1), leaves + [(0, 0)] * num_slots
            ):
                tree.update(slot, leaf)
            overflow_leaves[last_leaf] = leaves[num_slots:]
            recounted_chars += len(region_text)
        if any(overflow_leaves.values()):
            leaf_groups = (
                [leaf, *overflow_leaves.get(slot, [])]
                for slot, leaf in enumerate(tree.leaves())
            )
            tree = SegmentTree.over(
                [leaf for group in leaf_groups for leaf in group if leaf[0]]
            )
        return apply_text_edits(text, edits), tuple(tree), recounted_chars

    def _leaves(self, text: str, leaf_size: int) -> list[Leaf]:
        leaves, start = [], 0
        while start < len(text):
            boundary = self._border.search(text, start + leaf_size)
            end = boundary.start() if boundary else len(text)
            leaves.append(
                (
                    end - start,
                    sum(
                        map(
                            self._counts.__getitem__,
                            self._pre_token.findall(text, start, end),
                        )
                    ),
                )
            )
            start = end
        return leaves


def _normalize_edits(raw_edits: list[dict | None], text_length: int) -> list[Edit]:
    valid_edits = (
        edit for edit in raw_edits if edit and None not in (edit["start"], edit["end"])
    )
    edits = []
    for edit in sorted(valid_edits, key=lambda edit: (edit["start"], edit["end"])):
        start = min(max(edit["start"], 0), text_length)
        end = min(max(edit["end"], start), text_length)
        if edits and start < edits[-1][1]:
            edits[-1] = edits[-1][0], max(edits[-1][1], end), edits[-1][2]
        else:
            edits.append((start, end, edit["replacement"] or ""))
    return edits


def _find_edit_regions(tree: SegmentTree, edits: list[Edit]) -> list[_EditRegion]:
    """Group edits into contiguous ranges of affected leaves.

    Each region includes the character before and after its edits, so its ends remain valid pre-token boundaries.
    """
    regions = []
    for edit in edits:
        (first_leaf, start, _), (last_leaf, _, end) = tree.locate(
            edit[0] - 1
        ), tree.locate(edit[1])
        if regions and first_leaf <= regions[-1].last_leaf:
            regions[-1] = regions[-1]._replace(last_leaf=last_leaf, end=end)
        else:
            regions.append(_EditRegion(first_leaf, last_leaf, start, end, []))
        regions[-1].edits.append(edit)
    return regions
