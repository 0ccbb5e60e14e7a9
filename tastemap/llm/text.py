"""Text utilities for Spark tasks: size-bounded slicing of Arrow batches and word tokenization with NumPy."""

import math
import re
from collections.abc import Callable, Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 20

# Matches the seed of Spark's ``xxhash64`` so that hashes computed in Python and in SQL agree.
HASH_SEED = 42


def byte_class(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def to_valid_utf8(text: Column | str) -> Column:
    """Convert a column to valid UTF-8, replacing nulls with empty strings and invalid bytes with U+FFFD."""
    column = F.col(text) if isinstance(text, str) else text
    return F.make_valid_utf8(F.coalesce(column.cast("string"), F.lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` to ``df`` as top-level columns, overwriting any with the same name.

    The struct is passed through ``explode_outer`` so that a downstream filter on a field doesn't evaluate it again.
    """
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, F.explode_outer(F.array(struct)))
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def make_text_udf(
    func: Callable[..., pa.Array],
    return_type: DataType | str,
    slice_bytes: int = SLICE_BYTES,
):
    """Wrap ``func`` as an Arrow UDF. It receives Arrow arrays: the non-null texts, then any additional arguments.

    Each call gets about ``slice_bytes`` of text to bound memory usage. Individual texts are never split.
    """

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        row_slices = slice_by_bytes(columns[0], slice_bytes)
        return pa.concat_arrays(
            [
                func(*(column[row_slice] for column in columns))
                for row_slice in row_slices
            ]
        )

    udf = F.arrow_udf(apply_in_slices, return_type)
    return lambda text, *args: udf(to_valid_utf8(text), *args)


def slice_by_bytes(texts: pa.Array, slice_bytes: int) -> list[slice]:
    """Return row slices of roughly equal byte size, each holding at most ``slice_bytes`` plus one row."""
    offsets = to_utf8_buffers(texts)[1]
    target_offsets = np.linspace(
        0, offsets[-1], math.ceil(offsets[-1] / slice_bytes), endpoint=False
    )
    boundaries = sorted(
        {0, *np.searchsorted(offsets, target_offsets).tolist(), len(texts)}
    )
    return [slice(start, end) for start, end in pairwise(boundaries)]


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_string(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def apply_text_edits(text: str, edits: Iterable[tuple[int, int, str]]) -> str:
    """Apply (start, end, replacement) edits to ``text``. Edits must be sorted and must not overlap."""
    parts, prev_end = [], 0
    for start, end, replacement in edits:
        parts += text[prev_end:start], replacement
        prev_end = end
    return "".join(parts) + text[prev_end:]


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Sort (start, end) spans and merge those that overlap or are adjacent."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def hash_words(words: pa.Array) -> np.ndarray:
    """Return the XXH64 hash of each word."""
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.array(
        [xxhash.xxh64_intdigest(word, HASH_SEED) for word in encoded], np.uint64
    )


class Words:
    """Word boundaries for a batch of texts, where a word is a maximal run of bytes in the ``letters`` byte class.

    Words are indexed across the whole batch: word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at byte
    ``offsets[t]`` and has ``counts[t]`` words, starting at word index ``firsts[t]``.
    """

    def __init__(self, texts: pa.Array, letters: bytes = NON_SPACE):
        self.data, self.offsets = to_utf8_buffers(texts)
        self._inside = np.frombuffer(self.data.tobytes().translate(letters), bool)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._inside[1:] & self._inside[:-1]
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.firsts = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.firsts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def strings(self) -> pa.Array:
        return from_utf8_buffers(
            self.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        )

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return (word IDs, vocabulary)."""
        encoded = self.strings().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def tokens(self) -> tuple[np.ndarray, pa.Array]:
        """Like ``numbered``, but end each text with a sentinel token: the empty string, which never equals a word."""
        word_ids, vocabulary = self.numbered()
        extended_vocabulary = pa.concat_arrays(
            [vocabulary, pa.array([""], vocabulary.type)]
        )
        return (
            np.insert(word_ids, self.firsts[1:], len(vocabulary)),
            extended_vocabulary,
        )
