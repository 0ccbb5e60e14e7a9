"""Secret detection and redaction. Encoded keys and tokens are reported only if they pass structural validation."""

import base64
import math
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.llm.key_formats import is_signed_token, leading_key
from tastemap.llm.text import (
    merge_spans,
    apply_text_edits,
    make_text_udf,
    expand_struct,
)

MASK = "[REDACTED]"

# Secrets detected by regex alone: (kind, pattern, capture group of the secret, minimum secret length).
PATTERNS = (
    (
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)

# A line break in an encoded key (literal, JSON-escaped or flattened to a space), plus any indentation.
_LINE_BREAK_PATTERN = re.compile(r"(?:\r?\n|(?:\\r)?\\n| )[ \t]*+")
_JWT_PATTERN = re.compile(r"(?<![\w-])e[wy][\w-]{12,}+\.[\w-]*+\.[\w-]{43,}+", re.ASCII)

# Any text with a detectable secret matches this prefilter, so one linear scan can skip all other texts.
_PREFILTER_PATTERN = "|".join(
    [*(pattern for _, pattern, _, _ in PATTERNS), r"[A-Za-z0-9+/_-]{40}"]
)

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
_FINDINGS_TYPE = "struct<secrets: array<struct<kind: string, start: int, end: int>>, redacted_text: string>"


class _Encoding(NamedTuple):
    runs: re.Pattern
    digit_bits: int
    decode: Callable[[str], bytes]


def _compile_multiline_pattern(alphabet: str) -> re.Pattern:
    """Compile a regex matching one or more long lines of ``alphabet`` characters and an optional short final line."""
    full_line = f"[{alphabet}]{{40,}}+"
    last_line = f"{_LINE_BREAK_PATTERN.pattern}[{alphabet}]++"
    return re.compile(
        rf"(?:\\n|(?<![{alphabet}]))({full_line}(?:{_LINE_BREAK_PATTERN.pattern}{full_line})*+(?:{last_line})?={{0,2}})"
    )


_ENCODINGS = (
    _Encoding(_compile_multiline_pattern("A-Za-z0-9+/"), 6, base64.b64decode),
    _Encoding(_compile_multiline_pattern("0-9A-Fa-f"), 4, bytes.fromhex),
)


def scan_secrets(
    documents: DataFrame, mask: str = MASK, with_names: bool = False
) -> DataFrame:
    """Scan the ``text`` column and add ``secrets`` and ``redacted_text`` to every row of ``documents``.

    Each secret is a (kind, start, end) span in code points, end exclusive. Spans may overlap and are sorted by
    start, then in ``PATTERNS`` order, with the validated kinds last: ``signed_token``, the ``leading_key`` kinds in
    base64 or hex, and ``wrapped_secret`` for encoded lines that contain one of these. Overlapping or adjacent spans
    are replaced by a single ``mask``. Null or empty text has no secrets and is left unchanged. Existing columns
    with the output names are overwritten.

    For an assignment such as ``token = value``, the span covers the value, or the whole assignment if
    ``with_names`` is set.
    """
    scanned_df = expand_struct(
        documents, _build_findings_column("text", mask, with_names)
    )
    return scanned_df.withColumn(
        "redacted_text", F.coalesce("redacted_text", F.col("text").cast("string"))
    )


def detect_secrets(text: Column | str) -> Column:
    """Return the ``secrets`` of ``scan_secrets`` as a column expression that can share a Python worker with other UDFs."""
    return _build_findings_column(text, MASK)["secrets"]


def _build_findings_column(
    text: Column | str, mask: str, with_names: bool = False
) -> Column:
    return make_text_udf(partial(_scan_texts, mask, with_names), _FINDINGS_TYPE)(text)


def _scan_texts(mask: str, with_names: bool, texts: pa.Array) -> pa.Array:
    findings = [([], None)] * len(texts)
    for row_index in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        text = texts[row_index].as_py()
        if spans := sorted(
            [*_find_pattern_matches(text, with_names), *_find_validated_secrets(text)],
            key=lambda span: span[1],
        ):
            merged_spans = merge_spans((start, end) for _, start, end in spans)
            findings[row_index] = spans, apply_text_edits(
                text, ((start, end, mask) for start, end in merged_spans)
            )
    return pa.array(
        findings, pa.struct({"secrets": _SPANS_TYPE, "redacted_text": pa.string()})
    )


def _find_pattern_matches(
    text: str, with_names: bool
) -> Iterator[tuple[str, int, int]]:
    for kind, pattern, group, min_length in PATTERNS:
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[group]) >= min_length:
                yield kind, *match.span(0 if with_names else group)


def _find_validated_secrets(text: str) -> Iterator[tuple[str, int, int]]:
    for match in _JWT_PATTERN.finditer(text):
        if is_signed_token(match[0]):
            yield "signed_token", *match.span()
    for encoding in _ENCODINGS:
        for block in encoding.runs.finditer(text):
            yield from _find_encoded_secrets(text, *block.span(1), encoding)


def _find_encoded_secrets(
    text: str, start: int, end: int, encoding: _Encoding
) -> Iterator[tuple[str, int, int]]:
    """Yield the secrets in a block of encoded lines, each with the span of the lines that contain it.

    A block can be a list of keys and digests, so a key may start on any line. To keep decoding linear, the block
    is decoded once per distinct alignment of the line starts within an encoding group, rather than once per line.
    """
    digit_bits = encoding.digit_bits
    line_breaks = list(_LINE_BREAK_PATTERN.finditer(text, start, end))
    line_spans = list(
        zip(
            [start, *(match.end() for match in line_breaks)],
            [*(match.start() for match in line_breaks), end],
        )
    )
    offsets = list(
        accumulate(
            (line_end - line_start for line_start, line_end in line_spans[:-1]),
            initial=0,
        )
    )
    encoded = _LINE_BREAK_PATTERN.sub("", text[start:end]).rstrip("=")
    group_size = math.lcm(digit_bits, 8) // digit_bits

    def to_text_span(alignment: int, start_byte: int, end_byte: int) -> tuple[int, int]:
        first, last = (
            bisect_right(offsets, alignment + bit // digit_bits) - 1
            for bit in (8 * start_byte, 8 * end_byte - 1)
        )
        return line_spans[first][0], line_spans[last][1]

    for alignment in sorted({offset % group_size for offset in offsets}):
        digits = encoded[alignment:]
        decoded = encoding.decode(digits + "A" * (-len(digits) % group_size))[
            : len(digits) * digit_bits // 8
        ]
        for byte_offset in (
            (offset - alignment) * digit_bits // 8
            for offset in offsets
            if offset % group_size == alignment
        ):
            if key := leading_key(memoryview(decoded)[byte_offset:]):
                yield key.kind, *to_text_span(
                    alignment, byte_offset, byte_offset + key.size
                )
        for span in merge_spans(
            to_text_span(alignment, *byte_span)
            for _, *byte_span in _find_validated_secrets(decoded.decode("latin-1"))
        ):
            yield "wrapped_secret", *span
