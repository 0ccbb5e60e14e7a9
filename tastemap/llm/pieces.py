"""SentencePiece encoding and decoding as column functions, producing the same ids as the SentencePiece library."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tastemap.kernels import BroadcastWrapper
from tastemap.llm.piece_model import (
    BYTE,
    CONTROL,
    UNKNOWN,
    Piece,
    PieceModel,
    parse_model,
)
from tastemap.llm.piece_transducer import SPACE, Lexicon, Normaliser
from tastemap.llm.text import from_utf8_buffers, make_text_udf, to_utf8_buffers
from tastemap.llm.tokenizer_files import read_vocabulary

# Each distinct word in a slice is encoded only once, so larger slices are faster.
_SLICE_BYTES = 8 << 20
_DECODE_ROWS = 256


class PieceTokenizer:
    """Tokenizer for the unigram or BPE model file at ``path``. The model is compiled once and broadcast."""

    def __init__(self, spark: SparkSession, path: str):
        model = parse_model(read_vocabulary(spark, path))
        self._encoder = spark.sparkContext.broadcast(
            BroadcastWrapper((Normaliser(model), Lexicon(model)))
        )
        self._decoder = spark.sparkContext.broadcast(BroadcastWrapper(_Decoder(model)))

    def encode(self, text: Column | str) -> Column:
        """Encode each full text as piece ids, without BOS or EOS tokens. Null or empty text yields an empty array."""
        encoder = self._encoder
        return make_text_udf(
            lambda texts: _encode(*encoder.value, texts), "array<int>", _SLICE_BYTES
        )(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode piece ids to normalized text. A null or empty array yields an empty string.

        Control pieces are dropped, null or out-of-range ids decode to the unknown piece's text, and invalid UTF-8 byte
        pieces decode to U+FFFD. The model cannot distinguish U+2581 from a space, so it decodes to a space.
        """
        decoder = self._decoder

        @F.arrow_udf("string")
        def decode_batch(lists: pa.Array) -> pa.Array:
            return decoder.value(lists)

        return decode_batch(F.coalesce(ids, F.array()))

    def encode_and_verify(self, text: Column | str) -> Column:
        """Return a struct of ``piece_ids`` and ``round_trip``, which is true if the ids decode to the original text.

        Both steps share one Python worker, using half the memory of ``encode`` followed by ``decode``.
        """
        encoder, decoder = self._encoder, self._decoder

        def encode_and_verify_batch(texts: pa.Array) -> pa.Array:
            ids = _encode(*encoder.value, texts)
            return pa.StructArray.from_arrays(
                [ids, pc.equal(decoder.value(ids), texts)], ["piece_ids", "round_trip"]
            )

        return make_text_udf(
            encode_and_verify_batch,
            "struct<piece_ids: array<int>, round_trip: boolean>",
            _SLICE_BYTES,
        )(text)


def _encode(normalizer: Normaliser, lexicon: Lexicon, texts: pa.Array) -> pa.Array:
    """Split texts at boundaries that no piece can cross, then encode each distinct segment only once."""
    data, offsets = to_utf8_buffers(normalizer(texts))
    boundaries = lexicon.sure_borders(data, offsets)
    segments = from_utf8_buffers(data, boundaries).dictionary_encode()
    sort_order = pc.sort_indices(segments.dictionary)
    paths = lexicon.shortest_paths(segments.dictionary.take(sort_order).to_pylist())
    paths = paths.take(pc.sort_indices(sort_order).take(segments.indices))
    return pa.ListArray.from_arrays(
        paths.offsets.take(np.searchsorted(boundaries, offsets)), paths.values
    )


class _Decoder:
    """The deterministic inverse of the lexicon: maps each piece id to its bytes."""

    def __init__(self, model: PieceModel):
        def piece_to_bytes(piece: Piece) -> bytes:
            if piece.kind == BYTE:
                return bytes.fromhex(piece.text[3:5])
            return (
                {CONTROL: "", UNKNOWN: model.unknown_text}
                .get(piece.kind, piece.text)
                .encode()
            )

        self._spellings = pa.array(
            [*map(piece_to_bytes, model.pieces), model.unknown_text.encode()],
            pa.binary(),
        )
        self._lead = re.compile(
            f"{SPACE}*"
            if model.squeezes_spaces
            else f"{SPACE}?" * model.adds_leading_space
        )

    def __call__(self, lists: pa.Array) -> pa.Array:
        starts = range(0, len(lists), _DECODE_ROWS)
        return pa.concat_arrays(
            [self._texts(lists[start : start + _DECODE_ROWS]) for start in starts]
        )

    def _texts(self, lists: pa.Array) -> pa.Array:
        ids = lists.flatten().fill_null(-1).to_numpy()
        unknown_index = len(self._spellings) - 1
        piece_bytes = self._spellings.take(
            np.where((ids >= 0) & (ids < unknown_index), ids, unknown_index)
        )
        offsets = lists.offsets.to_numpy()
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets - offsets[0], piece_bytes), b""
        ).to_pylist()
        texts = (text.decode(errors="replace") for text in texts)
        return pa.array(
            [
                text[self._lead.match(text).end() :].replace(SPACE, " ")
                for text in texts
            ],
            pa.string(),
        )
