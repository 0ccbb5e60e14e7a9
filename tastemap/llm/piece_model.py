"""Parser for SentencePiece model files."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from itertools import count
from typing import NamedTuple

# Piece type and model type enum values, as defined by the file format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    pieces: list[Piece]
    kind: int
    unknown_text: str
    character_map: bytes
    adds_leading_space: bool
    squeezes_spaces: bool

    @property
    def symbols(self) -> list[str]:
        """The user-defined pieces, such as markup and turn markers, longest first."""
        return sorted(
            (piece.text for piece in self.pieces if piece.kind == USER_DEFINED),
            key=len,
            reverse=True,
        )


def parse_model(data: bytes) -> PieceModel:
    """Parse a unigram or BPE model. Raise ValueError for unsupported models that would encode text incorrectly."""
    fields = list(_fields(data))
    trainer_spec, normalizer_spec = (
        dict(_fields(dict(fields).get(field_number, b""))) for field_number in (2, 3)
    )
    entries = (
        dict(_fields(entry)) for field_number, entry in fields if field_number == 1
    )
    model = PieceModel(
        pieces=[
            Piece(entry[1].decode(), entry.get(2, 0.0), entry.get(3, NORMAL))
            for entry in entries
        ],
        kind=trainer_spec.get(3, UNIGRAM),
        unknown_text=trainer_spec.get(44, " ⁇ ".encode()).decode(),
        character_map=normalizer_spec.get(2, b""),
        adds_leading_space=bool(normalizer_spec.get(3, True)),
        squeezes_spaces=bool(normalizer_spec.get(4, True)),
    )
    piece_kinds = {piece.kind for piece in model.pieces}
    whitespace_as_suffix = trainer_spec.get(24, False)
    escape_whitespace = normalizer_spec.get(5, True)
    if model.kind not in (UNIGRAM, BPE) or not {NORMAL, UNKNOWN} <= piece_kinds:
        raise ValueError("Not a unigram or BPE SentencePiece model")
    if (
        UNUSED in piece_kinds
        or whitespace_as_suffix
        or not escape_whitespace
        or any(" " in symbol for symbol in model.symbols)
    ):
        raise ValueError(
            "Unused pieces, and other ways to mark spaces, are not supported"
        )
    return model


def _fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield (field number, value) pairs from a serialized protobuf message."""
    stream = BytesIO(message)

    def read_varint() -> int:
        value = 0
        for shift in count(0, 7):
            [byte] = stream.read(1)
            value |= (byte & 0x7F) << shift
            if byte < 0x80:
                return value

    readers = {
        0: read_varint,
        2: lambda: stream.read(read_varint()),
        5: lambda: struct.unpack("<f", stream.read(4))[0],
    }
    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type not in readers:
            raise ValueError("Not a SentencePiece model")
        yield field_number, readers[wire_type]()
