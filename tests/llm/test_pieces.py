import random
import struct

import pytest
import sentencepiece

from tastemap.llm.piece_model import (
    BPE,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    UNUSED,
    USER_DEFINED,
    parse_model,
)
from tastemap.llm.pieces import PieceTokenizer
from tastemap.llm.queries import PIECE_MODEL_FILE, sentencepiece_ids
from tastemap.llm.tokenizer_files import default_path
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, write_tables

FRAGMENTS = [
    *"aaabehint  \n\r.;0é梦🙂ﬁＡ▁́ ​\U0010ffff",
    "the",
    "ing",
    "    ",
    "====",
    "<s>",
    "<0x41>",
]


def generate_random_texts(count: int) -> list[str]:
    rng = random.Random(7)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(count)]


def encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    size, varint_prefix = len(payload), b""
    while size >= 128:
        size, varint_prefix = size >> 7, varint_prefix + bytes([size & 127 | 128])
    return bytes([field_number << 3 | 2, *varint_prefix, size]) + payload


def build_synthetic_model(
    model_type: int, last_piece_type: int = NORMAL, symbols: tuple[str, ...] = ()
) -> bytes:
    """Build a serialized model with a hand-written vocabulary, no byte fallback and SentencePiece's NFKC rules."""
    texts = [*"▁abehint", *"th he the ▁t ▁the aa ab aab in int hint ▁a tea ee".split()]
    scores = random.Random(8).choices(range(-40, -20), k=len(texts))
    piece_types = [NORMAL] * (len(texts) - 1) + [last_piece_type]
    special_pieces = [
        ("<unk>", 0, UNKNOWN),
        *((symbol, 0, USER_DEFINED) for symbol in symbols),
    ]
    pieces = (
        encode_protobuf_field(
            1,
            encode_protobuf_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score / 4)
            + bytes([0x18, piece_type]),
        )
        for text, score, piece_type in [
            *special_pieces,
            *zip(texts, scores, piece_types),
        ]
    )
    normalizer = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    return (
        b"".join(pieces)
        + encode_protobuf_field(2, bytes([0x18, model_type]))
        + normalizer.serialized_model_proto()
    )


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=default_path(PIECE_MODEL_FILE).removeprefix("file://")
    )


def test_token_ids_match_sentencepiece_and_round_trip(spark, tmp_path, library):
    vocabulary = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, 32_000)
    ]
    rng = random.Random(9)
    concatenated_pieces = ["".join(rng.choices(vocabulary, k=8)) for _ in range(1_000)]
    documents = EDGE_CASE_DOCUMENTS + list(
        enumerate(generate_random_texts(2_000) + concatenated_pieces, 1_000)
    )
    expected = [
        (doc_id, ids := library.encode(text or ""), len(ids), "▁" not in (text or ""))
        for doc_id, text in documents
    ]
    assert_same_rows(
        sentencepiece_ids(spark, write_tables(tmp_path, documents=documents)), expected
    )


@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
@pytest.mark.parametrize(
    "symbols", [(), ("<s>", "\n", "ﬁ", "ing", "inga", "a▁b", "<0x")], ids=len
)
def test_synthetic_models_and_normalizers_match_sentencepiece(
    spark, as_documents, tmp_path, kind, symbols
):
    model = build_synthetic_model(kind, symbols=symbols)
    (tmp_path / "small.model").write_bytes(model)
    reference = sentencepiece.SentencePieceProcessor(model_proto=model)
    tokenizer = PieceTokenizer(spark, str(tmp_path / "small.model"))
    texts = ["a", "b", "a b", *generate_random_texts(1_000)]
    result = as_documents(texts).select(
        "text", tokenizer.encode("text"), tokenizer.decode(tokenizer.encode("text"))
    )
    expected = [
        (text, reference.encode(text), reference.decode(reference.encode(text)))
        for text in texts
    ]
    assert_same_rows(result.toDF("text", "ids", "decoded"), expected)


def test_decode_handles_null_special_and_invalid_ids(spark, library):
    hello_ids = library.encode("hello")
    partial_utf8_id = library.piece_to_id("<0xC3>")
    cases = [
        (None, ""),
        ([], ""),
        ([1, *hello_ids, 2], "hello"),
        ([*hello_ids, partial_utf8_id], "hello�"),
        ([0], " ⁇ "),
    ]
    cases += [
        ([*hello_ids, invalid_id], "hello ⁇ ") for invalid_id in (None, -1, 32_000)
    ]
    df = spark.createDataFrame(cases, "ids array<int>, text string").coalesce(1)
    assert_same_rows(
        df.select(
            "ids", PieceTokenizer(spark, default_path(PIECE_MODEL_FILE)).decode("ids")
        ),
        cases,
    )


@pytest.mark.parametrize(
    "data",
    [b"", b"plain text", build_synthetic_model(BPE, UNUSED), build_synthetic_model(3)],
    ids=len,
)
def test_rejects_invalid_or_unsupported_models(data):
    with pytest.raises(ValueError):
        parse_model(data)
