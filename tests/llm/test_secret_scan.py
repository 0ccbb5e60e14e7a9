"""All keys, tokens and passwords here are synthetic test data, generated from seeded random bytes."""

import base64
import hashlib
import json
import random
import re
import textwrap

import pytest

from tastemap.llm.key_formats import leading_key
from tastemap.llm.queries import secret_spans
from tastemap.llm.secret_scan import scan_secrets
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, write_tables

random_bytes = random.Random(5).randbytes


def item(tag: int, *contents: bytes) -> bytes:
    content = b"".join(contents)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length + content


def integers(version: int, count: int) -> bytes:
    return item(
        0x30,
        item(2, bytes([version])),
        *(item(2, random_bytes(64)) for _ in range(count)),
    )


def encode_algorithm_identifier(oid: str) -> bytes:
    return item(0x30, item(6, bytes.fromhex(oid)))


def strings(*contents: bytes) -> bytes:
    return b"".join(len(content).to_bytes(4) + content for content in contents)


def openpgp_key(header: bytes, protection: bytes = b"") -> bytes:
    """Build an OpenPGP RSA key packet. ``header`` holds the bytes that precede the two-byte body length."""
    public = (
        b"\4" + random_bytes(4) + b"\1\2\0\x80" + random_bytes(63) + b"\0\x11\1\0\1"
    )
    secret = random_bytes(130)
    body = public + (
        protection + secret
        if protection
        else b"\0" + secret + (sum(secret) % 2**16).to_bytes(2)
    )
    return header + len(body).to_bytes(2) + body


def encode_base64_lines(data: bytes, line_break: str = "") -> str:
    return line_break.join(textwrap.wrap(base64.b64encode(data).decode(), 64))


def make_jwt(header: object, signature_bytes: int) -> str:
    parts = (
        json.dumps(header).encode(),
        b'{"sub": "nobody"}',
        random_bytes(signature_bytes),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


KEYS = {
    "rsa_key": integers(0, 8),
    "dsa_key": integers(0, 5),
    "ec_key": item(
        0x30,
        item(2, b"\1"),
        item(4, random_bytes(32)),
        item(0xA0, item(6, bytes.fromhex("2a8648ce3d030107"))),
    ),
    "pkcs8_key": item(
        0x30,
        item(2, b"\0"),
        encode_algorithm_identifier("2b6570"),
        item(4, item(4, random_bytes(32))),
    ),
    "encrypted_key": item(
        0x30,
        encode_algorithm_identifier("2a864886f70d01050d"),
        item(4, random_bytes(160)),
    ),
    "key_store": item(
        0x30,
        item(2, b"\3"),
        encode_algorithm_identifier("2a864886f70d010701"),
        item(0x30, item(4, random_bytes(40))),
    ),
    "openssh_key": b"openssh-key-v1\0"
    + strings(b"none", b"none", b"")
    + (1).to_bytes(4)
    + strings(
        strings(b"ssh-ed25519", random_bytes(32)), b"samesame" + random_bytes(128)
    ),
    "openpgp_key": openpgp_key(b"\x95"),
}


@pytest.mark.parametrize("kind", KEYS)
def test_detects_complete_keys_and_rejects_truncated_keys(kind):
    key = KEYS[kind]
    assert leading_key(key) == leading_key(key + b"\0") == (kind, len(key))
    assert not any(leading_key(key[:length]) for length in range(len(key)))


def test_detects_keys_across_encodings_and_formats(as_documents):
    cases = [("signed_token", "Bearer ", make_jwt({"alg": "HS256"}, 32), ".")]
    cases += [("signed_token", "", make_jwt({"alg": "RS256"}, 256), "")]
    for kind, key in KEYS.items():
        pem = f"-----BEGIN KEY-----\n{encode_base64_lines(key, chr(10))}\n-----END KEY-----"
        cases += [
            (
                kind,
                "é🙂 -----BEGIN KEY-----\r\n",
                encode_base64_lines(key, "\r\n"),
                "\r\n-----END KEY-----",
            ),
            (
                kind,
                '{"key": "-----BEGIN KEY-----\\n',
                encode_base64_lines(key, "\\n"),
                '\\n-----END KEY-----"}',
            ),
            (kind, "key: |\n  ", encode_base64_lines(key, "\n  "), "\nnext line"),
            (
                kind,
                "-----BEGIN KEY----- ",
                encode_base64_lines(key, " "),
                " -----END KEY-----",
            ),
            (
                kind,
                f"{'Z' * 41}\n",
                encode_base64_lines(key, "\n"),
                f"\n{'Z' * 43} and more",
            ),
            (kind, "see ", key.hex().upper(), " there"),
            ("wrapped_secret", "data: ", encode_base64_lines(pem.encode()), " "),
        ]
    rows = (
        scan_secrets(as_documents(["".join(case[1:]) for case in cases]), mask="#")
        .orderBy("doc_id")
        .collect()
    )
    for row, (kind, prefix, secret, suffix) in zip(rows, cases, strict=True):
        assert [span for span in row.secrets if span.kind != "hex"] == [
            (kind, len(prefix), len(prefix + secret))
        ]
        assert row.redacted_text == f"{prefix}#{suffix}"


def test_redacts_consecutive_keys(as_documents):
    keys = [KEYS["pkcs8_key"], KEYS["ec_key"], KEYS["pkcs8_key"]]
    texts = [
        "\n".join(encode_base64_lines(key).rstrip("=") for key in keys),
        " ".join(key.hex().upper() for key in keys),
    ]
    assert_same_rows(
        scan_secrets(as_documents(texts), mask="#").select("redacted_text"),
        [("#\n#\n#",), ("# # #",)],
    )


def test_openpgp_key_includes_subkeys_and_requires_valid_fields():
    encrypted = openpgp_key(b"\xc5\xff\0\0", b"\xfe\x09\x03")
    keyring = (
        encrypted
        + b"\xcd\x06nobody"
        + b"\xc2\xc0\x08"
        + random_bytes(200)
        + openpgp_key(b"\x9d")
    )
    assert leading_key(keyring + b"more") == ("openpgp_key", len(keyring))
    key = KEYS["openpgp_key"]
    wrong_checksum = key[:-1] + bytes([key[-1] ^ 1])
    wrong_bit_length = key[:11] + b"\1" + key[12:]
    public_key = openpgp_key(b"\x99")
    unknown_cipher = openpgp_key(b"\x95", b"\xfe\x63\x03")
    assert not any(
        map(leading_key, [wrong_checksum, wrong_bit_length, public_key, unknown_cipher])
    )


def test_no_false_positives_on_secret_like_data(as_documents):
    wrong_inner_length = bytearray(KEYS["rsa_key"])
    wrong_inner_length[8] += 1
    deeply_nested = b""
    for _ in range(2_000):
        deeply_nested = item(0x30, deeply_nested)
    public_key = item(
        0x30,
        encode_algorithm_identifier("2a864886f70d010101"),
        item(3, b"\0" + random_bytes(140)),
    )
    texts = [
        encode_base64_lines(data, "\n")
        for data in (
            random_bytes(600),
            bytes(wrong_inner_length),
            deeply_nested,
            public_key,
        )
    ]
    texts += [
        make_jwt({"alg": "HS512"}, 32),
        make_jwt({"typ": "unsigned"}, 32),
        make_jwt({"alg": ["HS256"]}, 32),
    ]
    texts += ["eyJ" * 99_999, base64.encodebytes(random_bytes(3_000_000)).decode()]
    scanned_df = scan_secrets(as_documents(texts))
    assert_same_rows(
        scanned_df.select("secrets", "redacted_text"), [([], text) for text in texts]
    )


def reference_row(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans_by_kind = {
        "assign": [
            m.span()
            for m in re.finditer(assignment_pattern, text, re.ASCII | re.IGNORECASE)
            if len(m[2]) >= 8
        ],
        "access": [
            m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16
        ],
        "hex": [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32],
    }
    sorted_spans = sorted(
        (start, priority, kind, end)
        for priority, kind in enumerate(spans_by_kind)
        for start, end in spans_by_kind[kind]
    )
    serialized = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in sorted_spans
    )
    return (
        doc_id,
        *map(len, spans_by_kind.values()),
        hashlib.sha256(serialized.encode()).hexdigest(),
        serialized,
    )


def test_secret_spans_match_reference_implementation(spark, tmp_path):
    fragments = [
        "PassWord",
        "toKen",
        "api_key",
        "secret'",
        " = ",
        ":",
        '"',
        "AKIA",
        "Q7" * 6,
        "0f" * 16,
        "xy",
        "🙂",
        " ",
    ]
    rng = random.Random(6)
    documents = EDGE_CASE_DOCUMENTS + [
        (i, "".join(rng.choices(fragments, k=25))) for i in range(1_000, 1_400)
    ]
    expected = [reference_row(*document) for document in documents]
    assert all(any(row[column] > 1 for row in expected) for column in (1, 2, 3))
    assert_same_rows(
        secret_spans(spark, write_tables(tmp_path, documents=documents)), expected
    )


def test_clean_and_null_texts_are_unchanged(odd_documents):
    assert_same_rows(
        scan_secrets(odd_documents).select("doc_id", "redacted_text"),
        EDGE_CASE_DOCUMENTS,
    )


def test_reports_full_assignment_span_but_masks_only_value(
    spark, tmp_path, as_documents
):
    text = "🙂 Token = 'abcdefgh', secret=short"
    spans_df = secret_spans(spark, write_tables(tmp_path, documents=[(1, text)]))
    assert_same_rows(
        spans_df,
        [(1, 1, 0, 0, hashlib.sha256(b"assign:2:19").hexdigest(), "assign:2:19")],
    )
    assert (
        scan_secrets(as_documents([text]), mask="#").first().redacted_text
        == "🙂 Token = '#', secret=short"
    )
