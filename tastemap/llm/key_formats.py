"""Structural validation of private keys and signed tokens, to distinguish them from other high-entropy data."""

import base64
import json
import re
from contextlib import suppress
from typing import NamedTuple

# ASN.1 tags, and the constructed bit, which marks an item that contains nested items.
_INTEGER = 0x02
_OCTETS = 0x04
_OID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
_MAX_NESTING = 32

# DER-encoded prefix of the PKCS object identifiers (1.2.840.113549.1).
_PKCS_OID_PREFIX = bytes.fromhex("2a864886f70d01")

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# OpenPGP packet tags (RFC 9580): a secret key and its trailing packets (signature, subkeys, trust, user id, attribute).
_SECRET_KEY = 5
_KEY_COMPANIONS = {2, 7, 12, 13, 14, 17}

# Public fields per OpenPGP algorithm (RSA, Elgamal, DSA, ECDH, ECDSA, EdDSA): "i" is an integer, "s" a short string.
_PUBLIC_FIELDS = {1: "ii", 16: "iii", 17: "iiii", 18: "sis", 19: "si", 22: "si"}

# OpenPGP S2K usage octets that mark an encrypted key, cipher ids, and key derivation (S2K) types.
_PROTECTIONS = (253, 254, 255)
_CIPHERS = range(1, 14)
_DERIVATIONS = (0, 1, 3, 4)

# Valid signature lengths in bytes for each algorithm in RFC 7518, 8037 and 8812.
_SIGNATURE_BYTES = {
    "HS256": {32},
    "HS384": {48},
    "HS512": {64},
    "ES256K?": {64},
    "ES384": {96},
    "ES512": {132},
    "EdDSA": {64, 114},
    "[RP]S(256|384|512)": range(128, 2049, 64),
}


class Key(NamedTuple):
    kind: str
    size: int


def leading_key(data: bytes | memoryview) -> Key | None:
    """Return the type and size of a complete DER, OpenSSH or OpenPGP private key at the start of ``data``, or None."""
    reader = _ByteReader(data)
    if data[:1] == bytes([_SEQUENCE]):
        detect_key_type = _detect_der_key_type
    elif data[: len(_OPENSSH_MAGIC)] == _OPENSSH_MAGIC:
        detect_key_type = _detect_openssh_key_type
    else:
        detect_key_type = _detect_openpgp_key_type
    with suppress(ValueError):
        if key_type := detect_key_type(reader):
            return Key(key_type, len(data) - len(reader.rest))
    return None


def is_signed_token(token: str) -> bool:
    """Check whether ``token`` is a JSON Web Signature whose signature length matches the algorithm in its header."""
    with suppress(ValueError, RecursionError):
        header, _, signature = (
            base64.urlsafe_b64decode(part + "==") for part in token.split(".")
        )
        match json.loads(header):
            case {"alg": str(name)}:
                algorithms = _SIGNATURE_BYTES.items()
                return any(
                    re.fullmatch(pattern, name) and len(signature) in sizes
                    for pattern, sizes in algorithms
                )
    return False


class _ByteReader:
    def __init__(self, data: bytes | memoryview):
        self.rest = memoryview(data)

    def take(self, size: int) -> bytes:
        if size > len(self.rest):
            raise ValueError("a length reaches beyond the item that holds it")
        chunk, self.rest = self.rest[:size], self.rest[size:]
        return bytes(chunk)

    def number(self, size: int) -> int:
        return int.from_bytes(self.take(size))

    def string(self) -> bytes:
        return self.take(self.number(4))


def _read_der_item(reader: _ByteReader, depth: int = 0) -> tuple[int, bytes | list]:
    if depth > _MAX_NESTING:
        raise ValueError("nested deeper than any key")
    tag, size = reader.take(2)
    content = reader.take(reader.number(size - 0x80) if size >= 0x80 else size)
    return tag, _parse_der_items(content, depth + 1) if tag & _CONSTRUCTED else content


def _parse_der_items(data: bytes, depth: int = 0) -> list[tuple[int, bytes | list]]:
    """Parse ``data`` into (tag, content) items. Item lengths must consume the input exactly at every depth."""
    reader, items = _ByteReader(data), []
    while reader.rest:
        items.append(_read_der_item(reader, depth))
    return items


def _detect_der_key_type(reader: _ByteReader) -> str | None:
    """Return the private key type, or None. Public keys and certificates are valid DER but match no layout here."""
    _, fields = _read_der_item(reader)
    tags, values = zip(*fields)
    if tags[:9] == (_INTEGER,) * 9 and values[0] in (b"\0", b"\1"):
        return "rsa_key"
    if tags == (_INTEGER,) * 6 and values[0] == b"\0":
        return "dsa_key"
    if tags[:2] == (_INTEGER, _OCTETS) and values[0] == b"\1" and len(values[1]) >= 20:
        return "ec_key"
    if (
        tags[:3] == (_INTEGER, _SEQUENCE, _OCTETS)
        and _get_algorithm_oid(values[1])
        and len(_parse_der_items(values[2])) == 1
    ):
        return "pkcs8_key"
    if tags == (_SEQUENCE, _OCTETS) and _get_algorithm_oid(values[0]).startswith(
        _PKCS_OID_PREFIX
    ):
        return "encrypted_key"
    if (
        tags[:2] == (_INTEGER, _SEQUENCE)
        and values[0] == b"\3"
        and _get_algorithm_oid(values[1]).startswith(_PKCS_OID_PREFIX)
    ):
        return "key_store"
    return None


def _get_algorithm_oid(fields: list) -> bytes:
    return fields[0][1] if fields and fields[0][0] == _OID else b""


def _detect_openssh_key_type(reader: _ByteReader) -> str | None:
    reader.take(len(_OPENSSH_MAGIC))
    cipher = reader.string()
    _kdf_name = reader.string()
    _kdf_options = reader.string()
    key_types = [_ByteReader(reader.string()).string() for _ in range(reader.number(4))]
    private = reader.string()
    # An unencrypted private section starts with two identical check integers.
    is_valid = (
        private
        and len(private) % 8 == 0
        and (cipher != b"none" or private[:4] == private[4:8])
    )
    return "openssh_key" if key_types and is_valid else None


def _detect_openpgp_key_type(reader: _ByteReader) -> str | None:
    """Detect an OpenPGP secret key and consume its trailing packets, since subkeys are also secret."""
    if not _is_secret_key(_ByteReader(_read_packet(reader, {_SECRET_KEY}))):
        return None
    lookahead = _ByteReader(reader.rest)
    with suppress(ValueError):
        while _read_packet(lookahead, _KEY_COMPANIONS):
            reader.rest = lookahead.rest
    return "openpgp_key"


def _read_packet(reader: _ByteReader, allowed_tags: set[int]) -> bytes:
    """Read the next packet, in current or legacy format, and return its body. Its tag must be in ``allowed_tags``."""
    header = reader.number(1)
    is_legacy = not header & 0x40
    if (
        not header & 0x80
        or (header >> 2 & 0x0F if is_legacy else header & 0x3F) not in allowed_tags
    ):
        raise ValueError("not a packet of a key")
    if is_legacy:
        return reader.take(reader.number(1 << (header & 3)))
    size = reader.number(1)
    if 224 <= size < 255:
        raise ValueError("the packets of a key have no partial lengths")
    if size >= 192:
        size = (
            reader.number(4)
            if size == 255
            else ((size - 192) << 8) + reader.number(1) + 192
        )
    return reader.take(size)


def _is_secret_key(body: _ByteReader) -> bool:
    """Check for a version 4 key with valid public fields and a secret part with a valid checksum or known cipher."""
    version = body.number(1)
    _created = body.number(4)
    algorithm = body.number(1)
    if version != 4 or algorithm not in _PUBLIC_FIELDS:
        return False
    for field in _PUBLIC_FIELDS[algorithm]:
        if field == "s":
            body.take(body.number(1))
        elif (bits := body.number(2)) != body.number((bits + 7) // 8).bit_length():
            return False
    if s2k_usage := body.number(1):
        cipher = body.number(1)
        # Only S2K usage 253 (AEAD) has an extra mode byte to skip.
        body.take(s2k_usage == _PROTECTIONS[0])
        return (
            s2k_usage in _PROTECTIONS
            and cipher in _CIPHERS
            and body.number(1) in _DERIVATIONS
        )
    return len(body.rest) > 2 and sum(body.rest[:-2]) % 2**16 == int.from_bytes(
        body.rest[-2:]
    )
