"""Secret scan: patterns for credentials, confirmed by what their encodings hold.

Assignments (``password=...``), access key ids and long hex strings are found
by their wording.  Beyond those, base64 or hex text is decoded wherever a key
may begin, across line breaks (also escaped ones) and indentation, and
reported only if the bytes have the structure of a credential: an ASN.1
private key (also an encrypted one) whose nested lengths add up, an OpenSSH
private key container whose length-prefixed fields fit, an encoded PEM file
that holds either, or a signed token whose header names an algorithm.
"""

from __future__ import annotations

import base64
import binascii
import bisect
import json
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centroidal.llm.frames import add_text_results

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
SIGNED = re.compile(r"(?:(?<![A-Za-z0-9_-])|(?<=\\[nrt]))((?:eyJ|eyA|ewo|ewk|ew0|IHs|CXs|Cns|DQp7)[A-Za-z0-9_-]{8,})\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]*)")
#: Where a base64 key may begin: a sequence tag, the OpenSSH name or the first line of a PEM file, after another character or an escaped line break.
KEY_START = re.compile(
    r"M(?:(?<![A-Za-z0-9+/]M)|(?<=\\[nrt]M))[A-I][A-Za-z0-9+/]{10}|b(?:(?<![A-Za-z0-9+/]b)|(?<=\\[nrt]b))3BlbnNzaC1rZXktdjEA"
    r"|L(?:(?<![A-Za-z0-9+/]L)|(?<=\\[nrt]L))S0tLS1CRUdJTi"
)
#: The same in hex, whose bytes may be parted by colons, commas, spaces, line breaks or ``0x``.
_PART = r"(?:[\s:,]|0[xX]|\\[nr])*"
HEX_KEY_START = re.compile(
    r"[36](?:(?<![A-Za-z0-9].)|(?<=[^A-Za-z0-9]0[xX].)|(?<=^0[xX].)|(?<=\\[nrt].))"
    rf"(?:(?<=3)0{_PART}[0-9a-fA-F]{{2}}|(?<=6)[fF]{_PART}70{_PART}65)"
)
#: The next characters of a base64 text; a line break, also an escaped one, may come before with indentation, quotes or comment signs.
_PIECE = re.compile(
    r"""(?:(?=[\s"',+\\]*(?:\n|\\[nr]))(?:\\+[nrt]|[\s\\"',>#]|(?<=["'\s])\+(?=[\s"']))+)?([A-Za-z0-9+/_-]{1,4096})"""
)
_HEX_PIECE = re.compile(r"""(?:[\s:,"']|\\[nrt]|0[xX](?=[0-9a-fA-F]{2})){0,200}((?:[0-9a-fA-F]{2}){1,4096})""")
_URL_SAFE = str.maketrans("-_", "+/")
_PADDING = re.compile("={0,2}")

KINDS = ("assign", "access", "hex", "private_key", "signed_token")
SPANS = "secrets array<struct<kind: string, begin: int, end: int>>"

#: A brace and what may stand around it, in base64.
_HEADER_STARTS = ("eyJ", "eyA", "ewo", "ewk", "ew0", "IHs", "CXs", "Cns", "DQp7")
_KEYWORDS = ("passw", "secret", "token", "api")
_SEQUENCE, _INTEGER, _OCTETS = 0x30, 0x02, 0x04
_SSH_NAME = b"openssh-key-v1\0"
#: Object ids of ways to encrypt a key with a password.
_PASSWORD_BASED = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))
_PEM_END = re.compile(rb"-----END [A-Z ]+-----\s*")


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """The tagged elements that fill ``data`` exactly, or None if their lengths don't add up."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            digits = size & 0x7F
            if not 1 <= digits <= 4 or at + digits > len(data):
                return None
            size, at = int.from_bytes(data[at : at + digits], "big"), at + digits
        if at + size > len(data):
            return None
        found.append((tag, data[at : at + size]))
        at += size
    return found


def _is_asn1_key(data: bytes) -> bool:
    outer = _elements(data) if data[:1] == b"\x30" else None
    if not outer or len(outer) != 1:
        return False
    parts = _elements(outer[0][1])
    if parts and [tag for tag, _ in parts] == [_SEQUENCE, _OCTETS]:  # encrypted key
        named = _elements(parts[0][1])
        return bool(named) and named[0][0] == 0x06 and named[0][1].startswith(_PASSWORD_BASED) and len(parts[1][1]) >= 16
    if not parts or len(parts) < 3 or parts[0][0] != _INTEGER or len(parts[0][1]) != 1:
        return False
    tags, version = [tag for tag, _ in parts], parts[0][1][0]
    if version == 1 and tags[1] == _OCTETS:  # elliptic curve key
        return 16 <= len(parts[1][1]) <= 66
    if version in (0, 1) and tags[1] == _SEQUENCE and tags[2] == _OCTETS:  # key with its algorithm named
        named = _elements(parts[1][1])
        return bool(named) and named[0][0] == 0x06 and len(parts[2][1]) >= 16
    return version in (0, 1) and len(parts) >= 6 and all(tag == _INTEGER for tag in tags[:6])  # RSA or DSA numbers


def _is_ssh_key(data: bytes) -> bool:
    if not data.startswith(_SSH_NAME):
        return False
    at = len(_SSH_NAME)
    for _ in range(3):  # cipher, key derivation, its options
        size = int.from_bytes(data[at : at + 4], "big")
        at += 4 + size
        if at + 4 > len(data):
            return False
    return int.from_bytes(data[at : at + 4], "big") >= 1


def is_private_key(data: bytes) -> bool:
    """Whether bytes are a private key: ASN.1 (RSA, DSA, EC or PKCS #8, also encrypted) or an OpenSSH container."""
    return _is_asn1_key(data) or _is_ssh_key(data)


def _is_signed_header(part: str) -> bool:
    try:
        header = json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
    except (binascii.Error, ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


class _Encoded:
    """Base64 text from a place on, read only as far as its bytes are asked for."""

    piece = _PIECE

    def __init__(self, text: str, begin: int):
        self.text, self.at, self.chars = text, begin, ""
        self.pieces: list[tuple[int, int]] = []  # characters before each piece, and its place in the text

    def read(self, begin: int, end: int) -> bytes:
        first, last = begin // 3 * 4, -(-end // 3) * 4
        packed = self._chars(first, last).translate(_URL_SAFE)
        packed = packed[: len(packed) - (len(packed) % 4 == 1)]
        return base64.b64decode(packed + "=" * (-len(packed) % 4))[begin % 3 : begin % 3 + end - begin]

    def _chars(self, first: int, last: int) -> str:
        while len(self.chars) < last and (m := self.piece.match(self.text, self.at)):
            self.pieces.append((len(self.chars), m.start(1)))
            self.chars += m[1]
            self.at = m.end()
        return self.chars[first:last]

    def number(self, at: int) -> int | None:
        data = self.read(at, at + 4)
        return int.from_bytes(data, "big") if len(data) == 4 else None

    def place(self, size: int) -> int:
        """Where in the text the first ``size`` bytes end, with their padding."""
        end = self._place(-(-size * 4 // 3))
        return end + len(_PADDING.match(self.text, end)[0])

    def _place(self, chars: int) -> int:
        chars = min(chars, len(self.chars))
        before, start = self.pieces[bisect.bisect_left(self.pieces, (chars, 0)) - 1]
        return start + chars - before


class _HexEncoded(_Encoded):
    """The same for hex text."""

    piece = _HEX_PIECE

    def read(self, begin: int, end: int) -> bytes:
        return bytes.fromhex(self._chars(2 * begin, 2 * end))

    def place(self, size: int) -> int:
        return self._place(2 * size)


def _asn1_size(head: bytes) -> int:
    """Length that an ASN.1 key states for itself, or 0 if it begins with neither a version number nor a nested sequence."""
    if len(head) < 9:
        return 0
    digits = head[1] & 0x7F if head[1] >= 0x80 else 0
    if head[0] != _SEQUENCE or head[1] == 0x80 or digits > 4 or head[2 + digits] != _SEQUENCE and head[2 + digits : 4 + digits] != b"\x02\x01":
        return 0
    return 2 + digits + (int.from_bytes(head[2 : 2 + digits], "big") if digits else head[1])


def _ssh_size(encoded: _Encoded) -> int:
    """Length of an OpenSSH container by its fields, as far as they are there: three settings, then public keys and the private part."""
    at, fields = len(_SSH_NAME), 3
    while fields and (size := encoded.number(at)) is not None:
        at, fields = at + 4 + size, fields - 1
    keys = None if fields else encoded.number(at)
    if keys is None:
        return at
    at, fields = at + 4, keys + 1
    while fields and (size := encoded.number(at)) is not None:
        at, fields = at + 4 + size, fields - 1
    return at


def _pem_size(encoded: _Encoded) -> int:
    """Length of an encoded PEM file up to the end of its first private key, or 0 if it has none."""
    data, size = b"", 1 << 12
    while len(data) < size // 2 or _PEM_END.search(data) is None:
        data = encoded.read(0, size)
        if len(data) < size:
            break
        size *= 2
    at = 0
    while end := _PEM_END.search(data, at):
        if next(_keys(data[at : end.end()].decode("latin-1")), None):
            return end.end()
        at = end.end()
    return 0


def _keys(text: str) -> Iterator[tuple[int, int]]:
    """Private keys in base64 and in hex."""
    # every accepted encoding begins with a sequence tag, the OpenSSH name or a PEM line
    for start, kind in ((KEY_START, _Encoded), (HEX_KEY_START, _HexEncoded)):
        at = 0
        while m := start.search(text, at):
            at = m.start() + 1
            encoded = kind(text, m.start())
            if m[0][0] == "L":
                size = _pem_size(encoded)
            else:
                is_ssh = m[0][0] in "b6"
                size = _ssh_size(encoded) if is_ssh else _asn1_size(encoded.read(0, 9))
                if not is_ssh and size > len(text) - m.start() or not is_private_key(encoded.read(0, size)):
                    continue
            if size:
                at = encoded.place(size)
                yield m.start(), at


def _confirmed(text: str) -> Iterator[tuple[int, int, str]]:
    if any(start in text for start in _HEADER_STARTS):
        for m in SIGNED.finditer(text):
            if _is_signed_header(m[1]):
                yield m.start(), m.end(), "signed_token"
    yield from ((begin, end, "private_key") for begin, end in _keys(text))


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """Spans of secrets ``(begin, end, kind)`` in code points, by begin and then in the order of KINDS."""
    found = []
    lower = text.lower()
    if any(word in lower for word in _KEYWORDS):
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    found += _confirmed(text)
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2]), span[1]))


def with_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``: kind, begin and end (exclusive, in code points) of each secret in the whole text.

    Null and empty texts get an empty array.  Spans of different kinds may
    overlap.  A column of that name is replaced; all others stay.
    """

    def scan(texts: list[str]) -> list:
        return [[[{"kind": k, "begin": a, "end": b} for a, b, k in find_secrets(t)] for t in texts]]

    return add_text_results(docs, SPANS, lambda: scan, text)


def redact(text: str) -> str:
    """The text with each secret (overlapping ones together) replaced by its kind in brackets."""
    out, at, last = [], 0, -1
    for begin, end, kind in find_secrets(text):
        if begin >= last:
            out += [text[at:begin], f"[{kind}]"]
        at = last = max(last, end)
    return "".join([*out, text[at:]]) if out else text


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace every secret in ``text``; all rows, and texts without one, stay as they are."""
    marked = add_text_results(
        docs, "redacted_text string", lambda: lambda texts: [[c if (c := redact(t)) != t else None for t in texts]], text
    )
    columns = [F.coalesce("redacted_text", F.col(c)).alias(c) if c == text else F.col(c) for c in docs.columns]
    return marked.select(*columns)
