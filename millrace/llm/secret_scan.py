"""Finding credentials in documents.

One pass of an Aho-Corasick automaton over the text finds the keywords that
every credential of a known form begins with. The regular expression of that
form is tried only where a keyword starts, anchored there. Forms that carry a
checksum are accepted only if the checksum holds. Bare hexadecimal keys have
no keyword, so runs of 32 or more digits are searched directly.

Null and empty texts hold no secrets. Rows are judged one by one: repeated
rows and further columns have no effect.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.llm.common import as_bytes, as_text

BASE_KINDS = ("assign", "access", "hex")
CHECKED_KINDS = ("forge", "wallet")
KINDS = BASE_KINDS + CHECKED_KINDS

SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

DIGITS_62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
DIGITS_58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


def _crc_holds(match: re.Match) -> bool:
    """Code-forge tokens end in six base-62 digits: the CRC-32 of the thirty characters before them."""
    crc = 0
    for digit in match[2]:
        crc = crc * 62 + DIGITS_62.index(digit)
    return crc == zlib.crc32(match[1].encode())


def _base58_holds(match: re.Match) -> bool:
    """Extended wallet keys end in the first four bytes of a double SHA-256 over the rest."""
    number = 0
    for digit in match[0]:
        number = number * 58 + DIGITS_58.index(digit)
    if number >= 1 << 656:
        return False
    raw = number.to_bytes(82, "big")
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


#: kind: keywords in lower case, the form that starts with one of them, and what a match must fulfil.
FORMS = {
    "assign": (
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
        lambda match: len(match[2]) >= 8,
    ),
    "access": (("akia",), re.compile(r"AKIA[A-Z0-9]+"), lambda match: len(match[0]) >= 16),
    "forge": (
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"),
        _crc_holds,
    ),
    "wallet": (("xprv",), re.compile(rf"xprv[{DIGITS_58}]{{107}}(?![A-Za-z0-9])"), _base58_holds),
}
HEX_KEY = re.compile(r"[0-9a-f]{32,}")


@cache
def _keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, (words, _, _) in FORMS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def find_secrets(raw: bytes) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, ordered by start, then by kind as in KINDS.

    Matches of one kind do not overlap: the leftmost wins, and a match that
    fails its length or checksum still covers its characters.
    """
    text = as_text(raw)
    found = [("hex", m.start(), m.end()) for m in HEX_KEY.finditer(text)]
    free = dict.fromkeys(FORMS, 0)
    for last, (kind, length) in _keywords().iter(as_text(raw.lower())):
        start = last - length + 1
        _, form, holds = FORMS[kind]
        if start >= free[kind] and (match := form.match(text, start)):
            free[kind] = match.end()
            if holds(match):
                found.append((kind, start, match.end()))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def redact(raw: bytes, mark: str = "[secret]") -> str:
    """The text with every secret replaced by ``mark``; overlapping spans become one mark."""
    text, parts, done = as_text(raw), [], 0
    for _, start, end in find_secrets(raw):
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def secret_spans(text: Column) -> Column:
    """All secrets of each text as an array of (kind, start, end)."""

    @F.arrow_udf("array<struct<kind:string,start:long,end:long>>")
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end"), span)) for span in find_secrets(raw)]
                         for raw in as_bytes(texts)], SPANS)

    return spans(text)


def redacted(text: Column) -> Column:
    """Each text with its secrets replaced; a null text stays null."""

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([redact(raw) for raw in as_bytes(texts)], pa.string(), mask=texts.is_null().to_numpy(False))

    return clean(text)


def joined_spans(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
