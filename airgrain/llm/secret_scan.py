"""Find credentials in texts, and cover them.

One pass of an Aho-Corasick automaton finds the words that credentials start
with; each kind's pattern is tried only there. Tokens that carry a checksum of
themselves count only if it is right. Hexadecimal runs have no such word and
are found by their length.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

#: Kinds in the order in which spans with one start are listed; the first three are plain patterns.
KINDS = ("assign", "access", "hex", "github", "npm")
PLAIN_KINDS = KINDS[:3]

HEX_RUN = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
# Each kind: the words it starts with (in lower case), its pattern there, and the least length of a group.
ANCHORED = {
    "assign": (
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
        (1, 6),
    ),
    "access": (("akia",), re.compile(r"AKIA[A-Z0-9]+"), (0, 20)),
    "github": (("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile(r"gh[pousr]_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), (1, 36)),
    "npm": (("npm_",), re.compile(r"npm_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), (1, 36)),
}
CHECKED_KINDS = ("github", "npm")
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

SPAN = StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType())


def checksum62(body: str) -> str:
    """The CRC-32 of ``body`` as six digits to the base 62, which ends a token of the checked kinds."""
    rest, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        rest, digit = divmod(rest, 62)
        digits = BASE62[digit] + digits
    return digits


@lru_cache(maxsize=1)
def _automaton():
    import ahocorasick

    words = ahocorasick.Automaton()
    for kind, (starts, _, _) in ANCHORED.items():
        for word in starts:
            words.add_word(word, (kind, len(word)))
    words.make_automaton()
    return words


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of each credential in ``text``, in characters, by start and then kind.

    Matches of one kind never overlap: from the left, each begins after the one
    before it, also where that was too short to count. A null text has none.
    """
    if not text:
        return []
    lower = text.lower() if text.isascii() else text.encode().lower().decode()  # A-Z only, so places stay
    found, ends = [], dict.fromkeys(KINDS, 0)
    hits = sorted((end + 1 - length, kind) for end, (kind, length) in _automaton().iter(lower))
    for start, kind in hits:
        _, pattern, (group, least) = ANCHORED[kind]
        if start < ends[kind] or not (match := pattern.match(text, start)):
            continue
        ends[kind] = match.end()
        value = match[group]
        if len(value) >= least and (kind not in CHECKED_KINDS or checksum62(value[:-6]) == value[-6:]):
            found.append((kind, *match.span()))
    found += [("hex", *m.span()) for m in HEX_RUN.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def cover_secrets(text: str | None) -> str | None:
    """``text`` with each stretch of credentials replaced by ``[secret]``; overlapping ones are one stretch."""
    parts, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            parts += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join(parts) + text[at:] if parts else text


@F.pandas_udf(ArrayType(SPAN))
def secret_spans(texts: pd.Series) -> pd.Series:
    """The credentials of each text as an array of spans."""
    return texts.map(lambda t: [{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t)])


@F.pandas_udf(StringType())
def _covered(texts: pd.Series) -> pd.Series:
    return texts.map(cover_secrets)


def scan_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` for each row of ``documents`` (``doc_id``, ``text``; other columns are ignored)."""
    return documents.select("doc_id", secret_spans(F.col("text").cast("string")).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with the credentials in ``text`` covered; all other columns and rows stay."""
    return documents.withColumn("text", _covered("text"))
