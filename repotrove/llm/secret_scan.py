"""Find credentials in texts, and blank them out.

One pass of an Aho-Corasick automaton finds the few places where a keyword such as ``token`` or
``ghp_`` stands; only there are the exact patterns tried.  Token formats that carry a checksum are
reported only if it is right.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache
from typing import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotrove.llm.work import returns_memory

# Kinds in the order in which spans with the same start are listed; the first three have no checksum.
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "github", "npm")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
CHECKED = re.compile(r"(?:gh[opsur]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "github": ("gho_", "ghp_", "ghs_", "ghu_", "ghr_"),
    "npm": ("npm_",),
}
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BLANK = "[REDACTED]"


def checksum(body: str) -> str:
    """The CRC-32 of a token's random part as six base-62 digits, as these tokens carry it."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


@lru_cache(1)
def automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def lowered(text: str) -> str:
    """The text in lower case with every character in its place."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if c.isascii() else c for c in text)


def find_spans(text: str | None) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, by start and kind; ends are exclusive, in code points.

    Matches of one kind never overlap: the leftmost wins, also if it then proves too short.
    """
    if not text:
        return []
    found = [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]  # hexadecimal runs have no keyword
    free = dict.fromkeys(KINDS, 0)
    for last, (kind, length) in automaton().iter(lowered(text)):
        start = last + 1 - length
        pattern = ASSIGN if kind == "assign" else ACCESS if kind == "access" else CHECKED
        if start < free[kind] or not (match := pattern.match(text, start)):
            continue
        free[kind] = match.end()
        if kind == "assign":
            right = len(match[2]) >= 8
        elif kind == "access":
            right = len(match[0]) >= 16
        else:
            right = checksum(match[1]) == match[2]
        if right:
            found.append((start, match.end(), kind))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def redact(text: str) -> str:
    """The text with every secret replaced by a mark; overlapping secrets get one."""
    out, at, spans = [], 0, find_spans(text)
    for start, end, _ in spans:
        if start >= at:
            out += [text[at:start], BLANK]
        at = max(at, end)
    return "".join([*out, text[at:]])


def secret_spans(text: str) -> Column:
    """Column ``text``'s secrets as ``kind:start:end,...``; empty if there are none or the text is null."""
    @F.pandas_udf("string")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        listed = lambda t: ",".join(f"{kind}:{start}:{end}" for start, end, kind in find_spans(t))
        yield from returns_memory(lambda found: (texts.map(listed) for texts in found))(batches)

    return spans(text)


def scan_documents(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: key, n_assign, n_access, n_hex, base_sha256, spans.

    ``spans`` lists all secrets; the counts and ``base_sha256``, the digest of the listed spans,
    cover the kinds without a checksum.  A null text counts as empty, repeated rows all return, other
    columns are ignored.
    """
    is_base = lambda span: F.split_part(span, F.lit(":"), F.lit(1)).isin(*BASE_KINDS)
    listed = F.filter(F.split("spans", ","), is_base)
    count = lambda kind: F.size(F.filter(F.split("spans", ","), lambda s: s.startswith(f"{kind}:"))).cast("long")
    return docs.select(key, secret_spans(text).alias("spans")).select(
        key, *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(F.array_join(listed, ","), 256).alias("base_sha256"), "spans")


def redact_documents(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text`` blanked out; all rows and other columns stay, nulls too."""
    @F.pandas_udf("string")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from returns_memory(lambda found: (texts.map(redact, na_action="ignore") for texts in found))(batches)

    return docs.withColumn(text, clean(text))
