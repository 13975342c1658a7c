"""Secrets in texts: keyword prefilter, anchored patterns near hits, checksum validation."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "github", "npm")
#: What may follow a keyword, by the keywords that lead to it (lower case).
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
KEYWORDS = {"password": "assign", "passwd": "assign", "secret": "assign", "token": "assign",
            "apikey": "assign", "api_key": "assign", "akia": "access", "npm_": "npm",
            "ghp_": "github", "gho_": "github", "ghu_": "github", "ghs_": "github", "ghr_": "github"}


def checksum62(body: str) -> str:
    """The six base-62 digits of a token body's CRC-32, which GitHub and npm put at a token's end."""
    crc, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        crc, digit = divmod(crc, 62)
        digits = BASE62[digit] + digits
    return digits


def keyword_automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        found.add_word(word, (len(word), kind))
    found.make_automaton()
    return found


def secret_spans(text: str, keywords: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """``(start, kind index, end)`` in code points, sorted.

    The automaton runs over the lower-cased text; patterns are tried only at its hits, and a kind's
    next hit counts only behind that kind's last match, which gives the leftmost non-overlapping
    matches.  Runs of hexadecimal digits have no keyword and are searched for directly.
    """
    spans, free = [(m.start(), 2, m.end()) for m in HEX.finditer(text)], dict.fromkeys(KINDS, 0)
    lower = text.lower()
    if len(lower) != len(text):  # a few letters grow when lower-cased, which would move the positions
        lower = "".join(c.lower() if c.isascii() else c for c in text)
    for start, kind in sorted((end + 1 - size, kind) for end, (size, kind) in keywords.iter(lower)):
        if start < free[kind]:
            continue
        m = {"assign": ASSIGN, "access": ACCESS}.get(kind, CHECKED).match(text, start)
        if not m:
            continue
        free[kind] = m.end()
        right = {"assign": lambda: len(m[2]) >= 12, "access": lambda: len(m[0]) >= 18}.get(
            kind, lambda: checksum62(m[1]) == m[2])
        if right():
            spans.append((start, KINDS.index(kind), m.end()))
    return sorted(spans)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every whole text, one row per input row.

    ``assign`` (a value of 12 or more characters assigned to a password, secret, token or API key),
    ``access`` (an access key id) and ``hex`` (16 or more lower-case hexadecimal digits) are found by
    form alone; ``github`` and ``npm`` tokens only if their embedded checksum is right.  Returns the id,
    ``n_assign``, ``n_access``, ``n_hex``, ``n_checked`` (the last two kinds), ``base_spans`` (of the
    first three kinds) and ``spans`` (all), each ``kind:start:end`` in code points, end exclusive,
    joined by commas in order of start, then kind.

    Null and empty texts have no spans; repeated rows are scanned each; other columns are ignored.
    """

    @F.pandas_udf("n_assign long, n_access long, n_hex long, n_checked long, base_spans string, spans string")
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        keywords = keyword_automaton()
        for batch in texts:
            rows = []
            for text in batch:
                spans = secret_spans(text, keywords)
                kinds = [k for _, k, _ in spans]
                said = [f"{KINDS[k]}:{a}:{b}" for a, k, b in spans]
                rows.append((kinds.count(0), kinds.count(1), kinds.count(2), sum(k > 2 for k in kinds),
                             ",".join(s for s, k in zip(said, kinds) if k < 3), ",".join(said)))
            yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "n_checked", "base_spans", "spans"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias(id_col), scan(text).alias("found")).select(id_col, "found.*")
