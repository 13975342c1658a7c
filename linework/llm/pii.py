"""Personal data in texts: exact patterns, plus what a character tagger trained on them recognises.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers by form.  A bidirectional
LSTM with CRF transitions (:mod:`.tagger`) learns from labelled spans how such data looks in its context,
and adds spans that the patterns' strict forms miss.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tagger import PAD, CharTagger, char_classes

#: Kinds in the order in which spans of one start are listed.
KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Every kind holds one of these characters, so the tagger reads only what surrounds them.
SIGN = re.compile(r"[0-9@]+")
#: Tagger windows: characters read on either side of a sign, window length, and step between windows.
AROUND, WINDOW, STEP = 24, 64, 32
#: What is tagged at a time, so that memory does not grow with a batch: texts, and characters decoded together.
TEXTS, CHARACTERS = 1_000, 100_000

Span = tuple[int, int, int]  # start, kind index, end


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    return (sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind that pass its check, sorted by start, then kind."""
    spans, free = [], 0
    at = text.find("@")
    while at >= 0:  # from each @ outwards: no text is read twice, however long its words are
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            spans.append((start, 0, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    if SIGN.search(text):
        for m in IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                spans.append((m.start(), 1, m.end()))
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                spans.append((m.start(), 2, m.end()))
        for m in PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def sign_regions(text: str) -> list[tuple[int, int]]:
    """Stretches of ``text`` within ``AROUND`` characters of a digit or @, merged where they touch."""
    regions: list[list[int]] = []
    for m in SIGN.finditer(text):
        start, end = max(0, m.start() - AROUND), min(len(text), m.end() + AROUND)
        if regions and start <= regions[-1][1]:
            regions[-1][1] = end
        else:
            regions.append([start, end])
    return [(a, b) for a, b in regions]


def span_tags(length: int, spans: list[Span]) -> np.ndarray:
    """0 outside spans, ``2 * kind + 1`` at a span's first character and ``2 * kind + 2`` in it."""
    tags = np.zeros(length, np.int64)
    for start, kind, end in spans:
        if end > 0 and start < length and not tags[max(start, 0):end].any():
            tags[max(start, 0):end] = 2 * kind + 2
            if start >= 0:
                tags[start] = 2 * kind + 1
    return tags


#: How people also write each kind: what is replaced in it, and by what.
SPELLINGS = {
    "email": [("@", " @ "), ("@", "@ "), ("@", " [@] "), ("@", "(@)"), (".", " . ")],
    "ip": [(".", " . "), (".", ","), (".", "-"), (".", ":")],
    "card": [("[ -]?", "."), ("[ -]?", "/"), ("[ -]?", " - "), ("[ -]?", "_"), ("[ -]?", "  ")],
    "phone": [("[ ().-]+", "/"), ("[ ().-]+", " - "), (r"\+", "00"), (r"\+", "00 "), ("[ ().-]+", "_")],
}


def respelled(text: str, spans: list[Span], rng: np.random.Generator) -> tuple[str, list[Span]]:
    """``text`` with each span in another spelling (:data:`SPELLINGS`), and where the spans stand then."""
    out, found, at, size = [], [], 0, 0
    for start, kind, end in spans:
        if start < at:
            continue
        old, new = SPELLINGS[KINDS[kind]][rng.integers(len(SPELLINGS[KINDS[kind]]))]
        if KINDS[kind] == "card":  # in groups of four digits
            digits = re.sub(old, "", text[start:end])
            data = new.join(digits[n:n + 4] for n in range(0, len(digits), 4))
        else:
            data = re.sub(old if KINDS[kind] == "phone" else re.escape(old), new, text[start:end])
        out += [text[at:start], data]
        size += start - at
        found.append((size, kind, size + len(data)))
        at, size = end, size + len(data)
    return "".join([*out, text[at:]]), found


def is_plausible(kind: int, data: str) -> bool:
    """Whether a span found by its looks also has the digits of its kind, however they are separated."""
    digits = "".join(c for c in data if c in "0123456789")
    if KINDS[kind] == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    if KINDS[kind] == "phone":
        return 9 <= len(digits) <= 15
    if KINDS[kind] == "ip":
        parts = re.findall("[0-9]+", data)
        return len(parts) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)
    name, sign, host = data.partition("@")
    return bool(sign and re.search("[A-Za-z0-9]", name) and re.search(r"[A-Za-z0-9]\s*\.\s*[A-Za-z0-9]", host))


def learn_tagger(docs: DataFrame, text_col: str = "text", find=pattern_spans, sample_rows: int = 2_000,
                 windows: int = 4_000, steps: int = 150, precision: float = 0.99) -> CharTagger | None:
    """Train on the spans that ``find`` labels in a bounded sample, as they stand and in other spellings.

    The sample holds about ``sample_rows`` of the texts with a digit or @, up to 20 places of each, and at most
    ``windows`` windows.  A fifth of them is held out: the tagger's ``least_margin`` is the smallest at which
    ``precision`` of what it finds there is right.  None if nothing is labelled.
    """
    texts = docs.select(F.col(text_col).alias("text")).where(F.col(text_col).rlike("[0-9@]"))
    share = min(1.0, sample_rows / max(texts.count(), 1))

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rng = np.random.default_rng(5)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                spans = find(text)
                for given, known in [(text, spans), respelled(text, spans, rng)] if spans else [(text, spans)]:
                    regions = sign_regions(given)
                    for n in rng.permutation(len(regions))[:20]:
                        start, end = regions[n][0], min(regions[n][1], regions[n][0] + WINDOW)
                        tags = span_tags(end - start, [(a - start, k, b - start) for a, k, b in known])
                        rows.append((given[start:end], tags.tolist()))
            yield pd.DataFrame(rows, columns=["piece", "tags"])

    rows = texts.sample(fraction=share, seed=13).mapInPandas(label, "piece string, tags array<long>").limit(windows).collect()
    if not any(any(r.tags) for r in rows):
        return None
    learnt, held_out = [r for n, r in enumerate(rows) if n % 5 or len(rows) < 50], [r for n, r in enumerate(rows) if n % 5 == 0]
    x, y = np.full((len(learnt), WINDOW), PAD), np.zeros((len(learnt), WINDOW), np.int64)
    for n, r in enumerate(learnt):
        x[n, :len(r.tags)], y[n, :len(r.tags)] = char_classes(r.piece), r.tags
    tagger = CharTagger(2 * len(KINDS) + 1)
    tagger.train(x, y, steps=steps)
    tagger.least_margin = margin_for(tagger, [(r.piece, r.tags) for r in held_out], precision)
    return tagger


def margin_for(tagger: CharTagger, labelled: list[tuple[str, list[int]]], precision: float) -> float:
    """The smallest margin from which on ``precision`` of the plausible spans found in ``labelled`` texts are right:
    most of their characters have the span's kind.  Infinite if there is none."""
    found = []
    for (text, tags), spans in zip(labelled, scored_spans(tagger, [text for text, _ in labelled])):
        found += [(margin, np.mean([(t + 1) // 2 == k + 1 for t in tags[a:b]]) > 0.5) for margin, (a, k, b) in spans if is_plausible(k, text[a:b])]
    found.sort(reverse=True)
    right = np.cumsum([ok for _, ok in found]) / np.arange(1, len(found) + 1)
    enough = np.flatnonzero(right >= precision)
    return max(0.0, float(found[enough[-1]][0])) if len(enough) else float("inf")


def region_scores(tagger: CharTagger, pieces: list[str]) -> list[np.ndarray]:
    """Tag scores of every character of ``pieces``, from overlapping windows over each.

    A character in two windows gets their mean, weighted by its distance from each window's edge,
    where one direction has seen little.
    """
    cuts = [(n, at) for n, p in enumerate(pieces) for at in range(0, max(len(p) - WINDOW + STEP, 1), STEP)]
    classes = [char_classes(p) for p in pieces]
    scores = [np.zeros((len(p), tagger.n_tags)) for p in pieces]
    shares = [np.zeros((len(p), 1)) for p in pieces]
    weight = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1))[:, None].astype(float)
    for first in range(0, len(cuts), 512):
        part = cuts[first:first + 512]
        x = np.full((WINDOW, len(part)), PAD)
        for column, (n, at) in enumerate(part):
            piece = classes[n][at:at + WINDOW]
            x[:len(piece), column] = piece
        found, _ = tagger.emissions(x)
        for column, (n, at) in enumerate(part):
            size = min(WINDOW, len(classes[n]) - at)
            scores[n][at:at + size] += found[:size, column] * weight[:size]
            shares[n][at:at + size] += weight[:size]
    return [s / w for s, w in zip(scores, shares)]


def tagged_spans(tagger: CharTagger, texts: list[str], least_margin: float | None = None) -> list[list[Span]]:
    """Spans that the tagger sees in each text by at least ``least_margin``, its own if none is given."""
    least = tagger.least_margin if least_margin is None else least_margin
    return [[span for margin, span in spans if margin >= least] for spans in scored_spans(tagger, texts)]


def scored_spans(tagger: CharTagger, texts: list[str]) -> list[list[tuple[float, Span]]]:
    """Spans that the tagger sees in each text, each with its margin: by how much its tags outscore "outside", on
    average over its characters.

    Each region around digits or @ is decoded as one sequence over the reconciled scores of its windows,
    so a span that crosses windows is found whole.
    """
    regions = [(n, a, b) for n, text in enumerate(texts) for a, b in sign_regions(text)]
    regions.sort(key=lambda r: r[2] - r[1])  # alike lengths are decoded together
    out: list[list[tuple[float, Span]]] = [[] for _ in texts]
    first = 0
    while first < len(regions):
        longest = 2 * (regions[first][2] - regions[first][1]) + 16
        last = first + 1
        while (last < len(regions) and last - first < 512 and (size := regions[last][2] - regions[last][1]) <= longest
               and (last - first + 1) * size <= CHARACTERS):
            last += 1
        part = regions[first:last]
        scores = region_scores(tagger, [texts[n][a:b] for n, a, b in part])
        # All end outside of spans, the longest too, so what is decoded together makes no difference.
        padded = np.full((max(map(len, scores)) + 1, len(part), tagger.n_tags), -50.0)
        padded[:, :, 0] = 0
        for column, s in enumerate(scores):
            padded[:len(s), column] = s
        paths = tagger.decode(padded)
        for column, ((n, a, b), s) in enumerate(zip(part, scores)):
            path = paths[:b - a, column]
            edges = np.flatnonzero(np.r_[True, ((path[1:] + 1) // 2 != (path[:-1] + 1) // 2) | (path[1:] % 2 == 1), True])
            for start, end in zip(edges[:-1], edges[1:]):
                tag = path[start]
                if tag:
                    margin = float((s[np.arange(start, end), path[start:end]] - s[start:end, 0]).mean())
                    out[n].append((margin, (a + int(start), int(tag - 1) // 2, a + int(end))))
        first = last
    return out


def with_added(base: list[Span], more: list[Span], text: str, least_length: int = 7) -> list[Span]:
    """``base`` and those of ``more`` that are plausible, long enough and overlap no base span."""
    kept = [s for s in more if s[2] - s[0] >= least_length and is_plausible(s[1], text[s[0]:s[2]])
            and all(s[2] <= a or b <= s[0] for a, _, b in base)]
    return sorted(base + kept)


def spans_of_batch(tagger: CharTagger | None, texts: list[str]) -> Iterator[tuple[list[Span], list[Span]]]:
    """The pattern spans and all spans of each text."""
    for first in range(0, len(texts), TEXTS):
        part = texts[first:first + TEXTS]
        more = tagged_spans(tagger, part) if tagger else [[]] * len(part)
        for text, added in zip(part, more):
            base = pattern_spans(text)
            yield base, with_added(base, added, text) if added else base


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def find_personal_data(docs: DataFrame, tagger: CharTagger | None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Personal data in every whole text, one row per input row.

    Returns the id, the number of pattern spans of each kind (``n_email``, ``n_ip``, ``n_card``,
    ``n_phone``), ``base_spans`` (pattern spans) and ``spans`` (with the tagger's), each
    ``kind:start:end`` in code points, end exclusive, joined by commas in order of start, then kind.

    Null and empty texts have no spans; repeated rows are read each; without a tagger the patterns
    alone decide; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    counts = [f"n_{kind}" for kind in KINDS]

    @F.pandas_udf(", ".join(f"{c} long" for c in counts) + ", base_spans string, spans string")
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        def found_in(batch: pd.Series) -> pd.DataFrame:
            rows = [(*([k for _, k, _ in base].count(n) for n in range(len(KINDS))), listed(base), listed(all_spans))
                    for base, all_spans in spans_of_batch(shared.value, batch.tolist())]
            return pd.DataFrame(rows, columns=[*counts, "base_spans", "spans"])

        return map(found_in, texts)  # holds no batch while the next one is read

    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias(id_col), find(text).alias("_found")).select(id_col, "_found.*")


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in brackets; overlapping spans give one mark."""
    out, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            out += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_personal_data(docs: DataFrame, tagger: CharTagger | None, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced by its kind.

    Null texts stay null and empty ones empty; repeated rows are each redacted; other columns stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    @F.pandas_udf("string")
    def clean(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        def redacted(batch: pd.Series) -> pd.Series:
            given = batch.fillna("").tolist()
            found = [redact(t, spans) for t, (_, spans) in zip(given, spans_of_batch(shared.value, given))]
            return pd.Series(found, dtype=object).where(batch.notna(), None)

        return map(redacted, texts)  # holds no batch while the next one is read

    return docs.withColumn(text_col, clean(text_col))
