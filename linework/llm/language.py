"""Language identification by known words, backing off to ever shorter character n-grams."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 4
PART = 20_000  # words scored at a time
UNKNOWN = "und"
RANKING_PARTS = 32


@dataclass
class LanguageModel:
    """Per-language log frequencies of words and character n-grams, ``(languages,)`` each."""

    languages: list[str]
    words: dict[str, np.ndarray]
    grams: dict[str, np.ndarray]


def _log_frequencies(rows, languages: list[str]) -> dict[str, np.ndarray]:
    """Smoothed log share of each term in each language, centred so that only differences count."""
    counts = defaultdict(lambda: np.full(len(languages), 0.5))
    for r in rows:
        counts[r.term][languages.index(r.lang)] += r.n
    total = sum(counts.values(), np.zeros(len(languages)))
    return {t: (v := np.log(c / total)) - v.max() for t, c in counts.items()}


def _most_frequent(counts: DataFrame, terms: int) -> DataFrame:
    """The ``terms`` most frequent terms of each language; of equal counts the alphabetically first.

    They are first sought in each of ``RANKING_PARTS`` parts of a language's terms, so the task that ranks
    a whole language sees at most ``terms`` from each part.
    """
    parted = counts.withColumn("part", F.crc32(F.col("term").cast("binary")) % RANKING_PARTS)
    for group in (["lang", "part"], ["lang"]):
        most = Window.partitionBy(*group).orderBy(F.desc("n"), "term")
        parted = parted.withColumn("rank", F.row_number().over(most)).where(F.col("rank") <= terms)
    return parted.select("lang", "term", "n")


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    rows_per_language: int = 4_000, terms: int = 20_000) -> LanguageModel:
    """Fit on about ``rows_per_language`` random rows of each language, all if it has fewer.

    Rare languages are thus learnt from as many rows as the table allows.  Rows without text or language are left out.
    Words are counted per language and row-sampled text, then n-grams over the counted words; each
    language keeps its ``terms`` most frequent words and as many n-grams, so the model that goes to
    the workers is bounded by the number of languages.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")) \
        .where("text is not null and lang is not null")
    shares = {r.lang: min(1.0, rows_per_language / r["count"]) for r in rows.groupBy("lang").count().collect()}
    rows = rows.sampleBy("lang", shares, seed=5)
    words = (rows.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("term"))
             .groupBy("lang", "term").agg(F.count(F.lit(1)).alias("n")).persist())
    # ^word$ in pieces of 1 to LONGEST_GRAM characters
    padded = F.concat(F.lit("^"), F.col("term"), F.lit("$"))
    pieces = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(LONGEST_GRAM)), lambda size: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(padded) - size + 1, F.lit(1))),
        lambda at: F.substring(padded, at, size))))
    grams = words.select("lang", "n", F.explode(pieces).alias("term")).groupBy("lang", "term").agg(F.sum("n").alias("n"))
    by_word, by_gram = _most_frequent(words, terms).collect(), _most_frequent(grams, terms).collect()
    words.unpersist()
    languages = sorted({r.lang for r in by_word})
    return LanguageModel(languages, _log_frequencies(by_word, languages), _log_frequencies(by_gram, languages))


class WordScores(dict):
    """Word -> row of ``matrix``; a word met for the first time is scored by its n-grams and kept until
    ``most`` such words are there."""

    def __init__(self, model: LanguageModel, most: int = 150_000):
        super().__init__()
        self.model, self.most = model, most
        self.matrix = np.zeros((len(model.words) + most + 1, len(model.languages)), np.float32)
        self._reset()

    def _reset(self) -> None:
        self.clear()
        for row, (word, scores) in enumerate(self.model.words.items()):
            self[word], self.matrix[row] = row, scores

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        self.matrix[row] = self.backoff(word)
        return row

    def backoff(self, word: str) -> np.ndarray:
        """The mean over the word's longest n-grams of which the model knows any; zeros if none."""
        padded = f"^{word}$"
        for size in range(min(LONGEST_GRAM, len(padded)), 0, -1):
            known = [s for at in range(len(padded) - size + 1)
                     if (s := self.model.grams.get(padded[at:at + size])) is not None]
            if known:
                return np.mean(known, axis=0)
        return np.zeros(len(self.model.languages))

    def predict(self, text: str) -> tuple[str, float]:
        words = WORD.findall(text.lower())
        if not self.model.languages or not any(c.isalpha() for w in words for c in w):
            return UNKNOWN, 0.0
        total = np.zeros(len(self.model.languages))
        for at in range(0, len(words), PART):
            if len(self) + PART > len(self.matrix):
                self._reset()
            part = words[at:at + PART]
            rows = np.fromiter(map(self.__getitem__, part), np.int64, len(part))
            total += self.matrix[rows].sum(axis=0, dtype=np.float64)
        odds = np.exp(total - total.max())
        best = int(total.argmax())
        return self.model.languages[best], float(odds[best] / odds.sum())


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                      name: str = "language") -> DataFrame:
    """``docs`` with a struct column ``name`` of ``lang_pred`` and ``score`` (0 to 1).

    A text's score per language is the sum over its words; ``score`` is the best language's share.
    Null, empty and letterless texts are ``und`` with score 0, as is every text under a model without
    languages; of tied languages the alphabetically first wins.  Only the text decides.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = WordScores(shared.value)
        for batch in texts:
            yield pd.DataFrame([scores.predict(t) for t in batch], columns=["lang_pred", "score"])

    # "Nondeterministic" keeps Spark from predicting a second time for a filter on the result.
    return docs.withColumn(name, predict.asNondeterministic()(F.coalesce(F.col(text_col), F.lit(""))))


def keep_identified(docs: DataFrame, model: LanguageModel, least_score: float = 0.5,
                    text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose language is recognised with at least ``least_score``.

    A missing language is filled in; a given one stays as it is.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text_col).alias("text"))
    found = identify_language(rows, model, "text", "found")
    kept = found.where((F.col("found.lang_pred") != UNKNOWN) & (F.col("found.score") >= least_score))
    given = {c: F.col("row").getField(c) for c in docs.columns}
    given[lang_col] = F.coalesce(given[lang_col], F.col("found.lang_pred"))
    return kept.select(*[column.alias(c) for c, column in given.items()])
