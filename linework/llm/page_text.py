"""The main text of web pages, by a linear-chain conditional random field over their blocks."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .html_blocks import Block, page_blocks
from .page_layouts import labelled_pages

#: Pages to learn from: the most that are taken of a table, their greatest length, and how many are made of their texts.
SAMPLE, LONGEST, MADE = 200, 50_000, 600


def _shape(b: Block) -> list[str]:
    words = b.text.count(" ") + 1
    size = min(8, words.bit_length())
    end = b.text[-1]
    found = [f"words {size}", f"linked {math.ceil(3 * b.linked)}", f"tag {b.tag}", f"{b.tag} {size}",
             f"linked {b.linked > 0.5} {size}", "ends as a sentence" if end in ".!?…:\"”»。" else "ends openly"]
    if words <= 12:
        found += ["says " + w.strip(".,:!?").lower() for w in b.text.split()]
    if "©" in b.text or "(c)" in b.text:
        found.append("copyright")
    return found


def features(blocks: list[Block]) -> list[list[str]]:
    """What speaks for or against each block: its text's form, the elements around it, its neighbours' sizes."""
    sizes = ["none", *(str(min(8, (b.text.count(" ") + 1).bit_length())) for b in blocks), "none"]
    return [["any", *_shape(b), f"after {sizes[at]}", f"before {sizes[at + 2]}"] for at, b in enumerate(blocks)]


class PageModel:
    """Weights for a block being article, and for two neighbours' labels, apart or in one region of the page."""

    def __init__(self, weights: dict[str, float], moves: np.ndarray):
        self.weights, self.moves = weights, moves.tolist()

    def scores(self, blocks: list[Block]) -> list[float]:
        weigh, around = self.weights.get, {b.path: 0.0 for b in blocks}
        for path in around:
            around[path] = sum(weigh(name, 0.0) for name in path)
        return [around[b.path] + sum(weigh(f, 0.0) for f in found) for b, found in zip(blocks, features(blocks))]

    def article(self, blocks: list[Block]) -> list[bool]:
        """The most likely labels of a page's blocks together (Viterbi)."""
        no, yes, back, region = 0.0, 0.0, [], None
        for b, score in zip(blocks, self.scores(blocks)):
            (nn, ny), (yn, yy) = self.moves[b.region == region] if back else ((0.0, 0.0), (0.0, 0.0))
            back.append((yes + yn > no + nn, yes + yy > no + ny))
            no, yes, region = max(no + nn, yes + yn), max(no + ny, yes + yy) + score, b.region
        labels, label = [], yes > no
        for came in reversed(back):
            labels.append(label)
            label = came[label]
        return labels[::-1]


def train(pages: list[tuple[list[Block], list[bool]]], rounds: int = 6, rate: float = 0.3, decay: float = 1e-4) -> PageModel:
    """Weights that make the labels of ``pages`` most likely, by stochastic gradients with a rate for each weight."""
    index: dict[str, int] = {}
    data = []
    for blocks, labels in pages:
        rows = [[index.setdefault(f, len(index)) for f in (*b.path, *found)] for b, found in zip(blocks, features(blocks))]
        if rows:
            same = [a.region == b.region for a, b in zip(blocks, blocks[1:])]
            data.append((np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.array(labels, float), same))
    weights, moves = np.zeros(len(index)), np.zeros((2, 2, 2))
    seen, seen_moves = np.full(len(index), 1e-6), np.full((2, 2, 2), 1e-6)
    for at in np.random.default_rng(0).permuted(np.tile(np.arange(len(data)), (rounds, 1)), axis=1).ravel():
        ids, rows, labels, same = data[at]
        score = np.bincount(rows, weights[ids], len(labels))
        chance, pairs = _marginals(score.tolist(), moves.tolist(), same)
        slope = (labels - chance)[rows]
        step = np.bincount(ids, slope, len(index)) - decay * weights
        seen += step ** 2
        weights += rate * step / np.sqrt(seen)
        for k, (a, b) in zip(same, zip(labels.astype(int), labels[1:].astype(int))):
            pairs[int(k), a, b] -= 1
        seen_moves += pairs ** 2
        moves -= rate * pairs / np.sqrt(seen_moves)
    return PageModel({f: float(weights[i]) for f, i in index.items() if abs(weights[i]) > 1e-3}, moves)


def _marginals(score: list[float], moves: list, same: list[bool]) -> tuple[np.ndarray, np.ndarray]:
    """The chance of each block to be article, and the expected number of each move (forward-backward)."""
    up = [(1.0, math.exp(min(30.0, max(-30.0, s)))) for s in score]
    step = [[[math.exp(x) for x in row] for row in m] for m in moves]
    ahead = [(up[0][0] / sum(up[0]), up[0][1] / sum(up[0]))]
    for (n, y), k in zip(up[1:], same):
        m, (a, b) = step[k], ahead[-1]
        no, yes = n * (a * m[0][0] + b * m[1][0]), y * (a * m[0][1] + b * m[1][1])
        ahead.append((no / (no + yes), yes / (no + yes)))
    back, expected, chance = (1.0, 1.0), np.zeros((2, 2, 2)), [ahead[-1][1]]
    for at in range(len(score) - 2, -1, -1):
        m, (n, y) = step[same[at]], up[at + 1]
        to = (n * back[0], y * back[1])
        joint = [[ahead[at][i] * m[i][j] * to[j] for j in (0, 1)] for i in (0, 1)]
        whole = sum(map(sum, joint))
        expected[int(same[at])] += np.array(joint) / whole
        chance.append(sum(joint[1]) / whole)
        back = (m[0][0] * to[0] + m[0][1] * to[1], m[1][0] * to[0] + m[1][1] * to[1])
        back = (back[0] / sum(back), back[1] / sum(back))
    return np.array(chance[::-1]), expected


def learn_pages(pages: DataFrame, html_col: str = "html", sample: int = SAMPLE, made: int = MADE) -> PageModel:
    """A model learnt from up to ``sample`` pages of the table, chosen by a hash of their text, that are no longer
    than :data:`LONGEST`, and from ``made`` pages laid out with their texts."""
    # About twice the sample passes the hash, so few pages leave their tasks however many there are.
    share = min(1.0, 2 * sample / max(1, pages.count()))
    number = F.xxhash64("html")
    rows = pages.select(F.col(html_col).alias("html")) \
        .where((F.length("html") <= LONGEST) & (number <= F.lit(int((share - 0.5) * 2.0 ** 64) if share < 1 else 2 ** 63 - 1))) \
        .orderBy(number).limit(sample).collect()
    return train(labelled_pages([r.html for r in rows], made))


def extract_text(pages: DataFrame, model: PageModel, html_col: str = "html") -> DataFrame:
    """``pages`` with ``main``: the article's ``text``, its blocks joined by an empty line, and ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms and readers' comments are left out.  Whole pages
    are read.  Null and empty pages and those without an article have an empty text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("text string, n_chars long")
    def main_text(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for html in batch:
                blocks = page_blocks(html or "")
                texts.append("\n\n".join(b.text for b, keep in zip(blocks, shared.value.article(blocks)) if keep))
            yield pd.DataFrame({"text": texts, "n_chars": [len(t) for t in texts]})

    return pages.withColumn("main", main_text(html_col))
