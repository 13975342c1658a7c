"""Counts of filter orders against applying the filters to made-up documents one after another."""

from __future__ import annotations

import random
import re
from itertools import permutations

from linework.llm.filter_audit import audit_filters

COLUMNS = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def fails(rows: list[tuple]) -> dict[int, set]:
    first: dict[str, int] = {}
    for i, text, _ in sorted(rows, key=lambda r: r[0]):
        first.setdefault(text or "", i)
    out = {}
    for i, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": first[text] < i}
        out[i] = {name for name, failed in tests.items() if failed}
    return out


def by_applying_each(rows: list[tuple], labels: dict[int, tuple]) -> set[tuple]:
    failed, out = fails(rows), []
    for part in {p or "" for _, _, p in rows}:
        ids = [i for i, _, p in rows if (p or "") == part]
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, name in enumerate(order, 1):
                all_failed = {i for i in ids if name in failed[i]}
                gone = left & all_failed
                left -= gone
                out.append((part, "".join(order), step, len(left), len(gone), len(all_failed - gone),
                            sum(failed[i] == {name} for i in ids), sum(labels.get(i, (0, 0))[0] == 1 for i in gone),
                            sum(labels.get(i, (0, 0))[1] == 1 for i in gone)))
    shapley = {}
    for row in out:
        key = row[0], row[1][row[2] - 1]
        shapley[key] = shapley.get(key, 0) + row[4]
    return {(*row, shapley[row[0], row[1][row[2] - 1]]) for row in out}


def test_counts_equal_those_of_applying_each_order(spark):
    rng, texts = random.Random(1), []
    for _ in range(60):
        words = [rng.choice("ab") + str(rng.randrange(rng.choice((60, 4000)))) for _ in range(rng.choice((3, 99, 100, 140)))]
        text = rng.choice((" ", "\n", "\t ")).join(words)
        texts.append(rng.choice((text, text.upper(), text + " 5 %", text + " É")))
    texts += rng.choices(texts, k=30) + [None, "", " \x0b", "A", "#"]
    rows = [(5 * i, text, rng.choice(("de", "fr", None, ""))) for i, text in enumerate(texts)]
    labels = {i: (rng.choice((0, 1, None)), rng.choice((0, 1, None))) for i in rng.sample(range(600), 200)}
    docs = spark.createDataFrame([(*r, "x", 7) for r in rows], "doc_id long, text string, lang string, cells string, mask int")
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()] * 2, "doc_id long, quality int, toxic int")
    found = audit_filters(docs.repartition(5), marks).select(COLUMNS).collect()
    assert len(found) == 3 * 120 * 5
    assert {tuple(r) for r in found} == by_applying_each(rows, labels)


def test_repeated_rows_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (2, "a", "x"), (None, "a", "x")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    first = audit_filters(docs, labels).where("filter_order = 'EABCD' and step = 1").select("kept", "removed").collect()
    assert [tuple(r) for r in first] == [(3, 1)]
    assert audit_filters(docs.limit(0), labels).count() == 0
