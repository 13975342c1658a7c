"""Near duplicates against all pairs of small made-up documents."""

from __future__ import annotations

import random
import re
from itertools import combinations

from pyspark.sql import functions as F

from linework.llm import near_duplicates as steps
from linework.llm.near_duplicates import may_be_similar, near_duplicates, without_near_duplicates

WORDS = [a + b for a in "bdfgklmnprst" for b in ("a", "e", "in", "or", "ul")]


def shingles(text: str | None, size: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def by_all_pairs(rows: list[tuple], size: int, percent: int) -> set[tuple]:
    sets = {i: shingles(t, size) for i, t in rows}
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {(i, len(s), group[i], group[i] == i) for i, s in sets.items()}


def made_up_documents(seed: int) -> list[tuple]:
    rng, texts = random.Random(seed), []
    for _ in range(25):
        words = rng.choices(WORDS, k=rng.choice((1, 3, 8, 40, 200)))
        texts.append(" ".join(words))
        for _ in range(rng.choice((0, 0, 3, 8))):  # a chain of copies, each a little further from the first
            words = list(words)
            for _ in range(rng.randint(0, 1 + len(words) // 60)):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            texts.append(rng.choice((" ", "\n", " \t ")).join(words))
    texts += [None, "", " \x0b\n", "É É É É é", "é é é é é", "one", "ONE", "a b c", "A  B\rC"]
    rng.shuffle(texts)
    return [(10 * i + 3, t) for i, t in enumerate(texts)]


def test_groups_equal_those_of_all_pairs(spark):
    rows = made_up_documents(1)
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, band int, first string")
    for size, percent in ((4, 80), (5, 80)):
        found = near_duplicates(docs.repartition(5), size, percent)
        assert {tuple(r) for r in found.collect()} == by_all_pairs(rows, size, percent)


def test_one_of_each_group_stays(spark):
    rows = made_up_documents(2)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i, _, _, kept in by_all_pairs(rows, 5, 80) if kept}


def test_many_texts_of_one_form_just_short_of_alike(spark):
    """Made-up forms with some words changed: all share buckets, few are alike enough."""
    rng, form, rows = random.Random(4), random.Random(3).choices(WORDS, k=150), []
    for i in range(150):
        words = list(form)
        for at in rng.sample(range(150), rng.randint(1, 9)):
            words[at] = f"w{rng.random()}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in near_duplicates(docs, 4).collect()} == by_all_pairs(rows, 4, 80)


def test_rows_of_one_id_with_other_texts(spark):
    one, two = " ".join(WORDS[:30]), " ".join(WORDS[20:55])
    docs = spark.createDataFrame([(1, one), (5, one), (5, two), (7, two)], "doc_id long, text string")
    assert {tuple(r) for r in near_duplicates(docs).collect()} == {
        (1, 26, 1, True), (5, 26, 1, False), (5, 31, 5, True), (7, 31, 5, False)}
    assert {r.doc_id for r in without_near_duplicates(docs).collect()} == {1, 5}


def test_an_id_with_two_texts_links_no_others(spark):
    one, two = " ".join(WORDS[:40]), " ".join(WORDS[15:58])
    docs = spark.createDataFrame([(1, one), (5, one + " end"), (5, two + " end"), (7, two)], "doc_id long, text string")
    assert {tuple(r) for r in near_duplicates(docs).collect()} == {
        (1, 36, 1, True), (5, 37, 1, False), (5, 40, 5, True), (7, 39, 5, False)}


def test_repeated_rows_missing_ids_and_no_rows(spark):
    text = " ".join(WORDS[:30])
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text), (None, None)], "doc_id long, text string")
    found = sorted((tuple(r) for r in near_duplicates(docs).collect()), key=repr)
    assert found == sorted([(1, 26, 1, True), (1, 26, 1, True), (2, 26, 1, False), (None, 26, None, True),
                            (None, 0, None, True)], key=repr)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_buckets_with_the_same_members_are_compared_once(spark, tmp_path, monkeypatch):
    """Made-up copies that meet in most of the 32 bands, where nothing else does."""
    monkeypatch.setattr(steps, "scratch_path", lambda _, name: str(tmp_path / name))
    words = random.Random(5).choices(WORDS, k=400)
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[2:]))], "doc_id long, text string")
    assert {r.component_id for r in near_duplicates(docs).collect()} == {1}
    assert spark.read.parquet(str(tmp_path / "near-duplicates/shared")).count() > 5
    assert spark.read.parquet(str(tmp_path / "near-duplicates/buckets")).count() == 2


def test_pairs_are_tested_by_compiled_code(spark):
    """The JVM only interprets methods of more than 8000 bytes, which is many times slower."""
    rows = spark.range(5).select("id", F.array_repeat("id", 24).alias("a"), F.array_repeat(F.col("id") + 1, 24).alias("b"))
    alike = rows.where(may_be_similar(F.col("a"), F.col("id"), F.col("b"), F.col("id"), 80))
    parts = alike._jdf.queryExecution().debug().codegenToSeq()
    assert 0 < max(parts.apply(n)._3().maxMethodCodeSize() for n in range(parts.size())) <= 8000
