"""Nearest codes against all distances, languages by held-out accuracy, benchmark leaks by planted items."""

from __future__ import annotations

import random

import numpy as np

from linework.llm.decontamination import find_leaks, without_leaks
from linework.llm.hamming import nearest_codes
from linework.llm.language import _most_frequent, identify_language, keep_identified, learn_languages


def test_nearest_codes_equal_those_of_all_distances(spark):
    rng = np.random.default_rng(3)
    base = np.round(rng.normal(size=(40, 70)), 3)
    vectors = np.repeat(base, 12, axis=0) + rng.normal(scale=0.5, size=(480, 70))
    vectors[7] = vectors[5]  # a tie
    rows = [(int(i), v.tolist(), "x") for i, v in enumerate(vectors)] + [(900, None, "x"), (901, [], "x"), (902, [None, 1.0], "x"), (None, [1.0], "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, distance string").repartition(4)
    codes = {i: np.array([*[x is not None and x > 0 for x in v], *[False] * (70 - len(v))]) for i, v, _ in rows if v is not None and i is not None}
    found = nearest_codes(df, df.where("vec_id % 50 = 0 or vec_id > 800"), k=9).collect()
    expect = set()
    for q in (i for i in codes if i % 50 == 0 or i > 800):
        ranked = sorted((int((codes[q] ^ c).sum()), i) for i, c in codes.items())[:9]
        expect |= {(q, n + 1, i, d) for n, (d, i) in enumerate(ranked)}
    assert {tuple(r) for r in found} == expect and len(found) == len(expect)
    assert nearest_codes(df.limit(0), df).count() == 0


# Three invented languages with words of their own.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "er"], "cc": ["que", "ción", "ja", "los"]}


def sentence(lang: str, rng: random.Random) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(12)).capitalize() + "."


def test_languages_of_unseen_texts(spark):
    rng = random.Random(5)
    known = [(n, sentence(lang, rng), lang) for n in range(80) for lang in SYLLABLES] + [(900, None, "aa"), (901, "kalo", None)]
    model = learn_languages(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    fresh = [(n, sentence(lang, rng), lang) for n in range(60) for lang in SYLLABLES]
    odd = [(1000, None, "aa"), (1001, "", None), (1002, "12 34 ___ !", "bb"), (1003, "kalomi " * 100_000, None)]
    docs = spark.createDataFrame([(*r, 0) for r in fresh + odd], "doc_id long, text string, lang string, score int")
    rows = identify_language(docs, model).select("doc_id", "lang", "language.*").collect() if "score" not in docs.columns else \
        identify_language(docs.drop("score"), model).select("doc_id", "lang", "language.*").collect()
    assert sum(r.lang == r.lang_pred for r in rows if r.doc_id < 900) >= 0.95 * len(fresh)
    assert {(r.doc_id, r.lang_pred) for r in rows if r.doc_id >= 1000} == {(1000, "und"), (1001, "und"), (1002, "und"), (1003, "aa")}
    assert all(0 <= r.score <= 1 for r in rows)
    kept = keep_identified(docs, model)
    assert kept.columns == docs.columns
    ids = {r.doc_id: r.lang for r in kept.collect()}
    assert ids[1003] == "aa" and not {1000, 1001, 1002} & ids.keys() and len(ids) >= 55
    empty = learn_languages(docs.limit(0))
    assert {r.p for r in identify_language(docs, empty).selectExpr("language.lang_pred p").collect()} == {"und"}


def test_kept_rows_keep_columns_of_any_name(spark):
    model = learn_languages(spark.createDataFrame([("kalo mi", "aa"), ("bren dor", "bb")], "text string, lang string"))
    docs = spark.createDataFrame([("kalo", None, 1, 2, 3), ("bren", "zz", 4, 5, 6), ("12", "aa", 7, 8, 9)],
                                 "text string, lang string, _found int, row int, found int")
    kept = keep_identified(docs, model)
    assert kept.schema.simpleString() == docs.schema.simpleString()
    assert sorted(map(tuple, kept.collect())) == [("bren", "zz", 4, 5, 6), ("kalo", "aa", 1, 2, 3)]


def test_most_frequent_terms_equal_those_of_a_full_sort(spark):
    rng = random.Random(3)
    counts = [(lang, f"t{n}", rng.randrange(1, 9)) for lang in ("aa", "bb") for n in range(300)] + [("cc", "x", 1)]
    found = _most_frequent(spark.createDataFrame(counts, "lang string, term string, n long"), 40).collect()
    expected = [r for lang in ("aa", "bb", "cc")
                for r in sorted((c for c in counts if c[0] == lang), key=lambda c: (-c[2], c[1]))[:40]]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_rare_languages_are_learnt(spark):
    rng = random.Random(8)
    known = [(sentence("aa", rng), "aa") for _ in range(3000)] + [(sentence(lang, rng), lang) for lang in ("bb", "cc") for _ in range(12)]
    model = learn_languages(spark.createDataFrame(known, "text string, lang string"), rows_per_language=40)
    assert model.languages == ["aa", "bb", "cc"]
    fresh = spark.createDataFrame([(sentence(lang, rng), lang) for lang in SYLLABLES for _ in range(30)], "text string, lang string")
    right = [r.lang == r.p for r in identify_language(fresh, model).selectExpr("lang", "language.lang_pred p").collect()]
    assert sum(right) >= 0.9 * len(right)


ITEM = "A train leaves the old station at 9 and travels 120 miles before Alice meets her brother near the river bank. How many hours pass?"


def test_items_with_other_values_are_found(spark):
    again = ITEM.replace("120", "75").replace("9", "14").replace("Alice", "Robert").replace("miles", "km")
    mixed = " ".join(f"{ITEM.replace('120', str(n)).replace('9', str(n + 1))}" for n in range(3))
    clean = "The old man leaves the house at 9 and walks to the river before lunch with 120 others, as he does on all days of the week."
    texts = {1: f"Intro words. {ITEM} Some more.", 2: f"intro\n{again} end", 3: clean, 4: None, 5: "", 6: ITEM.upper().lower(), 7: mixed,
             8: "filler text here " * 30_000 + ITEM, 9: "9 9 9 9 9 9 9 9 9 9"}
    items = spark.createDataFrame([(1, ITEM), (1, ITEM), (2, None), (3, "too short"), (4, "1 2 3 4 5 6 7"), (None, ITEM)],
                                  "item_id long, text string")
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(1, texts[1], "x"), (None, ITEM, "x")],
                                 "doc_id long, text string, item_id string")
    found = {(r.doc_id, r.item_id): r.same_values for r in find_leaks(docs, items).collect()}
    assert found[1, 1] and found[8, 1] and not found[2, 1] and not found[7, 1]
    assert {d for d, _ in found} >= {1, 2, 7, 8} and not {d for d, _ in found} & {3, 4, 5, 9}
    left = without_leaks(docs, items)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {None, *texts} - {d for d, _ in found}
    assert find_leaks(docs.limit(0), items).count() == 0 and find_leaks(docs, items.limit(0)).count() == 0


def test_each_copy_of_an_item_is_compared_by_itself(spark):
    apples = "Then Anna has 3 apples and Ben has 5 apples and Carl has 7 apples"
    other = ITEM.replace("120", "75").replace("9", "14").replace("Alice", "Robert")
    edited = ITEM.replace("the old station", "the very old station")
    texts = {1: f"{other} {ITEM}", 2: apples, 3: f"{other} Some words between. {edited} {other}", 4: f"{other} {other.replace('75', '80')}"}
    items = spark.createDataFrame([(1, ITEM), (2, apples)], "item_id long, text string")
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r.same_values for r in find_leaks(docs, items).collect()}
    assert found == {(1, 1): True, (2, 2): True, (3, 1): True, (4, 1): False}


def test_names_are_found_in_any_case_and_spacing(spark):
    names = "At noon Anna gives Ben 3 apples, then Carl and Dora take 7 of these apples home before dinner is served"
    other = names.replace("Anna", "Emma").replace("Carl", "Paul").replace("3", "4")
    texts = {1: names.lower(), 2: names.replace(" ", "  "), 3: names.replace(" ", "\n"), 4: other.replace(" ", "\u00a0 "), 5: other,
             6: names.lower().replace("3", "5")}
    items = spark.createDataFrame([(1, names)], "item_id long, text string")
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.same_values for r in find_leaks(docs, items).collect()}
    assert found == {1: True, 2: True, 3: True, 4: False, 5: False, 6: False}


def test_short_items_and_scripts_without_spaces(spark):
    sums = "Compute 12 + 35 * 7 - 4, then 18 / 3 + 9."
    apples = "小明有三个苹果，小红又给了他五个苹果，请问他现在一共有多少个苹果？"
    items = spark.createDataFrame([(1, "What is 12 + 35?"), (2, sums), (3, apples), (4, "?!"), (5, None)], "item_id long, text string")
    texts = {1: "Question: what is 12 + 35? Answer it.", 2: f"First. {sums} Last.", 3: f"问题：{apples}谢谢", 4: "What is 12 + 36?",
             5: sums.replace("9", "8"), 6: "What is it? 12 + 35", 7: None, 8: "小明有三个苹果。"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = sorted(tuple(r) for r in find_leaks(docs, items).select("doc_id", "item_id", "same_values").collect())
    assert found == [(1, 1, True), (2, 2, True), (3, 3, True)]
