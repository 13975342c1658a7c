"""Repeated-text removal against a plain comparison of all 50-byte strings."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from linework.llm import repeated_text
from linework.llm.repeated_text import remove_repeated_text


def by_plain_comparison(rows: list[tuple], length: int = 50) -> dict:
    texts = {i: (t or "").encode() for i, t in rows}
    earliest: dict[bytes, int] = {}
    for i in sorted(texts):
        for at in range(len(texts[i]) - length + 1):
            earliest.setdefault(texts[i][at:at + length], i)
    out = {}
    for i, data in texts.items():
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            if earliest[data[at:at + length]] < i:
                gone[at:at + length] = b"\1" * length
        runs = sum(g and (at == 0 or not gone[at - 1]) for at, g in enumerate(gone))
        out[i] = (len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g))
    return out


def test_removed_bytes_equal_those_of_a_plain_comparison(spark):
    rng = random.Random(4)
    passages = ["".join(rng.choices("abcdé \n", k=rng.choice((30, 49, 50, 51, 90, 400)))) for _ in range(12)]
    texts = ["".join(rng.choice(passages)[rng.choice((0, 0, 1, 7)):] if rng.random() < 0.7
                     else "".join(rng.choices("xyzö ", k=rng.randint(1, 80))) for _ in range(rng.randint(0, 12)))
             for _ in range(60)]
    texts += [None, "", "short", "ab" * 400, "b" + "ab" * 300, "q" * 700, "q" * 60, "q" * 50, "q" * 49, passages[-1]]
    rng.shuffle(texts)
    rows = [(7 * i - 50, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id int, text string, start int, uid string")
    found = {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in remove_repeated_text(docs.repartition(6)).collect()}
    assert found == by_plain_comparison(rows)


def test_repeated_rows_missing_ids_and_no_rows(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=120))
    docs = spark.createDataFrame([(5, text), (5, text), (None, text), (9, "_" + text)], "doc_id long, text string")
    found = sorted((str(r.doc_id), r.n_removed, bytes(r.kept)) for r in remove_repeated_text(docs).collect())
    assert found == [("5", 0, text.encode()), ("5", 0, text.encode()), ("9", 120, b"_"), ("None", 120, b"")]
    assert remove_repeated_text(docs.limit(0)).count() == 0


def test_one_string_before_much_other_text(spark, monkeypatch):
    """A made-up header stands in most documents, followed by texts of which some agree."""
    monkeypatch.setattr(repeated_text, "BATCH", 500)
    rng = random.Random(6)
    tails = ["".join(rng.choices("abcdefgh", k=60)) for _ in range(9)]
    rows = [(i, "".join(rng.choices("xyz", k=rng.randint(0, 9))) + "== header of all texts ==" + rng.choice(tails)[:rng.randint(20, 60)])
            for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in remove_repeated_text(docs.repartition(7)).collect()}
    assert found == by_plain_comparison(rows)


def test_copies_of_one_passage_are_spread_over_all_parts(spark):
    rows = [(i, i, "one line that stands in all of these made-up documents " * 2) for i in range(400)]
    texts = spark.createDataFrame(rows, "doc long, uid int, text string").withColumn("uid", F.lit(7)).coalesce(1)
    sizes = [r.n for r in repeated_text._anchor_blocks(texts, 50, 8).where("settled").groupBy("part")
             .agg(F.sum(F.octet_length("doc")).alias("n")).collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * min(sizes)


def test_a_task_holds_little_of_its_texts_at_once(spark):
    """12 MB of made-up text in one task leave it in blocks of a few MB."""
    texts = spark.range(0, 24000, 1, 1).select(F.col("id").alias("doc"), F.lit(7).alias("uid"), F.concat(
        *[F.sha2(F.concat("id", F.lit(f"-{n}")).cast("binary"), 512) for n in range(4)]).alias("text"))
    sizes = repeated_text._anchor_blocks(texts, 50, 1).select(sum(F.octet_length(k) for k in repeated_text.FIELDS).alias("n"))
    assert sizes.agg(F.max("n")).first()[0] < 12 << 20
