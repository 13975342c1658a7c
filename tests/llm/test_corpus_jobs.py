"""The corpus jobs and the pipeline over small tables of made-up texts, through the same entry points as in use."""

from __future__ import annotations

import os
import random
import re
from hashlib import sha256
from zlib import crc32

import pytest

import corpus_pipeline
from linework.llm import queries

WORDS = {"en": "the river was under a bright window and they carried it after many small houses".split(),
         "de": "der fluss war unter einem hellen fenster und sie trugen es nach vielen kleinen häusern".split()}
ITEM = "Anna has 12 apples and buys 7 more apples at the market on Monday, how many apples does Anna have in all?"


def prose(rng: random.Random, lang: str, n: int) -> str:
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(("", "", str(rng.choice("abcdefgh")))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(1)
    rows = [(i, prose(rng, lang, rng.randint(20, 120)), lang) for i in range(160) for lang in [rng.choice(("en", "de"))]]
    copied = next(t for i, t, _ in rows if i == 3)
    rows += [(200, copied, "en"), (201, copied + " end", None), (202, prose(rng, "en", 40) + " " + ITEM + " " + prose(rng, "en", 40), "en"),
             (203, prose(rng, "en", 30) + " write to jo@example.org " + prose(rng, "en", 30), "en"),
             (204, None, "en"), (205, "", "de"), (206, "12 34", None), (207, prose(rng, "de", 3000), "de")]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(*r, "web", len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long") \
        .repartition(3).write.parquet(root + "/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(root + "/benchmark.parquet")
    return root, {i: (t, lang) for i, t, lang in rows}


def test_pipeline_takes_out_what_each_stage_is_for(spark, folder):
    root, docs = folder
    pieces = corpus_pipeline.run(spark, root).collect()
    left = {r.doc_id for r in pieces}
    assert not left & {200, 201, 202, 204, 205, 206}  # copies, a leak, and texts without a language
    assert {i for i in docs if i < 160} | {203, 207} <= left
    by_sequence: dict = {}
    for r in pieces:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for placed in by_sequence.values():
        ends = [0] + [a + n for a, n in sorted(placed)]
        assert [a for a, _ in sorted(placed)] == ends[:-1] and ends[-1] <= 2048
    assert len(corpus_pipeline.STAGES) == 5


def test_each_stage_keeps_the_columns(spark, folder):
    root, _ = folder
    docs = spark.read.parquet(root + "/documents.parquet")
    redacted = corpus_pipeline.redact_personal_data(spark, docs, root)
    assert redacted.columns == docs.columns
    text = redacted.where("doc_id = 203").first().text
    assert "jo@example.org" not in text and "[EMAIL]" in text
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), root).columns == docs.columns


def test_languages_are_learnt_without_the_documents_held_out(spark, folder):
    root, docs = folder
    found = {r.doc_id: r for r in queries.document_languages(spark, root).collect()}
    assert {i: r.held_out for i, r in found.items()} == {i: crc32(str(i).encode()) % 4 == 2 for i in docs}
    assert all(found[i].lang_pred == "und" for i in (204, 205, 206))
    judged = [(found[i].lang_pred, lang) for i, (_, lang) in docs.items() if i < 160 and found[i].held_out]
    assert len(judged) > 20 and sum(a == b for a, b in judged) >= 0.95 * len(judged)


def test_digests_and_counts_of_registered_jobs(spark, folder):
    root, docs = folder
    personal = {r.doc_id: r for r in queries.personal_data(spark, root).collect()}
    at = re.search("jo@example.org", docs[203][0])
    listed = f"email:{at.start()}:{at.end()}"
    assert (personal[203].n_email, personal[203].spans) == (1, listed)
    assert personal[203].base_sha256 == sha256(listed.encode()).hexdigest() and personal[204].base_sha256 == sha256(b"").hexdigest()
    left = {r.doc_id: r for r in queries.documents_without_repeats(spark, root).collect()}
    assert left[200].n_removed == left[200].n_bytes and left[200].kept_sha256 == sha256(b"").hexdigest()
    assert left[3].n_removed == 0 and left[3].kept_sha256 == sha256(docs[3][0].encode()).hexdigest()
    groups = {r.doc_id: r.component_id for r in queries.near_duplicate_documents(spark, root).collect()}
    assert groups[200] == groups[201] == 3 and groups[204] == 204
    assert 202 in {r.doc_id for r in queries.benchmark_leaks(spark, root).collect()}
    counts = {r.doc_id: r for r in queries.document_token_counts(spark, root).collect()}
    assert counts[204].n_tokens == 0 and counts[207].over_limit and not counts[203].over_limit
