"""Personal data and secrets: spans found by form equal those of the plain patterns, and what is added.

All names, numbers, keys and passwords here are made up for the tests.
"""

from __future__ import annotations

import re
import tracemalloc

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from linework.llm import pii, secrets
from linework.llm.tagger import CharTagger

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_personal_data(text: str) -> list:
    tests = {EMAIL: lambda m: True, IP: lambda m: all(int(p) <= 255 for p in m[0].split(".")),
             CARD: lambda m: 12 <= len(digits_of(m[0])) <= 19 and passes_luhn(digits_of(m[0])),
             PHONE: lambda m: 9 <= len(digits_of(m[0])) <= 15}
    return sorted((m.start(), kind, m.end()) for kind, (form, right) in enumerate(tests.items())
                  for m in re.finditer(form, text) if right(m))


def plain_secrets(text: str) -> list:
    tests = {"(?i:(?a:" + ASSIGN + "))": lambda m: len(m[2]) >= 12, r"AKIA[A-Z0-9]+": lambda m: len(m[0]) >= 18,
             r"[0-9a-f]+": lambda m: len(m[0]) >= 16}
    return sorted((m.start(), kind, m.end()) for kind, (form, right) in enumerate(tests.items())
                  for m in re.finditer(form, text) if right(m))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["a", "Z@", "@", "b.c", ".", "-", "1", "25", "255", "256", "+4", " ", "(0) ", "é", "4111 1111 ",
                                 "1111 1111", "0000000000", "\n", "x@y.z", "١"]), max_size=14).map("".join))
def test_personal_data_by_form(text):
    assert pii.pattern_spans(text) == plain_personal_data(text)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["password", "Token", "api_key", "APIKEY", "secret", "=", ": ", " ", "\"", "AKIA", "akia", "Q7Q7Q7Q7",
                                 "0123456789abcdef", "f0f0", "x/y+z", "İ", "ſecret", "toKen", "\n"]), max_size=10).map("".join))
def test_secrets_by_form(text):
    found = [s for s in secrets.secret_spans(text, secrets.keyword_automaton()) if s[1] < 3]
    assert found == plain_secrets(text)


def test_checksummed_tokens(spark):
    body = "Zq3vT8kLm2Xc9RbN5yHs7WdF1gJp4K"
    good, bad = f"ghp_{body}{secrets.checksum62(body)}", f"ghp_{body}000000"
    rows = [(1, f"é {good}."), (2, f"é {bad}."), (2, f"é {bad}."), (3, None), (4, ""), (None, "token=abcdefabcdef12")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, spans string")
    found = sorted((str(r.doc_id), r.n_assign, r.n_access, r.n_hex, r.n_checked, r.base_spans, r.spans)
                   for r in secrets.find_secrets(docs).collect())
    assert found == [("1", 0, 0, 0, 1, "", "github:2:42"), ("2", 0, 0, 0, 0, "", ""), ("2", 0, 0, 0, 0, "", ""),
                     ("3", 0, 0, 0, 0, "", ""), ("4", 0, 0, 0, 0, "", ""),
                     ("None", 1, 0, 0, 0, "assign:0:20", "assign:0:20")]
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def sentences(n: int, seed: int) -> list[str]:
    """Made-up lines with an address or number in each."""
    rng, words = np.random.default_rng(seed), "we met them at noon and sent two letters to every one of our friends".split()
    number = lambda k: "".join(map(str, rng.integers(0, 10, k)))
    made = [lambda: f"{rng.choice(words)}.{rng.choice(words)}@{rng.choice(words)}.org", lambda: ".".join(map(str, rng.integers(1, 255, 4))),
            lambda: f"+{number(2)} {number(3)} {number(6)}", lambda: f"{number(2)} of {number(3)}"]
    return [f"{' '.join(rng.choice(words, 6))} {made[i % 4]()} {' '.join(rng.choice(words, 6))}." for i in range(n)]


def test_tagger_learns_to_find_unseen_data():
    def windows(texts):
        x, y = np.full((len(texts), pii.WINDOW), pii.PAD), np.zeros((len(texts), pii.WINDOW), np.int64)
        for n, text in enumerate(texts):
            part = pii.char_classes(text)[:pii.WINDOW]
            x[n, :len(part)], y[n, :len(part)] = part, pii.span_tags(len(part), pii.pattern_spans(text))
        return x, y

    tagger = CharTagger(2 * len(pii.KINDS) + 1)
    losses = tagger.train(*windows(sentences(600, 1)), steps=150)
    assert losses[-1] < losses[0] / 10
    texts = sentences(200, 2)
    right = sum(found == [s for s in pii.pattern_spans(text)]
                for text, found in zip(texts, pii.tagged_spans(tagger, texts, least_margin=0)))
    assert right >= 180  # of texts that it has not seen


def test_tagger_adds_other_spellings(spark):
    """Made-up data in spellings that no pattern takes: most of it is found, and next to nothing else."""
    docs = spark.createDataFrame([(t,) for t in sentences(1500, 3)], "text string")
    tagger = pii.learn_tagger(docs)
    rng, planted, added, right = np.random.default_rng(9), 0, 0, 0
    for text in sentences(600, 4):
        given, spans = pii.respelled(text, pii.pattern_spans(text), rng)
        (base, every), = pii.spans_of_batch(tagger, [given])
        hidden = [s for s in spans if not any(s[0] < b and a < s[2] for a, _, b in base)]
        more = [s for s in every if s not in base]
        planted, added = planted + len(hidden), added + len(more)
        right += sum(any(s[1] == h[1] and s[0] < h[2] and h[0] < s[2] for h in hidden) for s in more)
    assert planted > 200 and right / planted > 0.6 and right / added > 0.95


def test_gradients_equal_small_differences():
    rng, tagger = np.random.default_rng(0), CharTagger(3, hidden=4)
    x, tags = rng.integers(0, 134, (7, 5)), rng.integers(0, 3, (7, 5))
    _, slopes = tagger.gradients(x, tags)
    for name, weight in tagger.weights.items():
        at = np.unravel_index(np.abs(slopes[name]).argmax(), weight.shape)
        weight[at] += 1e-5
        above = tagger.gradients(x, tags)[0]
        weight[at] -= 2e-5
        below = tagger.gradients(x, tags)[0]
        weight[at] += 1e-5
        assert np.isclose(slopes[name][at], (above - below) / 2e-5, rtol=1e-4), name


def test_redaction_keeps_rows_and_other_text(spark):
    rows = [(1, "write to jo@ex.org or +44 20 7946 0000 now"), (2, None), (3, ""), (3, ""), (None, "nothing here 12"),
            (4, "a" * 300_000 + " jo@ex.org")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, _found string")
    got = pii.redact_personal_data(docs, None)
    assert got.columns == docs.columns
    expect = [t and t.replace("jo@ex.org", "[EMAIL]").replace("+44 20 7946 0000", "[PHONE]") for _, t in rows]
    assert sorted(map(repr, (r.text for r in got.collect()))) == sorted(map(repr, expect))
    tagger = pii.learn_tagger(docs.where("doc_id = 2"))
    assert tagger is None  # nothing to learn from
    assert pii.find_personal_data(docs.limit(0), tagger).count() == 0


def test_memory_of_tagging_does_not_grow_with_the_digits_of_a_batch():
    texts, tagger = ["1 2 3 " * 180] * 500, CharTagger(9)
    tagger.weights["bias"][0] = 99.0  # sees no spans, which would take memory too
    tracemalloc.start()
    try:
        assert len(list(pii.spans_of_batch(tagger, texts))) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 80e6
    finally:
        tracemalloc.stop()


def test_spans_do_not_depend_on_what_is_tagged_with_them():
    texts = ["".join(c * n for c in "a1 @.Z") for n in range(1, 12)]
    together = pii.tagged_spans(CharTagger(9), texts, -9.0)
    assert any(together)
    assert together == [pii.tagged_spans(CharTagger(9), [text], -9.0)[0] for text in texts]
