"""Token ids, counts and packed sequences against the tokenizer's own library."""

from __future__ import annotations

import os
import struct
import zlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linework.llm.packing import _line_up, _sweep, best_fit, pack
from linework.llm.token_counts import token_counts
from linework.llm.tokens import PreTokenTable, read_vocabulary

FILES = ("byte_bpe_50k.json",)
TEXTS = [None, "", " ", "  two  spaces ", "It's we'll 'twas 12,000.5 ½ x² naïve façade end\n\n\n", "日本語 text, emoji 🙂🙂",
         "a<|endoftext|>b <|endoftext|>", "word " * 3000, "x" * 5000, "\t\tdef f():\r\n  return 1  \n", "ŉ ǅ ª º µ", "€ “q” – …"]


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, FILES[0])


def ids_of(library: Tokenizer, text: str | None) -> list[int]:
    return library.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_the_library(vocabulary):
    library, table = Tokenizer.from_file(vocabulary), PreTokenTable(read_vocabulary(vocabulary), list, most=50)

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.one_of(st.sampled_from(" \n\t'sdtrelvm09aZ.,-_½é  €<|>"), st.characters(codec="utf-8")), max_size=60))
    def same(text):
        assert [i for ids in table.values(text) for i in ids] == ids_of(library, text)

    same()
    for text in TEXTS[1:]:
        assert [i for ids in table.values(text) for i in ids] == ids_of(library, text)


def test_counts_equal_the_library(spark, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    docs = spark.createDataFrame([(i // 2, t, 5) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens int")
    found = sorted(tuple(r) for r in token_counts(docs, vocabulary).collect())
    assert found == sorted((i // 2, len((t or "").encode()), n := len(ids_of(library, t)), n > 1024) for i, t in enumerate(TEXTS))
    assert token_counts(docs.limit(0), vocabulary).count() == 0


def test_packed_pieces_are_whole_and_gapless(spark, vocabulary):
    library, capacity = Tokenizer.from_file(vocabulary), 64
    texts = TEXTS + [" ".join(["word"] * n) for n in range(1, 90)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, offset int").repartition(5)
    rows = pack(docs, vocabulary, capacity).collect()
    ids = {i: [*ids_of(library, t), 0] for i, t in enumerate(texts)}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        piece = ids[r.doc_id][r.start:r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(struct.pack(f"<{len(piece)}I", *piece))
        by_doc[r.doc_id].append((r.piece, r.start, r.length))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert by_doc.keys() == ids.keys()
    for doc, pieces in by_doc.items():
        pieces.sort()
        assert [p for p, _, _ in pieces] == list(range(len(pieces)))
        assert [s for _, s, _ in pieces] == [sum(n for _, _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, _, n in pieces) == len(ids[doc]) and all(n == capacity for _, _, n in pieces[1:])
        assert len(pieces) == -(-len(ids[doc]) // capacity)
    for places in by_sequence.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= capacity
    least = -(-sum(map(len, ids.values())) // capacity)
    assert len(by_sequence) <= 1.03 * least + 1
    assert pack(docs.limit(0), vocabulary).count() == 0


def one_at_a_time(lengths, capacity):
    """How many sequences best fit opens when it places one piece after the other, longest first."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        fit = min((g for g in gaps if g >= length), default=None)
        if fit is not None:
            gaps.remove(fit)
        gaps.append((capacity if fit is None else fit) - length)
    return len(gaps)


@pytest.mark.parametrize("lengths", [
    [1] * 500, [20] * 30, [11] * 40, [7, 7, 6, 6, 5, 5, 4], [n % 20 + 1 for n in range(400)],
    [n * n % 13 + 1 for n in range(300)] + [3] * 300])
def test_sweeps_place_every_piece_in_about_as_few_sequences_as_one_at_a_time(spark, lengths):
    seen, rows = defaultdict(int), []
    for length in lengths:
        rows.append((length, seen[length]))
        seen[length] += 1
    placed = best_fit(spark.createDataFrame(rows, "length long, rank long"), 20).collect()
    assert sorted((r.length, r.rank) for r in placed) == sorted(rows)
    used = defaultdict(int)
    for r in placed:
        used[r.sequence] += r.length
    assert max(used.values()) <= 20
    assert len(used) <= 1.03 * one_at_a_time(lengths, 20) + 1


def test_a_sweep_gives_each_piece_the_smallest_gap_left(spark):
    gaps = spark.createDataFrame([(0, 9, 0, 0), (1, 6, 0, 0), (2, 6, 1, 0), (3, 2, 0, 0)],
                                 "sequence long, length long, task long, nth int")
    pieces = spark.createDataFrame([(7, 0), (5, 0), (5, 1), (5, 2), (2, 0), (2, 1)], "length long, rank long")
    line = _line_up({9: 1, 6: 2, 2: 1}, {7: 1, 5: 3, 2: 2}, 7)
    found = {(r.length, r.rank): r.sequence for r in _sweep(pieces, gaps, line, {}).collect()}
    assert found.pop((7, 0)) == 0 and found.pop((2, 0)) == 3
    assert found.keys() == {(5, 0), (5, 1)} and set(found.values()) == {1, 2}

