"""Main text of web pages: reading blocks, exact labels by brute force, and accuracy on held-out layouts."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest

from linework.llm.html_blocks import page_blocks
from linework.llm.page_layouts import labelled_pages
from linework.llm.page_text import PageModel, extract_text, learn_pages, train

WORDS = "river stone under bright window carried their after many small houses along which never opened before".split()


def prose(rng: random.Random, low: int, high: int) -> str:
    return " ".join(rng.choices(WORDS, k=rng.randint(low, high))).capitalize() + "."


def made_up_pages(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return [f"<html><head><title>x</title></head><body><nav><a href='/'>{prose(rng, 1, 2)}</a></nav><article><h1>{prose(rng, 3, 7)}</h1>"
            + "".join(f"<p>{prose(rng, 15, 60)}" for _ in range(4)) + f"</article><footer>{prose(rng, 3, 9)}</footer>" for _ in range(n)]


def test_blocks_of_broken_markup():
    page = """<!DOCTYPE html><title>t</title><style>p{}</style><script>var t="</p><p>no";</script><body>a &lt; b < c
      <p class="Lead-text">one<br>two&nbsp;&amp; <b>three <!-- no <p> -->four<p>five<ul><li><a href="x>y">six</a><li>se<i>ven</i></ul>
      <form><select><option>no</select></form><table><td>8<td>9</table></div></p>ten<a title='"""
    assert [b.text for b in page_blocks(page)] == ["a < b < c", "one two & three four", "five", "six", "seven", "8", "9", "ten"]
    assert page_blocks("") == [] and page_blocks("<p> \n</p>&nbsp;") == []


def test_labels_are_the_best_of_all():
    rng = np.random.default_rng(3)
    for page in made_up_pages(1, 8):
        blocks = page_blocks(page)
        model = PageModel({f: rng.normal() for b in blocks for f in (*b.path, "any", f"tag {b.tag}")}, rng.normal(size=(2, 2, 2)) * 2)
        scores = model.scores(blocks)

        def total(labels: tuple) -> float:
            moves = sum(model.moves[a.region == b.region][x][y] for a, b, x, y in zip(blocks, blocks[1:], labels, labels[1:]))
            return moves + sum(s for s, label in zip(scores, labels) if label)
        best = max(product((0, 1), repeat=len(blocks)), key=total)
        assert total(tuple(map(int, model.article(blocks)))) == pytest.approx(total(best))


def test_articles_in_layouts_not_learnt_from():
    model = train(labelled_pages(made_up_pages(1, 60), 500))
    right = wrong = missed = 0
    for blocks, labels in labelled_pages(made_up_pages(2, 60), 300, seed=5):
        found = model.article(blocks)
        right += sum(a and b for a, b in zip(found, labels))
        wrong += sum(a and not b for a, b in zip(found, labels))
        missed += sum(b and not a for a, b in zip(found, labels))
    assert right / (right + wrong) > 0.97 and right / (right + missed) > 0.97


def test_pages_of_a_table(spark):
    given = made_up_pages(4, 80)
    blog = """<body><div id="top-banner" class="site-header"><a href="/">The Daily River</a></div><div class="cookie-consent">We use cookies.
      <button>OK</button></div><div class="post"><h1>Houses along the river</h1><p>{}</p><div class="advert">Buy now</div><p>{}</p></div>
      <div id="comments"><h3>Comments</h3><div class="comment">{}</div></div><div class="footer">&copy; 2024 The Daily River</div>"""
    texts = [prose(random.Random(n), 30, 40) for n in range(3)]
    rows = [*enumerate(given), (100, blog.format(*texts)), (101, None), (102, ""), (103, "<nav><a>Home</a></nav>")]
    pages = spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id long, html string, text string, n_chars int")
    found = {r.page_id: r.main for r in extract_text(pages, learn_pages(pages)).collect()}
    for at, page in enumerate(given):
        assert found[at].text == "\n\n".join(b.text for b in page_blocks(page) if "article" in b.path)
    assert found[100].text == "\n\n".join(["Houses along the river", texts[0], texts[1]])
    assert [tuple(found[n]) for n in (101, 102, 103)] == [("", 0)] * 3
    assert all(len(m.text) == m.n_chars for m in found.values())
    assert extract_text(pages.limit(0), learn_pages(pages.limit(0))).count() == 0
