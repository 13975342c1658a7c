"""Cutting a web page into blocks of text, each with the elements around it."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

#: Elements that start and end a block of text.
BLOCK = set("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption
figure footer form frameset h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary
table tbody td tfoot th thead tr ul""".split())

#: Elements whose text is never read.
UNSEEN = set("head script style noscript template svg math iframe object canvas select textarea button audio video".split())
_RAW = {"script", "style", "textarea", "iframe", "title"}
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())

#: A new element of the first kind ends an open one of the same kind, unless one of the second kind lies between.
_SIBLINGS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"},
             "th": {"tr", "table"}}

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)                                   # a comment
                    | <(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>  # a tag
                    | <(/?)([a-zA-Z][^\s/>]*)[^>]*>                         # a tag with an odd quote
                    | <[!?/][^>]*>""", re.S | re.X)
_BROKEN_OFF = re.compile("<[a-zA-Z/!?]")  # a tag that the page's end cuts off
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    text: str
    tag: str  # the innermost block element
    path: tuple[str, ...]  # distinct names of the elements around it: tags, and parts of their classes and ids
    region: int  # the nearest element with a name or a meaning of its own
    linked: float  # share of the text that is in links


class _Open(NamedTuple):
    tag: str
    block: str
    path: tuple[str, ...]
    region: int
    link: bool
    unseen: bool


def _opened(up: _Open, tag: str, attributes: str, number: int) -> _Open:
    found = [] if tag not in BLOCK else [tag]
    named = [part.lower() for groups in _NAMES.findall(attributes) for part in _PART.findall("".join(groups))]
    if re.search(r"display\s*:\s*none|\bhidden\b", attributes):
        named.append("hidden")
    new = [name for name in dict.fromkeys([*found, *("." + part for part in named)]) if name not in up.path]
    own = bool(named) or tag in ("article", "aside", "footer", "form", "header", "main", "nav", "section", "ul", "ol", "table")
    return _Open(tag, tag if tag in BLOCK else up.block, (*up.path, *new) if new else up.path,
                 number if own and tag in BLOCK else up.region, up.link or tag == "a", up.unseen or tag in UNSEEN)


def page_blocks(html: str) -> list[Block]:
    """The blocks of a page in order, with character references decoded and white space made single spaces.

    Unclosed, misplaced and broken tags are read as leniently as browsers do; scripts, styles, form controls
    and comments hold no text.
    """
    stack, count = [_Open("", "", (), 0, False, False)], {}
    blocks, words, linked, at, number = [], [], 0, 0, 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(words).split())
        if text:
            top = stack[-1]
            blocks.append(Block(text, top.block, top.path, top.region, min(1.0, linked / len(text))))
        words.clear()
        linked = 0

    def close(depth: int) -> None:
        while len(stack) > depth:
            count[stack.pop().tag] -= 1

    def read(text: str) -> None:
        nonlocal linked
        if text and not stack[-1].unseen:
            text = unescape(text)
            words.append(text)
            linked += len(text.strip()) if stack[-1].link else 0

    last = html.rfind(">") + 1
    while match := _TAG.search(html, at, last):
        read(html[at:match.start()])
        at, number = match.end(), number + 1
        ends, tag = match[1] or match[4], (match[2] or match[5] or "").lower()
        if not tag:
            continue
        if tag in BLOCK:
            flush()
        elif tag == "br":
            words.append(" ")
        if ends:
            if count.get(tag):
                close(next(d for d in range(len(stack) - 1, 0, -1) if stack[d].tag == tag))
            continue
        if tag in BLOCK and count.get("p"):  # a paragraph holds no blocks
            close(next(d for d in range(len(stack) - 1, 0, -1) if stack[d].tag == "p"))
        if tag in _SIBLINGS and count.get(tag):
            depth = next(d for d in range(len(stack) - 1, 0, -1) if stack[d].tag == tag or stack[d].tag in _SIBLINGS[tag])
            close(depth if stack[depth].tag == tag else len(stack))
        if tag in _VOID:
            continue
        if tag in _RAW:
            raw = re.compile(f"</{tag}\\b[^>]*>", re.I).search(html, at)
            at = raw.end() if raw else len(html)
            continue
        if tag == "body":  # ends an unclosed head
            close(1)
        stack.append(_opened(stack[-1], tag, match[3] or "", number))
        count[tag] = count.get(tag, 0) + 1
    read(_BROKEN_OFF.split(html[at:], maxsplit=1)[0])
    flush()
    return blocks
