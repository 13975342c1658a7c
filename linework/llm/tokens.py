"""Byte-level BPE ids of whole texts through a table of pre-tokens.

A byte-level BPE never merges across pre-tokens, so a text's ids are its pre-tokens' ids joined
together.  Words repeat, so a worker that remembers what it has encoded only splits the text and looks
the pieces up, several times faster than encoding every text from scratch, with the same ids.
"""

from __future__ import annotations

import json
import re
import unicodedata
from itertools import groupby
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer

#: Characters below this are split here; Unicode has kept their classes unchanged for decades.  A text
#: with any other character (but for common punctuation) is encoded whole by the tokenizer's library,
#: whose Unicode tables may be of another version than Python's.
LAST_KNOWN = 0x250
SPACES = "\\t-\\r \\x85\\xa0\u2000-\u200a\u2028\u2029\u202f\u205f"


def _ranges(kind: str) -> str:
    """The known characters of a Unicode general category, as the inside of a character class."""
    points = [i for i in range(LAST_KNOWN) if unicodedata.category(chr(i))[0] == kind]
    runs = [[i for _, i in run] for _, run in groupby(enumerate(points), lambda x: x[1] - x[0])]
    return "".join(f"\\u{r[0]:04x}-\\u{r[-1]:04x}" for r in runs)


_L, _N = _ranges("L"), _ranges("N")
PRE_TOKEN = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_L}]+| ?[{_N}]+| ?[^{SPACES}{_L}{_N}]+"
                       f"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
UNKNOWN = re.compile("[^\x00-\u024f\u2000-\u206f\u20ac]")


def _byte_letters() -> dict[str, int]:
    """The printable letter that a byte-level vocabulary writes for each byte, back to the byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(rest)}


class PreTokenTable(dict):
    """Pre-token -> ``value(ids)``, filled as pre-tokens are met.

    ``known`` entries stay; the others are dropped together when there are more than ``most`` of them,
    which bounds a worker's memory however many different words a corpus has.
    """

    def __init__(self, vocabulary: str, value, known: dict | None = None, most: int = 150_000):
        super().__init__(known or {})
        self.value, self.known, self.most = value, known or {}, most
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.special = [t["content"] for t in json.loads(vocabulary)["added_tokens"]]
        self._split_special = re.compile("|".join(map(re.escape, self.special))) if self.special else None
        self._piece_ids = self._fast_ids(json.loads(vocabulary)["model"])

    def _fast_ids(self, model: dict):
        """An encoder of single pre-tokens: the library's, or the quicker merge by rank where the
        vocabulary numbers its entries in the order of its merges, so that both give the same ids."""
        letters, vocab = _byte_letters(), model["vocab"]
        merged = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        if any(vocab.get("".join(m)) != 256 + n for n, m in enumerate(merged)):
            return lambda piece: self.tokenizer.encode(piece, add_special_tokens=False).ids
        ranks = {bytes(letters[c] for c in k): i for k, i in vocab.items() if k not in self.special}
        return tiktoken.Encoding("pre-tokens", pat_str=r"[\s\S]+", mergeable_ranks=ranks,
                                 special_tokens={}).encode_ordinary

    def __missing__(self, piece: str):
        if len(self) > self.most + len(self.known):
            self.clear()
            self.update(self.known)
        found = self[piece] = self.value(self._piece_ids(piece))
        return found

    def values(self, text: str) -> list:
        """The value of each pre-token (or special token, or whole text with unusual characters)."""
        if not text.isascii() and UNKNOWN.search(text):
            return [self.value(self.tokenizer.encode(text, add_special_tokens=False).ids)]
        if not any(s in text for s in self.special):
            return list(map(self.__getitem__, PRE_TOKEN.findall(text)))
        out, at = [], 0
        for m in self._split_special.finditer(text):
            out += map(self.__getitem__, PRE_TOKEN.findall(text[at:m.start()]))
            out.append(self.value([self.tokenizer.token_to_id(m.group())]))
            at = m.end()
        return out + list(map(self.__getitem__, PRE_TOKEN.findall(text[at:])))


def read_vocabulary(path: str) -> str:
    """A tokenizer file's text, read where the job is planned and sent to the workers, which then need
    no such file.  It is as large as the vocabulary, never as the data."""
    return Path(path).read_text(encoding="utf-8")
