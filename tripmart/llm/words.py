"""Byte-level BPE ids of whole texts, encoding each distinct word once.

The split pattern of the byte-level vocabularies always starts a new piece at
a space that leads a word, and at a single line break between two words. A
text cut there can be encoded word by word, and most words of a corpus
repeat, so their ids come from a table of words seen before. Texts with
other runs of white space are cut by the pattern itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np


class _Irregular(Exception):
    """White space that the simple cut does not cover."""


class _Seen(dict):
    """Ids of words by the text after ``lead``; encodes on first sight, bounded in size.

    When half of ``limit`` is reached, the words make room but stay at hand in
    ``older`` for one more turn, so frequent ones are never encoded again.
    """

    def __init__(self, encode: Callable[[str], Iterable[int]], lead: str, limit: int):
        self.encode, self.lead, self.limit = encode, lead, limit
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise _Irregular
        if len(self) >= self.limit // 2:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(word)
        if ids is None:
            ids = np.array(self.encode(self.lead + word), dtype="<u4").tobytes()
        self[word] = ids
        return ids


class WordEncoder:
    """Encodes texts to ids packed as little-endian unsigned 32-bit integers.

    ``encode`` gives the ids of any text. ``limit`` bounds how many words each
    table remembers; it changes memory and speed, never the ids.
    """

    def __init__(self, encode: Callable[[str], Iterable[int]], limit: int = 300_000):
        self.encode = encode
        self.leading = _Seen(encode, "", limit)
        self.spaced = _Seen(encode, " ", limit)
        self.line_break = np.array(encode("\n"), dtype="<u4").tobytes()

    def ids(self, text: str | None) -> bytes:
        if not text:
            return b""
        out = []
        spaced, leading = self.spaced.__getitem__, self.leading.__getitem__
        try:
            for line in text.split("\n"):
                first, *rest = line.split(" ")
                out.append(leading(first))
                out.extend(map(spaced, rest))
                out.append(self.line_break)
        except _Irregular:
            return np.array(self.encode(text), dtype="<u4").tobytes()
        out.pop()
        return b"".join(out)
