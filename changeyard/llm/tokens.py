"""Encoding many texts with a tokenizer that drops white space.

Such tokenizers split at white space before they merge, so a text's ids are
those of its words in a row.  Words repeat far more often than texts; a task
keeps the ids of words that it has seen, up to a fixed number.  It forgets them
when it ends: Spark uses its process again for other work, and the next texts
bring mostly new words.
"""

from __future__ import annotations

import re
import sys
from array import array
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache

from tokenizers import Tokenizer

#: Words that a process remembers; then it starts anew.
MEMORY = 600_000
#: Marks by which a repeated word is told from a new one.
MARKS = 1 << 21
#: Longer words are encoded each time.
LONGEST_KEPT = 40

#: Latin letters; those of them that the tokenizer treats one by one can be looked up.
_LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-įı-ɏ]")
_STOPS = ".,;:!?"


def byte_characters() -> list[str]:
    """The printable character by which byte-level vocabularies write each byte."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def as_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    values = array("I", ids)
    if sys.byteorder == "big":
        values.byteswap()
    return values.tobytes()


class Memo(dict):
    """Ids of a word as little-endian unsigned 32-bit integers, worked out when first asked for."""

    def __init__(self, find, most: int = MEMORY) -> None:
        super().__init__()
        self._find, self._most = find, most

    def __missing__(self, word: str) -> bytes:
        ids = self._find(word)
        if len(word) <= LONGEST_KEPT:
            if len(self) >= self._most:
                self.clear()
            self[word] = ids
        return ids


class RepeatMemo(Memo):
    """Keeps a word's ids from the second time on, since most words of a corpus come only once.

    Words that share a mark may be kept at once, which changes no result.
    """

    def __init__(self, find, most: int = MEMORY) -> None:
        super().__init__(find, most)
        self._seen = bytearray(MARKS)

    def __missing__(self, word: str) -> bytes:
        mark = hash(word) % MARKS
        if self._seen[mark]:
            return super().__missing__(word)
        self._seen[mark] = 1
        return self._find(word)

    def clear(self) -> None:
        super().clear()
        self._seen[:] = bytes(MARKS)


class WordEncoder:
    """Gives the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._bytes = {i: "".join(byte_characters()[b] for b in chr(i).encode()) for i in range(128, 0x250)}
        alone = (c for c in map(chr, range(0x250)) if _LATIN.match(c) and ord(c.lower()) < 0x250)
        known = "".join(c for c in alone if self._letters(c.lower()) == self._whole(c))
        self._known = re.compile(f"[{known}]+" if known else "(?!)")
        self._heads = Memo(self._letters)
        self._words = RepeatMemo(self._whole)
        self._by_word = self._whole("One two\nThree") == b"".join(map(self._whole, ("One", "two", "Three")))
        probes = ("Word.", "Élan?!", "Straße,", "ŒUVRE")
        if self._by_word and all(self._word(p) == self._whole(p) for p in probes):
            self._words = RepeatMemo(self._word)

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit integers."""
        if not self._by_word:
            return self._whole(text)
        return b"".join(map(self._words.__getitem__, text.replace("\n", " ").split(" ")))

    def forget(self) -> None:
        """Give back the memory of all words."""
        self._heads.clear()
        self._words.clear()

    def _whole(self, text: str) -> bytes:
        return as_bytes(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _word(self, word: str) -> bytes:
        head = word.rstrip(_STOPS)
        if not self._known.fullmatch(head):
            return self._whole(word) if word else b""
        ids = self._heads[head.lower()]
        return ids + self._heads[word[len(head) :]] if len(head) < len(word) else ids

    def _letters(self, piece: str) -> bytes:
        if piece[0] in _STOPS:
            return self._whole(piece)
        return as_bytes([t.id for t in self._model.tokenize(piece if piece.isascii() else piece.translate(self._bytes))])


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """The process's encoder for a tokenizer's JSON definition."""
    return WordEncoder(definition)


@contextmanager
def encoding(definition: str) -> Iterator[Callable[[str], bytes]]:
    """``encode`` of the process's encoder for the texts of one task; its words are forgotten at the end."""
    encoder = word_encoder(definition)
    try:
        yield encoder.encode
    finally:
        encoder.forget()


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()
