"""Byte-pair encoding by a deterministic automaton over token ids.

The automaton accepts exactly the id sequences that the merges produce.  It
starts as one state that any byte may follow and is refined merge by merge:
the gadget for a merge of ``a`` and ``b`` into ``c`` closes the arc ``b``
behind ``a`` and opens an arc ``c`` wherever ``a`` was open.  What may follow
an id then depends on that id alone, so it names the state.  Written out, the
arcs between tens of thousands of states would be billions; the gadgets are
kept instead, and an arc is read off them when it is first needed.

A word is encoded from left to right: each prefix has one last id whose arc
is open behind the id before it.  Decoding puts the arcs' labels in a row.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from changeyard.llm.tokens import Memo, as_bytes, byte_characters, read_definition

#: Arcs that a process remembers; then it starts anew.
ARCS = 500_000
#: Words, and parts of a text between spaces, that it remembers.
WORDS = 250_000

#: Unicode white space.
_SPACE = r"\t-\r \x85\xa0  -     　"
#: How byte-level vocabularies split a text into words before merging.
_PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^" + _SPACE + r"\p{L}\p{N}]+|"
    rf"[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
#: A single space between other characters, where a text can be cut without changing its words.
_CUT = re.compile(f"(?<=[^{_SPACE}]) (?=[^{_SPACE}])")


class MergeAutomaton:
    """States, labels and arcs for a list of merges in order of their rank."""

    def __init__(self, labels: dict[bytes, int], merges: list[tuple[bytes, bytes]]) -> None:
        self._ids = labels
        self._longest = max(map(len, labels))
        self._gadgets: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int, int]] = {}
        for rank, (a, b) in enumerate(merges):
            if labels[a + b] in self._parts:
                raise ValueError(f"two merges make {a + b!r}")
            self._gadgets[labels[a], labels[b]] = rank
            self._parts[labels[a + b]] = labels[a], labels[b], rank
        self._arcs: dict[int, bool] = {}

    def follows(self, state: int, token: int) -> bool:
        """Whether the arc ``token`` is open behind ``state``."""
        key = state << 32 | token
        arc = self._arcs.get(key)
        if arc is None:
            if len(self._arcs) >= ARCS:
                self._arcs.clear()
            arc = self._arcs[key] = self._read_arc(state, token)
        return arc

    def _read_arc(self, a: int, b: int) -> bool:
        """Undo the merges on both sides of the boundary, latest first, looking for a gadget that crosses it.

        A gadget closes the arc if it came while both of its parts stood at
        the boundary.  Of equal merges side by side the left one comes first:
        it wins inside the left token and loses inside the right one.
        """
        a_until = b_until = len(self._gadgets)
        a_parts, b_parts = self._parts.get(a), self._parts.get(b)
        while True:
            rank = self._gadgets.get((a, b))
            if rank is not None and rank < a_until and rank <= b_until:
                return False
            if a_parts and (not b_parts or a_parts[2] > b_parts[2]):
                _, a, a_until = a_parts
                a_parts = self._parts.get(a)
            elif b_parts:
                b, _, b_until = b_parts
                b_parts = self._parts.get(b)
            else:
                return True

    def encode(self, word: bytes) -> list[int]:
        """The ids of a word: the one path through the automaton that spells it.

        Long arcs are tried first.  Each prefix has one path only, so a place
        from which no arc leads on is never tried again, and the time is
        linear in the length.
        """
        find, follows = self._ids.get, self.follows
        ids: list[int] = []
        begins: list[int] = []
        dead: set[int] = set()
        at, end = 0, min(len(word), self._longest)
        while at < len(word):
            while end > at:
                token = find(word[at:end])
                if token is not None and end not in dead and (not ids or follows(ids[-1], token)):
                    break
                end -= 1
            if end > at:
                ids.append(token)
                begins.append(at)
                at, end = end, min(len(word), end + self._longest)
            elif ids:
                dead.add(at)
                ids.pop()
                at, end = begins.pop(), at - 1
            else:
                raise ValueError(f"no tokens spell {word!r}")
        return ids


class ByteBpe:
    """Encodes and decodes texts with a byte-level vocabulary given as a tokenizer's JSON definition."""

    def __init__(self, definition: str) -> None:
        data = json.loads(definition)
        as_byte = {c: i for i, c in enumerate(byte_characters())}
        to_bytes = lambda token: bytes(as_byte[c] for c in token)
        ids = {to_bytes(token): i for token, i in data["model"]["vocab"].items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
        self._automaton = MergeAutomaton(ids, [(to_bytes(a), to_bytes(b)) for a, b in merges])
        self._special = {t["content"]: as_bytes([t["id"]]) for t in data["added_tokens"]}
        self._split = re.compile("|".join(f"({re.escape(t)})" for t in self._special) or r"(?!)")
        self._labels = {i: label for label, i in ids.items()}
        self._labels |= {t["id"]: t["content"].encode() for t in data["added_tokens"]}
        self._as_byte = as_byte
        self._split_words = Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str
        self._words = Memo(lambda word: as_bytes(self._automaton.encode(word.encode())), WORDS)
        self._later = Memo(lambda part: self._pieces(" " + part), WORDS)

    def _pieces(self, part: str) -> bytes:
        if part.isascii() or max(part) < "\u0250":
            return b"".join(map(self._words.__getitem__, _PIECES.findall(part)))
        # Which characters are letters differs between Unicode versions; the library's own is the one to match.
        words = (bytes(map(self._as_byte.__getitem__, word)).decode() for word, _ in self._split_words(part))
        return b"".join(map(self._words.__getitem__, words))

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; special tokens written out in the text are recognised."""
        found = []
        for section in self._split.split(text):
            if section in self._special:
                found.append(self._special[section])
            elif section:
                first, *later = _CUT.split(section)
                found.append(self._pieces(first))
                found.extend(map(self._later.__getitem__, later))
        return b"".join(found)

    def decode(self, ids: bytes) -> str:
        """The text of a sequence of ids; bytes that are no UTF-8 become replacement characters."""
        labels = b"".join(map(self._labels.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return labels.decode("utf-8", "replace")


@lru_cache(maxsize=2)
def byte_bpe(definition: str) -> ByteBpe:
    """The process's automaton for a tokenizer's JSON definition."""
    return ByteBpe(definition)


def _converted(rows: DataFrame, source: str, method: str, tokenizer_path: str, target: str, columns: list[str]) -> DataFrame:
    """``columns`` of ``rows`` and a new one, ``target`` (name and type), converted from ``source``."""
    definition = rows.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))
    name = target.split()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = getattr(byte_bpe(definition.value), method)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                values = pa.array([convert(v.as_py()) for v in part.column(source)])
                yield pa.RecordBatch.from_arrays([*part.select(columns).columns, values], [*columns, name])

    kept = "".join(f"`{c}` {kind}, " for c, kind in rows.select(*columns).dtypes)
    return rows.mapInArrow(run, kept + target)


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, ids`` for every row with ``doc_id`` and ``text``.

    ``ids`` holds the whole text's token ids as little-endian unsigned 32-bit
    integers, without special tokens at its ends.  Null and empty texts have
    no ids.  Repeated rows are encoded each; an empty table gives an empty
    result.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return _converted(rows, "text", "encode", tokenizer_path, "ids binary", ["doc_id"])


def decode_documents(encoded: DataFrame, tokenizer_path: str, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, the columns in ``keep`` and ``text`` from ids as :func:`encode_documents` gives them.

    Null ids count as none.
    """
    rows = encoded.withColumn("ids", F.coalesce("ids", F.lit(b"")))
    return _converted(rows, "ids", "decode", tokenizer_path, "text string", ["doc_id", *keep])
