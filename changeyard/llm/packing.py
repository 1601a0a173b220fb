"""Best-fit decreasing packing of tokenized documents into fixed-length sequences.

Best fit puts the longest documents first, each into the open sequence with
the least room that still holds it.  Where a document goes depends only on
its length, so the packing is worked out on the number of documents of each
length, at most one entry for each possible length, and then read off for
every document by its rank among those of its length.  The result is that of
one packing of the whole corpus, yet no task sees more than its own rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeyard.llm.batches import portions
from changeyard.llm.lineage import written
from changeyard.llm.tokens import encoding, read_definition

#: Parts into which documents of one length are dealt to be ranked.
SALTS = 16


class RoomTree:
    """Segment tree over remaining room; finds the least room that suffices in logarithmic time."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._open = [False] * (2 * self._leaves)

    def mark(self, room: int, is_open: bool) -> None:
        at = room + self._leaves
        self._open[at] = is_open
        while at > 1:
            at //= 2
            self._open[at] = self._open[2 * at] or self._open[2 * at + 1]

    def tightest(self, least: int) -> int | None:
        """The smallest room with an open sequence that is ``least`` or more."""
        at = least + self._leaves
        if self._open[at]:
            return least
        while at % 2 or not self._open[at + 1]:  # up, until something is open to the right
            at //= 2
            if at <= 1:
                return None
        at += 1
        while at < self._leaves:
            at = 2 * at if self._open[2 * at] else 2 * at + 1
        return at - self._leaves


def best_fit_decreasing(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Pack ``counts[n]`` documents of each length ``n`` into sequences of ``capacity``.

    Sequences with equal room are interchangeable, so runs of them are filled
    in one go.  Gives rows ``length, first rank, first sequence, documents a
    sequence, offset``, sorted by length and rank: the document of a rank lies
    ``(rank - first rank) // documents`` sequences after the first.
    """
    tree, runs, rows, made = RoomTree(capacity), {}, [], 0

    def release(room: int, first: int, number: int) -> None:
        if room and number:
            runs.setdefault(room, []).append((first, number))
            tree.mark(room, True)

    for length in range(capacity, 0, -1):
        left, rank = int(counts[length]), 0
        while left:
            room = tree.tightest(length)
            if room is None:
                room = capacity
                first, number = made, -(-left // (capacity // length))
                made += number
            else:
                first, number = runs[room].pop()
                if not runs[room]:
                    tree.mark(room, False)
            each = min(room // length, left)
            filled = min(number, left // each)
            rows.append((length, rank, first, each, capacity - room))
            release(room - each * length, first, filled)
            release(room, first + filled, number - filled)
            rank += filled * each
            left -= filled * each
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, ids``: each document's ids and end id, cut only where too long.

    ``ids`` holds them as little-endian unsigned 32-bit integers.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with encoding(definition.value) as encode:
            for batch in portions(batches):
                rows, of, parts = [], [], []
                for at, text in enumerate(batch.column("text")):
                    ids = encode(text.as_py()) + end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[start : start + 4 * capacity]
                        rows.append((piece, start // 4, len(part) // 4, zlib.crc32(part)))
                        of.append(at)
                        parts.append(part)
                numbers = np.array(rows, dtype=np.int64).reshape(-1, 4)
                columns = [batch.column("doc_id").take(pa.array(of, pa.int64())), pa.array(numbers[:, 0].astype(np.int32))]
                columns += [pa.array(numbers[:, i]) for i in (1, 2, 3)]
                columns.append(pa.array(parts, pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, ids binary")


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and a ``length`` of 1 to ``capacity``."""
    dealt = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)))
    # One number for each length and salt, however large the corpus is.
    numbers = np.zeros((capacity + 1, SALTS), dtype=np.int64)
    for row in dealt.groupBy("length", "salt").count().collect():
        numbers[row["length"], row["salt"]] = row["count"]
    before = np.cumsum(numbers, axis=1) - numbers
    plan = best_fit_decreasing(numbers.sum(axis=1), capacity)
    shared = pieces.sparkSession.sparkContext.broadcast((before, plan))
    order = Window.partitionBy("length", "salt").orderBy("doc_id", "piece")
    names = pieces.columns
    ranked = dealt.withColumn("rank", F.row_number().over(order).cast("long"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, plan = shared.value
        keys = (plan[:, 0] << 48) + plan[:, 1]
        for batch in batches:
            length, salt, rank = (batch.column(c).to_numpy() for c in ("length", "salt", "rank"))
            rank = rank - 1 + before[length, salt]
            _, first_rank, first, each, offset = plan[np.searchsorted(keys, (length << 48) + rank, "right") - 1].T
            placed = [first + (rank - first_rank) // each, offset + (rank - first_rank) % each * length]
            kept = batch.select(names)
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, *map(pa.array, placed)], [*kept.schema.names, "sequence_id", "offset"]
            )

    fields = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return ranked.mapInArrow(run, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """Tokenize documents and pack them into as few sequences of ``capacity`` tokens as best fit finds.

    Needs ``doc_id`` and ``text``; gives one row per piece: ``doc_id``,
    ``piece``, ``start`` (its document's ids before it), ``length``,
    ``ids_crc32``, ``sequence_id``, ``offset`` and ``ids``, the token ids
    themselves as little-endian unsigned 32-bit integers.  A sequence is the
    ids of its pieces in order of ``offset``.  Every document ends with
    ``end_id``, so null and empty texts give one piece of length 1.  Only
    documents longer than a sequence are cut.  Equal lengths are placed in
    order of a hash, then of ``doc_id``; rows that repeat a ``doc_id`` are
    packed like any others.  An empty table gives an empty result.

    Places are worked out without the ids, which only join them in the end, so
    that a frequent length makes no task large.
    """
    tokenized = tokenized_pieces(docs, tokenizer_path, end_id, capacity)
    pieces = written(tokenized.withColumn("key", F.monotonically_increasing_id()), "pieces")
    placed = pack_pieces(pieces.select("key", "doc_id", "piece", "length"), capacity).select("key", "sequence_id", "offset")
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "ids"]
    return pieces.join(placed, "key").select(columns)
