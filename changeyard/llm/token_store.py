"""Token ids of a corpus in a compact binary store with random access by document.

The store is a Parquet table with one row for each shard, so that any file
system Spark knows can hold it and a lost task leaves no half-written file.
A shard holds the ids of consecutive documents in one array of the narrowest
width, and two Elias-Fano sequences: where each document ends, and which
``doc_id`` it has.  These take about two bits a document beyond the logarithm
of the mean gap, and a select directory finds any entry without decoding the
others.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.llm.tokens import encoding, read_definition

#: A shard is closed once it holds this many ids.
SHARD_IDS = 1 << 21

#: Bits of the upper part for each entry of the select directory.
_BLOCK = 512
_HEADER = struct.Struct("<QBQQ")


class EliasFano:
    """A non-decreasing sequence of numbers from 0 up, with constant-time access by position."""

    def __init__(self, count: int, width: int, low: np.ndarray, high: np.ndarray, ones: np.ndarray) -> None:
        self._count, self._width = count, width
        self._low, self._high, self._ones = low, high, ones

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, dtype=np.int64)
        count = len(values)
        width = max(0, int(values[-1] // count).bit_length() - 1) if count else 0
        low = (values[:, None] >> np.arange(width)) & 1
        places = (values >> width) + np.arange(count)
        high = np.zeros(-(-(int(places[-1]) + 1 if count else 0) // _BLOCK) * _BLOCK, dtype=np.uint8)
        high[places] = 1
        ones = high.reshape(-1, _BLOCK).sum(axis=1, dtype=np.uint32)
        before = (np.cumsum(ones) - ones).astype("<u4")
        pack = lambda bits: np.packbits(bits.astype(np.uint8).ravel(), bitorder="little")
        return cls(count, width, pack(low), pack(high), before)

    def __len__(self) -> int:
        return self._count

    def select(self, at: np.ndarray) -> np.ndarray:
        """The numbers at positions ``at``."""
        at = np.asarray(at, dtype=np.int64)
        block = np.searchsorted(self._ones, at, "right") - 1
        bits = np.unpackbits(self._high.reshape(-1, _BLOCK // 8)[block], axis=1, bitorder="little")
        seen = np.cumsum(bits, axis=1, dtype=np.int32)
        place = block * _BLOCK + np.argmax(seen > (at - self._ones[block])[:, None], axis=1)
        value = (place - at) << self._width
        for bit in range(self._width):
            where = at * self._width + bit
            value |= ((self._low[where >> 3] >> (where & 7)) & 1).astype(np.int64) << bit
        return value

    def to_bytes(self) -> bytes:
        head = _HEADER.pack(self._count, self._width, len(self._low), len(self._high))
        return head + self._low.tobytes() + self._high.tobytes() + self._ones.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, width, low, high = _HEADER.unpack_from(data)
        parts = np.frombuffer(data, np.uint8, offset=_HEADER.size)
        return cls(count, width, parts[:low], parts[low : low + high], parts[low + high :].copy().view("<u4"))


def _shard(number: int, doc_ids: list[int], ends: list[int], ids: list[bytes]) -> dict:
    tokens = np.frombuffer(b"".join(ids), "<u4")
    width = 2 if tokens.max(initial=0) < 1 << 16 else 4
    base = doc_ids[0]
    return {
        "shard": number,
        "first_id": base,
        "n_ids": len(tokens),
        "id_bytes": width,
        "ids": tokens.astype(f"<u{width}").tobytes(),
        "ends": EliasFano.of(np.array(ends)).to_bytes(),
        "doc_ids": EliasFano.of(np.array([d - base for d in doc_ids])).to_bytes(),
    }


SHARD_SCHEMA = pa.schema(
    [("shard", pa.int64()), ("first_id", pa.int64()), ("n_ids", pa.int64()), ("id_bytes", pa.int32())]
    + [(name, pa.binary()) for name in ("ids", "ends", "doc_ids")]
)


def write_token_store(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 1, shard_ids: int = SHARD_IDS
) -> None:
    """Encode every document and write the ids to ``folder``, a new folder, in ascending ``doc_id`` order.

    Needs ``doc_id`` (a whole number) and ``text``.  Null texts count as empty
    ones; each document ends with ``end_id``.  Rows that repeat a ``doc_id``
    are stored next to each other.  A document longer than a shard has one of
    its own.  An empty table gives a store without shards.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with encoding(definition.value) as encode:
            number, held = TaskContext.get().partitionId() << 32, 0
            doc_ids, ends, ids = [], [], []
            for batch in batches:
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                    ids.append(encode(text.as_py()) + end)
                    held += len(ids[-1]) // 4
                    doc_ids.append(doc_id)
                    ends.append(held)
                    if held >= shard_ids:
                        yield pa.RecordBatch.from_pylist([_shard(number, doc_ids, ends, ids)], SHARD_SCHEMA)
                        number, held, doc_ids, ends, ids = number + 1, 0, [], [], []
            if doc_ids:
                yield pa.RecordBatch.from_pylist([_shard(number, doc_ids, ends, ids)], SHARD_SCHEMA)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = "shard long, first_id long, n_ids long, id_bytes int, ids binary, ends binary, doc_ids binary"
    ordered.mapInArrow(run, schema).write.parquet(folder)


def read_token_store(spark: SparkSession, folder: str, with_ids: bool = False) -> DataFrame:
    """One row per stored document: ``doc_id, start, n_tokens, ids_crc32`` and, if asked for, ``ids``.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    checksum of the ids as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.parquet(folder)
    # Sixteen bytes for each shard of millions of ids.
    sizes = np.array(sorted((r["shard"], r["n_ids"]) for r in shards.select("shard", "n_ids").collect())).reshape(-1, 2)
    shared = spark.sparkContext.broadcast((sizes[:, 0], np.cumsum(sizes[:, 1]) - sizes[:, 1]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, starts = shared.value
        for batch in batches:
            for row in batch.to_pylist():
                tokens = np.frombuffer(row["ids"], f"<u{row['id_bytes']}")
                ends, doc_ids = EliasFano.from_bytes(row["ends"]), EliasFano.from_bytes(row["doc_ids"])
                base = int(starts[np.searchsorted(numbers, row["shard"])])
                for first in range(0, len(ends), 4096):
                    at = np.arange(first, min(first + 4096, len(ends)))
                    end = ends.select(at)
                    begin = np.concatenate([ends.select(at[:1] - 1) if first else [0], end[:-1]]).astype(np.int64)
                    parts = [tokens[a:b].astype("<u4") for a, b in zip(begin, end)]
                    columns = [row["first_id"] + doc_ids.select(at), base + begin, end - begin]
                    columns.append(np.array([zlib.crc32(p) for p in parts], dtype=np.int64))
                    arrays, names = [pa.array(c) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"]
                    if with_ids:
                        arrays.append(pa.array([p.astype(np.int32) for p in parts], pa.list_(pa.int32())))
                        names.append("ids")
                    yield pa.RecordBatch.from_arrays(arrays, names)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return shards.select("shard", "first_id", "id_bytes", "ids", "ends", "doc_ids").mapInArrow(run, schema)
