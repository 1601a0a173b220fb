"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit set where more than half of its word
shingles' hashes have it.  Two fingerprints link when few bits differ.

Links are found without comparing all fingerprints.  A fingerprint is cut
into 32 segments of two bits and embedded as its vector of per-segment bit
counts.  The Manhattan distance of two such vectors never exceeds the number
of differing bits, so linked fingerprints are close in the embedding.  The
coordinates are dealt into groups; fingerprints at distance ``d`` agree in
all but ``d`` groups at most, so each pair meets in some cell of a grid that
is keyed by the coordinates of the remaining groups.  Within a cell the
distance of the vectors is checked first, then the bits themselves.  A cell
that holds very many fingerprints is dealt into blocks, and every two blocks
of it meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeyard.llm.components import connected_components
from changeyard.llm.lineage import stored

SEED = 42
#: Two-bit segments of a fingerprint.
SEGMENTS = 32
#: Groups of coordinates beyond the distance: that many must agree in a cell.
AGREEING_GROUPS = 3
#: Cells up to this many fingerprints are compared pair by pair, larger ones by search.
SMALL_CELL = 24
#: Fingerprints a block of a cell holds on average; larger cells are dealt into several blocks.
BLOCK_ROWS = 4096

#: Leading columns that tell the meetings of fingerprints apart.
KEYS = 3

_LOW_BITS = 0x5555555555555555
#: Set bits of each byte value, lowest first.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_PLACE = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a UTF-8 text as an unsigned 64-bit number; 0 if it has no word."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(joined, SEED)]
    else:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1) - 1
        starts = (ends - lengths)[: len(words) - shingle_words + 1].tolist()
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle_words - 1 :].tolist())]
    found = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
    counts = np.bincount((found + _BYTE_PLACE).ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    bits = (2 * counts.ravel() > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, bits``: the SimHash of every document's whole text, as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            bits = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, rows.select("doc_id", F.lit(0).cast("long").alias("bits")).schema)


def grid_masks(max_distance: int) -> list[int]:
    """For each choice of agreeing coordinate groups, the bits of the embedding they cover."""
    count = max_distance + AGREEING_GROUPS
    groups = [0] * count
    for segment in range(SEGMENTS):
        groups[segment * count // SEGMENTS] |= 3 << (2 * segment)
    return [sum(chosen) for chosen in combinations(groups, AGREEING_GROUPS)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def embed(bits):
    """Per-segment bit counts in unary (0 is 00, 1 is 01, 2 is 11), for columns.

    In this form the Manhattan distance of two vectors is the number of
    differing bits of the two words.
    """
    either = bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(_LOW_BITS))
    both = bits.bitwiseAND(F.shiftleft(bits, 1)).bitwiseAND(F.lit(_signed(_LOW_BITS << 1)))
    return either.bitwiseOR(both)


def deal_cells(cells: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``meeting`` to the rows of each ``grid, cell``: any two rows of a cell share one at least.

    A cell of up to ``block_rows`` rows has a single meeting.  A larger one is
    cut into blocks by a hash of ``bits``, with one meeting for every two blocks.
    The larger cells, at most one for every ``block_rows`` rows, are broadcast, so
    that the rows need no shuffle to find the size of their cell.
    """
    large = cells.groupBy("grid", "cell").count().where(F.col("count") > block_rows)
    large = large.select("grid", "cell", F.ceil(F.col("count") / block_rows).cast("int").alias("blocks"))
    sized = cells.join(F.broadcast(large), ["grid", "cell"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    block = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    meetings = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.least(block, other).cast("long") * F.col("blocks") + F.greatest(block, other),
    )
    return sized.select("grid", "cell", F.explode(meetings).alias("meeting"), *cells.drop("grid", "cell").columns)


def link_fingerprints(found: DataFrame, max_distance: int = 3, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Edges ``a, b`` between distinct fingerprints (column ``bits``) at ``max_distance`` bits or fewer.

    The edges connect the same fingerprints as all links together; a cell
    with many close fingerprints gives a tree, not every pair.
    """
    masks = F.array(*[F.lit(_signed(m)) for m in grid_masks(max_distance)])
    placed = found.select("bits", embed(F.col("bits")).alias("counts")).select(
        "bits", "counts", F.posexplode(masks).alias("grid", "mask")
    )
    cells = placed.select("grid", F.col("counts").bitwiseAND(F.col("mask")).alias("cell"), "bits", "counts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bits, counts, cell_ends in _whole_cells(batches):
            a, b = _link_cells(bits, counts, cell_ends, max_distance)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    key = ["grid", "cell", "meeting"]
    dealt = deal_cells(cells, block_rows).repartition(*key).sortWithinPartitions(*key)
    return dealt.mapInArrow(run, "a long, b long").distinct()


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Regroup sorted batches so that no meeting is cut; gives bits, counts and the meetings' end positions."""
    held: list[np.ndarray] = []
    for batch in batches:
        rows = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(KEYS + 2)])
        if not rows.shape[1]:
            continue
        if held and (held[-1][:KEYS, -1] != rows[:KEYS, -1]).any():
            rows = np.concatenate([*held, rows], axis=1)
            held = []
        changes = np.flatnonzero((np.diff(rows[:KEYS], axis=1) != 0).any(axis=0)) + 1
        if len(changes):
            whole = rows[:, : changes[-1]]
            yield whole[KEYS].view(np.uint64), whole[KEYS + 1].view(np.uint64), changes
            rows = rows[:, changes[-1] :].copy()
        held.append(rows)
    if held:
        rows = np.concatenate(held, axis=1)
        yield rows[KEYS].copy().view(np.uint64), rows[KEYS + 1].copy().view(np.uint64), np.array([rows.shape[1]])


def _link_cells(bits, counts, ends, max_distance) -> tuple[np.ndarray, np.ndarray]:
    starts = np.concatenate([[0], ends[:-1]])
    sizes = ends - starts
    small = (sizes > 1) & (sizes <= SMALL_CELL)
    left = np.repeat(ends, sizes) - np.arange(len(bits))  # rows of the cell from this one on
    left[np.repeat(~small, sizes)] = 0
    found_a, found_b = [bits[:0]], [bits[:0]]
    for step in range(1, int(left.max(initial=1))):
        first = np.flatnonzero(left > step)
        second = first + step
        near = np.bitwise_count(counts[first] ^ counts[second]) <= max_distance
        first, second = first[near], second[near]
        near = np.bitwise_count(bits[first] ^ bits[second]) <= max_distance
        found_a.append(bits[first[near]])
        found_b.append(bits[second[near]])
    for start, end in zip(starts[sizes > SMALL_CELL], ends[sizes > SMALL_CELL]):
        for a, b in _search_cell(bits[start:end], counts[start:end], max_distance):
            found_a.append(np.full(len(b), a))
            found_b.append(b)
    return np.concatenate(found_a), np.concatenate(found_b)


def _search_cell(bits, counts, max_distance) -> Iterator[tuple[np.uint64, np.ndarray]]:
    """Breadth-first search: each fingerprint is taken out when it is first reached."""
    while len(bits):
        queue, bits, counts = [(bits[0], counts[0])], bits[1:], counts[1:]
        while queue and len(bits):
            at, count = queue.pop()
            near = np.bitwise_count(counts ^ count) <= max_distance
            near[near] = np.bitwise_count(bits[near] ^ at) <= max_distance
            if near.any():
                yield at, bits[near]
                queue.extend(zip(bits[near], counts[near]))
                bits, counts = bits[~near], counts[~near]


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Needs ``doc_id`` and ``text``; gives one row per input row: ``doc_id``,
    ``fingerprint`` (16 hex digits) and ``component_id``, the smallest
    ``doc_id`` of the group.  Null, empty and blank texts have fingerprint
    zero and form a group like any other equal fingerprints.  Texts shorter
    than a shingle count as one shingle.  Rows that repeat a ``doc_id`` are
    treated as documents of their own.  An empty table gives an empty result.
    """
    found = stored(fingerprints(docs, shingle_words))
    distinct = found.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(link_fingerprints(distinct.select("bits"), max_distance))
    members = roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
    linked = members.join(distinct, members["node"] == distinct["bits"]).select("bits", "root", "first_id")
    first = linked.groupBy("root").agg(F.min("first_id").alias("linked_id"))
    labels = distinct.join(linked.join(first, "root").select("bits", "linked_id"), "bits", "left").select(
        "bits", F.coalesce("linked_id", "first_id").alias("component_id")
    )
    return found.join(labels, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )
