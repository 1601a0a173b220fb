"""Where the tokens of two tokenizers begin and end together, and which of them overlap.

Both tokenizers' ids of a batch of documents lie in Arrow lists.  Flattened,
with segmented cumulative sums of their lengths in bytes, every token has an
end within its document.  A full join of both sides on document and end gives
the cuts: places where both sides end close a group, and every place where any
token ends stands for exactly one overlap of an A token with a B token.

How many documents hold a pair of ids overlapping is counted per batch, and
Spark adds the counts up.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from changeyard.llm.lineage import stored, written
from changeyard.llm.tokens import byte_characters, read_definition

#: Characters of text that are aligned at once; a longer document is aligned alone.
CHUNK = 2_000_000
#: Words whose ids a process remembers.
WORDS = 300_000
#: Different pairs of ids that a task counts before it passes them on.
HELD_PAIRS = 2_000_000
#: Pairs of ids whose counts every task gets; those in fewer documents are joined.
COMMON_PAIRS = 1_000_000

_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_SPACE_INSIDE = re.compile(r"\S ")
#: How byte-level vocabularies split a text into words before merging.
_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


def _quick_encoding(definition: str, labels: list[bytes]) -> tiktoken.Encoding | None:
    """The byte-level tokenizer in a quicker form, if its merges are in the order of their ids.

    It splits texts of Latin letters alike; of others, Unicode versions may
    differ in which characters are letters.
    """
    data = json.loads(definition)
    merges = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
    made = [data["model"]["vocab"][a + b] for a, b in merges]
    if data["pre_tokenizer"].get("type") != "ByteLevel" or made != list(range(256, 256 + len(made))):
        return None
    ranks = {label: i for i, label in enumerate(labels[: 256 + len(made)])}
    return tiktoken.Encoding("words", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={})


class TokenizerPair:
    """Ids by a byte-level tokenizer (A) and by a piece tokenizer (B) of texts behind a space, and what the ids stand for."""

    def __init__(self, definition: str, model: bytes) -> None:
        a = Tokenizer.from_str(definition)
        a.encode_special_tokens = True
        a.no_truncation()
        a.no_padding()
        b = SentencePieceProcessor(model_proto=model)
        as_byte = {c: i for i, c in enumerate(byte_characters())}
        labels = [b""] * a.get_vocab_size()
        special = {t.content for t in a.get_added_tokens_decoder().values()}
        for token, i in a.get_vocab().items():
            labels[i] = token.encode() if token in special else bytes(as_byte[c] for c in token)
        pieces = [b.id_to_piece(i) for i in range(b.get_piece_size())]
        spelled = [bytes.fromhex(_BYTE_PIECE.fullmatch(p)[1]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.labels = pa.array(labels, pa.binary()), pa.array(spelled, pa.binary())
        # No token reaches over a single space into the next word, so a text's ids are those of its words in a row.
        self._by_word = not any(_SPACE_INSIDE.search(label.decode(errors="replace")) for side in (labels, spelled) for label in side)
        self._a, self._b = a, b
        self._quick = _quick_encoding(definition, labels) if self._by_word else None
        self._forget()

    def _forget(self) -> None:
        self._places: dict[str, int] = {}
        self._ids = tuple(pa.array([], pa.list_(pa.int32())) for _ in range(2))

    def _learn(self, words: list[str]) -> None:
        quick = [w for w in words if self._quick and (w.isascii() or max(w) < "\u0250")]
        others = list(set(words).difference(quick)) if len(quick) < len(words) else []
        a = [self._quick.encode_ordinary(" " + w) for w in quick]
        a += [e.ids for e in self._a.encode_batch_fast([" " + w for w in others], add_special_tokens=False)]
        b = self._b.encode(quick + others, num_threads=1)
        self._places.update(zip(quick + others, range(len(self._places), len(self._places) + len(words))))
        self._ids = tuple(pa.concat_arrays([known, pa.array(new, known.type)]) for known, new in zip(self._ids, (a, b)))

    def encode(self, texts: list[str]) -> tuple[pa.ListArray, pa.ListArray]:
        """Both sides' ids of each text.

        Words repeat, so each is encoded once and remembered for later texts.
        """
        split = [_BETWEEN_WORDS.split(t) if self._by_word else [t] for t in texts]
        if len(self._places) > WORDS:
            self._forget()
        new = set(chain.from_iterable(split)).difference(self._places)
        if new:
            self._learn(list(new))
        words = pa.array(np.fromiter(map(self._places.__getitem__, chain.from_iterable(split)), np.int64))
        first = pa.array(np.cumsum([0, *map(len, split)]))
        found = (known.take(words) for known in self._ids)
        return tuple(pa.ListArray.from_arrays(ids.offsets.take(first), pc.list_flatten(ids)) for ids in found)


@lru_cache(maxsize=2)
def tokenizer_pair(definition: str, model: bytes) -> TokenizerPair:
    """The process's tokenizers for their definitions."""
    return TokenizerPair(definition, model)


def _spelled(ids: pa.ListArray, labels: pa.Array) -> pa.Array:
    """The bytes that each document's tokens make when put in a row."""
    row = labels.take(pc.list_flatten(ids))
    sizes = np.concatenate([[0], np.cumsum(pc.binary_length(row).to_numpy())])
    offsets = sizes[ids.offsets.to_numpy()].astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets), row.buffers()[2]])


def _token_ends(ids: pa.ListArray, labels: pa.Array, side: str) -> pa.Table:
    """For every token its document and end in bytes, in one number, and its place in the batch."""
    document = pc.list_parent_indices(ids)
    sums = pc.cumulative_sum(pc.binary_length(labels).cast(pa.int64()).take(pc.list_flatten(ids)))
    before = pa.concat_arrays([pa.array([0], pa.int64()), sums]).take(ids.offsets.slice(0, len(ids)))
    end = pc.subtract(sums, before.take(document))
    return pa.table([pc.add(pc.shift_left(document.cast(pa.int64()), 32), end), np.arange(len(document))], ["document_end", side])


def _group_texts(ids: pa.ListArray, last: pa.Array) -> pa.Array:
    """The ids of each group, comma-joined; ``last`` names the groups' last tokens."""
    offsets = np.concatenate([[0], last.to_numpy() + 1]).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(offsets, pc.list_flatten(ids).cast(pa.string())), ",")


def _offsets(documents: pa.ChunkedArray | pa.Array, n: int) -> np.ndarray:
    """Where the rows of each of ``n`` documents begin in a column of document numbers in order."""
    return np.searchsorted(documents.to_numpy(), np.arange(n + 1)).astype(np.int32)


def align_tokens(a: pa.ListArray, b: pa.ListArray, labels: tuple[pa.Array, pa.Array]) -> pa.Table:
    """One row per document: numbers of tokens, groups and overlaps, the groups as text, the different pairs and their overlaps.

    Both sides of a document must spell the same bytes, one at least.
    """
    ends = _token_ends(a, labels[0], "a").join(_token_ends(b, labels[1], "b"), "document_end", join_type="full outer", use_threads=False)
    ends = ends.sort_by("document_end").combine_chunks()
    ends = ends.append_column("document", pc.shift_right(ends["document_end"], 32))
    shared = ends.filter(pc.and_(pc.is_valid(ends["a"]), pc.is_valid(ends["b"]))).combine_chunks()
    texts = [_group_texts(ids, shared[side].combine_chunks()) for ids, side in ((a, "a"), (b, "b"))]
    groups = pa.ListArray.from_arrays(_offsets(shared["document"], len(a)), pc.binary_join_element_wise(*texts, "|"))
    # Between two cuts lie one A token and one B token: those that end next.
    over = [pc.list_flatten(ids).cast(pa.int64()).take(pc.fill_null_backward(ends[side]).combine_chunks()) for ids, side in ((a, "a"), (b, "b"))]
    links = pa.table([ends["document"], pc.add(pc.shift_left(over[0], 32), over[1])], ["document", "pair"])
    pairs = links.group_by(["document", "pair"], use_threads=False).aggregate([([], "count_all")]).sort_by("document")
    of_pairs = _offsets(pairs["document"], len(a))
    as_lists = lambda name, kind: pa.ListArray.from_arrays(of_pairs, pairs[name].combine_chunks().cast(kind))
    counts = [pc.list_value_length(a), pc.list_value_length(b), pc.list_value_length(groups), np.diff(_offsets(ends["document"], len(a)))]
    return pa.table(
        [*(pa.array(c).cast(pa.int64()) for c in counts), pc.binary_join(groups, ";"), as_lists("pair", pa.int64()), as_lists("count_all", pa.int64())],
        ["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "overlaps"],
    )


def _align_texts(texts: pa.Array, tokenizers: TokenizerPair) -> pa.Table:
    """:func:`align_tokens` for every text; those that the tokens do not spell get a row of nulls."""
    a, b = tokenizers.encode([t or "" for t in texts.to_pylist()])
    behind_space = pc.binary_join_element_wise("", texts, " ").cast(pa.binary())
    whole = pc.and_(*(pc.equal(_spelled(ids, labels), behind_space) for ids, labels in zip((a, b), tokenizers.labels)))
    whole = pc.and_(pc.fill_null(whole, False), pc.not_equal(pc.fill_null(texts, ""), ""))
    aligned = align_tokens(a.filter(whole), b.filter(whole), tokenizers.labels)
    place = pc.subtract(pc.cumulative_sum(whole.cast(pa.int64())), 1)
    return aligned.take(pc.if_else(whole, place, None))


def _chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in slices whose texts are ``CHUNK`` bytes long in all, or single rows."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        done = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, done + CHUNK, side="right")))
        yield batch.slice(start, end - start)
        start = end


def align_documents(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """Align the tokens of a byte-level tokenizer (A) and a piece model (B) in every document.

    Needs ``doc_id`` and ``text``; takes the paths of both definitions.  A
    reads the text behind a space, as B does by itself.  Returns per row:
    ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``; ``groups``, the ids
    between places where both end, as ``a1,a2|b1;a3|b2,b3``; ``pairs``, the
    different overlapping pairs of ids as ``a * 2**32 + b``; ``overlaps``, how
    often each of them does so.  Texts that are null or empty, or that one of the
    tokenizers changes, have zeros and nothing else.  Repeated rows are aligned each.
    """
    with open(piece_model, "rb") as file:
        definitions = docs.sparkSession.sparkContext.broadcast((read_definition(byte_tokenizer), file.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = tokenizer_pair(*definitions.value)
        for batch in batches:
            for part in _chunks(batch):
                found = _align_texts(part.column("text"), tokenizers)
                yield from found.add_column(0, "doc_id", part.column("doc_id")).combine_chunks().to_batches()

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    numbers = ["n_a", "n_b", "n_groups", "n_links"]
    schema = f"doc_id {doc_id}, {' long, '.join(numbers)} long, groups string, pairs array<long>, overlaps array<long>"
    found = docs.select("doc_id", "text").mapInArrow(run, schema)
    return found.fillna(0, numbers).fillna("", ["groups"])


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``pair, n_docs, best`` for every pair of ids in ``pairs``: how many rows hold it, and whether none of its A id's is held by more."""

    def merged(tables: list[pa.Table]) -> pa.Table:
        sums = pa.concat_tables(tables).group_by("pair", use_threads=False).aggregate([("n_docs", "sum")])
        return sums.select(["pair", "n_docs_sum"]).rename_columns(["pair", "n_docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        rows = limit = 0
        for batch in batches:
            pairs = pc.list_flatten(batch.column("pairs"))
            held.append(pa.table([pairs, np.ones(len(pairs), np.int64)], ["pair", "n_docs"]))
            rows += len(pairs)
            if rows >= limit + HELD_PAIRS:
                held = [merged(held)]
                rows = limit = held[0].num_rows
                if limit >= HELD_PAIRS:
                    yield from held[0].combine_chunks().to_batches()
                    held, rows, limit = [], 0, 0
        if held:
            yield from merged(held).combine_chunks().to_batches()

    counts = stored(aligned.select("pairs").mapInArrow(run, "pair long, n_docs long").groupBy("pair").agg(F.sum("n_docs").alias("n_docs")))
    a = F.shiftright("pair", 32)
    most = counts.groupBy(a.alias("a")).agg(F.max("n_docs").alias("most"))  # at most one row per id of the vocabulary
    return counts.join(F.broadcast(most), a == most["a"]).select("pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))


def _commonest(counts: DataFrame) -> tuple[int, np.ndarray]:
    """The least power of two that at most ``COMMON_PAIRS`` pairs reach in documents, and these pairs in order."""
    power = F.floor(F.log2("n_docs")).cast("int")
    levels = {r["power"]: r["count"] for r in counts.groupBy(power.alias("power")).count().collect()}
    least, held = max(levels, default=0) + 1, 0
    while least > 0 and held + levels.get(least - 1, 0) <= COMMON_PAIRS:
        least -= 1
        held += levels.get(least, 0)
    rows = counts.where(power >= least).toArrow().sort_by("pair")
    columns = (rows[name].cast(pa.int64()).to_numpy() for name in ("pair", "n_docs", "best"))
    return least, np.stack(list(columns))


def with_pair_counts(aligned: DataFrame) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to the rows of :func:`align_documents`, in place of ``pairs`` and ``overlaps``.

    ``count_sum`` adds up, over all overlaps of a document, how many documents
    hold the same pair of ids; ``n_best`` counts overlaps whose pair no other
    pair of the same A id exceeds.  The counts of the commonest pairs, a bounded
    number, are given to every task; those of rarer pairs are joined, so that no
    pair is in many rows of the join.
    """
    numbered = written(aligned.withColumn("row", F.monotonically_increasing_id()), "alignment")
    counts = count_pairs(numbered)
    least, table = _commonest(counts)
    common = aligned.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n_docs, best = common.value
        for batch in batches:
            pairs, overlaps = (pc.list_flatten(batch.column(name)).to_numpy() for name in ("pairs", "overlaps"))
            row = pc.list_parent_indices(batch.column("pairs")).to_numpy()
            at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            sums = [np.zeros(batch.num_rows, np.int64) for _ in range(2)]
            for total, value in zip(sums, (best, n_docs)):
                np.add.at(total, row[found], value[at[found]] * overlaps[found])
            offsets = np.searchsorted(row[~found], np.arange(batch.num_rows + 1)).astype(np.int32)
            rare = [pa.ListArray.from_arrays(offsets, values[~found]) for values in (pairs, overlaps)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, sums), *rare], ["row", "n_best", "count_sum", "pairs", "overlaps"])

    summed = numbered.select("row", "pairs", "overlaps").mapInArrow(
        run, "row long, n_best long, count_sum long, pairs array<long>, overlaps array<long>"
    )
    rare = summed.select("row", F.explode(F.arrays_zip("pairs", "overlaps")).alias("of")).select("row", "of.*")
    rest = rare.join(counts.where(f"n_docs < {1 << least}"), rare["pairs"] == counts["pair"]).groupBy("row")
    rest = rest.agg(F.sum(F.col("overlaps") * F.col("best").cast("long")).alias("b"), F.sum(F.col("overlaps") * F.col("n_docs")).alias("c"))
    total = lambda known, more: (F.col(known) + F.coalesce(more, F.lit(0))).alias(known)
    sums = summed.join(rest, "row", "left").select("row", total("n_best", "b"), total("count_sum", "c"))
    return numbered.drop("pairs", "overlaps").join(sums, "row").drop("row")
