import os
import random
import tracemalloc
import zlib

import numpy as np
import pytest
from changeyard.llm.bpe_automaton import ByteBpe, decode_documents, encode_documents
from changeyard.llm.packing import best_fit_decreasing, pack_documents
from changeyard.llm.token_store import EliasFano, read_token_store, write_token_store
from changeyard.llm.tokens import WordEncoder, encoding, read_definition
from tokenizers import Tokenizer


def random_texts():
    random.seed(8)
    pool = " \n\t'aAbeé!.,…ßİΣσς123½²一́​\x1c\x85\xa0　🙂"
    texts = ["".join(random.choice(pool) for _ in range(random.randint(0, 40))) for _ in range(1500)]
    return texts + ["a" * 3000, "aaab" * 200, " " * 50 + "x", "x<|endoftext|>y", "I'm don'T we'LL"]


@pytest.mark.parametrize("name, kind", [("byte_bpe_50k.json", ByteBpe), ("word_bpe_49k.json", WordEncoder)])
def test_encoders_match_the_library(tokenizer_dir, name, kind):
    path = os.path.join(tokenizer_dir, name)
    library, own = Tokenizer.from_file(path), kind(read_definition(path))
    for text in random_texts():
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids, text


def test_every_letter_keeps_its_ids(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library, own = Tokenizer.from_file(path), WordEncoder(read_definition(path))
    letters = [c for c in map(chr, range(0x80, 0x30000)) if c.isalpha() and (c < "\u3000" or ord(c) % 97 == 0)]
    texts = [form for c in letters for form in (c, f"Ma{c}a", f"{c}.")] + ["Ɗaki da Ɓera", "Ɓ Ɔ", "Azərbaycan Əhməd"]
    for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(own.encode(text), "<u4").tolist() == expected.ids, text


def test_a_task_keeps_few_words_and_none_after_its_end(tokenizer_dir):
    definition = read_definition(os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    once = [f"word{'abcdefghij'[n % 10]}{n}x" for n in range(20_000)]
    with encoding(definition) as encode:
        encode("")
    tracemalloc.start()
    try:
        with encoding(definition) as encode:
            encode(" ".join(once))
            new = tracemalloc.get_traced_memory()[0]
            encode(" ".join(once * 2))
            repeated = tracemalloc.get_traced_memory()[0]
        left = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert new < repeated / 4
    assert left < repeated / 20


def test_documents_survive_encoding(odd_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    decoded = decode_documents(encode_documents(odd_docs, path), path).collect()
    assert sorted(map(tuple, decoded)) == sorted((r["doc_id"], r["text"] or "") for r in odd_docs.collect())


def test_elias_fano_gives_every_entry():
    rng = np.random.default_rng(3)
    for values in ([], [0], [7], [0, 0, 0], [5] * 2000, rng.integers(0, 10**12, 3000), rng.integers(0, 50, 3000)):
        values = np.sort(np.array(values, dtype=np.int64))
        stored = EliasFano.from_bytes(EliasFano.of(values).to_bytes())
        assert len(stored) == len(values)
        assert stored.select(np.arange(len(values))).tolist() == values.tolist()


def test_store_round_trip(odd_docs, tokenizer_dir, scratch):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    expected = sorted((r["doc_id"], library.encode(r["text"] or "", add_special_tokens=False).ids + [1]) for r in odd_docs.collect())
    for number, shard_ids in enumerate((4, 1 << 20)):
        folder = os.path.join(scratch, str(number))
        write_token_store(odd_docs, folder, path, shard_ids=shard_ids)
        found = sorted(read_token_store(odd_docs.sparkSession, folder, with_ids=True).collect(), key=lambda r: r["start"])
        assert [(r["doc_id"], r["ids"]) for r in found] == expected
        assert [r["start"] for r in found] == np.cumsum([0] + [len(ids) for _, ids in expected])[:-1].tolist()
        assert all(r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in found)
    write_token_store(odd_docs.limit(0), os.path.join(scratch, "none"), path)
    assert read_token_store(odd_docs.sparkSession, os.path.join(scratch, "none")).count() == 0


def rooms_one_by_one(lengths, capacity):
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [room for room in rooms if room >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append(min(fitting, default=capacity) - length)
    return sorted(rooms)


def test_best_fit_matches_one_document_at_a_time():
    random.seed(6)
    for _ in range(200):
        capacity = random.choice([5, 17, 64])
        lengths = [random.randint(1, random.choice([3, capacity])) for _ in range(random.randint(0, 90))]
        used = {}
        for length, _, first, each, _ in (plan := best_fit_decreasing(np.bincount(lengths, minlength=capacity + 1), capacity)):
            rows = plan[plan[:, 0] == length]
            for rank in range(lengths.count(length)):
                row = rows[np.searchsorted(rows[:, 1], rank, "right") - 1]
                if row[2] == first:
                    used.setdefault(first + (rank - row[1]) // each, set()).add((length, rank))
        rooms = [capacity - sum(length for length, _ in docs) for docs in used.values()]
        assert sorted(rooms) == rooms_one_by_one(lengths, capacity)


def test_packed_sequences_have_no_gaps(odd_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    rows = pack_documents(odd_docs, path, capacity=64).collect()
    sequences = {}
    for row in rows:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for pieces in sequences.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert {r["doc_id"] for r in rows} == {r["doc_id"] for r in odd_docs.collect()}
    assert all(len(r["ids"]) == 4 * r["length"] and zlib.crc32(r["ids"]) == r["ids_crc32"] for r in rows)
    assert pack_documents(odd_docs.limit(0), path).count() == 0
