import os
from collections import Counter

from changeyard.llm import alignment
from changeyard.llm.tokens import byte_characters
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer


def spelled_tokens(folder):
    """For a text, the ids and bytes of both libraries' tokens, one by one."""
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    as_byte = {c: i for i, c in enumerate(byte_characters())}

    def spell(text):
        ours = [(i, bytes(as_byte[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
        pieces = [(i, b.id_to_piece(i)) for i in b.encode(text)]
        return ours, [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]

    return spell


def spans(tokens):
    end = 0
    for token, label in tokens:
        yield token, end, end + len(label)
        end += len(label)


def one_by_one(texts, spell):
    """Every overlap found by comparing all tokens of a text with each other."""
    rows, documents = [], Counter()
    for text in texts:
        a, b = spell(text) if text else ([], [])
        if not text or any(b"".join(label for _, label in side) != (" " + text).encode() for side in (a, b)):
            rows.append((0, 0, 0, "", Counter()))
            continue
        a, b = list(spans(a)), list(spans(b))
        links = Counter((x, y) for x, p, q in a for y, r, s in b if p < s and r < q)
        cuts = [0, *sorted({q for _, _, q in a} & {s for _, _, s in b})]
        ids = lambda side, p, q: ",".join(str(t) for t, r, s in side if p <= r and s <= q)
        groups = [f"{ids(a, p, q)}|{ids(b, p, q)}" for p, q in zip(cuts, cuts[1:])]
        rows.append((len(a), len(b), len(groups), ";".join(groups), links))
        documents.update(links.keys())
    best = Counter()
    for (a, _), n in documents.items():
        best[a] = max(best[a], n)
    return [
        (*row[:3], sum(row[4].values()), row[3], sum(n for p, n in row[4].items() if documents[p] == best[p[0]]), sum(n * documents[p] for p, n in row[4].items()))
        for row in rows
    ]


def test_alignment_equals_comparing_all_tokens(llm_spark, tokenizer_dir, monkeypatch):
    texts = ["Unbelievable tokenisation, isn't it?", "the cat sat on the mat", "the cat  sat \n\n on\tthe mat ", " ", "  two", None, ""]
    texts += ["a▁b", "x<|endoftext|>y </s> <0x41>", "Straße \xa0 \xa0 ΟΔΟΣ 東京 🙂 é ½²", "\x00\x1c \x85 a", "the cat sat on the mat", "x" * 3000]
    table = llm_spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'k' pair", "1 n_a").repartition(3)
    expected = one_by_one(texts, spelled_tokens(tokenizer_dir))
    paths = (os.path.join(tokenizer_dir, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = alignment.align_documents(table, *paths)
    for common in (1_000_000, 5, 0):  # with all, few and none of the counts in every task
        monkeypatch.setattr(alignment, "COMMON_PAIRS", common)
        rows = alignment.with_pair_counts(aligned).orderBy("doc_id").collect()
        assert [(r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in rows] == expected
    assert alignment.with_pair_counts(aligned.limit(0)).count() == 0
