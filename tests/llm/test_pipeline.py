import random

import corpus_pipeline
import numpy as np
import pyarrow as pa
from changeyard.llm.batches import portions
from tokenizers import Tokenizer


def test_one_row_of_each_text_stays(llm_spark, tokenizer_dir, scratch):
    random.seed(4)
    words = [f"{a}{b}" for a in ("stone", "river", "house", "light", "paper") for b in ("s", "d", "ly", "ful", "less", "ing")]
    texts = [" ".join(random.choice(words) for _ in range(80)) for _ in range(6)]
    # Row 1 twice, two texts under id 2, the text of 2 again under 3, and two rows without an id, one of them a copy.
    ids = [(1, 0), (1, 0), (2, 1), (2, 2), (3, 1), (None, 3), (None, 4), (None, 0), (5, 5)]
    rows = [(doc_id, texts[at], "en", "s", len(texts[at])) for doc_id, at in ids]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    llm_spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    docs = llm_spark.read.parquet(f"{scratch}/documents.parquet")
    for at, (_, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        stage(llm_spark, docs, scratch).write.parquet(f"{scratch}/{at}")
        docs = llm_spark.read.parquet(f"{scratch}/{at}")
    assert sorted(r["text"] for r in docs.collect()) == sorted(texts)
    assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert corpus_pipeline.run(llm_spark, scratch).count() == len(texts)


def test_copies_are_removed_without_shuffling_the_texts(llm_spark, scratch):
    texts = ["The river runs past the stone house.", "the river runs past the stone house.", "Paper burns.", "Paper burns."]
    rows = [(key, key, text) for key, text in enumerate(texts)]
    llm_spark.createDataFrame(rows, "row_key long, doc_id long, text string").write.parquet(f"{scratch}/docs")
    docs = llm_spark.read.parquet(f"{scratch}/docs")
    for stage, kept in ((corpus_pipeline.drop_exact_copies, [0, 1, 2]), (corpus_pipeline.drop_near_copies, [0, 2])):
        found = stage(llm_spark, docs, scratch)
        assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
        assert sorted(r["doc_id"] for r in found.collect()) == kept


def test_portions_hold_all_rows_in_order():
    batches = [pa.RecordBatch.from_pydict({"n": list(range(a, b))}) for a, b in ((0, 10_000), (10_000, 10_000), (10_000, 10_003))]
    found = list(portions(iter(batches), 1024))
    assert max(batch.num_rows for batch in found) == 1024
    assert pa.Table.from_batches(found)["n"].to_pylist() == list(range(10_003))


def test_sequences_hold_the_tokens_of_the_texts(llm_spark, tokenizer_dir, scratch):
    texts = ["The river runs past the stone house.", "", "Paper burns with a bright light. " * 900]
    docs = llm_spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    corpus_pipeline.pack_sequences(llm_spark, docs, scratch).write.parquet(f"{scratch}/packed")
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    found = llm_spark.read.parquet(f"{scratch}/packed").orderBy("doc_id", "piece").collect()
    for doc_id, text in enumerate(texts):
        ids = b"".join(r["ids"] for r in found if r["doc_id"] == doc_id)
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
