"""The corpus operators applied to the tables of a folder.

Each job takes ``(spark, folder)``, reads whole tables ``<name>.parquet`` and
derives digests from the operators' results, so that two runs can be compared
without moving texts, ids or spans.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.llm import (
    alignment,
    bpe_automaton,
    exact_dedup,
    language,
    license_scan,
    neighbours,
    packing,
    page_text,
    personal_data,
    simhash,
    token_store,
)
from changeyard.llm.deploy import share_package
from changeyard.session import run_folder
from changeyard.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the corpus, with this package at hand for the tasks that read it."""
    share_package(spark)
    return read_table(spark, folder, name)


def main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, with its length in code points."""
    text = page_text.extract_text(corpus_table(spark, folder, "pages"))
    return text.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(corpus_table(spark, folder, "documents"))


def license_notices_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in every document."""
    return license_scan.scan_licenses(corpus_table(spark, folder, "documents"))


def token_round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again; digests of both."""
    path = tokenizer_path(BYTE_TOKENIZER)
    encoded = bpe_automaton.encode_documents(corpus_table(spark, folder, "documents"), path)
    decoded = bpe_automaton.decode_documents(encoded, path, keep=["ids"])
    return decoded.select(
        "doc_id",
        F.floor(F.length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest embeddings of every twentieth one."""
    vectors = corpus_table(spark, folder, "embeddings")
    return neighbours.search(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def token_store_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a new token store and read their places and checksums back."""
    store = run_folder(spark, "token_store")
    token_store.write_token_store(corpus_table(spark, folder, "documents"), store, tokenizer_path(WORD_TOKENIZER))
    return token_store.read_token_store(spark, store)


def _joined(spans: Column) -> Column:
    parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return F.array_join(parts, ",")


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest for the base kinds, and all spans."""
    docs = corpus_table(spark, folder, "documents")
    found = personal_data.find_personal_data(docs, personal_data.train_classifier(docs))
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    return found.select(
        "doc_id",
        *map(number, personal_data.BASE_KINDS),
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
    )


def packed_sequences_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies when all are packed into sequences of 4096 tokens."""
    return packing.pack_documents(corpus_table(spark, folder, "documents"), tokenizer_path(WORD_TOKENIZER)).drop("ids")


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The row that stays of every group of documents with equal text."""
    return exact_dedup.exact_duplicates(corpus_table(spark, folder, "documents"))


def languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of them; the others are held out."""
    docs = corpus_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = language.identify_languages(docs, language.language_samples(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def token_alignment_job(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers fit together in every document; a digest of the groups."""
    docs = corpus_table(spark, folder, "documents")
    aligned = alignment.align_documents(docs, tokenizer_path(BYTE_TOKENIZER), tokenizer_path(PIECE_MODEL))
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    kept = [c for c in aligned.columns if c != "groups"]
    counted = alignment.with_pair_counts(aligned.select(*kept, digest))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
