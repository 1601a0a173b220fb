"""A corpus cleaned and packed for training, stage by stage.

Each stage takes ``(spark, docs, folder)`` and works on all that the stage
before it kept.  Its result is written as Parquet and read again, so that a
lost executor never costs more than one stage.  All stages but the last give
the columns of ``documents``.  From the first stage to the removal of near
copies there is also a ``row_key``: rows may repeat a ``doc_id`` or have none,
and only a key of its own tells which row of a group stays.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.llm import exact_dedup, language, packing, personal_data, simhash
from changeyard.llm.jobs import WORD_TOKENIZER, corpus_table, tokenizer_path
from changeyard.llm.lineage import stored, written
from changeyard.session import run_folder


ROW_KEY = "row_key"


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Number the rows.  The numbers hold only once the result is written."""
    return docs.withColumn(ROW_KEY, F.monotonically_increasing_id())


def keyed(docs: DataFrame) -> DataFrame:
    """The documents with their row keys; those that come without get some that hold."""
    return docs if ROW_KEY in docs.columns else stored(with_row_keys(docs))


def by_row(docs: DataFrame) -> DataFrame:
    """Texts with the row key in place of ``doc_id``."""
    return docs.select(F.col(ROW_KEY).alias("doc_id"), "text")


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents but those whose row keys are in ``dropped``.

    The keys are written first.  Spark then knows their size when it plans the
    join and, unless they are very many, sends them to the texts instead of
    shuffling and sorting all texts.
    """
    return docs.join(written(dropped, "dropped_rows"), ROW_KEY, "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that look like none of the corpus's languages; note the language of the others."""
    return language.keep_identified(with_row_keys(docs), language.language_samples(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each text."""
    docs = keyed(docs)
    dropped = exact_dedup.exact_duplicates(by_row(docs)).where("not kept")
    return without_rows(docs, dropped.select(F.col("doc_id").alias(ROW_KEY)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the row with the smallest key of each near-duplicate group."""
    docs = keyed(docs)
    dropped = simhash.near_duplicates(by_row(docs)).where("component_id <> doc_id")
    return without_rows(docs, dropped.select(F.col("doc_id").alias(ROW_KEY))).drop(ROW_KEY)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    masked = personal_data.mask_personal_data(docs, personal_data.train_classifier(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize what is left and lay the token ids out in training sequences, each in one file and in order."""
    packed = packing.pack_documents(docs, tokenizer_path(WORD_TOKENIZER))
    return packed.repartition("sequence_id").sortWithinPartitions("sequence_id", "offset")


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs, written = corpus_table(spark, folder, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        path = os.path.join(written, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
