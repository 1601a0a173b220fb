"""Exact duplicates among whole texts, white space aside.

Equal texts are combined in three steps, so that a text copied very often
never meets in one task: rows of one task first (Spark's partial
aggregation), then per digest and salt, then one winner of each salt per
digest.  Every step groups by the text itself, not by its digest alone.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that do not count: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Parts into which the copies of a text are dealt before the last step.
SALTS = 16

#: Over twice the largest doc_id, so that length and id share one number that can be taken apart again.
_ID_SPAN = Decimal(2 * 10**19)


def _rank(length: Column, doc_id: Column) -> Column:
    """One number that is larger for longer texts, then for smaller ids."""
    span = F.lit(_ID_SPAN).cast("decimal(20,0)")
    return (length.cast("decimal(10,0)") * span - doc_id.cast("decimal(19,0)")).cast("decimal(38,0)")


def _ranked_id(rank: Column) -> Column:
    """The doc_id in a rank: what is missing to the nearest multiple of the span."""
    span = F.lit(_ID_SPAN).cast("decimal(20,0)")
    return (F.round(rank / span).cast("decimal(10,0)") * span - rank).cast("long")


def exact_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """Find the row that stays of every group of equal texts.

    Needs ``doc_id`` and ``text``; gives one row per input row: ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the text
    without white space.  The longest original text stays, of these the one
    with the smallest ``doc_id``.  Null texts count as empty ones.  Rows that
    repeat a ``doc_id`` and its text all name that id, and all count in
    ``group_size``.  An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    bare = F.translate(text, WHITE_SPACE, "")
    rows = docs.select("doc_id", F.length(text).alias("length"), bare.alias("bare"))
    salted = (
        rows.select(
            F.xxhash64("bare").alias("digest"),
            F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"),
            "bare",
            _rank(F.col("length"), F.col("doc_id")).alias("rank"),
        )
        .groupBy("digest", "salt", "bare")
        .agg(F.max("rank").alias("rank"), F.count("*").alias("copies"))
    )
    winners = (
        salted.groupBy("digest", "bare")
        .agg(F.max("rank").alias("rank"), F.sum("copies").alias("group_size"))
        .select(F.sha2("bare", 256).alias("text_sha256"), _ranked_id(F.col("rank")).alias("keep_id"), "group_size")
    )
    return (
        rows.select("doc_id", F.sha2("bare", 256).alias("text_sha256"))
        .join(winners, "text_sha256")
        .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")
    )
