"""Raw capture records to change envelopes.

A capture record has a topic ``server.database.table``, an operation code
(``r`` snapshot read, ``c``, ``u``, ``d``, ``t`` truncate) and JSON row images
``before``/``after`` (null when absent).  :func:`envelopes` rewrites records
as the envelopes the reports consume::

    {"database", "tableName", "before": {...}, "after": {...}, "type"}

with ``{}`` for an absent image.  Images are embedded as parsed JSON
(``parse_json``), so they are not double-escaped.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeyard.functions.names import normalize_operation, qualified_name_parts, split_qualified_name

MALFORMED_TOPIC = "malformed_topic"


def distinct_records(records: DataFrame) -> DataFrame:
    """One record per ``log_pos``; replayed copies share it."""
    return records.dropDuplicates(["log_pos"])


def with_names(records: DataFrame) -> DataFrame:
    """Add ``database``, ``table_name`` and ``topic_ok`` (at least three name parts)."""
    return (
        records.withColumn("topic_ok", qualified_name_parts("topic") >= 3)
        .withColumn("database", split_qualified_name("topic", 1))
        .withColumn("table_name", split_qualified_name("topic", 2))
    )


def _image(text: Column) -> Column:
    return F.coalesce(F.try_parse_json(text), F.parse_json(F.lit("{}")))


def envelope_json() -> Column:
    """Envelope text of a named record (see :func:`with_names`)."""
    return F.to_json(
        F.struct(
            F.col("database").alias("database"),
            F.col("table_name").alias("tableName"),
            _image(F.col("before")).alias("before"),
            _image(F.col("after")).alias("after"),
            normalize_operation("op").alias("type"),
        )
    )


def allowed(database: str | None, tables: Iterable[str]) -> Column:
    """Records of ``tables`` (exact, case-sensitive) in ``database`` (any when None)."""
    cond = F.col("table_name").isin(list(tables))
    if database is not None:
        cond = cond & (F.col("database") == F.lit(database))
    return cond


def matching(records: DataFrame, condition: Column) -> DataFrame:
    """Named records that match ``condition``, copies included; these are dropped after it, not before."""
    return with_names(records).where(F.col("topic_ok") & condition)


def envelopes(records: DataFrame, condition: Column) -> DataFrame:
    """Envelopes of well-named records matching ``condition``: ``log_pos, database, table_name, value``."""
    return distinct_records(matching(records, condition)).select(
        "log_pos", "database", "table_name", envelope_json().alias("value")
    )


def quarantined_records(records: DataFrame) -> DataFrame:
    """Records whose topic has fewer than three parts, with the reason."""
    return distinct_records(with_names(records).where(~F.col("topic_ok"))).select(
        "log_pos", "topic", "op", "ts_ms", "before", "after", F.lit(MALFORMED_TOPIC).alias("reason")
    )


def routed_by_table(records: DataFrame, database: str | None, tables: Iterable[str]) -> DataFrame:
    """Envelopes of the allowed tables, each on the topic named after its table."""
    env = envelopes(records, allowed(database, tables))
    return env.select("log_pos", F.col("table_name").alias("topic"), "value")


def routed_by_mapping(records: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Envelopes of mapped tables (any database) on their mapped topics; others dropped."""
    topics = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    env = envelopes(records, F.col("table_name").isin(list(mapping)))
    return env.select("log_pos", F.try_element_at(topics, F.col("table_name")).alias("topic"), "value")


def single_table(records: DataFrame, database: str, table: str, topic: str) -> DataFrame:
    """Envelopes of one exact ``database.table`` under a renamed topic."""
    env = envelopes(records, (F.col("database") == F.lit(database)) & (F.col("table_name") == F.lit(table)))
    return env.select("log_pos", F.lit(topic).alias("topic"), "value")
