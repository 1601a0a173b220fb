"""Change feed messages: parsing, usability checks and de-duplication.

A feed message is one JSON change envelope on a topic::

    {"database", "tableName", "before": {...}, "after": {...}, "type"}

Messages are parsed once into a VARIANT.  A message is *usable* when it is a
JSON object whose ``after`` is an object (possibly empty) and whose
``tableName`` equals the topic it arrived on.  Copies of a message share its
``seq``; de-duplication keeps the earliest delivery.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeyard.functions.json import decode_field, is_json_object, parse_message, variant_field
from changeyard.schemas import CAPTURED_TABLES

#: Validation outcomes, in the order they are checked.
BAD_JSON = "bad_json"
NO_AFTER = "no_after"
UNKNOWN_TABLE = "unknown_table"

KNOWN_TABLES: tuple[str, ...] = tuple(t.name for t in CAPTURED_TABLES)

_DELIVERY_ORDER = ("arrival_ts", "kafka_partition", "kafka_offset")


#: Changes that one millisecond of source time has room for: a ``seq`` is the time times this, plus a number.
SEQ_PER_MILLI = 128


def last_seq_at(day: date) -> int:
    """The largest ``seq`` a change can have in the first millisecond of a UTC day."""
    midnight = datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
    return int(midnight.timestamp()) * 1000 * SEQ_PER_MILLI + SEQ_PER_MILLI - 1


def restrict_seq(feed: DataFrame, after_seq: int | None = None, upto_seq: int | None = None) -> DataFrame:
    """Keep messages with ``after_seq < seq <= upto_seq``; pushed down to the scan."""
    if after_seq is not None:
        feed = feed.where(F.col("seq") > F.lit(after_seq))
    if upto_seq is not None:
        feed = feed.where(F.col("seq") <= F.lit(upto_seq))
    return feed


def parse_feed(feed: DataFrame) -> DataFrame:
    """Add the parsed envelope fields to each message.

    Adds ``_msg`` (VARIANT, null for malformed JSON), ``is_object``,
    ``database``, ``table_name``, ``type``, ``after`` and ``before`` (VARIANTs)
    and ``after_is_object``.
    """
    parsed = feed.select("*", parse_message("value").alias("_msg"))
    msg = F.col("_msg")
    return parsed.select(
        "*",
        is_json_object(msg).alias("is_object"),
        F.try_variant_get(msg, "$.database", "string").alias("database"),
        F.try_variant_get(msg, "$.tableName", "string").alias("table_name"),
        F.try_variant_get(msg, "$.type", "string").alias("type"),
        variant_field(msg, "after").alias("after"),
        variant_field(msg, "before").alias("before"),
        is_json_object(variant_field(msg, "after")).alias("after_is_object"),
    )


def failure_reason(known_tables: Iterable[str] = KNOWN_TABLES) -> Column:
    """First failed check of a feed message, or null when it passes all of them.

    The message is bound to a lambda variable, so that its text is parsed once
    however many checks look at it.
    """
    known = list(known_tables)

    def check(msg: Column) -> Column:
        table = F.try_variant_get(msg, "$.tableName", "string")
        known_here = F.coalesce(table.isin(known) & (table == F.col("topic")), F.lit(False))
        return (
            F.when(~is_json_object(msg), F.lit(BAD_JSON))
            .when(~is_json_object(variant_field(msg, "after")), F.lit(NO_AFTER))
            .when(~known_here, F.lit(UNKNOWN_TABLE))
        )

    return F.transform(F.array(parse_message("value")), check)[0]


def is_usable() -> Column:
    """A parsed message whose ``after`` is an object and whose table names its topic."""
    usable = F.col("is_object") & F.col("after_is_object") & (F.col("table_name") == F.col("topic"))
    return F.coalesce(usable, F.lit(False))


def is_empty_image(image: Column) -> Column:
    """True for ``{}``, false for any other object, null for anything else."""
    return F.size(F.try_variant_get(image, "$", "map<string,variant>")) == 0


def row_key(after: Column, before: Column, key: str = "id") -> Column:
    """Row key from ``after``, or from ``before`` when ``after`` is ``{}``.

    Numeric strings such as ``"7"`` are converted.
    """
    after_key = decode_field(after, key, "bigint")
    return F.when(after_key.isNotNull(), after_key).when(is_empty_image(after), decode_field(before, key, "bigint"))


def feed_entries(
    feed: DataFrame,
    tables: Iterable[str] | None,
    after_seq: int | None = None,
    upto_seq: int | None = None,
    values: dict[str, Column] | None = None,
) -> DataFrame:
    """Usable messages of ``tables`` (None: of every topic), one per distinct ``seq`` (earliest delivery wins).

    Columns: ``seq, table_name, database, type, key_id, arrival_ts`` and
    ``after``, the VARIANT row image; ``key_id`` is the row key (from
    ``before`` when ``after`` is empty).  ``values`` replaces ``after`` by other
    columns computed from the parsed message (see :func:`parse_feed`), so that
    only those are shuffled.  The topic and
    seq filters reach the parquet scan; the de-duplication is one aggregate on
    ``seq`` that combines copies within a task before the shuffle.
    """
    values = values or {"after": F.col("after")}
    raw = restrict_seq(feed, after_seq, upto_seq)
    if tables is not None:
        raw = raw.where(F.col("topic").isin(list(tables)))
    parsed = parse_feed(raw)
    entry = F.struct(
        is_usable().alias("usable"),
        F.col("table_name"),
        F.col("database"),
        F.col("type"),
        row_key(F.col("after"), F.col("before")).alias("key_id"),
        F.col("arrival_ts"),
        *[value.alias(name) for name, value in values.items()],
    )
    # Usable copies sort first, then the earliest delivery.  Filtering on
    # usability after the aggregate keeps the JSON parsed once per message.
    order = F.struct((~is_usable()).alias("unusable"), *[F.col(c) for c in _DELIVERY_ORDER])
    return (
        parsed.groupBy("seq")
        .agg(F.min_by(entry, order).alias("e"))
        .where(F.col("e.usable"))
        .select("seq", "e.*")
        .drop("usable")
    )


def distinct_messages(feed: DataFrame) -> DataFrame:
    """One delivery per ``seq``: earliest ``arrival_ts``, then partition, then offset.

    All six columns are kept as stored; the value text is not parsed.
    """
    cols = ["seq", "topic", "kafka_partition", "kafka_offset", "arrival_ts", "value"]
    order = F.struct(*[F.col(c) for c in _DELIVERY_ORDER])
    return (
        feed.groupBy("seq")
        .agg(F.min_by(F.struct(*[F.col(c) for c in cols[1:]]), order).alias("m"))
        .select("seq", "m.*")
    )


def quarantine(feed: DataFrame, known_tables: Iterable[str] = KNOWN_TABLES) -> DataFrame:
    """Messages no job can decode, once per delivery, with the first failing reason.

    Columns: ``topic, kafka_partition, kafka_offset, seq, reason, value``; the
    value is kept unchanged so the message can be replayed after repair.  Only
    failing messages are shuffled.
    """
    failed = feed.withColumn("reason", failure_reason(known_tables)).where(F.col("reason").isNotNull())
    return failed.dropDuplicates(["topic", "kafka_partition", "kafka_offset"]).select(
        "topic", "kafka_partition", "kafka_offset", "seq", "reason", "value"
    )


def topic_messages(feed: DataFrame, topic: str) -> DataFrame:
    """Every message of one topic as stored, once per (partition, offset)."""
    return (
        feed.where(F.col("topic") == F.lit(topic))
        .select("kafka_partition", "kafka_offset", "seq", "value")
        .dropDuplicates(["kafka_partition", "kafka_offset"])
    )
