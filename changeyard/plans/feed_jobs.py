"""Jobs over the change feed itself: change streams, topic reads, validation, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard import settings
from changeyard.functions.json import parse_message, variant_field
from changeyard.operators.decode import change_stream_images, changes_only
from changeyard.operators.lateness import late_entries
from changeyard.schemas import SNAPSHOT_TABLES
from changeyard.session import run_folder
from changeyard.sources.binlog import allowed, envelopes
from changeyard.sources.feed import distinct_messages, feed_entries, quarantine, row_key, topic_messages
from changeyard.sources.topics import message_key, write_keyed_topics
from changeyard.tables import PlantTables, load_plant_tables


def cdc_snapshot_then_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot rows of the four tables followed by the later feed changes, as one stream."""
    return change_stream_images(load_plant_tables(spark, folder), settings.SNAPSHOT_SEQ)


def cdc_changes_only_job(spark: SparkSession, folder: str, start_seq: int = settings.SNAPSHOT_SEQ) -> DataFrame:
    """Feed changes after ``start_seq`` of every captured table, without a snapshot."""
    feed = load_plant_tables(spark, folder).feed
    return changes_only(feed, start_seq, settings.CAPTURED_TABLE_NAMES)


def topic_source_job(spark: SparkSession, folder: str, topic: str = "military_draw") -> DataFrame:
    """Every message of one topic as text, once per partition offset."""
    return topic_messages(load_plant_tables(spark, folder).feed, topic)


def envelope_validation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write feed messages no job can decode to a side table, unchanged; return where they are and why."""
    side_table = run_folder(spark, "quarantine")
    quarantine(load_plant_tables(spark, folder).feed).write.parquet(side_table)
    return spark.read.parquet(side_table).drop("value")


def feed_distinct_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The feed with repeated deliveries removed, earliest delivery kept."""
    return distinct_messages(load_plant_tables(spark, folder).feed)


def late_changes(feed: DataFrame) -> DataFrame:
    """Changes of the four tables delivered after a later change of the same row."""
    entries = feed_entries(feed, [s.name for s in SNAPSHOT_TABLES]).select(
        "table_name", F.col("key_id").alias("id"), "seq", "type", "arrival_ts"
    )
    late = late_entries(entries, ["table_name", "id"])
    return late.select("table_name", "id", "seq", "type", "arrival_ts", "overtaken")


def late_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Changes delivered after a later change of the same row, with how many overtook them."""
    return late_changes(load_plant_tables(spark, folder).feed)


def keyed_messages(tables: PlantTables) -> DataFrame:
    """The usable changes of both captures as messages with keys: ``capture, position, topic, key, value``.

    Two captures share a topic for each table.  The key names database and row,
    so that a topic keeps the changes of each row in order.
    """
    feed = feed_entries(tables.feed, settings.CAPTURED_TABLE_NAMES, values={"value": F.col("value")})
    records = envelopes(tables.binlog_records, allowed(settings.EAST_DATABASE, settings.CAPTURED_TABLE_NAMES))
    message = parse_message("value")
    records = records.withColumn("key_id", row_key(variant_field(message, "after"), variant_field(message, "before")))

    def messages(rows: DataFrame, capture: str, position: str) -> DataFrame:
        key = message_key(F.col("database"), F.col("key_id")).alias("key")
        return rows.select(F.lit(capture).alias("capture"), F.col(position).alias("position"), F.col("table_name").alias("topic"), key, "value")

    return messages(feed, "change_feed", "seq").unionByName(messages(records, "binlog_records", "log_pos"))


def keyed_topics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the changes of both captures to shared topics with keys; return them as read back."""
    topics = run_folder(spark, "keyed_topics")
    write_keyed_topics(keyed_messages(load_plant_tables(spark, folder)), topics)
    return spark.read.parquet(topics).select("capture", "position", "topic", "key", "value")
