"""Streaming capture ingest: raw records to envelopes on one folder per topic.

Malformed records (a topic with fewer than three names) go to a quarantine
table with the reason; envelopes of the allowed tables go to
``<topics>/batch_id=<n>/topic=<table>/``.  Both writes overwrite the batch's
own folder, so a replayed micro-batch cannot duplicate output, and the
query's checkpoint makes a restart continue after the last committed batch.
A record that the connector sends again in a later micro-batch is stored
again and dropped by :func:`read_published`, so the stream keeps no state.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeyard.operators.fanout import tagged
from changeyard.schemas import CAPTURE_RECORD_SCHEMA
from changeyard.sources.binlog import allowed, envelopes, quarantined_records, single_table


def read_records_stream(spark: SparkSession, records_dir: str, max_files: int | None = None) -> DataFrame:
    """Raw capture records as a stream with the declared record schema."""
    reader = spark.readStream.schema(CAPTURE_RECORD_SCHEMA)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(records_dir)


def _batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def ingest_batch_writer(
    topics_root: str,
    quarantine_root: str,
    route: Callable[[DataFrame], DataFrame],
    debug_root: str | None = None,
    debug_tag: str = "",
):
    """``foreachBatch`` function writing envelopes per topic and quarantined records."""

    def write(batch: DataFrame, batch_id: int) -> None:
        cached = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            quarantined_records(cached).write.mode("overwrite").parquet(_batch_path(quarantine_root, batch_id))
            routed = route(cached)
            routed.write.mode("overwrite").partitionBy("topic").parquet(_batch_path(topics_root, batch_id))
            if debug_root is not None:
                tagged(routed, debug_tag).write.mode("overwrite").parquet(_batch_path(debug_root, batch_id))
        finally:
            cached.unpersist()

    return write


def start_ingest(
    spark: SparkSession,
    records_dir: str,
    topics_root: str,
    quarantine_root: str,
    checkpoint: str,
    database: str,
    tables: Iterable[str],
    trigger: dict | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Follow raw records and publish envelopes of ``database``'s ``tables``, one topic per table.

    ``trigger`` defaults to a micro-batch every 10 seconds.
    """
    names = list(tables)

    def route(batch: DataFrame) -> DataFrame:
        env = envelopes(batch, allowed(database, names))
        return env.select("log_pos", F.col("table_name").alias("topic"), "value")

    stream = read_records_stream(spark, records_dir, max_files)
    return (
        stream.writeStream.foreachBatch(ingest_batch_writer(topics_root, quarantine_root, route))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )


def start_single_table_capture(
    spark: SparkSession,
    records_dir: str,
    topics_root: str,
    quarantine_root: str,
    debug_root: str,
    checkpoint: str,
    database: str,
    table: str,
    topic: str,
    debug_tag: str = "",
    trigger: dict | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Capture one table under a renamed topic, with a tagged debug copy of every envelope."""

    def route(batch: DataFrame) -> DataFrame:
        return single_table(batch, database, table, topic)

    stream = read_records_stream(spark, records_dir, max_files)
    writer = ingest_batch_writer(topics_root, quarantine_root, route, debug_root, debug_tag)
    return (
        stream.writeStream.foreachBatch(writer)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )


def read_published(spark: SparkSession, topics_root: str) -> DataFrame:
    """Every envelope published so far, once per ``log_pos``: ``log_pos, value, topic``.

    Also reads the quarantined records and the tagged copies, with their own columns.
    """
    return spark.read.parquet(topics_root).drop("batch_id").dropDuplicates(["log_pos"])
