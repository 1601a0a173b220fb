"""The change feed followed as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeyard.schemas import CHANGE_FEED_SCHEMA


def read_feed_stream(spark: SparkSession, feed_dir: str, max_files: int | None = None) -> DataFrame:
    """Change-feed messages as a stream with the declared feed schema.

    Repeated deliveries stay in: copies of a message share its seq, and the
    keyed tables and maintained reports count each seq once.  So the stream
    itself keeps no state, however long it runs.
    """
    reader = spark.readStream.schema(CHANGE_FEED_SCHEMA)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(feed_dir)


def spread(batch: DataFrame) -> DataFrame:
    """The messages of a micro-batch dealt to all tasks, copies of a message to the same one.

    Parsing takes most of a batch's time, and a batch of few files is read by
    few tasks.
    """
    return batch.repartition("seq")
