"""Topics as folders of parquet (and their Kafka equivalents).

A topic is written as ``<root>/topic=<name>/part-*.parquet`` with the
message text in ``value``; one write routes every row by its ``topic``
column.  Reading a topic back is a partition-pruned scan.  On a cluster with
the Kafka connector the same DataFrames go to ``format("kafka")`` with the
``topic`` and ``value`` columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_topics(messages: DataFrame, root: str, mode: str = "append") -> None:
    """Write messages (with a ``topic`` column) to one folder per topic."""
    messages.write.mode(mode).partitionBy("topic").parquet(root)


def message_key(database: Column, row_id: Column) -> Column:
    """Key that all changes of one row share and rows of other databases never do; null if a part is missing."""
    return F.concat(database, F.lit("."), row_id.cast("string"))


def write_keyed_topics(messages: DataFrame, root: str) -> None:
    """Write messages to one folder per topic, those with equal keys together and by ``position``.

    With the Kafka connector the same columns, ``topic``, ``key`` and ``value``,
    go to ``format("kafka")``, whose partitions follow the keys.
    """
    together = messages.repartition("topic", F.coalesce("key", F.col("position").cast("string")))
    together.sortWithinPartitions("topic", "position").write.partitionBy("topic").parquet(root)


def read_topic(spark: SparkSession, root: str, topic: str, schema: StructType | None = None) -> DataFrame:
    """Every message of ``topic`` under ``root`` (pruned to that topic's folder)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root).where(F.col("topic") == F.lit(topic))


def kafka_source_options(bootstrap_servers: str, topics: str) -> dict[str, str]:
    """Options for ``readStream.format("kafka")`` reading ``topics`` from the earliest offset."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topics,
        "startingOffsets": "earliest",
        "includeHeaders": "true",
    }


def kafka_feed(records: DataFrame) -> DataFrame:
    """Kafka records as change-feed messages; ``seq`` is the number in the record's header of that name."""
    seq = F.filter("headers", lambda h: h["key"] == "seq")
    return records.select(
        F.get(seq, F.lit(0))["value"].cast("string").cast("bigint").alias("seq"),
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("value").cast("string").alias("value"),
    )
