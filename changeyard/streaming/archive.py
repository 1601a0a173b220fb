"""Topics of the change feed followed as a stream and kept as stored.

Each micro-batch is written, values untouched, under its own batch id.  A
restarted query goes on behind the last committed micro-batch, and a replayed
one replaces only its own folder.  What is stored so far is a change feed
like any other: every function over a feed gives its result as of now, and
counts repeated deliveries once, in whichever batches they came.  The stream
itself keeps no state.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeyard.schemas import CHANGE_FEED_SCHEMA
from changeyard.session import finished_batches
from changeyard.tables import PlantTables


class FeedArchive:
    """The messages of ``topics``, stored under ``root`` as they arrive."""

    def __init__(self, spark: SparkSession, root: str, topics: Iterable[str]) -> None:
        self.spark = spark
        self.root = root
        self.topics = list(topics)

    def _folder(self, batch_id: int) -> str:
        return os.path.join(self.root, f"batch_id={batch_id}")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` function that stores a micro-batch of feed messages."""
        kept = batch.where(F.col("topic").isin(self.topics)).select(CHANGE_FEED_SCHEMA.names)
        kept.write.mode("overwrite").parquet(self._folder(batch_id))

    def start(self, messages: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Follow a stream of feed messages; ``trigger`` defaults to a micro-batch every 3 seconds."""
        return (
            messages.writeStream.foreachBatch(self.store)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "3 seconds"}))
            .start()
        )

    def messages(self) -> DataFrame:
        """Every message stored so far; none before the first micro-batch."""
        folders = [self._folder(b) for b in finished_batches(self.spark, self.root)]
        if not folders:
            return self.spark.createDataFrame([], CHANGE_FEED_SCHEMA)
        return self.spark.read.schema(CHANGE_FEED_SCHEMA).parquet(*folders)

    def tables(self, **snapshots: DataFrame) -> PlantTables:
        """The stored feed together with the snapshot tables that it continues."""
        return PlantTables(change_feed=self.messages(), **snapshots)
