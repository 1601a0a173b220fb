"""The whole warehouse refreshed from the topics in one job.

Seven targets are kept: messages that no job can decode, the four current
tables, and both reports over them.  Micro-batches keep the rows of the tables
and set bad messages aside; when everything on the topics is read, the tables
and reports are written anew.  Every target has a folder per refresh with a
mark of its own, so after a stop between two targets only those that are
missing are written, and a refresh without new messages writes nothing.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard import settings
from changeyard.plans.drawing_details import drawing_details
from changeyard.plans.station_progress import station_progress
from changeyard.schemas import SNAPSHOT_TABLES
from changeyard.session import finished_batches
from changeyard.sources.feed import quarantine
from changeyard.streaming.replica import ReplicaFeed

QUARANTINE = "quarantine"
_PLACE = ["topic", "kafka_partition", "kafka_offset"]


class Warehouse:
    """The targets stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, snapshot_seq: int = settings.SNAPSHOT_SEQ) -> None:
        self.spark = spark
        self.root = root
        self.tables = ReplicaFeed(spark, os.path.join(root, "tables"), snapshot_seq=snapshot_seq)

    def _target(self, name: str, *batch: int) -> str:
        return os.path.join(self.root, "targets", name, *[f"batch_id={b}" for b in batch])

    def seed(self, snapshots: dict[str, DataFrame]) -> None:
        """Begin with the rows of the snapshot tables."""
        self.tables.seed(snapshots)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` function that applies a micro-batch of feed messages."""
        messages = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            bad = quarantine(messages)
            earlier = [b for b in finished_batches(self.spark, self._target(QUARANTINE)) if b < batch_id]
            if earlier:
                known = self.spark.read.parquet(*(self._target(QUARANTINE, b) for b in earlier))
                bad = bad.join(known.select(_PLACE), _PLACE, "left_anti")
            bad.write.mode("overwrite").parquet(self._target(QUARANTINE, batch_id))
            self.tables.process(messages, batch_id)
        finally:
            messages.unpersist()

    def publish(self, batch_id: int) -> None:
        """Write the current tables and the reports as they stand after a batch, unless they are there."""
        current = self.tables.current().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows = {
                s.name: current.where(F.col("table_name") == s.name).select(F.from_json("record", s.struct()).alias("r")).select("r.*")
                for s in SNAPSHOT_TABLES
            }
            releases, plans = rows["plm_lable"], rows["military_draw"]
            reports = {
                "drawing_details": drawing_details(plans, releases),
                "station_progress": station_progress(rows["project_station"], rows["project"], releases, plans),
            }
            for name, target in (rows | reports).items():
                if batch_id not in finished_batches(self.spark, self._target(name)):
                    target.write.mode("overwrite").parquet(self._target(name, batch_id))
        finally:
            current.unpersist()

    def refresh(self, stream: DataFrame, checkpoint: str) -> None:
        """Apply everything that is new on the topics, then publish."""
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer.trigger(availableNow=True).start().awaitTermination()
        self.publish(max(finished_batches(self.spark, os.path.join(self.tables.root, "sent")), default=-1))

    def target(self, name: str) -> DataFrame:
        """A target as it is stored: all messages set aside, or the last tables and reports."""
        batches = finished_batches(self.spark, self._target(name))
        return self.spark.read.parquet(*(self._target(name, b) for b in (batches if name == QUARANTINE else batches[-1:])))

    def contents(self) -> DataFrame:
        """The rows of all targets as JSON: ``target, record``.  The text of bad messages is left out."""
        names = [QUARANTINE, *(s.name for s in SNAPSHOT_TABLES), "drawing_details", "station_progress"]
        parts = []
        for name in names:
            rows = self.target(name)
            columns = [c for c in rows.columns if name != QUARANTINE or c != "value"]
            parts.append(rows.select(F.lit(name).alias("target"), F.to_json(F.struct(*columns)).alias("record")))
        all_rows = parts[0]
        for part in parts[1:]:
            all_rows = all_rows.unionByName(part)
        return all_rows
