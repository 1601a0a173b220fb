"""Keyed tables maintained per micro-batch.

The stored table keeps, per key, the entry with the largest seq - including
deletes as tombstones, so a late, older update cannot revive a deleted key.
Each micro-batch writes its own entries under ``changes/batch_id=<n>``; a
batch replayed after a failure replaces only its own folder.  Every so many
batches all entries are merged into a new folder ``merged/batch_id=<n>``.
Readers take the last complete merge and the batches after it.  Nothing that
holds the only copy of a row is ever overwritten, and applying an entry twice
changes nothing, so a stop at any moment loses no row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.operators.decode import decoded_entries, snapshot_changes
from changeyard.operators.keyed import DELETE
from changeyard.schemas import TableSpec
from changeyard.session import finished_batches
from changeyard.sources.feed import feed_entries
from changeyard.streaming.feed import spread

SEED_BATCH = -1
_OLDEST = -(2**63)


class KeyedTableStore:
    """A keyed table stored under ``root``, on any file system that Spark can reach."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec, merge_every: int = 20) -> None:
        self.spark = spark
        self.root = root
        self.spec = spec
        self.merge_every = merge_every

    def _folder(self, kind: str, batch_id: int) -> str:
        return os.path.join(self.root, kind, f"batch_id={batch_id}")

    def _latest(self, entries: DataFrame) -> DataFrame:
        cols = ["seq", "op", *self.spec.column_names]
        order = F.coalesce(F.col("seq"), F.lit(_OLDEST).cast("bigint"))
        return (
            entries.where(F.col("key_id").isNotNull())
            .groupBy("key_id")
            .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("r"))
            .select("key_id", *[F.col(f"r.{c}").alias(c) for c in cols])
        )

    def stored(self) -> DataFrame:
        """The deciding entry of every key ever seen, deletes included."""
        merged = finished_batches(self.spark, os.path.join(self.root, "merged"))[-1:]
        changes = finished_batches(self.spark, os.path.join(self.root, "changes"))
        folders = [self._folder("merged", b) for b in merged]
        folders += [self._folder("changes", b) for b in changes if not merged or b > merged[0]]
        if not folders:
            raise ValueError(f"nothing is stored under {self.root}")
        return self._latest(self.spark.read.parquet(*folders))

    def merge(self, entries: DataFrame, batch_id: int) -> None:
        """Store change-stream entries (``seq, op, key_id`` and the columns) as one batch."""
        self._latest(entries).write.mode("overwrite").parquet(self._folder("changes", batch_id))
        if batch_id > 0 and batch_id % self.merge_every == 0:
            merged = finished_batches(self.spark, os.path.join(self.root, "merged"))
            if batch_id not in merged:
                self.stored().write.mode("overwrite").parquet(self._folder("merged", batch_id))

    def seed(self, snapshot: DataFrame) -> None:
        """Store snapshot rows as entries older than every change."""
        self.merge(snapshot_changes(snapshot, self.spec), SEED_BATCH)

    def current(self) -> DataFrame:
        """Live rows: one per key whose last entry is not a delete."""
        return self.stored().where(~F.col("op").eqNullSafe(DELETE)).select(*self.spec.column_names)

    def batch_writer(self, after_seq: int | None = None):
        """``foreachBatch`` function storing a micro-batch of feed messages."""

        def write(batch: DataFrame, batch_id: int) -> None:
            entries = feed_entries(spread(batch), [self.spec.name], after_seq=after_seq)
            self.merge(decoded_entries(entries, self.spec), batch_id)

        return write
