"""Rows kept between micro-batches, in buckets, so that a batch reads only those it touches.

Each micro-batch writes its rows under ``changes/batch_id=<n>/bucket=<k>``; a
replayed one replaces only its own folder.  From time to time everything so far
is merged into ``merged/batch_id=<n>``.  Readers take the last complete merge
before their batch and the batches after it, so a stop at any moment, during a
merge too, changes nothing.  Merged folders stay until you remove them.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.session import finished_batches

BUCKET = "bucket"
#: How often a row is there; a negative number takes rows away.
COPIES = "_copies"


def key_bucket(keys: Iterable[str], buckets: int) -> Column:
    """The bucket of a join key; -1 if part of it is null, for it never matches."""
    present = F.lit(True)
    for key in keys:
        present = present & F.col(key).isNotNull()
    return F.when(present, F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")).otherwise(-1)


def _write_buckets(rows: DataFrame, folder: str) -> None:
    """Write each bucket in few files; adaptive execution splits one that a frequent key makes large."""
    rows.hint("rebalance", BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(folder)


class BucketedRows:
    """Rows with a ``bucket`` and a number of ``_copies``, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, merge_every: int) -> None:
        self.spark = spark
        self.root = root
        self.merge_every = merge_every

    def _folder(self, kind: str, batch_id: int) -> str:
        return os.path.join(self.root, kind, f"batch_id={batch_id}")

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Store a batch's rows and give them back as stored."""
        folder = self._folder("changes", batch_id)
        _write_buckets(rows, folder)
        return self.spark.read.schema(rows.schema).parquet(folder)

    def before(self, batch_id: int, like: DataFrame, buckets: list[int] | None = None) -> DataFrame:
        """Rows with the columns of ``like`` that earlier batches stored in ``buckets``, or in all."""
        merged = [b for b in finished_batches(self.spark, os.path.join(self.root, "merged")) if b < batch_id][-1:]
        changes = [b for b in finished_batches(self.spark, os.path.join(self.root, "changes")) if b < batch_id]
        rows = like.limit(0)
        for kind, batches in (("merged", merged), ("changes", [b for b in changes if not merged or b > merged[0]])):
            if batches:
                reader = self.spark.read.schema(like.schema).option("basePath", os.path.join(self.root, kind))
                rows = rows.unionByName(reader.parquet(*(self._folder(kind, b) for b in batches)).select(like.columns))
        return rows if buckets is None else rows.where(F.col(BUCKET).isin(buckets))

    def merge(self, batch_id: int, like: DataFrame) -> None:
        """Merge everything up to ``batch_id`` if it is time to: equal rows become one, rows taken away go."""
        merged = os.path.join(self.root, "merged")
        if batch_id > 0 and batch_id % self.merge_every == 0 and batch_id not in finished_batches(self.spark, merged):
            rows = self.before(batch_id + 1, like).where(F.col(BUCKET) >= 0)
            net = rows.groupBy([c for c in like.columns if c != COPIES]).agg(F.sum(COPIES).alias(COPIES)).where(f"{COPIES} <> 0")
            _write_buckets(net.select(like.columns), self._folder("merged", batch_id))


def touched_buckets(*rows: DataFrame) -> list[int]:
    """The buckets that hold any of ``rows``; a bounded number, whatever their size."""
    buckets = rows[0].select(BUCKET)
    for more in rows[1:]:
        buckets = buckets.union(more.select(BUCKET))
    return [r[0] for r in buckets.where(f"{BUCKET} >= 0").distinct().collect()]
