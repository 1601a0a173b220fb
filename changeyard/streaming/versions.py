"""Every version of a keyed table's rows, kept as changes arrive in any order.

A version is current from its change's ``seq`` to that of the next change of the
same row.  A new change falls into exactly one version and cuts it in two, be it
the current one or, if the change arrives late, an older one.  So a micro-batch
touches only the versions it cuts.  The time before a row's first change is a
version too, one that holds no row, and so is the time behind a delete.

From what is stored come the current table, the table as of any position, the
history of all rows and the changelog of all changes, without the feed.  Each
micro-batch also writes what it changes in the current table.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeyard.operators.decode import decoded_entries, snapshot_changes
from changeyard.operators.keyed import DELETE, keyed_changelog
from changeyard.schemas import TableSpec
from changeyard.session import finished_batches
from changeyard.sources.feed import feed_entries
from changeyard.streaming.feed import spread
from changeyard.streaming.state import BUCKET, COPIES, BucketedRows, key_bucket, touched_buckets

SEED_BATCH = -1
#: The operation of a version from before a row's first change.
ABSENT = "absent"
#: Where such a version begins, and where a snapshot row does.
BEFORE_ALL, SNAPSHOT = -(2**63), -1
_BEGIN, _END = "_begin", "_end"


class VersionStore:
    """The versions of one table's rows, stored under ``root`` in buckets of the key."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec, buckets: int = 64, merge_every: int = 20) -> None:
        self.spark = spark
        self.root = root
        self.spec = spec
        self.buckets = buckets
        self.rows = BucketedRows(spark, os.path.join(root, "versions"), merge_every)
        types = {_BEGIN: "bigint", _END: "bigint", "op": "string", "key_id": "bigint"} | dict(spec.columns)
        self._columns = list(types)
        fields = ", ".join(f"`{name}` {kind}" for name, kind in types.items())
        self._none = spark.createDataFrame([], f"{fields}, {COPIES} bigint, {BUCKET} int")

    def _signed(self, versions: DataFrame, copies: int) -> DataFrame:
        number = F.lit(copies).cast("long").alias(COPIES)
        return versions.select(*self._columns, number, key_bucket(["key_id"], self.buckets).alias(BUCKET))

    def _net(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(self._columns).agg(F.sum(COPIES).alias(COPIES)).where(f"{COPIES} > 0").drop(COPIES)

    def seed(self, snapshot: DataFrame) -> None:
        """Store the snapshot rows as versions older than every change."""
        rows = snapshot_changes(snapshot, self.spec).where("key_id is not null")
        self._store(rows.withColumn("seq", F.lit(SNAPSHOT).cast("long")), SEED_BATCH)

    def batch_writer(self, after_seq: int | None = None):
        """``foreachBatch`` function that stores a micro-batch of feed messages."""

        def write(batch: DataFrame, batch_id: int) -> None:
            entries = decoded_entries(feed_entries(spread(batch), [self.spec.name], after_seq=after_seq), self.spec)
            self._store(entries.where("key_id is not null"), batch_id)

        return write

    def _store(self, entries: DataFrame, batch_id: int) -> None:
        entries = entries.withColumn(BUCKET, key_bucket(["key_id"], self.buckets)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            oldest = entries.agg(F.min("seq")).first()[0]
            # Versions that ended before the oldest change of the batch are not cut.
            earlier = self.rows.before(batch_id, self._none, touched_buckets(entries)).where(
                F.col(_END).isNull() | (F.col(_END) >= F.lit(oldest).cast("long"))
            )
            stored = self._net(earlier).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                self._cut(entries, stored, batch_id)
            finally:
                stored.unpersist()
        finally:
            entries.unpersist()
        self.rows.merge(batch_id, self._none)

    def _cut(self, entries: DataFrame, stored: DataFrame, batch_id: int) -> None:
        known = stored.select("key_id", F.col(_BEGIN).alias("seq"))  # arrived once before
        e, s = entries.join(known, ["key_id", "seq"], "left_anti").alias("e"), stored.alias("s")
        inside = (F.col(f"s.{_BEGIN}") < F.col("e.seq")) & (F.col(f"s.{_END}").isNull() | (F.col("e.seq") < F.col(f"s.{_END}")))
        host = F.coalesce(f"s.{_BEGIN}", F.lit(BEFORE_ALL)).alias("host")
        placed = e.join(s, (F.col("e.key_id") == F.col("s.key_id")) & inside, "left").select("e.*", host, F.col(f"s.{_END}").alias("host_end"))
        order = Window.partitionBy("key_id", "host").orderBy("seq")
        added = placed.withColumn(_BEGIN, F.col("seq")).withColumn(_END, F.coalesce(F.lead("seq").over(order), "host_end"))
        cuts = placed.groupBy("key_id", "host").agg(F.min("seq").alias("cut"))
        whole = stored.join(cuts.withColumnRenamed("host", _BEGIN), ["key_id", _BEGIN])
        known_keys = stored.select("key_id").distinct()
        empty = [F.lit(None).cast(kind).alias(name) for name, kind in self.spec.columns]
        first = cuts.where(F.col("host") == BEFORE_ALL).join(known_keys, "key_id", "left_anti")
        first = first.select(F.col("host").alias(_BEGIN), F.col("cut").alias(_END), F.lit(ABSENT).alias("op"), "key_id", *empty)
        shorter = whole.withColumn(_END, F.col("cut"))
        parts = [self._signed(added, 1), self._signed(whole, -1), self._signed(shorter, 1), self._signed(first, 1)]
        self.rows.write(parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3]), batch_id)
        # Of the changes that cut a current version, each changes the table; the row before them is as old as needed.
        newest = placed.where("host_end is null").select("seq", "op", "key_id", *self.spec.column_names)
        current = whole.where(F.col(_END).isNull() & (F.col("op") != ABSENT)).select(F.lit(None).cast("long").alias("seq"), "op", "key_id", *self.spec.column_names)
        changes = keyed_changelog(current.unionByName(newest), self.spec).where("seq is not null")
        seq = F.when(F.col("seq") != SNAPSHOT, F.col("seq")).alias("seq")
        changes.select(seq, *changes.columns[1:]).write.mode("overwrite").parquet(os.path.join(self.root, "changes", f"batch_id={batch_id}"))

    def changes(self, batch_id: int | None = None) -> DataFrame:
        """What all micro-batches, or one of them, changed in the current table: ``seq``, ``kind`` and the row.

        Kinds are those of a keyed changelog.  A change that arrives behind a
        newer one of the same row changes nothing, so applying the batches in
        order always gives the current table.
        """
        root = os.path.join(self.root, "changes")
        batches = finished_batches(self.spark, root) if batch_id is None else [batch_id]
        return self.spark.read.parquet(*(os.path.join(root, f"batch_id={b}") for b in batches))

    def _versions(self) -> DataFrame:
        return self._net(self.rows.before(2**63 - 1, self._none)).where(F.col("op") != ABSENT)

    def entries(self) -> DataFrame:
        """The change stream of the table in full: snapshot rows with a null ``seq``, then every change."""
        seq = F.when(F.col(_BEGIN) != SNAPSHOT, F.col(_BEGIN)).alias("seq")
        return self._versions().select(seq, "op", "key_id", *self.spec.column_names)

    def changelog(self) -> DataFrame:
        """The keyed changelog of all changes in the order of their ``seq``, however they arrived."""
        return keyed_changelog(self.entries(), self.spec)

    def history(self) -> DataFrame:
        """Every version with the interval in which it was current, as ``valid_from_seq`` and ``valid_to_seq``."""
        begin = F.when(F.col(_BEGIN) != SNAPSHOT, F.col(_BEGIN)).alias("valid_from_seq")
        rows = self._versions().where(F.col("op") != DELETE)
        return rows.select(*self.spec.column_names, begin, F.col(_END).alias("valid_to_seq"))

    def as_of(self, seq: int) -> DataFrame:
        """The table as it stood when all changes up to ``seq`` were made."""
        then = self.history().where(
            (F.col("valid_from_seq").isNull() | (F.col("valid_from_seq") <= seq)) & (F.col("valid_to_seq").isNull() | (F.col("valid_to_seq") > seq))
        )
        return then.select(*self.spec.column_names)

    def current(self) -> DataFrame:
        """The table as it stands."""
        return self.history().where("valid_to_seq is null").select(*self.spec.column_names)
