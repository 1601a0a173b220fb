"""A copy of the plant tables in another system, kept up to date batch by batch.

Of every row the change that decides it is stored, as JSON, all tables in one
place.  A micro-batch is first reduced to the newest change of each row and
then compared with what is stored: only rows that really differ are sent, as
an ``upsert`` with the whole row or a ``delete``.  An older change that arrives
behind a newer one, an update that changes nothing and a row that comes and
goes within one batch send nothing.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeyard import settings
from changeyard.functions.json import apply_primitive_defaults, decode_image
from changeyard.operators.keyed import DELETE
from changeyard.schemas import SNAPSHOT_TABLES, TableSpec
from changeyard.session import finished_batches
from changeyard.sources.feed import feed_entries
from changeyard.streaming.feed import spread
from changeyard.streaming.state import BUCKET, COPIES, BucketedRows, key_bucket, touched_buckets

SEED_BATCH = -1
SEED_SEQ = -1
#: Arrival time of the first entry of a batch.
ARRIVED = "first_arrival"
_KEY = ["table_name", "id"]
_ROW = [*_KEY, "seq", "record"]


def batch_monday(arrived: str = ARRIVED) -> Column:
    """The Monday of the UTC week of an arrival time."""
    day = F.call_function("div", F.unix_micros(arrived), F.lit(86_400_000_000))
    return F.date_from_unix_date((day - F.pmod(day + 3, F.lit(7))).cast("int"))  # day 0 was a Thursday


class ReplicaFeed:
    """Upserts and deletes of several tables by micro-batch, stored under ``root`` with the rows they lead to."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        specs: tuple[TableSpec, ...] = SNAPSHOT_TABLES,
        snapshot_seq: int = settings.SNAPSHOT_SEQ,
        buckets: int = 8,
        merge_every: int = 20,
    ) -> None:
        self.spark = spark
        self.root = root
        self.specs = specs
        self.snapshot_seq = snapshot_seq
        self.buckets = buckets
        self.rows = BucketedRows(spark, os.path.join(root, "rows"), merge_every)

    def _signed(self, rows: DataFrame, copies: int) -> DataFrame:
        return rows.select(*_ROW, F.lit(copies).cast("long").alias(COPIES), key_bucket(_KEY, self.buckets).alias(BUCKET))

    def seed(self, snapshots: dict[str, DataFrame]) -> None:
        """Store the rows that the copy starts with."""
        parts = [
            snapshots[s.name]
            .where(F.col(s.key).isNotNull())
            .select(F.struct(*apply_primitive_defaults(s)).alias("r"))
            .select(
                F.lit(s.name).alias("table_name"),
                F.col(f"r.{s.key}").alias("id"),
                F.lit(SEED_SEQ).cast("long").alias("seq"),
                F.to_json("r").alias("record"),
            )
            for s in self.specs
        ]
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        self.rows.write(self._signed(rows, 1), SEED_BATCH)

    def _newest(self, batch: DataFrame) -> DataFrame:
        """The last change of each row in a batch; a deleted row has no record."""
        record = F.coalesce(
            *[F.when(F.col("table_name") == s.name, F.to_json(F.struct(*decode_image("after", s)))) for s in self.specs]
        )
        entries = feed_entries(spread(batch), [s.name for s in self.specs], self.snapshot_seq, values={"record": record})
        kept = F.when(~F.col("type").eqNullSafe(DELETE), F.col("record")).alias("record")
        return (
            entries.where("key_id is not null")
            .groupBy("table_name", F.col("key_id").alias("id"))
            .agg(F.max_by(F.struct("seq", kept), "seq").alias("e"), F.min("arrival_ts").alias(ARRIVED))
            .select(*_KEY, "e.*", ARRIVED)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` function that applies a micro-batch of feed messages."""
        newest = self._newest(batch).withColumn(BUCKET, key_bucket(_KEY, self.buckets)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            like = self._signed(newest, 1)
            earlier = self.rows.before(batch_id, like, touched_buckets(newest))
            stored = earlier.groupBy(_ROW).agg(F.sum(COPIES).alias("n")).where("n > 0")
            stored = stored.select(*_KEY, F.col("seq").alias("old_seq"), F.col("record").alias("old_record"))
            decided = newest.join(stored, _KEY, "left").where("old_seq is null or seq > old_seq").persist(StorageLevel.MEMORY_AND_DISK)
            try:
                replaced = decided.where("old_seq is not null").select(*_KEY, F.col("old_seq").alias("seq"), F.col("old_record").alias("record"))
                self.rows.write(self._signed(decided, 1).unionByName(self._signed(replaced, -1)), batch_id)
                arrived = newest.agg(F.min(ARRIVED)).first()[0]
                action = F.when(F.col("record").isNull(), "delete").otherwise("upsert").alias("action")
                sent = decided.where(~F.col("record").eqNullSafe(F.col("old_record")))
                sent.select(F.lit(arrived).cast("timestamp").alias(ARRIVED), *_KEY, action, "record").write.mode("overwrite").parquet(
                    os.path.join(self.root, "sent", f"batch_id={batch_id}")
                )
            finally:
                decided.unpersist()
            self.rows.merge(batch_id, like)
        finally:
            newest.unpersist()

    def sent(self, batch_id: int | None = None) -> DataFrame:
        """What all batches, or one of them, send: ``first_arrival, table_name, id, action, record``."""
        root = os.path.join(self.root, "sent")
        batches = finished_batches(self.spark, root) if batch_id is None else [batch_id]
        return self.spark.read.parquet(*(os.path.join(root, f"batch_id={b}") for b in batches))

    def current(self) -> DataFrame:
        """The live rows of all tables: ``table_name, id, record``."""
        fields = "table_name string, id bigint, seq bigint, record string"
        like = self._signed(self.spark.createDataFrame([], fields), 1)
        net = self.rows.before(2**63 - 1, like).groupBy(_ROW).agg(F.sum(COPIES).alias("n")).where("n > 0")
        return net.where("record is not null").select(*_KEY, "record")

    def start(self, stream: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Follow a stream of feed messages."""
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def weekly_sync(replica: ReplicaFeed) -> DataFrame:
    """What a copy fed with one file a week is sent: the UTC Monday of each batch, then its upserts and deletes."""
    return replica.sent().select(batch_monday().alias("batch"), *_KEY, "action", "record")
