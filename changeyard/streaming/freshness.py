"""How fresh the topics are: the delay of each hour's changes, kept current while messages arrive.

Every change counts once, with its earliest delivery, in the hour in which it
was made.  First deliveries are stored by the day of the change, or
by longer spans.  A micro-batch adds its own, replaces those that it precedes
and works out the figures of the spans it touches anew; all others stay as they are.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeyard.session import finished_batches, run_folder
from changeyard.sources.feed import SEQ_PER_MILLI
from changeyard.streaming.feed import read_feed_stream
from changeyard.streaming.state import BUCKET, COPIES, BucketedRows, touched_buckets
from changeyard.tables import table_pattern

DAY_MS, HOUR_MS = 86_400_000, 3_600_000
_DELIVERY = ["seq", "arrival_ts", "kafka_partition", "kafka_offset", "topic"]


def delay_figures(deliveries: DataFrame) -> DataFrame:
    """Changes, median, 99th percentile and largest delay by topic and hour of the change.

    A percentile is the smallest delay that at least so many changes do not
    exceed.  Equal delays are counted before they are put in order.
    """
    made = F.call_function("div", F.col("seq"), F.lit(SEQ_PER_MILLI))
    delays = deliveries.select("topic", (made - F.pmod(made, F.lit(HOUR_MS))).alias("hour"), (F.unix_millis("arrival_ts") - made).alias("delay"))
    group = Window.partitionBy("topic", "hour")
    counted = (
        delays.groupBy("topic", "hour", "delay")
        .agg(F.count("*").alias("n"))
        .withColumn("upto", F.sum("n").over(group.orderBy("delay")))
        .withColumn("all", F.sum("n").over(group))
    )

    def percentile(percent: int):
        return F.min(F.when(F.col("upto") * 100 >= F.col("all") * percent, F.col("delay")))

    return counted.groupBy("topic", F.timestamp_millis("hour").alias("hour")).agg(
        F.sum("n").alias("changes"),
        percentile(50).alias("median_ms"),
        percentile(99).alias("p99_ms"),
        F.max("delay").alias("max_ms"),
    )


class FreshnessMonitor:
    """The delay figures of a feed, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, span_days: int = 1, merge_every: int = 20) -> None:
        self.spark = spark
        self.root = os.path.join(root, "figures")
        self.span_ms = span_days * DAY_MS
        self.deliveries = BucketedRows(spark, os.path.join(root, "deliveries"), merge_every)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` function that counts a micro-batch of feed messages."""
        order = ["arrival_ts", "kafka_partition", "kafka_offset"]
        span = F.call_function("div", F.col("seq"), F.lit(SEQ_PER_MILLI * self.span_ms)).cast("int").alias(BUCKET)
        first = batch.groupBy("seq").agg(F.min(F.struct(*order, "topic")).alias("d")).select("seq", "d.*")
        new = first.select(*_DELIVERY, F.lit(1).cast("long").alias(COPIES), span).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            spans = touched_buckets(new)
            known = self._net(self.deliveries.before(batch_id, new, spans))
            n, k = new.alias("n"), known.alias("k")
            earlier = F.struct(*[f"n.{c}" for c in order]) < F.struct(*[f"k.{c}" for c in order])
            both = n.join(k, F.col("n.seq") == F.col("k.seq"), "left").where(F.col("k.seq").isNull() | earlier)
            replaced = both.where("k.seq is not null").select("k.*").withColumn(COPIES, F.lit(-1).cast("long"))
            self.deliveries.write(both.select("n.*").unionByName(replaced), batch_id)
            now = self._net(self.deliveries.before(batch_id + 1, new, spans))
            delay_figures(now).write.mode("overwrite").parquet(os.path.join(self.root, f"batch_id={batch_id}"))
            self.deliveries.merge(batch_id, new)
        finally:
            new.unpersist()

    def _net(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*_DELIVERY, BUCKET).agg(F.sum(COPIES).alias(COPIES)).where(f"{COPIES} > 0")

    def figures(self) -> DataFrame:
        """``topic, hour, changes, median_ms, p99_ms, max_ms`` as they stand: those of each span's last batch."""
        rows = self.spark.read.option("basePath", self.root).parquet(
            *(os.path.join(self.root, f"batch_id={b}") for b in finished_batches(self.spark, self.root))
        )
        span = F.call_function("div", F.unix_millis("hour"), F.lit(self.span_ms))
        last = F.max("batch_id").over(Window.partitionBy(span))
        return rows.withColumn("_last", last).where("batch_id = _last").drop("batch_id", "_last")

    def start(self, stream: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Follow a stream of feed messages."""
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


# -- jobs -----------------------------------------------------------------------------


def feed_delivery_delay_job(spark: SparkSession, folder: str) -> DataFrame:
    """How long the changes of each hour and topic took to arrive, from the feed read as a stream."""
    root = run_folder(spark, "freshness")
    monitor = FreshnessMonitor(spark, root, span_days=7)  # one batch with everything so far
    stream = read_feed_stream(spark, table_pattern(folder, "change_feed"))
    monitor.start(stream, os.path.join(root, "checkpoint"), {"availableNow": True}).awaitTermination()
    return monitor.figures()
