"""Reports over the change topics, delivered one change at a time as messages arrive.

A report is a chain of left joins.  Every join keeps the rows of both its sides
in buckets of the join key.  A micro-batch brings *events*: rows that are added
or taken away (``_copies`` above or below zero) at a place ``_from`` in the
order of the feed.  For one join:

* an event of the left side and a matching row of the right side make an event
  at the later of their places, with the product of their copies;
* an event before the first right row of its key makes one with empty columns,
  which that first row then takes back.

Pairs of rows that earlier batches had both are left out, so what is left is
what this batch changes, and it is the input of the next join.  Only buckets
with keys of the batch are read, so the work follows the batch and not what is
stored.

Messages count in the order of their micro-batches, by ``seq`` within each.  If
they arrive in order, all changes together are those of the report's changelog;
if not, they still add up to the report.  A message that arrives again in a
later batch is dropped by its ``seq``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeyard import settings
from changeyard.operators.changelog import IS_ADD, keep_adds, keep_all
from changeyard.operators.decode import decoded_entries, snapshot_changes
from changeyard.operators.joins import FROM, JoinStep
from changeyard.plans import drawing_details, station_progress
from changeyard.schemas import TableSpec
from changeyard.session import finished_batches, run_folder
from changeyard.sources.feed import feed_entries
from changeyard.streaming.feed import read_feed_stream, spread
from changeyard.streaming.state import BUCKET, COPIES, BucketedRows, key_bucket, touched_buckets
from changeyard.tables import load_plant_tables, table_pattern

BATCH = "batch_id"
SEED_BATCH = -1
#: Arrival time of the first message of a batch; null for the snapshot.
ARRIVED = "first_arrival"
#: Place of everything that earlier batches stored, and of the snapshot's rows: right sides first, then the left one.
STORED, SEED_RIGHT, SEED_LEFT = -(2**63), -2, -1
#: Feed positions whose numbers are kept together, about a week of them.
SEQ_SPAN = 1 << 36

Frames = dict[str, DataFrame]


def join_events(left: DataFrame, right: DataFrame, keys: list[tuple[str, str]], columns: list[str]) -> DataFrame:
    """Events of a left join: ``left``'s columns, ``columns`` of ``right``, ``_from`` and ``_copies``.

    Both sides hold this batch's rows and, with ``_from`` at ``STORED``, earlier
    ones of the same keys.
    """
    right_keys = [r for _, r in keys]
    types = dict(right.dtypes)
    rows = right.select(*columns, F.col(FROM).alias("_at"), F.lit(None).cast("long").alias("_until"), F.col(COPIES).alias("_times"))
    first = right.groupBy(*right_keys).agg(F.min(FROM).alias("_until")).where(f"_until > {STORED}")
    empty = [F.col(c) if c in right_keys else F.lit(None).cast(types[c]).alias(c) for c in columns]
    waiting = first.select(*empty, F.lit(None).cast("long").alias("_at"), "_until", F.lit(1).cast("long").alias("_times"))
    both = rows.unionByName(waiting).alias("r")
    fresh = (F.col(f"l.{FROM}") > STORED) | (F.coalesce("r._at", "r._until") > STORED)
    matches = fresh
    for a, b in keys:
        matches = matches & (F.col(f"l.{a}") == F.col(f"r.{b}"))
    at, until = F.greatest(f"l.{FROM}", "r._at"), F.col("r._until")
    copies = F.col(f"l.{COPIES}") * F.coalesce("r._times", F.lit(1))
    events = F.array(F.struct(at.alias("at"), copies.alias("n")), F.struct(until.alias("at"), (-copies).alias("n")))
    waited = until.isNull() | (at < until)
    kept = [c for c in left.columns if c not in (FROM, COPIES, BUCKET, *(k for k, _ in keys))]
    payload = [F.when(F.col("r._at").isNotNull(), F.col(f"r.{c}")).alias(c) for c in columns]
    joined = left.alias("l").join(both, matches, "left").where(waited)
    exploded = joined.select(*(F.col(f"l.{c}") for c in kept), *payload, F.explode(events).alias("_event"))
    return exploded.where(f"_event.at > {STORED}").select(*kept, *columns, F.col("_event.at").alias(FROM), F.col("_event.n").alias(COPIES))


class StreamedReport:
    """A report's changes, kept under ``root`` by micro-batch."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        specs: tuple[TableSpec, ...],
        left: str,
        parts: Callable[[Frames], tuple[DataFrame, list[JoinStep]]],
        rows: Callable[..., DataFrame],
        snapshot_seq: int = settings.SNAPSHOT_SEQ,
        buckets: int = 64,
        merge_every: int = 20,
    ) -> None:
        self.spark = spark
        self.root = root
        self.specs = specs
        self.left = left
        self.parts = parts
        self.rows = rows
        self.snapshot_seq = snapshot_seq
        self.buckets = buckets
        self.merge_every = merge_every

    def _state(self, *names: str) -> BucketedRows:
        return BucketedRows(self.spark, os.path.join(self.root, "state", *names), self.merge_every)

    def seed(self, snapshots: Frames) -> None:
        """Apply the snapshot rows: those of the joined tables, then those of the report's own."""
        place = lambda spec: F.lit(SEED_LEFT if spec.name == self.left else SEED_RIGHT).cast("long")
        self._apply({s.name: snapshot_changes(snapshots[s.name], s).withColumn(FROM, place(s)) for s in self.specs}, SEED_BATCH, None)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` function that applies a micro-batch of feed messages."""
        entries = feed_entries(spread(batch), [s.name for s in self.specs], after_seq=self.snapshot_seq).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            seen, span = self._state("seq"), F.call_function("div", F.col("seq"), F.lit(SEQ_SPAN)).cast("int")
            numbers = seen.write(entries.select("seq", F.lit(1).cast("long").alias(COPIES), span.alias(BUCKET)), batch_id)
            earlier = seen.before(batch_id, numbers, touched_buckets(numbers)).select("seq")
            fresh = entries.join(earlier, "seq", "left_anti")
            arrived = fresh.agg(F.min(F.unix_micros("arrival_ts"))).first()[0]
            self._apply({s.name: decoded_entries(fresh, s).withColumn(FROM, F.col("seq")) for s in self.specs}, batch_id, arrived)
            seen.merge(batch_id, numbers)
        finally:
            entries.unpersist()

    def _apply(self, frames: Frames, batch_id: int, arrived: int | None) -> None:
        events, steps = self.parts(frames)
        events = events.withColumn(COPIES, F.lit(1).cast("long"))
        for number, step in enumerate(steps):
            events = self._join(events, step, str(number), batch_id)
        self._write_changes(self.rows(events, FROM, COPIES), batch_id, arrived)

    def _join(self, events: DataFrame, step: JoinStep, name: str, batch_id: int) -> DataFrame:
        """Store what the batch brings to both sides of a join and work out what that changes."""
        left_keys = [f"_key{i}" for i in range(len(step.left_keys))]
        keyed = events.select("*", *(k.alias(n) for n, k in zip(left_keys, step.left_keys)))
        stores = self._state(name, "left"), self._state(name, "right")
        arrivals = step.right.select(*step.columns(), FROM, F.lit(1).cast("long").alias(COPIES))
        new = [
            store.write(rows.withColumn(BUCKET, key_bucket(keys, self.buckets)), batch_id)
            for store, rows, keys in zip(stores, (keyed, arrivals), (left_keys, step.right_keys))
        ]
        touched = touched_buckets(*new)
        sides = []
        for store, rows in zip(stores, new):
            earlier = store.before(batch_id, rows, touched).withColumn(FROM, F.lit(STORED).cast("long"))
            sides.append(rows.unionByName(earlier))
            store.merge(batch_id, rows)
        return join_events(sides[0], sides[1].where(f"{BUCKET} >= 0"), list(zip(left_keys, step.right_keys)), step.columns())

    def _write_changes(self, events: DataFrame, batch_id: int, arrived: int | None) -> None:
        columns = [c for c in events.columns if c not in (FROM, COPIES)]
        net = events.groupBy(FROM, *columns).agg(F.sum(COPIES).alias("n")).where("n <> 0")
        copies = F.explode(F.array_repeat(F.lit(True), F.abs("n").cast("int"))).alias("_one")
        seq = F.when(F.col(FROM) >= 0, F.col(FROM)).alias("seq")
        time = F.timestamp_micros(F.lit(arrived).cast("bigint")).alias(ARRIVED)
        changes = net.select(seq, (F.col("n") > 0).alias(IS_ADD), *columns, time, copies).drop("_one")
        changes.write.mode("overwrite").parquet(os.path.join(self.root, "changes", f"{BATCH}={batch_id}"))

    def changelog(self, batch_id: int | None = None) -> DataFrame:
        """All changes so far, or those of one micro-batch: ``seq``, ``is_add``, the report's columns and ``first_arrival``.

        With :func:`~changeyard.operators.changelog.keep_adds` or ``keep_all``
        these are the rows for a sink that ignores retractions or takes them as rows.
        """
        root = os.path.join(self.root, "changes")
        batches = finished_batches(self.spark, root) if batch_id is None else [batch_id]
        return self.spark.read.parquet(*(os.path.join(root, f"{BATCH}={b}") for b in batches))

    def start(
        self,
        stream: DataFrame,
        checkpoint: str,
        trigger: dict | None = None,
        deliver: Callable[[DataFrame, int], None] | None = None,
    ) -> StreamingQuery:
        """Follow a stream of feed messages.

        ``deliver`` gets each batch's changes and its number.  A batch may be
        delivered again after a stop, with the same rows and number.
        """

        def run(batch: DataFrame, batch_id: int) -> None:
            self.process(batch, batch_id)
            if deliver:
                deliver(self.changelog(batch_id).drop(ARRIVED), batch_id)

        writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def station_progress_stream(spark: SparkSession, root: str, **options) -> StreamedReport:
    """The changes of the station progress report over every row image of its four topics."""
    plan = station_progress
    specs = (plan.STATIONS, plan.PROJECTS, plan.RELEASES, plan.PLANS)
    return StreamedReport(spark, root, specs, "project_station", plan.join_parts, plan.report_rows, **options)


def drawing_details_stream(spark: SparkSession, root: str, **options) -> StreamedReport:
    """The changes of the drawing details report over every row image of its two topics."""
    plan = drawing_details
    return StreamedReport(spark, root, (plan.PLANS, plan.RELEASES), "military_draw", plan.join_parts, plan.report_rows, **options)


# -- jobs -----------------------------------------------------------------------------


def _delivered(report: StreamedReport, folder: str) -> DataFrame:
    """All changes of a report after the snapshot and everything on the topics, read as a stream."""
    tables = load_plant_tables(report.spark, folder)
    report.seed({s.name: tables.snapshot(s.name) for s in report.specs})
    stream = read_feed_stream(report.spark, table_pattern(folder, "change_feed"))
    report.start(stream, os.path.join(report.root, "checkpoint"), {"availableNow": True}).awaitTermination()
    return report.changelog().drop(ARRIVED)


def drawing_details_sink_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows an add-only sink receives: every add of the drawing details report, retractions dropped."""
    return keep_adds(_delivered(drawing_details_stream(spark, run_folder(spark, "drawing_details"), buckets=8), folder))


def station_progress_sink_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows a flag-dropping sink receives: every change of station progress, retractions as plain rows."""
    return keep_all(_delivered(station_progress_stream(spark, run_folder(spark, "station_progress"), buckets=8), folder))
