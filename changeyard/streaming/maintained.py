"""Left-join reports kept current as messages arrive on any input, however late.

Spark refuses stream-stream outer joins without watermarks, and watermarks
would drop the late matches these reports must keep.  Instead each
micro-batch (in ``foreachBatch``):

1. stores its decoded row images per input under ``state/<table>/batch_id=<n>``
   (overwrite, so a replay replaces its own folder), less those whose ``seq``
   an earlier batch has stored: a message sent twice counts once;
2. finds the *affected* left rows: new ones, plus stored ones that a new right
   row joins (semi-joins on the join keys, both direct and through the chain);
3. runs the batch report for just those left rows on the state before and
   after the batch, and writes the multiset difference as this batch's
   changelog under ``changelog/batch_id=<n>``.

The report at any time is the net of the changelog.  Only the batch's first
arrival time reaches the driver, and the state reads are partition-pruned by
batch id.

A *keyed* report covers the current rows of each table instead of every image
seen: an update replaces its row's result, a delete retracts it, and an older
change that arrives late alters nothing.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard import settings
from changeyard.functions.keys import concat_skip_nulls, derive_position_code
from changeyard.operators.changelog import IS_ADD, batch_difference
from changeyard.operators.decode import decoded_entries, snapshot_changes
from changeyard.operators.keyed import current_state
from changeyard.plans import drawing_details, station_progress
from changeyard.schemas import TableSpec
from changeyard.session import finished_batches
from changeyard.sources.feed import feed_entries
from changeyard.streaming.feed import spread

BATCH = "batch_id"
SEED_BATCH = -1
#: Arrival time of the first message that a batch added; null for the snapshot.
ARRIVED = "first_arrival"
_IDENTITY = ["seq", "key_id"]

Frames = dict[str, DataFrame]


class MaintainedReport:
    """A report over change streams, or with ``keyed`` over the current rows, maintained per micro-batch."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        specs: tuple[TableSpec, ...],
        left: str,
        report: Callable[[Frames], DataFrame],
        affected: Callable[[Frames, Frames], DataFrame],
        snapshot_seq: int = settings.SNAPSHOT_SEQ,
        keyed: bool = False,
    ) -> None:
        self.spark = spark
        self.root = root
        self.specs = specs
        self.left = left
        self.report = report
        self.affected = affected
        self.snapshot_seq = snapshot_seq
        self.keyed = keyed

    def _state(self, table: str) -> str:
        return os.path.join(self.root, "state", table)

    def _changelog(self) -> str:
        return os.path.join(self.root, "changelog")

    def _write_state(self, table: str, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(os.path.join(self._state(table), f"{BATCH}={batch_id}"))

    def _read_state(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self._state(table))

    def seed(self, snapshots: Frames) -> None:
        """Store the snapshot rows as the images seen before the first micro-batch."""
        for spec in self.specs:
            self._write_state(spec.name, snapshot_changes(snapshots[spec.name], spec), SEED_BATCH)
        initial = self._report({s.name: self._read_state(s.name) for s in self.specs})
        self._write_changes(initial.withColumn(IS_ADD, F.lit(True)), SEED_BATCH, None)

    def _report(self, images: Frames) -> DataFrame:
        if self.keyed:
            images = {s.name: current_state(images[s.name], s) for s in self.specs}
        return self.report(images)

    def _write_changes(self, changes: DataFrame, batch_id: int, arrived: int | None) -> None:
        changes.withColumn(ARRIVED, F.timestamp_micros(F.lit(arrived).cast("bigint"))).write.mode("overwrite").parquet(
            os.path.join(self._changelog(), f"{BATCH}={batch_id}")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of feed messages."""
        entries = feed_entries(spread(batch), [s.name for s in self.specs], after_seq=self.snapshot_seq)
        entries = entries.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for spec in self.specs:
                rows = decoded_entries(entries, spec)
                if any(b < batch_id for b in finished_batches(self.spark, self._state(spec.name))):
                    earlier = self._read_state(spec.name).where(F.col(BATCH) < batch_id).select("seq")
                    rows = rows.join(earlier, "seq", "left_anti").select(rows.columns)
                self._write_state(spec.name, rows, batch_id)
            arrived = entries.agg(F.min(F.unix_micros("arrival_ts"))).first()[0]
        finally:
            entries.unpersist()
        state = {s.name: self._read_state(s.name) for s in self.specs}
        before = {n: df.where(F.col(BATCH) < batch_id).drop(BATCH) for n, df in state.items()}
        after = {n: df.where(F.col(BATCH) <= batch_id).drop(BATCH) for n, df in state.items()}
        new = {n: df.where(F.col(BATCH) == batch_id).drop(BATCH) for n, df in state.items()}
        identity = _IDENTITY
        if self.keyed:  # a changed row also matters to what its earlier images joined
            identity = ["key_id"]
            new = {n: after[n].join(df.select("key_id").distinct(), "key_id", "left_semi") for n, df in new.items()}
        touched = self.affected(after, new).select(*identity).distinct()

        def restricted(frames: Frames) -> Frames:
            out = dict(frames)
            left = frames[self.left]
            out[self.left] = left.join(touched, [left[c].eqNullSafe(touched[c]) for c in identity], "left_semi")
            return out

        changes = batch_difference(self._report(restricted(before)), self._report(restricted(after)))
        self._write_changes(changes, batch_id, arrived)

    def changelog(self) -> DataFrame:
        """Every batch's changes: the report columns, ``is_add``, ``first_arrival`` and ``batch_id``."""
        return self.spark.read.parquet(self._changelog())

    def result(self) -> DataFrame:
        """The current report: adds minus retractions, as a bag."""
        log = self.changelog()
        cols = [c for c in log.columns if c not in (IS_ADD, ARRIVED, BATCH)]
        sign = F.when(F.col(IS_ADD), F.lit(1)).otherwise(F.lit(-1))
        net = log.groupBy(*cols).agg(F.sum(sign).alias("_n")).where(F.col("_n") > 0)
        return net.select(*cols, F.explode(F.array_repeat(F.lit(True), F.col("_n").cast("int"))).alias("_c")).drop("_c")

    def start(self, stream: DataFrame, checkpoint: str, trigger: dict | None = None):
        """Run the report over a stream of feed messages with its checkpoint."""
        return (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"}))
            .start()
        )


def weekly_changes(report: MaintainedReport) -> DataFrame:
    """The changelog of a report fed with one file a week: the UTC Monday of each batch, then its changes."""
    log = report.changelog()
    day = F.call_function("div", F.unix_micros(ARRIVED), F.lit(86_400_000_000))
    monday = F.date_from_unix_date((day - F.pmod(day + 3, F.lit(7))).cast("int"))  # day 0 was a Thursday
    return log.select(monday.alias("batch"), IS_ADD, *[c for c in log.columns if c not in (IS_ADD, ARRIVED, BATCH)])


def _first_issue_keys(releases: DataFrame) -> DataFrame:
    return releases.where(F.col("type") == F.lit(settings.FIRST_ISSUE))


def drawing_details_maintained(
    spark: SparkSession, root: str, snapshot_seq: int = settings.SNAPSHOT_SEQ, keyed: bool = False
) -> MaintainedReport:
    """The drawing details report (append mode, or upsert mode if ``keyed``) over the plan and release topics."""

    def report(f: Frames) -> DataFrame:
        return drawing_details.drawing_details(f["military_draw"], f["plm_lable"])

    def affected(after: Frames, new: Frames) -> DataFrame:
        keys = _first_issue_keys(new["plm_lable"]).select(derive_position_code("project_num", "workcode").alias("_k"))
        plans = after["military_draw"]
        matched = plans.join(keys, plans["position_code"] == keys["_k"], "left_semi")
        return new["military_draw"].select(*_IDENTITY).unionByName(matched.select(*_IDENTITY))

    specs = (drawing_details.PLANS, drawing_details.RELEASES)
    return MaintainedReport(spark, root, specs, "military_draw", report, affected, snapshot_seq, keyed)


def station_progress_maintained(
    spark: SparkSession, root: str, snapshot_seq: int = settings.SNAPSHOT_SEQ, keyed: bool = False
) -> MaintainedReport:
    """The station progress report (append mode, or upsert mode if ``keyed``) maintained over its four topics."""

    def report(f: Frames) -> DataFrame:
        return station_progress.station_progress(f["project_station"], f["project"], f["plm_lable"], f["military_draw"])

    def affected(after: Frames, new: Frames) -> DataFrame:
        stations = after["project_station"]
        projects = after["project"].select(F.col("id").alias("_pid"), F.col("project_num").alias("_pnum"))
        chained = stations.join(projects, stations["project_id"] == projects["_pid"], "left")
        new_projects = new["project"].select(F.col("id").alias("_nid"))
        by_project = stations.join(new_projects, stations["project_id"] == new_projects["_nid"], "left_semi")
        releases = _first_issue_keys(new["plm_lable"]).select(
            F.col("project_num").alias("_rp"), F.col("workcode").alias("_rw")
        )
        by_release = chained.join(
            releases, (chained["_pnum"] == releases["_rp"]) & (chained["station_num"] == releases["_rw"]), "left_semi"
        )
        plans = new["military_draw"].where(F.col("deleted") == 0).select(F.col("position_code").alias("_pc"))
        keyed = chained.withColumn("_key", concat_skip_nulls("-", "_pnum", "station_num"))
        by_plan = keyed.join(plans, keyed["_key"] == plans["_pc"], "left_semi")
        parts = [new["project_station"], by_project, by_release, by_plan]
        out = parts[0].select(*_IDENTITY)
        for p in parts[1:]:
            out = out.unionByName(p.select(*_IDENTITY))
        return out

    specs = (station_progress.STATIONS, station_progress.PROJECTS, station_progress.RELEASES, station_progress.PLANS)
    return MaintainedReport(spark, root, specs, "project_station", report, affected, snapshot_seq, keyed)
