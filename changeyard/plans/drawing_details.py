"""Drawing details: each drawing plan with the send time of its first-issue release.

Plans (``military_draw``) are left-joined to first-issue releases
(``plm_lable`` rows whose ``type`` is exactly the first-issue marker) on the
plan's ``position_code`` = the release's ``project_num-workcode`` (a null part
spelled ``null``).  Bag semantics: two first issues give two rows, an
unmatched plan one row with a null release time.

Two input modes:

* **append** - every row image ever seen counts (updates add rows, a delete
  adds an empty image with id 0), which is what an insert-only streaming
  join over the change topics computes;
* **upsert** - the current keyed tables, one image per live id.

Times are epoch milliseconds rendered as ``yyyy-MM-dd HH:mm:ss`` wall-clock
text in the report zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard import settings
from changeyard.functions.keys import derive_position_code
from changeyard.functions.time import DEFAULT_ZONE, epoch_millis_to_ntz, format_epoch_millis
from changeyard.operators.changelog import (
    changelog_from_intervals,
    entry_position,
    with_row_kind,
)
from changeyard.operators.decode import ChangeStreams
from changeyard.operators.joins import FROM, TO, JoinStep, interval_join_chain, left_join_chain
from changeyard.operators.keyed import current_state
from changeyard.schemas import DRAWING_DETAILS_COLUMNS, MILITARY_DRAW, PLM_LABLE
from changeyard.tables import load_plant_tables

OUTPUT_COLUMNS = [c for c, _ in DRAWING_DETAILS_COLUMNS]

#: Order in which the snapshot tables are applied when replaying changes one at a time.
SNAPSHOT_ORDER = {"plm_lable": 0, "military_draw": 1}

_PLAN_COLUMNS = ["id", "project_num", "position_code", "mission", "plan_number", "actual_number", "mc_plan_accept_time"]

#: The tables with the columns that the report reads.
PLANS = MILITARY_DRAW.only(*_PLAN_COLUMNS)
RELEASES = PLM_LABLE.only("project_num", "workcode", "type", "send_drawing_time")


def _plans(plans: DataFrame, with_from: bool) -> DataFrame:
    extra = [FROM] if with_from else []
    return plans.select(*[F.col(c).alias("c_" + c) for c in _PLAN_COLUMNS], *extra)


def _first_issues(releases: DataFrame, with_from: bool, first_issue: str) -> DataFrame:
    extra = [FROM] if with_from else []
    return releases.where(F.col("type") == F.lit(first_issue)).select(
        derive_position_code("project_num", "workcode").alias("b_key"),
        F.col("send_drawing_time").alias("b_send_drawing_time"),
        *extra,
    )


def _steps(releases: DataFrame) -> list[JoinStep]:
    return [JoinStep(releases, [F.col("c_position_code")], ["b_key"], ["b_key", "b_send_drawing_time"])]


def _raw_columns() -> list:
    return [
        F.col("c_id").alias("id"),
        F.col("c_project_num").alias("project_num"),
        F.col("c_position_code").alias("position_code"),
        F.col("c_mission").alias("mission"),
        F.col("c_plan_number").alias("plan_number"),
        F.col("c_actual_number").alias("actual_number"),
        F.col("c_mc_plan_accept_time").alias("mc_plan_accept_time"),
        F.col("b_send_drawing_time").alias("send_drawing_time"),
    ]


def _formatted(df: DataFrame, zone: str) -> DataFrame:
    return df.withColumn("mc_plan_accept_time", format_epoch_millis("mc_plan_accept_time", zone)).withColumn(
        "send_drawing_time", format_epoch_millis("send_drawing_time", zone)
    )


def drawing_details(
    plans: DataFrame,
    releases: DataFrame,
    zone: str = DEFAULT_ZONE,
    first_issue: str = settings.FIRST_ISSUE,
) -> DataFrame:
    """The report over decoded plan rows and release rows (any mode)."""
    joined = left_join_chain(_plans(plans, False), _steps(_first_issues(releases, False, first_issue)))
    return _formatted(joined.select(*_raw_columns()), zone)


def drawing_details_intervals(
    plans: DataFrame, releases: DataFrame, first_issue: str = settings.FIRST_ISSUE
) -> DataFrame:
    """Raw report rows with their validity ``[_from, _to)`` for inputs carrying ``_from``."""
    joined = interval_join_chain(_plans(plans, True), _steps(_first_issues(releases, True, first_issue)))
    return joined.select(*_raw_columns(), FROM, TO)


def join_parts(frames: dict[str, DataFrame], first_issue: str = settings.FIRST_ISSUE) -> tuple[DataFrame, list[JoinStep]]:
    """The report's left rows and joins, for decoded rows by table name that carry ``_from``."""
    return _plans(frames["military_draw"], True), _steps(_first_issues(frames["plm_lable"], True, first_issue))


def report_rows(joined: DataFrame, *extra: str) -> DataFrame:
    """The report's columns, and ``extra`` ones, of its joined inputs."""
    return _formatted(joined.select(*extra, *_raw_columns()), DEFAULT_ZONE)


def _streams(tables, snapshot_seq: int, upto_seq: int | None = None) -> ChangeStreams:
    return ChangeStreams(tables, snapshot_seq, upto_seq, specs=(PLANS, RELEASES))


def _positioned(streams: ChangeStreams, spec) -> DataFrame:
    return streams.changes(spec).withColumn(FROM, entry_position(SNAPSHOT_ORDER[spec.name]))


def changelog(tables, snapshot_seq: int = settings.SNAPSHOT_SEQ, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per-change add/retract rows of the append-mode report.

    Snapshot rows are applied first (releases, then plans, each by id), then
    feed entries by seq; each entry's rows are the multiset difference between
    the report before and after it.
    """
    streams = _streams(tables, snapshot_seq)
    rows = drawing_details_intervals(_positioned(streams, PLANS), _positioned(streams, RELEASES))
    return changelog_from_intervals(_formatted(rows, zone), OUTPUT_COLUMNS)


def typed_changelog(tables, snapshot_seq: int = settings.SNAPSHOT_SEQ) -> DataFrame:
    """The changelog with row kinds and the two times as ``TIMESTAMP_NTZ`` of the raw milliseconds."""
    streams = _streams(tables, snapshot_seq)
    rows = drawing_details_intervals(_positioned(streams, PLANS), _positioned(streams, RELEASES))
    typed = rows.withColumn("mc_plan_accept_time", epoch_millis_to_ntz("mc_plan_accept_time")).withColumn(
        "send_drawing_time", epoch_millis_to_ntz("send_drawing_time")
    )
    return with_row_kind(changelog_from_intervals(typed, OUTPUT_COLUMNS)).drop("seq")


# -- jobs -----------------------------------------------------------------------------


def drawing_details_job(spark: SparkSession, folder: str) -> DataFrame:
    """Append-mode report over every plan and release image of the change streams."""
    streams = _streams(load_plant_tables(spark, folder), settings.SNAPSHOT_SEQ)
    return drawing_details(streams.changes(PLANS), streams.changes(RELEASES))


def drawing_details_changelog_job(spark: SparkSession, folder: str) -> DataFrame:
    """Add/retract changelog of the append-mode report, one change at a time."""
    return changelog(load_plant_tables(spark, folder))


def drawing_details_typed_job(spark: SparkSession, folder: str) -> DataFrame:
    """The changelog as row kinds with timestamp columns."""
    return typed_changelog(load_plant_tables(spark, folder))


def upsert_report(tables, snapshot_seq: int = settings.SNAPSHOT_SEQ, upto_seq: int | None = None) -> DataFrame:
    """Report over the current keyed plan and release tables (optionally as of ``upto_seq``)."""
    streams = _streams(tables, snapshot_seq, upto_seq)
    plans = current_state(streams.changes(PLANS), PLANS)
    releases = current_state(streams.changes(RELEASES), RELEASES)
    return drawing_details(plans, releases)


def drawing_details_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Report over the current state of the plan and release tables."""
    return upsert_report(load_plant_tables(spark, folder))


def drawing_details_as_of_job(spark: SparkSession, folder: str, upto_seq: int = settings.AS_OF_SEQ) -> DataFrame:
    """Current-state report reconstructed at feed position ``upto_seq``."""
    return upsert_report(load_plant_tables(spark, folder), upto_seq=upto_seq)
