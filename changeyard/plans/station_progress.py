"""Station progress: each work station with planned and actual drawing counts and times.

The report joins four inputs, left-deep, with bag semantics:

* stations ``a`` left join projects ``d`` on ``a.project_id = d.id``;
* then first-issue releases ``b`` on ``d.project_num = b.project_num`` and
  ``a.station_num = b.workcode``;
* then undeleted plans ``c`` (``deleted = 0``) on ``c.position_code =
  concat_ws('-', d.project_num, a.station_num)`` - a null project number is
  skipped with its separator, so an orphan station's key is its number alone.

The project number shown is the project's, not the station's own.  Times
are rendered after subtracting a fixed eight hours, as the plant's original
report does.  Modes are as in :mod:`changeyard.plans.drawing_details`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard import settings
from changeyard.functions.keys import concat_skip_nulls
from changeyard.functions.time import DEFAULT_ZONE, STATION_SHIFT_SECONDS, format_epoch_shifted
from changeyard.operators.changelog import changelog_from_intervals, entry_position
from changeyard.operators.decode import ChangeStreams
from changeyard.operators.joins import FROM, TO, JoinStep, interval_join_chain, left_join_chain
from changeyard.operators.keyed import current_state
from changeyard.schemas import (
    MILITARY_DRAW,
    PLM_LABLE,
    PROJECT,
    PROJECT_STATION,
    STATION_PROGRESS_COLUMNS,
)
from changeyard.tables import load_plant_tables

OUTPUT_COLUMNS = [c for c, _ in STATION_PROGRESS_COLUMNS]

#: The tables with the columns that the report reads.
STATIONS = PROJECT_STATION.only("id", "project_id", "station_num", "station_name", "drawings", "real_drawings")
PROJECTS = PROJECT.only("id", "project_num")
RELEASES = PLM_LABLE.only("project_num", "workcode", "type", "send_drawing_time")
PLANS = MILITARY_DRAW.only("position_code", "mc_plan_accept_time", "deleted")

#: Order in which the snapshot tables are applied when replaying changes one at a time.
SNAPSHOT_ORDER = {"project": 0, "plm_lable": 1, "military_draw": 2, "project_station": 3}


def _side(df: DataFrame, prefix: str, cols: list[str], with_from: bool) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in cols], *([FROM] if with_from else []))


def _inputs(stations, projects, releases, plans, with_from: bool, first_issue: str):
    a = _side(stations, "a_", ["id", "project_id", "station_num", "station_name", "drawings", "real_drawings"], with_from)
    d = _side(projects, "d_", ["id", "project_num"], with_from)
    b = _side(
        releases.where(F.col("type") == F.lit(first_issue)),
        "b_",
        ["project_num", "workcode", "send_drawing_time"],
        with_from,
    )
    c = _side(plans.where(F.col("deleted") == 0), "c_", ["position_code", "mc_plan_accept_time"], with_from)
    steps = [
        JoinStep(d, [F.col("a_project_id")], ["d_id"], ["d_id", "d_project_num"]),
        JoinStep(
            b,
            [F.col("d_project_num"), F.col("a_station_num")],
            ["b_project_num", "b_workcode"],
            ["b_project_num", "b_workcode", "b_send_drawing_time"],
        ),
        JoinStep(
            c,
            [concat_skip_nulls("-", "d_project_num", "a_station_num")],
            ["c_position_code"],
            ["c_position_code", "c_mc_plan_accept_time"],
        ),
    ]
    return a, steps


def _raw_columns() -> list:
    return [
        F.col("a_id").alias("id"),
        F.col("d_project_num").alias("project_num"),
        F.col("a_station_num").alias("station_num"),
        F.col("a_station_name").alias("station_name"),
        F.col("a_drawings").alias("plan_drawings"),
        F.col("a_real_drawings").alias("actual_numbers"),
        F.col("c_mc_plan_accept_time").alias("plan_draw_time"),
        F.col("b_send_drawing_time").alias("actual_draw_time"),
    ]


def _formatted(df: DataFrame, zone: str, shift: int) -> DataFrame:
    return df.withColumn("plan_draw_time", format_epoch_shifted("plan_draw_time", shift, zone)).withColumn(
        "actual_draw_time", format_epoch_shifted("actual_draw_time", shift, zone)
    )


def station_progress(
    stations: DataFrame,
    projects: DataFrame,
    releases: DataFrame,
    plans: DataFrame,
    zone: str = DEFAULT_ZONE,
    shift_seconds: int = STATION_SHIFT_SECONDS,
    first_issue: str = settings.FIRST_ISSUE,
) -> DataFrame:
    """The report over decoded rows of the four tables (any mode)."""
    base, steps = _inputs(stations, projects, releases, plans, False, first_issue)
    return _formatted(left_join_chain(base, steps).select(*_raw_columns()), zone, shift_seconds)


def station_progress_intervals(stations, projects, releases, plans, first_issue: str = settings.FIRST_ISSUE) -> DataFrame:
    """Raw report rows with validity ``[_from, _to)`` for inputs carrying ``_from``."""
    base, steps = _inputs(stations, projects, releases, plans, True, first_issue)
    return interval_join_chain(base, steps).select(*_raw_columns(), FROM, TO)


def join_parts(frames: dict[str, DataFrame], first_issue: str = settings.FIRST_ISSUE) -> tuple[DataFrame, list[JoinStep]]:
    """The report's left rows and joins, for decoded rows by table name that carry ``_from``."""
    names = ("project_station", "project", "plm_lable", "military_draw")
    return _inputs(*(frames[n] for n in names), True, first_issue)


def report_rows(joined: DataFrame, *extra: str) -> DataFrame:
    """The report's columns, and ``extra`` ones, of its joined inputs."""
    return _formatted(joined.select(*extra, *_raw_columns()), DEFAULT_ZONE, STATION_SHIFT_SECONDS)


def _streams(tables, snapshot_seq: int, upto_seq: int | None = None) -> ChangeStreams:
    return ChangeStreams(tables, snapshot_seq, upto_seq, specs=(STATIONS, PROJECTS, RELEASES, PLANS))


def _positioned(streams: ChangeStreams, spec) -> DataFrame:
    return streams.changes(spec).withColumn(FROM, entry_position(SNAPSHOT_ORDER[spec.name]))


def changelog(tables, snapshot_seq: int = settings.SNAPSHOT_SEQ, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per-change add/retract rows of the append-mode report.

    Snapshot rows are applied first (projects, releases, plans, stations; each
    by id), then feed entries by seq.
    """
    s = _streams(tables, snapshot_seq)
    rows = station_progress_intervals(
        _positioned(s, STATIONS), _positioned(s, PROJECTS), _positioned(s, RELEASES), _positioned(s, PLANS)
    )
    return changelog_from_intervals(_formatted(rows, zone, STATION_SHIFT_SECONDS), OUTPUT_COLUMNS)


def append_report(tables, snapshot_seq: int = settings.SNAPSHOT_SEQ) -> DataFrame:
    """Report over every row image of the four change streams."""
    s = _streams(tables, snapshot_seq)
    return station_progress(s.changes(STATIONS), s.changes(PROJECTS), s.changes(RELEASES), s.changes(PLANS))


def upsert_report(tables, snapshot_seq: int = settings.SNAPSHOT_SEQ, upto_seq: int | None = None) -> DataFrame:
    """Report over the current keyed tables (optionally as of ``upto_seq``)."""
    s = _streams(tables, snapshot_seq, upto_seq)
    return station_progress(
        current_state(s.changes(STATIONS), STATIONS),
        current_state(s.changes(PROJECTS), PROJECTS),
        current_state(s.changes(RELEASES), RELEASES),
        current_state(s.changes(PLANS), PLANS),
    )


# -- jobs -----------------------------------------------------------------------------


def station_progress_job(spark: SparkSession, folder: str) -> DataFrame:
    """Append-mode station progress over every image of the four change streams."""
    return append_report(load_plant_tables(spark, folder))


def station_progress_changelog_job(spark: SparkSession, folder: str) -> DataFrame:
    """Add/retract changelog of the append-mode report, one change at a time."""
    return changelog(load_plant_tables(spark, folder))


def station_progress_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Report over the current state of the four tables."""
    return upsert_report(load_plant_tables(spark, folder))


def station_progress_as_of_job(spark: SparkSession, folder: str, upto_seq: int = settings.AS_OF_SEQ) -> DataFrame:
    """Current-state report reconstructed at feed position ``upto_seq``."""
    return upsert_report(load_plant_tables(spark, folder), upto_seq=upto_seq)
