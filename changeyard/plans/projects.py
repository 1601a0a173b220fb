"""Reports with one row per project or project phase."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard import settings
from changeyard.functions.json import decode_field, decode_image
from changeyard.functions.keys import concat_skip_nulls
from changeyard.functions.time import DEFAULT_ZONE, STATION_SHIFT_SECONDS, format_epoch_shifted
from changeyard.operators.decode import ChangeStreams
from changeyard.operators.keyed import DELETE, version_history
from changeyard.plans.keyed_tables import keyed_table, keyed_tables
from changeyard.schemas import MILITARY_DRAW, PLM_LABLE, PROJECT, PROJECT_PLAN, PROJECT_STATION
from changeyard.sources.feed import feed_entries, is_empty_image, last_seq_at
from changeyard.tables import PlantTables, load_plant_tables

_TREND_TABLES = (
    PROJECT.only("id", "project_num", "project_name"),
    PROJECT_STATION.only("id", "project_id", "station_num", "drawings", "real_drawings"),
    PLM_LABLE.only("id", "project_num", "workcode", "type", "send_drawing_time"),
    MILITARY_DRAW.only("id", "position_code", "mc_plan_accept_time", "deleted"),
)


def project_phase_delays(feed: DataFrame, projects: DataFrame) -> DataFrame:
    """Each current project phase with its first known and its latest planned end.

    Phases have no snapshot, so the whole feed counts.  The first planned end
    is the one before the phase's first change or, if that created the phase,
    the one it set.
    """
    no_before = F.coalesce(is_empty_image(F.col("before")), F.lit(True))
    first_end = F.when(no_before, decode_field(F.col("after"), "plan_end", "bigint")).otherwise(
        decode_field(F.col("before"), "plan_end", "bigint")
    )
    row = F.struct(*decode_image("after", PROJECT_PLAN))
    entries = feed_entries(feed, [PROJECT_PLAN.name], values={"row": row, "first_end": first_end})
    phases = (
        entries.where(F.col("key_id").isNotNull())
        .groupBy("key_id")
        .agg(
            F.max_by(F.struct("type", "row"), "seq").alias("latest"),
            F.min_by("first_end", "seq").alias("first_plan_end"),
        )
        .where(~F.col("latest.type").eqNullSafe(DELETE))
        .select(F.col("key_id").alias("id"), "first_plan_end", "latest.row.project_id", "latest.row.phase", "latest.row.plan_end")
    )
    numbers = projects.select(F.col("id").alias("project_id"), "project_num")
    return phases.join(numbers, "project_id", "left").select(
        "id",
        "project_id",
        "project_num",
        "phase",
        "first_plan_end",
        "plan_end",
        (F.col("plan_end") - F.col("first_plan_end")).alias("delay_ms"),
    )


def project_progress(
    projects: DataFrame,
    stations: DataFrame,
    releases: DataFrame,
    plans: DataFrame,
    due: Column | str = settings.PROGRESS_DUE,
    zone: str = DEFAULT_ZONE,
    shift_seconds: int = STATION_SHIFT_SECONDS,
    first_issue: str = settings.FIRST_ISSUE,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Each project's stations, drawings, and how many stations are issued or overdue at ``due``.

    A station is issued when a first-issue release of it was sent, and overdue
    when it is not issued and an undeleted plan of it was due for acceptance.
    Releases and plans are reduced to one row per position before they are
    joined, so that a station stays one row.  With ``by``, columns that all
    four tables have, there is a report for each of their values.
    """
    sent = (
        releases.where((F.col("type") == F.lit(first_issue)) & F.col("send_drawing_time").isNotNull())
        .select(*by, "project_num", F.col("workcode").alias("station_num"), F.lit(True).alias("issued"))
        .distinct()
    )
    planned = (
        plans.where(F.col("deleted") == 0)
        .groupBy(*by, F.col("position_code").alias("position"))
        .agg(F.min("mc_plan_accept_time").alias("planned"))
    )
    numbers = projects.select(*by, F.col("id").alias("project_id"), "project_num")
    overdue = F.col("issued").isNull() & (format_epoch_shifted("planned", shift_seconds, zone) < F.lit(due))
    totals = (
        stations.drop("project_num")
        .join(numbers, [*by, "project_id"])
        .join(sent, [*by, "project_num", "station_num"], "left")
        .withColumn("position", concat_skip_nulls("-", "project_num", "station_num"))
        .join(planned, [*by, "position"], "left")
        .groupBy(*by, F.col("project_id").alias("id"))
        .agg(
            F.count("*").alias("stations"),
            F.sum("drawings").alias("plan_drawings"),
            F.sum("real_drawings").alias("actual_numbers"),
            F.count("issued").alias("issued_stations"),
            F.count_if(overdue).alias("overdue_stations"),
        )
    )
    named = projects.select(*by, "id", "project_num", "project_name")
    return named.join(totals, [*by, "id"], "left").na.fill(0, totals.columns[len(by) + 1 :])


def project_progress_trend(
    tables: PlantTables, weeks: Sequence[date] = settings.TREND_WEEKS, snapshot_seq: int = settings.SNAPSHOT_SEQ
) -> DataFrame:
    """:func:`project_progress` as it stood at the start of each of ``weeks``, with that moment as the due time.

    Every version of a row counts in the weeks at whose start it was current,
    so the feed is read once, however many weeks are asked for.
    """
    streams = ChangeStreams(tables, snapshot_seq, specs=_TREND_TABLES)
    starts = F.array(*[F.struct(F.lit(w).alias("week"), F.lit(last_seq_at(w)).alias("upto")) for w in weeks])

    def current(start: Column) -> Column:
        begun = F.col("valid_from_seq").isNull() | (F.col("valid_from_seq") <= start["upto"])
        return begun & (F.col("valid_to_seq").isNull() | (F.col("valid_to_seq") > start["upto"]))

    then = {}
    for spec in _TREND_TABLES:
        versions = version_history(streams.changes(spec), spec)
        weekly = versions.withColumn("_start", F.explode(F.filter(starts, current)))
        then[spec.name] = weekly.select("_start.week", *spec.column_names)
    due = F.concat(F.col("week").cast("string"), F.lit(" 00:00:00"))
    return project_progress(
        then["project"], then["project_station"], then["plm_lable"], then["military_draw"], due=due, by=("week",)
    )


# -- jobs -----------------------------------------------------------------------------


def project_phase_delays_job(spark: SparkSession, folder: str) -> DataFrame:
    """How far the planned end of each current project phase has moved."""
    tables = load_plant_tables(spark, folder)
    return project_phase_delays(tables.feed, keyed_table(tables, PROJECT))


def project_progress_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stations and drawings of each current project, and its issued and overdue stations."""
    k = keyed_tables(load_plant_tables(spark, folder))
    return project_progress(k["project"], k["project_station"], k["plm_lable"], k["military_draw"])


def project_progress_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Project progress as it stood at the start of each week."""
    return project_progress_trend(load_plant_tables(spark, folder))
