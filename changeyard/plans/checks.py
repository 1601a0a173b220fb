"""Data-quality checks and operational lists over the keyed tables and the feed.

* stations with their current project, and stations whose project is gone;
* current undeleted plans without a first-issue release;
* soft-deleted plans with who deleted them, when and why;
* reconciliation of the feed up to the snapshot moment with the snapshot.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard import settings
from changeyard.functions.json import apply_primitive_defaults, decode_image
from changeyard.functions.keys import derive_position_code
from changeyard.functions.time import DEFAULT_ZONE, format_epoch_millis
from changeyard.operators.keyed import DELETE
from changeyard.plans.keyed_tables import keyed_tables
from changeyard.schemas import MILITARY_DRAW, PLM_LABLE, PROJECT, PROJECT_STATION, SNAPSHOT_TABLES, TableSpec
from changeyard.sources.feed import feed_entries
from changeyard.tables import load_plant_tables


def station_with_project(stations: DataFrame, projects: DataFrame) -> DataFrame:
    """Each station with its project's number (null when the project does not exist)."""
    p = projects.select(F.col("id").alias("p_id"), F.col("project_num").alias("p_project_num"))
    joined = stations.join(p, stations["project_id"] == p["p_id"], "left")
    return joined.select(
        "id",
        F.col("p_project_num").alias("project_num"),
        "station_num",
        "station_name",
        "drawings",
        "real_drawings",
    )


def orphan_stations(stations: DataFrame, projects: DataFrame) -> DataFrame:
    """Stations whose ``project_id`` matches no project."""
    p = projects.select(F.col("id").alias("p_id"))
    return stations.join(p, stations["project_id"] == p["p_id"], "left_anti").select(
        "id", "project_id", "project_num", "station_num"
    )


def plans_without_first_issue(
    plans: DataFrame, releases: DataFrame, zone: str = DEFAULT_ZONE, first_issue: str = settings.FIRST_ISSUE
) -> DataFrame:
    """Undeleted plans that no first-issue release matches by position."""
    keys = releases.where(F.col("type") == F.lit(first_issue)).select(
        derive_position_code("project_num", "workcode").alias("r_key")
    )
    live = plans.where(F.col("deleted") == 0)
    return live.join(keys, live["position_code"] == keys["r_key"], "left_anti").select(
        "id",
        "project_num",
        "position_code",
        "mission",
        "plan_number",
        format_epoch_millis("mc_plan_accept_time", zone).alias("mc_plan_accept_time"),
    )


def soft_deleted_plans(plans: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Plans flagged deleted, with deleter, reason and the deletion time as text."""
    return plans.where(F.col("deleted") == 1).select(
        "id",
        "project_num",
        "position_code",
        "deleted_reason",
        "deleter",
        format_epoch_millis("deleted_time", zone).alias("deleted_time"),
    )


#: Reconciliation outcomes.
MISSING = "missing"
NOT_DELETED = "not_deleted"
DIFFERS = "differs"


def snapshot_feed_reconciliation(tables, snapshot_seq: int = settings.SNAPSHOT_SEQ) -> DataFrame:
    """Keys whose last feed change up to the snapshot disagrees with the snapshot.

    For each table and id, the feed entry with the largest seq up to
    ``snapshot_seq`` is compared with the snapshot row: ``missing`` (a live row
    the snapshot lacks), ``not_deleted`` (a deleted row the snapshot still has)
    or ``differs`` (any decoded column differs; nulls compare equal).
    """
    entries = feed_entries(tables.feed, [s.name for s in SNAPSHOT_TABLES], upto_seq=snapshot_seq)
    parts = []
    for spec in SNAPSHOT_TABLES:
        cols = spec.column_names
        decoded = entries.where(F.col("table_name") == F.lit(spec.name)).select(
            "seq", F.col("type").alias("_op"), "key_id", *decode_image("after", spec)
        )
        latest = (
            decoded.where(F.col("key_id").isNotNull())
            .groupBy("key_id")
            .agg(F.max_by(F.struct("seq", "_op", *cols), "seq").alias("e"))
            .select("key_id", "e.*")
        )
        snap = tables.snapshot(spec.name).select(*apply_primitive_defaults(spec))
        snap = snap.select(*[F.col(c).alias("s_" + c) for c in cols], F.lit(True).alias("s_present"))
        joined = latest.join(snap, latest["key_id"] == snap["s_id"], "left")
        differs = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col("s_" + c)) for c in cols])
        present = F.col("s_present").isNotNull()
        is_delete = F.col("_op") == F.lit(DELETE)
        status = (
            F.when(is_delete & present, F.lit(NOT_DELETED))
            .when(~is_delete & ~present, F.lit(MISSING))
            .when(~is_delete & differs, F.lit(DIFFERS))
        )
        parts.append(
            joined.select(
                F.lit(spec.name).alias("table_name"),
                F.col("key_id").alias("id"),
                "seq",
                status.alias("status"),
            ).where(F.col("status").isNotNull())
        )
    return reduce(DataFrame.unionByName, parts)


# -- jobs -----------------------------------------------------------------------------


def _keyed(spark: SparkSession, folder: str, *specs: TableSpec) -> dict[str, DataFrame]:
    return keyed_tables(load_plant_tables(spark, folder), specs)


def station_with_project_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current stations with their current project's number."""
    k = _keyed(spark, folder, PROJECT_STATION, PROJECT)
    return station_with_project(k["project_station"], k["project"])


def orphan_stations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current stations whose project does not exist."""
    k = _keyed(spark, folder, PROJECT_STATION, PROJECT)
    return orphan_stations(k["project_station"], k["project"])


def plans_without_first_issue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current undeleted plans without a current first-issue release."""
    k = _keyed(spark, folder, MILITARY_DRAW, PLM_LABLE)
    return plans_without_first_issue(k["military_draw"], k["plm_lable"])


def soft_deleted_plans_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current plans flagged as soft-deleted."""
    return soft_deleted_plans(_keyed(spark, folder, MILITARY_DRAW)["military_draw"])


def snapshot_feed_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Disagreements between the feed up to the snapshot moment and the snapshot tables."""
    return snapshot_feed_reconciliation(load_plant_tables(spark, folder))
