"""Repair of position codes that match no position only by their spelling.

A position is ``project_num-station_num`` of a station and its project.  Codes
of plans and releases are typed by hand: they come in other case, with stray
white space, or as the station number alone.  Such a code names a position if
exactly one fits it once case and white space are set aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.functions.keys import concat_skip_nulls
from changeyard.plans.checks import station_with_project
from changeyard.plans.keyed_tables import keyed_tables
from changeyard.schemas import MILITARY_DRAW, PLM_LABLE, PROJECT, PROJECT_STATION
from changeyard.tables import load_plant_tables


def plain_spelling(code: Column | str) -> Column:
    """A code in lower case, without any Unicode white space."""
    return F.lower(F.regexp_replace(code, r"(?U)\s", ""))


def position_code_repair(stations: DataFrame, plans: DataFrame, releases: DataFrame) -> DataFrame:
    """Plans and releases whose code equals no position, with how many positions it may mean.

    ``stations`` carry their project's number.  ``position`` is the one meant,
    or null if none or several fit.  Spellings are reduced to one row each
    before the join, so a station number that all projects use costs one row.
    """
    positions = (
        stations.where("project_num is not null and station_num is not null")
        .select(F.concat_ws("-", "project_num", "station_num").alias("position"), "station_num")
        .distinct()
    )
    spellings = F.explode(F.array(plain_spelling("position"), plain_spelling("station_num"))).alias("spelling")
    fitting = (
        positions.select("position", spellings)
        .distinct()
        .groupBy("spelling")
        .agg(F.count("*").alias("candidates"), F.min("position").alias("position"))
    )
    has_code = F.col("project_num").isNotNull() | F.col("workcode").isNotNull()
    release_code = F.when(has_code, concat_skip_nulls("-", "project_num", "workcode"))
    codes = plans.select(F.lit("plan").alias("kind"), "id", F.col("position_code").alias("code")).unionByName(
        releases.select(F.lit("release").alias("kind"), "id", release_code.alias("code"))
    )
    unknown = codes.join(positions.select(F.col("position").alias("code")), "code", "left_anti")
    return unknown.withColumn("spelling", plain_spelling("code")).join(fitting, "spelling", "left").select(
        "kind",
        "id",
        "code",
        F.coalesce("candidates", F.lit(0).cast("bigint")).alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("position")).alias("position"),
    )


def position_code_repair_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current plans and releases whose code matches no current position, and the position they mean."""
    specs = (
        PROJECT.only("id", "project_num"),
        PROJECT_STATION,
        MILITARY_DRAW.only("id", "position_code"),
        PLM_LABLE.only("id", "project_num", "workcode"),
    )
    k = keyed_tables(load_plant_tables(spark, folder), specs)
    return position_code_repair(
        station_with_project(k["project_station"], k["project"]), k["military_draw"], k["plm_lable"]
    )
