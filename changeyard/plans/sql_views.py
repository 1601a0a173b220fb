"""SQL over change streams: each table's stream is a view that any query text can use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeyard import settings
from changeyard.functions.keys import derive_position_code
from changeyard.operators.decode import ChangeStreams
from changeyard.schemas import PLM_LABLE, SNAPSHOT_TABLES
from changeyard.tables import PlantTables, load_plant_tables

VIEW_PREFIX = "ods_"

#: Drawing plans of each position and when its first issue was first sent.
FIRST_SENT_BY_POSITION = f"""
SELECT a.position_code,
       count(DISTINCT a.id) AS plans,
       count(DISTINCT a.mc_plan_accept_time) AS planned_times,
       min(b.sent) AS first_sent
FROM ods_military_draw a
LEFT JOIN (
    SELECT position_code, min(send_drawing_time) AS sent
    FROM ods_plm_lable
    WHERE type = '{settings.FIRST_ISSUE}'
    GROUP BY position_code
) b ON a.position_code = b.position_code
WHERE a.id <> 0
GROUP BY a.position_code
"""


def register_views(tables: PlantTables, snapshot_seq: int = settings.SNAPSHOT_SEQ) -> None:
    """Register ``ods_<table>`` for each table: every row image of its change stream, deletes included.

    In ``ods_plm_lable`` the position code is derived from project and work code.
    """
    streams = ChangeStreams(tables, snapshot_seq)
    for spec in SNAPSHOT_TABLES:
        rows = streams.changes(spec).select("seq", *spec.column_names)
        if spec is PLM_LABLE:
            rows = rows.withColumn("position_code", derive_position_code("project_num", "workcode"))
        rows.createOrReplaceTempView(VIEW_PREFIX + spec.name)


def sql_over_views_job(spark: SparkSession, folder: str, query: str = FIRST_SENT_BY_POSITION) -> DataFrame:
    """The result of a query text over the four change-stream views."""
    register_views(load_plant_tables(spark, folder))
    return spark.sql(query)
