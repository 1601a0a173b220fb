"""Report rows prepared for their sinks, and the typed project feed.

* ``jdbc_batch_sink``  - station progress sink rows bound by position to the
  report table's columns;
* ``jdbc_mapped_sink`` - typed drawing details rows (row kind dropped) bound
  by position to a table with different column names;
* ``project_feed``     - typed project rows delivered to several tagged outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeyard import settings
from changeyard.operators.changelog import keep_all
from changeyard.operators.fanout import Output, fan_out, parquet_output, tagged
from changeyard.plans import drawing_details, station_progress
from changeyard.plans.keyed_tables import decoded_rows
from changeyard.schemas import PROJECT, STATION_PROGRESS_COLUMNS
from changeyard.session import run_folder
from changeyard.sources.jdbc import bind_by_position
from changeyard.tables import load_plant_tables

#: Column list of the station progress report table, in declaration order.
STATION_PROGRESS_TABLE_COLUMNS = tuple(c for c, _ in STATION_PROGRESS_COLUMNS)

#: Column list of the drawing details table that takes rows by position.
DRAWING_DETAILS_TABLE_COLUMNS = (
    "plan_id",
    "project_no",
    "position",
    "mission_name",
    "planned",
    "actual",
    "plan_accept_at",
    "sent_at",
)


def jdbc_batch_sink_job(spark: SparkSession, folder: str) -> DataFrame:
    """Station progress sink rows as bound to the report table's columns by position."""
    rows = keep_all(station_progress.changelog(load_plant_tables(spark, folder)))
    return bind_by_position(rows, STATION_PROGRESS_TABLE_COLUMNS)


def jdbc_mapped_sink_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed drawing details rows, kind dropped, under the target's column names."""
    typed = drawing_details.typed_changelog(load_plant_tables(spark, folder)).drop("kind")
    return bind_by_position(typed, DRAWING_DETAILS_TABLE_COLUMNS)


def project_rows(tables, snapshot_seq: int = settings.SNAPSHOT_SEQ) -> DataFrame:
    """Typed project rows, one per change-stream entry (a delete gives id 0 and nulls)."""
    return decoded_rows(tables, PROJECT, snapshot_seq).drop("seq")


def project_feed(rows: DataFrame, primary_tag: str, outputs: list[Output]) -> DataFrame:
    """Deliver ``rows`` to every extra output and return them tagged for the primary one.

    The primary output is the caller's: a console sink in a streaming job, or
    whoever consumes the returned DataFrame in a batch job.
    """
    fan_out(rows, outputs)
    return tagged(rows, primary_tag)


def project_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed project rows: returned with tag ``project``, and written to a table with tag ''."""
    rows = project_rows(load_plant_tables(spark, folder))
    table = parquet_output("", run_folder(spark, "project-feed"))
    return project_feed(rows, "project", [table])
