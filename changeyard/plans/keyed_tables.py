"""Typed detail rows and keyed tables of the four plant tables.

* ``decode_*``  - every change-stream entry as a typed row (the detail layer);
* ``keyed_*``   - the current state per primary key;
* as-of states, version histories and row-kind changelogs of a keyed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard import settings
from changeyard.operators.decode import ChangeStreams, table_changes
from changeyard.operators.keyed import current_state, deciding_entries, keyed_changelog, version_history
from changeyard.operators.transient import drop_transient, mark_transient
from changeyard.schemas import MILITARY_DRAW, PLM_LABLE, PROJECT, PROJECT_STATION, TableSpec
from changeyard.tables import load_plant_tables

#: Plan columns that are never written to the report store.
TRANSIENT_PLAN_COLUMNS = ("remark", "deleted_reason")


def decoded_rows(tables, spec: TableSpec, snapshot_seq: int = settings.SNAPSHOT_SEQ) -> DataFrame:
    """Every entry of the table's change stream as a typed row: ``seq`` then the columns."""
    return table_changes(tables, spec, snapshot_seq).select("seq", *spec.column_names)


def keyed_table(
    tables, spec: TableSpec, snapshot_seq: int = settings.SNAPSHOT_SEQ, upto_seq: int | None = None
) -> DataFrame:
    """Current state of the table (as of ``upto_seq`` when given), one row per live id."""
    return current_state(table_changes(tables, spec, snapshot_seq, upto_seq), spec)


def _decode_job(spec: TableSpec):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return decoded_rows(load_plant_tables(spark, folder), spec)

    job.__name__ = f"decode_{spec.name}_job"
    job.__doc__ = f"Every change-stream entry of {spec.name} as a typed row."
    return job


def _keyed_job(spec: TableSpec):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return keyed_table(load_plant_tables(spark, folder), spec)

    job.__name__ = f"keyed_{spec.name}_job"
    job.__doc__ = f"Current state of {spec.name} by primary key."
    return job


decode_military_draw_job = _decode_job(MILITARY_DRAW)
decode_plm_lable_job = _decode_job(PLM_LABLE)
decode_project_station_job = _decode_job(PROJECT_STATION)
decode_project_job = _decode_job(PROJECT)

keyed_military_draw_job = _keyed_job(MILITARY_DRAW)
keyed_plm_lable_job = _keyed_job(PLM_LABLE)
keyed_project_station_job = _keyed_job(PROJECT_STATION)
keyed_project_job = _keyed_job(PROJECT)


def military_draw_as_of_job(spark: SparkSession, folder: str, upto_seq: int = settings.AS_OF_SEQ) -> DataFrame:
    """The plan table as it stood at feed position ``upto_seq``."""
    return keyed_table(load_plant_tables(spark, folder), MILITARY_DRAW, upto_seq=upto_seq)


def military_draw_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each plan with the seq interval in which it was current."""
    changes = table_changes(load_plant_tables(spark, folder), MILITARY_DRAW, settings.SNAPSHOT_SEQ)
    return version_history(changes, MILITARY_DRAW)


def keyed_military_draw_changelog_job(spark: SparkSession, folder: str) -> DataFrame:
    """Row-kind changelog (+I, -U, +U, -D) of the keyed plan table."""
    changes = table_changes(load_plant_tables(spark, folder), MILITARY_DRAW, settings.SNAPSHOT_SEQ)
    return keyed_changelog(changes, MILITARY_DRAW)


def project_keyed_changelog(feed_tables, start_seq: int = settings.SNAPSHOT_SEQ) -> DataFrame:
    """Changelog of the project topic read as a table keyed by id, with source metadata.

    No snapshot: the feed is followed from ``start_seq``.  Rows carry the
    envelope's database and table name beside the project columns.
    """
    streams = ChangeStreams(feed_tables, start_seq, specs=(PROJECT,))
    changes = streams.feed_changes(
        PROJECT, extra=("database", "table_name")
    ).withColumnsRenamed({"database": "db_name"})
    log = keyed_changelog(changes, PROJECT, extra=("db_name", "table_name"))
    return log.select("seq", "kind", "db_name", "table_name", "project_num", "project_name", "id")


def project_keyed_changelog_job(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed changelog of the project feed with db and table names, no snapshot."""
    return project_keyed_changelog(load_plant_tables(spark, folder))


def keyed_project_station_tombstones_job(spark: SparkSession, folder: str) -> DataFrame:
    """The current station table with markers for deleted stations."""
    changes = table_changes(load_plant_tables(spark, folder), PROJECT_STATION, settings.SNAPSHOT_SEQ)
    return deciding_entries(changes, PROJECT_STATION)


def drop_transient_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed plan table as written: transient columns left out, order kept."""
    keyed = keyed_table(load_plant_tables(spark, folder), MILITARY_DRAW)
    return drop_transient(mark_transient(keyed, TRANSIENT_PLAN_COLUMNS))


def keyed_tables(
    tables,
    specs: tuple[TableSpec, ...] = (PROJECT, PROJECT_STATION, MILITARY_DRAW, PLM_LABLE),
    snapshot_seq: int = settings.SNAPSHOT_SEQ,
    upto_seq: int | None = None,
) -> dict[str, DataFrame]:
    """Current state of ``specs``' tables, sharing one pass over the feed."""
    streams = ChangeStreams(tables, snapshot_seq, upto_seq, specs=specs)
    return {s.name: current_state(streams.changes(s), s) for s in specs}


