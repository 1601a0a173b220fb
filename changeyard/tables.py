"""Loading the plant database snapshot and its change topics from parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


class PlantTables:
    """The inputs every job works from.

    ``project``, ``project_station``, ``military_draw`` and ``plm_lable`` are a
    consistent snapshot of the plant database; ``change_feed`` holds change
    envelopes as they arrived on the topics; ``binlog_records`` holds raw
    capture records of a second database.  Tables are given as DataFrames,
    or opened on first use from a folder of ``<name>.parquet`` files, so a
    job only touches the files it reads.
    """

    def __init__(self, spark: SparkSession | None = None, folder: str | None = None, **frames: DataFrame) -> None:
        self._spark = spark
        self._folder = folder
        self._frames: dict[str, DataFrame] = dict(frames)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._folder is None or self._spark is None:
                raise ValueError(f"table {name!r} was not given")
            self._frames[name] = read_table(self._spark, self._folder, name)
        return self._frames[name]

    def snapshot(self, table: str) -> DataFrame:
        return self.table(table)

    @property
    def feed(self) -> DataFrame:
        return self.table("change_feed")

    @property
    def binlog_records(self) -> DataFrame:
        return self.table("binlog_records")


def table_path(folder: str, name: str) -> str:
    """Where a table lies under ``folder``: a file or a folder of parquet parts."""
    return os.path.join(folder, f"{name}.parquet")


def table_pattern(folder: str, name: str) -> str:
    """:func:`table_path` as a pattern: a stream follows a single file only if it is given by one."""
    return os.path.join(folder, f"{{{name}}}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or a folder of parquet parts)."""
    return spark.read.parquet(table_path(folder, name))


def load_plant_tables(spark: SparkSession, folder: str) -> PlantTables:
    """The plant tables under ``folder``, each opened when a job first reads it."""
    return PlantTables(spark, folder)
