"""The targets hold what the single jobs return, also after a stop between two of them."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from changeyard.plans import drawing_details, station_progress
from changeyard.plans.keyed_tables import keyed_tables
from changeyard.schemas import SNAPSHOT_TABLES
from changeyard.sources.feed import quarantine
from changeyard.streaming.warehouse import Warehouse
from changeyard.tables import load_plant_tables


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_targets_equal_the_single_jobs_after_a_stop(spark, data_dir, scratch, monkeypatch):
    tables = load_plant_tables(spark, os.path.join(data_dir, "sf0.001"))
    warehouse = Warehouse(spark, scratch)
    warehouse.seed({s.name: tables.snapshot(s.name) for s in SNAPSHOT_TABLES})
    part = F.crc32(F.col("seq").cast("string")) % 2
    for number in (0, 1, 1):
        warehouse.process(tables.feed.where(part == number), number)
    warehouse.process(tables.feed.where(part == 0), 2)  # everything of the first batch again

    def stop(*frames):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken, pytest.raises(RuntimeError):
        broken.setattr("changeyard.streaming.warehouse.station_progress", lambda *frames: type("Stop", (), {"write": property(stop)})())
        warehouse.publish(2)
    for _ in range(2):
        warehouse.publish(2)
    expected = keyed_tables(tables) | {
        "quarantine": quarantine(tables.feed),
        "drawing_details": drawing_details.upsert_report(tables),
        "station_progress": station_progress.upsert_report(tables),
    }
    for name, rows in expected.items():
        assert _bag(warehouse.target(name).select(rows.columns)) == _bag(rows), name
    assert warehouse.contents().count() == sum(rows.count() for rows in expected.values())
