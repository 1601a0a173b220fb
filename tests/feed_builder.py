"""Small hand-built change feeds and snapshots for tests (all rows are made up)."""

from __future__ import annotations

import datetime as dt
import json

from changeyard.schemas import MILITARY_DRAW, PLM_LABLE, PROJECT, PROJECT_STATION
from changeyard.schemas import CHANGE_FEED_SCHEMA
from changeyard.tables import PlantTables

BASE_TIME = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def envelope(table, typ, after, before=None, database="plant"):
    return json.dumps(
        {"database": database, "tableName": table, "before": before or {}, "after": after, "type": typ}
    )


def feed_rows(entries):
    """``entries``: list of (seq, table, type, after, before); arrival follows list order."""
    rows = []
    for i, (seq, table, typ, after, before) in enumerate(entries):
        rows.append((seq, table, 0, i, BASE_TIME + dt.timedelta(seconds=i), envelope(table, typ, after, before)))
    return rows


def plant_tables(spark, entries, snapshots=None):
    snapshots = snapshots or {}
    feed = spark.createDataFrame(feed_rows(entries), CHANGE_FEED_SCHEMA)
    frames = {}
    for spec in (PROJECT, PROJECT_STATION, MILITARY_DRAW, PLM_LABLE):
        frames[spec.name] = spark.createDataFrame(snapshots.get(spec.name, []), spec.struct())
    return PlantTables(change_feed=feed, **frames)
