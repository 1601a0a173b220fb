"""Snapshots in parts, topics with keys, and fan-out over replays."""

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from changeyard import settings
from changeyard.operators.decode import change_stream_images
from changeyard.operators.fanout import fan_out_batch
from changeyard.operators.snapshot_parts import PartedSnapshot, part_of, state_at
from changeyard.plans.feed_jobs import keyed_topics_job
from changeyard.tables import load_plant_tables


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_parts_read_at_different_positions_replay_to_the_same_state(spark, data_dir, scratch):
    tables = load_plant_tables(spark, os.path.join(data_dir, "sf0.001"))
    changes = change_stream_images(tables, settings.SNAPSHOT_SEQ).persist()
    positions = [int(p) for p in changes.where("seq > 0").approxQuantile("seq", [0.1, 0.4, 0.8], 0.01)]
    snapshot = PartedSnapshot(spark, scratch, 3)
    rows = lambda part, position: state_at(changes.where(part_of(3) == part), position)

    def stopped(part, position):
        if part == 1:
            raise InterruptedError
        return rows(part, position)

    with pytest.raises(InterruptedError):
        snapshot.read(positions.__getitem__, stopped)
    assert snapshot.unfinished() == [1, 2]
    snapshot.read(lambda part: positions[part] if part else pytest.fail("read again"), rows)
    stream = snapshot.changes(changes.where("seq is not null")).persist()
    assert _bag(state_at(stream, 2**62)) == _bag(state_at(changes, 2**62))
    oldest = stream.where("seq is not null").groupBy(part_of(3).alias("part")).agg(F.min("seq")).collect()
    assert all(seq > positions[part] for part, seq in oldest)


def test_changes_of_a_row_share_topic_and_key(spark, data_dir):
    rows = keyed_topics_job(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert len({(r["capture"], r["position"]) for r in rows}) == len(rows) > 0
    for r in rows:
        message = json.loads(r["value"])
        row = message["after"] or message["before"]
        assert r["topic"] == message["tableName"]
        assert r["key"] == (f"{message['database']}.{int(row['id'])}" if row.get("id") is not None and message.get("database") else None)


def test_a_stop_between_targets_leaves_every_row_once(spark, scratch):
    rows = spark.range(10)
    folders = {tag: os.path.join(scratch, tag) for tag in ("a", "b")}
    fan_out_batch(rows, {"a": folders["a"]}, 0)  # stopped before the second target
    for _ in range(2):
        fan_out_batch(rows, folders, 0)
    fan_out_batch(rows, folders, 1)
    for tag, folder in folders.items():
        assert _bag(spark.read.parquet(folder).select("tag", "id")) == {(tag, n): 2 for n in range(10)}
