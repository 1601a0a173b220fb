"""A copy that applies each batch's upserts and deletes equals the keyed tables."""

import json
import os

from pyspark.sql import functions as F

from changeyard.plans.keyed_tables import keyed_tables
from changeyard.schemas import SNAPSHOT_TABLES
from changeyard.sources.feed import feed_entries
from changeyard.streaming.feed import spread
from changeyard.streaming.replica import ReplicaFeed
from changeyard.tables import load_plant_tables

from tests.feed_builder import plant_tables


def _sent(replica, batch_id):
    rows = replica.sent(batch_id).collect()
    return sorted((r.table_name, r.id, r.action, json.loads(r.record)["project_name"] if r.record else None) for r in rows)


def test_only_real_differences_are_sent(spark, scratch):
    # made-up projects and changes
    snapshots = {"project": [(1, "P1", "a", None, None, None), (2, "P2", "b", None, None, None)]}
    name = lambda id, text: {"id": id, "project_num": f"P{id}", "project_name": text}
    entries = [
        (11, "project", "update", name(1, "a"), name(1, "a")),  # changes nothing
        (13, "project", "update", name(2, "c"), name(2, "b")),
        (14, "project", "insert", name(3, "x"), {}),
        (15, "project", "delete", {}, name(3, "x")),  # comes and goes
        (12, "project", "update", name(2, "late"), name(2, "b")),
        (16, "project", "delete", {}, name(1, "a")),
        (17, "project", "insert", name(4, "d"), {}),
    ]
    tables = plant_tables(spark, entries, snapshots)
    replica = ReplicaFeed(spark, scratch, snapshot_seq=10, merge_every=1)
    replica.seed({s.name: tables.snapshot(s.name) for s in SNAPSHOT_TABLES})
    first, second = tables.feed.where("seq in (11, 13, 14, 15)"), tables.feed.where("seq in (12, 16, 17, 13)")
    for _ in range(2):  # a replay changes nothing
        replica.process(first, 0)
        assert _sent(replica, 0) == [("project", 2, "upsert", "c")]
    for _ in range(2):
        replica.process(second, 1)
        assert _sent(replica, 1) == [("project", 1, "delete", None), ("project", 4, "upsert", "d")]
    assert sorted(r.id for r in replica.current().collect()) == [2, 4]


def test_messages_of_one_file_are_parsed_by_many_tasks(spark, data_dir):
    feed = load_plant_tables(spark, os.path.join(data_dir, "sf0.001")).feed.coalesce(1)
    spread_out = spread(feed).select("seq", F.spark_partition_id().alias("task"))
    plan = feed_entries(spread(feed), ["project"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(seq") == 1  # no second one to tell copies
    assert spread_out.groupBy("seq").agg(F.count_distinct("task").alias("n")).where("n > 1").count() == 0


def test_a_copy_that_applies_all_batches_equals_the_keyed_tables(spark, data_dir, scratch):
    tables = load_plant_tables(spark, os.path.join(data_dir, "sf0.001"))
    replica = ReplicaFeed(spark, scratch)
    snapshots = {s.name: tables.snapshot(s.name) for s in SNAPSHOT_TABLES}
    replica.seed(snapshots)
    copy = {(r.table_name, r.id): r.record for r in replica.current().collect()}
    for number in range(3):
        replica.process(tables.feed.where(F.crc32(F.col("seq").cast("string")) % 3 == number), number)
        for row in replica.sent(number).collect():
            assert copy.get((row.table_name, row.id)) != row.record
            if row.action == "delete":
                del copy[row.table_name, row.id]
            else:
                copy[row.table_name, row.id] = row.record
    expected = {
        (name, r.id): r.record for name, t in keyed_tables(tables).items() for r in t.select("id", F.to_json(F.struct(*t.columns)).alias("record")).collect()
    }
    assert copy == expected
