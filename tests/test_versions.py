"""Versions stored as changes arrive give what the whole feed gives, in whatever order they come."""

import os
from collections import Counter

from pyspark.sql import functions as F

from changeyard import settings
from changeyard.operators.decode import table_changes
from changeyard.operators.keyed import current_state, keyed_changelog, version_history
from changeyard.schemas import PROJECT_STATION
from changeyard.streaming.versions import VersionStore
from changeyard.tables import load_plant_tables


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _store(spark, data_dir, root):
    tables = load_plant_tables(spark, os.path.join(data_dir, "sf0.001"))
    store = VersionStore(spark, root, PROJECT_STATION, buckets=4, merge_every=2)
    store.seed(tables.snapshot("project_station"))
    changes = table_changes(tables, PROJECT_STATION, settings.SNAPSHOT_SEQ).persist()
    return tables.feed, store, store.batch_writer(settings.SNAPSHOT_SEQ), changes


def test_late_changes_cut_older_versions(spark, data_dir, scratch):
    feed, store, write, changes = _store(spark, data_dir, scratch)
    batches = [feed.where(F.crc32(F.col("seq").cast("string")) % 4 == n) for n in range(4)]
    for number, batch in enumerate(batches):
        write(batch, number)
    write(batches[3], 3)  # a replay
    write(batches[1], 4)  # old messages once more
    assert _bag(store.history()) == _bag(version_history(changes, PROJECT_STATION))
    assert _bag(store.changelog()) == _bag(keyed_changelog(changes, PROJECT_STATION))
    assert _bag(store.current()) == _bag(current_state(changes, PROJECT_STATION))
    then = changes.where(F.col("seq").isNull() | (F.col("seq") <= settings.AS_OF_SEQ))
    assert _bag(store.as_of(settings.AS_OF_SEQ)) == _bag(current_state(then, PROJECT_STATION))
    log = store.changes().drop("seq")
    net = _bag(log.where("kind like '+%'").drop("kind"))
    net.subtract(_bag(log.where("kind like '-%'").drop("kind")))
    assert +net == _bag(store.current()) and min(net.values()) >= 0


def test_changes_in_order_give_the_changelog(spark, data_dir, scratch):
    feed, store, write, changes = _store(spark, data_dir, scratch)
    cut = int(feed.approxQuantile("seq", [0.6], 0.01)[0])
    write(feed.where(F.col("seq") <= cut), 0)
    write(feed.where(F.col("seq") > cut), 1)
    assert _bag(store.changes()) == _bag(keyed_changelog(changes, PROJECT_STATION))
