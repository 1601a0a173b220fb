"""Streaming jobs run over the sf0.001 tables split into files, with a restart in between."""

import json
import os
from collections import Counter

import pyarrow.parquet as pq

from changeyard import settings
from changeyard.plans import drawing_details, feed_jobs, ingest, keyed_tables, station_progress
from changeyard.operators.decode import change_stream_images
from changeyard.schemas import CAPTURE_RECORD_SCHEMA, CHANGE_FEED_SCHEMA, PROJECT_STATION, SNAPSHOT_TABLES
from changeyard.sources.feed import topic_messages
from changeyard.sources.topics import kafka_feed
from changeyard.streaming.archive import FeedArchive
from changeyard.streaming.feed import read_feed_stream
from changeyard.streaming.ingest import read_published, start_ingest, start_single_table_capture
from changeyard.streaming.keyed_merge import KeyedTableStore
from changeyard.streaming.maintained import drawing_details_maintained, station_progress_maintained
from changeyard.tables import load_plant_tables

AVAILABLE_NOW = {"availableNow": True}


def _split(src, dest, parts):
    table = pq.read_table(src)
    os.makedirs(dest, exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _move_in(paths, folder, names):
    os.makedirs(folder, exist_ok=True)
    for n in names:
        os.replace(paths[n], os.path.join(folder, os.path.basename(paths[n])))


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_maintained_reports_survive_restart(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    staged = _split(os.path.join(folder, "change_feed.parquet"), os.path.join(scratch, "staged"), 3)
    feed_dir = os.path.join(scratch, "feed")
    tables = load_plant_tables(spark, folder)
    snaps = {n: tables.snapshot(n) for n in ("project", "project_station", "military_draw", "plm_lable")}
    reports = [
        (station_progress_maintained(spark, os.path.join(scratch, "sp")), station_progress.station_progress_job),
        (drawing_details_maintained(spark, os.path.join(scratch, "dd")), drawing_details.drawing_details_job),
        (
            station_progress_maintained(spark, os.path.join(scratch, "sp-keyed"), keyed=True),
            station_progress.station_progress_upsert_job,
        ),
        (
            drawing_details_maintained(spark, os.path.join(scratch, "dd-keyed"), keyed=True),
            drawing_details.drawing_details_upsert_job,
        ),
    ]
    for report, _ in reports:
        report.seed(snaps)

    def run(tag):
        for i, (report, _) in enumerate(reports):
            stream = read_feed_stream(spark, feed_dir, max_files=1)
            q = report.start(stream, os.path.join(scratch, f"ckpt-{i}"), AVAILABLE_NOW)
            q.awaitTermination()

    _move_in(staged, feed_dir, [0, 1])
    run("first")
    _move_in(staged, feed_dir, [2])
    run("after restart")
    run("nothing new")
    for report, job in reports:
        assert _bag(report.result()) == _bag(job(spark, folder))


def test_keyed_store_merges_batches(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    staged = _split(os.path.join(folder, "change_feed.parquet"), os.path.join(scratch, "staged"), 3)
    feed_dir = os.path.join(scratch, "feed")
    store = KeyedTableStore(spark, os.path.join(scratch, "keyed"), PROJECT_STATION, merge_every=1)
    store.seed(load_plant_tables(spark, folder).snapshot("project_station"))
    writer = store.batch_writer(after_seq=settings.SNAPSHOT_SEQ)
    _move_in(staged, feed_dir, [0, 1, 2])
    q = (
        read_feed_stream(spark, feed_dir, max_files=1)
        .writeStream.foreachBatch(writer)
        .option("checkpointLocation", os.path.join(scratch, "ckpt"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    # a replayed micro-batch changes nothing
    writer(spark.read.parquet(feed_dir), 0)
    assert _bag(store.current()) == _bag(keyed_tables.keyed_project_station_job(spark, folder))


def test_streaming_ingest_resumes_without_loss_or_repeats(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    staged = _split(os.path.join(folder, "binlog_records.parquet"), os.path.join(scratch, "staged"), 3)
    records_dir = os.path.join(scratch, "records")
    topics, quarantine = os.path.join(scratch, "topics"), os.path.join(scratch, "quarantine")

    def run():
        q = start_ingest(
            spark, records_dir, topics, quarantine, os.path.join(scratch, "ckpt"),
            settings.EAST_DATABASE, settings.CAPTURED_TABLE_NAMES, AVAILABLE_NOW, max_files=1,
        )
        q.awaitTermination()

    _move_in(staged, records_dir, [0])
    run()
    _move_in(staged, records_dir, [1, 2])
    run()
    got = Counter(
        (r.log_pos, r.topic, json.dumps(json.loads(r.value), sort_keys=True))
        for r in read_published(spark, topics).collect()
    )
    exp = Counter(
        (r.log_pos, r.topic, json.dumps(json.loads(r.value), sort_keys=True))
        for r in ingest.cdc_ingest_job(spark, folder).collect()
    )
    assert got == exp


def test_single_table_capture_drops_records_sent_again(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    staged = _split(os.path.join(folder, "binlog_records.parquet"), os.path.join(scratch, "staged"), 2)
    again = _split(staged[0], os.path.join(scratch, "again"), 1)[0]
    records_dir, out = os.path.join(scratch, "records"), {k: os.path.join(scratch, k) for k in ("topics", "bad", "debug")}
    # A made-up record whose topic lacks the table's name.
    malformed = (10**15, "dbsrv2.plant_east", "c", 0, None, '{"id": 1}')

    def run():
        start_single_table_capture(
            spark, records_dir, out["topics"], out["bad"], out["debug"], os.path.join(scratch, "ckpt"),
            settings.EAST_DATABASE, "project_station", "ods_project_station", "debug", AVAILABLE_NOW, max_files=1,
        ).awaitTermination()

    _move_in(staged, records_dir, [0])
    run()
    os.replace(again, os.path.join(records_dir, "sent-again.parquet"))
    _move_in(staged, records_dir, [1])
    spark.createDataFrame([malformed], CAPTURE_RECORD_SCHEMA).write.mode("append").parquet(records_dir)
    run()
    expected = _bag(ingest.capture_single_table_job(spark, folder).select("log_pos", "topic", "value"))
    assert expected and _bag(read_published(spark, out["topics"]).select("log_pos", "topic", "value")) == expected
    assert read_published(spark, out["debug"]).count() == sum(expected.values())
    bad = read_published(spark, out["bad"]).where(f"log_pos = {malformed[0]}").collect()
    assert [(r["reason"], r["after"]) for r in bad] == [("malformed_topic", malformed[5])]


def test_archived_topics_give_the_results_of_the_whole_feed(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    staged = _split(os.path.join(folder, "change_feed.parquet"), os.path.join(scratch, "staged"), 3)
    again = _split(staged[0], os.path.join(scratch, "again"), 1)[0]
    feed_dir = os.path.join(scratch, "feed")
    archive = FeedArchive(spark, os.path.join(scratch, "archive"), [s.name for s in SNAPSHOT_TABLES])
    assert archive.messages().count() == 0

    def run():
        stream = read_feed_stream(spark, feed_dir, max_files=1)
        archive.start(stream, os.path.join(scratch, "ckpt"), AVAILABLE_NOW).awaitTermination()

    _move_in(staged, feed_dir, [0, 1])
    run()
    os.replace(again, os.path.join(feed_dir, "sent-again.parquet"))
    _move_in(staged, feed_dir, [2])
    run()
    archive.store(spark.read.parquet(os.path.join(feed_dir, os.path.basename(staged[0]))), 0)
    tables = load_plant_tables(spark, folder)
    stored = archive.tables(**{s.name: tables.snapshot(s.name) for s in SNAPSHOT_TABLES})
    assert _bag(topic_messages(stored.feed, "military_draw")) == _bag(feed_jobs.topic_source_job(spark, folder))
    images = change_stream_images(stored, settings.SNAPSHOT_SEQ)
    assert _bag(images) == _bag(feed_jobs.cdc_snapshot_then_changes_job(spark, folder))
    log = keyed_tables.project_keyed_changelog(stored)
    assert _bag(log) == _bag(keyed_tables.project_keyed_changelog_job(spark, folder))


def test_kafka_records_become_feed_messages(spark):
    schema = (
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp,"
        " headers array<struct<key: string, value: binary>>"
    )
    rows = [(None, b"{}", "project", 2, 7, None, [("other", b"x"), ("seq", b"41")]), (None, None, "project", 2, 8, None, None)]
    found = kafka_feed(spark.createDataFrame(rows, schema))
    assert found.columns == CHANGE_FEED_SCHEMA.names
    assert [tuple(r) for r in found.collect()] == [(41, "project", 2, 7, None, "{}"), (None, "project", 2, 8, None, None)]
