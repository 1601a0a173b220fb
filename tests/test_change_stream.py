"""Reports delivered change by change: any split of the feed gives the changes of the whole changelog."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from changeyard.plans import drawing_details, station_progress
from changeyard.operators.changelog import keep_adds, keep_all
from changeyard.streaming import change_stream
from changeyard.streaming.change_stream import ARRIVED, drawing_details_stream, station_progress_stream
from changeyard.tables import load_plant_tables

REPORTS = [(station_progress_stream, station_progress), (drawing_details_stream, drawing_details)]


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("stream, plan", REPORTS)
def test_batches_of_an_ordered_feed_give_the_changelog(spark, data_dir, scratch, stream, plan):
    tables = load_plant_tables(spark, os.path.join(data_dir, "sf0.001"))
    report = stream(spark, scratch, buckets=4, merge_every=2)
    report.seed({s.name: tables.snapshot(s.name) for s in report.specs})
    cuts = [0, *tables.feed.approxQuantile("seq", [0.3, 0.5, 0.9], 0.01), 2**62]
    batches = [tables.feed.where(F.col("seq").between(int(a) + 1, int(b))) for a, b in zip(cuts, cuts[1:])]
    for number, batch in enumerate(batches):
        report.process(batch, number)
    expected = _bag(plan.changelog(tables))
    assert _bag(report.changelog().drop(ARRIVED)) == expected
    report.process(batches[2], 2)  # a replay, after a merge that already holds the batch
    report.process(batches[3], 3)
    report.process(batches[1], 4)  # old messages once more
    assert _bag(report.changelog().drop(ARRIVED)) == expected


def test_late_messages_add_up_to_the_report(spark, data_dir, scratch):
    tables = load_plant_tables(spark, os.path.join(data_dir, "sf0.001"))
    report = station_progress_stream(spark, scratch, buckets=4)
    report.seed({s.name: tables.snapshot(s.name) for s in report.specs})
    for number in range(3):
        report.process(tables.feed.where(F.crc32(F.col("seq").cast("string")) % 3 == number), number)
    log = report.changelog().drop(ARRIVED, "seq")
    net = _bag(log.where("is_add").drop("is_add"))
    net.subtract(_bag(log.where("not is_add").drop("is_add")))
    assert +net == _bag(station_progress.append_report(tables)) and min(net.values()) >= 0


def test_sinks_receive_the_rows_of_the_changelogs(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    tables = load_plant_tables(spark, folder)
    adds = change_stream.drawing_details_sink_rows_job(spark, folder)
    assert _bag(adds) == _bag(keep_adds(drawing_details.changelog(tables)))
    changes = change_stream.station_progress_sink_rows_job(spark, folder)
    assert _bag(changes) == _bag(keep_all(station_progress.changelog(tables)))
