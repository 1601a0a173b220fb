"""Delay figures stay right whatever batches the messages come in."""

import os
from collections import Counter

from pyspark.sql import functions as F

from changeyard.sources.feed import distinct_messages
from changeyard.streaming.freshness import FreshnessMonitor, delay_figures
from changeyard.tables import load_plant_tables


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_figures_follow_late_changes_and_earlier_deliveries(spark, data_dir, scratch):
    feed = load_plant_tables(spark, os.path.join(data_dir, "sf0.001")).feed
    monitor = FreshnessMonitor(spark, scratch, span_days=30, merge_every=1)
    # the messages of one part also come later, and were delivered an hour earlier (made up for the test)
    part = F.crc32(F.col("seq").cast("string")) % 3
    earlier = feed.where(part == 0).withColumn("arrival_ts", F.col("arrival_ts") - F.expr("interval 1 hour"))
    batches = [feed.where(part < 2), feed.where(part == 2), earlier]
    for number in (0, 1, 1, 2):
        monitor.process(batches[number], number)
    assert _bag(monitor.figures()) == _bag(delay_figures(distinct_messages(feed.unionByName(earlier))))
