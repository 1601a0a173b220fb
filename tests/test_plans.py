"""Plan shape: no cartesian products or Python evaluation, and filters reach the scans."""

import os

from changeyard.sources.feed import feed_entries
from changeyard.tables import load_plant_tables
from changeyard.plans import (
    audits,
    checks,
    drawing_details,
    feed_jobs,
    ingest,
    keyed_tables,
    positions,
    projects,
    release_timing,
    sinks,
    sql_views,
    station_progress,
)

MODULES = (
    audits,
    checks,
    drawing_details,
    feed_jobs,
    ingest,
    keyed_tables,
    positions,
    projects,
    release_timing,
    sinks,
    sql_views,
    station_progress,
)
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _jobs():
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_job") and not name.startswith("_"):
                yield name, getattr(module, name)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_cartesian_products_or_python_in_any_job(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    seen = 0
    for name, job in _jobs():
        plan = _plan(job(spark, folder))
        assert not [f for f in FORBIDDEN if f in plan], name
        seen += 1
    assert seen >= 40


def test_seq_bounds_and_topic_filter_reach_the_scan(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    feed = load_plant_tables(spark, os.path.join(data_dir, "sf0.001")).feed
    plan = _plan(feed_entries(feed, ["military_draw"], after_seq=5, upto_seq=218618265600127))
    scan = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    assert "LessThanOrEqual(seq,218618265600127)" in scan
    assert "GreaterThan(seq,5)" in scan
    assert "military_draw" in scan


def test_reports_shuffle_only_the_columns_they_read(spark, data_dir):
    plan = station_progress.station_progress_job(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan()
    assert "remark" not in plan.toString()
