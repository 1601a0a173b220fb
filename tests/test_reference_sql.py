"""Every job with reference SQL returns what DuckDB computes from the same tables."""

import json
import math
import os
from collections import Counter
from datetime import date

import duckdb
import pandas as pd
import pytest

from changeyard.plans import audits, checks, drawing_details, feed_jobs, ingest, keyed_tables, positions, projects, release_timing, station_progress
from changeyard.plans.reference_sql import reference_queries
from changeyard.streaming import freshness

JOBS = {
    "decode_project": keyed_tables.decode_project_job,
    "decode_project_station": keyed_tables.decode_project_station_job,
    "decode_military_draw": keyed_tables.decode_military_draw_job,
    "decode_plm_lable": keyed_tables.decode_plm_lable_job,
    "keyed_project": keyed_tables.keyed_project_job,
    "keyed_project_station": keyed_tables.keyed_project_station_job,
    "keyed_military_draw": keyed_tables.keyed_military_draw_job,
    "keyed_plm_lable": keyed_tables.keyed_plm_lable_job,
    "drop_transient_columns": keyed_tables.drop_transient_columns_job,
    "military_draw_as_of": keyed_tables.military_draw_as_of_job,
    "military_draw_history": keyed_tables.military_draw_history_job,
    "orphan_stations": checks.orphan_stations_job,
    "station_with_project": checks.station_with_project_job,
    "plans_without_first_issue": checks.plans_without_first_issue_job,
    "soft_deleted_plans": checks.soft_deleted_plans_job,
    "drawing_details": drawing_details.drawing_details_job,
    "drawing_details_upsert": drawing_details.drawing_details_upsert_job,
    "drawing_details_as_of": drawing_details.drawing_details_as_of_job,
    "station_progress": station_progress.station_progress_job,
    "station_progress_upsert": station_progress.station_progress_upsert_job,
    "station_progress_as_of": station_progress.station_progress_as_of_job,
    "cdc_changes_only": feed_jobs.cdc_changes_only_job,
    "envelope_validation": feed_jobs.envelope_validation_job,
    "column_audit_trail": audits.column_audit_trail_job,
    "feed_schema_drift": audits.feed_schema_drift_job,
    "lost_changes": audits.lost_changes_job,
    "project_phase_delays": projects.project_phase_delays_job,
    "project_progress": projects.project_progress_job,
    "project_progress_trend": projects.project_progress_trend_job,
    "position_code_repair": positions.position_code_repair_job,
    "releases_against_plan_then": release_timing.releases_against_plan_then_job,
    "feed_delivery_delay": freshness.feed_delivery_delay_job,
    "late_changes": feed_jobs.late_changes_job,
    "feed_distinct_messages": feed_jobs.feed_distinct_messages_job,
    "topic_source": feed_jobs.topic_source_job,
    "cdc_ingest": ingest.cdc_ingest_job,
    "route_by_mapping": ingest.route_by_mapping_job,
    "capture_single_table": ingest.capture_single_table_job,
    "east_keyed_military_draw": ingest.east_keyed_military_draw_job,
}

TABLES = ("project", "project_station", "military_draw", "plm_lable", "change_feed", "binlog_records")


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").isoformat() if v.tzinfo else v.tz_localize("UTC").isoformat()
    if isinstance(v, date):
        return pd.Timestamp(v, tz="UTC").isoformat()
    return str(v)


def _canonical_json(text):
    try:
        return json.dumps(json.loads(text), sort_keys=True)
    except (TypeError, ValueError):
        return text


def _bag(df, json_cols):
    df = df.copy()
    for c in json_cols:
        df[c] = df[c].map(_canonical_json)
    return Counter(tuple(_cell(v) for v in row) for row in df.itertuples(index=False))


@pytest.fixture(scope="module")
def duck(data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con, folder


def test_every_job_with_sql_is_checked():
    assert set(reference_queries()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, duck, name):
    con, folder = duck
    expected = con.execute(reference_queries()[name]).df()
    got = JOBS[name](spark, folder).toPandas()
    assert list(got.columns) == list(expected.columns)
    json_cols = [c for c in ("image", "value") if c in got.columns]
    assert _bag(got, json_cols) == _bag(expected, json_cols)
