"""What stays right when deliveries repeat, a write is cut short or a batch runs again."""

import os
import shutil
from collections import Counter

import pytest

from changeyard.functions.json import json_extract_field
from changeyard.operators.keyed import current_state
from changeyard.operators.decode import decoded_entries
from changeyard.plans import ingest, keyed_tables, sql_views
from changeyard.schemas import CHANGE_FEED_SCHEMA, MILITARY_DRAW, PLM_LABLE, PROJECT
from changeyard.sources.feed import feed_entries, quarantine
from changeyard.sources.jdbc import ROW_KEY, idempotent_batch_writer
from changeyard.streaming.keyed_merge import KeyedTableStore
from changeyard.streaming.maintained import drawing_details_maintained
from changeyard.tables import load_plant_tables
from tests.feed_builder import feed_rows, plant_tables


def _feed(spark, entries):
    return spark.createDataFrame(feed_rows(entries), CHANGE_FEED_SCHEMA)


def _project(seq, id_, num, type_="insert"):
    return seq, "project", type_, {"id": id_, "project_num": num} if type_ != "delete" else {}, {"id": id_}


def test_keyed_store_keeps_earlier_batches_under_a_uri(spark, scratch):
    for merge_every in (1, 100):
        root = f"file://{scratch}/store-{merge_every}"
        store = KeyedTableStore(spark, root, PROJECT, merge_every)
        write = store.batch_writer()
        write(_feed(spark, [_project(5, 1, "A"), _project(9, 3, "C", "delete")]), 0)
        write(_feed(spark, [_project(6, 2, "B"), _project(7, 3, "late")]), 1)
        assert {r["project_num"] for r in store.current().collect()} == {"A", "B"}
        assert store.stored().where("op = 'delete'").count() == 1


def test_keyed_store_recovers_from_a_write_cut_short(spark, scratch):
    store = KeyedTableStore(spark, scratch, PROJECT, merge_every=1)
    write = store.batch_writer()
    batches = [_feed(spark, [_project(n + 1, n, f"P{n}")]) for n in range(3)]
    for number, batch in enumerate(batches):
        write(batch, number)
    for kind in ("merged", "changes"):  # the last batch stopped before it was complete
        os.remove(os.path.join(scratch, kind, "batch_id=2", "_SUCCESS"))
    shutil.rmtree(os.path.join(scratch, "merged", "batch_id=2"))
    assert {r["id"] for r in store.current().collect()} == {0, 1}
    write(batches[2], 2)
    assert {r["id"] for r in store.current().collect()} == {0, 1, 2}


def test_a_message_in_two_batches_counts_once(spark, scratch):
    plan = (10, "military_draw", "insert", {"id": 1, "position_code": "P-1"}, {})
    release = (11, "plm_lable", "insert", {"id": 2, "project_num": "P", "workcode": "1", "type": "首次"}, {})
    empty = {s.name: spark.createDataFrame([], s.struct()) for s in (MILITARY_DRAW, PLM_LABLE)}
    report = drawing_details_maintained(spark, scratch, snapshot_seq=0)
    report.seed(empty)
    for number, entries in enumerate(([plan], [plan, release], [release], [release])):
        report.process(_feed(spark, entries), min(number, 2))
    assert report.result().count() == 1


def test_copies_without_a_table_name_do_not_hide_the_message(spark):
    rows = feed_rows([_project(5, 1, "A"), _project(5, 1, "A")])
    rows[0] = (*rows[0][:5], '{"after": {"id": 1}}')
    assert feed_entries(spark.createDataFrame(rows, CHANGE_FEED_SCHEMA), ["project"]).count() == 1


def test_entries_without_a_type_stay_live(spark):
    entries = decoded_entries(feed_entries(_feed(spark, [_project(5, 1, "A", None)]), ["project"]), PROJECT)
    assert current_state(entries, PROJECT).count() == 1


def test_quarantined_text_is_kept_unchanged(spark):
    text = '{"tableName": "project",  "after": '
    row = (*feed_rows([_project(5, 1, "A")])[0][:5], text)
    assert [r["value"] for r in quarantine(spark.createDataFrame([row, row], CHANGE_FEED_SCHEMA)).collect()] == [text]


def test_database_batches_are_completed_without_repeats(spark):
    target = []

    def written(session, batch_id):
        rows = [(r[ROW_KEY],) for r in target if r["_batch_id"] == batch_id]
        return session.createDataFrame(rows, f"{ROW_KEY} string")

    def half(rows):
        target.extend(rows.limit(2).collect())
        raise ConnectionError("made-up failure after two rows")

    def broken(session, batch_id):
        raise ConnectionError("made-up failure of the look-up")

    batch = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "n int, t string")
    with pytest.raises(ConnectionError):
        idempotent_batch_writer(broken, lambda rows: target.extend(rows.collect()))(batch, 7)
    assert not target
    with pytest.raises(ConnectionError):
        idempotent_batch_writer(written, half)(batch, 7)
    for _ in range(2):
        idempotent_batch_writer(written, lambda rows: target.extend(rows.collect()))(batch, 7)
    assert Counter((r["n"], r["t"]) for r in target) == {(1, "a"): 2, (2, None): 1, (3, "c"): 1}


def test_json_field_of_a_text(spark):
    df = spark.createDataFrame([('{"a": 5}',), ("{",), (None,)], "t string")
    assert [r[0] for r in df.select(json_extract_field("t", "a", "int")).collect()] == [5, None, None]


def test_station_markers_agree_with_the_keyed_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = keyed_tables.keyed_project_station_tombstones_job(spark, folder)
    live = rows.where("not is_deleted").drop("seq", "is_deleted")
    keyed = keyed_tables.keyed_project_station_job(spark, folder).select(live.columns)
    assert Counter(map(tuple, live.collect())) == Counter(map(tuple, keyed.collect()))
    assert rows.where("is_deleted and (project_id is not null or seq is null)").count() == 0


def test_any_query_runs_over_the_views(spark):
    draws = [(n, "military_draw", "insert", {"id": n, "position_code": "P-1"}, {}) for n in (1, 2)]
    sent = [(n, "plm_lable", "insert", {"id": n, "project_num": "P", "workcode": "1", "type": "首次", "send_drawing_time": n}, {}) for n in (4, 3)]
    sql_views.register_views(plant_tables(spark, draws + sent), snapshot_seq=0)
    assert [tuple(r) for r in spark.sql(sql_views.FIRST_SENT_BY_POSITION).collect()] == [("P-1", 2, 0, 3)]
    assert spark.sql("select count(*) from ods_project").first()[0] == 0


def test_capture_filters_before_its_first_shuffle(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for job in (ingest.cdc_ingest_job, ingest.route_by_mapping_job, ingest.east_keyed_military_draw_job):
        plan = job(spark, folder)._jdf.queryExecution().optimizedPlan().toString().splitlines()
        first_aggregate = max(n for n, line in enumerate(plan) if "Aggregate" in line)
        assert any("Filter" in line for line in plan[first_aggregate:]), job.__name__
    records = load_plant_tables(spark, folder).binlog_records
    assert ingest.keyed_from_records(records, "plant_east", MILITARY_DRAW).count() > 0
