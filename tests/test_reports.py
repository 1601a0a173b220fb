import random
from collections import Counter

from changeyard.operators.keyed import current_state
from changeyard.plans import drawing_details as dd
from changeyard.plans import station_progress as sp
from changeyard.operators.decode import ChangeStreams
from changeyard.schemas import MILITARY_DRAW, PLM_LABLE

from tests.feed_builder import plant_tables
from tests import report_model as model

FIRST = "首次"

# The golden case: ten made-up envelopes, line number = seq.
GOLDEN = [
    (1, "project", "read", {"id": 1, "project_num": "P1"}, {}),
    (2, "project_station", "read", {"id": 10, "project_id": 1, "station_num": "S1", "station_name": "Weld", "drawings": 5, "real_drawings": 3}, {}),
    (3, "military_draw", "insert", {"id": 100, "project_num": "P1", "position_code": "P1-S1", "mission": "frame", "plan_number": 5, "actual_number": 3, "mc_plan_accept_time": 1656667800999, "deleted": 0}, {}),
    (4, "plm_lable", "insert", {"id": 200, "project_num": "P1", "workcode": "S1", "type": FIRST, "send_drawing_time": 1656754200000}, {}),
    (5, "plm_lable", "insert", {"id": 201, "project_num": "P1", "workcode": "S1", "type": "变更", "send_drawing_time": 1656840600000}, {}),
    (6, "military_draw", "update", {"id": 100, "project_num": "P1", "position_code": "P1-S1", "mission": "frame", "plan_number": 5, "actual_number": 4, "mc_plan_accept_time": 1656667800999, "deleted": 0}, {"id": 100}),
    (7, "military_draw", "insert", {"id": 101, "project_num": "P1", "position_code": "P1-S1", "mission": "jig", "plan_number": 2, "deleted": 1}, {}),
    (8, "project_station", "insert", {"id": 11, "project_id": 9, "project_num": "P9", "station_num": "S9", "station_name": "Orphan"}, {}),
    (9, "military_draw", "insert", {"id": 102, "position_code": "S9", "mc_plan_accept_time": 1656667800000}, {}),
    (10, "military_draw", "delete", {}, {"id": 101}),
]


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_golden_drawing_details(spark):
    tables = plant_tables(spark, GOLDEN)
    streams = ChangeStreams(tables, 0, specs=(MILITARY_DRAW, PLM_LABLE))
    got = _rows(dd.drawing_details(streams.changes(MILITARY_DRAW), streams.changes(PLM_LABLE)))
    assert got == Counter({
        (100, "P1", "P1-S1", "frame", 5, 3, "2022-07-01 17:30:00", "2022-07-02 17:30:00"): 1,
        (100, "P1", "P1-S1", "frame", 5, 4, "2022-07-01 17:30:00", "2022-07-02 17:30:00"): 1,
        (101, "P1", "P1-S1", "jig", 2, 0, None, "2022-07-02 17:30:00"): 1,
        (102, None, "S9", None, 0, 0, "2022-07-01 17:30:00", None): 1,
        (0, None, None, None, 0, 0, None, None): 1,
    })
    log = dd.changelog(tables, snapshot_seq=0).collect()
    adds = sorted(r.seq for r in log if r.is_add)
    rets = sorted(r.seq for r in log if not r.is_add)
    assert adds == [3, 4, 6, 7, 9, 10] and rets == [4]
    plans = current_state(streams.changes(MILITARY_DRAW), MILITARY_DRAW)
    releases = current_state(streams.changes(PLM_LABLE), PLM_LABLE)
    upsert = _rows(dd.drawing_details(plans, releases))
    assert upsert == Counter({
        (100, "P1", "P1-S1", "frame", 5, 4, "2022-07-01 17:30:00", "2022-07-02 17:30:00"): 1,
        (102, None, "S9", None, 0, 0, "2022-07-01 17:30:00", None): 1,
    })


def test_golden_station_progress(spark):
    tables = plant_tables(spark, GOLDEN)
    got = _rows(sp.append_report(tables, snapshot_seq=0))
    assert got == Counter({
        (10, "P1", "S1", "Weld", 5, 3, "2022-07-01 09:30:00", "2022-07-02 09:30:00"): 2,
        (11, None, "S9", "Orphan", 0, 0, "2022-07-01 09:30:00", None): 1,
    })
    log = sp.changelog(tables, snapshot_seq=0).collect()
    adds = sorted(r.seq for r in log if r.is_add)
    rets = sorted(r.seq for r in log if not r.is_add)
    assert adds == [2, 3, 4, 6, 8, 9] and rets == [3, 4, 9]
    upsert = _rows(sp.upsert_report(tables, snapshot_seq=0))
    assert upsert == Counter({
        (10, "P1", "S1", "Weld", 5, 3, "2022-07-01 09:30:00", "2022-07-02 09:30:00"): 1,
        (11, None, "S9", "Orphan", 0, 0, "2022-07-01 09:30:00", None): 1,
    })


def _random_entries(rng, n):
    """Random made-up changes over few keys, so joins collide, repeat and miss."""
    pnums = ["P1", "P2", None]
    snums = ["S1", "S2", None]
    entries = []
    for seq in range(1, n + 1):
        table = rng.choice(["project", "project_station", "military_draw", "plm_lable"])
        typ = rng.choice(["insert", "update", "update", "delete"])
        rid = rng.randint(1, 4)
        if typ == "delete":
            entries.append((seq, table, typ, {}, {"id": rid}))
            continue
        if table == "project":
            after = {"id": rng.randint(1, 3), "project_num": rng.choice(pnums)}
        elif table == "project_station":
            after = {"id": rid, "project_id": rng.randint(1, 3), "station_num": rng.choice(snums), "station_name": "n", "drawings": rng.randint(0, 2)}
        elif table == "military_draw":
            pos = rng.choice(["P1-S1", "P2-S2", "S1", "null-S1", None])
            after = {"id": rid, "position_code": pos, "plan_number": 1, "deleted": rng.choice([0, 0, 1]), "mc_plan_accept_time": rng.choice([None, 1656667800999, 1656667800000])}
        else:
            after = {"id": rid, "project_num": rng.choice(pnums), "workcode": rng.choice(snums), "type": rng.choice([FIRST, "变更", None]), "send_drawing_time": rng.choice([None, 1656754200000, 1656754200500])}
        after = {k: v for k, v in after.items() if v is not None}
        entries.append((seq, table, typ, after, {"id": rid}))
    return entries


def _spark_log(df):
    return Counter((r[0], r[1], tuple(r[2:])) for r in df.collect())


def test_changelogs_match_record_at_a_time_model(spark):
    rng = random.Random(7)
    for _ in range(2):
        entries = _random_entries(rng, 60)
        tables = plant_tables(spark, entries)
        ordered = [(s, t, a) for s, t, _, a, _ in entries]

        plans_releases = [(s, t, a) for s, t, a in ordered if t in ("military_draw", "plm_lable")]
        exp_log, exp_now = model.changelog(plans_releases, model.drawing_details, ["military_draw", "plm_lable"])
        got = _spark_log(dd.changelog(tables, snapshot_seq=0))
        assert got == exp_log

        exp_log, exp_now = model.changelog(ordered, model.station_progress, ["project_station", "project", "plm_lable", "military_draw"])
        got = _spark_log(sp.changelog(tables, snapshot_seq=0))
        assert got == exp_log
        net = Counter()
        for (seq, is_add, row), n in got.items():
            net[row] += n if is_add else -n
        assert +net == exp_now
