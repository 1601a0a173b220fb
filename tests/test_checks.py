from changeyard.plans.checks import snapshot_feed_reconciliation

from tests.feed_builder import plant_tables


def test_reconciliation_flags_each_kind_of_disagreement(spark):
    # made-up snapshot rows and feed changes up to the snapshot position 10
    snapshots = {
        "project": [(1, "P1", "a", None, None, None), (2, "P2", "b", None, None, None), (3, "P3", "c", None, None, None)],
    }
    entries = [
        (5, "project", "update", {"id": 1, "project_num": "P1", "project_name": "a"}, {"id": 1}),
        (6, "project", "update", {"id": 2, "project_num": "P2", "project_name": "changed"}, {"id": 2}),
        (7, "project", "delete", {}, {"id": 3}),
        (8, "project", "insert", {"id": 4, "project_num": "P4"}, {}),
        (9, "project", "delete", {}, {"id": 5}),
        (11, "project", "insert", {"id": 6, "project_num": "P6"}, {}),
    ]
    tables = plant_tables(spark, entries, snapshots)
    got = sorted(tuple(r) for r in snapshot_feed_reconciliation(tables, snapshot_seq=10).collect())
    assert got == [("project", 2, 6, "differs"), ("project", 3, 7, "not_deleted"), ("project", 4, 8, "missing")]
