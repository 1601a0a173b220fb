import pytest

from changeyard.operators.fanout import fan_out, parquet_output
from changeyard.operators.keyed import keyed_changelog
from changeyard.operators.transient import drop_transient, mark_transient
from changeyard.schemas import PROJECT
from changeyard.sources.jdbc import bind_by_position


def test_transient_column_in_the_middle_is_left_out(spark):
    df = spark.createDataFrame([(1, "x", "y", 2)], "a int, b string, c string, d int")
    out = drop_transient(mark_transient(df, ["b"]))
    assert out.columns == ["a", "c", "d"]
    bound = bind_by_position(mark_transient(df, ["b"]), ["p", "q", "r"])
    assert bound.columns == ["p", "q", "r"] and tuple(bound.first()) == (1, "y", 2)
    with pytest.raises(ValueError):
        bind_by_position(df, ["p"])


def test_fan_out_tags_every_output(spark, scratch):
    df = spark.createDataFrame([(1,), (2,)], "id int")
    fan_out(df, [parquet_output("one", f"{scratch}/one"), parquet_output("", f"{scratch}/two")])
    assert sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/one").collect()) == [("one", 1), ("one", 2)]
    assert sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/two").collect()) == [("", 1), ("", 2)]


def test_keyed_changelog_kinds(spark):
    # made-up entries of one key: snapshot, update, delete, late delete, re-insert
    rows = [
        (None, "read", 1, 1, "P1"),
        (5, "update", 1, 1, "P1b"),
        (6, "delete", 1, 0, None),
        (7, "delete", 1, 0, None),
        (8, "update", 1, 1, "P1c"),
    ]
    changes = spark.createDataFrame(rows, "seq bigint, op string, key_id bigint, id bigint, project_num string")
    for c in PROJECT.column_names[2:]:
        changes = changes.withColumn(c, changes["project_num"].substr(0, 0).cast("string"))
    got = [(r.seq, r.kind, r.project_num) for r in keyed_changelog(changes, PROJECT).orderBy("seq", "kind").collect()]
    assert got == [(None, "+I", "P1"), (5, "+U", "P1b"), (5, "-U", "P1"), (6, "-D", "P1b"), (8, "+I", "P1c")]
