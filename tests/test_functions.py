from pyspark.sql import functions as F

from changeyard.functions import (
    concat_skip_nulls,
    derive_position_code,
    epoch_millis_to_ntz,
    format_epoch_millis,
    format_epoch_shifted,
    normalize_operation,
    split_qualified_name,
)


def test_epoch_formatting_ignores_session_zone(spark):
    df = spark.createDataFrame([(1656667800999,), (0,), (-1,), (None,)], "ms bigint")
    results = []
    for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        rows = df.select(
            format_epoch_millis("ms").alias("a"), format_epoch_shifted("ms").alias("b")
        ).collect()
        results.append([tuple(r) for r in rows])
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1] == results[2]
    assert results[0][0] == ("2022-07-01 17:30:00", "2022-07-01 09:30:00")
    assert results[0][1] == ("1970-01-01 08:00:00", "1970-01-01 00:00:00")
    # -1 ms floors to the previous second
    assert results[0][2] == ("1970-01-01 07:59:59", "1969-12-31 23:59:59")
    assert results[0][3] == (None, None)


def test_epoch_to_ntz(spark):
    row = spark.range(1).select(epoch_millis_to_ntz(F.lit(1656667800999)).alias("t")).first()
    assert str(row.t) == "2022-07-01 09:30:00.999000"


def test_keys(spark):
    df = spark.createDataFrame([("P1", "S1"), (None, "S1"), ("P1", None)], "p string, w string")
    rows = df.select(derive_position_code("p", "w").alias("k"), concat_skip_nulls("-", "p", "w").alias("c")).collect()
    assert [tuple(r) for r in rows] == [("P1-S1", "P1-S1"), ("null-S1", "S1"), ("P1-null", "P1")]


def test_names_and_operations(spark):
    df = spark.createDataFrame([("srv.db.tbl", "c"), ("short.name", "CREATE"), ("a.b.c", "t")], "t string, op string")
    rows = df.select(
        split_qualified_name("t", 1).alias("db"), split_qualified_name("t", 2).alias("tb"), normalize_operation("op").alias("o")
    ).collect()
    assert [tuple(r) for r in rows] == [("db", "tbl", "insert"), ("name", None, "insert"), ("b", "c", "truncate")]
