import datetime as dt
import random

from changeyard.schemas import CHANGE_FEED_SCHEMA, PROJECT
from changeyard.sources.feed import distinct_messages, feed_entries, quarantine
from changeyard.operators.decode import decoded_entries
from changeyard.operators.lateness import late_entries

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _feed(spark, rows):
    return spark.createDataFrame(
        [(s, t, p, o, T0 + dt.timedelta(seconds=a), v) for s, t, p, o, a, v in rows], CHANGE_FEED_SCHEMA
    )


def test_quarantine_reasons(spark):
    # made-up messages: cut-off JSON, missing after, unknown and mismatched table names
    rows = [
        (1, "project", 0, 0, 0, '{"tableName":"project","after":{"id":1}'),
        (2, "project", 0, 1, 0, '{"tableName":"project","before":{}}'),
        (3, "sys_oplog", 0, 2, 0, '{"tableName":"sys_oplog","after":{}}'),
        (4, "project", 0, 3, 0, '{"tableName":"military_draw","after":{}}'),
        (5, "project", 0, 4, 0, '{"tableName":"project","after":{"id":5}}'),
        (5, "project", 0, 4, 0, '{"tableName":"project","after":{"id":5}}'),
        (6, "project", 0, 5, 0, '[1, 2]'),
        (7, "project", 0, 6, 0, '{"tableName":"project","after":[1]}'),
    ]
    got = {r.kafka_offset: r.reason for r in quarantine(_feed(spark, rows)).collect()}
    assert got == {0: "bad_json", 1: "no_after", 2: "unknown_table", 3: "unknown_table", 5: "bad_json", 6: "no_after"}


def test_entries_dedupe_and_decode(spark):
    rows = [
        # a numeric string id and an unknown field (made up)
        (10, "project", 1, 5, 3, '{"tableName":"project","type":"insert","after":{"id":"7","extra":1,"project_num":" P7"}}'),
        (10, "project", 0, 9, 1, '{"tableName":"project","type":"insert","after":{"id":"7","extra":1,"project_num":" P7"}}'),
        (11, "project", 0, 10, 2, '{"tableName":"project","type":"delete","before":{"id":7},"after":{}}'),
        (12, "project", 0, 11, 2, '{"tableName":"project","type":"update","after":{"id":true}}'),
    ]
    entries = feed_entries(_feed(spark, rows), ["project"])
    got = sorted(
        (r.seq, r.key_id, r.id, r.project_num, r.op) for r in decoded_entries(entries, PROJECT).collect()
    )
    assert got == [(10, 7, 7, " P7", "insert"), (11, 7, 0, None, "delete"), (12, None, 0, None, "update")]
    first = distinct_messages(_feed(spark, rows)).where("seq = 10").first()
    assert (first.kafka_partition, first.kafka_offset) == (0, 9)


def test_late_entries_match_pairwise_counts(spark):
    random.seed(7)
    # Made-up arrivals, many at the same time; one key holds most entries.
    arrival = lambda seq: T0 + dt.timedelta(seconds=random.randrange(seq, seq + 40) // 3)
    rows = [(seq, random.choice([1, 1, 1, 2, 3, None]), arrival(seq)) for seq in range(400)]
    expected = {}
    for seq, key, arrived in rows:
        count = sum(s > seq and a < arrived for s, k, a in rows if k == key)
        if key is not None and count:
            expected[seq] = count
    found = late_entries(spark.createDataFrame(rows, "seq long, id long, arrival_ts timestamp"), ["id"])
    assert found.columns == ["seq", "id", "arrival_ts", "overtaken"]
    assert {r["seq"]: r["overtaken"] for r in found.collect()} == expected
