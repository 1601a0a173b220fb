"""Reference SQL (DuckDB) for the jobs, used by the tests as an independent check.

The SQL parses the feed with DuckDB's own JSON functions and states each
job's result directly, without the Spark operators.  Every query runs over
the plant tables registered as views under their names.  The shared change
stream definitions live in ``change_streams.sql`` beside this module.
"""

from __future__ import annotations

from pathlib import Path

from changeyard.settings import TREND_WEEKS
from changeyard.sources.feed import last_seq_at
from changeyard.schemas import MILITARY_DRAW, PLM_LABLE, PROJECT, PROJECT_STATION, SNAPSHOT_TABLES, TableSpec

CHANGE_STREAMS = (Path(__file__).with_name("change_streams.sql")).read_text()

_FMT = "strftime(timezone('Asia/Shanghai', to_timestamp(floor({x} / 1000))), '%Y-%m-%d %H:%M:%S')"
_FMT_SHIFTED = "strftime(timezone('Asia/Shanghai', to_timestamp(floor({x} / 1000) - 28800)), '%Y-%m-%d %H:%M:%S')"


def _fmt(x: str) -> str:
    return _FMT.format(x=x)


def _fmt8(x: str) -> str:
    return _FMT_SHIFTED.format(x=x)


KEYED_TABLES = """
, keyed_project AS (
    SELECT * EXCLUDE (seq, op, key_id) FROM (
        SELECT * FROM project_changes WHERE key_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY key_id ORDER BY seq DESC NULLS LAST) = 1
    ) WHERE op <> 'delete'
)
, keyed_station AS (
    SELECT * EXCLUDE (seq, op, key_id) FROM (
        SELECT * FROM station_changes WHERE key_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY key_id ORDER BY seq DESC NULLS LAST) = 1
    ) WHERE op <> 'delete'
)
, keyed_plan AS (
    SELECT * EXCLUDE (seq, op, key_id) FROM (
        SELECT * FROM plan_changes WHERE key_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY key_id ORDER BY seq DESC NULLS LAST) = 1
    ) WHERE op <> 'delete'
)
, keyed_release AS (
    SELECT * EXCLUDE (seq, op, key_id) FROM (
        SELECT * FROM release_changes WHERE key_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY key_id ORDER BY seq DESC NULLS LAST) = 1
    ) WHERE op <> 'delete'
)
"""

# Keyed tables as of the reconstruction point: feed entries after it are ignored.
KEYED_TABLES_AS_OF = KEYED_TABLES.replace(
    "WHERE key_id IS NOT NULL", "WHERE key_id IS NOT NULL AND (seq IS NULL OR seq <= 218618265600127)"
)

DRAWING_DETAILS_REPORT = f"""
SELECT c.id, c.project_num, c.position_code, c.mission, c.plan_number, c.actual_number,
       {_fmt('c.mc_plan_accept_time')} AS mc_plan_accept_time,
       {_fmt('b.send_drawing_time')} AS send_drawing_time
FROM {{plans}} c
LEFT JOIN (
    SELECT COALESCE(project_num, 'null') || '-' || COALESCE(workcode, 'null') AS key, send_drawing_time
    FROM {{releases}} WHERE type = '首次'
) b ON c.position_code = b.key
"""

STATION_PROGRESS_REPORT = f"""
SELECT a.id, d.project_num, a.station_num, a.station_name, a.drawings AS plan_drawings,
       a.real_drawings AS actual_numbers,
       {_fmt8('c.mc_plan_accept_time')} AS plan_draw_time,
       {_fmt8('b.send_drawing_time')} AS actual_draw_time
FROM {{stations}} a
LEFT JOIN {{projects}} d ON a.project_id = d.id
LEFT JOIN (SELECT * FROM {{releases}} WHERE type = '首次') b
       ON d.project_num = b.project_num AND a.station_num = b.workcode
LEFT JOIN (SELECT * FROM {{plans}} WHERE deleted = 0) c
       ON concat_ws('-', d.project_num, a.station_num) = c.position_code
"""

PLAN_COLUMNS = (
    "id, project_num, position_code, mission, plan_number, reuse_number, vip_position, start_time, "
    "mc_plan_accept_time, mc_actual_accept_time, designer, frameworker, manager, type, actual_number, "
    "remark, design_drawing_number, creator, create_time, modifier, modify_time, deleted, deleted_reason, "
    "deleter, deleted_time, military_id"
)

FEED_DISTINCT_MESSAGES = """
SELECT seq, topic, kafka_partition, kafka_offset, arrival_ts, value FROM change_feed
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY arrival_ts, kafka_partition, kafka_offset) = 1
"""

TOPIC_SOURCE = """
SELECT DISTINCT kafka_partition, kafka_offset, seq, value FROM change_feed WHERE topic = 'military_draw'
"""

ENVELOPE_VALIDATION = """
SELECT DISTINCT topic, kafka_partition, kafka_offset, seq, reason FROM feed_checked WHERE reason IS NOT NULL
"""

CHANGES_ONLY = """
SELECT seq, table_name, op AS type, key_id AS id, CAST(after AS VARCHAR) AS image
FROM feed_entries
WHERE table_name IN ('project', 'project_station', 'military_draw', 'plm_lable', 'project_plan')
  AND seq > 218120601600127
"""

LATE_CHANGES = """
, e AS (
    SELECT table_name, key_id AS id, seq, op AS type, arrival_ts FROM feed_entries
    WHERE table_name IN ('project', 'project_station', 'military_draw', 'plm_lable') AND key_id IS NOT NULL
)
SELECT x.table_name, x.id, x.seq, x.type, x.arrival_ts, count(*) AS overtaken
FROM e x JOIN e y ON x.table_name = y.table_name AND x.id = y.id AND y.seq > x.seq AND y.arrival_ts < x.arrival_ts
GROUP BY ALL
"""

ORPHAN_STATIONS = """
SELECT id, project_id, project_num, station_num FROM keyed_station
WHERE project_id NOT IN (SELECT id FROM keyed_project)
"""

STATION_WITH_PROJECT = """
SELECT a.id, d.project_num, a.station_num, a.station_name, a.drawings, a.real_drawings
FROM keyed_station a LEFT JOIN keyed_project d ON a.project_id = d.id
"""

PLANS_WITHOUT_FIRST_ISSUE = f"""
SELECT id, project_num, position_code, mission, plan_number, {_fmt('mc_plan_accept_time')} AS mc_plan_accept_time
FROM keyed_plan c
WHERE deleted = 0 AND NOT EXISTS (
    SELECT 1 FROM keyed_release r
    WHERE r.type = '首次' AND COALESCE(r.project_num, 'null') || '-' || COALESCE(r.workcode, 'null') = c.position_code
)
"""

SOFT_DELETED_PLANS = f"""
SELECT id, project_num, position_code, deleted_reason, deleter, {_fmt('deleted_time')} AS deleted_time
FROM keyed_plan WHERE deleted = 1
"""

MILITARY_DRAW_HISTORY = f"""
SELECT {PLAN_COLUMNS}, seq AS valid_from_seq, valid_to_seq FROM (
    SELECT *, lead(seq) OVER (PARTITION BY key_id ORDER BY seq NULLS FIRST) AS valid_to_seq
    FROM plan_changes WHERE key_id IS NOT NULL
) WHERE op <> 'delete'
"""

def _image_value(image: str, column: str, type_: str) -> str:
    text = f"{image} ->> '$.{column}'"
    return text if type_ == "string" else f"TRY_CAST({text} AS {type_})"


def _audited_columns(spec: TableSpec) -> str:
    """The updates of one table, one row per column with both values as text."""
    pairs = ", ".join(
        f"{{'c': '{c}', 'o': CAST({_image_value('before', c, t)} AS VARCHAR), 'n': CAST({_image_value('after', c, t)} AS VARCHAR)}}"
        for c, t in spec.columns
    )
    return f"""SELECT table_name, TRY_CAST(after ->> '$.id' AS BIGINT) AS id, seq, unnest([{pairs}]) AS p
FROM feed_entries WHERE table_name = '{spec.name}' AND op = 'update'"""


COLUMN_AUDIT_TRAIL = f"""
SELECT table_name, id, seq, p.c AS column_name, p.o AS old_value, p.n AS new_value
FROM ({" UNION ALL ".join(_audited_columns(s) for s in SNAPSHOT_TABLES)})
WHERE p.o IS DISTINCT FROM p.n
"""

FEED_SCHEMA_DRIFT = f"""
, fields AS (
    SELECT table_name, seq, after, unnest(json_keys(after)) AS field FROM feed_entries
),
typed AS (
    SELECT table_name, field, seq,
           CASE json_type(json_extract(after, '$."' || field || '"'))
               WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
               WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type
    FROM fields
)
SELECT table_name, field, json_type, count(*) AS images, min(seq) AS first_seq, max(seq) AS last_seq,
       {" OR ".join(f"(table_name = '{s.name}' AND field IN {tuple(s.column_names)})" for s in SNAPSHOT_TABLES)} AS declared
FROM typed GROUP BY table_name, field, json_type
"""


def _gaps(spec: TableSpec, changes: str) -> str:
    """The entries of one table beside the entry before them, both rows as structs of the table's columns."""

    def before(column: str, type_: str) -> str:
        value = _image_value("f.before", column, type_)
        return f"COALESCE({value}, 0)" if column in spec.primitives else value

    old = ", ".join(f"'{c}': {before(c, t)}" for c, t in spec.columns)
    new = ", ".join(f"'{c}': {c}" for c in spec.column_names)
    return f"""
SELECT '{spec.name}' AS table_name, x.key_id AS id, x.seq, x.op AS type, x.previous_seq,
       CASE WHEN x.op = 'insert' AND x.previous_op <> 'delete' THEN 'unexpected_insert'
            WHEN x.op IN ('update', 'delete') AND COALESCE(x.previous_op, 'delete') = 'delete' THEN 'no_predecessor'
            WHEN x.op IN ('update', 'delete') AND {{{old}}} IS DISTINCT FROM x.previous_row THEN 'differs' END AS reason
FROM (
    SELECT seq, op, key_id, lag(seq) OVER w AS previous_seq, lag(op) OVER w AS previous_op, lag({{{new}}}) OVER w AS previous_row
    FROM {changes} WHERE key_id IS NOT NULL WINDOW w AS (PARTITION BY key_id ORDER BY seq NULLS FIRST)
) x JOIN feed_entries f ON x.seq = f.seq"""


LOST_CHANGES = f"""
SELECT * FROM ({" UNION ALL ".join([
    _gaps(PROJECT, "project_changes"), _gaps(PROJECT_STATION, "station_changes"),
    _gaps(MILITARY_DRAW, "plan_changes"), _gaps(PLM_LABLE, "release_changes"),
])}) WHERE reason IS NOT NULL
"""

PROJECT_PHASE_DELAYS = """
, phases AS (
    SELECT key_id AS id, arg_max(op, seq) AS op,
           arg_max({'project_id': TRY_CAST(after ->> '$.project_id' AS BIGINT), 'phase': after ->> '$.phase',
                    'plan_end': TRY_CAST(after ->> '$.plan_end' AS BIGINT)}, seq) AS r,
           arg_min({'e': TRY_CAST(CASE WHEN COALESCE(CAST(before AS VARCHAR), '{}') = '{}' THEN after ELSE before END
                                  ->> '$.plan_end' AS BIGINT)}, seq).e AS first_plan_end
    FROM feed_entries WHERE table_name = 'project_plan' AND key_id IS NOT NULL GROUP BY key_id
)
SELECT p.id, p.r.project_id AS project_id, k.project_num, p.r.phase AS phase, p.first_plan_end,
       p.r.plan_end AS plan_end, p.r.plan_end - p.first_plan_end AS delay_ms
FROM phases p LEFT JOIN keyed_project k ON p.r.project_id = k.id WHERE p.op <> 'delete'
"""

PROJECT_PROGRESS = """
, report AS ({report})
, per_station AS (
    SELECT id, bool_or(actual_draw_time IS NOT NULL) AS issued,
           COALESCE(bool_or(plan_draw_time < '2024-04-01 00:00:00'), false) AS due
    FROM report GROUP BY id
)
SELECT p.id, p.project_num, p.project_name, count(s.id) AS stations, COALESCE(sum(s.drawings), 0) AS plan_drawings,
       COALESCE(sum(s.real_drawings), 0) AS actual_numbers, count(*) FILTER (r.issued) AS issued_stations,
       count(*) FILTER (r.due AND NOT r.issued) AS overdue_stations
FROM keyed_project p LEFT JOIN keyed_station s ON s.project_id = p.id LEFT JOIN per_station r ON r.id = s.id
GROUP BY p.id, p.project_num, p.project_name
"""

POSITION_CODE_REPAIR = r"""
, positions AS (
    SELECT DISTINCT d.project_num || '-' || a.station_num AS position, a.station_num
    FROM keyed_station a JOIN keyed_project d ON a.project_id = d.id
    WHERE d.project_num IS NOT NULL AND a.station_num IS NOT NULL
)
, codes AS (
    SELECT 'plan' AS kind, id, position_code AS code FROM keyed_plan
    UNION ALL
    SELECT 'release', id, CASE WHEN project_num IS NULL THEN workcode WHEN workcode IS NULL THEN project_num
                               ELSE project_num || '-' || workcode END
    FROM keyed_release
)
SELECT c.kind, c.id, c.code, count(DISTINCT p.position) AS candidates,
       CASE WHEN count(DISTINCT p.position) = 1 THEN min(p.position) END AS position
FROM codes c LEFT JOIN positions p
  ON lower(regexp_replace(c.code, '[\s\v\p{Z}]', '', 'g')) IN
     (lower(regexp_replace(p.position, '[\s\v\p{Z}]', '', 'g')), lower(regexp_replace(p.station_num, '[\s\v\p{Z}]', '', 'g')))
WHERE c.code IS NULL OR c.code NOT IN (SELECT position FROM positions)
GROUP BY c.kind, c.id, c.code
"""

RELEASES_AGAINST_PLAN_THEN = """
, sendings AS (
    SELECT seq, key_id AS id, TRY_CAST(after ->> '$.send_drawing_time' AS BIGINT) AS send_drawing_time,
           COALESCE(after ->> '$.project_num', 'null') || '-' || COALESCE(after ->> '$.workcode', 'null') AS code
    FROM feed_entries
    WHERE table_name = 'plm_lable' AND seq > 218120601600127 AND op <> 'delete' AND after ->> '$.type' = '首次'
      AND TRY_CAST(after ->> '$.send_drawing_time' AS BIGINT) IS NOT NULL
      AND TRY_CAST(after ->> '$.send_drawing_time' AS BIGINT)
          IS DISTINCT FROM TRY_CAST(before ->> '$.send_drawing_time' AS BIGINT)
)
, plans_then AS (
    SELECT s.seq, p.key_id, max_by(p, COALESCE(p.seq, -1)) AS p
    FROM sendings s JOIN plan_changes p ON p.key_id IS NOT NULL AND (p.seq IS NULL OR p.seq < s.seq)
    GROUP BY s.seq, p.key_id
)
SELECT s.seq, s.id, s.send_drawing_time, t.key_id AS plan_id, t.p.mc_plan_accept_time AS planned_then,
       k.mc_plan_accept_time AS planned_now, s.send_drawing_time - t.p.mc_plan_accept_time AS late_ms
FROM sendings s
LEFT JOIN plans_then t ON t.seq = s.seq AND t.p.op <> 'delete' AND t.p.deleted = 0 AND t.p.position_code = s.code
LEFT JOIN keyed_plan k ON k.id = t.key_id
"""

FEED_DELIVERY_DELAY = """
, delays AS (
    SELECT topic, seq // 128 // 3600000 AS hour, epoch_ms(arrival_ts) - seq // 128 AS delay,
           row_number() OVER (PARTITION BY topic, seq // 128 // 3600000 ORDER BY epoch_ms(arrival_ts) - seq // 128) AS place,
           count(*) OVER (PARTITION BY topic, seq // 128 // 3600000) AS changes
    FROM (SELECT * FROM change_feed
          QUALIFY row_number() OVER (PARTITION BY seq ORDER BY arrival_ts, kafka_partition, kafka_offset) = 1)
)
SELECT topic, to_timestamp(hour * 3600) AS hour, any_value(changes) AS changes, min(delay) FILTER (place * 2 >= changes) AS median_ms,
       min(delay) FILTER (place * 100 >= changes * 99) AS p99_ms, max(delay) AS max_ms
FROM delays GROUP BY topic, delays.hour
"""

#: Monday, and the last change that counts for it.
TREND_WEEK = "SELECT DATE '{week}' AS week, * FROM (WITH {keyed} {progress})"

CAPTURE_RECORDS = """
WITH records AS (
    SELECT * FROM binlog_records QUALIFY row_number() OVER (PARTITION BY log_pos ORDER BY log_pos) = 1
),
named AS (
    SELECT *, len(string_split(topic, '.')) AS parts,
           string_split(topic, '.')[2] AS db, string_split(topic, '.')[3] AS tbl
    FROM records
),
envelopes AS (
    SELECT log_pos, db, tbl, op, before, after,
           CAST(json_object(
               'database', db, 'tableName', tbl,
               'before', COALESCE(CAST(before AS JSON), CAST('{}' AS JSON)),
               'after', COALESCE(CAST(after AS JSON), CAST('{}' AS JSON)),
               'type', CASE op WHEN 'r' THEN 'read' WHEN 'c' THEN 'insert' WHEN 'u' THEN 'update'
                               WHEN 'd' THEN 'delete' WHEN 't' THEN 'truncate' END
           ) AS VARCHAR) AS value
    FROM named WHERE parts >= 3
)
"""

CDC_INGEST = CAPTURE_RECORDS + """
SELECT log_pos, tbl AS topic, value FROM envelopes
WHERE db = 'plant_east' AND tbl IN ('project', 'project_plan', 'plm_lable', 'military_draw', 'project_station')
"""

ROUTE_BY_MAPPING = CAPTURE_RECORDS + """
SELECT log_pos, 'ods_' || tbl AS topic, value FROM envelopes
WHERE tbl IN ('project', 'plm_lable', 'military_draw', 'project_station')
"""

CAPTURE_SINGLE_TABLE = CAPTURE_RECORDS + """
SELECT log_pos, 'ods_project_station' AS topic, value FROM envelopes
WHERE db = 'plant_east' AND tbl = 'project_station'
"""

EAST_KEYED_MILITARY_DRAW = CAPTURE_RECORDS + """
, plan_records AS (
    SELECT *, CASE WHEN after IS NOT NULL THEN TRY_CAST(CAST(after AS JSON) ->> '$.id' AS BIGINT)
                   ELSE TRY_CAST(CAST(before AS JSON) ->> '$.id' AS BIGINT) END AS key_id,
           CAST(after AS JSON) AS a
    FROM envelopes WHERE db = 'plant_east' AND tbl = 'military_draw'
),
latest AS (
    SELECT * FROM plan_records WHERE op <> 't' AND key_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY key_id ORDER BY log_pos DESC) = 1
)
SELECT COALESCE(TRY_CAST(a ->> '$.id' AS BIGINT), 0) AS id, a ->> '$.project_num' AS project_num,
       a ->> '$.position_code' AS position_code, a ->> '$.mission' AS mission,
       COALESCE(TRY_CAST(a ->> '$.plan_number' AS INTEGER), 0) AS plan_number,
       COALESCE(TRY_CAST(a ->> '$.reuse_number' AS INTEGER), 0) AS reuse_number,
       a ->> '$.vip_position' AS vip_position, a ->> '$.start_time' AS start_time,
       TRY_CAST(a ->> '$.mc_plan_accept_time' AS BIGINT) AS mc_plan_accept_time,
       TRY_CAST(a ->> '$.mc_actual_accept_time' AS BIGINT) AS mc_actual_accept_time,
       a ->> '$.designer' AS designer, a ->> '$.frameworker' AS frameworker, a ->> '$.manager' AS manager,
       a ->> '$.type' AS type, COALESCE(TRY_CAST(a ->> '$.actual_number' AS INTEGER), 0) AS actual_number,
       a ->> '$.remark' AS remark,
       COALESCE(TRY_CAST(a ->> '$.design_drawing_number' AS INTEGER), 0) AS design_drawing_number,
       a ->> '$.creator' AS creator, COALESCE(TRY_CAST(a ->> '$.create_time' AS BIGINT), 0) AS create_time,
       a ->> '$.modifier' AS modifier, COALESCE(TRY_CAST(a ->> '$.modify_time' AS BIGINT), 0) AS modify_time,
       COALESCE(TRY_CAST(a ->> '$.deleted' AS INTEGER), 0) AS deleted, a ->> '$.deleted_reason' AS deleted_reason,
       a ->> '$.deleter' AS deleter, COALESCE(TRY_CAST(a ->> '$.deleted_time' AS BIGINT), 0) AS deleted_time,
       COALESCE(TRY_CAST(a ->> '$.military_id' AS INTEGER), 0) AS military_id
FROM latest
WHERE op <> 'd'
  AND log_pos > COALESCE((SELECT max(log_pos) FROM plan_records WHERE op = 't'), -1)
"""


def _with(body: str, extra: str = "") -> str:
    return "WITH " + CHANGE_STREAMS + extra + "\n" + body


def _trend(report: str) -> str:
    """Each week's progress from the keyed tables as they stood then."""
    parts = []
    for week in TREND_WEEKS:
        known = f"WHERE key_id IS NOT NULL AND (seq IS NULL OR seq <= {last_seq_at(week)})"
        keyed = KEYED_TABLES.replace("WHERE key_id IS NOT NULL", known).strip().removeprefix(",")
        progress = PROJECT_PROGRESS.format(report=report).replace("2024-04-01 00:00:00", f"{week} 00:00:00")
        parts.append(TREND_WEEK.format(week=week, keyed=keyed, progress=progress))
    return "\nUNION ALL\n".join(parts)


def reference_queries() -> dict[str, str]:
    """Reference SQL per job name, for DuckDB over the plant tables."""
    append_dd = DRAWING_DETAILS_REPORT.format(plans="plan_changes", releases="release_changes")
    upsert_dd = DRAWING_DETAILS_REPORT.format(plans="keyed_plan", releases="keyed_release")
    append_sp = STATION_PROGRESS_REPORT.format(
        stations="station_changes", projects="project_changes", releases="release_changes", plans="plan_changes"
    )
    upsert_sp = STATION_PROGRESS_REPORT.format(
        stations="keyed_station", projects="keyed_project", releases="keyed_release", plans="keyed_plan"
    )
    decode = {
        "decode_project": "SELECT * EXCLUDE (op, key_id) FROM project_changes",
        "decode_project_station": "SELECT * EXCLUDE (op, key_id) FROM station_changes",
        "decode_military_draw": "SELECT * EXCLUDE (op, key_id) FROM plan_changes",
        "decode_plm_lable": "SELECT * EXCLUDE (op, key_id) FROM release_changes",
    }
    keyed = {
        "keyed_project": "SELECT * FROM keyed_project",
        "keyed_project_station": "SELECT * FROM keyed_station",
        "keyed_military_draw": "SELECT * FROM keyed_plan",
        "keyed_plm_lable": "SELECT * FROM keyed_release",
        "drop_transient_columns": "SELECT * EXCLUDE (remark, deleted_reason) FROM keyed_plan",
        "orphan_stations": ORPHAN_STATIONS,
        "station_with_project": STATION_WITH_PROJECT,
        "plans_without_first_issue": PLANS_WITHOUT_FIRST_ISSUE,
        "soft_deleted_plans": SOFT_DELETED_PLANS,
        "drawing_details_upsert": upsert_dd,
        "station_progress_upsert": upsert_sp,
    }
    out = {name: _with(sql) for name, sql in decode.items()}
    out.update({name: _with(sql, KEYED_TABLES) for name, sql in keyed.items()})
    out["military_draw_as_of"] = _with("SELECT * FROM keyed_plan", KEYED_TABLES_AS_OF)
    out["drawing_details_as_of"] = _with(upsert_dd, KEYED_TABLES_AS_OF)
    out["station_progress_as_of"] = _with(upsert_sp, KEYED_TABLES_AS_OF)
    out["drawing_details"] = _with(append_dd)
    out["station_progress"] = _with(append_sp)
    out["military_draw_history"] = _with(MILITARY_DRAW_HISTORY)
    out["cdc_changes_only"] = _with(CHANGES_ONLY)
    out["envelope_validation"] = _with(ENVELOPE_VALIDATION)
    out["column_audit_trail"] = _with(COLUMN_AUDIT_TRAIL)
    out["feed_schema_drift"] = _with(FEED_SCHEMA_DRIFT)
    out["lost_changes"] = _with(LOST_CHANGES)
    out["project_phase_delays"] = _with(PROJECT_PHASE_DELAYS, KEYED_TABLES)
    out["project_progress"] = _with(PROJECT_PROGRESS.format(report=upsert_sp), KEYED_TABLES)
    out["project_progress_trend"] = _with(_trend(upsert_sp))
    out["position_code_repair"] = _with(POSITION_CODE_REPAIR, KEYED_TABLES)
    out["releases_against_plan_then"] = _with(RELEASES_AGAINST_PLAN_THEN, KEYED_TABLES)
    out["feed_delivery_delay"] = _with(FEED_DELIVERY_DELAY)
    out["late_changes"] = _with(LATE_CHANGES)
    out["feed_distinct_messages"] = FEED_DISTINCT_MESSAGES
    out["topic_source"] = TOPIC_SOURCE
    out["cdc_ingest"] = CDC_INGEST
    out["route_by_mapping"] = ROUTE_BY_MAPPING
    out["capture_single_table"] = CAPTURE_SINGLE_TABLE
    out["east_keyed_military_draw"] = EAST_KEYED_MILITARY_DRAW
    return out
