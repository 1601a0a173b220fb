-- Change streams of the four plant tables (DuckDB): snapshot rows, then the usable,
-- de-duplicated feed entries after the snapshot position, decoded into typed rows.
feed_parsed AS (
    SELECT seq, topic, kafka_partition, kafka_offset, arrival_ts, value,
           CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS msg
    FROM change_feed
),
feed_checked AS (
    SELECT *,
           msg ->> '$.tableName' AS table_name,
           msg ->> '$.database' AS database,
           msg ->> '$.type' AS op,
           msg -> '$.after' AS after,
           msg -> '$.before' AS before,
           CASE
               WHEN msg IS NULL OR json_type(msg) <> 'OBJECT' THEN 'bad_json'
               WHEN json_type(msg, '$.after') IS DISTINCT FROM 'OBJECT' THEN 'no_after'
               WHEN msg ->> '$.tableName' IS NULL
                    OR msg ->> '$.tableName' NOT IN ('project', 'project_station', 'military_draw', 'plm_lable', 'project_plan')
                    OR msg ->> '$.tableName' <> topic THEN 'unknown_table'
           END AS reason
    FROM feed_parsed
),
feed_entries AS (
    SELECT seq, table_name, database, op, after, before, arrival_ts,
           CASE
               WHEN TRY_CAST(after ->> '$.id' AS BIGINT) IS NOT NULL THEN TRY_CAST(after ->> '$.id' AS BIGINT)
               WHEN CAST(after AS VARCHAR) = '{}' THEN TRY_CAST(before ->> '$.id' AS BIGINT)
           END AS key_id
    FROM feed_checked
    WHERE json_type(msg) = 'OBJECT' AND json_type(msg, '$.after') = 'OBJECT' AND table_name = topic
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY arrival_ts, kafka_partition, kafka_offset) = 1
),
project_changes AS (
    SELECT NULL::BIGINT AS seq, 'read' AS op, id AS key_id,
           COALESCE(id, 0)::BIGINT AS id, project_num, project_name, status, client_num, client_name
    FROM project
    UNION ALL
    SELECT seq, op, key_id,
           COALESCE(TRY_CAST(after ->> '$.id' AS BIGINT), 0),
           after ->> '$.project_num', after ->> '$.project_name', after ->> '$.status',
           after ->> '$.client_num', after ->> '$.client_name'
    FROM feed_entries WHERE table_name = 'project' AND seq > 218120601600127
),
station_changes AS (
    SELECT NULL::BIGINT AS seq, 'read' AS op, id AS key_id,
           COALESCE(id, 0)::BIGINT AS id, COALESCE(project_id, 0)::BIGINT AS project_id, project_num,
           station_num, station_name, COALESCE(drawings, 0)::INTEGER AS drawings,
           COALESCE(real_drawings, 0)::INTEGER AS real_drawings
    FROM project_station
    UNION ALL
    SELECT seq, op, key_id,
           COALESCE(TRY_CAST(after ->> '$.id' AS BIGINT), 0),
           COALESCE(TRY_CAST(after ->> '$.project_id' AS BIGINT), 0),
           after ->> '$.project_num', after ->> '$.station_num', after ->> '$.station_name',
           COALESCE(TRY_CAST(after ->> '$.drawings' AS INTEGER), 0),
           COALESCE(TRY_CAST(after ->> '$.real_drawings' AS INTEGER), 0)
    FROM feed_entries WHERE table_name = 'project_station' AND seq > 218120601600127
),
plan_changes AS (
    SELECT NULL::BIGINT AS seq, 'read' AS op, id AS key_id,
           COALESCE(id, 0)::BIGINT AS id, project_num, position_code, mission,
           COALESCE(plan_number, 0)::INTEGER AS plan_number, COALESCE(reuse_number, 0)::INTEGER AS reuse_number,
           vip_position, start_time, mc_plan_accept_time::BIGINT AS mc_plan_accept_time,
           mc_actual_accept_time::BIGINT AS mc_actual_accept_time, designer, frameworker, manager, type,
           COALESCE(actual_number, 0)::INTEGER AS actual_number, remark,
           COALESCE(design_drawing_number, 0)::INTEGER AS design_drawing_number, creator,
           COALESCE(create_time, 0)::BIGINT AS create_time, modifier, COALESCE(modify_time, 0)::BIGINT AS modify_time,
           COALESCE(deleted, 0)::INTEGER AS deleted, deleted_reason, deleter,
           COALESCE(deleted_time, 0)::BIGINT AS deleted_time, COALESCE(military_id, 0)::INTEGER AS military_id
    FROM military_draw
    UNION ALL
    SELECT seq, op, key_id,
           COALESCE(TRY_CAST(after ->> '$.id' AS BIGINT), 0),
           after ->> '$.project_num', after ->> '$.position_code', after ->> '$.mission',
           COALESCE(TRY_CAST(after ->> '$.plan_number' AS INTEGER), 0),
           COALESCE(TRY_CAST(after ->> '$.reuse_number' AS INTEGER), 0),
           after ->> '$.vip_position', after ->> '$.start_time',
           TRY_CAST(after ->> '$.mc_plan_accept_time' AS BIGINT),
           TRY_CAST(after ->> '$.mc_actual_accept_time' AS BIGINT),
           after ->> '$.designer', after ->> '$.frameworker', after ->> '$.manager', after ->> '$.type',
           COALESCE(TRY_CAST(after ->> '$.actual_number' AS INTEGER), 0),
           after ->> '$.remark',
           COALESCE(TRY_CAST(after ->> '$.design_drawing_number' AS INTEGER), 0),
           after ->> '$.creator',
           COALESCE(TRY_CAST(after ->> '$.create_time' AS BIGINT), 0),
           after ->> '$.modifier',
           COALESCE(TRY_CAST(after ->> '$.modify_time' AS BIGINT), 0),
           COALESCE(TRY_CAST(after ->> '$.deleted' AS INTEGER), 0),
           after ->> '$.deleted_reason', after ->> '$.deleter',
           COALESCE(TRY_CAST(after ->> '$.deleted_time' AS BIGINT), 0),
           COALESCE(TRY_CAST(after ->> '$.military_id' AS INTEGER), 0)
    FROM feed_entries WHERE table_name = 'military_draw' AND seq > 218120601600127
),
release_changes AS (
    SELECT NULL::BIGINT AS seq, 'read' AS op, id AS key_id,
           COALESCE(id, 0)::BIGINT AS id, project_num, workcode, position_code, workname, note,
           createtime::BIGINT AS createtime, actual_start_time_3d::BIGINT AS actual_start_time_3d,
           actual_finish_time_3d::BIGINT AS actual_finish_time_3d, actual_start_time_2d::BIGINT AS actual_start_time_2d,
           actual_finish_time_2d::BIGINT AS actual_finish_time_2d, actual_drawing_num, multiplexing_drawing_num,
           type, part_out, draw_improve, ehnum, performer, call_draw_amount,
           actual_mc_receive_time::BIGINT AS actual_mc_receive_time, send_drawing_time::BIGINT AS send_drawing_time
    FROM plm_lable
    UNION ALL
    SELECT seq, op, key_id,
           COALESCE(TRY_CAST(after ->> '$.id' AS BIGINT), 0),
           after ->> '$.project_num', after ->> '$.workcode', after ->> '$.position_code',
           after ->> '$.workname', after ->> '$.note',
           TRY_CAST(after ->> '$.createtime' AS BIGINT),
           TRY_CAST(after ->> '$.actual_start_time_3d' AS BIGINT),
           TRY_CAST(after ->> '$.actual_finish_time_3d' AS BIGINT),
           TRY_CAST(after ->> '$.actual_start_time_2d' AS BIGINT),
           TRY_CAST(after ->> '$.actual_finish_time_2d' AS BIGINT),
           after ->> '$.actual_drawing_num', after ->> '$.multiplexing_drawing_num', after ->> '$.type',
           after ->> '$.part_out', after ->> '$.draw_improve', after ->> '$.ehnum', after ->> '$.performer',
           after ->> '$.call_draw_amount',
           TRY_CAST(after ->> '$.actual_mc_receive_time' AS BIGINT),
           TRY_CAST(after ->> '$.send_drawing_time' AS BIGINT)
    FROM feed_entries WHERE table_name = 'plm_lable' AND seq > 218120601600127
)
