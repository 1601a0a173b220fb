"""Column layouts of the captured plant tables and the report outputs.

Each table is a list of ``(name, spark type)`` in declaration order.  The
*primitive* columns of a table are the ones whose application type cannot
hold a null: a missing value decodes as 0 there, while every other column
stays null.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "boolean": BooleanType(),
    "timestamp": TimestampType(),
    "timestamp_ntz": TimestampNTZType(),
}


def struct_of(columns) -> StructType:
    """A nullable ``StructType`` from ``(name, type name)`` pairs."""
    return StructType([StructField(c, _TYPES[t], True) for c, t in columns])


@dataclass(frozen=True)
class TableSpec:
    """Name, ordered columns and primitive (null-means-zero) columns of a table."""

    name: str
    columns: tuple[tuple[str, str], ...]
    primitives: frozenset[str]
    key: str = "id"

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def type_of(self, column: str) -> str:
        return dict(self.columns)[column]

    def struct(self) -> StructType:
        return struct_of(self.columns)

    def only(self, *names: str) -> TableSpec:
        """The same table with fewer columns, for jobs that read no others."""
        return replace(self, columns=tuple((c, t) for c, t in self.columns if c in names))


PROJECT = TableSpec(
    "project",
    (
        ("id", "bigint"),
        ("project_num", "string"),
        ("project_name", "string"),
        ("status", "string"),
        ("client_num", "string"),
        ("client_name", "string"),
    ),
    frozenset({"id"}),
)

PROJECT_STATION = TableSpec(
    "project_station",
    (
        ("id", "bigint"),
        ("project_id", "bigint"),
        ("project_num", "string"),
        ("station_num", "string"),
        ("station_name", "string"),
        ("drawings", "int"),
        ("real_drawings", "int"),
    ),
    frozenset({"id", "project_id", "drawings", "real_drawings"}),
)

MILITARY_DRAW = TableSpec(
    "military_draw",
    (
        ("id", "bigint"),
        ("project_num", "string"),
        ("position_code", "string"),
        ("mission", "string"),
        ("plan_number", "int"),
        ("reuse_number", "int"),
        ("vip_position", "string"),
        ("start_time", "string"),
        ("mc_plan_accept_time", "bigint"),
        ("mc_actual_accept_time", "bigint"),
        ("designer", "string"),
        ("frameworker", "string"),
        ("manager", "string"),
        ("type", "string"),
        ("actual_number", "int"),
        ("remark", "string"),
        ("design_drawing_number", "int"),
        ("creator", "string"),
        ("create_time", "bigint"),
        ("modifier", "string"),
        ("modify_time", "bigint"),
        ("deleted", "int"),
        ("deleted_reason", "string"),
        ("deleter", "string"),
        ("deleted_time", "bigint"),
        ("military_id", "int"),
    ),
    frozenset(
        {
            "id",
            "plan_number",
            "reuse_number",
            "actual_number",
            "design_drawing_number",
            "create_time",
            "modify_time",
            "deleted",
            "deleted_time",
            "military_id",
        }
    ),
)

PLM_LABLE = TableSpec(
    "plm_lable",
    (
        ("id", "bigint"),
        ("project_num", "string"),
        ("workcode", "string"),
        ("position_code", "string"),
        ("workname", "string"),
        ("note", "string"),
        ("createtime", "bigint"),
        ("actual_start_time_3d", "bigint"),
        ("actual_finish_time_3d", "bigint"),
        ("actual_start_time_2d", "bigint"),
        ("actual_finish_time_2d", "bigint"),
        ("actual_drawing_num", "string"),
        ("multiplexing_drawing_num", "string"),
        ("type", "string"),
        ("part_out", "string"),
        ("draw_improve", "string"),
        ("ehnum", "string"),
        ("performer", "string"),
        ("call_draw_amount", "string"),
        ("actual_mc_receive_time", "bigint"),
        ("send_drawing_time", "bigint"),
    ),
    frozenset({"id"}),
)

PROJECT_PLAN = TableSpec(
    "project_plan",
    (
        ("id", "bigint"),
        ("project_id", "bigint"),
        ("project_num", "string"),
        ("phase", "string"),
        ("plan_start", "bigint"),
        ("plan_end", "bigint"),
    ),
    frozenset(),
)

#: The four tables whose snapshots the reports start from.
SNAPSHOT_TABLES: tuple[TableSpec, ...] = (PROJECT, PROJECT_STATION, MILITARY_DRAW, PLM_LABLE)

#: Every table the capture knows; project_plan is routed but read by no report.
CAPTURED_TABLES: tuple[TableSpec, ...] = SNAPSHOT_TABLES + (PROJECT_PLAN,)

TABLES_BY_NAME: dict[str, TableSpec] = {t.name: t for t in CAPTURED_TABLES}

#: Schema of a raw change feed message as it sits on a topic.
CHANGE_FEED_SCHEMA = struct_of(
    (
        ("seq", "bigint"),
        ("topic", "string"),
        ("kafka_partition", "int"),
        ("kafka_offset", "bigint"),
        ("arrival_ts", "timestamp"),
        ("value", "string"),
    )
)

#: Schema of a raw capture record (``server.database.table`` topic, op code, JSON images).
CAPTURE_RECORD_SCHEMA = struct_of(
    (
        ("log_pos", "bigint"),
        ("topic", "string"),
        ("op", "string"),
        ("ts_ms", "bigint"),
        ("before", "string"),
        ("after", "string"),
    )
)

#: Output columns of the drawing details report.
DRAWING_DETAILS_COLUMNS: tuple[tuple[str, str], ...] = (
    ("id", "bigint"),
    ("project_num", "string"),
    ("position_code", "string"),
    ("mission", "string"),
    ("plan_number", "int"),
    ("actual_number", "int"),
    ("mc_plan_accept_time", "string"),
    ("send_drawing_time", "string"),
)

#: Output columns of the station progress report.
STATION_PROGRESS_COLUMNS: tuple[tuple[str, str], ...] = (
    ("id", "bigint"),
    ("project_num", "string"),
    ("station_num", "string"),
    ("station_name", "string"),
    ("plan_drawings", "int"),
    ("actual_numbers", "int"),
    ("plan_draw_time", "string"),
    ("actual_draw_time", "string"),
)
