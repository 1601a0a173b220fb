"""Capture pipelines: raw capture records to envelopes, topics and reports.

* ``cdc_ingest``           - allowed tables of one database, one topic per table;
* ``route_by_mapping``     - chosen tables of any database to renamed topics;
* ``capture_single_table`` - one table under a renamed topic;
* ``east_*``               - the keyed plan table and both reports computed
  end to end from the raw records of a second capture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard import settings
from changeyard.functions.json import decode_image, parse_message, variant_field
from changeyard.plans.drawing_details import drawing_details
from changeyard.plans.station_progress import station_progress
from changeyard.schemas import MILITARY_DRAW, PLM_LABLE, PROJECT, PROJECT_STATION, TableSpec
from changeyard.session import run_folder
from changeyard.sources.binlog import (
    allowed,
    distinct_records,
    matching,
    routed_by_mapping,
    routed_by_table,
    single_table,
)
from changeyard.sources.topics import read_topic, write_topics
from changeyard.tables import load_plant_tables

_DELETE_OP = "d"
_TRUNCATE_OP = "t"


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return load_plant_tables(spark, folder).binlog_records


def cdc_ingest(records: DataFrame, database: str = settings.EAST_DATABASE) -> DataFrame:
    """Envelopes of the captured tables of ``database``: ``log_pos, topic, value``."""
    return routed_by_table(records, database, settings.CAPTURED_TABLE_NAMES)


def cdc_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records of the allowed tables as envelopes, topic = table name."""
    return cdc_ingest(_records(spark, folder))


def route_by_mapping_job(spark: SparkSession, folder: str) -> DataFrame:
    """Envelopes of mapped tables (any database) on their renamed topics."""
    return routed_by_mapping(_records(spark, folder), settings.TOPIC_MAPPING)


def capture_single_table_job(
    spark: SparkSession,
    folder: str,
    database: str = settings.EAST_DATABASE,
    table: str = "project_station",
    topic: str = "ods_project_station",
) -> DataFrame:
    """Snapshot reads and later changes of one table as envelopes under a renamed topic."""
    return single_table(_records(spark, folder), database, table, topic)


def keyed_from_records(records: DataFrame, database: str, spec: TableSpec) -> DataFrame:
    """Current state of one table straight from raw capture records.

    Per id (from ``after``, or ``before`` when ``after`` is null) the record
    with the largest ``log_pos`` decides; a delete removes the id and a
    truncate removes every id whose deciding record precedes it.
    """
    named = distinct_records(matching(records, allowed(database, [spec.name])))
    after = F.try_parse_json("after")
    before = F.try_parse_json("before")
    key = F.coalesce(
        F.when(F.col("after").isNotNull(), F.try_variant_get(after, "$.id", "bigint")),
        F.when(F.col("after").isNull(), F.try_variant_get(before, "$.id", "bigint")),
    )
    changes = named.where(F.col("op") != F.lit(_TRUNCATE_OP)).withColumn("key_id", key)
    latest = (
        changes.where(F.col("key_id").isNotNull())
        .groupBy("key_id")
        .agg(F.max_by(F.struct("log_pos", "op", "after"), "log_pos").alias("r"))
    )
    last_truncate = named.where(F.col("op") == F.lit(_TRUNCATE_OP)).agg(F.max("log_pos"))
    live = latest.where(
        (F.col("r.op") != F.lit(_DELETE_OP))
        & (F.col("r.log_pos") > F.coalesce(last_truncate.scalar(), F.lit(-(2**63)).cast("bigint")))
    )
    return live.select(*decode_image(F.try_parse_json("r.after"), spec))


def east_keyed_military_draw_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current plan table of the second capture, from its raw records."""
    return keyed_from_records(_records(spark, folder), settings.EAST_DATABASE, MILITARY_DRAW)


_IMAGE_TYPES = ("read", "insert", "update", "delete")


def topic_images(spark: SparkSession, topics_root: str, spec: TableSpec) -> DataFrame:
    """Decoded ``after`` images of every read/insert/update/delete envelope on a topic."""
    messages = read_topic(spark, topics_root, spec.name)
    msg = parse_message("value")
    parsed = messages.select("log_pos", msg.alias("_msg"))
    return parsed.where(F.try_variant_get("_msg", "$.type", "string").isin(*_IMAGE_TYPES)).select(
        "log_pos", *decode_image(variant_field(F.col("_msg"), "after"), spec)
    )


def publish_envelopes(spark: SparkSession, records: DataFrame, root: str, database: str) -> str:
    """Write the ingest envelopes of ``database`` to one folder per topic under ``root``."""
    write_topics(cdc_ingest(records, database), root, mode="overwrite")
    return root


def east_drawing_details_job(spark: SparkSession, folder: str) -> DataFrame:
    """Drawing details end to end on the second capture: records, topics, report."""
    root = publish_envelopes(spark, _records(spark, folder), run_folder(spark, "east-topics"), settings.EAST_DATABASE)
    return drawing_details(topic_images(spark, root, MILITARY_DRAW), topic_images(spark, root, PLM_LABLE))


def east_station_progress_job(spark: SparkSession, folder: str) -> DataFrame:
    """Station progress end to end on the second capture: records, topics, report."""
    root = publish_envelopes(spark, _records(spark, folder), run_folder(spark, "east-topics"), settings.EAST_DATABASE)
    return station_progress(
        topic_images(spark, root, PROJECT_STATION),
        topic_images(spark, root, PROJECT),
        topic_images(spark, root, PLM_LABLE),
        topic_images(spark, root, MILITARY_DRAW),
    )
