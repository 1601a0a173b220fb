"""Audits of the change feed: what updates changed, which changes are missing, which fields arrive.

All of them look at each usable message once, whatever the order or number of
its deliveries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeyard import settings
from changeyard.functions.json import decode_image
from changeyard.operators.decode import snapshot_changes
from changeyard.operators.keyed import DELETE
from changeyard.schemas import SNAPSHOT_TABLES, TableSpec
from changeyard.sources.feed import feed_entries
from changeyard.tables import PlantTables, load_plant_tables

INSERT = "insert"
UPDATE = "update"


def _images() -> dict[str, Column]:
    return {"after": F.col("after"), "before": F.col("before")}


def column_audit_trail(feed: DataFrame, specs: tuple[TableSpec, ...] = SNAPSHOT_TABLES) -> DataFrame:
    """One row per update and table column whose value it changed, with both values as text.

    Null differs from every value.  An absent ``before`` image counts as empty,
    so every value that such an update carries is a change.
    """
    updates = feed_entries(feed, [s.name for s in specs], values=_images()).where(F.col("type") == F.lit(UPDATE))

    def changes(spec: TableSpec) -> DataFrame:
        old = F.struct(*decode_image("before", spec, apply_defaults=False)).alias("old")
        new = F.struct(*decode_image("after", spec, apply_defaults=False)).alias("new")
        pairs = [
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"old.{c}").cast("string").alias("old_value"),
                F.col(f"new.{c}").cast("string").alias("new_value"),
            )
            for c in spec.column_names
        ]
        rows = updates.where(F.col("table_name") == F.lit(spec.name)).select("table_name", "seq", old, new)
        return (
            rows.select("table_name", F.col(f"new.{spec.key}").alias("id"), "seq", F.explode(F.array(*pairs)).alias("c"))
            .where(~F.col("c.old_value").eqNullSafe(F.col("c.new_value")))
            .select("table_name", "id", "seq", "c.*")
        )

    return reduce(DataFrame.unionByName, [changes(s) for s in specs])


#: Why an entry does not follow from the one before it.
UNEXPECTED_INSERT = "unexpected_insert"
NO_PREDECESSOR = "no_predecessor"
DIFFERS = "differs"


def lost_changes(tables: PlantTables, snapshot_seq: int = settings.SNAPSHOT_SEQ) -> DataFrame:
    """Feed entries that do not follow from their row's entry before them, so that a change is missing between.

    An insert must meet no live row (``unexpected_insert``); an update or
    delete must meet one (``no_predecessor``) and its ``before`` image must be
    that row (``differs``).  Snapshot rows come before every feed entry.
    """
    entries = feed_entries(tables.feed, [s.name for s in SNAPSHOT_TABLES], after_seq=snapshot_seq, values=_images())

    def gaps(spec: TableSpec) -> DataFrame:
        before = F.struct(*decode_image("before", spec)).alias("before_row")
        after = F.struct(*decode_image("after", spec)).alias("after_row")
        changes = entries.where(F.col("table_name") == F.lit(spec.name)).select(
            "seq", F.col("type").alias("op"), "key_id", before, after
        )
        snapshot = snapshot_changes(tables.snapshot(spec.name), spec).select(
            "seq", "op", "key_id", F.struct(*spec.column_names).alias("after_row")
        )
        by_key = Window.partitionBy("key_id").orderBy(F.col("seq").asc_nulls_first())
        previous = F.lag(F.struct("seq", "op", "after_row")).over(by_key)
        rows = (
            changes.unionByName(snapshot, allowMissingColumns=True)
            .where(F.col("key_id").isNotNull())
            .withColumn("previous", previous)
            .where(F.col("seq").isNotNull())
        )
        follows_live = F.col("previous").isNotNull() & ~F.col("previous.op").eqNullSafe(DELETE)
        needs_row = F.col("op").isin(UPDATE, DELETE)
        reason = (
            F.when((F.col("op") == INSERT) & follows_live, F.lit(UNEXPECTED_INSERT))
            .when(needs_row & ~follows_live, F.lit(NO_PREDECESSOR))
            .when(needs_row & ~F.col("before_row").eqNullSafe(F.col("previous.after_row")), F.lit(DIFFERS))
        )
        return rows.select(
            F.lit(spec.name).alias("table_name"),
            F.col("key_id").alias("id"),
            "seq",
            F.col("op").alias("type"),
            F.col("previous.seq").alias("previous_seq"),
            reason.alias("reason"),
        ).where(F.col("reason").isNotNull())

    return reduce(DataFrame.unionByName, [gaps(s) for s in SNAPSHOT_TABLES])


def _json_type(value: Column) -> Column:
    """JSON type name of a VARIANT."""
    schema = F.schema_of_variant(value)
    return (
        F.when(schema.isNull() | (schema == "VOID"), F.lit("null"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def feed_schema_drift(feed: DataFrame, specs: tuple[TableSpec, ...] = SNAPSHOT_TABLES) -> DataFrame:
    """Fields that the row images of every topic carry, by JSON type, with how many images and from when to when.

    ``declared`` tells whether ``specs`` has the table with a column of exactly
    this name.  Only field names and types are shuffled, not the images.
    """
    fields = F.transform(
        F.map_entries(F.try_variant_get("after", "$", "map<string,variant>")),
        lambda e: F.struct(e["key"].alias("field"), _json_type(e["value"]).alias("json_type")),
    )
    found = feed_entries(feed, None, values={"fields": fields}).select("table_name", "seq", F.inline("fields"))
    declared = reduce(
        Column.__or__, [(F.col("table_name") == s.name) & F.col("field").isin(s.column_names) for s in specs]
    )
    return (
        found.groupBy("table_name", "field", "json_type")
        .agg(F.count("*").alias("images"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
        .withColumn("declared", declared)
    )


# -- jobs -----------------------------------------------------------------------------


def column_audit_trail_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every column value that an update changed, old and new."""
    return column_audit_trail(load_plant_tables(spark, folder).feed)


def lost_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where changes are missing from the change streams of the four tables."""
    return lost_changes(load_plant_tables(spark, folder))


def feed_schema_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fields and JSON types found in the row images of every table."""
    return feed_schema_drift(load_plant_tables(spark, folder).feed)
