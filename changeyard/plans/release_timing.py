"""Releases compared with the plan that was in force when they were sent.

Planned acceptance times are moved when work runs late, so the current plan
hides delays.  Here every sending of first-issue drawings meets the version
of the plan that was current at that place of the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard import settings
from changeyard.functions.json import decode_field
from changeyard.functions.keys import derive_position_code
from changeyard.operators.decode import table_changes
from changeyard.operators.keyed import DELETE, current_state, version_history
from changeyard.schemas import MILITARY_DRAW, PLM_LABLE
from changeyard.sources.feed import feed_entries
from changeyard.tables import PlantTables, load_plant_tables

#: The plan columns that the comparison reads.
PLANS = MILITARY_DRAW.only("id", "position_code", "mc_plan_accept_time", "deleted")


def first_issue_sendings(
    feed: DataFrame, snapshot_seq: int = settings.SNAPSHOT_SEQ, first_issue: str = settings.FIRST_ISSUE
) -> DataFrame:
    """Changes that set the time at which a first issue was sent: ``seq, id, send_drawing_time, position_code``."""
    after, before = F.col("after"), F.col("before")
    values = {name: decode_field(after, name, PLM_LABLE.type_of(name)) for name in ("project_num", "workcode", "send_drawing_time")}
    values["release_type"] = decode_field(after, "type", "string")
    values["sent_before"] = decode_field(before, "send_drawing_time", "bigint")
    entries = feed_entries(feed, [PLM_LABLE.name], after_seq=snapshot_seq, values=values)
    newly_sent = F.col("send_drawing_time").isNotNull() & ~F.col("send_drawing_time").eqNullSafe(F.col("sent_before"))
    return entries.where(
        ~F.col("type").eqNullSafe(DELETE) & (F.col("release_type") == F.lit(first_issue)) & newly_sent
    ).select("seq", F.col("key_id").alias("id"), "send_drawing_time", derive_position_code("project_num", "workcode").alias("position_code"))


def releases_against_plan_then(tables: PlantTables, snapshot_seq: int = settings.SNAPSHOT_SEQ) -> DataFrame:
    """Each sending with the undeleted plans of its position as they stood before it.

    ``planned_now`` is the plan's current time, null if the plan is gone;
    ``late_ms`` compares with the time planned then.  A sending without a plan
    keeps one row with empty plan columns.
    """
    changes = table_changes(tables, PLANS, snapshot_seq)
    then = version_history(changes, PLANS).where(F.col("deleted") == 0).alias("p")
    now = current_state(changes, PLANS).select(F.col("id").alias("plan_id"), F.col("mc_plan_accept_time").alias("planned_now"))
    sent = first_issue_sendings(tables.feed, snapshot_seq).alias("s")
    began = F.col("p.valid_from_seq").isNull() | (F.col("p.valid_from_seq") < F.col("s.seq"))
    lasted = F.col("p.valid_to_seq").isNull() | (F.col("p.valid_to_seq") >= F.col("s.seq"))
    matched = sent.join(then, (F.col("s.position_code") == F.col("p.position_code")) & began & lasted, "left").select(
        "s.seq", "s.id", "s.send_drawing_time", F.col("p.id").alias("plan_id"), F.col("p.mc_plan_accept_time").alias("planned_then")
    )
    return matched.join(now, "plan_id", "left").select(
        "seq",
        "id",
        "send_drawing_time",
        "plan_id",
        "planned_then",
        "planned_now",
        (F.col("send_drawing_time") - F.col("planned_then")).alias("late_ms"),
    )


def releases_against_plan_then_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every sending of first-issue drawings against the plan as it stood at that moment."""
    return releases_against_plan_then(load_plant_tables(spark, folder))
