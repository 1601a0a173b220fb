"""Changelogs of maintained results: add/retract rows, row kinds, sink views.

A result computed with validity intervals (see
:mod:`changeyard.operators.joins`) turns into its per-change changelog here:
each row is added at ``_from`` and retracted at ``_to``.  Adds and
retractions of equal rows at the same position cancel, so the output is the
multiset difference between consecutive results, exactly what a
one-change-at-a-time engine emits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeyard.operators.joins import FROM, TO

IS_ADD = "is_add"

#: Position of an entry: (phase, rank, key).  Snapshot rows are phase 0,
#: ordered by table rank and id; feed entries are phase 1 ordered by seq.
ORDER_TYPE = "struct<phase:int,rank:int,pos:bigint>"


def snapshot_position(rank: int, id_col: Column | str = "id") -> Column:
    """Position of a snapshot row of the table ranked ``rank``."""
    idc = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.struct(
        F.lit(0).alias("phase"), F.lit(rank).alias("rank"), idc.cast("bigint").alias("pos")
    )


def feed_position(seq_col: Column | str = "seq") -> Column:
    """Position of a feed entry: after every snapshot row, by ``seq``."""
    sc = F.col(seq_col) if isinstance(seq_col, str) else seq_col
    return F.struct(F.lit(1).alias("phase"), F.lit(0).alias("rank"), sc.cast("bigint").alias("pos"))


def entry_position(rank: int) -> Column:
    """Position of a change-stream row: snapshot rows by id, feed rows by seq."""
    return F.when(F.col("seq").isNull(), snapshot_position(rank, "key_id")).otherwise(
        feed_position("seq")
    )


def changelog_from_intervals(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Per-change add/retract rows of a result given with validity intervals.

    Columns: ``seq`` (of the causing feed entry, null for snapshot rows),
    ``is_add``, then ``columns``.  Equal rows added and retracted by the same
    entry cancel; ``n`` surviving copies give ``n`` output rows.
    """
    edges = F.filter(
        F.array(
            F.struct(F.col(FROM).alias("at"), F.lit(1).alias("sign")),
            F.struct(F.col(TO).alias("at"), F.lit(-1).alias("sign")),
        ),
        lambda e: e["at"].isNotNull(),
    )
    events = rows.select(F.explode(edges).alias("_e"), *columns).select(
        F.col("_e.at").alias("_at"), F.col("_e.sign").alias("_sign"), *columns
    )
    net = (
        events.groupBy("_at", *columns)
        .agg(F.sum("_sign").alias("_n"))
        .where(F.col("_n") != 0)
    )
    copies = F.explode(F.array_repeat(F.lit(True), F.abs(F.col("_n")).cast("int")))
    return net.select(
        F.when(F.col("_at.phase") == 1, F.col("_at.pos")).alias("seq"),
        (F.col("_n") > 0).alias(IS_ADD),
        *columns,
        copies.alias("_copy"),
    ).drop("_copy")


def current_from_intervals(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The result at the end: rows whose interval is still open."""
    return rows.where(F.col(TO).isNull()).select(*columns)


def keep_adds(changelog: DataFrame) -> DataFrame:
    """Rows a sink that ignores retractions receives: the adds, flag removed."""
    return changelog.where(F.col(IS_ADD)).drop(IS_ADD, "seq")


def keep_all(changelog: DataFrame) -> DataFrame:
    """Rows a sink that drops only the flag receives: every change as a plain row."""
    return changelog.drop(IS_ADD, "seq")


def with_row_kind(changelog: DataFrame) -> DataFrame:
    """Replace ``is_add`` by a row kind: ``+I`` for adds, ``-D`` for retractions."""
    kind = F.when(F.col(IS_ADD), F.lit("+I")).otherwise(F.lit("-D"))
    rest = [c for c in changelog.columns if c not in (IS_ADD,)]
    return changelog.select(*[c for c in rest if c == "seq"], kind.alias("kind"), *[c for c in rest if c != "seq"])


def batch_difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """Multiset difference between two results: adds (new - old) and retractions (old - new)."""
    adds = new.exceptAll(old).withColumn(IS_ADD, F.lit(True))
    rets = old.exceptAll(new).withColumn(IS_ADD, F.lit(False))
    return adds.unionByName(rets)
