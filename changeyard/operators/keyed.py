"""Keyed tables kept from change streams: current state, as-of state, versions, changelogs.

The current row of a key is decided by its entry with the largest ``seq``
(snapshot rows are older than every feed entry); a delete removes the key.
Only ``seq`` order matters, never arrival order, so an older update that
arrives after a delete leaves the key deleted.

The current state is one aggregate (``max_by``) per key: partial
aggregation collapses a frequently updated key map-side, so a hot key costs
one row per input partition in the shuffle, not one per change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeyard.schemas import TableSpec

DELETE = "delete"

_OLDEST = -(2**63)


def _seq_order():
    return F.coalesce(F.col("seq"), F.lit(_OLDEST).cast("bigint"))


def current_state(changes: DataFrame, spec: TableSpec, extra: tuple[str, ...] = ()) -> DataFrame:
    """Current rows of a table from its change stream, one per live key.

    ``extra`` columns of the change stream (for example source metadata) are
    carried along with the table's columns.
    """
    cols = list(extra) + spec.column_names
    latest = (
        changes.where(F.col("key_id").isNotNull())
        .groupBy("key_id")
        .agg(F.max_by(F.struct(F.col("op"), *[F.col(c) for c in cols]), _seq_order()).alias("r"))
    )
    return latest.where(~F.col("r.op").eqNullSafe(DELETE)).select(*[F.col(f"r.{c}").alias(c) for c in cols])


def deciding_entries(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per key ever seen: ``key_id, seq, is_deleted`` and the row's columns, null for a deleted key.

    Keeping the markers of deleted keys stops an older change that arrives
    later from reviving them.
    """
    others = [c for c in spec.column_names if c != spec.key]
    latest = (
        changes.where(F.col("key_id").isNotNull())
        .groupBy("key_id")
        .agg(F.max_by(F.struct("seq", "op", *others), _seq_order()).alias("r"))
        .select("key_id", F.col("r.seq").alias("seq"), F.col("r.op").eqNullSafe(DELETE).alias("is_deleted"), "r")
    )
    values = [F.when(~F.col("is_deleted"), F.col(f"r.{c}")).alias(c) for c in others]
    return latest.select(F.col("key_id").alias(spec.key), "seq", "is_deleted", *values)


def version_history(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Every version of each row with the seq interval in which it was current.

    A version starts at its entry's ``seq`` (null for snapshot rows) and ends at
    the ``seq`` of the key's next entry, or is open (null).  Deletes only end
    the version before them.
    """
    w = Window.partitionBy("key_id").orderBy(F.col("seq").asc_nulls_first())
    return (
        changes.where(F.col("key_id").isNotNull())
        .withColumn("valid_to_seq", F.lead("seq").over(w))
        .where(~F.col("op").eqNullSafe(DELETE))
        .select(*spec.column_names, F.col("seq").alias("valid_from_seq"), "valid_to_seq")
    )


def keyed_changelog(changes: DataFrame, spec: TableSpec, extra: tuple[str, ...] = ()) -> DataFrame:
    """Row-kind changelog of the keyed table: ``+I``, ``-U``/``+U`` and ``-D``.

    Each entry is compared with the key's state before it (its previous entry
    in seq order): a write of an absent key gives ``+I``; a write of a present
    key gives ``-U`` with the old row and ``+U`` with the new one; a delete of
    a present key gives ``-D`` with the old row; a delete of an absent key
    gives nothing.  Columns: ``seq, kind``, ``extra``, then the table's columns.
    """
    cols = list(extra) + spec.column_names
    row = F.struct(*[F.col(c) for c in cols])
    w = Window.partitionBy("key_id").orderBy(F.col("seq").asc_nulls_first())
    with_prev = (
        changes.where(F.col("key_id").isNotNull())
        .withColumn("_row", row)
        .withColumn("_prev_op", F.lag("op").over(w))
        .withColumn("_prev", F.lag("_row").over(w))
    )
    present = F.col("_prev").isNotNull() & ~F.col("_prev_op").eqNullSafe(DELETE)
    is_delete = F.col("op").eqNullSafe(DELETE)

    old_kind = F.when(present, F.when(is_delete, F.lit("-D")).otherwise(F.lit("-U")))
    new_kind = F.when(~is_delete, F.when(present, F.lit("+U")).otherwise(F.lit("+I")))
    events = F.array(
        F.struct(old_kind.alias("kind"), F.col("_prev").alias("row")),
        F.struct(new_kind.alias("kind"), F.col("_row").alias("row")),
    )
    return (
        with_prev.select("seq", F.explode(events).alias("ev"))
        .where(F.col("ev.kind").isNotNull())
        .select("seq", F.col("ev.kind").alias("kind"), *[F.col(f"ev.row.{c}").alias(c) for c in cols])
    )
