"""Change streams per table: snapshot rows followed by decoded feed entries.

A *change stream* of a table is one row per entry with ``seq`` (null for
snapshot rows), ``op`` (``read`` for snapshot rows, else the envelope's
type), ``key_id`` (the row key, from ``before`` for deletes) and the table's
columns decoded from the entry's ``after`` image with primitive defaults
applied.  Every later operator (keyed tables, reports, changelogs) reads
change streams, so decoding rules live in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeyard.functions.json import apply_primitive_defaults, decode_image, row_image_to_json
from changeyard.schemas import SNAPSHOT_TABLES, TableSpec
from changeyard.sources.feed import feed_entries
from changeyard.tables import PlantTables

SNAPSHOT_TYPE = "read"


def snapshot_changes(snapshot: DataFrame, spec: TableSpec) -> DataFrame:
    """Snapshot rows as change-stream entries (``seq`` null, ``type`` read)."""
    return snapshot.select(
        F.lit(None).cast("bigint").alias("seq"),
        F.lit(SNAPSHOT_TYPE).alias("op"),
        F.col(spec.key).cast("bigint").alias("key_id"),
        *apply_primitive_defaults(spec),
    )


def decoded_entries(entries: DataFrame, spec: TableSpec, extra: tuple[str, ...] = ()) -> DataFrame:
    """Decode feed entries (from :func:`feed_entries`) of one table into typed rows."""
    return entries.where(F.col("table_name") == F.lit(spec.name)).select(
        "seq", F.col("type").alias("op"), "key_id", *extra, *decode_image("after", spec)
    )


class ChangeStreams:
    """Change streams of several tables sharing one parse and de-duplication of the feed.

    The feed is parsed and de-duplicated once for all ``specs``; each table's
    stream filters that shared result, so a multi-table report reads and
    shuffles the feed a single time (Spark reuses the exchange).  Images are
    decoded before that shuffle, so only the columns of ``specs`` travel.
    ``upto_seq`` cuts the feed for as-of reconstructions.
    """

    def __init__(
        self,
        tables: PlantTables,
        snapshot_seq: int,
        upto_seq: int | None = None,
        specs: tuple[TableSpec, ...] = SNAPSHOT_TABLES,
    ) -> None:
        self.tables = tables
        self.specs = {s.name: s for s in specs}
        rows = {
            s.name: F.when(F.col("table_name") == F.lit(s.name), F.struct(*decode_image("after", s))) for s in specs
        }
        self.entries = feed_entries(tables.feed, list(self.specs), snapshot_seq, upto_seq, values=rows)

    def feed_changes(self, spec: TableSpec, extra: tuple[str, ...] = ()) -> DataFrame:
        """Decoded feed entries of one table, without snapshot rows."""
        return self.entries.where(F.col("table_name") == F.lit(spec.name)).select(
            "seq", F.col("type").alias("op"), "key_id", *extra, *[f"{spec.name}.{c}" for c in spec.column_names]
        )

    def changes(self, spec: TableSpec) -> DataFrame:
        """Snapshot rows of ``spec`` followed by its decoded feed entries."""
        snap = snapshot_changes(self.tables.snapshot(spec.name), spec)
        return snap.unionByName(self.feed_changes(spec))


def table_changes(
    tables: PlantTables,
    spec: TableSpec,
    snapshot_seq: int,
    upto_seq: int | None = None,
    with_snapshot: bool = True,
) -> DataFrame:
    """Change stream of one table: snapshot rows, then feed entries after ``snapshot_seq``."""
    streams = ChangeStreams(tables, snapshot_seq, upto_seq, specs=(spec,))
    return streams.changes(spec) if with_snapshot else streams.feed_changes(spec)


def change_stream_images(
    tables: PlantTables,
    snapshot_seq: int,
    specs: tuple[TableSpec, ...] = SNAPSHOT_TABLES,
) -> DataFrame:
    """The combined change stream of ``specs`` with after images as JSON text.

    Columns: ``table_name, seq, type, id, image``.  Snapshot rows come first
    (``seq`` null, ``type`` read, null columns left out of the image), then
    every distinct usable feed message after ``snapshot_seq``; a delete's image
    is ``{}`` and its ``id`` comes from the ``before`` image.
    """
    parts = []
    for spec in specs:
        snap = tables.snapshot(spec.name)
        image = F.struct(*[F.col(c).cast(t).alias(c) for c, t in spec.columns])
        parts.append(
            snap.select(
                F.lit(spec.name).alias("table_name"),
                F.lit(None).cast("bigint").alias("seq"),
                F.lit(SNAPSHOT_TYPE).alias("type"),
                F.col(spec.key).cast("bigint").alias("id"),
                row_image_to_json(image).alias("image"),
            )
        )
    entries = feed_entries(tables.feed, [s.name for s in specs], after_seq=snapshot_seq)
    parts.append(
        entries.select(
            "table_name",
            "seq",
            "type",
            F.col("key_id").alias("id"),
            row_image_to_json(F.col("after")).alias("image"),
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def changes_only(
    feed: DataFrame,
    start_seq: int,
    table_names: tuple[str, ...],
) -> DataFrame:
    """Feed entries after ``start_seq`` without a snapshot: ``seq, table_name, type, id, image``."""
    entries = feed_entries(feed, table_names, after_seq=start_seq)
    return entries.select(
        "seq",
        "table_name",
        "type",
        F.col("key_id").alias("id"),
        row_image_to_json(F.col("after")).alias("image"),
    )
