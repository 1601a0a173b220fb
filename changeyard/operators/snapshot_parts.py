"""A snapshot read in parts, at different moments, while changes keep coming.

A large table cannot be read at one moment.  Its ids are dealt to parts, each
read when its turn comes and stored together with the position of the feed at
that moment.  For a row of that part, the changes up to this position are in
what was read, and the later ones follow it.  So every row has its own history
whole, as if all had been read at once.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.operators.decode import SNAPSHOT_TYPE
from changeyard.operators.keyed import DELETE
from changeyard.session import path_exists

_COLUMNS = ["table_name", "seq", "type", "id", "image"]


def part_of(parts: int) -> Column:
    """The part that the row of an ``id`` belongs to."""
    return F.pmod("id", F.lit(parts)).cast("int")


def state_at(changes: DataFrame, position: int) -> DataFrame:
    """The rows that a read at ``position`` finds, from a change stream with images (null ``seq``: oldest)."""
    order = F.coalesce("seq", F.lit(-(2**63)))
    last = changes.where(F.col("id").isNotNull() & (order <= position)).groupBy("table_name", "id")
    last = last.agg(F.max_by(F.struct("type", "image"), order).alias("last")).where(F.col("last.type") != DELETE)
    return last.select("table_name", "id", "last.image")


class PartedSnapshot:
    """What has been read of a snapshot in ``parts`` parts, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, parts: int) -> None:
        self.spark = spark
        self.root = root
        self.parts = parts

    def _folder(self, part: int) -> str:
        return os.path.join(self.root, f"part={part}")

    def unfinished(self) -> list[int]:
        """The parts that have still to be read, those whose reading was stopped included."""
        return [p for p in range(self.parts) if not path_exists(self.spark, os.path.join(self._folder(p), "_SUCCESS"))]

    def read(self, position_of: Callable[[int], int], rows_of: Callable[[int, int], DataFrame]) -> None:
        """Read every unfinished part.

        ``position_of(part)`` gives the feed's position before the part is read
        and ``rows_of(part, position)`` its rows: ``table_name``, ``id`` and
        ``image``, as they are at that position.
        """
        for part in self.unfinished():
            position = position_of(part)
            rows = rows_of(part, position).select("table_name", "id", "image", F.lit(position).cast("long").alias("position"))
            # A row of nulls keeps the position of a part that holds no rows.
            mark = self.spark.range(1).select(*(F.lit(None).cast(t).alias(c) for c, t in rows.dtypes[:3]), F.lit(position).cast("long").alias("position"))
            rows.unionByName(mark).write.mode("overwrite").parquet(self._folder(part))

    def changes(self, entries: DataFrame) -> DataFrame:
        """One change stream: each row read, with a null ``seq``, and the feed's entries after its part was read.

        ``entries`` has the columns of the result: ``table_name, seq, type, id,
        image``.  Entries of parts still to be read, or without an id, are left out.
        """
        stored = [(p, self.spark.read.parquet(self._folder(p))) for p in range(self.parts) if p not in self.unfinished()]
        positions = {p: rows.where("id is null").first()["position"] for p, rows in stored}
        after = F.lit(False)
        for part, position in positions.items():
            after = after | ((part_of(self.parts) == part) & (F.col("seq") > position))
        stream = entries.where(after).select(_COLUMNS)
        for _, rows in stored:
            read = rows.where("id is not null").withColumn("seq", F.lit(None).cast("long")).withColumn("type", F.lit(SNAPSHOT_TYPE))
            stream = stream.unionByName(read.select(_COLUMNS))
        return stream
