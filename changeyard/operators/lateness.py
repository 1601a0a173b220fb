"""Late deliveries: changes that arrive after a later change of the same row.

An entry is *late* when another entry of the same row key has a larger seq
but arrived earlier; ``overtaken`` counts those entries.

They are counted from an entry's places in its key, not by pairing it with
the key's entries.  Going back from the last, an entry's place by seq less its
place by arrival is the number of entries that overtook it less the number
that it overtook itself.  The latter are late too, so only late entries are
joined, with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def late_entries(entries: DataFrame, key: list[str]) -> DataFrame:
    """Entries overtaken by a later-seq entry of the same key, with the overtaking count.

    ``entries`` has ``seq``, ``arrival_ts`` and the ``key`` columns (one row
    per seq).  Returns the late rows with an ``overtaken`` column.  Entries
    that arrive at the same time do not overtake each other.
    """
    keyed = entries.dropna(subset=key)
    by_seq = Window.partitionBy(*key).orderBy(F.col("seq").desc())
    by_arrival = Window.partitionBy(*key).orderBy(F.col("arrival_ts").desc(), F.col("seq").desc())
    placed = keyed.select(
        "*",
        F.min("arrival_ts").over(by_seq.rowsBetween(Window.unboundedPreceding, -1)).alias("_first_later_arrival"),
        (F.row_number().over(by_seq) - F.row_number().over(by_arrival)).cast("long").alias("_places"),
    )
    late = placed.where(F.col("_first_later_arrival") < F.col("arrival_ts")).drop("_first_later_arrival")

    passed = late.select(
        *[F.col(k).alias("_p_" + k) for k in key],
        F.col("seq").alias("_p_seq"),
        F.col("arrival_ts").alias("_p_arrival"),
    )
    cond = [F.col(k) == F.col("_p_" + k) for k in key]
    cond += [F.col("_p_seq") < F.col("seq"), F.col("_p_arrival") > F.col("arrival_ts")]
    overtook = late.join(passed, cond).groupBy("seq").agg(F.count("*").alias("_overtook"))
    return (
        late.join(overtook, "seq", "left")
        .withColumn("overtaken", F.col("_places") + F.coalesce("_overtook", F.lit(0)))
        .drop("_places", "_overtook")
    )
