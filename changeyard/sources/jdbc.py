"""JDBC sinks: batched appends bound by position, and inserts into renamed columns.

Spark's JDBC writer matches DataFrame columns to table columns by name.  To
bind fields by position (the first field to the first target column, and so
on) the rows are renamed to the target's column list first.  Writes are
batched with the driver's ``batchsize`` option.  In a streaming job each row
carries its micro-batch id and a key of its own within the batch, so that a
replay adds exactly the rows that are missing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeyard.operators.transient import drop_transient

BATCH_ID = "_batch_id"
ROW_KEY = "_row_key"


def bind_by_position(rows: DataFrame, target_columns: Sequence[str]) -> DataFrame:
    """Rename the fields of ``rows`` to ``target_columns`` position by position.

    Transient columns are dropped first, so the remaining fields close up.
    """
    rows = drop_transient(rows)
    if len(target_columns) != len(rows.columns):
        raise ValueError(
            f"{len(rows.columns)} fields cannot bind to {len(target_columns)} target columns"
        )
    return rows.toDF(*target_columns)


def jdbc_append(
    rows: DataFrame,
    url: str,
    table: str,
    target_columns: Sequence[str] | None = None,
    batch_size: int = 1000,
    properties: dict[str, str] | None = None,
) -> None:
    """Append ``rows`` to a JDBC table in batches of ``batch_size`` rows.

    With ``target_columns`` the fields are bound by position to those columns;
    otherwise the rows keep their own names.
    """
    out = bind_by_position(rows, target_columns) if target_columns else drop_transient(rows)
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    out.write.jdbc(url=url, table=table, mode="append", properties=props)


def with_row_keys(rows: DataFrame, batch_id: int) -> DataFrame:
    """Add ``_batch_id`` and ``_row_key``: a hash of the row and its number among equal rows.

    The keys depend on the rows alone, so a replayed batch gets the same ones.
    """
    number = F.row_number().over(Window.partitionBy(*rows.columns).orderBy(F.lit(1)))
    key = F.concat_ws("-", F.sha2(F.to_json(F.struct(*rows.columns)), 256), number)
    return rows.select("*", F.lit(batch_id).cast("bigint").alias(BATCH_ID), key.alias(ROW_KEY))


def idempotent_batch_writer(
    written_keys: Callable[[SparkSession, int], DataFrame],
    append: Callable[[DataFrame], None],
    target_columns: Sequence[str] | None = None,
):
    """``foreachBatch`` function that adds each row of a micro-batch once.

    ``written_keys`` gives the ``_row_key`` of a batch's rows that the target
    holds already and ``append`` adds rows (see :func:`jdbc_steps`).  An error
    in either fails the batch, and Spark replays it; a batch of which a part
    was written is completed.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = bind_by_position(batch, target_columns) if target_columns else drop_transient(batch)
        append(with_row_keys(rows, batch_id).join(written_keys(batch.sparkSession, batch_id), ROW_KEY, "left_anti"))

    return write


def jdbc_steps(url: str, table: str, batch_size: int = 1000, properties: dict[str, str] | None = None):
    """The two steps of :func:`idempotent_batch_writer` for a JDBC table."""
    props = dict(properties or {})

    def written_keys(spark: SparkSession, batch_id: int) -> DataFrame:
        query = f"(SELECT {ROW_KEY} FROM {table} WHERE {BATCH_ID} = {int(batch_id)}) AS written"
        return spark.read.jdbc(url, query, properties=props)

    def append(rows: DataFrame) -> None:
        jdbc_append(rows, url, table, batch_size=batch_size, properties=props)

    return written_keys, append
