"""Tagged fan-out: one DataFrame delivered to several outputs, each with its tag.

The rows are computed once (persisted) and every output gets one
distributed write of the same rows with ``tag`` set to its output's tag.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeyard.session import finished_batches

TAG = "tag"


@dataclass
class Output:
    """A named output: ``write`` receives the tagged rows."""

    tag: str
    write: Callable[[DataFrame], None]


def tagged(rows: DataFrame, tag: str) -> DataFrame:
    """``rows`` with a leading ``tag`` column."""
    return rows.select(F.lit(tag).alias(TAG), *rows.columns)


def fan_out(rows: DataFrame, outputs: Sequence[Output]) -> None:
    """Deliver ``rows`` once to every output, each with its own tag."""
    cached = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for out in outputs:
            out.write(tagged(cached, out.tag))
    finally:
        cached.unpersist()


def parquet_output(tag: str, path: str) -> Output:
    """An output appending the tagged rows to a parquet table at ``path``."""
    return Output(tag, lambda df: df.write.mode("append").parquet(path))


def fan_out_batch(rows: DataFrame, folders: Mapping[str, str], batch_id: int) -> None:
    """Deliver a micro-batch to a parquet table per tag, once each however often the batch is replayed.

    Every table marks a batch as finished when all its rows are there.  After
    a stop between two tables only those without the mark are written again.
    """
    spark = rows.sparkSession
    missing = {tag: folder for tag, folder in folders.items() if batch_id not in finished_batches(spark, folder)}
    fan_out(rows, [Output(tag, _batch_writer(os.path.join(folder, f"batch_id={batch_id}"))) for tag, folder in missing.items()])


def _batch_writer(folder: str) -> Callable[[DataFrame], None]:
    return lambda rows: rows.write.mode("overwrite").parquet(folder)
