"""Cutting the lineage of intermediate results in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from changeyard.session import checkpoint_dir, run_folder


def stored(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and kept in the session's checkpoint folder.

    Lost executors cost no recomputation of what came before.  Spark's
    context cleaner removes the files when the result is no longer used and
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df``, written once as Parquet to a new folder under the checkpoint folder.

    Takes less room than :func:`stored` where rows are large or few of their
    columns are read again.  The folder stays.
    """
    folder = run_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
