"""Columns marked transient are left out of written rows.

A column is marked by ``{"transient": true}`` in its ``StructField``
metadata; :func:`mark_transient` sets the mark and :func:`drop_transient`
removes marked columns while keeping the rest in their order.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRANSIENT = "transient"


def mark_transient(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``df`` with ``columns`` carrying the transient mark in their metadata."""
    marked = set(columns)
    return df.select(
        *[
            F.col(c).alias(c, metadata={TRANSIENT: True}) if c in marked else F.col(c)
            for c in df.columns
        ]
    )


def transient_columns(df: DataFrame) -> list[str]:
    """Names of the columns of ``df`` marked transient."""
    return [f.name for f in df.schema.fields if f.metadata.get(TRANSIENT)]


def drop_transient(df: DataFrame) -> DataFrame:
    """``df`` without its transient columns; the other columns keep their order."""
    drop = set(transient_columns(df))
    return df.select(*[c for c in df.columns if c not in drop])
