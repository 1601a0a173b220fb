"""Join keys derived from several columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def derive_position_code(project_num: Column | str, workcode: Column | str) -> Column:
    """Position key of a release: ``project_num-workcode``, a null part spelled ``null``.

    This mirrors string concatenation in the capturing application, where a
    missing project number still produces a key such as ``null-S1``.
    """
    return F.concat(
        F.coalesce(_c(project_num), F.lit("null")),
        F.lit("-"),
        F.coalesce(_c(workcode), F.lit("null")),
    )


def concat_skip_nulls(sep: str, *parts: Column | str) -> Column:
    """``concat_ws``: join the non-null parts with ``sep``, dropping nulls with their separator."""
    return F.concat_ws(sep, *[_c(p) for p in parts])
