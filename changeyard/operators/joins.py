"""Left outer equi-joins with bag semantics, plain and with validity intervals.

Reports are chains of left joins.  A :class:`JoinStep` names the right input
and the key pairs; the left key may be any expression over the columns
joined so far (for example a derived position code).  Null keys never match.

:func:`left_join_chain` computes the result.  :func:`interval_join_chain`
computes the same result together with *when* each row is part of it, for
inputs that only ever grow: every input row carries the position ``_from``
at which it arrived, and every output row gets a half-open validity interval
``[_from, _to)`` in that order (``_to`` null means "still valid").  A left
row is matched by each right row from ``greatest(left._from, right._from)``
on, and its null-padded row lives from ``left._from`` until the first
matching right row arrives.  Everything stays relational: an inner join for
the matches and a join with the per-key minimum arrival for the padded rows,
so no group is ever materialised in one task and no pairs beyond the real
matches are produced.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FROM = "_from"
TO = "_to"


@dataclass
class JoinStep:
    """One left join: ``right`` on ``left_keys[i] == right[right_keys[i]]``.

    ``right`` columns must not clash with the left side's; prefixing each
    input's columns keeps them apart.
    """

    right: DataFrame
    left_keys: list[Column]
    right_keys: list[str]
    right_columns: list[str] = field(default_factory=list)

    def columns(self) -> list[str]:
        return self.right_columns or [c for c in self.right.columns if c != FROM]


def _with_left_keys(left: DataFrame, step: JoinStep, tag: str) -> tuple[DataFrame, list[str]]:
    names = [f"_lk{tag}_{i}" for i in range(len(step.left_keys))]
    out = left
    for n, k in zip(names, step.left_keys):
        out = out.withColumn(n, k)
    return out, names


def _condition(left: DataFrame, right: DataFrame, lnames: list[str], rnames: list[str]) -> Column:
    cond = None
    for ln, rn in zip(lnames, rnames):
        c = left[ln] == right[rn]
        cond = c if cond is None else cond & c
    return cond


def left_join(left: DataFrame, step: JoinStep, tag: str = "0") -> DataFrame:
    """Bag left outer join of ``left`` with ``step.right``."""
    keyed, lnames = _with_left_keys(left, step, tag)
    right = step.right.select(*step.columns())
    joined = keyed.join(right, _condition(keyed, right, lnames, step.right_keys), "left")
    return joined.select(*[keyed[c] for c in left.columns], *[right[c] for c in right.columns])


def left_join_chain(base: DataFrame, steps: list[JoinStep]) -> DataFrame:
    """Apply the left joins of ``steps`` in order, starting from ``base``."""
    out = base
    for i, step in enumerate(steps):
        out = left_join(out, step, str(i))
    return out


def _valid() -> Column:
    return F.col(TO).isNull() | (F.col(FROM) < F.col(TO))


def interval_left_join(left: DataFrame, step: JoinStep, tag: str = "0") -> DataFrame:
    """Left join of rows valid over ``[_from, _to)`` with insert-only right rows.

    ``left`` carries ``_from``/``_to``; ``step.right`` carries ``_from`` (its
    arrival).  Every right key also gets a null-payload *placeholder* row
    valid until the key's first right row arrives; joining against the
    right rows plus placeholders yields, in one pass over ``left``, each match
    over ``[greatest(l._from, r._from), l._to)`` and the null-padded row over
    ``[l._from, least(l._to, first arrival))``.  Left rows whose key has no
    right rows at all keep their interval with a null payload.  Empty
    intervals are dropped.
    """
    keyed, lnames = _with_left_keys(left, step, tag)
    rcols = step.columns()
    left_cols = [c for c in left.columns if c not in (FROM, TO)]
    order_type = step.right.schema[FROM].dataType
    right_types = {f.name: f.dataType for f in step.right.schema.fields}

    not_null = None
    for rk in step.right_keys:
        c = F.col(rk).isNotNull()
        not_null = c if not_null is None else not_null & c
    live = step.right.where(not_null)
    rows = live.select(*rcols, F.col(FROM).alias("_rfrom"), F.lit(None).cast(order_type).alias("_rto"))
    placeholders = (
        live.groupBy(*step.right_keys)
        .agg(F.min(FROM).alias("_rto"))
        .select(
            *[
                F.col(c) if c in step.right_keys else F.lit(None).cast(right_types[c]).alias(c)
                for c in rcols
            ],
            F.lit(None).cast(order_type).alias("_rfrom"),
            "_rto",
        )
    )
    right = rows.unionByName(placeholders)
    joined = keyed.join(right, _condition(keyed, right, lnames, step.right_keys), "left")
    payload = [
        F.when(right["_rfrom"].isNotNull(), right[c]).otherwise(F.lit(None).cast(right_types[c])).alias(c)
        for c in rcols
    ]
    out = joined.select(
        *[keyed[c] for c in left_cols],
        *payload,
        F.greatest(keyed[FROM], right["_rfrom"]).alias(FROM),
        F.least(keyed[TO], right["_rto"]).alias(TO),
    )
    return out.where(_valid())


def interval_join_chain(base: DataFrame, steps: list[JoinStep]) -> DataFrame:
    """:func:`left_join_chain` with validity intervals; ``base`` carries ``_from``."""
    out = base.withColumn(TO, F.lit(None).cast(base.schema[FROM].dataType))
    for i, step in enumerate(steps):
        out = interval_left_join(out, step, str(i))
    return out
