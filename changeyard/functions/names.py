"""Topic names and operation codes of captured changes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operation codes of raw capture records and the envelope ``type`` each becomes.
# Snapshot reads, creates, updates, deletes and truncates, by wire code and by name.
OPERATION_NAMES = {
    "r": "read",
    "c": "insert",
    "u": "update",
    "d": "delete",
    "t": "truncate",
    "read": "read",
    "create": "insert",
    "insert": "insert",
    "update": "update",
    "delete": "delete",
    "truncate": "truncate",
}


def split_qualified_name(name: Column | str, part: int) -> Column:
    """Return the ``part``-th (0-based) dot-separated piece of ``name``.

    ``server.database.table`` gives the database at 1 and the table at 2.  A
    name with too few pieces yields null instead of failing.
    """
    col = F.col(name) if isinstance(name, str) else name
    return F.get(F.split(col, r"[.]"), F.lit(part))


def qualified_name_parts(name: Column | str) -> Column:
    """Number of dot-separated pieces in ``name``."""
    col = F.col(name) if isinstance(name, str) else name
    return F.size(F.split(col, r"[.]"))


def normalize_operation(op: Column | str) -> Column:
    """Lower-case an operation and name it as envelopes do (``create``/``c`` -> ``insert``).

    Unknown codes give null.
    """
    col = F.lower(F.col(op) if isinstance(op, str) else op)
    mapping = F.create_map(*[F.lit(x) for kv in OPERATION_NAMES.items() for x in kv])
    return F.try_element_at(mapping, col)
