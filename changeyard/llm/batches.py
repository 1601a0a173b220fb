"""Arrow batches of texts in portions that keep a task's memory small."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

#: Rows whose results a task holds at a time.
PORTION_ROWS = 1024


def portions(batches: Iterator[pa.RecordBatch], rows: int = PORTION_ROWS) -> Iterator[pa.RecordBatch]:
    """All rows in order, in batches of up to ``rows``; nothing is copied.

    Spark hands over thousands of whole texts at once.  A task that makes a
    text or token ids of each would hold all of these as well before it gives
    them back.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
