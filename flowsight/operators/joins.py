"""Joins against small dimension tables, broadcast only behind a size check.

A watch list is small in practice but nothing bounds it.  Before broadcasting,
the side is counted; above the bound the join falls back to a shuffle join,
where AQE may still pick a broadcast or split skewed partitions at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a dimension side may have to be broadcast.
DEFAULT_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Return ``small`` marked for broadcast when it has at most ``max_rows`` rows.

    The count runs one small job; ``small`` should be a cheap, already
    deduplicated dimension.  The flag tells whether the hint was applied.
    """
    n = small.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(small), True
    return small, False
