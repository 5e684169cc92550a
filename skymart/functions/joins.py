"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a lookup table (a few narrow columns) that may be copied to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(lookup: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``lookup`` for broadcast when it has at most ``max_rows`` rows.

    The size is checked with one count over the (already small) lookup side.
    Above the bound the join stays a shuffle join, where adaptive execution
    splits partitions of hot keys on the large side.
    """
    n = lookup.limit(max_rows + 1).count()
    return F.broadcast(lookup) if n <= max_rows else lookup
