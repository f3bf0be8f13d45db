"""Join helpers that keep the broadcast decision behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows and bytes (as JSON text) shipped to every executor by
# ``broadcast_if_bounded``.
DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024


def broadcast_if_bounded(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                         max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``small`` for broadcast only when it holds at most ``max_rows`` rows
    and ``max_bytes`` bytes.

    Meant for a side read straight from a small table (such as the global
    series, one row per month): measuring it is a cheap scan. Beyond the bounds
    the side is returned unmarked and the planner falls back to a shuffle
    join, with adaptive execution still free to broadcast it at runtime.
    """
    size = small.limit(max_rows + 1).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.octet_length(F.to_json(F.struct("*")))).alias("bytes")).first()
    return F.broadcast(small) if size.rows <= max_rows and (size.bytes or 0) <= max_bytes else small
