"""Broadcasting a join side only when its size is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Default bound for small configuration-derived tables such as the routing rules.
RULE_BROADCAST_ROWS = 100_000
#: Default bound for the product catalogue. Every run collects a broadcast table on the driver
#: (about 150 bytes a row, so some 15 MB); a larger catalogue is joined by shuffle.
CATALOG_BROADCAST_ROWS = 100_000


def checked_broadcast(df: DataFrame, max_rows: int | None) -> DataFrame:
    """Mark ``df`` for broadcast if it holds at most ``max_rows`` rows, else for a shuffle join.

    The check counts at most ``max_rows + 1`` rows, so its cost is bounded even for a
    large table. Beyond the bound Spark is kept from broadcasting a table that only looks
    small in compressed files; adaptive execution can still split skewed keys. ``max_rows=None`` never broadcasts explicitly
    and leaves the choice to Spark's own size estimates.
    """
    if max_rows is None:
        return df
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df.hint("merge")
