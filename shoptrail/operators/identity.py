"""Who did it: the member id, or the device id when there is none."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.schema import RESOLVED_COLUMNS


def resolve_user_id(line_items: DataFrame) -> DataFrame:
    """``userid`` where it is not NULL (an empty string stays), else ``maid``; NULL when
    both are NULL. ``maid`` is dropped; the row count is unchanged."""
    resolved = F.coalesce(F.col("userid"), F.col("maid")).alias("userid")
    return line_items.select(resolved, *[c for c in RESOLVED_COLUMNS if c != "userid"])
