"""Exact deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns, NULLs equal, values compared exactly.

    Planned as a partial aggregate before the shuffle and a final one after it, so
    repeated rows, however hot, collapse on the map side before they move.
    """
    return df.distinct()
