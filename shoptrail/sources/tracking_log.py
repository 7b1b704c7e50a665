"""Reading the tracker log."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.schema import TRACKING_LOG_SCHEMA


def path_month(path: str) -> tuple[str, str] | None:
    """The root above a ``yyyymm=`` month folder that ``path`` names or lies in, and the month."""
    found = re.match(r"(.*?)(?:^|(?<=/))yyyymm=([^/]+)", path)
    return (found[1] or ".", found[2]) if found else None


def read_tracking_log(
    spark: SparkSession,
    path: str | list[str],
    base_path: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Read the tracker log from Parquet with its declared schema.

    ``path`` may be a file, a folder, a glob of files, a root holding ``yyyymm=`` month
    folders, or anything inside such a folder (one path or several under one root);
    ``yyyymm`` is then taken from the folder name. ``base_path`` overrides the root that is
    found in the path. Values are not trimmed, cast or parsed.

    ``month`` keeps only rows delivered into that month folder; on a partitioned root this
    prunes whole folders, on flat files it is pushed to the Parquet reader. A path inside
    another month's folder raises :class:`ValueError`, as it could only give nothing.
    """
    paths = [path] if isinstance(path, str) else list(path)
    for root, found in filter(None, map(path_month, paths)):
        base_path = base_path or root
        if month is not None and re.fullmatch(r"\d+", found) and found != month:
            raise ValueError(f"the log path lies in month {found}, but month {month} is asked for")
    reader = spark.read.schema(TRACKING_LOG_SCHEMA)
    if base_path is not None:
        reader = reader.option("basePath", base_path)
    log = reader.parquet(*paths).select(*TRACKING_LOG_SCHEMA.fieldNames())
    if month is not None:
        log = log.where(F.col("yyyymm") == month)
    return log
