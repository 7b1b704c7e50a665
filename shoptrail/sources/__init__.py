"""Readers and writers: the Parquet tracker log, the catalogue and the result sinks."""

from shoptrail.sources.catalog import read_catalog_jdbc, read_catalog_parquet, read_site_families
from shoptrail.sources.tracking_log import read_tracking_log

__all__ = [
    "read_catalog_jdbc",
    "read_catalog_parquet",
    "read_site_families",
    "read_tracking_log",
]
