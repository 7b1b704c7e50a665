"""Reading the product catalogue and the shop-list configuration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators.catalog import catalog_as_text


def read_catalog_jdbc(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Read the catalogue from the shop database, every connection option passed through
    (``url``, ``dbtable`` or ``query``, ``driver``, ``user``, ``password``, and for a
    parallel read ``partitionColumn``, ``lowerBound``, ``upperBound``, ``numPartitions``,
    ``fetchsize``). Returns the twelve catalogue columns as text."""
    raw = spark.read.format("jdbc").options(**{k: str(v) for k, v in options.items()}).load()
    return catalog_as_text(raw)


def read_catalog_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalogue snapshot stored as Parquet; returns the twelve columns as text."""
    return catalog_as_text(spark.read.parquet(path))


def read_site_families(spark: SparkSession, path: str) -> DataFrame:
    """Read the shop-list configuration ``(family, siteseq)`` stored as Parquet."""
    return spark.read.parquet(path).select("family", "siteseq")
