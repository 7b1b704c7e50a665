"""Payload dialects as data: the routing rule table.

Each shop speaks one of four payload dialects, which differ in the JSON keys that hold
the product code and name, per event type. Instead of one filtered branch per dialect
and event type, the job joins every event to a small rule table keyed by
(shop id, event type); adding a shop is adding a configuration row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Product code and name keys of each dialect and event type:
# (family, event type, code key, name key, code is the last segment of a URL).
DIALECT_KEYS = [
    ("default", "login", "productCode", "productName", False),
    ("default", "purchase", "productCode", "productName", False),
    ("default", "cart", "productCode", "productName", False),
    ("default", "view", "rb:itemId", "rb:itemName", False),
    ("type1", "login", "goodsCode", "goodsName", False),
    ("type1", "purchase", "goodsCode", "goodsName", False),
    ("type1", "cart", "goodsCode", "name", False),
    ("type1", "view", "tas:productCode", "og:title", False),
    ("type2", "login", "productCode", "productName", False),
    ("type2", "purchase", "productCode", "productName", False),
    ("type2", "cart", "productCode", "productName", False),
    ("type2", "view", "og:url", "og:title", True),
    ("type3", "login", "productCode", "productName", False),
    ("type3", "purchase", "productCode", "productName", False),
    ("type3", "cart", "productCode", "productName", False),
    ("type3", "view", "tas:productCode", "Title", False),
]

DIALECT_SCHEMA = T.StructType([
    T.StructField("family", T.StringType(), False),
    T.StructField("logtype", T.StringType(), False),
    T.StructField("code_key", T.StringType(), False),
    T.StructField("name_key", T.StringType(), False),
    T.StructField("code_from_url", T.BooleanType(), False),
])

RULE_COLUMNS = ["family", "siteseq", "logtype", "code_key", "name_key", "code_from_url"]


def _sql_literal(value: object) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return str(value)
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def literal_table(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A small constant table as an inline ``VALUES`` relation inside the JVM plan (a
    local relation), so using it never starts Python workers or ships an RDD."""
    values = ", ".join("(" + ", ".join(_sql_literal(v) for v in row) + ")" for row in rows)
    names = ", ".join(f.name for f in schema.fields)
    casts = ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema.fields)
    return spark.sql(f"SELECT {casts} FROM VALUES {values} AS t({names})")


def dialect_rules(spark: SparkSession) -> DataFrame:
    """The fixed dialect table: one row per (family, event type) with its payload keys."""
    return literal_table(spark, DIALECT_KEYS, DIALECT_SCHEMA)


def site_rule_table(site_families: DataFrame) -> DataFrame:
    """Expand configured shop lists ``(family, siteseq)`` into routing rules.

    One row per distinct (family, shop) and event type, with the shop id as decimal text
    (``-48`` gives ``'-48'``) so it compares exactly with the tracker's text ids. A shop
    repeated in one family gives one set of rules; a shop in two families gives a set per
    family; families without a dialect give none. The dialect table is a fixed 16 rows,
    so it is broadcast to the equi-join on ``family``.
    """
    spark = site_families.sparkSession
    sites = site_families.select(
        F.col("family").cast("string").alias("family"),
        F.col("siteseq").cast("string").alias("siteseq"),
    ).distinct()
    return sites.join(F.broadcast(dialect_rules(spark)), "family").select(*RULE_COLUMNS)


def family_sites(site_families: DataFrame, family: str) -> DataFrame:
    """Distinct shop ids of one family, as decimal text, in a column ``siteseq``."""
    return (
        site_families.where(F.col("family") == family)
        .select(F.col("siteseq").cast("string").alias("siteseq"))
        .distinct()
    )
