"""Catalogue enrichment: matching line items to catalogue rows and adding login rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.text import truncate_user_id
from shoptrail.operators.broadcast import CATALOG_BROADCAST_ROWS, checked_broadcast
from shoptrail.schema import ACTIVITY_COLUMNS, CATALOG_COLUMNS, PRODUCT_COLUMNS


def catalog_as_text(catalog: DataFrame) -> DataFrame:
    """The twelve catalogue columns, all as text: ``SHOPPING_ID`` as decimal text without
    padding (``-48`` gives ``'-48'``), the others unchanged; nothing trimmed or dropped."""
    return catalog.select(*[F.col(c).cast("string").alias(c) for c in CATALOG_COLUMNS])


def uppercase_columns(df: DataFrame) -> DataFrame:
    """Rename every column to upper case; values are unchanged."""
    return df.toDF(*[c.upper() for c in df.columns])


def join_catalog(
    items: DataFrame,
    catalog: DataFrame,
    max_broadcast_rows: int | None = CATALOG_BROADCAST_ROWS,
) -> DataFrame:
    """Inner equi-join of upper-cased line items to the text catalogue on
    ``SITESEQ = SHOPPING_ID`` and ``PRODUCTCODE = ITEM_CODE``, compared exactly.

    NULL codes never match; a key with two catalogue rows gives two rows. The catalogue
    is broadcast when proven small; otherwise both sides shuffle on the key and adaptive
    execution splits a hot product's partition.
    """
    cat = checked_broadcast(catalog_as_text(catalog), max_broadcast_rows)
    cond = (items["SITESEQ"] == cat["SHOPPING_ID"]) & (items["PRODUCTCODE"] == cat["ITEM_CODE"])
    return items.join(cat, cond, "inner").select(*items.columns, *CATALOG_COLUMNS)


def project_activity(joined: DataFrame) -> DataFrame:
    """Shape joined rows into the sixteen activity columns; product name and categories
    come from the catalogue, never from the payload."""
    return joined.select(
        F.col("USERID").alias("USER_ID"),
        F.col("SITESEQ").alias("SHOPPING_ID"),
        "TRANSACTION_DATE",
        "TRANSACTION_TIME",
        F.col("LOGTYPE").alias("LOG_TYPE"),
        *PRODUCT_COLUMNS,
    )


def bare_activity(rows: DataFrame) -> DataFrame:
    """Product-less activity rows from rows with ``userid, siteseq, transaction_date,
    transaction_time, logtype``: the eleven product columns are NULL text."""
    return rows.select(
        F.col("userid").alias("USER_ID"),
        F.col("siteseq").alias("SHOPPING_ID"),
        F.col("transaction_date").alias("TRANSACTION_DATE"),
        F.col("transaction_time").alias("TRANSACTION_TIME"),
        F.col("logtype").alias("LOG_TYPE"),
        *[F.lit(None).cast("string").alias(c) for c in PRODUCT_COLUMNS],
    )


def login_rows(resolved: DataFrame) -> DataFrame:
    """One product-less activity row per login line item (user id not yet cut); a login
    listing two products gives two identical rows."""
    return bare_activity(resolved.where(F.col("logtype") == "login"))


def enrich_with_logins(
    resolved: DataFrame,
    catalog: DataFrame,
    max_broadcast_rows: int | None = CATALOG_BROADCAST_ROWS,
) -> DataFrame:
    """Catalogue-enriched line items plus a bare row per login line item, user ids cut to
    100 characters, nothing deduplicated. Not a left join: an unmatched non-login item
    gives nothing, while a login naming a catalogued product gives both rows."""
    enriched = project_activity(join_catalog(uppercase_columns(resolved), catalog, max_broadcast_rows))
    both = enriched.unionByName(login_rows(resolved))
    return both.withColumn("USER_ID", truncate_user_id("USER_ID")).select(*ACTIVITY_COLUMNS)
