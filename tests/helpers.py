"""Building small inputs for tests.

All ids, payloads and catalogue rows built here are made up for the tests.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from shoptrail.schema import TRACKING_LOG_SCHEMA


def event(
    site: str | None,
    logtype: str | None,
    custom: dict | str | None,
    userid: str | None = "u1",
    maid: str | None = "m1",
    timestamp: str | None = "2019-06-01T01:43:09.000Z",
    yyyymm: str = "201906",
    info_null: bool = False,
):
    payload = json.dumps(custom, ensure_ascii=False) if isinstance(custom, dict) else custom
    info = None if info_null else (site,)
    return (maid, info, userid, "c1", timestamp, logtype, payload, yyyymm)


def log_frame(spark: SparkSession, rows):
    return spark.createDataFrame(rows, TRACKING_LOG_SCHEMA)


def families_frame(spark: SparkSession, pairs):
    return spark.createDataFrame(pairs, "family string, siteseq bigint")


CATALOG_DDL = (
    "SHOPPING_ID bigint, INTG_ID string, ITEM_CODE string, ITEM_NAME string, CAT1 string, CAT2 string, "
    "CAT3 string, CAT4 string, INTG_CAT1 string, INTG_CAT2 string, INTG_CAT3 string, INTG_CAT4 string"
)


def catalog_frame(spark: SparkSession, rows):
    """Rows of (shop, code, name); the other columns are derived from the code."""
    full = [(s, f"I-{c}", c, n, "c1", "c2", None, None, "i1", "i2", None, None) for s, c, n in rows]
    return spark.createDataFrame(full, CATALOG_DDL)


def rows_of(df, *cols):
    cols = cols or tuple(df.columns)
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)
