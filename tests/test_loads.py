"""Month replacement, idempotent merge and the configured job."""

import os

import pytest
from pyspark.sql import functions as F
from shoptrail.plans.loads import merge_new_rows, read_month_table, replace_month
from shoptrail.schema import ACTIVITY_COLUMNS, ACTIVITY_SCHEMA


def activity_rows(spark, rows):
    padded = [tuple(list(r) + [None] * (16 - len(r))) for r in rows]
    return spark.createDataFrame(padded, ACTIVITY_SCHEMA)


def test_replace_month_touches_only_its_partition(spark, tmp_path):
    table = str(tmp_path / "by_month")
    june = activity_rows(spark, [("u1", "1", "2019-06-01", "00:00:00", "login")])
    july = activity_rows(spark, [("u2", "1", "2019-07-01", "00:00:00", "login"), ("u3", "1", None, None, "view")])
    replace_month(june, table, "201906")
    replace_month(july, table, "201907")
    replace_month(june, table, "201906")
    got = read_month_table(spark, table, ACTIVITY_SCHEMA)
    assert got.count() == 3
    assert sorted(r["yyyymm"] for r in got.select("yyyymm").collect()) == ["201906", "201907", "201907"]


def test_replacing_a_month_without_rows_empties_it(spark, tmp_path):
    table = str(tmp_path / "by_month")
    rows = activity_rows(spark, [("u1", "1", "2019-06-01", "00:00:00", "login")])
    replace_month(rows, table, "201906")
    replace_month(rows, table, "201907")
    replace_month(rows.limit(0), table, "201906")
    assert [r["yyyymm"] for r in read_month_table(spark, table, ACTIVITY_SCHEMA).collect()] == ["201907"]


def test_replace_month_survives_a_stopped_run(spark, tmp_path):
    table = str(tmp_path / "by_month")
    july = activity_rows(spark, [(f"u{i}", "1", "2019-07-01", "00:00:00", "login") for i in range(20)])
    replace_month(july, table, "201907")
    broken = july.repartition(4).withColumn(
        "USER_ID", F.when(F.spark_partition_id() == 1, F.raise_error(F.lit("stop"))).otherwise(F.col("USER_ID"))
    )
    with pytest.raises(Exception):
        replace_month(broken, table, "201907")
    assert spark.read.parquet(table).count() == 20


def test_merge_is_idempotent_and_null_safe(spark, tmp_path):
    table = str(tmp_path / "merged")
    a = activity_rows(spark, [("u1", "1", None, None, "login"), ("u1", "1", None, None, "login"), ("u2", "1", "d", "t", "view")])
    b = activity_rows(spark, [("u2", "1", "d", "t", "view"), ("u3", "1", "d", "t", "view")])
    merge_new_rows(a, table)
    merge_new_rows(b, table)
    merge_new_rows(a, table)
    merge_new_rows(b, table)
    got = spark.read.schema(ACTIVITY_SCHEMA).parquet(table).select(*ACTIVITY_COLUMNS)
    assert got.count() == 3
    assert got.distinct().count() == 3


SHIPPED = {
    "transform": {"default": [154992], "type1": [-48], "type2": [155138], "type3": [4550]},
    "mysql": {"insert": True, "load": {"url": "jdbc:x", "dbtable": "c"}, "save": {"url": "jdbc:x", "dbtable": "r"}},
    "file": {"write": False, "load": {"path": "/nowhere/log"}, "save": {"path": "/nowhere/out"}},
}
