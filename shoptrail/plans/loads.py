"""Loading activity into standing result tables so reruns never duplicate or lose rows.

The plain append sinks repeat rows on every rerun. These two loads do not:

* :func:`replace_month` keeps a table partitioned by delivery month and replaces only
  the month being loaded. Spark writes the new partition to a staging folder first, so a
  run that fails while computing leaves the previous content. The swap at the end deletes
  the old folder and then renames the new one; a stop just between needs a rerun.
* :func:`merge_new_rows` keeps each distinct activity row once: it inserts only rows not
  already present (NULL-safe comparison on every column) and never changes or deletes
  present rows, so a repeated or retried merge adds nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T


def month_table_schema(rows_schema: T.StructType, partition_column: str = "yyyymm") -> T.StructType:
    """Schema of a month-partitioned table: the rows' columns plus the month as text."""
    return T.StructType(list(rows_schema.fields) + [T.StructField(partition_column, T.StringType())])


def read_month_table(spark, table_path: str, rows_schema: T.StructType, partition_column: str = "yyyymm") -> DataFrame:
    """Read a month-partitioned table with the month kept as text (``'201906'``), not
    inferred as a number from the folder names."""
    return spark.read.schema(month_table_schema(rows_schema, partition_column)).parquet(table_path)


def replace_month(rows: DataFrame, table_path: str, month: str, partition_column: str = "yyyymm") -> None:
    """Write ``rows`` tagged with ``month`` into the month-partitioned table at
    ``table_path``, replacing that month's partition only. Without rows the month is
    left empty."""
    written = Observation()
    (
        rows.observe(written, F.count(F.lit(1)).alias("n"))
        .withColumn(partition_column, F.lit(month))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_column)
        .parquet(table_path)
    )
    if not written.get["n"]:
        # a dynamic overwrite only touches partitions that it has rows for
        rows.limit(0).write.mode("overwrite").parquet(f"{table_path}/{partition_column}={month}")


def read_table_or_empty(rows: DataFrame, table_path: str, schema: T.StructType) -> DataFrame | None:
    """The Parquet table at ``table_path`` read with ``schema``, or None if it does not exist yet."""
    try:
        return rows.sparkSession.read.schema(schema).parquet(table_path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def new_rows(rows: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Distinct ``rows`` not already in ``existing``, compared NULL-safely on every column.

    Both are grouped together by all columns, and the groups without a present row stay.
    Unlike in an anti join, Spark never collects ``existing`` on the driver for a broadcast,
    however small its compressed files look."""
    if existing is None:
        return rows.distinct()
    present = existing.select(*rows.columns, F.lit(True).alias("_present"))
    tagged = rows.withColumn("_present", F.lit(False)).unionAll(present)
    groups = tagged.groupBy(*rows.columns).agg(F.bool_or("_present").alias("_present"))
    return groups.where(~F.col("_present")).drop("_present")


def merge_new_rows(rows: DataFrame, table_path: str) -> None:
    """Insert into the Parquet table at ``table_path`` the distinct ``rows`` it does not
    hold yet.

    A merge interrupted after some files were committed leaves only rows that belong in
    the table; retrying it inserts exactly the rest."""
    existing = read_table_or_empty(rows, table_path, rows.schema)
    new_rows(rows, existing).write.mode("append").parquet(table_path)
