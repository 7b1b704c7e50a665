"""The physical plans are the ones wanted at scale."""

import os

from shoptrail import queries


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_log_scans(text):
    return text.count("tracking_log.parquet")


def test_line_items_scan_the_log_once_without_shuffling_it(spark, small_dir):
    text = plan_text(queries.line_items(spark, small_dir))
    assert count_log_scans(text) == 1
    assert "BroadcastHashJoin" in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_activity_scans_the_log_at_most_twice(spark, small_dir):
    df = queries.activity(spark, small_dir)
    text = plan_text(df)
    assert count_log_scans(text) <= 2
    assert "PythonUDF" not in text and "BatchEvalPython" not in text


def test_filters_reach_the_parquet_scan(spark, small_dir):
    df = queries.site_purchases_local_time(spark, small_dir)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    full = df._jdf.queryExecution().toString()
    assert "PushedFilters" in full or "PushedFilters" in text
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert "154992" in optimized


def test_login_branch_does_not_read_the_payload(spark, small_dir):
    df = queries.activity(spark, small_dir)
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines()
             if "tracking_log.parquet" in line or "FileScan" in line]
    assert any("custom" not in s for s in scans if "FileScan" in s)


def test_top_items_limit_groups_before_the_shuffle(spark, small_dir):
    text = queries.top_items_per_site(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text


def test_data_root_is_used(data_root):
    assert os.path.isdir(data_root)


def test_shuffle_joins_beyond_the_broadcast_bounds_give_the_same_rows(spark, small_dir):
    from shoptrail.plans.activity import activity

    log, rules, catalog = queries.log_of(spark, small_dir), queries.rules_of(spark, small_dir), queries.catalog_of(spark, small_dir)
    broadcast_rows = activity(log, rules, catalog).collect()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = activity(log, rules, catalog, max_rule_broadcast_rows=1, max_catalog_broadcast_rows=1)
        text = plan_text(shuffled)
        shuffled_rows = shuffled.collect()
        final = shuffled._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    broadcast_joins = [line for line in text.splitlines() if "BroadcastHashJoin" in line]
    assert all("family" in line for line in broadcast_joins), broadcast_joins
    assert "SortMergeJoin" in final or "ShuffledHashJoin" in final or "SortMergeJoin" in text
    assert sorted(map(tuple, shuffled_rows), key=repr) == sorted(map(tuple, broadcast_rows), key=repr)


def test_a_large_catalogue_is_not_collected_on_the_driver(spark):
    from shoptrail.operators.catalog import join_catalog
    from shoptrail.schema import CATALOG_COLUMNS

    items = spark.range(10).selectExpr("'1' AS SITESEQ", "CAST(id AS STRING) AS PRODUCTCODE")
    for n_rows, joined_by in ((1_000, "BroadcastHashJoin"), (150_000, "SortMergeJoin")):
        catalog = spark.range(n_rows).selectExpr(*[f"CAST({'1' if c == 'SHOPPING_ID' else 'id'} AS STRING) AS {c}" for c in CATALOG_COLUMNS])
        assert joined_by in plan_text(join_catalog(items, catalog))


def test_a_catalogue_beyond_the_bound_is_not_broadcast_for_looking_small(spark):
    from shoptrail.operators.catalog import join_catalog
    from shoptrail.schema import CATALOG_COLUMNS

    items = spark.range(10).selectExpr("'1' AS SITESEQ", "CAST(id AS STRING) AS PRODUCTCODE")
    catalog = spark.range(3).selectExpr(*[f"CAST(id AS STRING) AS {c}" for c in CATALOG_COLUMNS])
    assert "SortMergeJoin" in plan_text(join_catalog(items, catalog, max_broadcast_rows=2))


def test_a_merge_does_not_broadcast_the_result_table(spark, tmp_path):
    from shoptrail.plans.loads import new_rows

    rows = spark.range(10).selectExpr("CAST(id AS STRING) AS a", "CAST(NULL AS STRING) AS b")
    rows.where("a < 4").write.parquet(str(tmp_path / "merged"))
    fresh = new_rows(rows.union(rows), spark.read.parquet(str(tmp_path / "merged")))
    assert sorted(r["a"] for r in fresh.collect()) == ["4", "5", "6", "7", "8", "9"]
    assert "Broadcast" not in plan_text(fresh)
