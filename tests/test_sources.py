"""Reading the log from a file, a glob or a month-partitioned root; single-file writers."""

import glob
import os

from shoptrail.schema import TRACKING_LOG_SCHEMA
from shoptrail.sources import read_tracking_log
from tests.helpers import event, log_frame


def test_partitioned_root_glob_and_file_give_the_same_rows(spark, tmp_path):
    rows = [event("1", "view", {"a": 1}, yyyymm="201906"), event(None, "cart", None, yyyymm="201907"),
            event("2", "login", "{}", yyyymm="201907", info_null=True)]
    log = log_frame(spark, rows)
    flat = str(tmp_path / "flat")
    root = str(tmp_path / "root")
    log.write.parquet(flat)
    log.write.partitionBy("yyyymm").parquet(root)
    a = read_tracking_log(spark, flat)
    b = read_tracking_log(spark, root)
    c = read_tracking_log(spark, f"{root}/yyyymm=201907/*.parquet", base_path=root)
    assert a.schema == TRACKING_LOG_SCHEMA == b.schema
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    assert sorted(map(tuple, c.collect()), key=repr) == sorted(map(tuple, a.where("yyyymm = '201907'").collect()), key=repr)
    june = read_tracking_log(spark, root, month="201906")
    assert [r["yyyymm"] for r in june.collect()] == ["201906"]
    assert {r["info"] is None for r in b.collect()} == {True, False}
