"""Quarantines: routed events whose timestamp or payload cannot be read.

They are set aside in side tables for inspection while the main output keeps them
(with NULL date and time, or NULL product code and name).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoptrail.functions.json import is_json_object
from shoptrail.functions.time import epoch_seconds
from shoptrail.operators.broadcast import RULE_BROADCAST_ROWS
from shoptrail.operators.routing import routed_envelopes, routed_payloads


def timestamp_quarantine(
    log: DataFrame, rules: DataFrame, max_rule_broadcast_rows: int | None = RULE_BROADCAST_ROWS
) -> DataFrame:
    """Routed events, once per family, whose timestamp text cannot be read."""
    routed = routed_envelopes(log, rules, max_broadcast_rows=max_rule_broadcast_rows)
    return routed.where(epoch_seconds("timestamp").isNull())


def payload_quarantine(
    log: DataFrame, rules: DataFrame, max_rule_broadcast_rows: int | None = RULE_BROADCAST_ROWS
) -> DataFrame:
    """Routed events, once per family, whose payload is not one well-formed JSON object."""
    routed = routed_payloads(log, rules, max_broadcast_rows=max_rule_broadcast_rows)
    return routed.where(~is_json_object("custom")).select("maid", "siteseq", "logtype", "custom")


def write_side_table(rows: DataFrame, path: str) -> None:
    """Replace a side table's content with ``rows`` (Parquet)."""
    rows.write.mode("overwrite").parquet(path)
