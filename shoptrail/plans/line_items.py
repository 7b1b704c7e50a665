"""Line items: one row per product of each routed tracker event."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoptrail.functions.time import DEFAULT_ZONE, date_text, time_text, to_local_time
from shoptrail.operators.broadcast import RULE_BROADCAST_ROWS, checked_broadcast
from shoptrail.operators.products import explode_products, tokenise_products
from shoptrail.operators.routing import route_events
from shoptrail.schema import LINE_ITEM_COLUMNS


def with_local_date_time(df: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Replace ``timestamp`` with ``transaction_date`` and ``transaction_time`` texts of
    its wall-clock time in ``zone``; both NULL when the text cannot be read."""
    with_local = df.withColumn("_local", to_local_time("timestamp", zone))
    return with_local.withColumns({
        "transaction_date": date_text("_local"),
        "transaction_time": time_text("_local"),
    }).drop("timestamp", "_local")


def routed_to_line_items(
    routed: DataFrame, zone: str = DEFAULT_ZONE, list_mode: str = "text"
) -> DataFrame:
    """Routed events (with raw code and name text) to line items: local date and time,
    tokenised lists, one row per position. Repeated events give repeated rows."""
    timed = with_local_date_time(routed, zone)
    exploded = explode_products(tokenise_products(timed, list_mode))
    return exploded.select(*LINE_ITEM_COLUMNS)


def line_items(
    log: DataFrame,
    rules: DataFrame,
    zone: str = DEFAULT_ZONE,
    list_mode: str = "text",
    max_rule_broadcast_rows: int | None = RULE_BROADCAST_ROWS,
) -> DataFrame:
    """``maid, siteseq, userid, transaction_date, transaction_time, logtype, productCode,
    productName`` for every product of every routed event; no catalogue, identity
    fallback or deduplication. The log is scanned once and nothing is shuffled."""
    rules = checked_broadcast(rules, max_rule_broadcast_rows)
    return routed_to_line_items(route_events(log, rules, None), zone, list_mode)


def product_pairs(df: DataFrame, list_mode: str = "text") -> DataFrame:
    """Routed events with codes and names tokenised and paired, ``timestamp`` kept."""
    return explode_products(tokenise_products(df, list_mode))

