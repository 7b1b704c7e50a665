"""Selecting tracker events and routing them to their shop's payload dialect."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.json import payload_fields
from shoptrail.functions.text import url_last_segment
from shoptrail.operators.broadcast import RULE_BROADCAST_ROWS, checked_broadcast
from shoptrail.schema import ROUTED_COLUMNS, ROUTED_EVENT_TYPES

ENVELOPE_COLUMNS = ["maid", "siteseq", "userid", "timestamp", "logtype"]


def filter_site_event(
    log: DataFrame,
    event_types: Iterable[str],
    site_ids: Iterable[str] | DataFrame,
    max_broadcast_rows: int | None = RULE_BROADCAST_ROWS,
) -> DataFrame:
    """Keep log rows whose ``logtype`` is one of ``event_types`` and whose ``info.siteseq``
    is one of ``site_ids``, both compared exactly (case and spaces matter; NULL never
    matches). All columns are kept, repeats too.

    ``site_ids`` is a list of texts (pushed to the scan as an ``IN`` filter) or a
    one-column DataFrame of ids (a semi join, so an id listed twice keeps a row once).
    """
    types = list(event_types)
    kept = log.where(F.col("logtype").isin(types) & F.col("info.siteseq").isNotNull())
    if isinstance(site_ids, DataFrame):
        sites = checked_broadcast(
            site_ids.select(F.col(site_ids.columns[0]).cast("string").alias("_site")),
            max_broadcast_rows,
        )
        return kept.join(sites, kept["info"]["siteseq"] == sites["_site"], "left_semi")
    return kept.where(F.col("info.siteseq").isin([str(s) for s in site_ids]))


def project_envelope(log: DataFrame) -> DataFrame:
    """Flatten the envelope: ``siteseq`` out of ``info`` (NULL when ``info`` is NULL), then
    ``maid, userid, timestamp, logtype``; the payload and other columns are dropped."""
    return log.select(
        F.col("info.siteseq").alias("siteseq"), "maid", "userid", "timestamp", "logtype"
    )


def _join_rules(
    log: DataFrame, rules: DataFrame, event_types: list[str], max_broadcast_rows: int | None
) -> DataFrame:
    """Log rows joined to every matching rule on (shop id text, event type).

    The event-type filter is applied to the scan first so Parquet can skip row groups;
    the rule table is broadcast when its size is proven small, so the large log is
    never shuffled for routing and a hot shop cannot skew it.
    """
    r = rules.select(
        F.col("siteseq").alias("_rule_site"),
        F.col("logtype").alias("_rule_type"),
        "family", "code_key", "name_key", "code_from_url",
    ).where(F.col("_rule_type").isin(event_types))
    events = log.where(F.col("logtype").isin(event_types) & F.col("info.siteseq").isNotNull())
    r = checked_broadcast(r, max_broadcast_rows)
    cond = (events["info"]["siteseq"] == r["_rule_site"]) & (events["logtype"] == r["_rule_type"])
    return events.join(r, cond, "inner")


def routed_payloads(
    log: DataFrame,
    rules: DataFrame,
    event_types: Iterable[str] = ROUTED_EVENT_TYPES,
    max_broadcast_rows: int | None = RULE_BROADCAST_ROWS,
) -> DataFrame:
    """Routed rows with the raw payload and the rule's keys still attached: ``maid,
    siteseq, userid, timestamp, logtype, custom, family, code_key, name_key,
    code_from_url``. One row per (log row, matching family)."""
    joined = _join_rules(log, rules, list(event_types), max_broadcast_rows)
    return joined.select(
        "maid", F.col("info.siteseq").alias("siteseq"), "userid", "timestamp", "logtype",
        "custom", "family", "code_key", "name_key", "code_from_url",
    )


def routed_envelopes(
    log: DataFrame,
    rules: DataFrame,
    event_types: Iterable[str] = ROUTED_EVENT_TYPES,
    max_broadcast_rows: int | None = RULE_BROADCAST_ROWS,
) -> DataFrame:
    """Routed rows without reading the payload: ``maid, siteseq, userid, timestamp,
    logtype``, one per (log row, matching family)."""
    joined = _join_rules(log, rules, list(event_types), max_broadcast_rows)
    return joined.select("maid", F.col("info.siteseq").alias("siteseq"), "userid", "timestamp", "logtype")


def read_product_text(routed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """From :func:`routed_payloads` rows, read the raw product code and name text with
    each row's own keys; for URL rules the code is the URL's last segment."""
    keep = keep if keep is not None else ENVELOPE_COLUMNS
    extracted = routed.select(
        *keep,
        "code_from_url",
        payload_fields("custom", F.col("code_key"), F.col("name_key")).alias("_raw_code", "productName"),
    )
    code = F.when(F.col("code_from_url"), url_last_segment("_raw_code")).otherwise(F.col("_raw_code"))
    return extracted.select(*keep, code.alias("productCode"), "productName")


def route_events(
    log: DataFrame,
    rules: DataFrame,
    max_broadcast_rows: int | None = RULE_BROADCAST_ROWS,
) -> DataFrame:
    """Route every event to each payload dialect of its shop and read its raw product
    code and name text: ``maid, siteseq, userid, timestamp, logtype, productCode,
    productName``. Only ``login``, ``purchase``, ``cart`` and ``view`` route; a shop in
    two families gives two rows; repeated log rows stay repeated."""
    routed = routed_payloads(log, rules, max_broadcast_rows=max_broadcast_rows)
    return read_product_text(routed).select(*ROUTED_COLUMNS)


def extract_family(
    log: DataFrame,
    rules: DataFrame,
    family: str,
    max_broadcast_rows: int | None = RULE_BROADCAST_ROWS,
) -> DataFrame:
    """The routed rows of one dialect family only; the four families together give
    :func:`route_events`."""
    return route_events(log, rules.where(F.col("family") == family), max_broadcast_rows)
