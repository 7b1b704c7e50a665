"""The activity table: deduplicated, catalogue-enriched events plus a bare row per login."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.text import truncate_user_id
from shoptrail.functions.time import DEFAULT_ZONE
from shoptrail.operators.broadcast import CATALOG_BROADCAST_ROWS, RULE_BROADCAST_ROWS, checked_broadcast
from shoptrail.operators.catalog import (
    bare_activity,
    catalog_as_text,
    join_catalog,
    project_activity,
    uppercase_columns,
)
from shoptrail.operators.identity import resolve_user_id
from shoptrail.operators.routing import routed_envelopes
from shoptrail.plans.line_items import line_items, with_local_date_time
from shoptrail.schema import ACTIVITY_COLUMNS


def enriched_activity(
    items: DataFrame,
    catalog: DataFrame,
    max_catalog_broadcast_rows: int | None = CATALOG_BROADCAST_ROWS,
) -> DataFrame:
    """Catalogue-matched line items as activity rows, user ids resolved and cut."""
    matched = project_activity(
        join_catalog(uppercase_columns(resolve_user_id(items)), catalog, max_catalog_broadcast_rows)
    )
    return matched.withColumn("USER_ID", truncate_user_id("USER_ID"))


def bare_login_activity(
    log: DataFrame,
    rules: DataFrame,
    zone: str = DEFAULT_ZONE,
    max_rule_broadcast_rows: int | None = RULE_BROADCAST_ROWS,
) -> DataFrame:
    """A product-less activity row per routed login, built without reading the payload.

    Every routed login gives at least one line item and all its bare rows are equal, so
    after deduplication one row per routed login is the same result; this branch reads
    only the small envelope columns and only ``login`` rows.
    """
    logins = routed_envelopes(log, rules, ["login"], max_rule_broadcast_rows)
    resolved = with_local_date_time(logins, zone).withColumn(
        "userid", truncate_user_id(F.coalesce("userid", "maid"))
    )
    return bare_activity(resolved)


def activity_with_repeats(
    log: DataFrame,
    rules: DataFrame,
    catalog: DataFrame,
    zone: str = DEFAULT_ZONE,
    list_mode: str = "text",
    max_rule_broadcast_rows: int | None = RULE_BROADCAST_ROWS,
    max_catalog_broadcast_rows: int | None = CATALOG_BROADCAST_ROWS,
) -> DataFrame:
    """The rows of :func:`activity` before deduplication, for aggregates that repeats do not change."""
    rules = checked_broadcast(rules, max_rule_broadcast_rows)
    catalog = checked_broadcast(catalog_as_text(catalog), max_catalog_broadcast_rows)
    items = line_items(log, rules, zone, list_mode, None)
    enriched = enriched_activity(items, catalog, None)
    logins = bare_login_activity(log, rules, zone, None)
    return enriched.unionByName(logins).select(*ACTIVITY_COLUMNS)


def activity(
    log: DataFrame,
    rules: DataFrame,
    catalog: DataFrame,
    zone: str = DEFAULT_ZONE,
    list_mode: str = "text",
    max_rule_broadcast_rows: int | None = RULE_BROADCAST_ROWS,
    max_catalog_broadcast_rows: int | None = CATALOG_BROADCAST_ROWS,
) -> DataFrame:
    """The activity table: one row per distinct (user, shop, local second, event type,
    catalogue row), plus one bare row per login, NULLs equal in the deduplication.

    Plan: the log is scanned twice (line items with payload, logins without), routing
    uses a broadcast rule table, the catalogue is broadcast when proven small, and the
    final distinct is the one required shuffle, with map-side partial aggregation. Each
    broadcast side is size-checked once here and shared by both branches.
    """
    return activity_with_repeats(
        log, rules, catalog, zone, list_mode, max_rule_broadcast_rows, max_catalog_broadcast_rows
    ).distinct()
