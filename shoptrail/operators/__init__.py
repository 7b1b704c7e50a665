"""DataFrame-to-DataFrame steps of the clickstream job."""

from shoptrail.operators.broadcast import checked_broadcast
from shoptrail.operators.catalog import (
    catalog_as_text,
    enrich_with_logins,
    join_catalog,
    login_rows,
    project_activity,
    uppercase_columns,
)
from shoptrail.operators.dedupe import dedupe_rows
from shoptrail.operators.identity import resolve_user_id
from shoptrail.operators.products import explode_products, tokenise_products
from shoptrail.operators.routing import (
    extract_family,
    filter_site_event,
    project_envelope,
    route_events,
    routed_envelopes,
    routed_payloads,
)
from shoptrail.operators.rules import dialect_rules, site_rule_table

__all__ = [
    "catalog_as_text",
    "checked_broadcast",
    "dedupe_rows",
    "dialect_rules",
    "enrich_with_logins",
    "explode_products",
    "extract_family",
    "filter_site_event",
    "join_catalog",
    "login_rows",
    "project_activity",
    "project_envelope",
    "resolve_user_id",
    "route_events",
    "routed_envelopes",
    "routed_payloads",
    "site_rule_table",
    "tokenise_products",
    "uppercase_columns",
]
