"""Every query of the library as a function of ``(spark, folder)``.

``folder`` holds the job's tables as Parquet: ``tracking_log.parquet`` (the tracker's
event log), ``site_families.parquet`` (which shops speak which payload dialect) and
``product_catalog.parquet`` (the shops' catalogue). Each function reads what it needs
and returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.json import payload_fields
from shoptrail.functions.lists import parse_list_json as json_list_tokens
from shoptrail.functions.lists import split_list_text as text_list_tokens
from shoptrail.functions.lists import strip_inner_commas as strip_commas
from shoptrail.functions.text import truncate_user_id as cut_user_id
from shoptrail.functions.text import url_last_segment as last_segment
from shoptrail.functions.time import date_text, pad_timestamp as padded_text, time_text
from shoptrail.functions.time import to_local_time as local_time_of
from shoptrail.operators import catalog as enrich
from shoptrail.operators.dedupe import dedupe_rows as distinct_rows
from shoptrail.operators.identity import resolve_user_id as resolve_ids
from shoptrail.operators.products import explode_products as explode_pairs
from shoptrail.operators.products import tokenise_products
from shoptrail.operators.routing import extract_family
from shoptrail.operators.routing import filter_site_event as filter_rows
from shoptrail.operators.routing import project_envelope as envelope
from shoptrail.operators.routing import route_events as routed_rows
from shoptrail.operators.rules import family_sites
from shoptrail.operators.rules import site_rule_table as rule_table
from shoptrail.plans import customers, quality, reports
from shoptrail.plans.activity import activity as activity_table
from shoptrail.plans.activity import activity_with_repeats
from shoptrail.plans.line_items import line_items as line_item_rows
from shoptrail.sources.catalog import read_catalog_parquet, read_site_families
from shoptrail.sources.tracking_log import read_tracking_log

#: The month the shipped configuration reads.
DEFAULT_MONTH = "201906"


def log_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_tracking_log(spark, f"{folder}/tracking_log.parquet")


def site_families_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_site_families(spark, f"{folder}/site_families.parquet")


def rules_of(spark: SparkSession, folder: str) -> DataFrame:
    return rule_table(site_families_of(spark, folder))


def raw_catalog_of(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/product_catalog.parquet")


def catalog_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_catalog_parquet(spark, f"{folder}/product_catalog.parquet")


# Sources ------------------------------------------------------------------------------

def scan_tracking_log(spark: SparkSession, folder: str) -> DataFrame:
    """The tracker log with its declared schema, every row as stored."""
    return log_of(spark, folder)


def table_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue load check: column count, row count and mean shop id."""
    return reports.table_summary(raw_catalog_of(spark, folder))


# Routing and payload fields -----------------------------------------------------------

def site_rule_table(spark: SparkSession, folder: str) -> DataFrame:
    """Routing rules: one per (family, shop, event type) with its payload keys."""
    return rules_of(spark, folder)


def filter_site_event(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows of the default family's shops with event type login, purchase or cart."""
    sites = family_sites(site_families_of(spark, folder), "default")
    return filter_rows(log_of(spark, folder), ["login", "purchase", "cart"], sites)


def project_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Shop id out of the envelope, plus device id, user id, timestamp and event type."""
    return envelope(log_of(spark, folder))


def route_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every event routed to each dialect family of its shop, with raw product text."""
    return routed_rows(log_of(spark, folder), rules_of(spark, folder))


def extract_default(spark: SparkSession, folder: str) -> DataFrame:
    """Routed events of the default dialect's shops."""
    return extract_family(log_of(spark, folder), rules_of(spark, folder), "default")


def extract_type1(spark: SparkSession, folder: str) -> DataFrame:
    """Routed events of the type1 dialect's shops."""
    return extract_family(log_of(spark, folder), rules_of(spark, folder), "type1")


def extract_type2(spark: SparkSession, folder: str) -> DataFrame:
    """Routed events of the type2 dialect's shops (view codes from product URLs)."""
    return extract_family(log_of(spark, folder), rules_of(spark, folder), "type2")


def extract_type3(spark: SparkSession, folder: str) -> DataFrame:
    """Routed events of the type3 dialect's shops."""
    return extract_family(log_of(spark, folder), rules_of(spark, folder), "type3")


def json_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The standard product code and name keys of every payload, as text."""
    log = log_of(spark, folder)
    return log.select("custom", payload_fields("custom", "productCode", "productName").alias("productCode", "productName"))


def url_last_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Product codes taken from the payload's product page URL."""
    urls = log_of(spark, folder).select(payload_fields("custom", "og:url").alias("url"))
    return urls.where(F.col("url").isNotNull()).select("url", last_segment("url").alias("code"))


# Time -----------------------------------------------------------------------------------

def pad_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Timestamps with ``.000`` inserted where whole seconds meet ``Z``."""
    log = log_of(spark, folder)
    return log.select("timestamp", padded_text("timestamp").alias("padded"))


def to_local_time(spark: SparkSession, folder: str) -> DataFrame:
    """Timestamps as Korean wall-clock time, truncated to the second."""
    log = log_of(spark, folder)
    return log.select("timestamp", local_time_of("timestamp").alias("local_time"))


def split_date_time(spark: SparkSession, folder: str) -> DataFrame:
    """Korean local date and time-of-day texts of every timestamp."""
    local = local_time_of("timestamp")
    return log_of(spark, folder).select(
        "timestamp", date_text(local).alias("transaction_date"), time_text(local).alias("transaction_time")
    )


# Product lists ----------------------------------------------------------------------------

def strip_inner_commas(spark: SparkSession, folder: str) -> DataFrame:
    """Routed product texts with inner commas removed (first text-mode step)."""
    routed = route_events(spark, folder)
    return routed.select(
        "productCode", "productName",
        strip_commas("productCode").alias("code_stripped"), strip_commas("productName").alias("name_stripped"),
    )


def split_list_text(spark: SparkSession, folder: str) -> DataFrame:
    """Comma-stripped product texts split into lists (second text-mode step)."""
    stripped = strip_inner_commas(spark, folder)
    return stripped.select(
        "code_stripped", "name_stripped",
        text_list_tokens("code_stripped").alias("codes"), text_list_tokens("name_stripped").alias("names"),
    )


def parse_list_json(spark: SparkSession, folder: str) -> DataFrame:
    """Routed product texts parsed as real JSON arrays, other text kept whole."""
    routed = route_events(spark, folder)
    return routed.select(
        "productCode", "productName",
        json_list_tokens("productCode").alias("codes"), json_list_tokens("productName").alias("names"),
    )


def explode_products(spark: SparkSession, folder: str) -> DataFrame:
    """Routed events with codes and names paired by position, one row per product."""
    return explode_pairs(tokenise_products(route_events(spark, folder), "text"))


# Line items and enrichment ----------------------------------------------------------------

def line_items(spark: SparkSession, folder: str) -> DataFrame:
    """One row per product of each routed event, Korean local date and time."""
    return line_item_rows(log_of(spark, folder), rules_of(spark, folder))


def line_items_json_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Line items with product lists parsed as real JSON arrays."""
    return line_item_rows(log_of(spark, folder), rules_of(spark, folder), list_mode="json")


def line_items_in_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Line items with local date and time in Los Angeles time."""
    return line_item_rows(log_of(spark, folder), rules_of(spark, folder), zone="America/Los_Angeles")


def resolve_user_id(spark: SparkSession, folder: str) -> DataFrame:
    """Line items identified by member id, else device id."""
    return resolve_ids(line_items(spark, folder))


def truncate_user_id(spark: SparkSession, folder: str) -> DataFrame:
    """Every log row's user id and its first 100 characters."""
    log = log_of(spark, folder)
    return log.select("userid", cut_user_id("userid").alias("user_id_100"))


def uppercase_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved line items with upper-case column names."""
    return enrich.uppercase_columns(resolve_user_id(spark, folder))


def login_rows(spark: SparkSession, folder: str) -> DataFrame:
    """A product-less activity row per login line item."""
    return enrich.login_rows(resolve_user_id(spark, folder))


def join_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Line items matched to catalogue rows on shop id and product code."""
    return enrich.join_catalog(uppercase_columns(spark, folder), catalog_of(spark, folder))


def project_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue-matched line items as the sixteen activity columns."""
    return enrich.project_activity(join_catalog(spark, folder))


def enrich_with_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched line items plus bare login rows, user ids cut, before deduplication."""
    return enrich.enrich_with_logins(resolve_user_id(spark, folder), catalog_of(spark, folder))


def dedupe_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One copy of each distinct tracker log row."""
    return distinct_rows(log_of(spark, folder))


# Activity ---------------------------------------------------------------------------------

def activity(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplicated, catalogue-enriched activity table."""
    return activity_table(log_of(spark, folder), rules_of(spark, folder), catalog_of(spark, folder))


def activity_json_lists(spark: SparkSession, folder: str) -> DataFrame:
    """The activity table with product lists parsed as real JSON arrays."""
    return activity_table(log_of(spark, folder), rules_of(spark, folder), catalog_of(spark, folder), list_mode="json")


def activity_month(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """The activity table of one delivery month folder of the log."""
    log = read_tracking_log(spark, f"{folder}/tracking_log.parquet", month=month)
    return activity_table(log, rules_of(spark, folder), catalog_of(spark, folder))


def site_purchases_local_time(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogued products each user bought on shop 154992, with Korean local time."""
    return reports.site_purchases(activity(spark, folder), "154992")


def enriched_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Activity rows of logins that named a catalogued product."""
    return reports.enriched_logins(activity(spark, folder))


def activity_counts_by_site_type(spark: SparkSession, folder: str) -> DataFrame:
    """Activity rows and distinct users per shop and event type."""
    return reports.activity_counts_by_site_type(activity(spark, folder))


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users per shop and Korean local date."""
    return reports.daily_active_users(activity(spark, folder))


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per shop and Korean local date."""
    rows = activity_with_repeats(log_of(spark, folder), rules_of(spark, folder), raw_catalog_of(spark, folder))
    return reports.approx_daily_active_users(rows)


def top_items_per_site(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop, the ten items bought by the most distinct users."""
    return reports.top_items_per_site(activity(spark, folder))


def category_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Matched activity per cross-shop top category and Korean local date."""
    return reports.category_daily_activity(activity(spark, folder))


def cross_shop_products(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-shop product ids bought in more than one shop."""
    return reports.cross_shop_products(activity(spark, folder))


# Line-item and input reports --------------------------------------------------------------

def identity_fallback_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop, line items identified by member id, device id or nothing."""
    return reports.identity_fallback_by_site(line_items(spark, folder))


def long_user_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved user ids longer than 100 characters."""
    return reports.long_user_ids(resolve_user_id(spark, folder))


def list_length_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Routed events whose code and name lists differ in length."""
    return reports.list_length_mismatch(route_events(spark, folder))


def tokeniser_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """How often text-edited product lists differ from JSON parsing."""
    return reports.tokeniser_disagreement(route_events(spark, folder))


def unmatched_product_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Product codes events send that the catalogue lacks for that shop."""
    return reports.unmatched_product_codes(line_items(spark, folder), raw_catalog_of(spark, folder))


def catalog_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop and event type, coded and catalogue-matched line items."""
    return reports.catalog_match_rate(line_items(spark, folder), raw_catalog_of(spark, folder))


def site_family_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Shop ids listed more than once in the configuration."""
    return reports.site_family_overlaps(site_families_of(spark, folder))


def late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per delivery month folder and UTC event month."""
    return reports.late_event_report(log_of(spark, folder))


def repeated_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Redelivered rows per shop id and event type."""
    return reports.repeated_event_report(log_of(spark, folder))


def unrouted_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events no family routes, per shop id text and event type."""
    return reports.unrouted_event_counts(log_of(spark, folder), rules_of(spark, folder))


def duplicate_catalog_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue keys held by more than one row."""
    return reports.duplicate_catalog_keys(raw_catalog_of(spark, folder))


def timestamp_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Routed events whose timestamp cannot be read."""
    return quality.timestamp_quarantine(log_of(spark, folder), rules_of(spark, folder))


def payload_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Routed events whose payload is not one well-formed JSON object."""
    return quality.payload_quarantine(log_of(spark, folder), rules_of(spark, folder))


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of each user to each shop in Korean local time, split by half an hour without events."""
    return reports.user_sessions(activity(spark, folder))


def repeated_activity(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the activity table before repeats are dropped, for results that repeats do not change."""
    return activity_with_repeats(log_of(spark, folder), rules_of(spark, folder), catalog_of(spark, folder))


def customer_identities(spark: SparkSession, folder: str) -> DataFrame:
    """The person behind every shop membership and device."""
    return customers.customer_identities(log_of(spark, folder))


def conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop and category, how many viewed items are put in the cart and bought."""
    return customers.conversion_funnel(repeated_activity(spark, folder))


def abandoned_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Items that users put in the cart and did not buy afterwards."""
    return customers.abandoned_carts(repeated_activity(spark, folder))


def items_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of items bought in one order, and how much more often than chance."""
    return customers.items_bought_together(repeated_activity(spark, folder))
