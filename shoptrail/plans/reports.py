"""Reports over the activity table, the line items and the raw inputs.

Every report is a grouped aggregate planned with map-side partial aggregation, so a hot
shop, device or user is pre-reduced inside each task before anything is shuffled, and
distinct counts are planned as two-stage aggregates keyed by (group, value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.lists import parse_list_json, text_tokens
from shoptrail.functions.text import USER_ID_LENGTH, truncate_user_id
from shoptrail.functions.time import month_text, to_local_time
from shoptrail.operators.broadcast import CATALOG_BROADCAST_ROWS, checked_broadcast
from shoptrail.operators.catalog import catalog_as_text
from shoptrail.schema import TRACKING_LOG_SCHEMA


def activity_counts_by_site_type(activity: DataFrame) -> DataFrame:
    """Per (shop, event type): activity rows and distinct non-NULL users."""
    return activity.groupBy("SHOPPING_ID", "LOG_TYPE").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("USER_ID").alias("n_users"),
    )


def daily_active_users(activity: DataFrame) -> DataFrame:
    """Distinct non-NULL users per (shop, local date); a NULL date is its own group."""
    return activity.groupBy("SHOPPING_ID", "TRANSACTION_DATE").agg(
        F.countDistinct("USER_ID").alias("n_users")
    )


#: Relative standard deviation asked of the distinct-count sketch. About 1% error per
#: group keeps nearly every group within 5% and all within 15%; small groups are exact.
APPROX_USERS_RSD = 0.01


def approx_daily_active_users(activity: DataFrame, rsd: float = APPROX_USERS_RSD) -> DataFrame:
    """Estimated distinct users per (shop, local date) with a HyperLogLog++ sketch of
    fixed size per group, merged across tasks, instead of an exact distinct set."""
    return activity.groupBy("SHOPPING_ID", "TRANSACTION_DATE").agg(
        F.approx_count_distinct("USER_ID", rsd).cast("bigint").alias("n_users_est")
    )


def site_purchases(activity: DataFrame, shop_id: str = "154992") -> DataFrame:
    """Which catalogued products each user bought on one shop, and when (local time).

    The event-type filter travels through the deduplication, the join and the routing down
    to the Parquet scan of the log."""
    return (
        activity.where((F.col("SHOPPING_ID") == shop_id) & (F.col("LOG_TYPE") == "purchase"))
        .select("USER_ID", "TRANSACTION_DATE", "TRANSACTION_TIME", "INTG_ID", "ITEM_CODE", "ITEM_NAME")
        .distinct()
    )


def enriched_logins(activity: DataFrame) -> DataFrame:
    """Activity rows of logins that named a catalogued product."""
    return activity.where((F.col("LOG_TYPE") == "login") & F.col("ITEM_CODE").isNotNull())


#: Items per shop in the top-items report.
TOP_ITEMS = 10


def top_items_per_site(activity: DataFrame, k: int = TOP_ITEMS) -> DataFrame:
    """Per shop, the ``k`` items bought by the most distinct users; ties go to the smaller
    item code in binary order.

    The ranking window is limited to ``rank <= k``, which Spark plans as a per-task
    group limit before the shuffle, so a shop with many items sends only ``k`` rows per
    task to the final ranking.
    """
    buyers = (
        activity.where((F.col("LOG_TYPE") == "purchase") & F.col("ITEM_CODE").isNotNull())
        .groupBy("SHOPPING_ID", "ITEM_CODE")
        .agg(F.countDistinct("USER_ID").alias("n_buyers"))
    )
    w = Window.partitionBy("SHOPPING_ID").orderBy(F.col("n_buyers").desc(), F.col("ITEM_CODE").asc())
    ranked = buyers.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("SHOPPING_ID", F.col("rank").cast("int"), "ITEM_CODE", "n_buyers")


def category_daily_activity(activity: DataFrame) -> DataFrame:
    """Catalogue-matched activity per cross-shop top category and local date: rows,
    distinct users and distinct shops, so shops can be compared on one taxonomy."""
    matched = activity.where(F.col("ITEM_CODE").isNotNull())
    return matched.groupBy("INTG_CAT1", "TRANSACTION_DATE").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("USER_ID").alias("n_users"),
        F.countDistinct("SHOPPING_ID").alias("n_shops"),
    )


def cross_shop_products(activity: DataFrame) -> DataFrame:
    """Cross-shop product ids bought in more than one shop, with the shops (sorted) and
    distinct buyers. The shop set per product is bounded by the configured shops."""
    bought = activity.where((F.col("LOG_TYPE") == "purchase") & F.col("INTG_ID").isNotNull())
    return (
        bought.groupBy("INTG_ID")
        .agg(
            F.sort_array(F.collect_set("SHOPPING_ID")).alias("shops"),
            F.countDistinct("USER_ID").alias("n_buyers"),
        )
        .withColumn("n_shops", F.size("shops").cast("bigint"))
        .where(F.col("n_shops") > 1)
        .select("INTG_ID", "shops", "n_shops", "n_buyers")
    )


def identity_fallback_by_site(items: DataFrame) -> DataFrame:
    """Per shop: line items, those identified by device id, by nothing, or by an empty
    member id (which is kept, not replaced)."""
    uid_null = F.col("userid").isNull()
    return items.groupBy("siteseq").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count(F.when(uid_null & F.col("maid").isNotNull(), 1)).alias("n_by_maid"),
        F.count(F.when(uid_null & F.col("maid").isNull(), 1)).alias("n_no_identity"),
        F.count(F.when(F.col("userid") == "", 1)).alias("n_empty_userid"),
    )


def long_user_ids(resolved: DataFrame, length: int = USER_ID_LENGTH) -> DataFrame:
    """Resolved user ids longer than ``length`` code points, with their cut form, their
    line items and how many such ids share the cut form."""
    per_id = (
        resolved.where(F.char_length("userid") > length)
        .groupBy("userid")
        .agg(F.count(F.lit(1)).alias("n_items"))
        .withColumn("user_id_100", truncate_user_id("userid", length))
    )
    sharing = Window.partitionBy("user_id_100")
    return per_id.select(
        "userid", "user_id_100", "n_items", F.count(F.lit(1)).over(sharing).alias("n_sharing")
    )


def list_length_mismatch(routed: DataFrame) -> DataFrame:
    """Routed events whose text-mode code and name lists differ in length, or where
    exactly one of them is NULL."""
    n_codes = F.array_size(text_tokens("productCode"))
    n_names = F.array_size(text_tokens("productName"))
    sized = routed.select(
        "maid", "siteseq", "logtype", "timestamp",
        n_codes.cast("int").alias("n_codes"), n_names.cast("int").alias("n_names"),
    )
    return sized.where(~F.col("n_codes").eqNullSafe(F.col("n_names")))


def tokeniser_disagreement(routed: DataFrame) -> DataFrame:
    """Per (shop, event type, field): routed rows whose text-mode token list differs from
    the JSON-mode one (NULL lists and NULL elements compare equal)."""
    flags = routed.select(
        "siteseq", "logtype",
        F.array(
            F.struct(F.lit("code").alias("field"),
                     (~text_tokens("productCode").eqNullSafe(parse_list_json("productCode"))).alias("differs")),
            F.struct(F.lit("name").alias("field"),
                     (~text_tokens("productName").eqNullSafe(parse_list_json("productName"))).alias("differs")),
        ).alias("fields"),
    )
    per_field = flags.select("siteseq", "logtype", F.inline("fields")).where("differs")
    return per_field.groupBy("siteseq", "logtype", "field").agg(F.count(F.lit(1)).alias("n_rows"))


def site_family_overlaps(site_families: DataFrame) -> DataFrame:
    """Shop ids with more than one configuration entry, with the families listing them."""
    return (
        site_families.groupBy("siteseq")
        .agg(
            F.sort_array(F.collect_set("family")).alias("families"),
            F.count(F.lit(1)).alias("n_entries"),
        )
        .where(F.col("n_entries") > 1)
    )


def late_event_report(log: DataFrame) -> DataFrame:
    """Rows per (delivery month folder, UTC month of the event); unreadable times give a
    NULL event month."""
    event_month = month_text(to_local_time("timestamp", "UTC"))
    return (
        log.select("yyyymm", event_month.alias("event_month"))
        .groupBy("yyyymm", "event_month")
        .agg(F.count(F.lit(1)).alias("n_events"))
    )


def repeated_event_report(log: DataFrame) -> DataFrame:
    """Per (shop id text, event type) holding a repeated row: all rows against distinct
    rows over all eight columns, compared exactly.

    Only hashes of rows are shuffled at first; whole rows are compared where a hash
    repeats."""
    cols = TRACKING_LOG_SCHEMA.fieldNames()
    group = [F.col("info.siteseq").alias("siteseq"), F.col("logtype").alias("logtype")]
    digest = F.xxhash64(*cols)
    twice = log.groupBy(digest.alias("_digest")).count().where(F.col("count") > 1).select("_digest")
    copies = log.withColumn("_digest", digest).join(twice, "_digest", "left_semi").groupBy(*cols).count()
    repeated = copies.groupBy(*group).agg(F.sum(F.col("count") - 1).alias("_repeats")).where("_repeats > 0")
    repeated = repeated.withColumnsRenamed({"siteseq": "_site", "logtype": "_type"})
    totals = log.groupBy(*group).agg(F.count(F.lit(1)).alias("n_rows"))
    same = F.col("siteseq").eqNullSafe(F.col("_site")) & F.col("logtype").eqNullSafe(F.col("_type"))
    return totals.join(repeated, same).select("siteseq", "logtype", "n_rows", (F.col("n_rows") - F.col("_repeats")).alias("n_distinct_rows"))


def unrouted_event_counts(log: DataFrame, rules: DataFrame, max_broadcast_rows: int | None = 100_000) -> DataFrame:
    """Log rows that no family routes, counted per (shop id text, event type)."""
    keys = checked_broadcast(
        rules.select(F.col("siteseq").alias("_site"), F.col("logtype").alias("_type")).distinct(),
        max_broadcast_rows,
    )
    cond = (log["info"]["siteseq"] == keys["_site"]) & (log["logtype"] == keys["_type"])
    unrouted = log.join(keys, cond, "left_anti")
    return unrouted.groupBy(F.col("info.siteseq").alias("siteseq"), "logtype").agg(
        F.count(F.lit(1)).alias("n_events")
    )


def duplicate_catalog_keys(catalog: DataFrame) -> DataFrame:
    """Catalogue keys held by two or more rows, with their distinct non-NULL names."""
    return (
        catalog.groupBy("SHOPPING_ID", "ITEM_CODE")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("ITEM_NAME").alias("n_names"))
        .where(F.col("n_rows") >= 2)
    )


def _catalog_keys(catalog: DataFrame, max_broadcast_rows: int | None) -> DataFrame:
    keys = catalog_as_text(catalog).select(
        F.col("SHOPPING_ID").alias("_shop"), F.col("ITEM_CODE").alias("_code")
    ).distinct()
    return checked_broadcast(keys, max_broadcast_rows)


def unmatched_product_codes(
    items: DataFrame, catalog: DataFrame, max_broadcast_rows: int | None = CATALOG_BROADCAST_ROWS
) -> DataFrame:
    """Product codes sent by events but missing from the catalogue for that shop.

    Line items are first counted per (shop, event type, code), so the anti join sees each
    code once per group instead of once per event."""
    counted = (
        items.where(F.col("productCode").isNotNull())
        .groupBy("siteseq", "logtype", "productCode")
        .agg(F.count(F.lit(1)).alias("n_items"))
    )
    keys = _catalog_keys(catalog, max_broadcast_rows)
    cond = (counted["siteseq"] == keys["_shop"]) & (counted["productCode"] == keys["_code"])
    return counted.join(keys, cond, "left_anti")


def catalog_match_rate(
    items: DataFrame, catalog: DataFrame, max_broadcast_rows: int | None = CATALOG_BROADCAST_ROWS
) -> DataFrame:
    """Per (shop, event type): line items, those with a code, those with a catalogue row
    (counted once however many rows match) and the matched share."""
    counted = items.groupBy("siteseq", "logtype", "productCode").agg(F.count(F.lit(1)).alias("_n"))
    keys = _catalog_keys(catalog, max_broadcast_rows)
    cond = (counted["siteseq"] == keys["_shop"]) & (counted["productCode"] == keys["_code"])
    flagged = counted.join(keys, cond, "left").select(
        "siteseq", "logtype", "productCode", "_n", F.col("_code").isNotNull().alias("_matched")
    )
    return (
        flagged.groupBy("siteseq", "logtype")
        .agg(
            F.sum("_n").alias("n_items"),
            F.coalesce(F.sum(F.when(F.col("productCode").isNotNull(), F.col("_n"))), F.lit(0)).alias("n_coded"),
            F.coalesce(F.sum(F.when(F.col("_matched"), F.col("_n"))), F.lit(0)).alias("n_matched"),
        )
        .withColumn("match_share", (F.col("n_matched") / F.col("n_items")).cast("double"))
        .select(
            "siteseq", "logtype", F.col("n_items").cast("bigint"), F.col("n_coded").cast("bigint"),
            F.col("n_matched").cast("bigint"), "match_share",
        )
    )


def table_summary(catalog: DataFrame) -> DataFrame:
    """Load check on the catalogue: column count, row count and mean shop id."""
    return catalog.agg(
        F.lit(len(catalog.columns)).cast("int").alias("n_columns"),
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.col("SHOPPING_ID").cast("double")).alias("mean_shopping_id"),
    )


#: Seconds without activity that end a session.
SESSION_GAP = 1800


def user_sessions(activity: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Visits of each user to each shop, split where ``gap`` seconds or more pass without an event.

    Sessions are first formed within each day, then joined across midnight where the gap is
    shorter, so that one task holds a day of a busy device and not all its history."""
    # seconds of local time, whatever zone the session has
    clock = [F.substring("TRANSACTION_TIME", i, 2).cast("long") for i in (1, 4, 7)]
    at = F.unix_date(F.to_date("TRANSACTION_DATE")).cast("long") * 86400 + clock[0] * 3600 + clock[1] * 60 + clock[2]
    user = ["USER_ID", "SHOPPING_ID"]
    events = (
        activity.where(F.col("USER_ID").isNotNull() & F.col("TRANSACTION_DATE").isNotNull())
        .select(*user, "TRANSACTION_DATE", "LOG_TYPE", at.alias("at"), F.concat_ws(" ", "TRANSACTION_DATE", "TRANSACTION_TIME").alias("text"))
        .distinct()
    )

    def number(rows: DataFrame, window, start: str, end: str) -> DataFrame:
        """Number the runs of rows whose start follows the end before it within the gap."""
        begins = F.coalesce(F.col(start) - F.lag(end).over(window) >= gap, F.lit(True))
        return rows.withColumn("begins", begins.cast("int")).withColumn("session", F.sum("begins").over(window))

    in_day = Window.partitionBy(*user, "TRANSACTION_DATE").orderBy("at")
    parts = number(events, in_day, "at", "at").groupBy(*user, "TRANSACTION_DATE", "session").agg(
        F.min("at").alias("start"), F.max("at").alias("end"), F.min("text").alias("first"), F.max("text").alias("last"), F.count(F.lit(1)).alias("n")
    )
    sessions = number(parts.drop("session"), Window.partitionBy(*user).orderBy("start"), "start", "end")
    return sessions.groupBy(*user, "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("n_events")
    ).drop("session")
