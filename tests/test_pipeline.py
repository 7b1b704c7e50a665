"""Routing, line items and activity on small hand-built rows, including odd ones."""

from pyspark.sql import functions as F

from shoptrail.operators import (
    enrich_with_logins,
    explode_products,
    login_rows,
    resolve_user_id,
    route_events,
    site_rule_table,
    tokenise_products,
)
from shoptrail.plans.activity import activity
from shoptrail.plans.line_items import line_items
from shoptrail.plans.reports import repeated_event_report, user_sessions
from shoptrail.schema import ACTIVITY_SCHEMA
from tests.helpers import catalog_frame, event, families_frame, log_frame, rows_of

SHIPPED_SITES = [("default", 154992), ("type1", -48), ("type2", 155138), ("type3", 4550)]


def test_list_payloads_and_keys_of_another_dialect(spark):
    bag = {"goodsCode": ["BAG-7", "STRAP-2", "TAG-5"], "goodsName": ["canvas bag", "strap", "name tag"]}
    log = log_frame(spark, [
        event("-48", "purchase", bag, userid="ana", timestamp="2019-06-11T15:30:00.000Z"),
        event("4550", "purchase", bag, userid="ben", timestamp="2019-06-11T15:30:00.000Z"),  # this shop's keys differ
        event("155138", "purchase", {"coupon": "spring"}, userid="cho", timestamp="2019-06-11T14:59:59.000Z"),
    ])
    rules = site_rule_table(families_frame(spark, SHIPPED_SITES))
    got = rows_of(line_items(log, rules), "userid", "transaction_date", "transaction_time", "productCode", "productName")
    assert got == sorted([
        ("ana", "2019-06-12", "00:30:00", "BAG-7", "canvas bag"),
        ("ana", "2019-06-12", "00:30:00", "STRAP-2", "strap"),
        ("ana", "2019-06-12", "00:30:00", "TAG-5", "name tag"),
        ("ben", "2019-06-12", "00:30:00", None, None),
        ("cho", "2019-06-11", "23:59:59", None, None),
    ], key=repr)


def test_routing_matches_exact_ids_and_types(spark):
    std = {"productCode": "A", "productName": "a"}
    log = log_frame(spark, [
        event("999", "cart", std),            # unlisted shop
        event("154992", "error", std),        # unrouted event type
        event("154992", "LOGIN", std),        # other casing
        event("abc", "cart", std),            # non-numeric id
        event("04550", "cart", std),          # padded id
        event(" 4550", "cart", std),          # leading space
        event(None, "cart", std),             # NULL id
        event(None, "cart", std, info_null=True),
        event("7", "cart", std),              # listed in two families
        event("8", "cart", std),              # listed twice in one family
    ])
    rules = site_rule_table(families_frame(spark, SHIPPED_SITES + [("default", 7), ("type3", 7), ("type1", 8), ("type1", 8)]))
    got = rows_of(route_events(log, rules), "siteseq", "productCode")
    assert got == [("7", "A"), ("7", "A"), ("8", None)]


def test_dialect_keys_and_url_codes(spark):
    log = log_frame(spark, [
        event("154992", "view", {"rb:itemId": "V1", "rb:itemName": "v1"}),
        event("-48", "cart", {"goodsCode": "C1", "name": "c1"}),
        event("-48", "view", {"tas:productCode": 5, "og:title": "t"}),
        event("155138", "view", {"og:url": "h://a/b/c", "og:title": "x"}),
        event("155138", "view", {"og:url": "h://a/b/", "og:title": "y"}),
        event("155138", "view", {"og:url": "h://a/b?x=1", "og:title": "z"}),
        event("4550", "view", {"tas:productCode": "T1", "Title": "tt"}),
        event("4550", "purchase", "{not json"),
        event("4550", "cart", None),
    ])
    rules = site_rule_table(families_frame(spark, SHIPPED_SITES))
    got = rows_of(route_events(log, rules), "siteseq", "logtype", "productCode", "productName")
    assert got == sorted([
        ("154992", "view", "V1", "v1"), ("-48", "cart", "C1", "c1"), ("-48", "view", "5", "t"),
        ("155138", "view", "c", "x"), ("155138", "view", "", "y"), ("155138", "view", "b?x=1", "z"),
        ("4550", "view", "T1", "tt"), ("4550", "purchase", None, None), ("4550", "cart", None, None),
    ], key=repr)


def test_pairing_pads_the_shorter_list(spark):
    df = spark.createDataFrame(
        [("r1", '["A","B"]', '["x"]'), ("r2", '["A"]', None), ("r3", None, None), ("r4", "[]", "[]")],
        "id string, productCode string, productName string",
    )
    text = rows_of(explode_products(tokenise_products(df, "text")))
    assert text == sorted([("r1", "A", "x"), ("r1", "B", None), ("r2", None, None), ("r3", None, None),
                           ("r4", "", "")], key=repr)
    json_mode = rows_of(explode_products(tokenise_products(df, "json")))
    assert ("r4", None, None) in json_mode and len(json_mode) == 5


def test_identity_fallback(spark):
    items = spark.createDataFrame(
        [("m1", "1", None), ("m2", "1", ""), (None, "1", None), ("m4", "1", "u4")],
        "maid string, siteseq string, userid string",
    ).withColumns({c: F.lit(None).cast("string") for c in
                   ["transaction_date", "transaction_time", "logtype", "productCode", "productName"]})
    assert sorted(r["userid"] for r in resolve_user_id(items).collect() if r["userid"] is not None) == ["", "m1", "u4"]
    assert resolve_user_id(items).count() == 4


def test_activity_cases(spark):
    long_a = "u" * 100 + "A"
    long_b = "u" * 100 + "B"
    rows = [
        event("4550", "purchase", {"productCode": "P1", "productName": "ignored"}, userid="buyer"),
        event("4550", "purchase", {"productCode": "P1", "productName": "x"}, userid="buyer",
              timestamp="2019-06-01T01:43:09.999Z"),                      # same second: merges
        event("4550", "purchase", {"productCode": "P9", "productName": "x"}, userid="other"),  # catalogued elsewhere
        event("4550", "purchase", {"productCode": "DUP", "productName": "x"}, userid="dup"),
        event("4550", "login", {}, userid="plain"),
        event("4550", "login", {"productCode": "P1", "productName": "x"}, userid="named"),
        event("4550", "cart", {"productCode": "P1", "productName": "x"}, userid=long_a),
        event("4550", "cart", {"productCode": "P1", "productName": "x"}, userid=long_b),
        event("4550", "cart", {"productCode": "P1"}, userid="noname"),    # code without name: lost
    ]
    log = log_frame(spark, rows)
    rules = site_rule_table(families_frame(spark, SHIPPED_SITES))
    catalog = catalog_frame(spark, [(4550, "P1", "Name1"), (154992, "P9", "Other shop"),
                                    (4550, "DUP", "first"), (4550, "DUP", "second")])
    got = rows_of(activity(log, rules, catalog), "USER_ID", "LOG_TYPE", "ITEM_CODE", "ITEM_NAME")
    assert got == sorted([
        ("buyer", "purchase", "P1", "Name1"),
        ("dup", "purchase", "DUP", "first"),
        ("dup", "purchase", "DUP", "second"),
        ("plain", "login", None, None),
        ("named", "login", "P1", "Name1"),
        ("named", "login", None, None),
        ("u" * 100, "cart", "P1", "Name1"),
    ], key=repr)


def test_enrich_with_logins_keeps_every_bare_row(spark):
    log = log_frame(spark, [event("4550", "login", {"productCode": '["P1","P2"]', "productName": '["a","b"]'})])
    rules = site_rule_table(families_frame(spark, SHIPPED_SITES))
    resolved = resolve_user_id(line_items(log, rules))
    assert login_rows(resolved).count() == 2
    catalog = catalog_frame(spark, [(4550, "P1", "Name1")])
    both = enrich_with_logins(resolved, catalog)
    assert rows_of(both, "LOG_TYPE", "ITEM_CODE") == sorted([("login", "P1"), ("login", None), ("login", None)], key=repr)


def test_sessions_split_by_gaps_only(spark):
    rows = [(u, "1", d, t, kind) + (None,) * 11 for u, d, t, kind in [
        ("a", "2019-06-01", "10:00:00", "view"), ("a", "2019-06-01", "10:29:59", "view"), ("a", "2019-06-01", "10:59:59", "view"),
        ("b", "2019-06-01", "23:50:00", "view"), ("b", "2019-06-02", "00:10:00", "cart"), ("b", "2019-06-02", "00:10:00", "view"),
        ("", "2019-06-01", "00:00:00", "login"), (None, "2019-06-01", "00:00:00", "login"), ("c", None, None, "login"),
    ]]
    got = user_sessions(spark.createDataFrame(rows + rows[:2], ACTIVITY_SCHEMA))
    assert rows_of(got) == sorted([
        ("a", "1", "2019-06-01 10:00:00", "2019-06-01 10:29:59", 2), ("a", "1", "2019-06-01 10:59:59", "2019-06-01 10:59:59", 1),
        ("b", "1", "2019-06-01 23:50:00", "2019-06-02 00:10:00", 3), ("", "1", "2019-06-01 00:00:00", "2019-06-01 00:00:00", 1),
    ], key=repr)


def test_repeated_events_are_counted_exactly(spark):
    one = event("4550", "cart", {"productCode": "A"})
    log = log_frame(spark, [one, one, one, event("4550", "cart", {"productCode": "B"}), event("7", "view", None), event(None, None, None), event(None, None, None)])
    assert rows_of(repeated_event_report(log)) == sorted([("4550", "cart", 4, 2), (None, None, 2, 1)], key=repr)
