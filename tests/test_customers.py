"""Identities, funnels, carts and baskets on hand-made rows."""

import pytest

from shoptrail.plans.customers import abandoned_carts, conversion_funnel, customer_identities, items_bought_together
from tests.helpers import event, log_frame, rows_of

ACTIVITY = "USER_ID string, SHOPPING_ID string, TRANSACTION_DATE string, TRANSACTION_TIME string, LOG_TYPE string, ITEM_CODE string, INTG_CAT1 string"


def activity(spark, *rows):
    """Rows of (user, second, event type, item), all on one shop and day."""
    full = [(user, "7", "2019-06-01", f"10:00:{second:02d}", kind, item, "c") for user, second, kind, item in rows]
    return spark.createDataFrame(full, ACTIVITY)


def test_a_long_chain_of_devices_is_one_person(spark):
    links = [event("1" if i % 2 else "2", "view", {}, userid=f"u{i // 2}", maid=f"m{(i + 1) // 2:03d}") for i in range(60)]
    # on one shop each, so that only neighbours share a member
    links += [event("9", "view", {}, userid=f"v{i}", maid=f"m{i + d:03d}") for i in range(30) for d in (0, 1)]
    got = customer_identities(log_frame(spark, links + links[:5])).collect()
    assert {r["person"] for r in got} == {"m000"} and len(got) == len({(r["kind"], r["siteseq"], r["id"]) for r in got})


def test_shared_hidden_and_lone_devices(spark):
    rows = [event("1", "view", {}, userid=f"u{i}", maid="kiosk") for i in range(4)]
    rows += [event("1", "view", {}, userid="u0", maid="own"), event("2", "view", {}, userid="u0", maid=None)]
    rows += [event("1", "view", {}, userid="", maid="alone"), event(None, "view", {}, userid="u9", maid="alone")]
    rows += [event("1", "view", {}, userid="u1", maid="00000000-0000-0000-0000-000000000000"), event("1", "view", {}, userid="u1", maid="")]
    got = rows_of(customer_identities(log_frame(spark, rows), max_userids=3), "kind", "siteseq", "id", "person")
    expected = [("device", None, "alone", "alone"), ("device", None, "kiosk", None), ("device", None, "own", "own"), ("member", "1", "u0", "own")]
    assert got == sorted(expected + [("member", "1", f"u{i}", None) for i in (1, 2, 3)] + [("member", "2", "u0", None)], key=repr)
    # a fourth user id is allowed by a higher bound, and then the device joins them all
    got = customer_identities(log_frame(spark, rows), max_userids=4).where("siteseq = '1'").collect()
    assert {r["person"] for r in got} == {"kiosk"}


def test_funnel_needs_the_steps_in_order(spark):
    rows = activity(
        spark,
        ("a", 1, "view", "x"), ("a", 1, "cart", "x"), ("a", 1, "purchase", "x"),  # equal seconds count
        ("b", 5, "view", "x"), ("b", 2, "cart", "x"), ("b", 9, "purchase", "x"),  # cart before the view
        ("c", 1, "view", "x"), ("c", 5, "cart", "x"), ("c", 3, "purchase", "x"),  # bought before the cart
        ("d", 1, "cart", "x"), ("d", 2, "view", "x"), ("d", 3, "cart", "x"), ("d", 4, "purchase", "x"), ("d", 4, "purchase", "x"),
        ("e", 1, "view", "x"), (None, 1, "view", "x"), ("e", 1, "view", None),
    )
    assert rows_of(conversion_funnel(rows), "n_viewed", "n_carted", "n_bought") == [(5, 3, 2)]
    assert rows_of(conversion_funnel(rows.where("LOG_TYPE = 'purchase'")), "n_viewed", "n_carted", "n_bought") == [(0, 0, 0)]


def test_carts_are_abandoned_until_the_item_is_bought_again(spark):
    rows = activity(
        spark,
        ("a", 1, "cart", "x"), ("a", 2, "purchase", "x"), ("a", 3, "cart", "x"),
        ("b", 1, "cart", "x"), ("b", 1, "purchase", "x"), ("c", 1, "cart", "y"), ("c", 4, "cart", "y"), ("c", 5, "purchase", "x"),
    )
    got = rows_of(abandoned_carts(rows), "USER_ID", "ITEM_CODE", "last_cart")
    assert got == [("a", "x", "2019-06-01 10:00:03"), ("c", "y", "2019-06-01 10:00:04")]


def test_pairs_of_items_and_their_lift(spark):
    rows = [("a", 1, "purchase", i) for i in ("x", "y", "z", "x")] + [("a", 2, "purchase", "x"), ("b", 1, "purchase", "x"), ("b", 1, "purchase", "y")]
    got = rows_of(items_bought_together(activity(spark, *rows, ("b", 1, "cart", "z"))), "item_a", "item_b", "n_orders", "n_orders_a", "n_orders_b", "lift")
    assert got == [("x", "y", 2, 3, 2, pytest.approx(1.0)), ("x", "z", 1, 3, 1, pytest.approx(1.0)), ("y", "z", 1, 2, 1, pytest.approx(1.5))]


def test_only_well_formed_payloads_are_read(spark):
    from shoptrail.functions.json import payload_fields

    payloads = ["{'productCode':'A'}", '{"productCode":"A\tB"}', '{"productCode":"A"', '[{"productCode":"A"}]', '{"productCode":"A"} x', '{"productCode":"A","productCode":null}']
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, custom string")
    got = rows.select("i", payload_fields("custom", "productCode").alias("code")).orderBy("i").collect()
    assert [r["code"] for r in got] == [None, None, None, None, "A", "A"]
