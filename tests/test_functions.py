"""Column expressions on hand-traced cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoptrail.functions import (
    date_text,
    pad_timestamp,
    parse_list_json,
    split_list_text,
    strip_inner_commas,
    time_text,
    to_local_time,
    truncate_user_id,
    url_last_segment,
)
from shoptrail.functions.json import is_json_object, payload_fields
from shoptrail.functions.lists import text_tokens

# (input text, text-mode tokens, JSON-mode tokens)
LIST_CASES = [
    ("A", ["A"], ["A"]),
    ('["A","B"]', ["A", "B"], ["A", "B"]),
    ("A,B", ["B"], ["A,B"]),
    ("red, large", ["re large"], ["red, large"]),
    ('["1,000 ml","B"]', ["000 ml", "B"], ["1,000 ml", "B"]),
    ("[101,102]", ["10102"], ["101", "102"]),
    ('["A",null]', ["Aull"], ["A", None]),
    ('["12\\" pan"]', ["12\\ pan"], ['12" pan']),
    ("[SALE] cap", ["SALE] cap"], ["[SALE] cap"]),
    ("[2024] Spring coat", ["2024] Spring coat"], ["[2024] Spring coat"]),
    ("[]", [""], []),
    (None, None, None),
]


def test_list_tokenising_modes(spark):
    df = spark.createDataFrame([(c[0],) for c in LIST_CASES], "v string")
    got = df.select("v", text_tokens("v").alias("t"), parse_list_json("v").alias("j")).collect()
    by_input = {r["v"]: (r["t"], r["j"]) for r in got}
    for text, text_mode, json_mode in LIST_CASES:
        assert by_input[text] == (text_mode, json_mode), text


def test_strip_then_split_steps(spark):
    df = spark.createDataFrame([('["A","B"]',), ("A,B",), ("[101,102]",), ('["1,000 ml","B"]',)], "v string")
    stripped = {r["v"]: r["s"] for r in df.select("v", strip_inner_commas("v").alias("s")).collect()}
    assert stripped == {'["A","B"]': '["A","B"]', "A,B": "B", "[101,102]": "[10102]", '["1,000 ml","B"]': '["000 ml","B"]'}
    split = df.select(split_list_text(F.lit('["A","B"]')).alias("x")).first()["x"]
    assert split == ["A", "B"]


def test_json_mode_keeps_non_array_text_whole(spark):
    cases = ["[1] [2]", "[1],[2]", "['a']", '{"a": 1}', "[1,]"]
    df = spark.createDataFrame([(c,) for c in cases], "v string")
    for r in df.select("v", parse_list_json("v").alias("j")).collect():
        assert r["j"] == [r["v"]]


TIME_CASES = [
    ("2020-03-01T15:00:01Z", "2020-03-02", "00:00:01"),
    ("2020-03-01T15:00:01.999Z", "2020-03-02", "00:00:01"),
    ("2020-03-02T00:00:01.000+09:00", "2020-03-02", "00:00:01"),
    ("2020-03-02T00:00:01+09:00", "2020-03-02", "00:00:01"),
    ("2020-03-07T17:30:00Z", "2020-03-08", "02:30:00"),
    ("2020-03-01T15:00:01.5Z", "2020-03-02", "00:00:01"),
    ("2020-03-01 15:00:01", None, None),
    ("2020-02-30T00:00:00Z", None, None),
    ("2019-06-31T00:00:00Z", None, None),
    ("2020-03-01T15:00:01.999999Z", None, None),
    (" 2020-03-01T15:00:01Z", None, None),
    ("2020-03-01T15:00:01Z ", None, None),
    ("2020-03-01T15:00:01", None, None),
    ("1562603354598", None, None),
    ("junk", None, None),
    (None, None, None),
]


@pytest.mark.parametrize("session_zone", ["UTC", "Asia/Seoul", "America/Los_Angeles"])
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_local_time_ignores_session_settings(spark, session_zone, ansi):
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(c[0],) for c in TIME_CASES], "t string")
        local = to_local_time("t")
        got = {r["t"]: (r["d"], r["h"]) for r in df.select("t", date_text(local).alias("d"), time_text(local).alias("h")).collect()}
        for text, date, time in TIME_CASES:
            assert got[text] == (date, time), text
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        spark.conf.unset("spark.sql.ansi.enabled")


def test_local_time_in_other_zone_follows_daylight_saving(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
    try:
        df = spark.createDataFrame([("2020-03-08T10:30:00Z",), ("2020-03-08T09:30:00Z",)], "t string")
        got = sorted(r["x"] for r in df.select(to_local_time("t", "America/Los_Angeles").alias("x")).collect())
        assert got == [dt.datetime(2020, 3, 8, 1, 30), dt.datetime(2020, 3, 8, 3, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_pad_timestamp(spark):
    cases = {
        "2020-03-01T15:00:01Z": "2020-03-01T15:00:01.000Z",
        "2020-03-01T15:00:01.5Z": "2020-03-01T15:00:01.5Z",
        "2020-03-01T15:00:01+09:00": "2020-03-01T15:00:01+09:00",
        "2020-03-01 15:00:01Z": "2020-03-01 15:00:01Z",
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    assert {r["t"]: r["p"] for r in df.select("t", pad_timestamp("t").alias("p")).collect()} == cases


def test_url_last_segment_and_truncation(spark):
    urls = {"h://a/b/c": "c", "h://a/b/": "", "h://a/b?x=1": "b?x=1", "plain": "plain", None: None}
    df = spark.createDataFrame([(k,) for k in urls], "u string")
    assert {r["u"]: r["c"] for r in df.select("u", url_last_segment("u").alias("c")).collect()} == urls
    long_id = "가" * 99 + "나다" + "x"
    ids = spark.createDataFrame([(long_id,), ("",), (None,), ("short ",)], "u string")
    got = {r["u"]: r["c"] for r in ids.select("u", truncate_user_id("u").alias("c")).collect()}
    assert got == {long_id: "가" * 99 + "나", "": "", None: None, "short ": "short "}


def test_payload_fields_follow_json_reading_rules(spark):
    payloads = {
        '{"productCode": " A ", "productName": "n"}': (" A ", "n"),
        '{"productCode": ["1", 2], "productName": {"k": "\\uc138"}}': ('["1",2]', '{"k":"세"}'),
        '{"productCode": "1", "productCode": "2"}': ("2", None),
        '{"productCode": null}': (None, None),
        '{"productCode": "cut': (None, None),
        '[{"productCode": "x"}]': (None, None),
        "": (None, None),
        None: (None, None),
    }
    df = spark.createDataFrame([(k,) for k in payloads], "p string")
    got = df.select("p", payload_fields("p", "productCode", "productName").alias("c", "n")).collect()
    assert {r["p"]: (r["c"], r["n"]) for r in got} == payloads


def test_is_json_object(spark):
    cases = {'{"a":1}': True, ' {"a":1} ': True, "{}": True, "[1]": False, '{"a":1': False,
             '{"a":1} x': False, "": False, None: False}
    df = spark.createDataFrame([(k,) for k in cases], "p string")
    assert {r["p"]: r["ok"] for r in df.select("p", is_json_object("p").alias("ok")).collect()} == cases


def test_text_behind_a_json_value_makes_it_no_json(spark):
    texts = ['{"productCode":"A"}', '{"productCode":"A"}] junk', '{"productCode":"A"} x', "{'a':1}", "[1]", "", None]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in frame.select(is_json_object("t")).collect()] == [True] + [False] * 6
    frame = spark.createDataFrame([("[2024]] coat]",), ("[2024] coat]",), ("[2024, null]",)], "t string")
    assert [r[0] for r in frame.select(parse_list_json("t")).collect()] == [["[2024]] coat]"], ["[2024] coat]"], ["2024", None]]
