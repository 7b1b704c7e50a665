"""Properties over generated product lists."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoptrail.functions.lists import parse_list_json, text_tokens
from shoptrail.operators import dedupe_rows, explode_products, tokenise_products

clean = st.text(alphabet=st.characters(blacklist_characters=',"[]\\', blacklist_categories=("Cs", "Cc")), max_size=8)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(clean, min_size=1, max_size=4), min_size=1, max_size=6))
def test_modes_agree_on_clean_lists_and_pairs_cover_the_longer_list(spark, lists):
    texts = [json.dumps(v, ensure_ascii=False, separators=(",", ":")) for v in lists]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = df.select(text_tokens("v").alias("t"), parse_list_json("v").alias("j")).collect()
    assert all(r["t"] == r["j"] for r in got)
    pairs = spark.createDataFrame(
        [(i, texts[i], texts[-1 - i]) for i in range(len(texts))], "id int, productCode string, productName string"
    )
    out = explode_products(tokenise_products(pairs, "json")).groupBy("id").count().collect()
    expected = {i: max(len(lists[i]), len(lists[-1 - i])) for i in range(len(lists))}
    assert {r["id"]: r["count"] for r in out} == expected


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from(["x", None])), max_size=12))
def test_dedupe_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string")
    once = dedupe_rows(df)
    assert sorted(map(tuple, dedupe_rows(once).collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)
    assert once.count() == len(set(rows))
    assert df.select(F.count("*")).first()[0] == len(rows)
