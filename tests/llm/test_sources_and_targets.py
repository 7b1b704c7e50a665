"""Target sampling, the source audit and phrase fingerprints against plain versions.

All texts are made up for these tests.
"""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from shoptrail.llm.phrase_fingerprints import compare_with_edited, edited, fingerprints, likeness
from shoptrail.llm.source_audit import audit_sources
from shoptrail.llm.target_sampling import sample_like_target

SCHEMA = "doc_id long, text string, lang string, source string, rank string, n int"
WORDS = ["Alpha", "beta", "gamma's", "delta-delta", "épée", "naïve", "x2y", "OMEGA", "the", "of", "日本語。", "and,", "(and)", "And"]


def prose(n, seed, words=WORDS):
    draw = random.Random(seed)
    return " ".join(draw.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows among plain ones: missing and empty texts, ties, repeated rows, a long text, clashing columns."""
    rows = [(i, prose(15 + i, i, WORDS[i % 4 :]), "en" if i % 3 else "fr", f"s{i % 5}", "r", 1) for i in range(60)]
    rows += [(100, None, None, None, None, None), (101, "", "en", "s1", "", 0), (102, "only here", "de", "s1", "", 0)]
    rows += [(103, prose(20_000, 5), "en", "s0", "", 0), (104, rows[7][1], "en", None, "", 0), (-5, rows[7][1], "en", "s0", "", 0)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).checkpoint()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_target_sampling_equals_a_plain_version(spark, docs):
    target = spark.createDataFrame([(1, "the épée of alpha"), (2, None), (3, "beta beta x2y")], "item_id int, text string")

    def buckets(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        runs = [" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]
        return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]

    found = {r["doc_id"]: buckets(r["text"]) for r in docs.collect()}
    s = collections.Counter(b for _, of in found.values() for b in of)
    t = collections.Counter(b for r in target.collect() for b in buckets(r["text"])[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    expected = {}
    for doc, (_, of) in found.items():
        weight, h = sum(map(gain, of)), int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        expected[doc] = [len(of), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    enough = sorted((d for d in found if found[d][0] >= 20), key=lambda d: (-expected[d][2], d))
    for i, doc in enumerate(enough[: 20 * len(enough) // 100]):
        expected[doc][3] = i + 1
    got = {r["doc_id"]: list(r)[1:] for r in sample_like_target(docs, target, percent=20).collect()}
    assert got == expected and len(enough) > 50


def test_target_sampling_of_repeated_missing_and_no_rows(spark, docs):
    odd = spark.createDataFrame([(None, prose(30, 1), "x"), (None, prose(30, 1), "y"), (3, None, "z")], "doc_id long, text string, weight string")
    rows = sample_like_target(odd, odd, percent=100).orderBy("rank").collect()
    assert [(r["doc_id"], r["rank"]) for r in rows] == [(3, None), (None, 1), (None, 2)] and rows[1]["score"] == rows[2]["score"]
    assert sample_like_target(odd.limit(0), docs).count() == 0
    assert sample_like_target(docs, docs.limit(0)).count() == docs.count()


def test_source_audit_equals_a_plain_version(docs):
    counts, n_docs = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for row in docs.collect():
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(row["text"]))
        counts[row["lang"] or "", row["source"] or ""].update(terms)
        n_docs[row["lang"] or ""].update(set(terms))
    expected, difference = set(), lambda p, q: (p - q) ** 2 // (p + q)
    for lang, of in n_docs.items():
        kept = [term for term, n in of.items() if n >= 5]

        def shares(n):
            return {term: 1 + 10**9 * (n[term] + 2) // (sum(n[k] for k in kept) + 2 * len(kept)) for term in kept}

        own = {source: shares(n) for (of_lang, source), n in counts.items() if of_lang == lang}
        every = shares(sum((n for (of_lang, _), n in counts.items() if of_lang == lang), collections.Counter()))
        for source, p in own.items():
            pairs = [(-sum(difference(p[k], q[k]) for k in kept), other) for other, q in own.items() if other != source]
            terms = [(-difference(p[k], every[k]), k) for k in kept if counts[lang, source][k] and p[k] > every[k]]
            for part, found in ("pair", sorted(pairs)), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:3]):
                expected |= {(lang, source, part, item, -value, i + 1) for i, (value, item) in enumerate(found)}
    got = [tuple(r) for r in audit_sources(docs, min_docs=5, top=3).collect()]
    assert set(got) == expected and len(got) == len(expected) > 30
    assert {r[2] for r in got} == {"pair", "term"}


def test_source_audit_counts_a_document_once_for_terms_of_several_chunks(spark):
    # two documents have the term in four chunks; two more rows lift another term to three documents
    rows = [(1, "word word, (word)", "en", "a"), (2, "WORD other", "en", "b"), (3, "other", "en", "a"), (4, "other!", "en", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(4)
    items = {r["item"] for r in audit_sources(docs, min_docs=3).where("part = 'term'").collect()}
    assert items <= {"other"} and audit_sources(docs, min_docs=2).where("item = 'word'").count() == 1
    assert audit_sources(docs.limit(0)).count() == 0


def test_fingerprints_of_equal_and_shifted_texts():
    words = ["".join(random.Random(i).choices("aeioklmnrst", k=2 + i % 7)) for i in range(500)]
    text, other = prose(400, 1, words), prose(400, 2, words)
    shifted = "some words before it " + text
    a, b, c, d, e = fingerprints([text, other, shifted, "", text])
    near = lambda x, y: likeness(x[None], y[None])[0]
    assert (a == e).all() and near(a, e) == 1 and near(d, d) == 1 and near(a, d) == 0
    assert near(a, c) > 0.85 and near(a, b) < 0.15
    assert 0.3 < near(a, fingerprints([edited(text, other)])[0]) < 0.7
    # what a text says twice counts twice
    assert 0.5 < near(fingerprints([text + " " + text])[0], a) < 0.85
    alone = [fingerprints([t])[0] for t in (text, "x", "xx", "x" * 50_000)]
    assert all((f == g).all() for f, g in zip(alone, fingerprints([text, "x", "xx", "x" * 50_000]))) and len(np.unique(alone, axis=0)) == 4


@pytest.mark.parametrize("groups", [1, 7, 200])
def test_edited_texts_follow_the_order_of_ids(docs, groups):
    rows = sorted(((r["doc_id"], r["text"] or "") for r in docs.collect()), reverse=True)
    got = {r["doc_id"]: r for r in compare_with_edited(docs, groups).collect()}
    assert len(got) == len(rows)
    for (doc, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        assert got[doc]["n_chars"] == len(text)
        assert got[doc]["edited_sha256"] == hashlib.sha256(edited(text, after).encode()).hexdigest()


def test_edited_texts_of_few_missing_and_repeated_ids(spark):
    schema = "doc_id long, text string, key string, `group` int"
    one = spark.createDataFrame([(1, "abcd", "k", 1)], schema)
    assert compare_with_edited(one).first()["edited_sha256"] == hashlib.sha256(b"abab").hexdigest()
    odd = spark.createDataFrame([(None, "abcd", "k", 1), (None, None, "k", 1), (5, "efgh", "k", 1), (5, "efgh", "k", 1)], schema)
    assert sorted(r["n_chars"] for r in compare_with_edited(odd).collect()) == [0, 4, 4, 4]
    assert compare_with_edited(one.limit(0)).count() == 0
