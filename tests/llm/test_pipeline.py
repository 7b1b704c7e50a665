"""The stages from raw documents to training records on small tables made up for the test."""

import random

import pytest

import corpus_pipeline
from shoptrail.llm.near_duplicates import find_near_duplicates

WORDS = ["".join(random.Random(i).choices("aeioklmnrst", k=2 + i % 7)) for i in range(500)]


def prose(n, seed):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n)) + "."


def test_stages_keep_good_documents_and_all_columns(spark, tmp_path):
    leak = prose(40, 900)
    rows = [(i, prose(120, i), "en", f"s{i % 2}", 1, "mine", i, "x") for i in range(12)]
    rows += [(20, rows[3][1] + " more", "en", "s0", 1, "mine", 0, "x"), (21, "buy " * 300, "en", "s0", 1, "mine", 0, "x")]
    rows += [(22, f"{prose(60, 70)} {leak} {prose(60, 71)}", "en", "s1", 1, "mine", 0, "x"), (23, None, None, None, None, None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, kept string, kept_id long, leak_id string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == [c.split()[0] for c in schema.split(", ")], name
        assert {r["kept"] for r in docs.select("kept").collect()} == {"mine"}, name
        if name != "source mixing":
            found = sorted(r["doc_id"] for r in docs.collect())
    assert found == list(range(12)) and {r["doc_id"] for r in docs.collect()} <= set(range(12))
    records = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(records) == docs.count() and all(r["n_tokens"] > 100 for r in records)


@pytest.mark.parametrize("block", [10, 1000])
def test_a_large_group_of_near_copies_equals_brute_force(spark, monkeypatch, block):
    """Copies of one text with up to nine changed places each: many are similar only to some of the others."""
    monkeypatch.setattr("shoptrail.llm.near_duplicates.BLOCK", block)
    draw, base, rows = random.Random(4), prose(150, 3).split(), []
    for i in range(120):
        words = list(base)
        for _ in range(draw.randint(0, 9)):
            words[draw.randrange(len(words))] = draw.choice(WORDS)
        rows.append((i, " ".join(words)))
    rows += [(200 + i, prose(80, 1000 + i)) for i in range(30)]
    sets = [set(zip(*[text.split()[j:] for j in range(5)])) for _, text in rows]
    links = [[j for j, b in enumerate(sets) if i != j and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    name = list(range(len(rows)))
    while any(name[j] < name[i] for i, of in enumerate(links) for j in of):
        name = [min([name[i], *(name[j] for j in of)]) for i, of in enumerate(links)]
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {rows[i][0]: (rows[name[i]][0], len(links[i])) for i in range(len(rows))}
