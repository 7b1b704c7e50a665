"""How the sources of a corpus differ in the words they use.

White space splits texts, with A-Z in lower case, into chunks. Every task counts the chunks of
its documents and sums them up; each chunk of the whole corpus is then taken apart into terms
once, however often it occurs, and its terms are joined back to the counts.

A term counts in a document once, though several of its chunks may hold it. How many
documents have a term lies between the largest number for any of its chunks and their sum,
which settles nearly all terms. For the others the documents themselves are compared; each
task lists them for chunks that few of its documents have.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored
from .words import parts, split_words

#: Runs of ASCII letters and of characters beyond ASCII.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: ASCII signs that are no letters.
AROUND = bytes(b for b in range(128) if not chr(b).isalpha())
#: Numbers of documents and chunks that a task holds before it hands them on; bounds its memory.
HELD = 4_000_000
_COUNTS = "chunk string, lang int, sources array<int>, n array<int>, n_docs int, block long, docs array<int>"


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))


class _Chunks(dict):
    """Numbers chunks; ones that differ only in the signs around their terms are one."""

    def __init__(self):
        self.names: dict[bytes, int] = {}

    def __missing__(self, chunk: bytes) -> int:
        self[chunk] = number = self.names.setdefault(chunk.strip(AROUND), len(self.names))
        return number


class _Block:
    """Chunk counts of some documents, which are told apart by their place in the block."""

    def __init__(self, number: int):
        self.number, self.chunks = number, _Chunks()
        self.groups, self.found, self.held = [], [], 0

    def add(self, groups: list[tuple[int, int]], texts: list[str]) -> None:
        """``groups`` has language and source of each text."""
        split = split_words(texts, lower=True)
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        ids = np.fromiter(map(self.chunks.__getitem__, chain.from_iterable(split)), np.int64, int(sizes.sum()))
        doc = np.repeat(np.arange(len(split)) + len(self.groups), sizes)
        pairs, n = np.unique(doc << 32 | ids, return_counts=True)
        self.groups += groups
        self.found.append((pairs >> 32, pairs & 0xFFFFFFFF, n))
        self.held += len(pairs)

    def rows(self, min_docs: int) -> pa.RecordBatch:
        """One row for each language and chunk, with its counts by source."""
        groups = np.array(self.groups, np.int64).reshape(-1, 2)
        by_group = np.lexsort(groups.T[::-1])
        place = np.empty(len(groups), np.int64)
        place[by_group] = np.arange(len(groups))
        doc, chunk, n = (np.concatenate(x) for x in zip(*self.found))
        order = np.argsort(chunk << 32 | place[doc])
        doc, chunk, n = doc[order], chunk[order], n[order]
        lang, source = groups[doc].T
        new_row = np.ones(len(doc), bool)
        new_row[1:] = (chunk[1:] != chunk[:-1]) | (lang[1:] != lang[:-1])
        new_entry = new_row.copy()
        new_entry[1:] |= source[1:] != source[:-1]
        entries, rows = np.flatnonzero(new_entry), np.flatnonzero(new_row)
        n_docs = np.diff(rows, append=len(doc))
        few = n_docs < min_docs
        columns = [
            pa.array(list(self.chunks.names), pa.binary()).cast(pa.string()).take(pa.array(chunk[rows])),
            pa.array(lang[rows], pa.int32()),
            _lists(source[entries], np.diff(np.flatnonzero(new_row[entries]), append=len(entries))),
            _lists(np.add.reduceat(n, entries) if len(n) else n, np.diff(np.flatnonzero(new_row[entries]), append=len(entries))),
            pa.array(n_docs, pa.int32()),
            pa.array(np.full(len(rows), self.number)),
            _lists(doc[np.repeat(few, n_docs)], np.where(few, n_docs, 0)),
        ]
        return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _COUNTS.split(", ")])


def count_chunks(docs: DataFrame, groups: dict[tuple[str, str], tuple[int, int]], min_docs: int) -> DataFrame:
    """How often each chunk occurs and in how many documents, summed up in every task.

    ``groups`` numbers languages and sources. Documents are listed where fewer than
    ``min_docs`` of a block have the chunk.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _Block(TaskContext.get().partitionId() << 32)
        for part in parts(batches):
            lang, source, text = (part.column(c).to_pylist() for c in ("lang", "source", "text"))
            block.add([groups[g] for g in zip(lang, source)], text)
            if block.held > HELD:
                yield block.rows(min_docs)
                block = _Block(block.number + 1)
        if block.groups:
            yield block.rows(min_docs)

    return docs.mapInArrow(tally, _COUNTS)


def _uses_of_kept_terms(tallied: DataFrame, of_chunks: DataFrame, min_docs: int) -> DataFrame:
    """The counts of all chunks that hold a term which at least ``min_docs`` documents of the language have."""
    bounds = of_chunks.groupBy("lang", "term").agg(F.max("n_docs").alias("least"), F.sum("n_docs").alias("most"))
    bounds = bounds.where(F.col("most") >= min_docs).select("lang", "term", (F.col("least") >= min_docs).alias("sure"))
    wanted = of_chunks.select("lang", "chunk", "term").join(bounds, ["lang", "term"])
    uses = stored(tallied.drop("n_docs").join(wanted, ["lang", "chunk"]).drop("chunk"), "term-uses")
    listed = uses.where("NOT sure").select("lang", "term", "block", F.explode("docs").alias("doc")).distinct()
    settled = listed.groupBy("lang", "term").count().where(F.col("count") >= min_docs).select("lang", "term")
    counts = ["lang", "term", "sources", "n"]
    return uses.where("sure").select(counts).union(uses.where("NOT sure").join(settled, ["lang", "term"]).select(counts))


def _share(count: Column, total: Column, n_terms: Column) -> Column:
    """A term's smoothed share in billionths, exact for counts of any size."""
    exact = lambda c, digits: c.cast(f"decimal({digits})")
    return 1 + F.call_function("div", exact(count + 2, 19) * F.lit(10**9).cast("decimal(10)"), exact(total + 2 * n_terms, 20))


def _difference(p, q):
    """Works on columns and arrays; the squares stay below 2**63."""
    return (p - q) * (p - q) // (p + q)


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Differences of all pairs of a language's sources, summed over the terms of a task."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        langs, lists = batch.column("lang").to_numpy(), batch.column("shares")
        for lang in np.unique(langs).tolist():
            own = lists.take(pa.array(np.flatnonzero(langs == lang)))
            shares = own.flatten().to_numpy().reshape(len(own), -1)
            now = np.stack([_difference(shares[:, i : i + 1], shares).sum(axis=0) for i in range(shares.shape[1])])
            sums[lang] = sums.get(lang, 0) + now
    for lang, table in sums.items():
        a, b = np.nonzero(table)
        yield pa.RecordBatch.from_pydict({"lang": np.full(len(a), lang, np.int32), "a": a, "b": b, "value": table[a, b]})


def audit_sources(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare the term frequencies of the sources within each language.

    Returns lang, source, part, item, value and rank. Part ``pair`` has for every other source
    of the language how far its term frequencies are from this one's; part ``term`` the ``top``
    terms that this source uses more than its language does. Only terms in at least
    ``min_docs`` documents of the language count. Missing texts, languages and sources are
    read as empty ones. The driver holds the names of all sources, whose pairs are part of the
    result. A language with one source has no pairs, a source without a preferred
    term no terms, and an empty table gives no rows.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    docs = docs.select(text("lang"), text("source"), text("text"))
    spark, names = docs.sparkSession, defaultdict(list)
    for lang, source in sorted(docs.select("lang", "source").distinct().collect()):
        names[lang].append(source)
    numbers = {(lang, s): (i, j) for i, (lang, of) in enumerate(names.items()) for j, s in enumerate(of)}

    tallied = stored(count_chunks(docs, numbers, min_docs), "chunk-counts")
    # each chunk is dealt to one task, which takes it apart; it has one row with its languages
    by_lang = tallied.select("chunk", "lang", "n_docs").repartition("chunk").groupBy("chunk", "lang").agg(F.sum("n_docs").alias("n_docs"))
    chunks = by_lang.groupBy("chunk").agg(F.collect_list(F.struct("lang", "n_docs")).alias("langs"))
    chunks = stored(chunks.withColumn("terms", F.regexp_extract_all("chunk", F.lit(TERM), F.lit(0))), "chunks")
    of_chunks = chunks.select("chunk", F.inline("langs"), "terms").select("lang", "chunk", "n_docs", F.explode("terms").alias("term"))
    uses = _uses_of_kept_terms(tallied, of_chunks, min_docs)
    uses = uses.select("lang", "term", F.explode(F.arrays_zip("sources", "n")).alias("use"))
    uses = uses.groupBy("lang", "term", F.col("use.sources").alias("source")).agg(F.sum("use.n").alias("n"))
    # one row for each kept term, with its counts in all sources that have it
    entry = F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("counts")
    rows = stored(uses.groupBy("lang", "term").agg(entry, F.sum("n").alias("n")), "term-counts")

    # one row for each language, with the kept words of all its sources in order
    held = rows.select("lang", F.explode("counts").alias("source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = spark.createDataFrame([(*number, *name) for name, number in numbers.items()], "lang int, source int, name string, source_name string")
    totals = groups.join(held, ["lang", "source"], "left").withColumn("total", F.coalesce("total", F.lit(0)))
    each = F.sort_array(F.collect_list(F.struct("source", "source_name", "total"))).alias("sources")
    langs = totals.groupBy("lang", "name").agg(each, F.sum("total").alias("lang_total"))
    langs = langs.join(rows.groupBy("lang").agg(F.count("*").alias("n_terms")), "lang", "left").checkpoint()

    share_of = lambda s: _share(F.coalesce(F.col("counts")[s["source"]], F.lit(0)), s["total"], F.col("n_terms"))
    shares = rows.join(F.broadcast(langs), "lang").select(
        "lang", "name", "term", "sources", F.map_keys("counts").alias("used_by"),
        F.transform("sources", share_of).alias("shares"), _share(F.col("n"), F.col("lang_total"), F.col("n_terms")).alias("q"),
    )

    sums = shares.select("lang", "shares").mapInArrow(_pair_sums, "lang int, a long, b long, value long")
    sums = sums.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    pairs = langs.select("*", F.posexplode("sources").alias("a", "one")).select("*", F.posexplode("sources").alias("b", "other"))
    pairs = pairs.where("a != b").join(sums, ["lang", "a", "b"], "left").select(
        F.col("name").alias("lang"), F.col("one.source_name").alias("source"), F.lit("pair").alias("part"),
        F.col("other.source_name").alias("item"), F.coalesce("value", F.lit(0)).alias("value"),
    )

    preferred = shares.select("*", F.explode("used_by").alias("source")).withColumn("p", F.col("shares")[F.col("source")]).where("p > q")
    preferred = preferred.select(
        F.col("name").alias("lang"), F.col("sources")[F.col("source")]["source_name"].alias("source"), F.lit("term").alias("part"),
        F.col("term").alias("item"), F.expr("(p - q) * (p - q) DIV (p + q)").alias("value"),
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(order))
    return ranked(pairs).union(ranked(preferred).where(F.col("rank") <= top))
