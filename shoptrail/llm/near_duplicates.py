"""Near-duplicate documents by a chosen-path similarity join on word shingles.

Documents with equal shingle sets are one text and are joined once. Sets are split into
buckets by shingles that similar sets are likely to share: the least shingle under a random
order, which two sets have in common with a probability equal to their Jaccard similarity.
Every run starts from another order; there are as many runs as the target recall asks for.
A bucket that is still large is split again on further sampled shingles, and small buckets
are compared by brute force (after Christiani, Pagh and Sivertsen, "Scalable and Robust Set
Similarity Join", 2018). Splitting cannot divide sets that are all alike. A large bucket
therefore first gets a few leaders, found on a sample of it, and all its sets are compared
with these only. Distances obey the triangle inequality: what is similar to a set close to a
leader is itself near that leader. Sets close to a leader hang together through it and need
no further comparison; the others go on to be split.

Comparison is in two steps. Buckets compare short sketches, with a margin, and only pass on
which sets hang together; whole texts then meet once per such cluster, where all exact
similarities are computed. Pairs are counted where they are found and never written out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.broadcast import checked_broadcast
from ..operators.components import connected_components
from .storage import stored
from .words import Numbered, mix, parts, shingle_hashes, split_words

#: Values in a sketch; an estimate from it has a standard error of 0.05 at a similarity of 0.8.
SKETCH = 64
#: Standard errors by which a sketch may fall short of the threshold.
MARGIN = 4
#: Sets that one task compares with each other, and the shingles in them.
BLOCK, BLOCK_SHINGLES = 1000, 2_000_000
#: Sets of a large bucket on which its leaders are chosen, and leaders at most.
LEADER_SAMPLE, LEADERS = 400, 16
#: Large buckets whose leaders (a few kilobytes each) are sent to every task.
MAX_BROADCAST_BUCKETS = 20_000
#: Shingles in at most so many texts of a cluster are counted pair by pair.
RARE = 32
#: Rounds of splitting for large buckets, and shingles sampled in each.
SPLITS, SAMPLED = 3, 3


def signatures(docs: DataFrame, k: int, runs: int) -> DataFrame:
    """doc_id, a hash of the text, a 16-byte digest of the shingle set, its size and sketch, and a bucket for each run."""
    rng = np.random.default_rng(7)
    factors = (rng.integers(0, 1 << 31, SKETCH, dtype=np.uint32) << np.uint32(1)) | np.uint32(1)
    shifts = rng.integers(0, 1 << 32, SKETCH, dtype=np.uint32)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            found = Numbered(split_words(part.column("text").to_pylist()))
            shingles, doc = shingle_hashes(found.hashes()[found.ids], found.sizes, k)
            # a set counts each shingle once, so that equal sets have equal sums
            order = np.lexsort((shingles, doc))
            shingles, doc = shingles[order], doc[order]
            first = np.ones(len(doc), bool)
            first[1:] = (shingles[1:] != shingles[:-1]) | (doc[1:] != doc[:-1])
            shingles, doc = shingles[first], doc[first]
            some, starts = np.unique(doc, return_index=True)
            digest, sketch, buckets = [None] * part.num_rows, [None] * part.num_rows, [None] * part.num_rows
            size = pa.array(np.bincount(doc, minlength=part.num_rows))
            if len(some):
                sums = np.stack([np.add.reduceat(mix(shingles, s), starts) for s in (101, 102)], axis=1)
                short = (shingles >> np.uint64(32)).astype(np.uint32)
                least = [np.minimum.reduceat(short * a + b, starts) for a, b in zip(factors, shifts)]
                roots = np.stack([mix(np.minimum.reduceat(mix(shingles, r), starts), r) for r in range(runs)], axis=1)
                least = np.stack(least, axis=1).astype("<u2")
                for i, d in enumerate(some.tolist()):
                    digest[d], sketch[d], buckets[d] = sums[i].tobytes(), least[i].tobytes(), roots[i].view(np.int64)
            columns = [pa.array(digest, pa.binary()), size, pa.array(sketch, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))]
            kept = [part.column("doc_id"), part.column("text_hash")]
            yield pa.RecordBatch.from_arrays([*kept, *columns], ["doc_id", "text_hash", "digest", "size", "sketch", "buckets"])

    return _texts(docs).mapInArrow(sign, "doc_id long, text_hash long, digest binary, size long, sketch binary, buckets array<long>")


def _texts(docs: DataFrame) -> DataFrame:
    """Rows are told apart by id and text, as ids may be missing or repeated."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.xxhash64("text").alias("text_hash"))


def in_blocks(rows: DataFrame, sizes: DataFrame, key: str) -> DataFrame:
    """Give every row of a group (``key``, its rows n and their size in ``sizes``) the tasks it takes part in.

    A group of up to two blocks is one task's. A larger one is cut into blocks, and each pair
    of blocks is one task's; ``own`` is the row's block and ``low`` and ``high`` the pair.
    """
    blocks = F.greatest(F.col("n") / BLOCK, F.col("size") / BLOCK_SHINGLES)
    n_blocks = F.when(blocks <= 2, 1).otherwise(F.ceil(blocks)).cast("int")
    n_packs = (sizes.agg(F.sum("n")).first()[0] or 0) // (2 * BLOCK) + 1
    return (
        rows.join(sizes, key)
        .withColumn("own", F.pmod(F.xxhash64("digest"), n_blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
        .withColumn("pack", F.pmod(F.xxhash64(key, "low", "high"), F.lit(n_packs)))
        .drop("n", "size", "other")
    )


def _linked(links: np.ndarray) -> np.ndarray:
    """The first member of each member's component, for a symmetric matrix of links."""
    root = np.full(len(links), -1)
    for i in range(len(links)):
        if root[i] < 0:
            root[i], front = i, np.array([i])
            while len(front):
                front = np.flatnonzero(links[front].any(axis=0) & (root < 0))
                root[front] = i
    return root


def _clusters(least: float):
    """Sets of a bucket whose sketches agree in at least ``least`` of their values hang together."""

    def cluster(frame: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, group in frame.groupby(["key", "low", "high"], sort=False):
            if len(group) > 1:
                sketch = np.frombuffer(b"".join(group["sketch"]), "<u2").reshape(-1, SKETCH)
                same = np.zeros((len(sketch), len(sketch)), np.uint8)
                for column in sketch.T:
                    same += column[:, None] == column
                root, digest = _linked(same >= least * SKETCH), group["digest"].to_numpy()
                at = np.flatnonzero(root != np.arange(len(root)))
                out.append(pd.DataFrame({"a": digest[root[at]], "b": digest[at]}))
        return pd.concat(out) if out else pd.DataFrame({"a": [], "b": []})

    return cluster


def _agreement(a: pd.Series, b: pd.Series) -> np.ndarray:
    """The share of equal values for all pairs of two lists of sketches."""
    a, b = (np.frombuffer(b"".join(x), "<u2").reshape(-1, SKETCH) for x in (a, b))
    same = np.zeros((len(a), len(b)), np.uint8)
    for x, y in zip(a.T, b.T):
        same += x[:, None] == y
    return same / SKETCH


def _choose_leaders(close: float):
    """Sets of a sample that most others are close to, until they cover it or hardly anything more."""

    def choose(frame: pd.DataFrame) -> pd.DataFrame:
        near = _agreement(frame["sketch"], frame["sketch"]) >= close
        left, chosen = np.ones(len(frame), bool), []
        while len(chosen) < LEADERS:
            gains = near[:, left].sum(axis=1)
            if gains.max(initial=0) < max(2, len(frame) / 100):
                break
            chosen.append(int(gains.argmax()))
            left &= ~near[chosen[-1]]
        return frame.iloc[chosen][["key", "digest", "sketch"]]

    return choose


def _follow(near: float, close: float):
    """Compare sets with the leaders of their bucket: the leaders they are near, and whether close to one."""

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame, out = batch.to_pandas(), []
            for _, group in frame.groupby("key", sort=False):
                leaders = group["leaders"].iloc[0]
                found = _agreement(group["sketch"], [x["sketch"] for x in leaders]) if len(leaders) else np.zeros((len(group), 0))
                names = np.array([x["digest"] for x in leaders], object)
                group = group[["digest", "sketch", "key"]].copy()
                group["near"] = [names[row].tolist() for row in found >= near]
                group["close"] = (found >= close).any(axis=1)
                out.append(group)
            if out:
                yield pa.RecordBatch.from_pandas(pd.concat(out), pa.schema([
                    ("digest", pa.binary()), ("sketch", pa.binary()), ("key", pa.int64()), ("near", pa.list_(pa.binary())), ("close", pa.bool_()),
                ]), preserve_index=False)

    return follow


def _compared_with_leaders(rows: DataFrame, large: DataFrame, threshold: float) -> DataFrame:
    """The rows of large buckets with the leaders they hang together with, and whether that settles them."""
    close = 1 - 1.25 * (1 - threshold)
    # as far as a set similar to a close one can be, with a margin for the sketches
    near = max(0.1, close - (1 - threshold) - MARGIN * 0.5 / math.sqrt(SKETCH))
    rows = rows.join(checked_broadcast(large.select("key", "n"), 50 * MAX_BROADCAST_BUCKETS), "key")
    sample = rows.where(F.pmod(F.xxhash64("digest", "key"), F.ceil(F.col("n") / LEADER_SAMPLE)) == 0)
    leaders = sample.select("key", "digest", "sketch").groupBy("key").applyInPandas(_choose_leaders(close), "key long, digest binary, sketch binary")
    leaders = leaders.groupBy("key").agg(F.collect_list(F.struct("digest", "sketch")).alias("leaders")).checkpoint()
    led = rows.drop("n").join(checked_broadcast(leaders, MAX_BROADCAST_BUCKETS), "key", "left").withColumn("leaders", F.coalesce("leaders", F.array()))
    return stored(led.mapInArrow(_follow(near, close), "digest binary, sketch binary, key long, near array<binary>, close boolean"), "followers")


def candidate_edges(texts: DataFrame, threshold: float) -> DataFrame:
    """Edges (a, b) that connect all sets which may be similar, found bucket by bucket."""
    least = threshold - MARGIN * math.sqrt(threshold * (1 - threshold) / SKETCH)
    rows = texts.select("digest", "sketch", F.explode("buckets").alias("key"))
    found = []
    for level in range(SPLITS + 1):
        sizes = rows.groupBy("key").agg(F.count("*").alias("n"), F.lit(0).alias("size")).where("n > 1").checkpoint()
        rows = stored(rows.join(sizes.select("key"), "key"), "buckets")  # most buckets hold one text
        large = sizes.where(F.col("n") > 2 * BLOCK) if level < SPLITS else sizes.limit(0)
        done = large.isEmpty()
        small = sizes if done else sizes.where(F.col("n") <= 2 * BLOCK)
        blocks = in_blocks(rows, small, "key")
        found.append(blocks.groupBy("pack").applyInPandas(_clusters(least), "a binary, b binary").distinct().checkpoint())
        if done:
            break
        led = _compared_with_leaders(rows, large, threshold)
        found.append(led.select(F.explode("near").alias("a"), F.col("digest").alias("b")).where("a != b").distinct())
        place = F.pmod(F.xxhash64("key", "sample"), F.lit(SKETCH)).cast("int")
        value = F.substring("sketch", 2 * place + 1, F.lit(2))
        rows = (
            led.where("NOT close")
            .withColumn("sample", F.explode(F.sequence(F.lit(1), F.lit(SAMPLED))))
            .select("digest", "sketch", F.xxhash64("key", "sample", value).alias("key"))
        )
    edges = found[0]
    for more in found[1:]:
        edges = edges.union(more)
    return edges


def _exact(k: int, threshold: float):
    """All exact similarities in a cluster: links of each text, and which texts hang together."""

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (_, low, high), group in frame.groupby(["component", "low", "high"], sort=False):
            found = Numbered(split_words(group["text"].tolist()))
            shingles, doc = shingle_hashes(found.hashes()[found.ids], found.sizes, k)
            _, column = np.unique(shingles, return_inverse=True)
            n = len(group)
            pair = np.stack(np.divmod(np.unique(column * n + doc), n))
            count = np.bincount(pair[0])
            size = np.bincount(pair[1], minlength=n)
            shared = np.zeros((n, n), np.float32)
            for few in range(2, RARE + 1):
                docs = pair[1][count[pair[0]] == few].reshape(-1, few)
                np.add.at(shared, (docs[:, :, None], docs[:, None, :]), 1)
            pair = pair[:, count[pair[0]] > RARE]
            for few in np.split(pair, np.flatnonzero(np.diff(pair[0] // 2048)) + 1, axis=1):
                if few.shape[1]:
                    columns, at = np.unique(few[0], return_inverse=True)
                    has = np.zeros((n, len(columns)), np.float32)
                    has[few[1], at] = 1
                    shared += has @ has.T
            links = shared >= threshold * (size[:, None] + size - shared)
            np.fill_diagonal(links, False)
            if low != high:  # pairs inside a block are another task's
                own = group["own"].to_numpy()
                links &= own[:, None] != own
            digest = group["digest"].to_numpy()
            out.append(pd.DataFrame({"a": digest[_linked(links)], "b": digest, "links": links @ group["copies"].to_numpy()}))
        return pd.concat(out)

    return compare


def _classes(docs: DataFrame, threshold: float, k: int, recall: float) -> tuple[DataFrame, DataFrame]:
    """The signatures of all rows; and for each text its copies, links and component."""
    runs = math.ceil(math.log(1 - recall) / math.log(1 - threshold))
    signed = stored(signatures(docs, k, runs), "signatures")
    # one document stands for each text
    texts = stored(
        signed.where("digest IS NOT NULL").groupBy("digest").agg(
            F.count("*").alias("copies"), F.first("size").alias("size"), F.min(F.struct("doc_id", "text_hash")).alias("body"),
            F.first("sketch").alias("sketch"), F.first("buckets").alias("buckets"),
        ),
        "texts",
    )
    clusters = connected_components(candidate_edges(texts, threshold))
    members = clusters.select(F.col("node").alias("digest"), "component").union(clusters.select("component", "component").distinct())
    members = members.join(texts.select("digest", "copies", "size", "body"), "digest").checkpoint()
    sizes = members.groupBy("component").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    tasks, rows = in_blocks(members.drop("size"), sizes, "component"), _texts(docs)
    same = rows["doc_id"].eqNullSafe(tasks["body.doc_id"]) & (rows["text_hash"] == tasks["body.text_hash"])
    bodies = rows.join(tasks, same).select(tasks["*"], "text").dropDuplicates(["digest", "low", "high"])
    compared = bodies.groupBy("pack").applyInPandas(_exact(k, threshold), "a binary, b binary, links long").checkpoint()
    links = compared.groupBy(F.col("b").alias("digest")).agg(F.sum("links").alias("links"))
    components = connected_components(compared.select("a", "b")).withColumnRenamed("node", "digest")
    known = texts.select("digest", "copies").join(links, "digest", "left").join(components, "digest", "left")
    return signed.select("doc_id", "text_hash", "digest"), known.select(
        "digest", F.coalesce("component", "digest").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )


def find_near_duplicates(docs: DataFrame, threshold: float = 0.8, k: int = 5, recall: float = 0.9999) -> DataFrame:
    """Group documents whose sets of ``k``-word shingles have a Jaccard similarity of ``threshold`` or more.

    Returns for every row of ``docs`` its doc_id, class_id, the smallest doc_id among the
    documents that are connected by such similarities, and n_links, the number of other
    documents that are that similar to it, exact copies included. ``recall`` is the share of
    pairs at the threshold itself that the runs are set to find; more similar ones are missed
    less. A text of fewer than ``k`` words is one shingle; one without words, or a missing
    one, is similar to nothing. Rows without doc_id are compared too.
    """
    signed, known = _classes(docs, threshold, k, recall)
    rows = signed.join(known, "digest", "left").checkpoint()
    names = rows.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return rows.join(names, "component", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8, k: int = 5, recall: float = 0.9999) -> DataFrame:
    """One row of ``docs`` from each class that :func:`find_near_duplicates` finds.

    The row with the smallest doc_id stays, with all its columns. Texts without words are
    similar to nothing and all stay.
    """
    signed, known = _classes(docs, threshold, k, recall)
    choice = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    rows = signed.join(known, "digest").groupBy("component", choice.alias("row")).agg(F.count("*").alias("equal"))
    kept = rows.groupBy("component").agg(F.min(F.struct("row", "equal")).alias("kept"))
    kept = kept.select(F.col("kept.row.doc_id").alias("kept_id"), F.col("kept.row.text_hash").alias("kept_hash"), F.col("kept.equal").alias("equal"))
    silent = signed.where("digest IS NULL").select("doc_id", "text_hash", F.lit(1)).distinct()
    kept = kept.union(silent).checkpoint()
    pick = lambda keys: docs.join(keys, docs["doc_id"].eqNullSafe(keys["kept_id"]) & F.xxhash64(docs["text"]).eqNullSafe(keys["kept_hash"]), "left_semi")
    repeated = kept.where("equal > 1")
    if repeated.isEmpty():
        return pick(kept)
    return pick(kept.where("equal = 1")).union(pick(repeated).dropDuplicates(["doc_id", "text"]))
