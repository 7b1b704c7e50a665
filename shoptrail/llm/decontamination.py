"""Benchmark passages in documents, by fingerprints of windows of an item's size.

Words are what is left between ASCII characters other than letters and digits, in lower
case, so that punctuation and line breaks added to a passage do not hide it; shingles are
runs of ``k`` words. A shingle weighs the less the more different benchmark items hold it, so
that stock phrases count little. An edit of a passage that several items share would then
outweigh what is left of it, so such items are also sought with all shingles weighing 1.

A window with a weighted similarity of t to an item lacks at most 1 - t of the item's
weight. So it holds one of any shingles that weigh more than that together. Those with the
rarest words are chosen, and windows of the item's size are laid wherever a document has
the rarest word of one of them, in the same alignment. Each such window gets a 64-bit SimHash of its weighted shingles. Fingerprints are cut
into one block more than bits may differ: two fingerprints within the radius agree in at
least one block, so joining on blocks finds all of them. Candidates are then held to their
exact weighted Jaccard similarity. All steps are DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.broadcast import checked_broadcast

#: Bits in which fingerprints may differ. At a similarity of 0.8 about ten do, with a standard deviation of three.
RADIUS = 20
#: Rows on shingles of benchmark items that are sent to every task; more are joined by a shuffle.
MAX_BROADCAST_ROWS = 2_000_000

#: ASCII characters other than letters and digits, one by one: regular expressions are fastest so.
_BETWEEN = "".join(f"\\x{c:02x}" for c in range(128) if not chr(c).isalnum())


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.lower(text), f"[{_BETWEEN}]+"), "")


def _with_shingles(rows: DataFrame, k: int, keep_words: bool = False) -> DataFrame:
    """``text`` replaced by hashes of its shingles in order; NULL for fewer than ``k`` words.

    Filters on the array would be pushed below it and compute it twice, so callers explode it
    with its missing values and leave those to the next join.
    """
    hashes = F.transform(F.sequence(F.lit(1), F.size("words") - k + 1), lambda i: F.xxhash64(F.slice("words", i, k)))
    out = rows.withColumn("words", _words("text")).withColumn("shingles", F.when(F.size("words") >= k, hashes))
    return out.drop("text") if keep_words else out.drop("text", "words")


def _anchors(item: DataFrame, threshold: float, k: int) -> DataFrame:
    """Words whose places in a document show where windows have to be: word, place, size and whether all shingles weigh 1.

    Rare words are those that the fewest items hold, and of these the longest.
    """
    rarity = item.select("item", F.explode("words").alias("word")).groupBy("word").agg(F.count_distinct("item").alias("n_items"))
    words = (
        item.select("item", "plain", "size", "shingle", "weight", "place", F.posexplode(F.slice("words", F.col("place") + 1, k)).alias("inside", "word"))
        .join(rarity, "word")
        .withColumn("rank", F.struct("n_items", -F.length("word"), "word"))
    )
    chosen = words.groupBy("item", "size", "shingle", "weight").agg(F.min("rank").alias("rank"))
    before = F.sum("weight").over(Window.partitionBy("item").orderBy("rank", "shingle")) - F.col("weight")
    lacking = (1 - threshold) * F.sum("weight").over(Window.partitionBy("item")) + 1e-9
    chosen = chosen.withColumns({"before": before, "lacking": lacking}).where("before <= lacking")
    return (
        words.join(chosen.select("item", "shingle", "rank"), ["item", "shingle", "rank"])
        .select("word", (F.col("place") + F.col("inside")).alias("place"), "size", "plain")
        .distinct()
    )


def _fingerprints(weighted: DataFrame, keys: list[str]) -> DataFrame:
    """SimHash and total weight of each group of (shingle, weight) rows."""
    vote = lambda i: F.sum(F.when(F.shiftright("shingle", i).bitwiseAND(1) == 1, F.col("weight")).otherwise(-F.col("weight")))
    votes = weighted.groupBy(*keys).agg(F.sum("weight").alias("total"), *[vote(i).alias(f"vote{i}") for i in range(64)])
    bits = [F.when(F.col(f"vote{i}") > 0, F.shiftleft(F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")) for i in range(64)]
    return votes.select(*keys, "total", reduce(lambda a, b: a.bitwiseOR(b), bits).alias("fingerprint"))


def _blocks(fingerprint: str, radius: int) -> Column:
    """An array of (block number, bits in it) over ``radius + 1`` blocks that cover all bits."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    cut = lambda a, b: F.shiftrightunsigned(fingerprint, a).bitwiseAND((1 << (b - a)) - 1)
    return F.array(*[F.struct(F.lit(i).alias("number"), cut(a, b).alias("bits")) for i, (a, b) in enumerate(zip(edges, edges[1:]))])


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.8, k: int = 5, radius: int = RADIUS) -> DataFrame:
    """Every benchmark item of ``items`` (item_id, text) that a document of ``docs`` holds.

    Returns doc_id, text_hash (xxhash64 of the document's text), item_id, first_word (place of
    the best window's first word, from 0), n_words and similarity: one row for each document
    and item with a window whose similarity, weighted or plain, is ``threshold`` or more. Missing and
    empty texts hold nothing. Items of fewer than ``k`` words are not searched for, as chance
    repeats them. Repeated rows of ``docs`` are one document.
    """
    item = (
        _with_shingles(items.select("item_id", "text").distinct(), k, keep_words=True)
        .withColumns({"size": F.size("shingles"), "item": F.xxhash64("item_id", "shingles"), "passage": F.xxhash64("shingles")})
        .select("item_id", "item", "passage", "size", "words", F.posexplode_outer("shingles").alias("place", "shingle"))
        .where("shingle IS NOT NULL")
        .withColumn("weight", 1 / F.size(F.collect_set("passage").over(Window.partitionBy("shingle"))))
        .drop("passage")
        .checkpoint()
    )
    weights = checked_broadcast(item.select("shingle", "weight").distinct(), MAX_BROADCAST_ROWS)
    sharing = item.join(item.where("weight < 1").select("item").distinct(), "item", "left_semi")
    plain = sharing.withColumns({"item": F.xxhash64("item", F.lit("plain")), "weight": F.lit(1.0), "plain": F.lit(True)})
    item = item.withColumn("plain", F.lit(False)).unionByName(plain).checkpoint()
    anchors = checked_broadcast(_anchors(item, threshold, k).checkpoint(), MAX_BROADCAST_ROWS)
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    document = ["doc_id", "text_hash"]

    words = _words("text")
    start = F.greatest(F.lit(0), F.least(F.col("at") - F.col("place"), F.col("n") - k + 1 - F.col("size")))
    windows = (
        texts.select(*document, words.alias("words"))
        .select(*document, F.size("words").alias("n"), F.posexplode_outer("words").alias("at", "word"))
        .join(anchors, "word")
        .where(F.col("n") >= k)
        .select(*document, "size", "plain", start.alias("start"))
        .distinct()
        .checkpoint()
    )
    window = [*document, "start", "size", "plain"]
    per_document = windows.groupBy(*document).agg(F.collect_list(F.struct("start", "size", "plain")).alias("windows"))
    same = (texts["doc_id"].eqNullSafe(per_document["doc_id"])) & (texts["text_hash"] == per_document["text_hash"])
    held = (
        _with_shingles(texts.join(per_document, same).select(texts["*"], "windows"), k)
        .select(*document, "shingles", F.explode("windows").alias("window"))
        .select(*document, "window.*", F.array_distinct(F.slice("shingles", F.col("window.start") + 1, F.col("window.size"))).alias("shingles"))
        .distinct()
        .checkpoint()
    )
    weighted = held.select(*window, F.explode("shingles").alias("shingle")).join(weights, "shingle", "left")
    weighted = weighted.withColumn("weight", F.when(F.col("plain") | F.col("weight").isNull(), 1.0).otherwise(F.col("weight")))
    found = _fingerprints(weighted, window)
    parts = item.groupBy("item_id", "item", "size", "plain").agg(F.collect_set(F.struct("shingle", "weight")).alias("parts"))
    sought = _fingerprints(item.select("item", "shingle", "weight").distinct(), ["item"]).join(parts, "item")
    near = (
        found.withColumn("block", F.explode(_blocks("fingerprint", radius)))
        .join(
            sought.select("size", "plain", "item_id", "item", F.col("total").alias("item_total"), F.col("fingerprint").alias("item_fingerprint"),
                          F.explode(_blocks("fingerprint", radius)).alias("block")),
            ["size", "plain", "block"],
        )
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= radius)
        .select(*window, "total", "item", "item_total")
        .distinct()
    )
    same = reduce(lambda a, b: a & b, [near[c].eqNullSafe(held[c]) for c in window])
    shared = F.filter("parts", lambda p: F.array_contains("shingles", p["shingle"]))
    weight = F.aggregate(shared, F.lit(0.0), lambda total, p: total + p["weight"])
    return (
        near.join(held, same).select(near["*"], "shingles")
        .join(parts.select("item", "item_id", "parts"), "item")
        .withColumn("shared", weight)
        .withColumn("similarity", F.col("shared") / (F.col("total") + F.col("item_total") - F.col("shared")))
        .where(F.col("similarity") >= threshold - 1e-9)
        .groupBy(*document, "item_id")
        .agg(F.max(F.struct("similarity", -F.col("start"), "size")).alias("best"))
        .select(*document, "item_id", (-F.col("best.col2")).alias("first_word"), (F.col("best.size") + k - 1).alias("n_words"), "best.similarity")
    )


def remove_leaks(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that hold no item of ``items``; ``options`` are those of :func:`find_leaks`."""
    leaks = find_leaks(docs, items, **options).select(F.col("doc_id").alias("leak_id"), F.col("text_hash").alias("leak_hash")).distinct()
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["leak_id"]) & (F.xxhash64(docs["text"]) == leaks["leak_hash"]), "left_anti")
