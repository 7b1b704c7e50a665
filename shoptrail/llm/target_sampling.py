"""Drawing the documents whose word runs are likeliest in a target collection.

Texts are read as UTF-8 bytes. One table of 256 bytes lower-cases A-Z and blanks every ASCII
sign that is neither letter nor digit, so that splitting at white space leaves the words. A
feature is a run of one to three words; its checksum goes on from that of the run one word
shorter, so no run is ever put together as text. Features are counted by bucket, the
checksum modulo a fixed number, in each task and then over all tasks.

A bucket's gain says how much more frequent it is in the target than in the corpus. A
document's weight is the sum of the gains of its features, and documents are drawn without
replacement by the highest weights after random noise is added to each (Gumbel top-k).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored
from .words import parts

#: Keeps a-z, 0-9 and all bytes beyond ASCII, lower-cases A-Z, blanks the rest.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Words in the longest run.
RUN = 3


def _features(texts: list[str | None], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of each text, and the bucket of every feature with the text it belongs to."""
    split = [t.encode("utf-8", "surrogatepass").translate(WORD_BYTES).split() if t else [] for t in texts]
    n_words = np.fromiter(map(len, split), np.int64, len(split))
    words = [word for text in split for word in text]
    doc = np.repeat(np.arange(len(split)), n_words)
    sums, of = list(map(crc32, words)), [doc]
    found = [np.array(sums, np.int64)]
    further = [b" " + word for word in words]
    for k in range(1, RUN):
        sums = list(map(crc32, further[k:], sums))
        inside = doc[k:] == doc[: len(sums)]
        found.append(np.array(sums, np.int64)[inside])
        of.append(doc[k:][inside])
    return n_words, np.concatenate(found) % buckets, np.concatenate(of)


def bucket_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for part in parts(batches):
            found.update(_features(part.column("text").to_pylist(), buckets)[1].tolist())
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(found.keys(), pa.int64()), "n": pa.array(found.values(), pa.int64())})

    texts = docs.select(F.col("text").cast("string").alias("text"))
    every = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets)
    counts[every.column("bucket").to_numpy()] = every.column("n").to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's share in the target over that in the corpus, add-one smoothed."""
    n = len(corpus)
    return np.floor(1000 * np.log((target + 1) * (corpus.sum() + n) / ((corpus + 1) * (target.sum() + n)))).astype(np.int64)


def _weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            n_words, bucket, doc = _features(part.column("text").to_pylist(), len(gains))
            weight = np.zeros(part.num_rows, np.int64)
            np.add.at(weight, doc, gains[bucket])
            columns = [part.column("doc_id"), n_words, np.bincount(doc, minlength=part.num_rows), weight]
            yield pa.RecordBatch.from_arrays([columns[0], *map(pa.array, columns[1:])], ["doc_id", "n_words", "n_features", "weight"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def sample_like_target(
    docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42, buckets: int = 10_000
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, those most like ``target``.

    Returns for every row of ``docs`` its doc_id, n_features, weight, score (the weight with the
    noise of its doc_id) and rank: 1, 2, 3... by falling score, equal ones by doc_id, and NULL for
    documents that are not drawn. A missing or empty text has no feature, weighs 0 and is never
    drawn. Rows with equal or missing ids have equal noise. Both inputs need a column ``text``.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    enough = F.col("n_words") >= min_words
    scored = _weights(docs, gains).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(draw))))
    scored = stored(scored.withColumn("enough", enough).drop("n_words"), "weights")
    # the upper bits of a place number the sorted parts, the lower 33 the rows in each
    placed = scored.orderBy(F.desc("enough"), F.desc("score"), "doc_id", "n_features").withColumn("place", F.monotonically_increasing_id())
    placed = stored(placed.withColumn("part", F.shiftright("place", 33)), "ranked")
    sizes = placed.groupBy("part").agg(F.count("*").alias("n"), F.count_if("enough").alias("n_enough"))
    # a row for each sorted part
    before = sizes.select(
        "part",
        (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"),
        F.expr(f"sum(n_enough) OVER () * {int(percent)} DIV 100").alias("drawn"),
    )
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    ranked = placed.join(F.broadcast(before), "part").withColumn("rank", rank)
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= F.col("drawn"), F.col("rank")).alias("rank"))
