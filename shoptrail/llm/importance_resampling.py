"""Choosing documents that look like a target collection, by importance resampling.

Words, punctuation runs and pairs of neighbours are hashed into ``BUCKETS`` buckets, and two
bag-of-n-grams models are counted: one of the target texts, one of all texts. A document's
importance is the ratio of its probabilities under both. Adding Gumbel noise and taking the
largest values draws documents without replacement in proportion to their importance (Xie et
al., "Data Selection for Language Models via Importance Resampling", 2023). A word that
follows itself counts as one and the same pair whatever the word is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .words import Numbered, mix, parts

BUCKETS = 10_000
_TOKEN = re.compile(rb"[0-9A-Za-z_\x80-\xff]+|[^0-9A-Za-z_\x80-\xff\s]+")


def _buckets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram of every text, and the text it is from."""
    found = Numbered([_TOKEN.findall((t or "").encode("utf-8", "surrogatepass").lower()) for t in texts])
    one = found.hashes()[found.ids]
    pair = mix(one[:-1] ^ mix(one[1:], 1), 2)
    pair[found.ids[1:] == found.ids[:-1]] = 0
    near = found.doc[1:] == found.doc[:-1]
    return (np.concatenate([mix(one, 3), mix(pair[near], 4)]) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([found.doc, found.doc[1:][near]])


def ngram_log_shares(texts: DataFrame) -> np.ndarray:
    """Logarithms of each bucket's share of all n-grams of ``text``, with one added to each count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for part in parts(batches):
            total += np.bincount(_buckets(part.column("text").to_pylist())[0], minlength=BUCKETS)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS), "n": total})

    counts = np.ones(BUCKETS)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] += row["n"]
    return np.log(counts / counts.sum())


def kth_largest(rows: DataFrame, column: str, k: int) -> float:
    """The ``k``-th largest value of a column of finite doubles, found by ever finer histograms."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        place = F.floor((F.col(column) - low) / (high - low) * 999)
        bins = rows.where(F.col(column).between(low, high)).groupBy(place.alias("place")).agg(
            F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")
        )
        for row in sorted(bins.collect(), key=lambda r: -r["place"]):  # at most 1,000 rows
            if row["n"] >= k:
                low, high = row["low"], row["high"]
                break
            k -= row["n"]
    return low


def resample(docs: DataFrame, target: DataFrame, share: float, seed: int = 0) -> DataFrame:
    """Draw ``share`` of the documents by how much they resemble the texts of ``target``.

    Returns for every row of ``docs`` its doc_id, log_importance (natural logarithm of the
    ratio) and ``kept``. A missing or empty text has log_importance 0. The noise depends on
    doc_id, text and ``seed`` only, so that reruns agree; rows that tie with the last one drawn
    are all kept.
    """
    ratio = ngram_log_shares(target) - ngram_log_shares(docs)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            bucket, doc = _buckets(part.column("text").to_pylist())
            total = np.bincount(doc, ratio[bucket], part.num_rows)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("draw"), pa.array(total)], ["doc_id", "draw", "log_importance"])

    draw = ((F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11)) + 0.5) / float(1 << 53)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", draw.alias("draw"))
    drawn = stored(
        rows.mapInArrow(weigh, "doc_id long, draw double, log_importance double").withColumn("key", F.col("log_importance") - F.log(-F.log("draw"))), "importance"
    )
    k = round(share * drawn.count())
    least = kth_largest(drawn, "key", k) if k else float("inf")
    return drawn.select("doc_id", "log_importance", (F.col("key") >= least).alias("kept"))
