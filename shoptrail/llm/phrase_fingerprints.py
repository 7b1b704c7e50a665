"""Fingerprints of documents by locally consistent parsing.

A text is cut into short phrases whose borders depend on a few neighbouring signs only, never
on the distance from the start. Deterministic coin tossing finds the borders: every sign is
renamed by the lowest bit in which it differs from the sign before it, which after some rounds
leaves fewer than six names, and a phrase begins where these names have a peak. A run of equal
signs is one sign. Each phrase gets a name from its content; the names are the signs of the
next level, whose phrases are about three times as long (after Sahinalp and Vishkin,
"Efficient approximate and dynamic matching of patterns using a labeling paradigm", 1996).
Equal substrings therefore have the same phrases inside, wherever they stand.

The fingerprint samples the names of some levels by their least values under fixed random
orders; a repeated phrase counts each time. The share of equal samples estimates how many
phrases two texts have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import mix, parts

#: Samples of each level; level 3 has phrases of about 30 bytes.
SAMPLES = {2: 32, 3: 64, 4: 32}
SIZE = sum(SAMPLES.values())
_COMPARED = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)
#: Rounds of coin tossing, which leave fewer than six names of any 64-bit ones.
TOSSES = 4

_draw = np.random.default_rng(11)
_odd = lambda n: _draw.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: One random order for each sample, and the weights of the places in a phrase, which is never longer.
_FACTORS, _PLACES = _odd(SIZE), _odd(64)


def _toss(sign: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The lowest bit in which a sign differs from the one before, and the sign's value there."""
    differ = sign ^ before
    lowest = np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1))
    return lowest * np.uint8(2) + ((sign >> lowest) & np.uint64(1)).astype(np.uint8)


_BYTES = np.arange(256, dtype=np.uint64)
#: The same for signs below 256, at the place of 256 times the sign before plus the sign.
_TOSSED = _toss(np.tile(_BYTES, 256), np.repeat(_BYTES, 256))


def _begins(signs: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where phrases begin. Neighbours differ; ``texts`` has the place of each text's first sign."""
    names = signs
    for _ in range(TOSSES):
        before = np.empty_like(names)
        before[1:] = names[:-1]
        before[texts] = ~names[texts]  # differs in the lowest bit
        names = _TOSSED[before.astype(np.uint16) << 8 | names] if names.dtype == np.uint8 else _toss(names, before)
    rises = names[1:] > names[:-1]
    peak = np.zeros(len(names), bool)
    peak[1:-1] = rises[:-1] & ~rises[1:]
    peak[texts[1:] - 1] = False  # a text's last sign
    peak[texts] = True
    return np.flatnonzero(peak)


def _next_level(signs: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The names of all phrases and the place of each text's first one."""
    new = np.ones(len(signs), bool)
    new[1:] = signs[1:] != signs[:-1]
    new[texts] = True
    kept = np.flatnonzero(new)
    runs = np.diff(kept, append=len(signs))
    signs, texts = signs[kept], np.searchsorted(kept, texts)
    starts = _begins(signs, texts)
    value, long = signs.astype(np.uint64), np.flatnonzero(runs > 1)
    value[long] += mix(runs[long], 6)
    place = np.arange(len(signs), dtype=np.int32) - np.repeat(starts.astype(np.int32), np.diff(starts, append=len(signs)))
    value *= _PLACES[place]
    return mix(np.add.reduceat(value, starts)), np.searchsorted(starts, texts)


def _apart(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The names, with a new one whenever a text has had a name before."""
    of_text = names + np.repeat(mix(first, 8), np.diff(first, append=len(names)))
    order = np.argsort(of_text, kind="stable")
    new = np.flatnonzero(np.diff(of_text[order], prepend=~of_text[order[:1]]))
    had = np.arange(len(names)) - np.repeat(new, np.diff(new, append=len(names)))
    again, out = had > 0, names.copy()
    out[order[again]] += mix(had[again], 9)
    return out


def fingerprints(texts: list[str]) -> np.ndarray:
    """The fingerprint of each text, a row of bytes; zeros for an empty one."""
    out = np.zeros((len(texts), SIZE), np.uint8)
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    sizes = np.fromiter(map(len, raw), np.int64, len(raw))
    some, column = np.flatnonzero(sizes), 0
    if len(some):
        signs, first = np.frombuffer(b"".join(raw), np.uint8), (np.cumsum(sizes) - sizes)[some]
        for level in range(1, max(SAMPLES) + 1):
            signs, first = _next_level(signs, first)
            names = _apart(signs, first) if level in SAMPLES else signs
            for factor in _FACTORS[column : column + SAMPLES.get(level, 0)]:
                out[some, column] = mix(np.minimum.reduceat(names * factor, first)) >> np.uint64(56)
                column += 1
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The estimated share of phrases that two texts have in common, row by row, from 0 to 1."""
    # one in 256 samples is equal by chance
    equal = np.clip(((a == b).mean(axis=1) - 1 / 256) / (1 - 1 / 256), 0, 1)
    return np.where(a.any(axis=1) == b.any(axis=1), 2 * equal / (1 + equal), 0.0)


def edited(text: str, other: str) -> str:
    """``text`` with its second half replaced by as much of the start of ``other``."""
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come group by group in order; a group ends with the first row of the next one."""

    def compared(ids: list, texts: list[str], show: list[bool]) -> pa.RecordBatch:
        """All rows but the last, which only follows."""
        own = fingerprints(texts)
        changed = [edited(a, b) for a, b in zip(texts, texts[1:])]
        theirs = fingerprints(changed)
        columns = {
            "doc_id": pa.array(ids[:-1], pa.int64()),
            "n_chars": pa.array(map(len, texts[:-1]), pa.int64()),
            "edited_sha256": [hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in changed],
            "fingerprint": [row.tobytes().hex() for row in own[:-1]],
            "edited_fingerprint": [row.tobytes().hex() for row in theirs],
            "near_edited": likeness(own[:-1], theirs),
            "near_next": likeness(own[:-1], own[1:]),
        }
        return pa.RecordBatch.from_pydict(columns).filter(pa.array(show[:-1]))

    ids, texts, show = [], [], []
    for part in parts(batches):
        ids += part.column("doc_id").to_pylist()
        texts += part.column("text").to_pylist()
        show += [not follows for follows in part.column("follows").to_pylist()]
        if len(ids) > 1:
            yield compared(ids, texts, show)
            ids, texts, show = ids[-1:], texts[-1:], show[-1:]


def compare_with_edited(docs: DataFrame, groups: int | None = None) -> DataFrame:
    """Fingerprint every document and a copy whose second half comes from the next document.

    Documents follow each other by falling doc_id (missing ids last, equal ids by a hash of
    the text), and the first follows the last. Returns for every row of ``docs`` its doc_id,
    n_chars, edited_sha256 (of the edited text), fingerprint, edited_fingerprint, and how like
    the document is to its edited text (near_edited) and to the next document (near_next), from
    0 to 1. A missing text is empty; empty texts are like each other and nothing else. A table
    of one row follows itself. ``groups`` is the number of parts that are compared at once,
    by default four for each shuffle partition.
    """
    groups = groups or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # missing ids come last
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("key", F.coalesce("doc_id", F.lit(-(1 << 63))))
    greatest, some = rows.agg(F.max("key"), F.percentile_approx("key", [i / groups for i in range(groups)])).first()
    # ids that begin a group; every one of them is in the table, so no group is empty
    heads = np.array(sorted(set(some or []) - {greatest}), np.int64)

    @F.pandas_udf("array<int>")
    def places(keys: pd.Series) -> pd.Series:
        """The row's group, and for the first row of a group also -1 - g for the group g before it."""
        group = len(heads) - np.searchsorted(heads, keys)
        before = np.where(keys == greatest, len(heads), group - 1)
        begins = (keys == greatest) | np.isin(keys, heads)
        return pd.Series([[g, -1 - b] if begin else [g] for g, b, begin in zip(group.tolist(), before.tolist(), begins)])

    rows = rows.withColumn("place", F.explode(places("key"))).withColumn("follows", F.col("place") < 0)
    rows = rows.withColumn("group", F.when(F.col("follows"), -1 - F.col("place")).otherwise(F.col("place")))
    rows = rows.repartition("group").sortWithinPartitions("group", "follows", F.desc("key"), F.xxhash64("text"))
    return rows.select("doc_id", "text", "follows").mapInArrow(_compare, _COMPARED)
