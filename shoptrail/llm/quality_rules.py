"""Quality rules as a short-circuit cascade.

A document is kept if no rule rejects it, so the order of the rules changes the cost and
never the result. On a sample of the documents, every rule is timed and its rejections are
counted; rules then run by rejections per second, each only on the documents that those
before it let through. What several rules measure is measured once.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from .words import Numbered, mix, parts, split_words

_SPACE = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"
_NOT_CAPITALS = bytes(set(range(256)) - set(range(65, 91)))


def _count(texts: list[str], characters: str) -> list[int]:
    return [sum(map(t.count, characters)) for t in texts]


def _repeated_lines(text: str) -> int:
    lines = [x for x in text.split("\n") if x.strip(_SPACE)]
    return len(lines) - len(set(lines))


def _repeated_words(words: list[list[bytes]]) -> np.ndarray:
    """Words that lie in a window of three words found twice or more in their text."""
    found = Numbered(words)
    ids, doc, n = found.ids, found.doc, max(0, len(found.ids) - 2)
    key = mix(mix(mix(ids[:n], 1) ^ ids[1 : n + 1].astype(np.uint64), 2) ^ ids[2:].astype(np.uint64), 3) + mix(doc[:n], 4)
    at = np.flatnonzero(doc[:n] == doc[2:])
    at = at[np.argsort(key[at])]
    same = key[at[1:]] == key[at[:-1]]
    covered = np.zeros(len(ids) + 2, bool)
    for shift in range(3):
        covered[at[1:][same] + shift] = True
        covered[at[:-1][same] + shift] = True
    return np.bincount(doc[covered[: len(ids)]], minlength=len(words))


#: What can be measured of a document; each function takes the texts and their words.
MEASURES: dict[str, Callable[[list[str], list[list[bytes]]], Sequence[int]]] = {
    "n_words": lambda texts, words: list(map(len, words)),
    "word_chars": lambda texts, words: np.subtract(list(map(len, texts)), _count(texts, _SPACE)),
    "n_symbols": lambda texts, words: _count(texts, _SYMBOLS),
    "n_dup_lines": lambda texts, words: list(map(_repeated_lines, texts)),
    "n_repeat_words": lambda texts, words: _repeated_words(words),
    "n_capitals": lambda texts, words: [len(t.encode("utf-8", "surrogatepass").translate(None, _NOT_CAPITALS)) for t in texts],
    "n_exclamations": lambda texts, words: _count(texts, "!"),
}


class Measured:
    """Some documents, measured as far as rules have asked."""

    def __init__(self, texts: Sequence[str | None]):
        self.texts = [t if isinstance(t, str) else "" for t in texts]
        self.words = split_words(self.texts)
        self._known: dict[str, np.ndarray] = {}

    def __call__(self, name: str, rows: np.ndarray) -> np.ndarray:
        """The measure ``name`` of the documents ``rows``."""
        known = self._known.setdefault(name, np.full(len(self.texts), -1, np.int64))
        new = rows[known[rows] < 0]
        if len(new):
            known[new] = MEASURES[name]([self.texts[i] for i in new], [self.words[i] for i in new])
        return known[rows]


@dataclass(frozen=True)
class Rule:
    """Rejects a document if ``measure`` exceeds ``most`` times the measure ``per``, or is under ``least``."""

    name: str
    measure: str
    most: float | None = None
    per: str | None = None
    least: int | None = None

    def rejects(self, documents: Measured, rows: np.ndarray) -> np.ndarray:
        value = documents(self.measure, rows)
        bad = np.zeros(len(rows), bool) if self.least is None else value < self.least
        return bad if self.most is None else bad | (value > self.most * (documents(self.per, rows) if self.per else 1))


#: Rules for prose: long enough, not repetitive, not made of symbols, capitals or shouts.
RULES = (
    Rule("short", "n_words", least=50),
    Rule("repeated words", "n_repeat_words", 0.5, "n_words"),
    Rule("repeated lines", "n_dup_lines", 0.1, "n_words"),
    Rule("symbols", "n_symbols", 0.1, "n_words"),
    Rule("capitals", "n_capitals", 0.3, "word_chars"),
    Rule("exclamations", "n_exclamations", 0.2, "n_words"),
)


def rule_order(docs: DataFrame, rules: Sequence[Rule] = RULES, fraction: float = 0.01) -> list[Rule]:
    """The rules by rejections per second of run time on a sample of ``docs``.

    The sample is ``fraction`` of the documents, chosen by a hash of the text. Rules that
    reject nothing there come last, cheap ones first; without a sample the order stays.
    """

    def trial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            for i, rule in enumerate(rules):
                documents = Measured(part.column("text").to_pylist())
                began = time.perf_counter()
                bad = int(rule.rejects(documents, np.arange(part.num_rows)).sum())
                yield pa.RecordBatch.from_pydict({"rule": [i], "bad": [bad], "seconds": [time.perf_counter() - began]})

    sample = docs.select("text").where(F.abs(F.xxhash64("text") % 1_000_000) < fraction * 1_000_000)
    found = sample.mapInArrow(trial, "rule long, bad long, seconds double").groupBy("rule").agg(F.sum("bad"), F.sum("seconds"))
    rate = {i: (bad / max(s, 1e-9), -s) for i, bad, s in found.collect()}  # one row per rule
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: rate.get(i, (0, 0)), reverse=True)]


def apply_quality_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, measures: Sequence[str] = (), sample_fraction: float = 0.01
) -> DataFrame:
    """Every row and column of ``docs`` with ``kept``: false if any rule rejects its ``text``.

    ``measures`` names measures to add as columns; they are taken of every document, while
    rules measure only what is still undecided. A missing text counts as empty and is
    rejected as too short by the default rules. New columns replace ones of the same name.
    """
    ordered = rule_order(docs, rules, sample_fraction)
    old = docs.drop(*measures, "kept")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            documents = Measured(part.column("text").to_pylist())
            every = left = np.arange(part.num_rows)
            new = [pa.array(documents(m, every)) for m in measures]
            for rule in ordered:
                left = left[~rule.rejects(documents, left)]
            yield pa.RecordBatch.from_arrays([*part.columns, *new, pa.array(np.isin(every, left))], [*part.schema.names, *measures, "kept"])

    new_fields = [StructField(m, LongType()) for m in measures] + [StructField("kept", BooleanType())]
    return old.mapInArrow(judge, StructType(old.schema.fields + new_fields))
