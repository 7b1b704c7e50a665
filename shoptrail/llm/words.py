"""Words of whole texts as arrays, shared by the operators that run in Python workers.

A word is a run of characters other than space and the control characters 9 to 13, which
is what ``bytes.split()`` returns on UTF-8 text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_digest

#: Characters of text handled at once in a worker; bounds its memory whatever the batch.
CHUNK_CHARS = 1_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX2 = np.uint64(0xBF58476D1CE4E5B9)


def parts(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in parts of about ``CHUNK_CHARS`` bytes of text."""
    for batch in batches:
        if batch.num_rows:
            sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // CHUNK_CHARS)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                yield batch.slice(a, b - a)


def split_words(texts: Sequence[str | None], lower: bool = False) -> list[list[bytes]]:
    """The words of each text as UTF-8; a missing text has none. ``lower`` folds A-Z only."""
    raw = (t.encode("utf-8", "surrogatepass") if isinstance(t, str) else b"" for t in texts)
    return [t.lower().split() for t in raw] if lower else [t.split() for t in raw]


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Well-mixed 64-bit hashes of 64-bit values."""
    with np.errstate(over="ignore"):
        x = (values.astype(np.uint64) + np.uint64(seed) * _MIX) * _MIX2
        x ^= x >> np.uint64(31)
        x *= _MIX
        return x ^ (x >> np.uint64(29))


def word_hashes(vocabulary: list[bytes]) -> np.ndarray:
    """A 64-bit hash for each word."""
    return np.frombuffer(b"".join(map(xxh3_64_digest, vocabulary)), ">u8").astype(np.uint64)


def number_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """The words of a column of texts, A-Z in lower case and one empty word after each text, as numbers.

    Returns the number and the bytes of every word, how many each text has and the word of each
    number. A missing text has the empty word only.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(data.slice(offsets[0], offsets[-1] - offsets[0]).to_pybytes().lower() if data else b"", np.uint8)
    offsets = offsets - offsets[0]
    letter = (data != 32) & (data - np.uint8(9) > 4)
    first, last = letter.copy(), letter.copy()
    first[1:] &= ~letter[:-1]
    last[:-1] &= ~letter[1:]
    filled = np.diff(offsets) > 0  # words end with their text
    for marks, edges in (first, offsets[:-1][filled]), (last, offsets[1:][filled] - 1):
        marks[edges] = letter[edges]
    starts = np.flatnonzero(first)
    ends = np.searchsorted(starts, offsets[1:])
    lengths = np.insert(np.flatnonzero(last) - starts + 1, ends, 0)
    places = np.concatenate([[0], np.cumsum(lengths)])
    kind = pa.binary() if places[-1] < 1 << 31 else pa.large_binary()  # numbered in half the time if short places do
    places = places.astype(np.int32 if kind == pa.binary() else np.int64)
    words = pa.Array.from_buffers(kind, len(lengths), [None, pa.py_buffer(places), pa.py_buffer(data[letter])])
    words = words.dictionary_encode()
    return words.indices.to_numpy().astype(np.int64), lengths, np.diff(ends, prepend=0) + 1, words.dictionary.cast(pa.large_binary())


class Numbered:
    """Words of several texts as numbers: equal words, equal number.

    ``ids`` runs over all words of all texts, ``sizes`` has the words of each text,
    ``doc`` the text each word belongs to and ``vocabulary`` the word of each number.
    """

    def __init__(self, texts: list[list[bytes]]):
        numbers: dict[bytes, int] = defaultdict(count().__next__)
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ids = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, int(self.sizes.sum()))
        self.doc = np.repeat(np.arange(len(texts)), self.sizes)
        self.vocabulary = list(numbers)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash for each number."""
        return word_hashes(self.vocabulary)


def shingle_hashes(words: np.ndarray, sizes: np.ndarray, k: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words and the text each belongs to.

    ``words`` has the word hashes of all texts, ``sizes`` the words of each. A text of
    1 to ``k - 1`` words has one shingle of all its words; one without words has none.
    """
    with np.errstate(over="ignore"):
        doc = np.repeat(np.arange(len(sizes)), sizes)
        ends = np.cumsum(sizes)
        whole = np.zeros(max(0, len(words) - k + 1), np.uint64)
        for i in range(k):
            whole = whole * _MIX + words[i : i + len(whole)]
        keep = doc[: len(whole)] == doc[k - 1 :] if len(whole) else np.zeros(0, bool)
        out, of = mix(whole[keep], k), doc[: len(whole)][keep]
        short = np.flatnonzero((sizes > 0) & (sizes < k))
        if len(short):
            rest = np.zeros(len(short), np.uint64)
            for j, d in enumerate(short):
                for w in words[ends[d] - sizes[d] : ends[d]]:
                    rest[j] = rest[j] * _MIX + w
            out, of = np.concatenate([out, mix(rest, 1)]), np.concatenate([of, short])
            order = np.argsort(of, kind="stable")
            out, of = out[order], of[order]
    return out, of
