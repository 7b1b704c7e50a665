"""Token ids of documents as length-delimited binary records with an offset index.

A record file is a plain sequence of frames: the payload's length (unsigned 64-bit), a
masked CRC-32C of those eight bytes, the payload, and a masked CRC-32C of the payload, all
little-endian; common record readers take such files. The payload holds a document's ids as
unsigned 16-bit numbers, or 32-bit ones for vocabularies beyond 65,536. A separate Parquet
index names file, offset and length of every record, so that a loader can read records in
any order. Only files named in the index belong to the output: a task that is run again
writes a new file, and what a lost attempt left behind is never read.
"""

from __future__ import annotations

import json
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .words import parts, split_words

INDEX_SCHEMA = "doc_id long, shard long, file string, offset long, n_bytes long, width int"
READ_SCHEMA = "doc_id long, shard long, first long, n_tokens long, ids_crc32 long"

INDEX_COLUMNS, READ_COLUMNS = ([c.split()[0] for c in s.split(", ")] for s in (INDEX_SCHEMA, READ_SCHEMA))

#: Encoded words and pieces of each kind that a worker keeps before it starts anew; bounds its memory.
CACHED_WORDS = 1_000_000
#: Bytes of a file read at once.
READ_BYTES = 8_000_000
_FRAME = 16  # bytes of a frame besides its payload


class Crc32c:
    """CRC-32C (reversed polynomial 0x82F63B78) of many byte strings at once.

    Bytes go through the checksum in blocks of 64, all blocks side by side; the blocks'
    sums are then shifted to their places, which is linear, and joined by exclusive or.
    """

    BLOCK = 64

    def __init__(self) -> None:
        value = np.arange(1 << 16, dtype=np.uint32)
        for _ in range(16):
            value = np.where(value & 1, (value >> 1) ^ np.uint32(0x82F63B78), value >> 1)
        self._low = value  # after two bytes
        self._word = (self._apply16(value), value)  # after four bytes, by lower and upper half
        byte = np.arange(1 << 16, dtype=np.uint32)
        high = np.arange(1 << 16, dtype=np.uint32) << np.uint32(16)
        for _ in range(8):
            byte = np.where(byte & 1, (byte >> 1) ^ np.uint32(0x82F63B78), byte >> 1)
            high = np.where(high & 1, (high >> 1) ^ np.uint32(0x82F63B78), high >> 1)
        self._shifts = [(byte, high)]  # appending 2**k zero bytes
        for _ in range(39):
            now = self._shifts[-1]
            self._shifts.append((self._use(now, now[0]), self._use(now, now[1])))

    def _apply16(self, crc: np.ndarray) -> np.ndarray:
        return self._low[crc & 0xFFFF] ^ (crc >> np.uint32(16))

    @staticmethod
    def _use(shift: tuple[np.ndarray, np.ndarray], crc: np.ndarray) -> np.ndarray:
        return shift[0][crc & 0xFFFF] ^ shift[1][crc >> np.uint32(16)]

    def _append_zeros(self, crc: np.ndarray, n: np.ndarray) -> np.ndarray:
        crc = crc.copy()
        for k in range(int(n.max(initial=0)).bit_length()):
            at = np.flatnonzero(n >> k & 1)
            crc[at] = self._use(self._shifts[k], crc[at])
        return crc

    def __call__(self, parts: list[bytes]) -> np.ndarray:
        """The checksum of each byte string."""
        if not parts:
            return np.zeros(0, np.uint32)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        blocks = np.maximum(1, -(-sizes // self.BLOCK))
        # leading zeros leave a checksum that starts at zero as it is
        data = b"".join(x for p, n in zip(parts, (blocks * self.BLOCK - sizes).tolist()) for x in (bytes(n), p))
        words = np.frombuffer(data, "<u4").reshape(-1, self.BLOCK // 4)
        crc = np.zeros(len(words), np.uint32)
        for column in words.T:
            crc = crc ^ column
            crc = self._word[0][crc & 0xFFFF] ^ self._word[1][crc >> np.uint32(16)]
        starts = np.cumsum(blocks) - blocks
        after = np.repeat(starts + blocks, blocks) - 1 - np.arange(len(crc))
        total = np.bitwise_xor.reduceat(self._append_zeros(crc, after * self.BLOCK), starts)
        return total ^ self._append_zeros(np.full(len(parts), 0xFFFFFFFF, np.uint32), sizes) ^ np.uint32(0xFFFFFFFF)


def _masked(crc: np.ndarray) -> np.ndarray:
    return ((crc >> np.uint32(15)) | (crc << np.uint32(17))) + np.uint32(0xA282EAD8)


def frame(payloads: list[bytes], crc: Crc32c) -> list[bytes]:
    """Each payload with its length and checksums around it."""
    heads = [len(p).to_bytes(8, "little") for p in payloads]
    sums = _masked(crc(heads + payloads)).astype("<u4").tobytes()
    n = len(payloads)
    return [b"".join((h, sums[4 * i : 4 * i + 4], p, sums[4 * (n + i) : 4 * (n + i) + 4])) for i, (h, p) in enumerate(zip(heads, payloads))]


def unframe(frames: list[bytes], crc: Crc32c) -> list[bytes]:
    """The payloads of whole frames; raises ``ValueError`` if a length or checksum is off."""
    heads, payloads = [f[:8] for f in frames], [f[12:-4] for f in frames]
    sums = b"".join([f[8:12] for f in frames] + [f[-4:] for f in frames])
    if any(int.from_bytes(h, "little") != len(p) for h, p in zip(heads, payloads)) or sums != _masked(crc(heads + payloads)).astype("<u4").tobytes():
        raise ValueError("a record does not match its length or checksum")
    return payloads


#: Settings of tokenizers whose splitting into pieces PIECE repeats for PLAIN text: lower-case
#: letters, single digits, and other signs, with endings such as 's of their own.
_SPLITS = {
    "normalizer": {"type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
    ]},
}
#: Text of signs that have one form only: ASCII, Latin-1 and general punctuation.
PLAIN = re.compile("[\t-\r -~¡-¬®-ÿ‐-‧]*")
_LETTER, _DIGIT = "a-zß-öø-ÿªµº", "0-9²³¹¼½¾"
PIECE = re.compile(f"[{_LETTER}]+|[{_DIGIT}]|'(?:s|t|re|ve|m|ll|d)|[^\t-\r {_LETTER}{_DIGIT}]+")


class _Known(dict):
    """Remembers what ``encode`` returns for each key."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, key):
        self[key] = value = self.encode(key)
        return value


class _Encoder:
    """Texts to ids as bytes. With ``by_word``, each distinct word or piece of one is encoded once."""

    def __init__(self, tokenizer_json: str, end_id: int | None, by_word: bool):
        from tokenizers import Tokenizer

        self.tokenizer, self.by_word = Tokenizer.from_str(tokenizer_json), by_word
        self.type = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.end = b"" if end_id is None else np.array([end_id], self.type).tobytes()
        self.words: dict[bytes, bytes] = {}
        self.pieces = _Known(self._encode_piece)
        settings = json.loads(tokenizer_json)
        self.by_piece = by_word and all(settings[name] == value for name, value in _SPLITS.items())
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        if self.by_piece:
            # how the model spells each sign
            signs = [c for c in map(chr, range(33, 0x2028)) if PLAIN.fullmatch(c) and c == c.lower()]
            self.spelling = str.maketrans({c: self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in signs})

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.type).tobytes() for x in found]

    def _encode_piece(self, piece: str) -> bytes:
        tokens = self.tokenizer.model.tokenize(piece.translate(self.spelling))
        return np.array([token.id for token in tokens], self.type).tobytes()

    def _by_piece(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, PIECE.findall(text.lower())))

    def _by_word(self, text: str) -> bytes:
        [words], known = split_words([text]), self.words
        new = list(set(words).difference(known))
        known.update(zip(new, self._encode([w.decode("utf-8", "replace") for w in new])))
        return b"".join(map(known.__getitem__, words))

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        if not self.by_word:
            return [x + self.end for x in self._encode([t if isinstance(t, str) else "" for t in texts])]
        for known in self.words, self.pieces:
            if len(known) > CACHED_WORDS:
                known.clear()
        plain = lambda t: self.by_piece and PLAIN.fullmatch(t) and not any(token in t for token in self.special)
        return [((self._by_piece if plain(t) else self._by_word)(t) if t else b"") + self.end for t in texts]


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str, end_id: int | None, by_word: bool) -> _Encoder:
    """One encoder for all tasks of a worker, so that later tasks find common words encoded."""
    return _Encoder(tokenizer_json, end_id, by_word)


def write_token_records(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int | None = None,
    by_word: bool = False,
    order: list[str | Column] | None = None,
) -> DataFrame:
    """Encode each document's whole ``text`` and write record files and their index.

    Documents are written in ascending ``doc_id`` (missing ids first, equal ids by a hash of
    the text), or by ``order``; one file per sorted partition. ``end_id`` is appended to each
    document. A missing or empty text has only that id, or an empty payload. ``by_word``
    encodes every distinct word once, which gives the same ids for tokenizers that split at
    white space and drop it, and is several times faster. Other columns of ``docs`` are
    ignored. ``folder`` must not exist yet and be readable from every machine; pyarrow opens
    it by its URI. Returns the index, read from ``folder``/index.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    base = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    base = base.replace("file:/", "file:///", 1) if base.startswith("file:/") and not base.startswith("file://") else base
    base = re.sub("^s3[an]:", "s3:", base)  # pyarrow knows such stores by this name only

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        encoder, crc, offset, out = _encoder(tokenizer_json, end_id, by_word), Crc32c(), 0, None
        name = f"{base}/records/shard-{shard:06d}-{uuid.uuid4().hex}.rec"
        for part in parts(batches):
            payloads = encoder(part.column("text").to_pylist())
            if out is None:
                store, path = fs.FileSystem.from_uri(name)
                store.create_dir(path.rpartition("/")[0], recursive=True)
                out = store.open_output_stream(path)
            out.write(b"".join(frame(payloads, crc)))
            sizes = np.fromiter(map(len, payloads), np.int64, len(payloads))
            ends = offset + np.cumsum(sizes + _FRAME)
            offset, n, width = int(ends[-1]), part.num_rows, int(encoder.type[-1])
            columns = [part.column("doc_id"), [shard] * n, [name] * n, ends - sizes - _FRAME, sizes, pa.array([width] * n, pa.int32())]
            yield pa.RecordBatch.from_arrays([pa.array(c) if not isinstance(c, pa.Array) else c for c in columns], INDEX_COLUMNS)
        if out is not None:
            out.close()

    keys = order or [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    rows = docs.orderBy(*keys).select("doc_id", "text")
    index = rows.mapInArrow(write, INDEX_SCHEMA)
    index.write.parquet(f"{folder}/index")
    return read_index(docs.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: document, file, place in the file, offset and payload length."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read all record files back, check them, and sum up each document.

    Returns per document its doc_id, start (ids in all records before it), n_tokens, and
    ids_crc32, the CRC-32 of its ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        crc, name, source, first = Crc32c(), None, None, 0
        for batch in batches:
            files = batch.column("file").to_pylist()
            offsets, n_bytes, widths = (batch.column(c).to_numpy() for c in ("offset", "n_bytes", "width"))
            new_part = [a != b or x != y for a, b, x, y in zip(files, files[1:], offsets // READ_BYTES, offsets[1:] // READ_BYTES)]
            cuts = [0, *(np.flatnonzero(new_part) + 1).tolist(), len(files)]
            for a, b in zip(cuts, cuts[1:]):
                if files[a] != name:
                    store, path = fs.FileSystem.from_uri(files[a])
                    name, source, first = files[a], store.open_input_file(path), 0
                starts = offsets[a:b] - offsets[a]
                ends = starts + n_bytes[a:b] + _FRAME
                data = source.read_at(int(ends[-1]), int(offsets[a]))
                payloads = unframe([data[i:j] for i, j in zip(starts.tolist(), ends.tolist())], crc)
                ids = [np.frombuffer(p, f"<u{w}") for p, w in zip(payloads, widths[a:b])]
                sizes = np.fromiter(map(len, ids), np.int64, len(ids))
                sums = [zlib.crc32(x.astype("<u4").tobytes()) for x in ids]
                columns = [first + np.cumsum(sizes) - sizes, sizes, np.array(sums, np.int64)]
                first += int(sizes.sum())
                few = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([few.column("doc_id"), few.column("shard"), *map(pa.array, columns)], READ_COLUMNS)

    index = read_index(spark, folder)
    files = index.groupBy("shard").agg(F.sum(F.col("n_bytes") / F.col("width")).cast("long").alias("ids"))
    before = files.select("shard", (F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")).alias("before"))
    rows = index.repartition("file").sortWithinPartitions("file", "offset").mapInArrow(read, READ_SCHEMA)
    # one small row per file
    return rows.join(F.broadcast(before), "shard").select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")

