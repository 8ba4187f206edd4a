"""Pack whole documents into fixed-length token sequences along a Hilbert curve.

Neighbours on the curve have similar words, so a sequence holds related texts.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthgrid.llm.arrays import mix, text_blocks, word_hashes, word_spans

BINS = 4096
DIMENSIONS = 4
BITS = 12
#: Words whose ids a worker keeps; beyond that it starts anew.
KNOWN_WORDS = 300_000

#: A comma or full stop that is a pre-token of its own, as it stands between an ASCII letter or digit and a blank; and one that may not be.
ALONE = re.compile(r"(?<=[A-Za-z0-9])([,.]) ")
DOUBTFUL = re.compile(r"[^A-Za-z0-9\s][,.] ")

#: Ranges of the curve for each task, at most in all, and sampled documents for each.
RANGES, MOST_RANGES, SAMPLES = 16, 20_000, 10


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of integer points (rows) with ``bits`` bits in each dimension."""
    x = [c.astype(np.int64) for c in points.T]
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for i in range(len(x)):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] = np.where(high, x[0] ^ (q - 1), x[0]) ^ swap
            x[i] = x[0] if i == 0 else x[i] ^ swap
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    flip = np.zeros_like(x[0])
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        flip = np.where(x[-1] & q, flip ^ (q - 1), flip)
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for c in x:
            key = (key << 1) | (((c ^ flip) >> b) & 1)
    return key


def curve_positions(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each text's mean hashed word vector, projected to few dimensions and placed on the curve."""
    signs = 1 - 2 * (mix(np.arange(BINS * DIMENSIONS, dtype=np.uint64)) & np.uint64(1)).astype(np.float64)
    starts, ends, first = word_spans(data, offsets)
    bins = (word_hashes(data, starts, ends) >> np.uint64(52)).astype(np.int64)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    total = np.stack([np.bincount(row, column[bins], len(first) - 1) for column in signs.reshape(BINS, -1).T], 1)
    mean = total / np.maximum(1, np.diff(first))[:, None]
    spread = mean / (np.abs(mean) + 0.1)  # most means are small
    return hilbert_keys(((spread + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64), BITS)


class WordTokenizer:
    """Token ids of texts, word by word: the tokenizer's pre-tokens never contain a blank."""

    #: Stands between words that are encoded together; words that hold it are encoded alone.
    BETWEEN = "|"

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer, self.known = Tokenizer.from_file(path), {"": b""}
        self.between = self.ids([self.BETWEEN])[0]

    @staticmethod
    def words(text: str) -> list[str]:
        """The text cut at blanks, and before a comma or full stop that is a pre-token of its own."""
        text = text.replace("\n", " ")
        if DOUBTFUL.search(text):
            return ALONE.sub(r" \1 ", text).split(" ")
        return text.replace(", ", " , ").replace(". ", " . ").split(" ")

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(got.ids, "<u4") for got in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: list[str]) -> None:
        """Keep the ids of new words."""
        alone = [w for w in words if self.BETWEEN in w or len(self.between) != 1]
        self.known.update((w, ids.tobytes()) for w, ids in zip(alone, self.ids(alone)))
        together = [w for w in words if self.BETWEEN not in w] if len(alone) < len(words) else []
        for k in range(0, len(together), 2000):
            part = together[k : k + 2000]
            ids = self.ids([f" {self.BETWEEN} ".join(part)])[0]
            ends = [*np.flatnonzero(ids == self.between[0]).tolist(), len(ids)]
            data, at = ids.tobytes(), 0
            for word, end in zip(part, ends):
                self.known[word] = data[4 * at : 4 * end]
                at = end + 1

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Little-endian 32-bit ids of each text."""
        split = [self.words(t or "") for t in texts]
        new = list(set().union(*split).difference(self.known))
        self.learn(new)
        for words in split:
            yield b"".join(map(self.known.__getitem__, words))
        for word in new:
            if len(word) > 50:
                del self.known[word]
        if len(self.known) > KNOWN_WORDS:
            self.known = {"": b""}


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One for each worker, so that later tasks find its words known."""
    return WordTokenizer(path)


class Packer:
    """Cuts one task's documents into sequences; what is left at the end fills shorter ones of a power of two."""

    def __init__(self, size: int):
        self.size, self.open, self.filled, self.sequence = size, [], 0, TaskContext.get().partitionId() << 32
        self.done: list[tuple] = []

    def add(self, doc_id, ids: bytes, start: int, total: int) -> None:
        at = 0
        while at < len(ids):
            piece = ids[at : at + 4 * (self.size - self.filled)]
            self.open.append((doc_id, start + at // 4, piece, total))
            self.filled += len(piece) // 4
            at += len(piece)
            if self.filled == self.size:
                self.close()

    def close(self) -> None:
        offset = 0
        for doc_id, start, piece, total in self.open:
            self.done.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total, self.sequence, offset, piece))
            offset += len(piece) // 4
        self.open, self.filled, self.sequence = [], 0, self.sequence + 1

    def finish(self) -> None:
        rest, left = self.open, self.filled
        self.open, self.filled = [], 0
        self.size = 1 << left.bit_length() >> 1
        for doc_id, start, piece, total in rest:
            while piece:
                room = 4 * (self.size - self.filled)
                self.add(doc_id, piece[:room], start, total)
                start, piece, left = start + len(piece[:room]) // 4, piece[room:], left - len(piece[:room]) // 4
                if not self.filled:
                    self.size = 1 << left.bit_length() >> 1

    def batch(self, schema: pa.Schema) -> pa.RecordBatch:
        columns = list(zip(*self.done)) or [()] * 8
        self.done = []
        arrays = [pa.array(c, f.type) for c, f in zip(columns[:7], schema)]
        if "ids" in schema.names:
            ends = np.cumsum([0, *columns[2]], dtype=np.int32)
            arrays.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(columns[7]), "<i4"))))
        return pa.RecordBatch.from_arrays(arrays, schema=schema)


def pack_documents(documents: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 2, with_ids: bool = True) -> DataFrame:
    """Pack all texts into sequences of ``size`` tokens, similar documents together.

    ``tokenizer`` is the path of a tokenizer file that every worker can read; its
    pre-tokens must not span blanks. Each document gets ``end_id`` at its end and
    is cut where a sequence is full. Documents are range-sorted by their place on
    the curve and then by a hash of the id, so that many copies of one text spread
    over tasks. A sample of documents gives the ranges, so texts are hashed once. Each
    task fills its own sequences, and its last tokens go to shorter ones whose
    lengths are powers of two: nothing is padded. Sequence numbers are unique in
    one run, and may differ between runs.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``,
    ``offset`` (in the sequence) and, unless switched off, ``ids``. A null or
    empty text is a document of one token; repeated rows are packed each.
    """
    spark, kind = documents.sparkSession, documents.schema["doc_id"].dataType.simpleString()
    id_type, id_kind = (pa.string(), "string") if kind == "string" else (pa.int64(), "long")
    placed = pa.schema([("doc_id", id_type), ("text", pa.string()), ("curve", pa.int64()), ("part", pa.int32())])
    names = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    pieces = pa.schema([("doc_id", id_type), *((n, pa.int64()) for n in names), *[("ids", pa.list_(pa.int32()))] * with_ids])
    texts = documents.select("doc_id", "text", F.xxhash64("doc_id").alias("id_hash"))

    def keys(batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return curve_positions(data, offsets) << 15 | batch.column("id_hash").to_numpy() & 0x7FFF

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            yield pa.RecordBatch.from_arrays([pa.array(keys(*block))], ["key"])

    ranges = min(MOST_RANGES, RANGES * int(spark.conf.get("spark.sql.shuffle.partitions")))
    share = max(1, documents.count() // (SAMPLES * ranges))
    drawn = texts.where(F.pmod(F.shiftright("id_hash", 15), F.lit(share)) == 0).mapInArrow(sampled, "key long")
    found = np.sort(np.array([r.key for r in drawn.collect()], np.int64))
    bounds = found[np.arange(1, ranges) * len(found) // ranges] if len(found) else found

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            curve = keys(*block)
            part = np.searchsorted(bounds, curve, "right").astype(np.int32)
            columns = [block[0].column("doc_id").cast(id_type), block[0].column("text").cast(pa.string()), pa.array(curve), pa.array(part)]
            yield pa.RecordBatch.from_arrays(columns, schema=placed)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer, end = word_tokenizer(tokenizer), Packer(size), np.array([end_id], "<u4").tobytes()
        for batch, _, _ in text_blocks(batches, max_bytes=1 << 20):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), words.encode(batch.column("text").to_pylist())):
                packer.add(doc_id, ids + end, 0, len(ids) // 4 + 1)
            yield packer.batch(pieces)
        packer.finish()
        yield packer.batch(pieces)

    return (
        texts.mapInArrow(place, f"doc_id {id_kind}, text string, curve long, part int")
        .repartition("part")
        .sortWithinPartitions("curve")
        .mapInArrow(pack, f"doc_id {id_kind}, " + ", ".join(f"{n} long" for n in names) + ", ids array<int>" * with_ids)
    )
