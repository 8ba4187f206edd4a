"""Find benchmark passages in documents by Wu-Manber multi-pattern search over words."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthgrid.llm.arrays import NOT_ALNUM, mix, text_blocks, word_hashes, word_spans

TABLE_BITS = 20
LANE = 256
FACTORS = mix(np.arange(101, 104, dtype=np.uint64)) | np.uint64(1)


class PatternTable:
    """Shift table and suffix buckets for patterns of one length, in words.

    The last ``block`` words before a position tell how far the search may move
    on: as far as the nearest place of that block in any pattern, or past it.
    """

    def __init__(self, length: int):
        self.length, self.block = length, min(3, length)
        self.shift = np.full(1 << TABLE_BITS, length - self.block + 1, np.uint8 if length < 250 else np.int32)
        self.buckets: dict[int, list[tuple[tuple[bytes, ...], str | None]]] = defaultdict(list)

    def keys(self, hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Hash of the block that ends at each of the positions ``at``."""
        return mix(sum(hashes[at - k] * FACTORS[k] for k in range(self.block)))

    def add(self, words: list[bytes], hashes: np.ndarray, item: str | None) -> None:
        """All windows of one item."""
        m = self.length
        keys = self.keys(hashes, np.arange(self.block - 1, len(words)))
        slots = (keys >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        for j in range(self.block - 1, m):  # block end j in a window: the window's end is m - 1 - j further
            own = slots[j - self.block + 1 : len(words) - m + 1 + j - self.block + 1]
            self.shift[own] = np.minimum(self.shift[own], m - 1 - j)
        for start in range(len(words) - m + 1):
            self.buckets[int(keys[start + m - self.block])].append((tuple(words[start : start + m]), item))

    def search(self, data, starts, ends, hashes, first) -> Iterator[tuple[int, str | None]]:
        """(number of the last word, item) of every occurrence; long texts are searched in many places at once."""
        m = self.length
        begins, stops = first[:-1] + m - 1, first[1:]
        lanes = np.maximum(0, -(-(stops - begins) // LANE))
        row = np.repeat(np.arange(len(lanes)), lanes)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        at = begins[row] + nth * LANE
        stop = np.minimum(at + LANE, stops[row])
        while len(at):
            keys = self.keys(hashes, at)
            step = self.shift[(keys >> np.uint64(64 - TABLE_BITS)).astype(np.int64)].astype(np.int64)
            for k in np.flatnonzero(step == 0):
                p = int(at[k])
                for words, item in self.buckets.get(int(keys[k]), ()):
                    if all(bytes(data[starts[q] : ends[q]]).lower() == w for q, w in zip(range(p - m + 1, p + 1), words)):
                        yield p, item
            at = at + np.maximum(step, 1)
            live = at < stop
            at, stop = at[live], stop[live]


def build_tables(items: list[tuple[str | None, str | None]], window: int) -> dict[int, PatternTable]:
    """Pattern tables by length: ``window`` words, or all words of an item that has fewer."""
    tables: dict[int, PatternTable] = {}
    for item, text in items:
        data = np.frombuffer((text or "").encode(), np.uint8)
        starts, ends, _ = word_spans(data, np.array([0, len(data)]), NOT_ALNUM)
        if len(starts):
            m = min(window, len(starts))
            words = [bytes(data[a:b]).lower() for a, b in zip(starts, ends)]
            tables.setdefault(m, PatternTable(m)).add(words, word_hashes(data, starts, ends), item)
    return tables


def _scan(tables: dict[int, PatternTable], schema: pa.Schema):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            starts, ends, first = word_spans(data, offsets, NOT_ALNUM)
            hashes = word_hashes(data, starts, ends)
            spans, items = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
            found = defaultdict(list)
            for table in tables.values():
                for last, item in table.search(data, starts, ends, hashes, first):
                    found[int(np.searchsorted(first, last, "right")) - 1].append((last - table.length + 1, last + 1, item))
            for row, hits in found.items():
                own = [(s["first"], s["last"]) for s in spans[row]] + [(a - first[row], b - first[row] - 1) for a, b, _ in hits]
                merged: list[list[int]] = []
                for a, b in sorted(own):
                    if merged and a <= merged[-1][1] + 1:
                        merged[-1][1] = max(merged[-1][1], b)
                    else:
                        merged.append([a, b])
                spans[row] = [{"first": int(a), "last": int(b)} for a, b in merged]
                items[row] = sorted({*items[row], *(i for _, _, i in hits if i is not None)})
            made = {"n_words": np.diff(first), "spans": spans, "items": items}
            yield pa.RecordBatch.from_arrays(
                [pa.array(made[f.name], f.type) if f.name in made else batch.column(f.name).cast(f.type) for f in schema], schema=schema
            )

    return scan


def benchmark_hits(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, block_words: int = 2_000_000
) -> DataFrame:
    """Where each document repeats ``window`` consecutive words of a benchmark item.

    Words are runs of digits, letters and non-ASCII characters, A-Z lower-cased;
    an item of fewer words is searched for as a whole. Returns one row per
    document: ``doc_id``, ``n_words``, ``spans`` (word ranges inside
    occurrences, merged, both ends included) and ``items`` (ids of the items
    found, as sorted strings).

    The benchmark is read in blocks of about ``block_words`` words; each block's
    tables go to all tasks and the documents are scanned once per block, so its
    size is not limited by memory. Null and empty texts have no words; items
    with a null id mark spans but aren't listed; an empty benchmark finds nothing.
    """
    spark = documents.sparkSession
    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"), F.expr("cast(array() as array<struct<first:int,last:int>>)").alias("spans"), F.expr("cast(array() as array<string>)").alias("items"))
    result = f"doc_id {kind}, text string, n_words long, spans array<struct<first:int,last:int>>, items array<string>"
    schema = pa.schema([
        ("doc_id", _arrow_type(kind)), ("text", pa.string()), ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))), ("items", pa.list_(pa.string())),
    ])
    block, size, scanned = [], 0, False
    for item in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        block.append((item[0], item[1]))
        size += len(item[1] or "") // 5
        if size >= block_words:
            rows, block, size, scanned = rows.mapInArrow(_scan(build_tables(block, window), schema), result), [], 0, True
    if block or not scanned:
        rows = rows.mapInArrow(_scan(build_tables(block, window), schema), result)
    return rows.drop("text")


def _arrow_type(kind: str) -> pa.DataType:
    return {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]
