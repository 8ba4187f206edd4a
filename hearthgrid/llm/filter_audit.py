"""How the filters of a corpus overlap: what each removes, in every order.

Whether a text repeats an earlier one is found with radix tries. Each task first
inserts its own texts into a compressed trie with the least id at every
terminal, so at most one copy of a text leaves a task. These go to ranges of
texts, bounded by prefixes just long enough to tell sampled texts apart, where
further tries settle the rest. Every document then is a mask of the filters it
fails, and the masks' counts are all that the orders need.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from hashlib import md5
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")

SIGNS = b"#$%&*|"
NOT_CAPITALS = bytes(b for b in range(256) if not ord("A") <= b <= ord("Z"))
#: All bytes but those that go on with a character in UTF-8.
NOT_CONTINUING = bytes(b for b in range(256) if not 0x80 <= b < 0xC0)

#: Text bytes that a trie takes before a new one is begun, and that a range should hold.
TRIE_BYTES = 32 << 20
#: Ranges at most, and sampled texts for each: they bound what the driver gets.
MOST_RANGES, SAMPLES = 10_000, 20
#: Leading bytes of a text by which ranges are told apart; texts that share them are parted by their checksum.
HEAD = 200

SETTLED = pa.schema([("doc_id", pa.int64()), ("part", pa.string()), ("mask", pa.int32()), ("n", pa.int64()), ("place", pa.int32()), ("key", pa.binary()), ("text", pa.binary())])


class Trie:
    """A compressed trie of byte strings; a terminal holds the least id of its text and the counted values that came with it."""

    def __init__(self):
        self.root: dict[int, list] = {}  # first byte (-1: the empty text): [label, children, terminal]

    def add(self, text: bytes, doc_id: float, values: dict) -> tuple[float, dict] | None:
        """Insert a text. Returns the id and values that are now known to repeat the text of a smaller id."""
        at, children, node = 0, self.root, None
        while node is None or at < len(text):
            first = text[at] if text else -1
            node = children.get(first)
            if node is None:
                node = children[first] = [text[at:], {}, None]
                break
            label = node[0]
            if not text.startswith(label, at):
                same = common_length(label, text, at)
                children[first] = [label[:same], {label[same]: node}, None]
                node[0] = label[same:]
                node = children[first]
            at, children = at + len(node[0]), node[1]
        least = node[2]
        if least is None or doc_id < least[0]:
            node[2] = (doc_id, values)
            return least
        if doc_id > least[0]:
            return doc_id, values
        for value, n in values.items():  # a repeated id
            least[1][value] = least[1].get(value, 0) + n
        return None

    def terminals(self) -> Iterator[tuple[bytes, float, dict]]:
        """Every text with its least id and that id's values."""
        ahead = [(b"", node) for node in self.root.values()]
        while ahead:
            before, (label, children, least) = ahead.pop()
            if least:
                yield before + label, *least
            ahead += [(before + label, node) for node in children.values()]


def common_length(label: bytes, text: bytes, at: int = 0) -> int:
    """Length of the longest prefix of ``label`` that ``text`` has at ``at``, found by halving."""
    low, high = 0, len(label)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(label[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


def failed_filters(text: bytes) -> int:
    """The mask of the filters A to D that a text fails: few words, few different words, capitals, signs."""
    words = text.split()  # at the six ASCII blanks
    n_chars = len(text) - len(text.translate(None, NOT_CONTINUING))
    capitals = len(text.translate(None, NOT_CAPITALS))
    failed = len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 3 * n_chars, len(text.translate(None, SIGNS)) < len(text)
    return sum(1 << k for k, fails in enumerate(failed) if fails)


def range_key(text: bytes) -> bytes:
    return text[:HEAD] + md5(text).digest()


def range_bounds(documents: DataFrame) -> list[bytes]:
    """Where ranges of texts begin: the shortest prefixes that part sampled texts. Copies of a text count once.

    There are several ranges for each shuffle partition, so that these get about equal shares.
    """
    text = F.coalesce("text", F.lit(""))
    n, size = documents.select(F.count("*"), F.sum(F.octet_length(text))).first()
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = min(MOST_RANGES, max(4 * partitions, (size or 0) // TRIE_BYTES))
    key = F.concat(F.substring(F.encode(text, "UTF-8"), 1, HEAD), F.unhex(F.md5(text)))
    drawn = F.pmod(F.xxhash64(text), F.lit(max(1, n // (SAMPLES * ranges)))) == 0
    keys = sorted(bytes(r.key) for r in documents.where(drawn).select(key.alias("key")).distinct().collect())
    picked = sorted({k * len(keys) // ranges for k in range(1, ranges)} - {0})
    return [keys[k][: common_length(keys[k], keys[k - 1]) + 1] for k in picked]


def settle(batches: Iterator[pa.RecordBatch], read: Callable[[pa.RecordBatch], Iterator[tuple]], bounds: list[bytes] | None) -> Iterator[pa.RecordBatch]:
    """Pass on rows of masks, with REPEATED where the task's texts show it.

    With ``bounds``, least ids keep their texts and get the range in which other
    tasks' copies meet them. Without, they are final; texts must then come sorted
    by ``range_key``, so that a new trie can begin between two texts.
    """
    trie, held, last, out = Trie(), 0, None, []

    def put(doc_id: float, values: dict, flag: int, text: bytes | None = None) -> None:
        key = range_key(text) if text is not None else None
        place = -1 - len(out) % 4096 if text is None else bisect_right(bounds, key)
        out.extend((None if doc_id == np.inf else doc_id, part, mask | flag, n, place, key, text) for (part, mask), n in values.items())

    def batch() -> pa.RecordBatch:
        columns = list(zip(*out)) or [()] * len(SETTLED)
        out.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, SETTLED)], schema=SETTLED)

    def close() -> Iterator[pa.RecordBatch]:
        size = 0
        for text, doc_id, values in trie.terminals():
            put(doc_id, values, 0, text if bounds is not None else None)
            size += len(text)
            if size > TRIE_BYTES // 8:
                yield batch()
                size = 0
        yield batch()

    for rows in batches:
        for doc_id, part, mask, n, text in read(rows):
            doc_id = np.inf if doc_id is None else doc_id
            if text is None:
                put(doc_id, {(part, mask): n}, 0)
                continue
            if held > TRIE_BYTES and text != last:
                yield from close()
                trie, held = Trie(), 0
            repeat = trie.add(text, doc_id, {(part, mask): n})
            if repeat:
                put(*repeat, REPEATED)
            held, last = held + len(text), text
        yield batch()
    yield from close()


def failure_masks(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (its ``lang``), ``mask`` of failed filters and ``n`` for all documents.

    Bit k of a mask stands for the k-th of ``FILTERS``. A null text is empty, a
    null ``lang`` the empty string. A document fails E if a smaller id has the same
    text; a null id counts as the greatest. Rows that repeat an id, text and part are one row with their number ``n``.
    """
    bounds = range_bounds(documents)

    def raw(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, part, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "part", "text"))):
            yield doc_id, part, failed_filters(text), 1, text

    def masked(batch: pa.RecordBatch) -> Iterator[tuple]:
        return zip(*(batch.column(c).to_pylist() for c in ("doc_id", "part", "mask", "n", "text")))

    kind = "doc_id long, part string, mask int, n long, place int, key binary, text binary"
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"), F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"))
    met = texts.mapInArrow(lambda batches: settle(batches, raw, bounds), kind).repartition("place").sortWithinPartitions("key")
    return met.mapInArrow(lambda batches: settle(batches, masked, None), kind).select("doc_id", "part", "mask", "n")


AUDIT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def audit_part(counts: pd.DataFrame) -> pd.DataFrame:
    """All orders and steps for one part, from the counts of its masks (32 rows at most)."""
    mask, (n, good, toxic) = counts["mask"].to_numpy(), counts[["n", "good", "toxic"]].to_numpy().T
    rows, shapley = [], dict.fromkeys(FILTERS, 0)
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            fails, gone = mask & bit != 0, mask & before != 0
            here = fails & ~gone
            before |= bit
            shapley[name] += n[here].sum()
            rows.append(("".join(order), step, n[mask & before == 0].sum(), n[here].sum(), n[fails & gone].sum(), n[mask == bit].sum(), good[here].sum(), toxic[here].sum()))
    out = pd.DataFrame(rows, columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"])
    out.insert(0, "part", counts["part"].iloc[0])
    out["shapley"] = [shapley[order[step - 1]] for order, step in zip(out["filter_order"], out["step"])]
    return out


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """For each part, order of the five filters and step: how many documents stay, go, and went before.

    ``labels`` marks good (``quality`` 1) and toxic (``toxic`` 1) documents; a
    document with several rows there counts as marked if one marks it.
    ``shapley`` is what the step's filter removes, summed over all orders. An
    empty table gives no rows.
    """
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    marked = failure_masks(documents).join(marks, "doc_id", "left")
    sums = [F.sum(F.col("n") * F.coalesce(c, F.lit(0))).alias(c) for c in ("good", "toxic")]
    return marked.groupBy("part", "mask").agg(F.sum("n").alias("n"), *sums).groupBy("part").applyInPandas(audit_part, AUDIT)
