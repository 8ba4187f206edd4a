"""Exact Jaccard self-join of documents on their word shingles, by token groups.

Documents that agree in bands of min-hashes are partitioned into groups, and each is
compared with a few core members of its group, which settles most links. The rarest
shingles of all members form the group's row in a token-group matrix. A document that
finds none of its own in a row overlaps too little with every member; only the other
groups are opened and compared with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthgrid.llm.arrays import mix, shingles, text_blocks, word_hashes, word_spans
from hearthgrid.session import work_path

#: Bands and min-hashes in each: similar documents (Jaccard 0.75) miss each other in all with a chance of 3 in 10 billion.
BANDS = (40, 3)
#: Members of each group that all its documents are compared with first.
CORE = 64
#: Shingles of members, and number of queries, that meet in one place; larger groups are split.
BLOCK_SHINGLES, PART_QUERIES = 200_000, 500


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows as a new table in the shared folder, so that they are computed once."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    starts, ends, first = word_spans(data, offsets)
    return shingles(word_hashes(data, starts, ends), first)


def band_keys(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """A key for every band of each non-empty set: a hash of ``rows`` min-hashes."""
    flat = np.concatenate(sets)
    low, high = flat.astype(np.uint32), (flat >> np.uint64(32)).astype(np.uint32)
    first = np.cumsum([0, *map(len, sets[:-1])])
    factors = mix(np.arange(1000, 1000 + bands * rows, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
    keys = np.zeros((len(sets), bands), np.uint64)
    for k, factor in enumerate(factors):
        least = np.minimum.reduceat((low ^ factor) * factor + high, first)
        keys[:, k // rows] = mix(keys[:, k // rows] * np.uint64(3) + least + np.uint64(k // rows + 1))
    return keys


def shingle_sets(documents: DataFrame, bands: tuple[int, int] = BANDS) -> DataFrame:
    """``doc_id``, ``n_shingles``, two sums that identify the set, and its band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            sets = _sets(data, offsets)
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            ends = np.concatenate([[0], np.cumsum((sizes > 0) * bands[0])]).astype(np.int32)
            keys = band_keys([sets[k] for k in full], *bands).ravel() if len(full) else np.zeros(0, np.uint64)
            sums = [np.array([int(f(s).sum(dtype=np.uint64)) for s in sets], np.uint64).view(np.int64) for f in (lambda s: s, mix)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), *map(pa.array, sums), pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.view(np.int64)))],
                ["doc_id", "n_shingles", "sum1", "sum2", "bands"],
            )

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, sum1 long, sum2 long, bands array<long>")


def overlaps(tokens: np.ndarray, owners: np.ndarray, own: np.ndarray, n: int) -> np.ndarray:
    """How many of its shingles ``own`` shares with each of ``n`` members; ``tokens`` are theirs, sorted."""
    low, high = np.searchsorted(tokens, own), np.searchsorted(tokens, own, "right")
    runs = high - low
    at = np.repeat(low - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
    return np.bincount(owners[at], minlength=n)


def open_groups(texts: DataFrame, members: DataFrame, queries: DataFrame, percent: int) -> DataFrame:
    """Compare each query with all members of its group; both have ``doc``, ``part_of`` and ``group``.

    Returns links (``doc``, ``with``) between the components (``part_of``) of similar
    documents, without those that follow from others. Large groups are cut into blocks
    of members and parts of queries, one place for each combination, so that a text
    travels once for each block and not for each document it is compared with.
    """
    sized = members.join(texts.select("doc", "size"), "doc")
    blocks = sized.groupBy("group").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    parts = queries.groupBy("group").agg(F.ceil(F.count("*") / PART_QUERIES).cast("int").alias("parts"))
    shape = stored(parts.join(blocks, "group"), "group_shapes")  # read back, so that Spark can split large groups in the joins with it

    def dealt(df: DataFrame, own: str, own_n: str, every: str, every_n: str, side: int) -> DataFrame:
        place = F.pmod(F.xxhash64("doc", F.lit(side)), own_n).cast("int").alias(own)
        each = F.explode(F.sequence(F.lit(0), F.col(every_n) - 1)).alias(every)
        return df.join(shape, "group").select("doc", "part_of", "group", place, each, F.lit(side).alias("side"))

    rows = dealt(members, "block", "blocks", "part", "parts", 0).unionByName(dealt(queries, "part", "parts", "block", "blocks", 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, sets, parts = None, [], []
        for batch, data, offsets in text_blocks(batches):
            found = []
            for group, block, part, side, part_of, own in zip(*(batch.column(n).to_pylist() for n in ("group", "block", "part", "side", "part_of")), _sets(data, offsets)):
                if place != (group, block, part):
                    place, sets, parts, tokens = (group, block, part), [], [], None
                if not side:
                    sets.append(own)
                    parts.append(part_of)
                    continue
                if not sets:
                    continue
                if tokens is None:
                    sizes = np.array([len(s) for s in sets])
                    tokens, owners, parts = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes), np.array(parts)
                    order = np.argsort(tokens)
                    tokens, owners = tokens[order], owners[order]
                common = overlaps(tokens, owners, own, len(sizes))
                linked = np.unique(parts[100 * common >= percent * (len(own) + sizes - common)])
                found += [(part_of, other) for other in linked.tolist() if other != part_of]
                if len(linked) > 1:
                    parts[np.isin(parts, linked)] = linked[0]
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["doc", "with"])

    cells = ["group", "block", "part"]
    return texts.select("doc", "text").join(rows, "doc").repartition(*cells).sortWithinPartitions(*cells, "side").mapInArrow(run, "doc long, with long")


def components(links: DataFrame) -> DataFrame:
    """The smallest document that each linked one (``doc``) reaches, as ``component``.

    Alternates between tying larger and smaller neighbours to the smallest one,
    until all ties are direct; the number of rounds grows with the logarithm of the longest chain.
    """

    def kept(df: DataFrame) -> DataFrame:
        return stored(df.where("doc != with").distinct(), "ties")

    ties = kept(links.select(F.greatest("doc", "with").alias("doc"), F.least("doc", "with").alias("with")))
    while True:
        direct = ties.groupBy("doc").agg(F.count("*").alias("n"))
        if direct.where("n > 1").isEmpty() and ties.join(direct.select(F.col("doc").alias("with")), "with", "left_semi").isEmpty():
            return ties.select("doc", F.col("with").alias("component"))
        both = ties.unionByName(ties.select(F.col("with").alias("doc"), F.col("doc").alias("with")))
        least = both.groupBy("doc").agg(F.least("doc", F.min("with")).alias("least"))
        ties = kept(both.join(least, "doc").where("with > doc").select(F.col("with").alias("doc"), F.col("least").alias("with")))
        least = ties.groupBy("doc").agg(F.min("with").alias("least"))
        ties = kept(ties.join(least, "doc").select(F.col("with").alias("doc"), F.col("least").alias("with")).unionByName(least.select("doc", F.col("least").alias("with"))))


def shingle_rows(texts: DataFrame) -> DataFrame:
    """One row for each document (``doc``, with its ``size``) and distinct shingle (``key``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches, max_bytes=1 << 20):
            sets = _sets(data, offsets)
            sizes = np.array([len(s) for s in sets])
            columns = [np.repeat(batch.column("doc").to_numpy(), sizes), np.repeat(sizes, sizes), np.concatenate(sets).view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc", "size", "key"])

    return texts.select("doc", "text").mapInArrow(run, "doc long, size long, key long")


def similar_groups(postings: DataFrame) -> DataFrame:
    """Each document's ``group``: the first document of the bands it is in, by most bands."""
    first = postings.groupBy("key").agg(F.min("doc").alias("group"))
    agreed = postings.join(first, "key").groupBy("doc", "group").agg(F.count_if(F.col("doc") != F.col("group")).alias("n"))
    return agreed.groupBy("doc").agg(F.max_by("group", "n").alias("group"))


def group_cores(groups: DataFrame) -> DataFrame:
    """About ``CORE`` members of each group, and the document that names it."""
    shares = stored(groups.groupBy("group").agg(F.ceil(F.count("*") / CORE).alias("shares")), "group_shares")
    chosen = groups.join(shares, "group").where(F.pmod(F.xxhash64("doc", F.lit("core")), "shares") == 0).select("doc", "group")
    return chosen.unionByName(shares.select(F.col("group").alias("doc"), "group")).distinct()


def rarest_shingles(texts: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles (``key``) of every document: so many that the others are too few for a link."""
    rows = shingle_rows(texts)
    common = rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    rarest = Window.partitionBy("doc").orderBy(F.coalesce("n", F.lit(1)), "key")
    ranked = rows.join(common, "key", "left").withColumn("rank", F.row_number().over(rarest))
    return ranked.where(F.col("n").isNotNull() & (F.col("rank") <= F.col("size") - F.ceil(F.col("size") * percent / 100) + 1)).select("doc", "key")


def qualifying_groups(matrix: DataFrame) -> DataFrame:
    """Documents (``doc``, ``part_of``) with each ``group`` that may hold a similar document of another component.

    ``matrix`` has a row for each rare shingle (``key``) of a document. A group's row of
    the token-group matrix unites those of its members; a document that finds none of
    its own there overlaps too little with every member. Of two groups the first one's
    documents look up the second; within a group, all outside its largest component do.
    """
    rows = matrix.groupBy("key", "group").agg(F.min("part_of").alias("a"), F.max("part_of").alias("b"))
    parts = matrix.groupBy("group", "part_of").agg(F.count("*").alias("n"))
    largest = parts.groupBy(F.col("group").alias("own")).agg(F.max_by("part_of", "n").alias("largest"))
    asked = matrix.withColumnRenamed("group", "own").join(rows, "key").where("group >= own and (a != part_of or b != part_of)")
    return asked.select("doc", "part_of", "own", "group").distinct().join(largest, "own").where("group > own or part_of != largest").select("doc", "part_of", "group")


def join_similar(documents: DataFrame, percent: int = 75) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` (75 or more) of their 5-word shingles.

    Words stand between white space, A-Z lower-cased. Returns one row per
    document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    reachable by links. Documents with equal sets count as one from the start, so
    copies cost nothing more. Null and empty texts have no shingles and no links;
    a text of fewer than five words is one shingle. ``doc_id`` is a unique integer; a
    row without one gets the component of its copies, or null if it has none.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = stored(shingle_sets(documents), "shingle_sets")
    same = ["n_shingles", "sum1", "sum2"]
    classes = sets.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("doc")).where("doc is not null")
    postings = sets.join(classes.select(F.col("doc").alias("doc_id")), "doc_id", "left_semi").select(F.explode("bands").alias("key"), F.col("doc_id").alias("doc"))
    shared = postings.groupBy("key").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).where("a < b").select("key")
    postings = stored(postings.join(shared, "key"), "postings")
    groups = stored(similar_groups(postings), "groups")
    sized = groups.select("doc").join(classes.select("doc", F.col("n_shingles").alias("size")), "doc")
    texts = stored(documents.withColumnRenamed("doc_id", "doc").join(sized, "doc").dropDuplicates(["doc"]), "candidate_texts")

    alone = F.col("doc").alias("part_of")
    links = stored(open_groups(texts, group_cores(groups).select("doc", alone, "group"), groups.select("doc", alone, "group"), percent), "links")
    tied = components(links)

    placed = groups.join(tied, "doc", "left").select("doc", "group", F.coalesce("component", "doc").alias("part_of"))
    mixed = postings.join(placed, "doc").groupBy("key").agg(F.min("part_of").alias("a"), F.max("part_of").alias("b")).where("a < b")
    open_docs = postings.join(mixed, "key", "left_semi").select("doc").distinct()
    matrix = stored(rarest_shingles(texts.join(open_docs, "doc", "left_semi"), percent).join(placed, "doc"), "token_matrix")
    queries = stored(qualifying_groups(matrix), "qualifying_groups")
    members = matrix.select("doc", "part_of", "group").distinct()
    more = stored(open_groups(texts, members, queries, percent), "links")
    tied = components(tied.withColumnRenamed("component", "with").unionByName(more))  # ``more`` links whole components

    named = classes.join(tied, "doc", "left").select(*same, F.coalesce("component", "doc").alias("component_id"))
    return sets.join(named, same, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
