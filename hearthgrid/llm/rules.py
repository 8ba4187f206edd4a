"""Quality rules for documents, in column functions only.

Simple counts reject texts that are very short or repeat themselves. The rest
are judged by a log-likelihood ratio: hashed words and word pairs of trusted
documents against those of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
BUCKETS = 1 << 15


def with_value(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def split_words() -> Column:
    """The words of ``text``; none for null."""
    return F.array_remove(F.split(F.coalesce("text", F.lit("")), BLANKS), "")


def repeated_words(windows: Column) -> Column:
    """How many words lie in 3-word windows that occur twice or more; ``windows`` has the windows' hashes in order."""

    def again(placed: Column) -> Column:
        def repeated(x: Column, j: Column) -> Column:
            return (x["h"] == F.get(placed, j - 1)["h"]) | (x["h"] == F.get(placed, j + 1)["h"])

        return F.sort_array(F.transform(F.filter(placed, lambda x, j: F.coalesce(repeated(x, j), F.lit(False))), lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        following = F.slice(starts, F.lit(2), F.size(starts))
        new = F.zip_with(starts, following, lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3))))
        return F.aggregate(new, F.lit(0), lambda n, words: n + words)

    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    some = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(some, with_value(with_value(placed, again), covered)).otherwise(0)


def base_counts(documents: DataFrame) -> DataFrame:
    """Counts of each whole text (null: empty) and whether they alone reject it."""
    text = F.coalesce("text", F.lit(""))
    split = documents.select("doc_id", text.alias("text"), split_words().alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    windows = F.transform(
        F.slice("words", F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)),
    )
    counted = split.select(
        "doc_id", "words", lines.alias("lines"), windows.alias("windows"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
    )
    n_repeat = F.col("n_repeat_words")
    return counted.select(
        "doc_id", "words", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("windows")).cast("long").alias("n_repeat_words"),
    ).withColumn("base_failed", (F.col("n_words") < 50) | (100 * n_repeat > 50 * F.col("n_words")))


def hashed_ngrams(words: Column) -> Column:
    """Buckets of all words and all pairs of neighbouring words."""

    def buckets(words: Column) -> Column:
        firsts = F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0)))
        pairs = F.transform(firsts, lambda w, i: F.xxhash64(w, F.get(words, i + 1)))
        return F.transform(F.concat(F.transform(words, lambda w: F.xxhash64(w)), pairs), lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int"))

    return with_value(words, buckets)


def likelihood_ratios(documents: DataFrame, trusted: DataFrame) -> np.ndarray:
    """For each bucket, the log of its share in trusted documents over its share in all.

    The trusted shares start from those of all documents, as if ``BUCKETS`` n-grams
    had been drawn from them; few trusted texts thus give ratios near 0.
    """
    marks = F.broadcast(trusted.select("doc_id", F.lit(1).alias("trusted")).distinct())
    marked = documents.join(marks, "doc_id", "left").select("trusted", hashed_ngrams(split_words()).alias("buckets"))
    # The outer form: explode alone would first judge each text in a filter, and so cut it twice.
    grams = marked.select("trusted", F.explode_outer("buckets").alias("bucket"))
    found = grams.groupBy("bucket").agg(F.count("bucket").alias("n"), F.count("trusted").alias("t")).collect()  # BUCKETS rows and one at most
    counts = np.zeros((2, BUCKETS))
    for bucket, n, t in found:
        if bucket is not None:  # null: texts without words
            counts[:, bucket] = n, t
    total, target = counts.sum(1)
    share = (counts[0] + 1) / (total + BUCKETS)
    return np.log((counts[1] / share + BUCKETS) / (target + BUCKETS))


def judge_quality(documents: DataFrame, labels: DataFrame, least_ratio: float = -0.1, most_trusted: int = 20_000) -> DataFrame:
    """Counts, log-likelihood ratio and verdict for every document.

    The target multinomial is learned from the documents that ``labels`` (doc_id,
    quality) marks good: all of them, or the ``most_trusted`` with the smallest
    hashed ids, so that the list can be sent to every task. The other multinomial
    covers all n-grams of all documents. ``ratio`` is the mean log ratio of a
    document's n-grams, words and pairs of neighbours. A document is kept if the
    counts don't reject it and its ratio is at least ``least_ratio``; without a
    trusted document all ratios are 0. Repeated rows are judged alike, each in its
    place. Null and empty texts have no words and are rejected.
    """
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_trusted)
    ratios = likelihood_ratios(documents, good)
    ratios = F.split(F.lit(" ".join(map(repr, ratios.tolist()))), " ").cast("array<double>")  # a constant that Spark works out once

    def mean(buckets: Column) -> Column:
        return with_value(ratios, lambda r: F.aggregate(buckets, F.lit(0.0), lambda s, b: s + F.get(r, b))) / F.size(buckets)

    ratio = F.when(F.col("n_words") > 0, with_value(hashed_ngrams(F.col("words")), mean)).otherwise(0.0)
    judged = base_counts(documents).withColumn("ratio", ratio)
    return judged.drop("words").withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= least_ratio))
