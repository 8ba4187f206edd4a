"""Groups spelling variants: words one typing slip apart, each led back to its commonest form.

Words that differ by one letter are found without comparing all words. Letters
are first reduced to a few symbols; two words one edit apart then have reduced
words that are equal or one edit apart as well. So every word looks up the
one-edit neighbourhood of its reduced word, which is small, among the reduced
words, and the words found there are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthgrid.session import work_path

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = SMALL + CAPITALS + "".join(map(chr, range(0xC0, 0x100)))


def letter_runs(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of Latin letters of every whole text; only A-Z are lower-cased. A null text has none."""
    runs = documents.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(r"[A-Za-zÀ-ÿ]+"), F.lit(0))).alias("run"))
    return runs.select("doc_id", F.when(F.col("run").rlike("[A-Z]"), F.translate("run", CAPITALS, SMALL)).otherwise(F.col("run")).alias("word"))


def reduced(word: Column, symbols: int) -> Column:
    """The word with each letter replaced by one of ``symbols`` (ten at most) digits: its code modulo their number, or 0 beyond ``LETTERS``."""
    return F.regexp_replace(F.translate(word, LETTERS, "".join(str(ord(c) % symbols) for c in LETTERS)), f"[^0-{symbols - 1}]", "0")


def neighbourhood(word: Column, symbols: int) -> Column:
    """Hashes of a reduced word's one-edit neighbourhood, as far as one word of each pair needs it.

    These are the word itself, every deletion (the shorter word of a pair is a
    deletion of the longer one) and every replacement by a higher symbol (of two
    words of one length, one has the lower symbol).
    """

    def edited(i: Column, between: Column) -> Column:
        return F.concat(F.substring(word, F.lit(1), i - 1), between, F.substring(word, i + 1, F.length(word)))

    places = F.sequence(F.lit(1), F.length(word))
    deleted = F.transform(places, lambda i: edited(i, F.lit("")))
    higher = F.flatten(
        F.transform(places, lambda i: F.transform(
            F.filter(F.lit([str(s) for s in range(symbols)]), lambda s: s > F.substring(word, i, F.lit(1))), lambda s: edited(i, s)
        ))
    )
    return F.array_distinct(F.transform(F.concat(F.array(word), deleted, higher), lambda w: F.xxhash64(w)))


def near_words(counts: DataFrame, symbols: int = 8) -> DataFrame:
    """All pairs of different words one inserted, deleted or replaced letter apart, in both directions.

    ``counts`` has each ``word`` once with its count ``n``. Returns ``word``,
    ``n``, ``near`` and ``near_n``. The neighbourhoods hold tens of rows a word, which
    Spark's size estimate doesn't know of, so the join names its method: they are never broadcast.
    """
    short = reduced(F.col("word"), symbols)
    asking = counts.select("word", "n", F.explode(neighbourhood(short, symbols)).alias("key"))
    asked = counts.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.xxhash64(short).alias("key"))
    once = (F.length("word") > F.length("near")) | (reduced(F.col("word"), symbols) != reduced(F.col("near"), symbols)) | (F.col("word") < F.col("near"))
    pairs = asking.join(asked.hint("merge"), (asking["key"] == asked["key"]) & once & (F.levenshtein("word", "near", 1) == 1))
    both = F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.explode(both).alias("pair")).select("pair.*")


def group_variants(words: DataFrame, least_chars: int = 5, least_count: int = 3, ratio: int = 2, symbols: int = 8) -> DataFrame:
    """Every word of ``words`` that is long and common enough, with the form it is most likely a slip of.

    ``words`` has one row per occurrence in column ``word``; other columns don't
    matter, and null words are left out. A word's ``form`` is its near word of the
    largest count (ties: the first in code-point order) if that count is at least
    ``ratio`` times its own, else null; ``form_n`` is its count. ``root`` is
    where following forms ends: the word itself if it has none. ``n_near`` counts
    the near words. Any characters may occur in a word.
    """
    counts = words.where(F.length("word") >= least_chars).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
    counts = _stored(counts, "word_counts")
    best = near_words(counts, symbols).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    found = counts.join(best.hint("merge"), "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("best.near").alias("near"), (-F.col("best.col1")).alias("near_n"))
    is_form = F.col("near_n") >= ratio * F.col("n")
    found = _stored(found.select("word", "n", "n_near", F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")), "word_forms")

    # Every step at least doubles the count, so chains are short; each round doubles the steps followed.
    links = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = _stored(links.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word_roots")
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return found.join(links.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """The same rows read from a new table in the shared folder, so that lost executors cost no earlier step."""
    path = work_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
