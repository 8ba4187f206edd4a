"""Order MinHash fingerprints of texts, in column functions only.

Plain MinHash can't tell a text from its own words in another order. Here each
entry of a fingerprint stands for two k-mers (runs of ``K`` words) in the order
in which the text has them, so that entries change with what an edit moves as
well as with what it replaces. A k-mer's repetitions are numbered and count as
different ones.

One hash function, cut into ``BINS`` ranges, serves as that many permutations:
within each range the two smallest numbered k-mers make the entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthgrid.llm.rules import with_value

K = 3
BINS_LOG2 = 6
#: Words; longer runs of characters without a blank are cut into several.
PIECES = r"[^\x20\x09-\x0D]{1,8}"
#: The low bits of a packed number hold a k-mer's place, the high ones its hash.
PLACE = (1 << 24) - 1


def _kmers(text: Column) -> Column:
    """Hashes of all runs of K words, in order; a shorter text has its whole sequence as one."""

    def runs(words: Column) -> Column:
        first = F.slice(words, F.lit(1), F.greatest(F.size(words) - (K - 1), F.least(F.size(words), F.lit(1))))
        return F.transform(first, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, K)]))

    return with_value(F.transform(F.regexp_extract_all(text, F.lit(PIECES), F.lit(0)), lambda w: F.xxhash64(w)), runs)


def _pack(value: Column, place: Column) -> Column:
    return value.bitwiseAND(F.lit(~PLACE)).bitwiseOR(place.bitwiseAND(F.lit(PLACE)).cast("long"))


def _numbered(kmers: Column) -> Column:
    """For each k-mer a number packed with its place, smallest first: the hash of the k-mer and of how often it occurred before."""

    def rank(packed: Column) -> Column:
        def value(i: Column) -> Column:
            return F.get(packed, i).bitwiseAND(F.lit(~PLACE))

        indices = F.sequence(F.lit(0), F.size(packed) - 1)
        new = F.filter(indices, lambda i: (i == 0) | (value(i) != value(i - 1)))
        lengths = with_value(new, lambda s: F.transform(s, lambda a, j: F.coalesce(F.get(s, j + 1), F.size(packed)) - a))
        occurrences = F.flatten(F.transform(lengths, lambda n: F.sequence(F.lit(1), n)))
        return F.sort_array(F.zip_with(packed, occurrences, lambda x, n: _pack(F.xxhash64(x.bitwiseAND(F.lit(~PLACE)), n), x)))

    return with_value(F.sort_array(F.transform(kmers, _pack)), rank)


def fingerprint(text: Column) -> Column:
    """The fingerprint as an array of at most 64 ints; empty without words. Equal texts have equal ones; null counts as empty."""

    def range_of(x: Column) -> Column:
        return F.shiftright(x, 64 - BINS_LOG2)

    def entries(kmers: Column) -> Column:
        def kmer(x: Column) -> Column:
            return F.get(kmers, x.bitwiseAND(F.lit(PLACE)).cast("int"))

        def smallest_two(ranked: Column) -> Column:
            return F.filter(ranked, lambda x, i: F.coalesce(range_of(F.get(ranked, i - 2)) != range_of(x), F.lit(True)))

        def entry(x: Column, y: Column) -> Column:
            in_order = x.bitwiseAND(F.lit(PLACE)) < y.bitwiseAND(F.lit(PLACE))
            pair = F.when(in_order, F.xxhash64(range_of(x), kmer(x), kmer(y))).otherwise(F.xxhash64(range_of(x), kmer(y), kmer(x)))
            return F.shiftright(F.when(range_of(x) == range_of(y), pair).otherwise(F.xxhash64(range_of(x), kmer(x))), 33).cast("int")

        def hashed(kept: Column) -> Column:
            found = F.transform(kept, lambda x, i: F.when(F.coalesce(range_of(F.get(kept, i - 1)) != range_of(x), F.lit(True)), entry(x, F.get(kept, i + 1))))
            return F.array_compact(found)

        return F.when(F.size(kmers) == 0, F.array().cast("array<int>")).otherwise(with_value(with_value(_numbered(kmers), smallest_two), hashed))

    return with_value(_kmers(F.coalesce(text, F.lit(""))), entries)


def likeness(one: Column, other: Column) -> Column:
    """Share of equal entries of two fingerprints, 0 to 1; two texts without words are alike."""
    shared = F.size(F.array_intersect(one, other)) / F.greatest(F.size(one), F.size(other))
    return F.when(one == other, F.lit(1.0)).otherwise(shared)


def fingerprint_texts(texts: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``texts`` with a fingerprint column for each text column: ``columns`` maps new names to text columns.

    Rows are kept as they are, repeated ones included. A text without words,
    or a null one, has an empty fingerprint. Texts of over 16 million words are
    covered whole, but the order of words that far apart isn't kept.
    """
    return texts.withColumns({name: fingerprint(F.col(text)) for name, text in columns.items()})
