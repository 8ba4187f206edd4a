"""Language identification by cross-parsing against labelled text of each language."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthgrid.llm.arrays import text_blocks

UNKNOWN = "und"
LANE = 256

#: Bytes that are or belong to letters; all others count as 0.
BYTES = np.arange(256, dtype=np.uint8)
BYTES[: ord("a")] = BYTES[ord("z") + 1 : 0x80] = 0


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads every substring of ``codes``; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in codes:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[new] = copy
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
        last = new
    return moves


class CrossParser:
    """Cuts texts into longest matches with each language's sample, all languages and many texts at once."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [name for name, _ in samples]
        used = sorted({b for _, text in samples for b in self.letters(text).tolist()} - {0})
        self.codes = np.ones(256, np.uint8)  # 0: between words, 1: a byte that no sample has
        self.codes[0], self.codes[used] = 0, np.arange(2, len(used) + 2)
        self.width = len(used) + 3
        tables, self.roots, sizes = [], [], []
        for _, text in samples:
            codes = self.encode(text)
            moves, root = suffix_automaton(codes.tolist()), sum(map(len, tables))
            table = np.empty((len(moves), self.width), np.int32)
            table[:] = ~root  # a letter that the sample lacks ends a phrase
            for c, to in moves[0].items():
                table[:, c] = ~(root + to)  # the phrase ends before c, the next one begins with it
            for state, own in enumerate(moves):
                table[state, list(own)] = [root + to for to in own.values()]
            table[:, -1] = root + np.arange(len(moves))  # past a lane's end nothing happens
            tables.append(table)
            self.roots.append(root)
            sizes.append(max(2, len(codes)))
        self.table = np.concatenate(tables).ravel()
        self.weight = np.log(sizes) / np.log(max(sizes))  # longer samples give longer matches

    @staticmethod
    def letters(text: str) -> np.ndarray:
        """The lower-cased text as UTF-8, so that letters of all scripts stay apart; each run of other ASCII characters is one 0."""
        found = BYTES[np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), np.uint8)]
        return found[(found > 0) | (np.r_[1, found[:-1]] > 0)]

    def encode(self, text: str) -> np.ndarray:
        return self.codes[self.letters(text)]

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases that each text (row) needs in each language, and the texts' lengths in letters and gaps."""
        codes = [self.encode(t) for t in texts]
        sizes = np.array([len(c) for c in codes])
        flat = np.concatenate([*codes, np.zeros(1, np.uint8)])
        lanes = -(-sizes // LANE)
        row = np.repeat(np.arange(len(texts)), lanes)
        start = (np.cumsum(sizes) - sizes)[row] + LANE * (np.arange(len(row)) - np.repeat(np.cumsum(lanes) - lanes, lanes))
        stop = np.cumsum(sizes)[row]
        state = np.tile(np.array(self.roots, np.int32)[:, None], (1, len(row)))
        ended = np.zeros(state.shape, np.int32)
        for k in range(LANE if len(row) else 0):
            at = start + k
            c = np.where(at < stop, flat[np.minimum(at, len(flat) - 1)], self.width - 1)
            state = self.table[state * np.int32(self.width) + c]
            ended += state < 0
            state ^= state >> 31
        return np.stack([np.bincount(row, e, len(texts)) for e in ended], 1) + 1, sizes


@lru_cache(maxsize=1)
def cross_parser(samples: tuple[tuple[str, str], ...]) -> CrossParser:
    """Built once in each worker: the samples are small, their automata aren't."""
    return CrossParser(samples)


def language_samples(labelled: DataFrame, documents_each: int = 48, characters_each: int = 800) -> tuple[tuple[str, str], ...]:
    """Whole labelled texts of each language: at most ``documents_each``, of about ``characters_each`` characters each.

    Of each share of a language's documents, the one nearest to that length is
    taken. Where all are much longer, fewer are, so that a sample has
    ``documents_each * characters_each`` characters at most, or a single text.
    """
    usable = labelled.where(F.col("lang").isNotNull() & (F.length(F.trim("text")) > 0))
    spread = F.xxhash64("doc_id")
    rank = F.abs(F.length("text") - characters_each).cast("long") * (1 << 30) + F.shiftright(spread, 34)  # ties by hash
    picked = usable.groupBy("lang", F.pmod(spread, F.lit(documents_each)).alias("part")).agg(
        F.min_by("doc_id", rank).alias("doc_id"), F.min_by(F.length("text"), rank).alias("size")
    )
    room: dict[str, int] = {}
    kept = []
    for lang, _, doc_id, size in sorted(picked.where("doc_id is not null").collect(), key=lambda r: (r.lang, r.size, r.doc_id)):
        if lang not in room or size <= room[lang]:
            kept.append((lang, doc_id))
            room[lang] = room.get(lang, documents_each * characters_each) - size
    if not kept:
        return ()
    found = usable.where(F.col("doc_id").isin([doc_id for _, doc_id in kept])).select("lang", "doc_id", "text").collect()
    texts: dict[str, list[str]] = {}
    for lang, _, text in sorted({tuple(r) for r in found if (r.lang, r.doc_id) in kept}):
        texts.setdefault(lang, []).append(text)
    return tuple((lang, "\n".join(own)) for lang, own in texts.items())


def least_phrase_length(samples: tuple[tuple[str, str], ...], piece: int = 400) -> float:
    """Mean match length that tells text in a sampled language from text in another one.

    Each language is left out in turn: pieces of the second half of its sample are
    matched with the first halves of its own and of all others. The limit lies
    between both. With fewer than two languages, it only rules out what matches by chance.
    """
    if len(samples) < 2:
        return 2.0
    parser = CrossParser(tuple((lang, text[: len(text) // 2]) for lang, text in samples))
    own, other = [], []
    for k, (_, text) in enumerate(samples):
        needed, sizes = parser.phrases([text[a : a + piece] for a in range(len(text) // 2, len(text), piece)])
        own.append(np.percentile(sizes / needed[:, k], 5))
        other.append(np.percentile(sizes / np.delete(needed, k, 1).min(1), 95))
    return float(max(2.0, min(min(own), np.sqrt(min(own) * max(other)))))


def identify_languages(documents: DataFrame, learn_from: Column | None = None, **sample: int) -> DataFrame:
    """The language whose labelled text needs the fewest phrases to spell out each document.

    Every text is cut greedily into the longest pieces that occur in a sample of
    the language; phrase counts are normalised for the samples' lengths. The
    sample, a few dozen documents for each value of ``lang``, comes from rows
    that satisfy ``learn_from`` (default: all). Repeated rows get the same result
    each; of languages that need equally few phrases, the first by name is taken.

    Returns one row per document: ``doc_id``, ``lang_pred`` (``und`` for null
    texts, texts without a letter, and without any labelled text), ``score``
    (0 to 1: how far the other languages are behind), ``phrase_length`` (mean length
    of the matches; see ``least_phrase_length``) and ``n_phrases`` (their number).
    """
    labelled = documents.select("doc_id", "lang", "text")
    samples = language_samples(labelled.where(learn_from) if learn_from is not None else labelled, **sample)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, _ in text_blocks(batches, max_bytes=1 << 20):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            n = len(texts)
            best, score, length, count = [UNKNOWN] * n, np.zeros(n), np.zeros(n), np.zeros(n, np.int64)
            if samples:
                parser = cross_parser(samples)
                needed, sizes = parser.phrases(texts)
                cost = needed * parser.weight
                first = cost.argmin(1)
                score = 1 / np.exp(np.maximum(cost.min(1)[:, None] - cost, -50)).sum(1)
                count = needed[np.arange(n), first].astype(np.int64)
                length = sizes / count
                known = np.array([any(map(str.isalpha, t)) for t in texts])
                best = [parser.languages[k] if ok else UNKNOWN for k, ok in zip(first, known)]
                score, length = score * known, length * known
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(best), pa.array(score), pa.array(length), pa.array(count)], ["doc_id", "lang_pred", "score", "phrase_length", "n_phrases"])

    return documents.select("doc_id", "text").mapInArrow(identify, f"doc_id {kind}, lang_pred string, score double, phrase_length double, n_phrases long")
