"""Document quality from a linear-chain conditional random field over its lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthgrid.llm.arrays import mix, rolling, text_blocks, word_hashes, word_spans

#: Classes of bytes: other signs, a-z and all of non-ASCII letters, A-Z, digits, blanks, symbols, ! and ?, , and .
KINDS = np.zeros(256, np.int64)
KINDS[ord("a") : ord("z") + 1] = KINDS[128:] = 1
KINDS[ord("A") : ord("Z") + 1] = 2
KINDS[ord("0") : ord("9") + 1] = 3
KINDS[[9, 10, 11, 12, 13, 32]] = 4
KINDS[[ord(c) for c in "#*$%&|<>"]] = 5
KINDS[[ord(c) for c in "!?"]] = 6
KINDS[[ord(c) for c in ",."]] = 7


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, the first line of each text, and the lines' weights (bytes + 1)."""
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")

    row = np.searchsorted(offsets[1:], breaks, "right")
    counts = np.bincount(row, minlength=len(offsets) - 1) + 1
    first = np.concatenate([[0], np.cumsum(counts)])
    stops = np.concatenate([starts[1:], [len(data)]])
    n = len(starts)
    line = np.repeat(np.arange(n), stops - starts)
    kinds = np.bincount(line * 8 + KINDS[data], minlength=8 * n).reshape(n, 8).astype(float)
    size = (stops - starts) + 1.0
    begins, ends, _ = word_spans(data, offsets)
    words = word_hashes(data, begins, ends)
    of = line[begins]
    n_words = np.bincount(of, minlength=n) + 1.0
    same = np.bincount(of[1:], (words[1:] == words[:-1]) & (of[1:] == of[:-1]), n) if len(words) > 1 else np.zeros(n)
    sums, inverses = rolling(data)
    text = np.repeat(np.arange(len(counts)), counts)
    content = mix((sums[stops] - sums[starts]) * inverses[starts]) ^ mix(text.astype(np.uint64))
    seen = np.ones(n)
    seen[np.unique(content, return_index=True)[1]] = 0
    own = np.column_stack([kinds / size[:, None], np.log(size), np.log(size / n_words), same / n_words, seen * (size > 2)])
    before, after = np.zeros_like(own), np.zeros_like(own)
    linked = text[1:] == text[:-1]
    before[1:][linked], after[:-1][linked] = own[:-1][linked], own[1:][linked]
    return np.column_stack([own, before, after, np.ones(n)]), first, size


def chain(scores: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of both labels for each line, and the expected moves between labels, by forward-backward.

    ``scores`` are the lines' log odds for the good label, ``moves`` the log weights of label pairs.
    All texts advance together, the longest first.
    """
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    start, length = first[:-1][order], counts[order]
    open_at = np.searchsorted(-length, -np.arange(length[0] + 1), "left") if len(length) else [0]
    good = 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
    own, step = np.column_stack([1 - good, good]), np.exp(moves)
    ahead, back = own.copy(), np.ones_like(own)
    for t in range(1, length[0] if len(length) else 0):
        at = start[: open_at[t]] + t
        a = (ahead[at - 1] @ step) * own[at]
        ahead[at] = a / a.sum(1, keepdims=True)
    for t in range((length[0] if len(length) else 0) - 1, 0, -1):
        at = start[: open_at[t]] + t
        b = (back[at] * own[at]) @ step.T
        back[at - 1] = b / b.sum(1, keepdims=True)
    both = ahead * back
    inner = np.setdiff1d(np.arange(len(scores)), first[:-1])
    pairs = ahead[inner - 1][:, :, None] * step * (own[inner] * back[inner])[:, None, :]
    return both / both.sum(1, keepdims=True), (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)


class LineField:
    """The random field's weights, fitted by gradient ascent on the conditional likelihood."""

    def __init__(self, features: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = 150):
        self.centre, self.spread = features.mean(0), features.std(0) + 1e-6
        self.centre[-1], self.spread[-1] = 0, 1
        x, y = (features - self.centre) / self.spread, np.repeat(labels, np.diff(first))
        inner = np.setdiff1d(np.arange(len(y)), first[:-1])
        seen = np.bincount(y[inner - 1] * 2 + y[inner], minlength=4).reshape(2, 2)
        theta = np.zeros(x.shape[1] + 4)
        mean, square = np.zeros_like(theta), np.zeros_like(theta)
        for k in range(1, steps + 1):
            marginals, expected = chain(x @ theta[:-4], first, theta[-4:].reshape(2, 2))
            slope = np.concatenate([(y - marginals[:, 1]) @ x, (seen - expected).ravel()]) / len(y) - 1e-3 * theta
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            theta += 0.1 * mean / (1 - 0.9**k) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
        self.weights, self.moves = theta[:-4], theta[-4:].reshape(2, 2)

    def scores(self, features: np.ndarray, first: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Each text's share of good lines: their marginals, weighted by length."""
        marginals, _ = chain((features - self.centre) / self.spread @ self.weights, first, self.moves)
        return np.clip(np.add.reduceat(marginals[:, 1] * weights, first[:-1]) / np.add.reduceat(weights, first[:-1]), 0, 1)


def fit_line_field(documents: DataFrame, labels: DataFrame, sample: int = 3000) -> LineField | None:
    """A field fitted on ``sample`` labelled documents, chosen by a hash of their ids; None without any label.

    Every line takes its document's label (``quality``, 1: good).
    """
    picked = labels.where("quality in (0, 1)").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            features, first, _ = line_features(data, offsets)
            rows = [features[a:b].astype(np.float32).tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("quality").cast(pa.int64()), pa.array(rows, pa.binary())], ["quality", "lines"])

    rows = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("quality", "text").mapInArrow(measure, "quality long, lines binary").collect()
    if not rows:
        return None
    rows.sort()
    width = line_features(np.zeros(0, np.uint8), np.zeros(2, np.int64))[0].shape[1]
    lines = [np.frombuffer(r.lines, np.float32).reshape(-1, width) for r in rows]
    return LineField(np.concatenate(lines).astype(float), np.cumsum([0, *map(len, lines)]), np.array([r.quality for r in rows]))


def score_quality(documents: DataFrame, labels: DataFrame, sample: int = 3000) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1: the good lines' share of the text) for every document.

    A null or empty text counts as one empty line. Without labels all scores are 0.5.
    """
    field = fit_line_field(documents, labels, sample)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            scores = np.full(batch.num_rows, 0.5) if field is None else field.scores(*line_features(data, offsets))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
