"""Score texts with a gated recurrent language model over a class-factored vocabulary.

The model predicts symbols: the text's end, each of the most frequent words, and
groups of all other words by their ending. A word of a group gets the group's
probability times the word's share of it, from counts over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthgrid.llm.arrays import mix, text_blocks, word_hashes, word_spans
from hearthgrid.session import work_path

CLASSES, MEMBERS = 16, 16
SYMBOLS = CLASSES * MEMBERS
ENDINGS = 64
WORDS = SYMBOLS - ENDINGS - 1
END = np.uint64(0)  # stands for the text's end among the words' hashes
WINDOW = 32
LANES = 256
BLOCK = 1 << 20  # tokens that are trained on or scored together
#: Sixteenths of the rows that each round of training reads, and its learning rate. Together they are all rows, once.
ROUNDS = ((0, 1, 0.01), (1, 4, 0.006), (4, 16, 0.003))


def lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the sorted ``keys``, and whether they are there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words with an END after each text, the number of each one's ending, and each text's first token."""
    starts, ends, first = word_spans(data, offsets)
    hashes = word_hashes(data, starts, ends)
    last = data[ends - 1].astype(np.uint64) | np.uint64(32)
    ending = (last << np.uint64(8)) | np.where(ends - starts > 1, data[ends - 2], 0).astype(np.uint64) | np.uint64(32)
    group = (mix(ending) >> np.uint64(58)).astype(np.int64)
    return np.insert(hashes, first[1:], END), np.insert(group, first[1:], 0), first + np.arange(len(first))


def count_words(documents: DataFrame) -> DataFrame:
    """``word`` (hash), ``ending`` and ``n`` for every distinct token of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple[np.ndarray, ...]] = []

        def merged() -> tuple[np.ndarray, ...]:
            words, groups, n = (np.concatenate(x) for x in zip(*kept))
            found, first, of = np.unique(words, return_index=True, return_inverse=True)
            return found, groups[first], np.bincount(of, n).astype(np.int64)

        def send() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in kept.pop()], ["word", "ending", "n"])

        for _, data, offsets in text_blocks(batches):
            words, groups, _ = tokens(data, offsets)
            found, first, n = np.unique(words, return_index=True, return_counts=True)
            kept.append((found, groups[first], n))
            if len(kept) > 4:
                kept[:] = [merged()]
                if len(kept[0][0]) > 1_000_000:
                    yield send()
        if kept:
            kept[:] = [merged()]
            yield send()

    counted = documents.select("text").mapInArrow(count, "word long, ending long, n long")
    return counted.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(np.clip(x, -60, 60))
    return x / (x @ np.ones((x.shape[1], 1), x.dtype))


class GatedModel:
    """A gated recurrent network; its softmax first picks a class, then a member of it."""

    def __init__(self, hidden: int = 24, embedded: int = 16, seed: int = 1):
        draw = np.random.default_rng(seed)
        shapes = {"emb": (SYMBOLS, embedded), "w": (3, embedded, hidden), "u": (3, hidden, hidden), "b": (3, hidden), "c": (hidden, CLASSES), "cb": (CLASSES,), "m": (CLASSES, hidden, MEMBERS), "mb": (CLASSES, MEMBERS)}
        self.p = {k: (np.zeros(s) if k in ("b", "cb", "mb") else draw.normal(0, 0.15, s)).astype(np.float32) for k, s in shapes.items()}
        self.first, self.second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        self.steps, self.hidden = 0.0, hidden

    def state(self) -> np.ndarray:
        """Weights, moments of their gradients and the number of steps as one vector."""
        return np.concatenate([*(v.ravel() for part in (self.p, self.first, self.second) for v in part.values()), [self.steps]])

    def restore(self, state: np.ndarray) -> None:
        at = 0
        for part in (self.p, self.first, self.second):
            for k, v in part.items():
                part[k], at = state[at : at + v.size].reshape(v.shape).astype(np.float32), at + v.size
        self.steps = float(state[-1])

    def inputs(self) -> np.ndarray:
        """What each symbol adds to the update gate, the reset gate and the new state."""
        return self.p["emb"] @ self.p["w"] + self.p["b"][:, None]

    def step(self, inputs: np.ndarray, symbols: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        """The state after ``symbols``; also the gates and the new part, for training."""
        u = self.p["u"]
        update, reset = (sigmoid(inputs[k].take(symbols, 0) + h @ u[k]) for k in (0, 1))
        new = np.tanh(inputs[2].take(symbols, 0) + (reset * h) @ u[2])
        return new + update * (h - new), update, reset, new

    def predict(self, h: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        """Log probabilities of the symbols after states ``h``, both softmaxes, and the rows of each class."""
        at, own = np.arange(len(h)), (symbols // MEMBERS).astype(np.uint8)
        rows = np.split(np.argsort(own, kind="stable"), np.cumsum(np.bincount(own, minlength=CLASSES))[:-1])
        members = np.empty((len(h), MEMBERS), np.float32)
        for k, of in enumerate(rows):
            members[of] = h.take(of, 0) @ self.p["m"][k] + self.p["mb"][k]
        classes, members = softmax(h @ self.p["c"] + self.p["cb"]), softmax(members)
        return np.log(classes[at, own]) + np.log(members[at, symbols % MEMBERS]), classes, members, rows

    def train(self, stream: np.ndarray, rate: float = 0.01) -> None:
        """Truncated backpropagation: gradients stay in a window, the state goes on to the next one.

        The stream is read in parallel lanes, which overlap a little so that none of it is left out.
        """
        n = len(stream) - 1
        if n < 1:
            return
        lanes = min(n, max(16, min(LANES, n // 4096)))
        width = -(-n // lanes)
        places = np.linspace(0, n - width, lanes).astype(np.int64)[:, None] + np.arange(width)
        seen, wanted = stream[places].T, stream[places + 1].T
        k, h = self.hidden, np.zeros((lanes, self.hidden), np.float32)
        for a in range(0, width, WINDOW):
            x, y, past = seen[a : a + WINDOW], wanted[a : a + WINDOW].ravel(), []
            inputs = self.inputs()
            for symbols in x:
                past.append((h, *self.step(inputs, symbols, h)))
                h = past[-1][1]
            states, at = np.concatenate([s[1] for s in past]), np.arange(len(y))
            _, dc, dm, rows = self.predict(states, y)
            dc[at, y // MEMBERS] -= 1
            dm[at, y % MEMBERS] -= 1
            g = {"c": states.T @ dc, "cb": dc.sum(0), "m": np.zeros_like(self.p["m"]), "mb": np.zeros_like(self.p["mb"])}
            out = dc @ self.p["c"].T
            for c, of in enumerate(rows):
                own = dm.take(of, 0)
                g["m"][c], g["mb"][c] = states.take(of, 0).T @ own, own.sum(0)
                out[of] += own @ self.p["m"][c].T
            out, dh = out.reshape(len(x), lanes, k), np.zeros((lanes, k), np.float32)
            slopes, back = np.empty((3, len(x), lanes, k), np.float32), self.p["u"].transpose(0, 2, 1).copy()
            for t in range(len(x) - 1, -1, -1):
                before, _, update, reset, new = past[t]
                dh += out[t]
                kept = dh * update
                slopes[2, t] = dnew = (dh - kept) * (1 - new * new)
                dreset = (dnew @ back[2]) * reset
                slopes[0, t] = dupdate = kept * (before - new) * (1 - update)
                slopes[1, t] = dgate = dreset * before * (1 - reset)
                dh = kept + dreset + dupdate @ back[0] + dgate @ back[1]
            before, reset = (np.concatenate([s[i] for s in past]) for i in (0, 3))
            slopes = slopes.reshape(3, -1, k)
            g["u"] = np.stack([before.T @ slopes[0], before.T @ slopes[1], (reset * before).T @ slopes[2]])
            order = np.argsort(x.ravel(), kind="stable")
            found, start = np.unique(x.ravel()[order], return_index=True)
            by_symbol = np.zeros((3, SYMBOLS, k), np.float32)
            for i in range(3):
                by_symbol[i, found] = np.add.reduceat(slopes[i].take(order, 0), start)
            g["w"], g["b"], g["emb"] = self.p["emb"].T @ by_symbol, by_symbol.sum(1), (by_symbol @ self.p["w"].transpose(0, 2, 1)).sum(0)
            self.steps += 1
            for name, slope in g.items():
                slope = np.clip(slope / len(y), -1, 1)
                self.first[name] += 0.1 * (slope - self.first[name])
                self.second[name] += 0.01 * (slope**2 - self.second[name])
                self.p[name] -= rate * (self.first[name] / (1 - 0.9**self.steps)) / (np.sqrt(self.second[name] / (1 - 0.99**self.steps)) + 1e-6)

    def score(self, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Log probability (base e) of each whole text; the state runs through from its start to its end."""
        counts = np.diff(first)
        order = np.argsort(-counts, kind="stable")
        start, length = first[:-1][order], counts[order]
        inputs = self.inputs()
        h, total = np.zeros((len(start), self.hidden), np.float32), np.zeros(len(start))
        previous = np.zeros(len(start), np.uint8)  # a text begins after an end
        states, wanted, rows = [], [], []

        def settle() -> None:
            row = np.concatenate(rows)
            total[:] += np.bincount(row, self.predict(np.concatenate(states), np.concatenate(wanted))[0], len(total))
            states.clear(), wanted.clear(), rows.clear()

        for t in range(length[0] if len(length) else 0):
            n = int(np.searchsorted(-length, -t, "left"))
            h = self.step(inputs, previous[:n], h[:n])[0]
            previous = symbols[start[:n] + t]
            states.append(h), wanted.append(previous), rows.append(np.arange(n))
            if len(rows) * n > 20_000 or t == length[0] - 1 or len(rows) > 500:
                settle()
        out = np.zeros(len(start))
        out[order] = total
        return out


def train_model(symbols: DataFrame) -> GatedModel:
    """A model fitted on all rows' ``symbols``, whole.

    In each round every task goes on from the same model with its own rows; the
    next round begins with the average of their models, weighted by tokens. The
    first rounds are short, so that the tasks don't part before they have much in common.
    """
    model = GatedModel()

    def fit(first: int, last: int, rate: float) -> None:
        start = model.state()

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, held, size, seen = GatedModel(), [np.zeros(1, np.uint8)], 0, 0
            own.restore(start)
            for batch in batches:
                for text in batch.column("symbols"):
                    held.append(np.frombuffer(text.as_buffer(), np.uint8))
                    size, seen = size + len(held[-1]), seen + len(held[-1])
                    if size >= BLOCK:
                        own.train(np.concatenate(held), rate)
                        held, size = [np.zeros(1, np.uint8)], 0
            own.train(np.concatenate(held), rate)
            if seen:
                yield pa.RecordBatch.from_arrays([pa.array([(own.state() * seen).tobytes()]), pa.array([float(seen)])], ["state", "n"])

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, n = np.zeros(len(start)), 0.0
            for batch in batches:
                for state, seen in zip(batch.column("state"), batch.column("n").to_pylist()):
                    total, n = total + np.frombuffer(state.as_buffer()), n + seen
            if n:
                yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()]), pa.array([n])], ["state", "n"])

        rows = symbols.where(F.pmod(F.xxhash64("row"), F.lit(16)).between(first, last - 1)).select("symbols")
        sums = rows.mapInArrow(train, "state binary, n double").repartition(8).mapInArrow(add, "state binary, n double").collect()
        if sums:
            model.restore(sum(np.frombuffer(r.state) for r in sums) / sum(r.n for r in sums))

    for part in ROUNDS:
        fit(*part)
    return model


def commonest(counts: DataFrame, most: int) -> DataFrame:
    """The commonest words, as many as share a count limit but ``most`` at the most.

    The limit comes from the number of words at each magnitude of ``n``, so no more than the result reaches the driver.
    """
    magnitude = F.floor(F.log("n") * 32)
    at = sorted(counts.groupBy(magnitude.alias("m")).count().collect(), reverse=True)
    total, limit = 0, None
    for m, words in at:
        total += words
        if total > most:
            break
        limit = m
    return counts.where(magnitude >= limit if limit is not None else F.lit(False))


def score_texts(documents: DataFrame, learn_from: Column, frequent: int = 1 << 17) -> DataFrame:
    """Log10 probability of every whole text, next to that of single-word counts.

    Counts and the network's weights are learned from all tokens of all rows that
    satisfy ``learn_from``. Tokens are words between white space, A-Z lower-cased,
    and one end per text; a null text has only the end. The counts of at most
    ``frequent`` of the commonest words go to every task, all other words meet theirs in
    a join. The weights depend a little on how the rows are spread over tasks.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens with a count),
    ``train_tokens``, ``base_score`` and ``score``.
    """
    spark = documents.sparkSession
    counts_path, parts_path = work_path(spark, "word_counts"), work_path(spark, "text_symbols")
    learned = documents.where(learn_from)
    count_words(learned).write.parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    by_ending = np.zeros((2, ENDINGS))
    for ending, n, v in counts.groupBy("ending").agg(F.sum("n"), F.count("*")).collect():
        by_ending[:, ending] = n, v
    n_all, n_distinct = int(by_ending[0].sum()), int(by_ending[1].sum())
    top = commonest(counts, frequent).toPandas().sort_values(["n", "word"], ascending=[False, True])
    top_words, top_n, top_ending = top.word.to_numpy(np.int64).view(np.uint64), top.n.to_numpy(np.int64), top.ending.to_numpy(np.int64)
    symbol = np.full(len(top_words), -1)
    chosen = np.flatnonzero(top_words != END)[:WORDS]
    symbol[chosen] = 1 + np.arange(len(chosen))
    symbol[top_words == END] = 0
    for k in np.flatnonzero(symbol >= 0):
        by_ending[:, top_ending[k]] -= top_n[k], 1
    shares = np.log10(by_ending[0] + 0.1 * (by_ending[1] + 1))  # what a word of a group is divided by
    place = np.argsort(top_words)
    words = np.append(top_words[place], np.uint64(2**64 - 1))
    known_n, known_symbol = np.append(top_n[place], 0), np.append(symbol[place], -1)

    def symbols_of(hashes: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, ...]:
        at, known = lookup(words, hashes)
        found = np.where(known, known_symbol[at], -1)
        found = np.where(hashes == END, 0, found)
        return np.where(found >= 0, found, WORDS + 1 + endings).astype(np.uint8), at, known & (known_n[at] > 0)

    kind = documents.schema["doc_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for batch, data, offsets in text_blocks(batches):
            hashes, endings, first = tokens(data, offsets)
            symbols, at, known = symbols_of(hashes, endings)
            row, n = np.repeat(np.arange(batch.num_rows), np.diff(first)), batch.num_rows
            grouped = symbols > WORDS
            rare = ~known & (hashes != END)
            ends = np.concatenate([[0], np.cumsum(np.bincount(row[rare], minlength=n))]).astype(np.int32)
            plain = np.where(known, np.log10(known_n[at] + 0.1), np.where(rare, 0.0, -1.0))
            columns = {
                "doc_id": batch.column("doc_id"), "learned": batch.column("learned"), "row": pa.array(np.arange(number, number + n)), "n_tokens": pa.array(np.diff(first)),
                "symbols": pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(first.astype(np.int32)), pa.py_buffer(symbols)]),
                "n_known": pa.array(np.bincount(row, known, n).astype(np.int64)), "counts": pa.array(np.bincount(row, plain, n)),
                "groups": pa.array(np.bincount(row, grouped * (np.where(known, plain, 0) - shares[endings]), n)),
                "rare": pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[rare].view(np.int64))),
            }
            number += n
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    schema = f"doc_id {kind}, learned boolean, row long, n_tokens long, symbols binary, n_known long, counts double, groups double, rare array<long>"
    documents.select("doc_id", "text", F.coalesce(learn_from, F.lit(False)).alias("learned")).mapInArrow(read, schema).write.parquet(parts_path)
    parts = spark.read.parquet(parts_path)
    model = train_model(parts.where("learned"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def finish() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            held.clear()
            texts = [np.frombuffer(t.as_buffer(), np.uint8) for t in table["symbols"]]
            total = model.score(np.concatenate(texts), np.cumsum([0, *map(len, texts)])) / np.log(10)
            return table.set_column(table.column_names.index("symbols"), "symbols", pa.array(total)).to_batches()[0]

        for batch in batches:
            sizes = np.cumsum(batch.column("n_tokens").to_numpy())
            edges = [0, *(np.flatnonzero(np.diff(sizes // (4 * BLOCK))) + 1).tolist(), batch.num_rows]
            for a, b in zip(edges, edges[1:]):
                if b > a:
                    held.append(batch.slice(a, b - a))
                if sum(x.column("symbols").nbytes for x in held) > 3 * BLOCK:
                    yield finish()
        if held:
            yield finish()

    scored = parts.select("doc_id", "row", "n_tokens", "symbols", "n_known", "counts", "groups").mapInArrow(
        score, f"doc_id {kind}, row long, n_tokens long, symbols double, n_known long, counts double, groups double"
    )
    rare = parts.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    seen = rare.join(counts.select("word", "n"), "word", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("rare_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("rare_counts"),
    )
    rare_counts = F.coalesce("rare_counts", F.lit(0.0))
    return scored.join(seen, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), F.lit(n_all).cast("long").alias("train_tokens"),
        (F.col("counts") + rare_counts - F.col("n_tokens") * float(np.log10(n_all + 0.1 * (n_distinct + 1)))).alias("base_score"),
        (F.col("symbols") + F.col("groups") + rare_counts).alias("score"),
    )
