"""Edit fingerprints, spelling variants and the filter audit against brute force.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hearthgrid.llm import edit_fingerprints, filter_audit, spelling


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("etaoinshr", k=draw.randint(2, 11))) for _ in range(n)]


def likenesses(spark, pairs: list[tuple]) -> list[float]:
    rows = spark.createDataFrame([(k, *p) for k, p in enumerate(pairs)], "k int, a string, b string")
    both = edit_fingerprints.fingerprint_texts(rows, {"x": "a", "y": "b"})
    return [r[0] for r in both.orderBy("k").select(edit_fingerprints.likeness(F.col("x"), F.col("y"))).collect()]


def test_fingerprints_follow_edits_and_order(spark):
    words = prose(1, 1500)
    text = " ".join(words)
    swapped = " ".join(words[750:] + words[:750])  # nearly all k-mers, half of the pairs in another order
    edited = [" ".join(words[:k] + prose(2, 1500 - k)) for k in (1400, 1000, 400, 0)]
    reverted = " ".join(" ".join(words[k : k + 10]) for k in range(1490, -1, -10))  # most k-mers, all pairs the other way round
    found = likenesses(spark, [(text, text), *[(text, e) for e in edited], (text, swapped), (text, reverted)])
    assert found[0] == 1 and found[:5] == sorted(found[:5], reverse=True)
    assert found[1] > 0.6 and found[4] < 0.05 and 0.25 < found[5] < 0.75 and found[6] < 0.1


def test_fingerprints_number_repetitions(spark):
    few, many = " ".join(["so it goes"] * 10), " ".join(["so it goes"] * 40)
    assert 0 < likenesses(spark, [(few, many)])[0] < 1


def test_fingerprints_of_odd_texts(spark):
    long_run = "".join(prose(3, 400))
    found = likenesses(spark, [(None, ""), ("", " \n"), ("one", None), ("one", "one"), ("one two", "two one"), ("a " * 30000, "a " * 30000), (long_run, long_run[:2000] + "x" * 1000)])
    assert found[:6] == [1, 1, 0, 1, 0, 1] and 0.2 < found[6] < 1


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("symbols", [2, 8])
def test_spelling_variants_equal_brute_force(spark, symbols):
    draw, letters = random.Random(4), "abemÀéÿ9ж"
    pool = ["".join(draw.choices(letters, k=draw.randint(2, 5))) for _ in range(250)]
    occurrences = [w for w in pool for _ in range(draw.choice([1, 2, 3, 4, 9, 20, 45]))] + [None, None, None]
    words = spark.createDataFrame([(w, 1) for w in occurrences], "word string, n int")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.group_variants(words, 3, 2, symbols=symbols).collect()}
    counts = {w: n for w, n in Counter(occurrences).items() if w and len(w) >= 3 and n >= 2}
    beside = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(beside[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * n else None

    def root(w):
        return root(form[w]) if form[w] else w

    assert got == {w: (form[w], root(w), n, len(beside[w]), counts.get(form[w])) for w, n in counts.items()}
    assert any(form[form[w]] for w in form if form[w])  # some chains have several steps


def test_neighbourhoods_are_never_broadcast(spark, tmp_path):
    """A small stored table of words still makes tens of rows a word."""
    spark.createDataFrame([("letter", 3), ("latter", 9)], "word string, n long").write.parquet(f"{tmp_path}/counts")
    pairs = spelling.near_words(spark.read.parquet(f"{tmp_path}/counts"))
    assert "BroadcastExchange" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in pairs.collect()} == {("letter", 3, "latter", 9), ("latter", 9, "letter", 3)}


def test_spelling_without_words(spark):
    documents = spark.createDataFrame([(1, None), (2, ""), (3, "Élan, ÉLAN x2y"), (None, "don't")], "doc_id int, text string")
    runs = [(r.doc_id, r.word) for r in spelling.letter_runs(documents).collect()]
    assert runs == [(3, "Élan"), (3, "Élan"), (3, "x"), (3, "y"), (None, "don"), (None, "t")]
    assert spelling.group_variants(spelling.letter_runs(documents)).collect() == []


def fails(text: str) -> set[str]:
    words = re.findall("[^\x20\x09-\x0d]+", text)
    rules = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text))}
    return {name for name, failed in rules.items() if failed}


def test_filter_audit_equals_brute_force(spark):
    plain, again = " ".join(prose(5, 300)), " ".join(prose(6, 20) * 15)
    texts = [plain, plain, again, plain + " é 😀 #1", plain.upper(), "", None, "short", plain, again, plain[:900], plain, "Short", "short", plain]
    ids = [9, 4, 7, 1, 2, 3, 5, 6, 8, 8, 10, None, 11, 11, 4]
    langs = ["en", "de", None, "", "en"] * 3
    documents = spark.createDataFrame(list(zip(ids, texts, langs, ["x"] * 15)), "doc_id long, text string, lang string, mask string").repartition(4)
    labels = spark.createDataFrame([(4, 1, 0), (7, 0, 1), (7, 1, None), (8, 1, 1), (99, 1, 1)], "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit_filters(documents, labels).collect()}

    rows = []
    for doc_id, text, lang in zip(ids, texts, langs):
        earlier = any((t or "") == (text or "") and i is not None and (doc_id is None or i < doc_id) for i, t in zip(ids, texts))
        rows.append((lang or "", fails(text or "") | ({"E"} if earlier else set()), doc_id in (4, 7, 8), doc_id in (7, 8)))
    want, total = {}, defaultdict(int)
    for part in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == part]
        for order in permutations("ABCDE"):
            for step, name in enumerate(order, 1):
                before = set(order[: step - 1])
                failing = [r for r in own if name in r[1]]
                here = [r for r in failing if not r[1] & before]
                kept = sum(not r[1] & (before | {name}) for r in own)
                total[part, name] += len(here)
                want[part, "".join(order), step] = (kept, len(here), len(failing) - len(here), sum(r[1] == {name} for r in own), sum(r[2] for r in here), sum(r[3] for r in here))
    assert got == {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in want.items()}
    assert filter_audit.audit_filters(documents.limit(0), labels).collect() == []


def test_tries_begin_anew_between_texts(monkeypatch):
    """Least ids stay right when texts arrive sorted and memory lasts for a few of them only."""
    monkeypatch.setattr(filter_audit, "TRIE_BYTES", 50)
    draw = random.Random(7)
    texts = sorted((("ab" * draw.randint(0, 9) + draw.choice("abc")).encode() for _ in range(300)), key=filter_audit.range_key)
    rows = [(k * 7919 % 300, "", 0, 1, t) for k, t in enumerate(texts)]
    batches = [pa.RecordBatch.from_pylist([{"row": k} for k in range(a, a + 30)]) for a in range(0, 300, 30)]
    out = filter_audit.settle(iter(batches), lambda b: (rows[k] for k in b.column("row").to_pylist()), None)
    kept = {r["doc_id"] for b in out for r in b.to_pylist() if not r["mask"]}
    least = {}
    for doc_id, *_, text in rows:
        least[text] = min(doc_id, least.get(text, 999))
    assert kept == set(least.values())


def test_range_bounds_part_long_common_prefixes(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "TRIE_BYTES", 5000)
    documents = spark.createDataFrame([("x" * 300 + str(k % 400),) for k in range(900)], "text string")
    bounds = filter_audit.range_bounds(documents)
    assert len(bounds) > 20 and bounds == sorted(bounds) and all(len(b) <= filter_audit.HEAD + 16 for b in bounds)
