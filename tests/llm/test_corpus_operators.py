"""Text operators against brute force, exact round trips and held-out labels.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hearthgrid.llm import (
    decontamination, language, language_model, line_quality, near_duplicates, packing, pseudonyms, rules, token_ledger,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string"
WORDS = re.compile("[^\x20\x09-\x0d]+")


def prose(seed: int, n: int, letters: str = "etaoinshr") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    """Near and exact copies, shared passages, odd rows, and a column that an operator uses itself."""
    base, other = prose(1, 200), prose(2, 150, "uzkwäöc")
    texts = [base, base, base.replace(" ", "  ", 5), base + " " + prose(3, 20), prose(4, 80) + "\n" + base[:300], other, other[:400] + prose(5, 40, "uzkwäöc"),
             None, "", " \n ", "two words", "TWO words", "a a a a a a a a a", prose(6, 4000), "😀 é\n\nx"]
    rows = [(k, t, None if k % 7 == 3 else "de" if t and "ä" in t else "en", None if k == 2 else "s", None, "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts(documents):
    return {r.doc_id: r.text or "" for r in documents.collect()}


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def low(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def test_hilbert_curve_visits_neighbours():
    grid = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    keys = packing.hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_ids_equal_the_plain_tokenizer_for_every_character(tokenizer):
    """Any character may stand before a comma or full stop, and normalise to letters and marks."""
    from tokenizers import Tokenizer

    plain, words = Tokenizer.from_file(tokenizer), packing.WordTokenizer(tokenizer)
    letters = [chr(c) for c in [*range(1, 0xD800), *range(0xF900, 0x10000), *range(0x1F600, 0x1F650)]]
    texts = ["".join(f"on {c}, at x{c}. {c}1, {c}{c}, of a, b" for c in letters[k : k + 50]) for k in range(0, len(letters), 50)]
    for text, ids, got in zip(texts, words.encode(texts), plain.encode_batch(texts, add_special_tokens=False)):
        assert ids == np.array(got.ids, "<u4").tobytes(), text


def test_packing_keeps_every_token_once(documents, texts, tokenizer):
    from tokenizers import Tokenizer

    plain, pieces, sequences = Tokenizer.from_file(tokenizer), defaultdict(list), defaultdict(int)
    for r in packing.pack_documents(documents, tokenizer, size=256).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id] += r.length
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
    for doc_id, text in texts.items():
        joined = [i for p in sorted(pieces[doc_id], key=lambda p: p.start) for i in p.ids]
        assert joined == [*plain.encode(text, add_special_tokens=False).ids, 2]
    assert all(n <= 256 and n & (n - 1) == 0 for n in sequences.values())


def shingle_set(text: str) -> set[tuple[str, ...]]:
    w = WORDS.findall(low(text))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def similar_groups(texts: dict[int, str]) -> dict[int, tuple[int, int]]:
    """Shingles and smallest linked id of every text, from all pairs."""
    sets, parent = {d: shingle_set(t) for d, t in texts.items()}, {d: d for d in texts}
    links = [(a, b) for a in texts for b in texts if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed := [(a, b) for a, b in links if parent[a] != parent[b]]:
        for a, b in changed:
            parent[a] = parent[b] = min(parent[a], parent[b])
    return {d: (len(sets[d]), parent[d]) for d in texts}


def test_similarity_join_equals_brute_force(documents, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.join_similar(documents).collect()}
    assert got == similar_groups(texts)


def test_similarity_join_finds_all_links_of_loose_groups(spark, monkeypatch):
    """Copies with so many changes that only some are similar, in groups of many blocks and parts."""
    for name, value in (("CORE", 3), ("BLOCK_SHINGLES", 900), ("PART_QUERIES", 7)):
        monkeypatch.setattr(near_duplicates, name, value)
    draw, base, made = random.Random(7), [prose(k, 120).split() for k in (20, 21)], {}
    for d in range(160):
        words = list(base[d % 2])
        for at in draw.sample(range(len(words)), draw.randint(1, 7)):
            words[at] = f"w{draw.randint(0, 99)}"
        made[1000 - d] = " ".join(words)
    want = similar_groups(made)
    assert 4 < len({c for _, c in want.values()}) < 150
    got = near_duplicates.join_similar(spark.createDataFrame(list(made.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want


def test_languages_are_told_apart(documents, texts):
    got = {r.doc_id: r for r in language.identify_languages(documents).collect()}
    assert {d for d, r in got.items() if r.lang_pred == "und"} == {d for d, t in texts.items() if not any(c.isalpha() for c in t)}
    assert got[5].lang_pred == got[6].lang_pred == "de" and got[0].lang_pred == got[13].lang_pred == "en"
    assert all(0 <= r.score <= 1 for r in got.values())


def test_languages_in_large_scripts_are_told_apart(spark):
    """Two made-up languages without a common letter, each with hundreds of letters and long texts."""
    draw = random.Random(8)
    scripts = {name: [chr(c) for c in range(first, first + 900)] for name, first in (("a", 0x4E00), ("b", 0x5E00))}

    def text(name: str, n: int) -> str:
        return " ".join("".join(draw.choices(scripts[name], k=3)) for _ in range(n))

    rows = [(k, text(lang, 3000 if k < 6 else 30), lang if k < 20 else None) for k in range(120) for lang in ["ab"[k % 2]]]
    found = language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), documents_each=4)
    assert [r.lang_pred for r in found.orderBy("doc_id").collect()] == ["ab"[k % 2] for k in range(120)]
    assert all(len(t) < 4 * 800 + 20 for _, t in language.language_samples(spark.createDataFrame(rows[6:], "doc_id long, text string, lang string"), 4))


def test_pipeline_on_odd_and_empty_tables(spark, documents, tmp_path):
    """Rows without an id go, repeated ones become one, and empty tables give an empty result."""
    odd = documents.unionByName(documents.where("doc_id in (4, 5)")).unionByName(documents.where("doc_id = 6").withColumn("doc_id", F.lit(None).cast("long"))).drop("spans")
    items = spark.createDataFrame([("x", "never in any of the texts"), (None, None)], "item_id string, text string")
    for name, docs in (("odd", odd), ("empty", odd.limit(0))):
        docs.write.parquet(str(tmp_path / name / "documents.parquet"))
        items.write.parquet(str(tmp_path / name / "benchmark.parquet"))
    ids = [r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path / "odd")).where("start = 0").collect()]
    assert len(ids) == len(set(ids)) and {4, 5} <= set(ids) and None not in ids
    assert corpus_pipeline.run(spark, str(tmp_path / "empty")).isEmpty()


def test_unlearned_languages_go_and_short_texts_stay(spark):
    def text(seed: int, stems: str, n: int = 120) -> str:
        """Words of one made-up language; its syllables are its own, its letters aren't."""
        draw = random.Random(seed)
        return " ".join("".join(draw.choices(stems.split(), k=draw.randint(1, 3))) for _ in range(n))

    first, second, third = "tarn osil emra hund ilos", "solta ranim hedu lorn misa", "nuras delt imoh sarul onti"
    rows = [(k, text(k, (first, second)[k % 2]), "ab"[k % 2]) for k in range(60)]
    rows += [(100 + k, text(100 + k, third), None) for k in range(10)] + [(200 + k, text(200 + k, (first, second)[k % 2], 3), None) for k in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id: r.lang for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert kept.keys() == {*range(60), *range(200, 210)}


def test_line_field_learns_from_labels(spark):
    rows = [(k, "\n".join(("### $$$ " * 5 if k % 3 == 0 else "") + prose(10 * k + j, 12) for j in range(4)), k) for k in range(120)]
    frame = spark.createDataFrame([*rows, (500, None, 1), (501, "", 1)], "doc_id long, text string, quality long")
    labels = spark.createDataFrame([(k, int(k % 3 != 0)) for k in range(60)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in line_quality.score_quality(frame, labels).collect()}
    assert all((got[k] >= 0.5) == (k % 3 != 0) for k in range(60, 120)) and {500, 501} <= got.keys()


def test_ledger_counts_each_batch_once(spark, documents, tokenizer, tmp_path):
    counts, ledger = token_ledger.count_tokens(documents, tokenizer, "v1"), str(tmp_path / "ledger")
    assert token_ledger.apply_batch(ledger, "a", token_ledger.inserted(counts))
    assert not token_ledger.apply_batch(ledger, "a", token_ledger.inserted(counts))
    assert sum(r.documents for r in token_ledger.totals(spark, ledger).collect()) == documents.count()
    moved = counts.replace("v1", "v2", "tokenizer_version")
    assert token_ledger.apply_batch(ledger, "b", token_ledger.revised(counts, moved))
    assert {r.tokenizer_version for r in token_ledger.totals(spark, ledger).collect()} == {"v2"}
    token_ledger.apply_batch(ledger, "c", token_ledger.deleted(moved))
    assert token_ledger.totals(spark, ledger).isEmpty()


def test_language_model_is_a_distribution():
    model = language_model.GatedModel()
    model.train(np.random.default_rng(1).integers(0, 9, 5000))
    state = np.random.default_rng(2).normal(size=(1, model.hidden)).astype(np.float32).repeat(language_model.SYMBOLS, 0)
    assert np.exp(model.predict(state, np.arange(language_model.SYMBOLS))[0]).sum() == pytest.approx(1, abs=1e-4)


def test_word_counts_give_the_base_score(documents, texts):
    counts = Counter(w for t in texts.values() for w in [*WORDS.findall(low(t)), "\n"])
    total = sum(counts.values())
    for r in language_model.score_texts(documents, documents.doc_id >= 0, frequent=20).collect():
        own = [*WORDS.findall(low(texts[r.doc_id])), "\n"]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), len(own), total)
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own), rel=1e-6)
        assert r.score < 0


def test_language_model_learns_from_all_text(spark):
    """What comes late in long texts, or in few of many documents, shapes the scores too."""
    plain, late = " ".join(["one two"] * 6000), " ".join(["red blue"] * 6000)
    learned = [(k, f"{plain} {late}") for k in range(8)]
    asked = [(100, " ".join(["red blue"] * 50)), (101, " ".join(["red red blue blue"] * 25))]
    frame = spark.createDataFrame([*learned, *asked], "doc_id long, text string").repartition(2)
    got = {r.doc_id: r.score - r.base_score for r in language_model.score_texts(frame, frame.doc_id < 100).collect()}
    assert got[100] > got[101] + 10  # both have the same words; only the first has their learned order


def test_pseudonyms_keep_format_links_and_turn_back(spark):
    text = "card 4111 1111 1111 1111, 4111111111111111; on 2024-02-29 or 12/31/1999; mail a.b@x.example.org; +1 (212) 555-0100; not a card 4111111111111112"
    frame = spark.createDataFrame([(1, text), (2, None), (3, "")], "n_replaced long, text string")
    hidden = pseudonyms.pseudonymise(frame, "k").orderBy("text")
    found = next(r.text for r in hidden.collect() if r.text)
    spaced, plain = re.findall(r"\d{4} \d{4} \d{4} \d{4}|\d{16}", found)[:2]
    assert spaced.replace(" ", "") == plain != "4111111111111111" and pseudonyms.luhn_digit(plain[:-1]) == plain[-1]
    assert "4111111111111112" in found and "2024-02-29" not in found
    assert text in {r.text for r in pseudonyms.pseudonymise(hidden, "k", back=True).collect()}
    assert sorted(pseudonyms.permute(v, 1000, b"k") for v in range(1000)) == list(range(1000))


def test_equal_dates_and_phones_keep_their_link():
    # Made-up dates and numbers.
    hide, show = pseudonyms.replacer(b"k"), pseudonyms.replacer(b"k", back=True)
    for year, month, day in [(1999, 12, 31), (2024, 2, 29), (2001, 5, 6), (2050, 1, 13), *((1950 + k, 1 + k % 12, 1 + k % 28) for k in range(40))]:
        texts = [f"{year}-{month:02}-{day:02}", f"{day:02}.{month:02}.{year}", *[f"{month:02}/{day:02}/{year}"] * (day > 12)]
        made = [hide(t)[0] for t in texts]
        y, m, d = made[0].split("-")
        assert made == [made[0], f"{d}.{m}.{y}", *[f"{m}/{d}/{y}"] * (day > 12)] and [show(t)[0] for t in made] == texts
    for texts in (["+12125550100", "+1 212-555-0100", "+1 (212) 555-0100"], ["+442079460000", "+44 20 7946 0000"], ["+358 40 123 4567", "+358 401 234 567"]):
        made = [hide(t) for t in texts]
        assert {n for _, n in made} == {1} and len({re.sub(r"\D", "", t) for t, _ in made}) == 1 and [show(t)[0] for t, _ in made] == texts
        assert made[0][0] != texts[0]


def test_named_secrets_are_hidden_whole():
    # All secrets are made up for the test.
    draw = random.Random(1)
    long, parts = ("".join(draw.choices("abcdefghijkmnopqrstuvwxyz0123456789", k=n)) for n in (300, 120))
    jwt = f"{parts[:36]}.{parts[36:80]}/+{parts[80:]}=="
    hide, show = pseudonyms.replacer(b"k"), pseudonyms.replacer(b"k", back=True)
    for text, secret in ((f"token={long} end", long), (f'{{"token": "{jwt}", "n": 1}}', jwt), ("password: 'correct horse battery' end", "correct horse battery")):
        hidden, n = hide(text)
        before, after = text.split(secret)
        made = hidden[len(before) : len(hidden) - len(after)]
        assert n == 1 and hidden == before + made + after and show(hidden) == (text, 1)
        assert all(made[k : k + 12] != secret[k : k + 12] for k in range(len(secret) - 11))


def test_numbers_beside_cards_and_ibans_dont_keep_them_visible():
    # Well-known test numbers, not real accounts.
    card, iban = "4111 1111 1111 1111", "BE68 5390 0754 7034"
    texts = [(f"{card} 123", card), (f"{card} 12/26", card), ("2 4111111111111111", "4111111111111111"), (f"12345 {card} 7", card), (f"{iban} EUR", iban), (f"{iban} PAID", iban)]
    for k in range(30):
        hide, show = pseudonyms.replacer(b"%d" % k), pseudonyms.replacer(b"%d" % k, back=True)
        for text, value in texts:
            hidden, n = hide(text)
            before, after = text.split(value)
            assert n == 1 and value not in hidden and hidden.startswith(before) and hidden.endswith(after) and show(hidden) == (text, 1)
        assert hide(f"{card} 123")[0] == hide(card)[0] + " 123"
    many = " ".join([card] * 3000)
    assert hide(many)[1] == 3000 and show(hide(many)[0])[0] == many
    assert hide("12345678901234567890 212 555 0100")[1] == 1
    assert hide("1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16 17 18 19 20")[1] == 0


def test_rule_counts(documents, texts):
    labels = documents.selectExpr("doc_id", "1 as quality").where("doc_id in (0, 5)")
    for r in rules.judge_quality(documents, labels).collect():
        text, words = texts[r.doc_id], WORDS.findall(texts[r.doc_id])
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 1000 else set()
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_likelihood_ratio_compares_words_and_their_order(spark):
    """Ratios equal those of plain counts; the same words in another order are less like the trusted texts."""
    draw, fixed = random.Random(8), " ".join(f"w{k}" for k in range(60))
    mixed = [" ".join(draw.sample(fixed.split(), 60)) for _ in range(20)]
    texts = [fixed] * 10 + mixed + [None, "", "w1"]
    frame = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, quality string")
    labels = spark.createDataFrame([*[(k, 1) for k in (0, 1, 2, 2)], (11, 0), (None, 1), (12, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in rules.judge_quality(frame, labels).collect()}

    def grams(text):
        words = (text or "").split()
        return [(w,) for w in words] + list(zip(words, words[1:]))

    seen = sorted({g for t in texts for g in grams(t)})
    hashed = spark.createDataFrame([(k, *g, *[None] * (2 - len(g))) for k, g in enumerate(seen)], "k int, a string, b string").selectExpr("k", "pmod(xxhash64(a, b), 32768) as h")
    bucket = {seen[r.k]: r.h for r in hashed.collect()}
    everything, good = (Counter(bucket[g] for t in part for g in grams(t)) for part in (texts, texts[:3]))

    def ratio(b):
        share = (everything[b] + 1) / (sum(everything.values()) + 32768)
        return math.log((good[b] / share + 32768) / (sum(good.values()) + 32768))

    for k, text in enumerate(texts):
        ratios = [ratio(bucket[g]) for g in grams(text)]
        assert got[k].ratio == pytest.approx(sum(ratios) / len(ratios) if ratios else 0.0)
        assert got[k].kept == (not got[k].base_failed and got[k].ratio >= -0.1)
    assert got[5].ratio > max(got[k].ratio for k in range(10, 30)) and not any(got[k].kept for k in (30, 31, 32))


def test_benchmark_items_are_found(spark, documents, texts):
    words = texts[13].split()
    items = spark.createDataFrame([(1, " ".join(words[3990:4000]).upper()), (2, "two words"), (3, None), (None, ""), (4, "never in any text")], "item_id long, text string")
    for block in (2_000_000, 1):
        got = {r.doc_id: r for r in decontamination.benchmark_hits(documents, items, block_words=block).collect()}
        assert {d: r["items"] for d, r in got.items() if r["items"]} == {13: ["1"], 10: ["2"], 11: ["2"]}
        assert [tuple(s) for s in got[13].spans] == [(3990, 3999)]
