"""The text operators applied to a data folder's tables: one function per job."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthgrid.llm import decontamination, filter_audit, language, language_model, line_quality, near_duplicates, packing, pseudonyms, rules, token_ledger
from hearthgrid.session import work_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def remainder(divisor: int) -> Column:
    """A document's fold: the checksum of its id, as text, modulo ``divisor`` (0 for a null id)."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor, F.lit(0))


def tokenizer_path(name: str = "word_bpe_49k") -> str:
    """A tokenizer file of the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of 4096-token sequences, with the pieces' checksums."""
    return packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_path(), with_ids=False)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the labels is held out."""
    documents, held_out = table(spark, data_dir, "documents"), remainder(4) == 2
    found = language.identify_languages(documents, learn_from=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates.join_similar(table(spark, data_dir, "documents"))


def score_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out."""
    held_out, labels = remainder(3) == 1, table(spark, data_dir, "labels")
    scored = line_quality.score_quality(table(spark, data_dir, "documents"), labels.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals by source and language once exact copies have left the corpus.

    One batch inserts all documents with estimated counts, a second one revises these
    to the tokenizer's, and a third one deletes every later copy of a text.
    """
    documents = table(spark, data_dir, "documents")
    counts_path, ledger = work_path(spark, "token_counts"), work_path(spark, "token_ledger")
    estimates = token_ledger.estimate_tokens(documents)
    token_ledger.apply_batch(ledger, "load", token_ledger.inserted(estimates))
    token_ledger.count_tokens(documents, tokenizer_path(), "word_bpe_49k").write.parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    token_ledger.apply_batch(ledger, "count tokens", token_ledger.revised(estimates, counts))
    token_ledger.apply_batch(ledger, "drop exact copies", token_ledger.deleted(token_ledger.later_copies(counts)))
    return token_ledger.totals(spark, ledger)


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every text; a tenth of the documents is held out."""
    documents, held_out = table(spark, data_dir, "documents"), remainder(10) == 0
    scored = language_model.score_texts(documents, learn_from=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def pseudonym_key(spark: SparkSession) -> str:
    """The secret that links pseudonyms to values: the session's ``spark.hearthgrid.pseudonymKey``."""
    return spark.conf.get("spark.hearthgrid.pseudonymKey", "for trial runs only")


def pseudonymise(spark: SparkSession, data_dir: str) -> DataFrame:
    """All texts with personal data replaced."""
    return pseudonyms.pseudonymise(table(spark, data_dir, "documents").select("doc_id", "text"), pseudonym_key(spark))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based counts and the verdict of the likelihood ratio for every document."""
    judged = rules.judge_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio")


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which ones."""
    found = decontamination.benchmark_hits(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each language's documents, in all their orders."""
    return filter_audit.audit_filters(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
