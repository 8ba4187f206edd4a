"""A corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which ``run``
writes as Parquet before the next stage reads it. All stages but the last return
the columns of ``documents``. Decisions belong to a ``doc_id``: rows without one
leave at the first stage, and of rows that repeat one, a single row stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthgrid.llm import decontamination, language, near_duplicates, packing, pseudonyms
from hearthgrid.llm.queries import pseudonym_key, table, tokenizer_path
from hearthgrid.session import work_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text in any of the labelled languages; missing labels are filled in.

    Short texts may need some more matches than the limit allows, as their mean length varies more.
    """
    found = language.identify_languages(docs)
    expected = F.col("phrase_length") * F.col("n_phrases") / language.least_phrase_length(language.language_samples(docs))
    known = found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("n_phrases") <= expected + 1 + F.sqrt(expected))).select("doc_id", "lang_pred").distinct()
    return docs.join(known, "doc_id").withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group, in one row."""
    first = near_duplicates.join_similar(docs).where("doc_id = component_id").select("doc_id").distinct()
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")  # few, so whole texts needn't be compared
    kept = docs.join(first, "doc_id", "left_semi")
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat ten words in a row of a benchmark item."""
    found = decontamination.benchmark_hits(docs, table(spark, data_dir, "benchmark"))
    return docs.join(found.where(F.size("spans") > 0).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms of the same format."""
    hidden = pseudonyms.pseudonymise(docs, pseudonym_key(spark))
    return hidden.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of 4096, similar documents together."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("benchmark", drop_benchmark_copies),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "_"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
