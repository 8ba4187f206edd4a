"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A ledger is a folder with two tables. ``changes`` holds each batch's summed
changes, ``commits`` names the attempt that counts for each batch. An attempt
that failed or came second is never read, so a batch may be sent again at will.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthgrid.llm.arrays import text_blocks
from hearthgrid.llm.packing import word_tokenizer

KEYS = ["source", "lang", "tokenizer_version"]
COMMITS = "batch_id string, attempt string, committed_at timestamp"
CHANGES = "source string, lang string, tokenizer_version string, documents long, tokens long, batch_id string, attempt string"


def count_tokens(documents: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``tokenizer_version``, ``tokens`` and the text's ``digest`` for each document.

    Null texts count as empty: no tokens. ``digest`` is equal for equal texts.
    """
    rows = documents.select("doc_id", "source", "lang", F.coalesce("text", F.lit("")).alias("text"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
    kind = documents.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        for batch, _, _ in text_blocks(batches, max_bytes=1 << 20):
            tokens = pa.array([len(ids) // 4 for ids in words.encode(batch.column("text").to_pylist())], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in ("doc_id", "source", "lang", "digest")), tokens], ["doc_id", "source", "lang", "digest", "tokens"])

    counted = rows.mapInArrow(count, f"doc_id {kind}, source string, lang string, digest string, tokens long")
    return counted.withColumn("tokenizer_version", F.lit(version))


def estimate_tokens(documents: DataFrame, characters_each: int = 4, version: str = "estimate") -> DataFrame:
    """Provisional counts from the texts' lengths, as ``count_tokens`` returns them but without digests."""
    tokens = F.ceil(F.length(F.coalesce("text", F.lit(""))) / characters_each).cast("long")
    return documents.select("doc_id", "source", "lang", tokens.alias("tokens"), F.lit(version).alias("tokenizer_version"))


def inserted(counts: DataFrame) -> DataFrame:
    return counts.select(*KEYS, F.lit(1).alias("documents"), F.col("tokens").cast("long").alias("tokens"))


def deleted(counts: DataFrame) -> DataFrame:
    return counts.select(*KEYS, F.lit(-1).alias("documents"), (-F.col("tokens")).cast("long").alias("tokens"))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Documents whose text, source, language or tokenizer changed: the old counts leave, the new ones enter."""
    return deleted(before).unionByName(inserted(after))


def _read(spark: SparkSession, ledger: str, name: str, schema: str) -> DataFrame:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{ledger}/{name}")
    there = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
    return spark.read.schema(schema).parquet(f"{ledger}/{name}") if there else spark.createDataFrame([], schema)


def committed(spark: SparkSession, ledger: str) -> DataFrame:
    """The attempt that counts for each batch: the first one committed."""
    first = F.min(F.struct("committed_at", "attempt"))["attempt"].alias("attempt")
    return _read(spark, ledger, "commits", COMMITS).groupBy("batch_id").agg(first)


def apply_batch(ledger: str, batch_id: str, changes: DataFrame) -> bool:
    """Add a batch of signed changes once; False if it had been committed before.

    Changes are summed by key before they are stored, so a batch takes a few rows
    however many documents it covers. A null source or language is a key of its own.
    """
    spark = changes.sparkSession
    if committed(spark, ledger).where(F.col("batch_id") == batch_id).take(1):
        return False
    attempt = uuid.uuid4().hex
    summed = changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    summed.withColumns({"batch_id": F.lit(batch_id), "attempt": F.lit(attempt)}).coalesce(1).write.mode("append").parquet(f"{ledger}/changes")
    row = spark.range(1).select(F.lit(batch_id).alias("batch_id"), F.lit(attempt).alias("attempt"), F.current_timestamp().alias("committed_at"))
    row.write.mode("append").parquet(f"{ledger}/commits")
    return True


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version over all committed batches; empty keys are left out."""
    kept = _read(spark, ledger, "changes", CHANGES).join(committed(spark, ledger), ["batch_id", "attempt"])
    summed = kept.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return summed.where((F.col("documents") != 0) | (F.col("tokens") != 0))


def later_copies(counts: DataFrame) -> DataFrame:
    """Documents whose text an earlier document (by id) has too."""
    first = counts.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    return counts.join(first, "digest").where(F.col("doc_id") > F.col("first_id")).drop("first_id")
