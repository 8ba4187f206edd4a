"""A stored table in buckets of one key, where a change rewrites only the buckets it touches.

Rows lie in ``<path>/rows/write=<id>/bucket=<k>``. Each finished change adds one
small file below ``<path>/versions`` that names the write every bucket is read
from. A reader takes the latest version, so a change shows at once or, if it was
stopped before its end, not at all. Files of earlier versions stay as they were.

One job at a time may change a table.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

VERSION = "version long, bucket int, write string"


class BucketedTable:
    """The table at ``path``, made with the first change. ``key`` is the column that rows are dealt by."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str, buckets: int = 64):
        self.spark, self.path, self.schema, self.key, self.buckets = spark, path.rstrip("/"), schema, key, buckets
        self.version, self.writes = self._latest()

    def _latest(self) -> tuple[int, dict[int, str]]:
        try:
            stored = self.spark.read.schema(VERSION).parquet(f"{self.path}/versions")
        except AnalysisException as missing:
            if missing.getCondition() == "PATH_NOT_FOUND":
                return 0, {}
            raise
        last = stored.agg(F.max("version")).first()[0] or 0
        return last, {r.bucket: r.write for r in stored.where((F.col("version") == last) & (F.col("bucket") >= 0)).collect()}

    def _bucket(self) -> Column:
        return F.pmod(F.hash(F.col(self.key)), F.lit(self.buckets))

    def _buckets_of(self, rows: DataFrame) -> set[int]:
        return {r[0] for r in rows.select(self._bucket()).distinct().collect()}

    def _read(self, buckets) -> DataFrame:
        paths = [f"{self.path}/rows/write={self.writes[b]}/bucket={b}" for b in sorted(buckets) if b in self.writes]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def rows(self, keys: DataFrame | None = None) -> DataFrame:
        """All rows; or those with a key in ``keys`` (distinct ones), read from their buckets only."""
        if keys is None:
            return self._read(self.writes)
        return self._read(self._buckets_of(keys)).join(keys.select(self.key), self.key, "left_semi").select(self.schema.names)

    def change(self, remove: DataFrame, add: DataFrame) -> None:
        """Remove the rows that equal a row of ``remove`` in all its columns (the key among them) and add ``add``.

        Every key of ``add`` must be one of ``remove``. A null there removes
        nothing. Large buckets are written as several files by several tasks.
        """
        touched = self._buckets_of(remove)
        if not touched:
            return
        kept = self._read(touched).join(remove, remove.columns, "left_anti").select(self.schema.names)
        write = uuid.uuid4().hex
        rows = kept.unionByName(add.select(self.schema.names)).withColumn("bucket", self._bucket())
        rows.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{self.path}/rows/write={write}")
        written = self.spark.read.schema("bucket int").parquet(f"{self.path}/rows/write={write}")
        filled = {r[0] for r in written.select("bucket").distinct().collect()}
        writes = {b: w for b, w in self.writes.items() if b not in touched} | dict.fromkeys(filled, write)
        listed = [(self.version + 1, b, w) for b, w in writes.items()] or [(self.version + 1, -1, "")]
        self.spark.createDataFrame(listed, VERSION).coalesce(1).write.mode("append").parquet(f"{self.path}/versions")
        self.version, self.writes = self.version + 1, writes
