"""A bucketed table changes at once, and only where its keys lie."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from hearthgrid.sources.buckets import BucketedTable

SCHEMA = StructType([StructField("id", LongType()), StructField("name", StringType())])


def files(path: str) -> dict[str, int]:
    return {str(p): p.stat().st_mtime_ns for p in Path(path, "rows").rglob("*.parquet")}


def test_change_rewrites_touched_buckets_only(spark):
    path = tempfile.mkdtemp(prefix="buckets-")
    table = BucketedTable(spark, path, SCHEMA, "id", 8)
    assert table.rows().collect() == []
    rows = spark.createDataFrame([(k, f"n{k}") for k in range(100)], SCHEMA)
    table.change(rows.select("id"), rows)
    before, writes = files(path), dict(table.writes)
    new = spark.createDataFrame([(7, "seven"), (7, "again")], SCHEMA)
    table.change(spark.createDataFrame([(7,)], "id long"), new)
    assert sum(table.writes[b] != w for b, w in writes.items()) == 1
    assert before.items() <= files(path).items()
    again = BucketedTable(spark, path, SCHEMA, "id", 8)
    want = {(k, f"n{k}") for k in range(100) if k != 7} | {(7, "seven"), (7, "again")}
    assert {tuple(r) for r in again.rows().collect()} == want
    assert {tuple(r) for r in again.rows(spark.createDataFrame([(7,), (3,), (500,)], "id long")).collect()} == {(7, "seven"), (7, "again"), (3, "n3")}
    again.change(rows.select("id"), rows.limit(0))
    assert BucketedTable(spark, path, SCHEMA, "id", 8).rows().collect() == []


def test_stopped_change_leaves_the_old_rows(spark):
    path = tempfile.mkdtemp(prefix="buckets-")
    table = BucketedTable(spark, path, SCHEMA, "id", 4)
    table.change(spark.createDataFrame([(1,), (2,)], "id long"), spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA))
    broken = spark.createDataFrame([(1, "x"), (2, "y")], SCHEMA).selectExpr("id", "if(id = 2, raise_error('stopped'), name) as name")
    with pytest.raises(Exception, match="stopped"):
        table.change(broken.select("id"), broken)
    for t in (table, BucketedTable(spark, path, SCHEMA, "id", 4)):
        assert {tuple(r) for r in t.rows().collect()} == {(1, "a"), (2, "b")}
