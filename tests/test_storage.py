"""Stored tables come back as they were written."""

from __future__ import annotations

from pyspark.sql import functions as F

from hearthgrid.plans.common import store


def test_empty_partitioned_table_comes_back_empty(spark):
    empty = spark.createDataFrame([], "property_id long, year int, price double")
    back = store(empty, "empty", partition_by=["year"])
    assert back.count() == 0 and back.dtypes == empty.dtypes


def test_one_partition_value_is_spread_over_files(spark):
    rows = spark.range(200_000).select(F.col("id").alias("property_id"), F.lit(2010).alias("year"), F.rand(1).alias("price"))
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    try:
        back = store(rows.repartition(8), "one_year", partition_by=["year"])
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
    assert back.count() == 200_000 and len(back.inputFiles()) > 1
