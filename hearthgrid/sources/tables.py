"""Read the raw tables under their fixed schemas and write curated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthgrid.schemas import RAW_TABLES


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a data folder: one Parquet file or folder each."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, name: str, data_dir: str, fmt: str = "parquet", path: str | None = None
) -> DataFrame:
    """Load raw table ``name`` with its fixed schema (no inference).

    By default the table is ``<data_dir>/<name>.parquet``; ``path`` overrides
    the location and ``fmt`` may then be json, csv or orc. Parquet is the
    default and keeps filters and column selection at the file scan.
    """
    schema = RAW_TABLES[name]
    path = path or table_path(data_dir, name)
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(path)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    sort_by: list[str] | None = None,
    range_by: list[str] | None = None,
    mode: str = "errorifexists",
) -> str:
    """Write ``df`` as Parquet laid out for lookups.

    ``partition_by`` makes directory partitions (pruned by filters on them),
    ``range_by`` range-partitions rows so each file covers a narrow key range,
    and ``sort_by`` sorts rows inside each file so Parquet row-group statistics
    skip most of a file for point and range lookups.
    """
    out = df
    if range_by:
        out = out.repartitionByRange(*(partition_by or []), *range_by)
    elif partition_by:
        out = out.hint("rebalance", *partition_by)  # splits a large partition value over several tasks
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
