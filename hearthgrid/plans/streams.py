"""Jobs that run the streaming versions over the raw tables of a data folder.

Each job streams the data folder's own table files, drains what is
available, and returns the resulting table. Output and progress live in a
new folder below the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthgrid.plans.common import labels, positions, raw, store
from hearthgrid.session import work_path
from hearthgrid.streaming import deeds, layers, requests


def stream_deeds_upsert(spark: SparkSession, data_dir: str, pattern: str = "deeds.parquet") -> DataFrame:
    """Upsert the deed feed, read as a stream, into one sales table by transaction_id."""
    root = work_path(spark, "stream_deeds_upsert")
    sales = deeds.sales_table(spark, f"{root}/sales")
    deeds.run_deeds_upsert(deeds.deed_stream(spark, data_dir, pattern), sales, f"{root}/_checkpoint")
    return sales.rows()


def stream_yearly_prices(spark: SparkSession, data_dir: str, pattern: str = "deeds.parquet") -> DataFrame:
    """Yearly prices maintained from the deed stream, corrections and late rows included."""
    root = work_path(spark, "stream_yearly_prices")
    table = deeds.yearly_price_table(spark, root, raw(spark, data_dir, "dwellings"))
    table.run(deeds.deed_stream(spark, data_dir, pattern), f"{root}/_checkpoint")
    return table.rows()


def stream_price_labels(spark: SparkSession, data_dir: str, pattern: str = "deeds.parquet") -> DataFrame:
    """Price-return labels maintained from the deed stream: late and corrected deeds add, change or remove them."""
    root = work_path(spark, "stream_price_labels")
    table = deeds.price_label_table(spark, root, raw(spark, data_dir, "dwellings"))
    table.run(deeds.deed_stream(spark, data_dir, pattern), f"{root}/_checkpoint")
    return table.rows()


def stream_layer_import(spark: SparkSession, data_dir: str, pattern: str = "layer_files.parquet") -> DataFrame:
    """Import layer files as they land, each file_id once, into the points table."""
    root = work_path(spark, "stream_layer_import")
    layers.run_layer_import(
        layers.layer_stream(spark, data_dir, pattern), f"{root}/points", f"{root}/quarantine", f"{root}/_checkpoint"
    )
    return layers.read_points(spark, f"{root}/points")


def stream_map_requests(spark: SparkSession, data_dir: str, pattern: str = "map_requests.parquet") -> DataFrame:
    """Answer map requests from a stream, each request once."""
    root = work_path(spark, "stream_map_requests")
    lbl = store(labels(spark, data_dir, snapshot_years=[2010]), "stream_map_labels")
    pos = store(positions(spark, data_dir), "stream_map_positions")
    requests.run_map_requests(
        requests.request_stream(spark, data_dir, pattern), lbl, pos, f"{root}/answers", f"{root}/_checkpoint"
    )
    return requests.read_answers(spark, f"{root}/answers")
