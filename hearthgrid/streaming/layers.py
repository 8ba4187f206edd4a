"""Streaming import of landed GeoJSON layer files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthgrid.schemas import LAYER_FILES, LAYER_POINTS
from hearthgrid.sources.geojson import layer_points, layer_quarantine
from hearthgrid.streaming.generations import read_generations, write_generation


def layer_stream(spark: SparkSession, source_dir: str, pattern: str = "layer_files*.parquet", files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LAYER_FILES).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def import_batch(batch: DataFrame, batch_id: int, points_dir: str, quarantine_dir: str) -> None:
    """Parse one batch of new files; append their points and quarantine the unreadable."""
    batch = batch.persist()
    write_generation(layer_points(batch), points_dir, batch_id)
    write_generation(layer_quarantine(batch), quarantine_dir, batch_id)
    batch.unpersist()


def run_layer_import(stream: DataFrame, points_dir: str, quarantine_dir: str, checkpoint_dir: str) -> None:
    """Import each file_id once: streaming de-duplication keeps the ids already seen."""
    query = (
        stream.dropDuplicates(["file_id"])
        .writeStream.foreachBatch(lambda df, bid: import_batch(df, bid, points_dir, quarantine_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_points(spark: SparkSession, points_dir: str) -> DataFrame:
    return read_generations(spark, points_dir, LAYER_POINTS).drop("gen")
