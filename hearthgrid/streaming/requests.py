"""Streaming answers to map requests, each request answered once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from hearthgrid.operators.growth import serve_map_requests
from hearthgrid.schemas import MAP_REQUESTS
from hearthgrid.streaming.generations import read_generations, write_generation

ANSWERS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("n_points", LongType()),
        StructField("sum_growth", DoubleType()),
    ]
)


def request_stream(spark: SparkSession, source_dir: str, pattern: str = "map_requests*.parquet", files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(MAP_REQUESTS).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def run_map_requests(
    stream: DataFrame, labels: DataFrame, positions: DataFrame, answers_dir: str, checkpoint_dir: str, snapshot_year: int = 2010
) -> None:
    """Answer each request_id once, whatever its requested_at; late requests are answered too.

    ``labels`` and ``positions`` are static (stored) tables; each batch joins
    its requests to them.
    """
    def answer(batch: DataFrame, batch_id: int) -> None:
        answers = serve_map_requests(batch, labels, positions, snapshot_year, materialize=lambda points: points.checkpoint())
        write_generation(answers, answers_dir, batch_id)

    query = (
        stream.dropDuplicates(["request_id"])
        .writeStream.foreachBatch(answer)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_answers(spark: SparkSession, answers_dir: str) -> DataFrame:
    return read_generations(spark, answers_dir, ANSWERS).drop("gen")
