"""A table stored as generations: one folder per micro-batch, merged on read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_generation(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one batch's rows to ``root/gen=<batch_id>``, replacing a replayed batch."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/gen={int(batch_id)}")


def read_generations(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All generations with their number in column ``gen``; empty if none written yet."""
    from pyspark.sql.types import LongType, StructField

    full = StructType(list(schema.fields) + [StructField("gen", LongType())])
    try:
        return spark.read.schema(full).parquet(root)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err).lower():
            return spark.createDataFrame([], full)
        raise
