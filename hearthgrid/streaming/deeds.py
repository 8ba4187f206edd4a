"""Tables kept current from the deed feed: sales, yearly prices and price labels.

All are stored in buckets of their key, so a batch reads and rewrites only the
buckets of the transactions and properties it bears on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthgrid.operators import deeds as deed_ops
from hearthgrid.operators import prices
from hearthgrid.schemas import DEEDS, PRICE_LABELS, YEARLY_PRICES
from hearthgrid.sources.buckets import BucketedTable


def deed_stream(spark: SparkSession, source_dir: str, pattern: str = "deeds*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Deed files landing in ``source_dir`` read as a stream with the fixed schema."""
    reader = spark.readStream.schema(DEEDS).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def sales_table(spark: SparkSession, path: str, buckets: int = 64) -> BucketedTable:
    """The sales table: one row per transaction_id, its latest version."""
    return BucketedTable(spark, path, DEEDS, "transaction_id", buckets)


def newer_versions(batch: DataFrame, sales: BucketedTable) -> DataFrame:
    """The batch's latest version of each transaction, if the table has none as late; with the property it named before."""
    latest = deed_ops.current_deeds(batch)
    stored = sales.rows(latest.select("transaction_id")).select(
        "transaction_id", F.col("recorded_at").alias("_recorded"), F.col("property_id").alias("former_property_id")
    )
    later = F.col("_recorded").isNull() | (F.col("recorded_at") > F.col("_recorded"))
    return latest.join(stored, "transaction_id", "left").where(later).drop("_recorded")


def _drain(stream: DataFrame, apply: Callable[[DataFrame], None], checkpoint_dir: str) -> None:
    """Apply each batch of what is available, then stop. The checkpoint records the progress."""

    def each(batch: DataFrame, batch_id: int) -> None:
        apply(batch)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_dir)
    writer.trigger(availableNow=True).start().awaitTermination()


def run_deeds_upsert(stream: DataFrame, sales: BucketedTable, checkpoint_dir: str) -> None:
    """Upsert the stream into the sales table. A batch that is given again changes nothing."""

    def upsert(batch: DataFrame) -> None:
        new = newer_versions(batch, sales).persist()
        sales.change(new.select("transaction_id"), new)
        new.unpersist()

    _drain(stream, upsert, checkpoint_dir)


class PropertyTable:
    """A table derived from each property's sales, kept current while deeds arrive.

    ``derive`` maps current deeds to the table's rows, each property for itself.
    Beside it lie the sales by transaction, which tell what a correction replaces,
    and the same sales by property, from which touched properties are derived anew.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, derive: Callable[[DataFrame], DataFrame], buckets: int = 64):
        self.sales = sales_table(spark, f"{path}/sales", buckets)
        self.by_property = BucketedTable(spark, f"{path}/sales_by_property", DEEDS, "property_id", buckets)
        self.derived = BucketedTable(spark, f"{path}/derived", schema, "property_id", buckets)
        self.derive = derive

    def upsert(self, batch: DataFrame) -> None:
        """Apply a batch. The sales by transaction come last: until then, a repeated batch does all its work again."""
        new = newer_versions(batch, self.sales).persist()
        named = new.where("property_id is not null")
        former = new.select(F.col("former_property_id").alias("property_id"), "transaction_id").where("property_id is not null")
        replaced = named.select("property_id", "transaction_id").union(former).distinct()
        self.by_property.change(replaced, named)
        touched = replaced.select("property_id").distinct()
        self.derived.change(touched, self.derive(self.by_property.rows(touched)))
        self.sales.change(new.select("transaction_id"), new)
        new.unpersist()

    def run(self, stream: DataFrame, checkpoint_dir: str) -> None:
        _drain(stream, self.upsert, checkpoint_dir)

    def rows(self) -> DataFrame:
        return self.derived.rows()


def yearly_price_table(spark: SparkSession, path: str, dwellings: DataFrame, buckets: int = 64) -> PropertyTable:
    """Each property's price in each year."""
    return PropertyTable(spark, path, YEARLY_PRICES, lambda sales: prices.yearly_prices(sales, dwellings), buckets)


def price_label_table(spark: SparkSession, path: str, dwellings: DataFrame, buckets: int = 64) -> PropertyTable:
    """The price-return labels. A late or corrected deed adds, changes or removes those of its property."""
    return PropertyTable(spark, path, PRICE_LABELS, lambda sales: prices.price_labels(prices.yearly_prices(sales, dwellings)), buckets)
