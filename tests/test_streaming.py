"""Streams give the batch result whatever the batching, order and restarts."""

from __future__ import annotations

import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from hearthgrid.operators import deeds as deed_ops
from hearthgrid.operators import prices
from hearthgrid.sources.tables import read_table
from hearthgrid.streaming import deeds as deed_stream
from hearthgrid.streaming import layers
from hearthgrid.testing import compare_frames


def _split(df, n_parts: int, folder: str, name: str, seed: int = 7) -> None:
    """Write a table as several files in shuffled order, as landed batches."""
    shuffled = df.withColumn("_part", (F.rand(seed) * n_parts).cast("int"))
    for i in range(n_parts):
        part = shuffled.where(F.col("_part") == i).drop("_part").toArrow()
        pq.write_table(part, f"{folder}/{name}_{i:03d}.parquet")


def _landed(spark, deeds):
    """The deeds in six shuffled files of which three have landed, one a batch; and a function that lands the rest."""
    land, first = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="landed-")
    _split(deeds, 6, land, "deeds")

    def more(files) -> None:
        for i in files:
            shutil.copy(f"{land}/deeds_{i:03d}.parquet", first)

    more(range(3))
    return lambda: deed_stream.deed_stream(spark, first, files_per_batch=1), lambda: more(range(3, 6))


def _moved(deeds):
    """The deeds, and corrections made up for the test: some sales go to another property, some lose theirs or their price."""
    late = deeds.where("transaction_id % 37 = 0").groupBy("transaction_id").agg(
        F.max_by("property_id", "recorded_at").alias("property_id"), F.max_by("sale_date", "recorded_at").alias("sale_date"),
        F.max_by("sale_price", "recorded_at").alias("sale_price"), (F.max("recorded_at") + F.expr("interval 1 day")).alias("recorded_at"),
    )
    moved = F.when(F.col("transaction_id") % 3 == 0, F.col("property_id") + 1).when(F.col("transaction_id") % 3 == 1, F.col("property_id"))
    return deeds.unionByName(late.withColumn("property_id", moved).withColumn("sale_price", F.when(F.col("transaction_id") % 2 == 0, F.col("sale_price"))))


def test_deed_upsert_matches_batch_across_restart(spark, data_root):
    deeds = read_table(spark, "deeds", f"{data_root}/sf0.001")
    work = tempfile.mkdtemp(prefix="stream-")
    stream, land_rest = _landed(spark, deeds)
    deed_stream.run_deeds_upsert(stream(), deed_stream.sales_table(spark, f"{work}/sales", 4), f"{work}/ckpt")
    land_rest()
    deed_stream.run_deeds_upsert(stream(), deed_stream.sales_table(spark, f"{work}/sales", 4), f"{work}/ckpt")
    got = deed_stream.sales_table(spark, f"{work}/sales", 4).rows().toPandas()
    want = deed_ops.current_deeds(deeds).select(*deed_ops.DEED_COLUMNS).toPandas()
    assert not compare_frames(got, want, ["transaction_id"])


@pytest.mark.parametrize("make, key", [
    (deed_stream.yearly_price_table, ["property_id", "sale_year"]),
    (deed_stream.price_label_table, ["property_id", "snapshot_year", "horizon_years"]),
])
def test_property_tables_match_batch_across_restart(spark, data_root, make, key):
    deeds = _moved(read_table(spark, "deeds", f"{data_root}/sf0.001"))
    dwellings = read_table(spark, "dwellings", f"{data_root}/sf0.001")
    work = tempfile.mkdtemp(prefix="stream-")
    stream, land_rest = _landed(spark, deeds)
    make(spark, work, dwellings, 4).run(stream(), f"{work}/ckpt")
    land_rest()
    # A run that stopped before it stored its sales by transaction: the batch comes again.
    stopped = make(spark, work, dwellings, 4)
    stopped.sales.change = lambda remove, add: (_ for _ in ()).throw(RuntimeError("stopped"))
    with pytest.raises(Exception, match="stopped"):
        stopped.run(stream(), f"{work}/ckpt")
    table = make(spark, work, dwellings, 4)
    table.run(stream(), f"{work}/ckpt")
    yearly = prices.yearly_prices(deed_ops.current_deeds(deeds), dwellings)
    want = yearly if make is deed_stream.yearly_price_table else prices.price_labels(yearly)
    assert not compare_frames(table.rows().toPandas(), want.toPandas(), key)


def test_layer_import_once_per_file(spark, data_root):
    small = f"{data_root}/sf0.01"
    files = read_table(spark, "layer_files", small)
    land = tempfile.mkdtemp(prefix="land-")
    work = tempfile.mkdtemp(prefix="stream-")
    _split(files, 3, land, "layer_files")
    # The same files land again under new names: nothing may be added twice.
    _split(files, 2, land, "layer_files_again", seed=11)
    layers.run_layer_import(layers.layer_stream(spark, land, files_per_batch=1), f"{work}/p", f"{work}/q", f"{work}/c")
    from hearthgrid.sources.geojson import layer_points

    want = layer_points(files).toPandas()
    got = layers.read_points(spark, f"{work}/p").toPandas()
    assert not compare_frames(got, want, ["file_id", "feature_index"])
