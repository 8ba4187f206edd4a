"""Physical plans: cell joins are equi-joins, nothing runs in Python, scans are pruned."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from hearthgrid.operators.spatial import CellTree
from hearthgrid.plans import common, features, labels


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_radius_join_is_an_equi_join(spark, sf001):
    plan = _plan(features.radius_join(spark, sf001))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan or "ShuffledHashJoin" in plan


def _scan_schemas(df) -> list[tuple[str, str]]:
    """(location, required schema) of every file scan in the executed plan."""
    df.count()
    final = df._jdf.queryExecution().executedPlan()
    adaptive = final.getClass().getSimpleName() == "AdaptiveSparkPlanExec"
    root = final.finalPhysicalPlan() if adaptive else final
    out = []

    def walk(node):
        if node.getClass().getSimpleName() == "FileSourceScanExec":
            out.append((node.relation().location().toString(), node.requiredSchema().simpleString()))
        children = node.children()
        for i in range(children.size()):
            walk(children.apply(i))
        if node.getClass().getSimpleName() in ("ShuffleQueryStageExec", "BroadcastQueryStageExec"):
            walk(node.plan())
        if node.getClass().getSimpleName() in ("ReusedExchangeExec",):
            walk(node.child())

    walk(root)
    return out


def test_nearest_planned_pois_need_no_shuffle_after_the_search(spark, sf001):
    """A dwelling's distances to every category and year never become rows to be grouped or joined."""
    plan = _plan(features.future_poi_min_dist(spark, sf001))
    after, found, _ = plan.partition("FlatMapCoGroupsInPandas")
    assert found and "Exchange" not in after and "Join" not in after


def test_prices_are_carried_forward_without_grouping_their_copies(spark, sf001):
    """Copies of a yearly price for later years are made last, so none is shuffled or held by an aggregate."""
    after, found, _ = _plan(labels.price_as_of(spark, sf001)).partition("Generate")
    assert found and "Exchange" not in after and "Aggregate" not in after


def test_search_levels_come_from_few_aggregates(spark, monkeypatch):
    """Counting occupied cells of all levels needs no aggregate of its own for each level."""
    points = spark.createDataFrame([(k, 20 + k / 10, 42.0) for k in range(100)], "poi_id long, lon double, lat double")
    used, sketch = [], F.approx_count_distinct
    monkeypatch.setattr(F, "approx_count_distinct", lambda column: used.append(column) or sketch(column))
    assert CellTree().levels(points, [], per_cell=100) == (0, 0)
    assert CellTree().levels(points, [], per_cell=2, at_once=5) == (1, 4)
    assert CellTree().levels(points.limit(0), [], per_cell=2) == (0, 0)
    assert len(used) <= 6


def test_points_that_share_a_spot_make_no_cells_of_their_own(spark):
    spots = spark.range(400).selectExpr("id % 20 * 0.01 lon", "floor(id / 20) * 0.01 lat")
    points = spots.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(50))))
    once, often = (CellTree().levels(df, [], per_cell=32)[1] for df in (spots, points))
    assert once <= often < CellTree.MOST_LEVELS


def test_large_deed_tables_are_dealt_to_more_tasks(spark, sf001, monkeypatch):
    """What a task holds of deeds doesn't grow with their number, and prices stay the same."""
    prices = sorted(labels.price_as_of(spark, sf001).collect())
    monkeypatch.setattr(common, "DEEDS_PER_TASK", 1000)
    parts = common.deed_parts(common.raw(spark, sf001, "deeds"))
    dealt = labels.price_as_of(spark, sf001)
    shuffles = set(re.findall(r"hashpartitioning\((\w+)#.*?, (\d+)\)", _plan(dealt)))
    assert parts > 8 and {("transaction_id", str(parts)), ("property_id", str(parts))} <= shuffles
    assert sorted(dealt.collect()) == prices
