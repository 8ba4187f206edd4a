"""Hand-sized cases with known answers, built in the test itself."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from hearthgrid.functions.geo import EARTH_RADIUS_M
from hearthgrid.operators import deeds as deed_ops
from hearthgrid.operators import features, heatmap, prices
from hearthgrid.operators.spatial import nearest, radius_join
from hearthgrid.schemas import DEEDS, DWELLINGS
from hearthgrid.sources import geojson


def _dwelling(spark, pid=1, lon=34.78, lat=32.08):
    row = (pid, "Testville", None, None, lat, lon, None, 1, 3.0, 1990, 4, 1)
    return spark.createDataFrame([row], DWELLINGS)


def _sales(spark):
    ts = dt.datetime(2021, 1, 1)
    rows = [
        (1, 1, dt.date(2010, 3, 1), 400000, ts),
        (2, 1, dt.date(2010, 11, 15), 500000, ts),
        (3, 1, dt.date(2015, 6, 1), 750000, ts),
        (4, 1, dt.date(2015, 6, 1), 800000, ts),
        (5, 1, dt.date(2016, 1, 10), 900000, ts),
        (6, 1, dt.date(2020, 2, 1), 1000000, ts),
        (7, 1, dt.date(2020, 9, 1), 0, ts),
    ]
    return spark.createDataFrame(rows, DEEDS)


def test_labels_of_one_property(spark):
    yearly = prices.yearly_prices(deed_ops.current_deeds(_sales(spark)), _dwelling(spark))
    exact = {(r.snapshot_year, r.horizon_years): r.log_return for r in prices.price_labels(yearly).collect()}
    assert exact[(2010, 5)] == pytest.approx(0.470004, abs=1e-6)
    assert exact[(2010, 10)] == pytest.approx(0.693147, abs=1e-6)
    assert (2010, 7) not in exact
    tolerant = {(r.snapshot_year, r.horizon_years): r.log_return for r in prices.price_labels(yearly, tolerance_years=1).collect()}
    assert tolerant[(2010, 7)] == pytest.approx(0.587787, abs=1e-6)


def test_correction_replaces_price_and_repeat_collapses(spark):
    rows = [
        (1, 1, dt.date(2010, 1, 1), 100000, dt.datetime(2010, 2, 1)),
        (1, 1, dt.date(2010, 1, 1), 100000, dt.datetime(2010, 2, 1)),
        (1, 1, dt.date(2010, 1, 1), 120000, dt.datetime(2011, 2, 1)),
    ]
    cur = deed_ops.current_deeds(spark.createDataFrame(rows, DEEDS)).collect()
    assert len(cur) == 1 and cur[0].sale_price == 120000


def test_future_train_stations_due_north(spark):
    # A made-up property with planned stations due north at known offsets.
    pos = spark.createDataFrame([(1, 34.78, 32.08)], "property_id long, lon double, lat double")
    offsets = [(0.001, 2020), (0.004, 2022), (0.009, 2025), (0.027, 2027), (0.089, 2030), (0.090, 2030)]
    pois = spark.createDataFrame(
        [(i, "train_station", 34.78, 32.08 + d, y) for i, (d, y) in enumerate(offsets)],
        "poi_id long, category string, lon double, lat double, planned_year int",
    )
    counts = {r.horizon_years: r for r in features.future_poi_counts(pos, pois, [2020]).collect()}
    scores = {r.horizon_years: r for r in features.future_access_scores(pos, pois, [2020]).collect()}
    mins = {r.horizon_years: r for r in features.future_poi_min_dist(pos, pois, [2020]).collect()}
    expected = {5: (1, 2, 2, 2, 1.5786), 7: (1, 2, 3, 3, 1.9462), 10: (1, 2, 3, 4, 1.9831)}
    for h, (c1, c3, c5, c10, score) in expected.items():
        r = counts[h]
        assert (r.num_future_train_1km, r.num_future_train_3km, r.num_future_train_5km, r.num_future_train_10km) == (
            c1, c3, c5, c10,
        )
        assert scores[h].future_train_access_score_10km == pytest.approx(score, abs=1e-4)
        assert mins[h].min_dist_future_train == pytest.approx(444.780, abs=1e-3)
        assert mins[h].min_dist_future_road is None


def test_color_ramp_values(spark):
    grid = spark.createDataFrame([(0.15,), (0.45,), (0.8,), (1.0,), (2.0,)], "density double")
    got = {r.density: (r.r, r.g, r.b, r.a) for r in heatmap.heat_colors(grid).collect()}
    assert got[0.15] == pytest.approx((0, 100, 0, 0.5))
    assert got[0.45] == pytest.approx((127.5, 207.5, 0, 1))
    assert got[0.8] == pytest.approx((237.5, 107.5, 0, 1))
    assert got[1.0] == pytest.approx((220, 0, 0, 1))
    assert got[2.0] == pytest.approx((220, 0, 0, 1))


def _hav(lon1, lat1, lon2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, a)))


@pytest.mark.parametrize("radius", [500.0, 1000.0, 5000.0])
def test_cell_join_equals_brute_force_at_edges(spark, radius):
    rnd = random.Random(int(radius))
    centres = [(179.995, 0.0), (-179.995, 10.0), (0.0, 89.99), (45.0, -89.995), (34.78, 32.08)]

    def cloud(n):
        pts = []
        for _ in range(n):
            lon, lat = rnd.choice(centres)
            lat = max(-90.0, min(90.0, lat + rnd.uniform(-0.05, 0.05)))
            lon = ((lon + rnd.uniform(-0.05, 0.05) + 180.0) % 360.0) - 180.0
            pts.append((lon, lat))
        return pts

    left = cloud(150)
    right = cloud(150) + [left[0], left[1]]  # distance 0 pairs
    ldf = spark.createDataFrame([(i, lo, la) for i, (lo, la) in enumerate(left)], "property_id long, lon double, lat double")
    rdf = spark.createDataFrame([(j, lo, la) for j, (lo, la) in enumerate(right)], "poi_id long, lon double, lat double")
    got = {(r.property_id, r.poi_id) for r in radius_join(ldf, rdf, radius).collect()}
    want = set()
    for i, (a, b) in enumerate(left):
        for j, (c, d) in enumerate(right):
            dist = _hav(a, b, c, d)
            if dist <= radius and abs(dist - radius) > 1e-6:
                want.add((i, j))
    boundary = {
        (i, j)
        for i, (a, b) in enumerate(left)
        for j, (c, d) in enumerate(right)
        if abs(_hav(a, b, c, d) - radius) <= 1e-6
    }
    assert want - got == set()
    assert got - want - boundary == set()


def test_nearest_reaches_remote_points(spark):
    left = spark.createDataFrame([(1, 179.99, -16.5), (2, 0.0, 89.98), (3, 34.78, 32.08)], "property_id long, lon double, lat double")
    right = spark.createDataFrame(
        [(10, "hospital", 34.79, 32.08), (11, "hospital", 23.0, 42.0), (12, "ferry_pier", -179.99, -16.5)],
        "poi_id long, category string, lon double, lat double",
    )
    got = {(r.property_id, r.category): r.poi_id for r in nearest(left, right, ["category"]).collect()}
    assert got[(1, "ferry_pier")] == 12
    assert got[(3, "hospital")] == 10
    assert got[(2, "hospital")] in (10, 11)
    assert len(got) == 6


def test_layer_with_a_repeated_member_is_read(spark):
    feature = '{"geometry": {"coordinates": [1, 2.5]}, "properties": {"growth": 0.1, "growth": %s}}'
    bodies = ['{"features": [%s, %s]}' % (feature % "0.5", feature % '"0.5"'), '{"features": [', '{"features": null}', None, '{"features": []}']
    files = spark.createDataFrame([(k, f"/{k}", b) for k, b in enumerate(bodies)], "file_id long, path string, body string")
    assert sorted(map(tuple, geojson.layer_points(files).collect())) == [(0, 0, 1.0, 2.5, 0.5), (0, 1, 1.0, 2.5, None)]
    reasons = {r.file_id: r.reason for r in geojson.layer_quarantine(files).collect()}
    assert reasons == {1: "invalid_json", 2: "features_not_array", 3: "null_body"}


def test_heat_grid_equals_kernel_by_hand(spark):
    points = [(24.0, 42.5, 1.0), (24.01, 42.5, 0.25), (24.0, 89.0, 1.0), (None, 42.5, 1.0), (24.0, 42.5, 0.0)]
    got = {(r.cell_x, r.cell_y): r.density for r in heatmap.heat_grid(spark.createDataFrame(points, "lon double, lat double, weight double"), 10).collect()}
    width, radius, intensity, want = 512 * 2**10, 12 + 28 / 3, 1 + 2 / 3, {}
    for lon, lat, weight in points[:2]:
        x, y = (lon + 180) / 360 * width, (1 - math.log(math.tan(math.pi / 4 + lat * math.pi / 360)) / math.pi) / 2 * width
        for cx in range(int(x / 4) - 8, int(x / 4) + 9):
            for cy in range(int(y / 4) - 8, int(y / 4) + 9):
                d = math.hypot(cx * 4 + 2 - x, cy * 4 + 2 - y)
                if d <= radius:
                    share = weight * intensity * math.exp(-4.5 * (d / radius) ** 2) / math.sqrt(2 * math.pi)
                    want[cx, cy] = want.get((cx, cy), 0) + share
    assert got == pytest.approx(want, rel=1e-9)


@pytest.mark.parametrize("per_cell", [1, 16])
def test_nearest_equals_brute_force_anywhere(spark, per_cell):
    """Clusters at the antimeridian, at both poles and far apart, with ties and places shared by both sides."""
    draw = random.Random(5)
    centres = [(179.99, 10.0), (-179.99, 10.0), (20.0, 89.95), (-150.0, -90.0), (34.8, 32.1), (34.9, 32.2), (180.0, 90.0)]

    def points(n: int) -> list[tuple]:
        out = []
        for k in range(n):
            lon, lat = draw.choice(centres)
            lon, lat = lon + draw.choice([0, draw.gauss(0, 0.05)]), lat + draw.choice([0, draw.gauss(0, 0.05)])
            out.append((k, (lon + 180) % 360 - 180 if abs(lon) > 180 else lon, max(-90.0, min(90.0, lat))))
        return out

    def distance(a: tuple, b: tuple) -> float:
        return _hav(*a[1:3], *b[1:3])

    homes, pois = points(150), [(*p, draw.choice(["a", "b"]), draw.choice([1, 2])) for p in points(120)]
    left = spark.createDataFrame(homes, "property_id long, lon double, lat double")
    right = spark.createDataFrame(pois, "poi_id long, lon double, lat double, category string, year int")
    got = {(r.property_id, r.category, r.year): (r.dist_m, r.poi_id) for r in nearest(left, right, ["category", "year"], per_cell=per_cell).collect()}
    assert len(got) == 150 * 4
    for home in homes:
        for group in {p[3:] for p in pois}:
            best = min((distance(home, p), p[0]) for p in pois if p[3:] == group)
            found, poi = got[home[0], *group]
            assert found == pytest.approx(best[0], abs=1e-3) and distance(home, pois[poi]) <= best[0] + 1e-3
    assert nearest(left, right.limit(0), ["category"]).collect() == []
