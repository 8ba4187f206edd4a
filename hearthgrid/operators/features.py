"""Spatial features of the property snapshot: counts, nearest distances, scores.

Current features describe a dwelling's existing surroundings and are computed
once per dwelling, before the (snapshot year x horizon) spine multiplies the
rows. Future features count planned POIs due within a row's horizon: a planned
POI is eligible for (snapshot_year y, horizon h) when y < planned_year <= y + h.

Savings written into the plan:

1. Counts and scores of a dwelling all come from one tile of the map, which has
   every POI they can reach; most POIs are settled for many dwellings at once.
2. Future features of a dwelling stay in one row, as an array over the spine's slots,
   until all its features are joined. Only then do slots become rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from hearthgrid.operators.spatial import CellGrid, by_tile, nearest
from hearthgrid.operators.tiles import column_sums, on_sphere

SNAPSHOT_YEARS = tuple(range(2010, 2016))
HORIZONS = (5, 7, 10)
DECAY_M = 3000.0
TILE_M = 5000.0

# Current-POI counts: (column, categories counted, radius in metres).
CURRENT_COUNTS = [
    ("num_schools_1km", ("school",), 1000),
    ("num_schools_2km", ("school",), 2000),
    ("num_kindergartens_1km", ("kindergarten",), 1000),
    ("num_train_stations_1km", ("train_station",), 1000),
    ("num_train_stations_3km", ("train_station",), 3000),
    ("num_light_rail_stops_1km", ("light_rail",), 1000),
    ("num_bus_stops_500m", ("bus_stop",), 500),
    ("num_bus_stops_1km", ("bus_stop",), 1000),
    ("num_hospitals_3km", ("hospital",), 3000),
    ("num_clinics_1km", ("clinic",), 1000),
    ("num_parks_500m", ("park", "large_park"), 500),
    ("num_parks_1km", ("park", "large_park"), 1000),
    ("num_supermarkets_500m", ("supermarket",), 500),
    ("num_supermarkets_1km", ("supermarket",), 1000),
    ("num_malls_2km", ("mall",), 2000),
    ("num_malls_5km", ("mall",), 5000),
    ("num_offices_2km", ("office",), 2000),
    ("num_offices_5km", ("office",), 5000),
    ("num_hotels_2km", ("hotel",), 2000),
    ("num_hotels_5km", ("hotel",), 5000),
]

# Current-POI nearest distances, uncapped: (column, category).
CURRENT_MIN_DIST = [
    ("min_dist_school", "school"),
    ("min_dist_train_station", "train_station"),
    ("min_dist_light_rail", "light_rail"),
    ("min_dist_hospital", "hospital"),
    ("min_dist_large_park", "large_park"),
]

# Planned-POI counts within a horizon: (column, category, radius in metres).
FUTURE_COUNTS = [
    ("num_future_train_1km", "train_station", 1000),
    ("num_future_train_3km", "train_station", 3000),
    ("num_future_train_5km", "train_station", 5000),
    ("num_future_train_10km", "train_station", 10000),
    ("num_future_light_rail_1km", "light_rail", 1000),
    ("num_future_light_rail_3km", "light_rail", 3000),
    ("num_future_roads_2km", "road", 2000),
    ("num_future_schools_1km", "school", 1000),
    ("num_future_schools_2km", "school", 2000),
    ("num_future_schools_5km", "school", 5000),
    ("num_future_malls_2km", "mall", 2000),
    ("num_future_malls_5km", "mall", 5000),
]

# Distance-decayed accessibility: (column, category, radius in metres).
FUTURE_SCORES = [
    ("future_train_access_score_10km", "train_station", 10000),
    ("future_light_rail_access_score_10km", "light_rail", 10000),
]

# Nearest eligible planned POI, uncapped: (column, category).
FUTURE_MIN_DIST = [
    ("min_dist_future_train", "train_station"),
    ("min_dist_future_light_rail", "light_rail"),
    ("min_dist_future_road", "road"),
]

STATIC_COLUMNS = ["num_rooms", "building_year", "building_floors", "property_type"]

# The 42 spatial columns in table order.
SPATIAL_COLUMNS = [
    "num_schools_1km", "num_schools_2km", "min_dist_school", "num_kindergartens_1km",
    "min_dist_train_station", "num_train_stations_1km", "num_train_stations_3km",
    "min_dist_light_rail", "num_light_rail_stops_1km", "num_bus_stops_500m", "num_bus_stops_1km",
    "min_dist_hospital", "num_hospitals_3km", "num_clinics_1km", "min_dist_large_park",
    "num_parks_500m", "num_parks_1km", "num_supermarkets_500m", "num_supermarkets_1km",
    "num_malls_2km", "num_malls_5km", "num_offices_2km", "num_offices_5km", "num_hotels_2km",
    "num_hotels_5km", "min_dist_future_train", "num_future_train_1km", "num_future_train_3km",
    "num_future_train_5km", "num_future_train_10km", "future_train_access_score_10km",
    "min_dist_future_light_rail", "num_future_light_rail_1km", "num_future_light_rail_3km",
    "future_light_rail_access_score_10km", "min_dist_future_road", "num_future_roads_2km",
    "num_future_schools_1km", "num_future_schools_2km", "num_future_schools_5km",
    "num_future_malls_2km", "num_future_malls_5km",
]

KEY = ["property_id", "snapshot_year", "horizon_years"]
SNAPSHOT_COLUMNS = KEY + STATIC_COLUMNS + SPATIAL_COLUMNS + ["distance_method", "features_updated_at"]
MODEL_FEATURES = STATIC_COLUMNS + SPATIAL_COLUMNS

_COUNT_COLS = {c for c, *_ in CURRENT_COUNTS} | {c for c, *_ in FUTURE_COUNTS}
_SCORE_COLS = {c for c, *_ in FUTURE_SCORES}


def _per_slot(homes: pd.DataFrame, values: np.ndarray) -> list[np.ndarray]:
    """One flat array a dwelling from values by dwelling, slot and column; only its ``wanted`` slots if it names them."""
    if "wanted" in homes:
        return [own[slots].ravel() for own, slots in zip(values, homes["wanted"])]
    return list(values.reshape(len(values), -1))


def _eligible(planned_years: np.ndarray, slots: Sequence[tuple[int, int]]) -> np.ndarray:
    """Which planned years (down) are due within which slots (across)."""
    return np.stack([(planned_years > y) & (planned_years <= y + h) for y, h in slots], axis=1)


def sums_nearby(
    positions: DataFrame, pois: DataFrame, counts: Sequence[tuple], scores: Sequence[tuple] = (),
    slots: Sequence[tuple[int, int]] | None = None, decay_m: float = DECAY_M,
) -> DataFrame:
    """Counts and decayed scores, each (column, categories, radius), of the POIs around every positioned dwelling; 0 when none.

    With ``slots``, the POIs planned within each (snapshot_year, horizon_years) are summed
    apart, and an array ``sums`` has all columns of the first slot, then those of the next.
    ``positions`` may name the slots ``wanted`` of each dwelling, by number from 0.
    Every dwelling is in one tile, which has all POIs within the largest radius (see ``tiles.column_sums``).
    """
    reach = max(r for *_, r in [*counts, *scores])
    grid = CellGrid(reach, parts=math.ceil(reach / TILE_M))
    known = {c for _, cats, _ in [*counts, *scores] for c in cats}
    places = grid.assign_one(positions, "lon", "lat")
    wanted = pois.where(F.col("category").isin(*known)).select("category", *(["planned_year"] if slots else []), "lon", "lat")
    around = grid.assign_reach(wanted, "lon", "lat")
    columns = [StructField(c, LongType()) for c, *_ in counts] + [StructField(c, DoubleType()) for c, *_ in scores]
    schema = StructType([positions.schema["property_id"], *([StructField("sums", ArrayType(DoubleType()))] if slots else columns)])
    def summed(homes: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        if homes.empty:
            return pd.DataFrame(columns=schema.names, dtype=object)
        points, others = (on_sphere(side["lon"].to_numpy(float), side["lat"].to_numpy(float)) for side in (homes, near))
        of_year, due = np.zeros(len(near), np.int64), np.ones((1, 1))
        if slots:
            years, of_year = np.unique(near["planned_year"].to_numpy(float), return_inverse=True)
            due = _eligible(years, slots).astype(float)
        found = np.zeros((len(homes), due.shape[1], len(columns)))
        for first, asked, decay in ((0, counts, None), (len(counts), scores, decay_m)):
            own = [near["category"].isin(cats).to_numpy(bool) for _, cats, _ in asked]
            at = [(np.flatnonzero(of & (of_year == year)), radius) for of, (*_, radius) in zip(own, asked) for year in range(len(due))]
            for rows, sums in column_sums(points, others, [(pois, np.ones(len(pois)), radius) for pois, radius in at], decay) if asked else ():
                found[rows, :, first : first + len(asked)] += (sums.reshape(len(rows), len(asked), -1) @ due).swapaxes(1, 2)
        out = {"property_id": homes["property_id"].to_numpy()}
        if slots:
            return pd.DataFrame(out | {"sums": _per_slot(homes, found)})
        return pd.DataFrame(out | {c.name: found[:, 0, k].astype(np.int64 if k < len(counts) else float) for k, c in enumerate(columns)})

    return by_tile(places, around, ["_cb", "_cl"], summed, schema)


def current_poi_counts(positions: DataFrame, current_pois: DataFrame) -> DataFrame:
    """The 20 current count features per positioned dwelling; 0 when none."""
    counts = sums_nearby(positions, current_pois, CURRENT_COUNTS)
    return counts.select("property_id", *[F.col(c).cast("int") for c, *_ in CURRENT_COUNTS])


def nearest_by_category(
    positions: DataFrame, current_pois: DataFrame, categories: Sequence[str] | None = None, materialize=lambda df: df
) -> DataFrame:
    """Nearest current POI of each category for every positioned dwelling, at any distance."""
    pois = current_pois.where(F.col("category").isNotNull())
    if categories is not None:
        pois = pois.where(F.col("category").isin(list(categories)))
    return nearest(positions, pois, ["category"], materialize=materialize)


def current_poi_min_dist(positions: DataFrame, current_pois: DataFrame, materialize=lambda df: df) -> DataFrame:
    """The 5 uncapped nearest-distance features per positioned dwelling; NULL when a category has no POI at all."""
    names = [column for column, _ in CURRENT_MIN_DIST]
    schema = StructType([positions.schema["property_id"], *[StructField(c, DoubleType()) for c in names]])

    def by_column(homes: pd.DataFrame, groups: pd.DataFrame, distance: np.ndarray) -> pd.DataFrame:
        at = {category: k for k, category in enumerate(groups["category"])}
        found = {column: distance[:, at[c]] if c in at else np.nan for column, c in CURRENT_MIN_DIST}
        return pd.DataFrame({"property_id": homes["property_id"].to_numpy()} | found)

    pois = current_pois.where(F.col("category").isin([c for _, c in CURRENT_MIN_DIST]))
    found = nearest(positions, pois, ["category"], materialize=materialize, summary=by_column, schema=schema)
    return found.select("property_id", *[_known(F.col(c)).alias(c) for c in names])


def _known(distance: Column) -> Column:
    return F.nanvl(distance, F.lit(None).cast("double"))


def slots(years: Sequence[int] = SNAPSHOT_YEARS, horizons: Sequence[int] = HORIZONS) -> Column:
    """The spine slots as an array of (snapshot_year, horizon_years) structs."""
    return F.array(
        *[
            F.struct(F.lit(int(y)).alias("snapshot_year"), F.lit(int(h)).cast("smallint").alias("horizon_years"))
            for y in years
            for h in horizons
        ]
    )


def snapshot_spine(dwelling_keys: DataFrame, years=SNAPSHOT_YEARS, horizons=HORIZONS) -> DataFrame:
    """Every distinct dwelling for every snapshot year and horizon."""
    return (
        dwelling_keys.select("property_id")
        .distinct()
        .select("property_id", F.explode(slots(years, horizons)).alias("_s"))
        .select("property_id", "_s.snapshot_year", "_s.horizon_years")
    )


def eligible_window(years: Sequence[int], horizons: Sequence[int]) -> tuple[int, int]:
    """Planned years that can be eligible for some slot: (first excluded, last included)."""
    return min(years), max(years) + max(horizons)


def window_planned_pois(planned_pois: DataFrame, years=SNAPSHOT_YEARS, horizons=HORIZONS) -> DataFrame:
    """Planned POIs with a category whose year can fall in some slot's window."""
    lo, hi = eligible_window(years, horizons)
    return planned_pois.where(
        F.col("category").isNotNull() & (F.col("planned_year") > lo) & (F.col("planned_year") <= hi)
    )


def _slot_numbers(years, horizons) -> list[tuple[int, int]]:
    """Snapshot year and horizon of every slot, in the order of ``slots``."""
    return [(int(y), int(h)) for y in years for h in horizons]


def _to_rows(df: DataFrame, years, horizons, arrays: dict[str, Sequence[str]]) -> DataFrame:
    """A row for every slot of each dwelling, or only for those ``wanted``; each of the ``arrays`` gives that slot's columns."""
    numbers = F.col("wanted") if "wanted" in df.columns else F.sequence(F.lit(0), F.lit(len(_slot_numbers(years, horizons)) - 1))
    rows = df.select("*", F.posexplode(numbers).alias("_at", "_slot"))
    slot = F.get(slots(years, horizons), F.col("_slot"))
    values = [F.get(array, F.col("_at") * len(names) + k).alias(name) for array, names in arrays.items() for k, name in enumerate(names)]
    kept = [c for c in df.columns if c not in arrays and c != "wanted"]
    return rows.select(*kept, slot["snapshot_year"].alias("snapshot_year"), slot["horizon_years"].alias("horizon_years"), *values)


def _future_sums(positions, planned_pois, years, horizons, counts=FUTURE_COUNTS, scores=FUTURE_SCORES, decay_m: float = DECAY_M) -> DataFrame:
    """Future counts and scores of each positioned dwelling, as the array ``sums`` over its slots."""
    pois = window_planned_pois(planned_pois, years, horizons)
    counts, scores = ([(c, (cat,), r) for c, cat, r in columns] for columns in (counts, scores))
    return sums_nearby(positions, pois, counts, scores, _slot_numbers(years, horizons), decay_m)


def future_poi_counts(positions, planned_pois, years=SNAPSHOT_YEARS, horizons=HORIZONS) -> DataFrame:
    """The 12 future count features per positioned dwelling and slot; 0 when none."""
    names = [c for c, *_ in FUTURE_COUNTS]
    rows = _to_rows(_future_sums(positions, planned_pois, years, horizons, scores=()), years, horizons, {"sums": names})
    return rows.select(*KEY, *[F.col(c).cast("int") for c in names])


def future_access_scores(positions, planned_pois, years=SNAPSHOT_YEARS, horizons=HORIZONS) -> DataFrame:
    """The 2 decayed accessibility scores per positioned dwelling and slot; 0 when none."""
    sums = _future_sums(positions, planned_pois, years, horizons, counts=())
    return _to_rows(sums, years, horizons, {"sums": [c for c, *_ in FUTURE_SCORES]})


def _future_min(positions, planned_pois, years, horizons, materialize=lambda df: df) -> DataFrame:
    """Distances to the nearest eligible POIs of each positioned dwelling, as the array ``nearest`` over its slots; NaN when none."""
    pois = window_planned_pois(planned_pois, years, horizons).where(F.col("category").isin([c for _, c in FUTURE_MIN_DIST]))
    each = _slot_numbers(years, horizons)
    schema = StructType([positions.schema["property_id"], StructField("nearest", ArrayType(DoubleType()))])

    def by_slot(homes: pd.DataFrame, groups: pd.DataFrame, distance: np.ndarray) -> pd.DataFrame:
        found = np.full((len(homes), len(each), len(FUTURE_MIN_DIST)), np.nan)
        due = _eligible(groups["planned_year"].to_numpy(float), each)
        for k, (_, category) in enumerate(FUTURE_MIN_DIST):
            own = (groups["category"] == category).to_numpy(bool)
            for slot in np.flatnonzero(due[own].any(axis=0)):
                found[:, slot, k] = distance[:, own & due[:, slot]].min(axis=1)
        return pd.DataFrame({"property_id": homes["property_id"].to_numpy(), "nearest": _per_slot(homes, found)})

    return nearest(positions, pois, ["category", "planned_year"], materialize=materialize, summary=by_slot, schema=schema)


def future_poi_min_dist(positions, planned_pois, years=SNAPSHOT_YEARS, horizons=HORIZONS, materialize=lambda df: df) -> DataFrame:
    """Nearest eligible planned train station, light-rail stop and road per slot, uncapped.

    The nearest POI is found per (dwelling, category, planned_year) - a unit
    that does not depend on the slot. The slot value is the minimum over its
    eligible years, taken in the same task; NULL when none.
    """
    names = [column for column, _ in FUTURE_MIN_DIST]
    rows = _to_rows(_future_min(positions, planned_pois, years, horizons, materialize), years, horizons, {"nearest": names})
    return rows.select(*KEY, *[_known(F.col(c)).alias(c) for c in names])


def feature_snapshot(
    dwellings: DataFrame,
    locations: DataFrame,
    current_pois: DataFrame,
    planned_pois: DataFrame,
    updated_at: str = "2026-01-01 00:00:00",
    years: Sequence[int] = SNAPSHOT_YEARS,
    horizons: Sequence[int] = HORIZONS,
    materialize: Callable[[DataFrame], DataFrame] = lambda df: df,
    keys: DataFrame | None = None,
) -> DataFrame:
    """The 51-column snapshot: one row per distinct dwelling, snapshot year and horizon.

    With ``keys`` (distinct property_id, snapshot_year and horizon_years, the years
    within ``years``), only those rows are built, from their dwellings only.

    All parts (static attributes, distance method, current columns, arrays of
    future ones) are joined at one row per dwelling and only then spread to the
    slots. A dwelling without a resolved position keeps its rows with
    distance_method and all 42 spatial columns NULL. ``materialize`` is applied to
    the inputs of the searches (a job passes a checkpoint to cut lineage).
    """
    static = dwellings.select("property_id", *STATIC_COLUMNS).distinct()
    if keys is not None:
        numbers = F.create_map(*[F.lit(v) for k, (y, h) in enumerate(_slot_numbers(years, horizons)) for v in (f"{y} {h}", k)])
        number = numbers[F.concat_ws(" ", "snapshot_year", "horizon_years")]
        wanted = materialize(keys.groupBy("property_id").agg(F.sort_array(F.collect_set(number)).alias("wanted")))
        static, locations = static.join(wanted, "property_id"), locations.join(wanted, "property_id")
    locations = materialize(locations)
    current_pois = materialize(current_pois)
    planned_pois = materialize(planned_pois)
    places = locations.where(F.col("lon").isNotNull())
    positions = places.select("property_id", "lon", "lat")
    asking = places.select("property_id", "lon", "lat", *(["wanted"] if keys is not None else []))
    per = static
    for part in (
        locations.select("property_id", "distance_method"),
        current_poi_counts(positions, current_pois),
        current_poi_min_dist(positions, current_pois, materialize),
        _future_sums(asking, planned_pois, years, horizons),
        _future_min(asking, planned_pois, years, horizons, materialize),
    ):
        per = per.join(part, "property_id", "left")
    summed, least = [c for c, *_ in [*FUTURE_COUNTS, *FUTURE_SCORES]], [c for c, _ in FUTURE_MIN_DIST]
    full = _to_rows(per, years, horizons, {"sums": summed, "nearest": least})
    located = F.col("distance_method").isNotNull()

    def out(c: str) -> Column:
        if c in _COUNT_COLS:
            return F.when(located, F.coalesce(F.col(c), F.lit(0))).cast("int").alias(c)
        if c in _SCORE_COLS:
            return F.when(located, F.coalesce(F.col(c), F.lit(0.0))).alias(c)
        if c.startswith("min_dist"):
            return F.when(located, _known(F.col(c))).alias(c)
        return F.col(c)

    return full.select(
        F.col("property_id"),
        F.col("snapshot_year").cast("int"),
        F.col("horizon_years").cast("smallint"),
        *[F.col(c) for c in STATIC_COLUMNS],
        *[out(c) for c in SPATIAL_COLUMNS],
        F.col("distance_method").cast("smallint"),
        F.to_timestamp_ntz(F.lit(updated_at)).alias("features_updated_at"),
    )


def snapshot_domain_violations(snapshot: DataFrame) -> DataFrame:
    """Feature rows whose horizon or distance method isn't a documented code, one row per broken rule; NULL breaks none."""
    rules = {"horizon_years": HORIZONS, "distance_method": (1, 2)}
    broken = [
        F.when(~F.col(name).isin(*codes), F.struct(F.lit(name).alias("rule"), F.col(name).cast("smallint").alias("value")))
        for name, codes in rules.items()
    ]
    return snapshot.select("property_id", "snapshot_year", "horizon_years", F.explode(F.array_compact(F.array(*broken))).alias("found")).select(
        "property_id", "snapshot_year", "horizon_years", "found.*"
    )
