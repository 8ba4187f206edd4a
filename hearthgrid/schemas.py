"""Fixed schemas of the raw input tables and of the derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

POINT = T.StructType(
    [T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())]
)

POI_KINDS = T.StructType(
    [
        T.StructField("poi_type_id", T.ShortType()),
        T.StructField("name", T.StringType()),
    ]
)

DWELLINGS = T.StructType(
    [
        T.StructField("property_id", T.LongType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("house_number", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("geom", POINT),
        T.StructField("location_accuracy", T.ShortType()),
        T.StructField("num_rooms", T.DoubleType()),
        T.StructField("building_year", T.IntegerType()),
        T.StructField("building_floors", T.IntegerType()),
        T.StructField("property_type", T.ShortType()),
    ]
)

DEEDS = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("property_id", T.LongType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("sale_price", T.LongType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

AMENITIES = T.StructType(
    [
        T.StructField("poi_id", T.LongType()),
        T.StructField("poi_type_id", T.ShortType()),
        T.StructField("geom", POINT),
    ]
)

PLANNED_AMENITIES = T.StructType(
    [
        T.StructField("poi_id", T.LongType()),
        T.StructField("poi_type_id", T.ShortType()),
        T.StructField("geom", POINT),
        T.StructField("planned_year", T.IntegerType()),
    ]
)

LAYER_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

MAP_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("price_min", T.LongType()),
        T.StructField("price_max", T.LongType()),
        T.StructField("years_min", T.IntegerType()),
        T.StructField("years_max", T.IntegerType()),
        T.StructField("zoom", T.DoubleType()),
        T.StructField("west", T.DoubleType()),
        T.StructField("south", T.DoubleType()),
        T.StructField("east", T.DoubleType()),
        T.StructField("north", T.DoubleType()),
    ]
)

RAW_TABLES: dict[str, T.StructType] = {
    "poi_kinds": POI_KINDS,
    "dwellings": DWELLINGS,
    "deeds": DEEDS,
    "amenities": AMENITIES,
    "planned_amenities": PLANNED_AMENITIES,
    "layer_files": LAYER_FILES,
    "map_requests": MAP_REQUESTS,
}

YEARLY_PRICES = T.StructType(
    [
        T.StructField("property_id", T.LongType()),
        T.StructField("sale_year", T.IntegerType()),
        T.StructField("price", T.LongType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("transaction_id", T.LongType()),
    ]
)

PRICE_LABELS = T.StructType(
    [
        T.StructField("property_id", T.LongType()),
        T.StructField("snapshot_year", T.IntegerType()),
        T.StructField("horizon_years", T.ShortType()),
        T.StructField("price_at_snapshot", T.LongType()),
        T.StructField("price_after_horizon", T.LongType()),
        T.StructField("log_return", T.DoubleType()),
    ]
)

LAYER_POINTS = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("feature_index", T.IntegerType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("growth", T.DoubleType()),
    ]
)
