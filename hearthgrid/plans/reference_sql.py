"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state exactly.

Each constant computes the same rows as the job of the same name, over the
raw tables registered as views under their own names. The statements are
deliberately brute force - a cross join with the exact distance instead of
the cell join, window ranking instead of aggregates - so that they check the
jobs' logic independently. Distances use the same haversine formula and
Earth radius as the library.
"""

from __future__ import annotations

_R = "6371008.8"


def _hav(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    return (
        f"(2 * {_R} * asin(sqrt(least(1.0, pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)))))"
    )


# Common steps: current deed versions, valid sales, yearly prices, labels.
_CURRENT = """
cur AS (
  SELECT * FROM deeds
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY recorded_at DESC) = 1
),
valid AS (
  SELECT * FROM cur
  WHERE property_id IS NOT NULL AND sale_date IS NOT NULL AND sale_price IS NOT NULL AND sale_price > 0
    AND property_id IN (SELECT property_id FROM dwellings WHERE property_id IS NOT NULL)
),
yearly AS (
  SELECT property_id, CAST(year(sale_date) AS INTEGER) AS sale_year, sale_price AS price, sale_date, transaction_id
  FROM valid
  QUALIFY row_number() OVER (PARTITION BY property_id, year(sale_date) ORDER BY sale_date DESC, transaction_id DESC) = 1
)"""

_LABELS = _CURRENT + """,
labels AS (
  SELECT a.property_id, a.sale_year AS snapshot_year, CAST(h.h AS SMALLINT) AS horizon_years,
         a.price AS price_at_snapshot, b.price AS price_after_horizon,
         ln(CAST(b.price AS DOUBLE) / a.price) AS log_return
  FROM yearly a CROSS JOIN (VALUES (5), (7), (10)) h(h)
  JOIN yearly b ON b.property_id = a.property_id AND b.sale_year = a.sale_year + h.h
)"""

_DWELLINGS = """
dw AS (SELECT DISTINCT * FROM dwellings),
own AS (
  SELECT property_id,
    CASE WHEN geom IS NOT NULL AND geom.lon IS NOT NULL AND geom.lat IS NOT NULL AND NOT isnan(geom.lon)
              AND NOT isnan(geom.lat) AND geom.lat BETWEEN -90 AND 90 AND geom.lon BETWEEN -180 AND 180
         THEN 1 ELSE 0 END AS g_ok,
    CASE WHEN lon IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat)
              AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
         THEN 1 ELSE 0 END AS ll_ok,
    geom, lat AS raw_lat, lon AS raw_lon, location_accuracy,
    lower(trim(city_name)) AS city
  FROM dw
),
pos AS (
  SELECT *,
    CASE WHEN g_ok = 1 THEN geom.lon WHEN ll_ok = 1 THEN raw_lon END AS own_lon,
    CASE WHEN g_ok = 1 THEN geom.lat WHEN ll_ok = 1 THEN raw_lat END AS own_lat
  FROM own
),
centres AS (
  SELECT city, avg(own_lon) AS c_lon, avg(own_lat) AS c_lat, count(*) AS n
  FROM pos WHERE own_lon IS NOT NULL AND (location_accuracy IS NULL OR location_accuracy = 1) AND city IS NOT NULL
  GROUP BY city
),
loc AS (
  SELECT p.property_id,
    coalesce(p.own_lon, c.c_lon) AS lon, coalesce(p.own_lat, c.c_lat) AS lat,
    CAST(CASE WHEN p.own_lon IS NOT NULL AND (p.location_accuracy IS NULL OR p.location_accuracy = 1) THEN 1
              WHEN p.own_lon IS NOT NULL OR c.c_lon IS NOT NULL THEN 2 END AS SMALLINT) AS distance_method
  FROM pos p LEFT JOIN centres c ON p.own_lon IS NULL AND c.city = p.city
)"""

_POIS = """
kinds AS (SELECT * FROM poi_kinds),
cur_poi AS (
  SELECT DISTINCT a.poi_id, k.name AS category, a.geom.lon AS lon, a.geom.lat AS lat
  FROM amenities a JOIN kinds k ON k.poi_type_id = a.poi_type_id
  WHERE a.geom IS NOT NULL AND a.geom.lon IS NOT NULL AND a.geom.lat IS NOT NULL AND NOT isnan(a.geom.lon)
    AND NOT isnan(a.geom.lat) AND a.geom.lat BETWEEN -90 AND 90 AND a.geom.lon BETWEEN -180 AND 180
),
plan_poi AS (
  SELECT DISTINCT a.poi_id, k.name AS category, a.geom.lon AS lon, a.geom.lat AS lat, a.planned_year
  FROM planned_amenities a JOIN kinds k ON k.poi_type_id = a.poi_type_id
  WHERE a.geom IS NOT NULL AND a.geom.lon IS NOT NULL AND a.geom.lat IS NOT NULL AND NOT isnan(a.geom.lon)
    AND NOT isnan(a.geom.lat) AND a.geom.lat BETWEEN -90 AND 90 AND a.geom.lon BETWEEN -180 AND 180
)"""

YEARLY_PRICES_SQL = f"WITH {_CURRENT} SELECT * FROM yearly"

PRICE_AS_OF_SQL = f"""WITH {_CURRENT},
yrs AS (SELECT CAST(range AS INTEGER) AS year FROM range(2000, 2026))
SELECT y.property_id, yrs.year, y.price, y.sale_year AS source_year
FROM yearly y JOIN yrs ON y.sale_year BETWEEN yrs.year - 2 AND yrs.year
QUALIFY row_number() OVER (PARTITION BY y.property_id, yrs.year ORDER BY y.sale_year DESC) = 1"""

BUILD_PRICE_LABELS_SQL = f"WITH {_LABELS} SELECT * FROM labels"

PRICE_LABELS_TOLERANT_SQL = f"""WITH {_CURRENT},
bounds AS (SELECT min(sale_year) AS lo, max(sale_year) AS hi FROM yearly),
yrs AS (SELECT CAST(range AS INTEGER) AS year FROM range((SELECT lo FROM bounds), (SELECT hi FROM bounds) + 1)),
as_of_prices AS (
  SELECT y.property_id, yrs.year, y.price, y.sale_year AS src
  FROM yearly y JOIN yrs ON y.sale_year BETWEEN yrs.year - 1 AND yrs.year
  QUALIFY row_number() OVER (PARTITION BY y.property_id, yrs.year ORDER BY y.sale_year DESC) = 1
)
SELECT a.property_id, a.year AS snapshot_year, CAST(h.h AS SMALLINT) AS horizon_years,
       a.price AS price_at_snapshot, b.price AS price_after_horizon, ln(CAST(b.price AS DOUBLE) / a.price) AS log_return
FROM as_of_prices a CROSS JOIN (VALUES (5), (7), (10)) h(h)
JOIN as_of_prices b ON b.property_id = a.property_id AND b.year = a.year + h.h
WHERE b.src > a.year AND b.year <= (SELECT hi FROM bounds)"""

FILTER_LABELS_SQL = f"""WITH {_LABELS}
SELECT * FROM labels
WHERE price_at_snapshot BETWEEN 200000 AND 800000 AND horizon_years BETWEEN 6 AND 10"""

GROWTH_POINTS_SQL = f"""WITH {_LABELS}, {_DWELLINGS}
SELECT l.property_id, p.own_lon AS lon, p.own_lat AS lat,
       least(greatest(avg(l.log_return / l.horizon_years) / 0.10, 0.0), 1.0) AS growth
FROM labels l JOIN pos p ON p.property_id = l.property_id AND p.own_lon IS NOT NULL
WHERE l.snapshot_year = 2010 AND l.price_at_snapshot BETWEEN 200000 AND 800000 AND l.horizon_years BETWEEN 5 AND 10
GROUP BY l.property_id, p.own_lon, p.own_lat"""

GROWTH_LAYERS_ALL_YEARS_SQL = f"""WITH {_LABELS}, {_DWELLINGS}
SELECT l.property_id, l.snapshot_year, p.own_lon AS lon, p.own_lat AS lat, CAST(count(*) AS INTEGER) AS n_horizons,
       least(greatest(avg(l.log_return / l.horizon_years) / 0.10, 0.0), 1.0) AS growth
FROM labels l JOIN pos p ON p.property_id = l.property_id AND p.own_lon IS NOT NULL
GROUP BY l.property_id, l.snapshot_year, p.own_lon, p.own_lat"""

LABEL_COVERAGE_SQL_T0 = f"""WITH {_LABELS}
SELECT 0 AS tolerance_years, horizon_years, snapshot_year, count(*) AS n_labels,
       count(DISTINCT property_id) AS n_properties
FROM labels GROUP BY ALL"""

CITY_GROWTH_SUMMARY_SQL = f"""WITH {_LABELS},
cities AS (SELECT DISTINCT property_id, lower(trim(city_name)) AS city FROM dwellings)
SELECT c.city, l.horizon_years, count(*) AS n_labels, avg(l.log_return) AS mean_log_return,
       avg(l.log_return / l.horizon_years) AS mean_annual_return, count(DISTINCT l.property_id) AS n_properties
FROM labels l JOIN cities c USING (property_id) GROUP BY ALL"""

EVALUATE_GROWTH_SQL = f"""WITH {_LABELS},
means AS (
  SELECT horizon_years, avg(log_return) AS m FROM labels
  WHERE snapshot_year + horizon_years <= 2015 AND snapshot_year >= 2000 GROUP BY horizon_years
),
test AS (SELECT l.*, m.m FROM labels l JOIN means m USING (horizon_years) WHERE l.snapshot_year = 2015)
SELECT horizon_years, count(*) AS n_test, sqrt(avg(pow(m - log_return, 2))) AS rmse, avg(abs(m - log_return)) AS mae,
       CASE WHEN sum(pow(log_return - (SELECT avg(log_return) FROM test t2 WHERE t2.horizon_years = test.horizon_years), 2)) > 0
            THEN 1 - sum(pow(m - log_return, 2))
                 / sum(pow(log_return - (SELECT avg(log_return) FROM test t2 WHERE t2.horizon_years = test.horizon_years), 2))
       END AS r2
FROM test GROUP BY horizon_years"""

DEED_REJECTIONS_SQL = f"""WITH {_CURRENT}
SELECT transaction_id, property_id,
  CASE WHEN property_id IS NULL THEN 'null_property'
       WHEN sale_date IS NULL THEN 'null_date'
       WHEN sale_price IS NULL THEN 'null_price'
       WHEN sale_price <= 0 THEN 'non_positive_price'
       WHEN property_id NOT IN (SELECT property_id FROM dwellings WHERE property_id IS NOT NULL) THEN 'orphan_property'
  END AS reason
FROM cur WHERE reason IS NOT NULL"""

IMPLAUSIBLE_SALES_SQL = f"""WITH {_CURRENT},
cities AS (SELECT DISTINCT property_id, lower(trim(city_name)) AS city FROM dwellings),
priced AS (
  SELECT v.*, CAST(median(sale_price) OVER (PARTITION BY city, year(sale_date)) AS DOUBLE) AS median_price
  FROM valid v JOIN cities USING (property_id)
)
SELECT transaction_id, property_id, sale_price, median_price FROM priced
WHERE sale_price * 10 < median_price OR sale_price > 10 * median_price"""

DEED_KEY_VIOLATIONS_SQL = """SELECT transaction_id, count(*) AS n_rows, count(DISTINCT recorded_at) AS n_versions,
       count(DISTINCT sale_price) AS n_prices
FROM deeds GROUP BY transaction_id HAVING count(*) > 1"""

DEED_ORPHANS_SQL = """SELECT DISTINCT transaction_id, property_id FROM deeds
WHERE property_id IS NOT NULL AND property_id NOT IN (SELECT property_id FROM dwellings WHERE property_id IS NOT NULL)"""

SALES_HISTORY_SQL = f"""WITH {_CURRENT}
SELECT transaction_id, property_id, sale_date, sale_price, recorded_at FROM cur
WHERE sale_date BETWEEN DATE '2012-01-01' AND DATE '2016-12-31'
  AND property_id IN (SELECT property_id FROM dwellings WHERE lower(trim(city_name)) = 'calder bay')"""

SALES_WITH_DWELLINGS_SQL = f"""WITH {_CURRENT},
dw AS (SELECT DISTINCT property_id, city_name, property_type, num_rooms, building_year FROM dwellings)
SELECT v.transaction_id, v.property_id, v.sale_date, v.sale_price, d.city_name, d.property_type, d.num_rooms,
       d.building_year
FROM valid v JOIN dw d USING (property_id)"""

LATE_DEED_REPORT_SQL = f"""WITH {_CURRENT},
lag AS (
  SELECT year(sale_date) AS sale_year,
         epoch_us(recorded_at) - CAST(epoch(CAST(sale_date AS TIMESTAMP)) AS BIGINT) * 1000000 AS lag_us
  FROM cur WHERE sale_date IS NOT NULL
)
SELECT CAST(sale_year AS INTEGER) AS sale_year, count(*) AS n_deeds,
       count(*) FILTER (WHERE lag_us > 365 * 86400000000) AS n_late,
       CAST(floor(max(lag_us) / 86400000000) AS INTEGER) AS max_lag_days
FROM lag GROUP BY sale_year"""

DWELLING_KEY_VIOLATIONS_SQL = """SELECT property_id, count(*) AS n_rows FROM dwellings
GROUP BY property_id HAVING count(*) > 1 OR property_id IS NULL"""

DWELLING_POSITIONS_SQL = f"""WITH {_DWELLINGS}
SELECT property_id, own_lon AS lon, own_lat AS lat,
  CASE WHEN g_ok = 1 THEN 'geom' WHEN ll_ok = 1 THEN 'latlon' END AS source,
  CASE WHEN geom IS NULL AND raw_lat IS NULL AND raw_lon IS NULL THEN 'missing'
       WHEN g_ok = 0 AND ll_ok = 0 THEN 'invalid'
       WHEN g_ok = 1 AND ll_ok = 1 AND (abs(geom.lat - raw_lat) > 1e-6 OR abs(geom.lon - raw_lon) > 1e-6) THEN 'conflict'
       ELSE 'ok' END AS status
FROM pos"""

RESOLVE_LOCATIONS_SQL = f"WITH {_DWELLINGS} SELECT property_id, lon, lat, distance_method FROM loc"

CITY_CENTROIDS_SQL = f"WITH {_DWELLINGS} SELECT city, c_lon AS lon, c_lat AS lat, n AS n_dwellings FROM centres"

VIEWPORT_DWELLINGS_SQL = f"""WITH {_DWELLINGS}
SELECT property_id, own_lon AS lon, own_lat AS lat FROM pos
WHERE own_lon BETWEEN 23.5 AND 24.1 AND own_lat BETWEEN 42.4 AND 42.9"""

TYPED_POIS_SQL = """SELECT DISTINCT t.poi_table, t.poi_id, t.poi_type_id, k.name, t.geom FROM (
  SELECT 'current' AS poi_table, poi_id, poi_type_id, geom FROM amenities
  UNION ALL SELECT 'planned', poi_id, poi_type_id, geom FROM planned_amenities
) t JOIN poi_kinds k ON k.poi_type_id = t.poi_type_id"""

POI_REJECTIONS_SQL = """SELECT DISTINCT t.poi_table, t.poi_id, t.poi_type_id,
  CASE WHEN t.poi_type_id IS NULL THEN 'null_type'
       WHEN t.poi_type_id NOT IN (SELECT poi_type_id FROM poi_kinds) THEN 'unknown_type'
       WHEN t.geom IS NULL OR t.geom.lon IS NULL OR t.geom.lat IS NULL OR isnan(t.geom.lon) OR isnan(t.geom.lat)
            OR t.geom.lat NOT BETWEEN -90 AND 90 OR t.geom.lon NOT BETWEEN -180 AND 180 THEN 'bad_position'
  END AS reason
FROM (
  SELECT 'current' AS poi_table, poi_id, poi_type_id, geom FROM amenities
  UNION ALL SELECT 'planned', poi_id, poi_type_id, geom FROM planned_amenities
) t WHERE reason IS NOT NULL"""

POI_KEY_VIOLATIONS_SQL = """SELECT 'current' AS poi_table, poi_id, count(*) AS n_rows FROM amenities
GROUP BY poi_id HAVING count(*) > 1 OR poi_id IS NULL
UNION ALL
SELECT 'planned', poi_id, count(*) FROM planned_amenities GROUP BY poi_id HAVING count(*) > 1 OR poi_id IS NULL"""

POI_TYPE_ORPHANS_SQL = """SELECT DISTINCT poi_table, poi_id, poi_type_id FROM (
  SELECT 'current' AS poi_table, poi_id, poi_type_id FROM amenities
  UNION ALL SELECT 'planned', poi_id, poi_type_id FROM planned_amenities
) t WHERE poi_type_id IS NOT NULL AND poi_type_id NOT IN (SELECT poi_type_id FROM poi_kinds)"""

ASSIGN_POI_IDS_SQL = """SELECT poi_table, poi_id, row_number() OVER (ORDER BY poi_table, poi_id) AS new_id FROM (
  SELECT DISTINCT 'current' AS poi_table, poi_id FROM amenities
  UNION SELECT DISTINCT 'planned', poi_id FROM planned_amenities
)"""

SNAPSHOT_SPINE_SQL = """SELECT DISTINCT d.property_id, CAST(y.y AS INTEGER) AS snapshot_year, CAST(h.h AS SMALLINT) AS horizon_years
FROM dwellings d CROSS JOIN range(2010, 2016) y(y) CROSS JOIN (VALUES (5), (7), (10)) h(h)"""

RADIUS_JOIN_SQL = f"""WITH {_DWELLINGS}, {_POIS}
SELECT l.property_id, p.poi_id, p.category, {_hav('l.lon', 'l.lat', 'p.lon', 'p.lat')} AS dist_m
FROM loc l CROSS JOIN cur_poi p
WHERE l.lon IS NOT NULL AND p.category IS NOT NULL AND dist_m <= 1000"""

NEAREST_JOIN_SQL = f"""WITH {_DWELLINGS}, {_POIS}
SELECT l.property_id, p.category, p.poi_id, {_hav('l.lon', 'l.lat', 'p.lon', 'p.lat')} AS dist_m
FROM loc l CROSS JOIN cur_poi p
WHERE l.lon IS NOT NULL AND p.category IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY l.property_id, p.category ORDER BY dist_m, p.poi_id) = 1"""


def _count(col: str, cats: tuple, r: int) -> str:
    names = ", ".join(f"'{c}'" for c in cats)
    return f"CAST(count(*) FILTER (WHERE p.category IN ({names}) AND d <= {r}) AS INTEGER) AS {col}"


def current_counts_sql(specs) -> str:
    cols = ",\n  ".join(_count(col, cats, r) for col, cats, r in specs)
    return f"""WITH {_DWELLINGS}, {_POIS},
pairs AS (SELECT l.property_id, p.category, {_hav('l.lon', 'l.lat', 'p.lon', 'p.lat')} AS d
          FROM loc l CROSS JOIN cur_poi p WHERE l.lon IS NOT NULL)
SELECT l.property_id,
  {cols}
FROM loc l LEFT JOIN pairs p USING (property_id) WHERE l.lon IS NOT NULL GROUP BY l.property_id"""


def current_min_dist_sql(specs) -> str:
    cols = ",\n  ".join(f"min(d) FILTER (WHERE p.category = '{c}') AS {col}" for col, c in specs)
    return f"""WITH {_DWELLINGS}, {_POIS},
pairs AS (SELECT l.property_id, p.category, {_hav('l.lon', 'l.lat', 'p.lon', 'p.lat')} AS d
          FROM loc l CROSS JOIN cur_poi p WHERE l.lon IS NOT NULL)
SELECT l.property_id,
  {cols}
FROM loc l LEFT JOIN pairs p USING (property_id) WHERE l.lon IS NOT NULL GROUP BY l.property_id"""


def _future_pairs() -> str:
    return f"""WITH {_DWELLINGS}, {_POIS},
spine AS (SELECT l.property_id, l.lon, l.lat, CAST(y.y AS INTEGER) AS snapshot_year, CAST(h.h AS SMALLINT) AS horizon_years
          FROM loc l CROSS JOIN range(2010, 2016) y(y) CROSS JOIN (VALUES (5), (7), (10)) h(h) WHERE l.lon IS NOT NULL),
pairs AS (SELECT s.property_id, s.snapshot_year, s.horizon_years, p.category,
                 {_hav('s.lon', 's.lat', 'p.lon', 'p.lat')} AS d
          FROM spine s JOIN plan_poi p
            ON p.planned_year > s.snapshot_year AND p.planned_year <= s.snapshot_year + s.horizon_years)"""


def future_counts_sql(specs) -> str:
    cols = ",\n  ".join(
        f"CAST(count(*) FILTER (WHERE p.category = '{c}' AND d <= {r}) AS INTEGER) AS {col}" for col, c, r in specs
    )
    return f"""{_future_pairs()}
SELECT s.property_id, s.snapshot_year, s.horizon_years,
  {cols}
FROM spine s LEFT JOIN pairs p USING (property_id, snapshot_year, horizon_years)
GROUP BY s.property_id, s.snapshot_year, s.horizon_years"""


def future_scores_sql(specs, decay_m: float = 3000.0) -> str:
    cols = ",\n  ".join(
        f"coalesce(sum(exp(-d / {decay_m})) FILTER (WHERE p.category = '{c}' AND d <= {r}), 0.0) AS {col}"
        for col, c, r in specs
    )
    return f"""{_future_pairs()}
SELECT s.property_id, s.snapshot_year, s.horizon_years,
  {cols}
FROM spine s LEFT JOIN pairs p USING (property_id, snapshot_year, horizon_years)
GROUP BY s.property_id, s.snapshot_year, s.horizon_years"""


def future_min_dist_sql(specs) -> str:
    cols = ",\n  ".join(f"min(d) FILTER (WHERE p.category = '{c}') AS {col}" for col, c in specs)
    return f"""{_future_pairs()}
SELECT s.property_id, s.snapshot_year, s.horizon_years,
  {cols}
FROM spine s LEFT JOIN pairs p USING (property_id, snapshot_year, horizon_years)
GROUP BY s.property_id, s.snapshot_year, s.horizon_years"""


ELIGIBLE_FUTURE_POIS_SQL = f"""WITH {_DWELLINGS}, {_POIS}
SELECT l.property_id, CAST(h.h AS SMALLINT) AS horizon_years, p.poi_id, p.category, p.planned_year,
       {_hav('l.lon', 'l.lat', 'p.lon', 'p.lat')} AS dist_m
FROM loc l CROSS JOIN (VALUES (5), (7), (10)) h(h) JOIN plan_poi p
  ON p.planned_year > 2015 AND p.planned_year <= 2015 + h.h
WHERE l.lon IS NOT NULL AND p.category IS NOT NULL AND dist_m <= 10000"""

PLANNED_RAIL_UPLIFT_SQL = f"""WITH {_LABELS}, {_DWELLINGS}, {_POIS},
lbl AS (
  SELECT l.*, o.city, p.lon, p.lat FROM labels l JOIN loc p USING (property_id) JOIN own o USING (property_id) WHERE p.lon IS NOT NULL
),
near AS (
  SELECT l.property_id, l.snapshot_year, l.horizon_years, c.category, min({_hav('l.lon', 'l.lat', 'p.lon', 'p.lat')}) AS d
  FROM lbl l CROSS JOIN (VALUES ('train_station'), ('light_rail')) c(category)
  LEFT JOIN plan_poi p ON p.category = c.category AND p.planned_year > l.snapshot_year AND p.planned_year <= l.snapshot_year + l.horizon_years
  GROUP BY ALL
),
banded AS (
  SELECT l.*, n.category,
         CAST(CASE WHEN d <= 1000 THEN 1000 WHEN d <= 3000 THEN 3000 WHEN d <= 5000 THEN 5000 WHEN d <= 10000 THEN 10000 END AS INTEGER) AS within_m,
         avg(l.log_return) OVER (PARTITION BY n.category, l.city, l.snapshot_year, l.horizon_years) AS peer
  FROM lbl l JOIN near n USING (property_id, snapshot_year, horizon_years)
)
SELECT category, horizon_years, within_m, count(*) AS n_labels, avg(log_return) AS mean_log_return, avg(peer) AS mean_peer_return
FROM banded GROUP BY category, horizon_years, within_m"""

SERVE_MAP_REQUESTS_SQL = f"""WITH {_LABELS}, {_DWELLINGS},
pts AS (SELECT l.*, p.own_lon AS lon, p.own_lat AS lat FROM labels l JOIN pos p USING (property_id)
        WHERE p.own_lon IS NOT NULL AND l.snapshot_year = 2010),
sel AS (
  SELECT r.request_id, t.property_id,
         least(greatest(avg(t.log_return / t.horizon_years) / 0.10, 0.0), 1.0) AS g
  FROM map_requests r JOIN pts t
    ON (r.price_min IS NULL OR t.price_at_snapshot >= r.price_min)
   AND (r.price_max IS NULL OR t.price_at_snapshot <= r.price_max)
   AND (r.years_min IS NULL OR t.horizon_years >= r.years_min)
   AND (r.years_max IS NULL OR t.horizon_years <= r.years_max)
   AND (r.west IS NULL OR t.lon >= r.west) AND (r.east IS NULL OR t.lon <= r.east)
   AND (r.south IS NULL OR t.lat >= r.south) AND (r.north IS NULL OR t.lat <= r.north)
  GROUP BY r.request_id, t.property_id
)
SELECT r.request_id, count(s.property_id) AS n_points, coalesce(sum(s.g), 0.0) AS sum_growth
FROM map_requests r LEFT JOIN sel s USING (request_id) GROUP BY r.request_id"""

POSITION_FAULT_SUMMARY_SQL = f"""WITH {_DWELLINGS},
st AS (
  SELECT d.city_name,
    CASE WHEN p.geom IS NULL AND p.raw_lat IS NULL AND p.raw_lon IS NULL THEN 'missing'
         WHEN p.g_ok = 0 AND p.ll_ok = 0 THEN 'invalid'
         WHEN p.g_ok = 1 AND p.ll_ok = 1 AND (abs(p.geom.lat - p.raw_lat) > 1e-6 OR abs(p.geom.lon - p.raw_lon) > 1e-6)
              THEN 'conflict'
         ELSE 'ok' END AS status
  FROM pos p JOIN dw d USING (property_id)
)
SELECT status, count(*) AS n_dwellings, count(city_name) AS n_with_city FROM st GROUP BY status"""


def reference_queries() -> dict[str, str]:
    """Reference SQL by job name."""
    from hearthgrid.operators.features import (
        CURRENT_COUNTS,
        CURRENT_MIN_DIST,
        FUTURE_COUNTS,
        FUTURE_MIN_DIST,
        FUTURE_SCORES,
    )

    return {
        "yearly_prices": YEARLY_PRICES_SQL,
        "price_as_of": PRICE_AS_OF_SQL,
        "build_price_labels": BUILD_PRICE_LABELS_SQL,
        "price_labels_tolerant": PRICE_LABELS_TOLERANT_SQL,
        "filter_labels": FILTER_LABELS_SQL,
        "city_growth_summary": CITY_GROWTH_SUMMARY_SQL,
        "evaluate_growth": EVALUATE_GROWTH_SQL,
        "deed_rejections": DEED_REJECTIONS_SQL,
        "implausible_sales": IMPLAUSIBLE_SALES_SQL,
        "deed_key_violations": DEED_KEY_VIOLATIONS_SQL,
        "deed_orphans": DEED_ORPHANS_SQL,
        "sales_history": SALES_HISTORY_SQL,
        "sales_with_dwellings": SALES_WITH_DWELLINGS_SQL,
        "late_deed_report": LATE_DEED_REPORT_SQL,
        "dwelling_key_violations": DWELLING_KEY_VIOLATIONS_SQL,
        "dwelling_positions": DWELLING_POSITIONS_SQL,
        "resolve_locations": RESOLVE_LOCATIONS_SQL,
        "city_centroids": CITY_CENTROIDS_SQL,
        "viewport_dwellings": VIEWPORT_DWELLINGS_SQL,
        "position_fault_summary": POSITION_FAULT_SUMMARY_SQL,
        "typed_pois": TYPED_POIS_SQL,
        "poi_rejections": POI_REJECTIONS_SQL,
        "poi_key_violations": POI_KEY_VIOLATIONS_SQL,
        "poi_type_orphans": POI_TYPE_ORPHANS_SQL,
        "assign_poi_ids": ASSIGN_POI_IDS_SQL,
        "snapshot_spine": SNAPSHOT_SPINE_SQL,
        "radius_join": RADIUS_JOIN_SQL,
        "nearest_join": NEAREST_JOIN_SQL,
        "current_poi_counts": current_counts_sql(CURRENT_COUNTS),
        "current_poi_min_dist": current_min_dist_sql(CURRENT_MIN_DIST),
        "future_poi_counts": future_counts_sql(FUTURE_COUNTS),
        "future_access_scores": future_scores_sql(FUTURE_SCORES),
        "future_poi_min_dist": future_min_dist_sql(FUTURE_MIN_DIST),
        "eligible_future_pois": ELIGIBLE_FUTURE_POIS_SQL,
        "planned_rail_uplift": PLANNED_RAIL_UPLIFT_SQL,
        "refresh_labels_late_deeds": BUILD_PRICE_LABELS_SQL,
        "stream_price_labels": BUILD_PRICE_LABELS_SQL,
    }
