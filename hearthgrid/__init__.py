"""hearthgrid: real-estate price-growth analytics on Spark.

From raw tables of dwellings, their recorded sales (deeds), existing and planned
points of interest and stored GeoJSON growth layers, the package validates the
data, derives yearly prices and multi-year price-return labels, computes spatial
features (amenity counts within radii, uncapped nearest distances, accessibility
scores), trains and applies a growth model, and produces the map's growth points,
GeoJSON tiles and heat-map grids.

Layout:

* ``sources``   - fixed-schema readers and writers (Parquet, GeoJSON bodies, JDBC).
* ``functions`` - Column expressions: position validity, haversine distance,
                  Web Mercator pixels, colour ramps.
* ``operators`` - lazy DataFrame transformations, one module per subject.
* ``plans``     - jobs that read the raw tables under a data folder, run the
                  operators and, where a job stores a table, write it.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
