"""GeoJSON growth layers: stored FeatureCollection bodies to point rows.

Bodies are parsed JVM-side into Spark's VARIANT type, which keeps each JSON
value's own type, so a growth given as a JSON number is told apart from the
same digits given as text. Of a member name given twice the last value counts,
for which the session's setting is changed. Unreadable files are separated for quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def _json_number(v: Column, path: str) -> Column:
    """The value at ``path`` as a double when it is a JSON number, else NULL."""
    kind = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
    return F.when(kind.rlike(_NUMERIC), F.try_variant_get(v, path, "double"))


def _parsed(layer_files: DataFrame) -> DataFrame:
    # JSON may repeat a member name; without this setting Spark takes such a body for broken.
    layer_files.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    parsed = layer_files.select("file_id", "path", F.try_parse_json("body").alias("_v"), "body")
    return parsed.withColumn("_features", F.try_variant_get("_v", "$.features", "array<variant>"))


def layer_quarantine(layer_files: DataFrame) -> DataFrame:
    """Files that give no rows because they cannot be read, with the reason."""
    reason = (
        F.when(F.col("body").isNull(), "null_body")
        .when(F.col("_v").isNull(), "invalid_json")
        .when(F.col("_features").isNull(), "features_not_array")
    )
    return (
        _parsed(layer_files)
        .select("file_id", "path", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def layer_points(layer_files: DataFrame) -> DataFrame:
    """One row per feature of every readable file.

    Columns: file_id, feature_index (0-based position in ``features``), lon and
    lat (coordinates 0 and 1 when JSON numbers), growth (``properties.growth``
    when a JSON number). Values are kept as given.
    """
    feats = _parsed(layer_files).select(
        "file_id", F.posexplode("_features").alias("feature_index", "_f")
    )
    return feats.select(
        "file_id",
        F.col("feature_index").cast("int"),
        _json_number(F.col("_f"), "$.geometry.coordinates[0]").alias("lon"),
        _json_number(F.col("_f"), "$.geometry.coordinates[1]").alias("lat"),
        _json_number(F.col("_f"), "$.properties.growth").alias("growth"),
    )
