"""State outlines from GeoJSON feature collections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get_json_object,
    greatest,
    inline,
    lit,
    posexplode,
    regexp_count,
)

# The properties of a state feature, with their types.
PROPERTIES = {
    "STE_CODE21": "string",
    "STE_NAME21": "string",
    "CHG_FLAG21": "string",
    "CHG_LBL21": "string",
    "AUS_CODE21": "string",
    "AUS_NAME21": "string",
    "AREASQKM21": "double",
    "LOCI_URI21": "string",
}

# A geometry is declared as text because polygons and multipolygons nest to different depths. Properties
# are read as text too, so that one ill-typed value costs that value and not its file.
_PROPERTY_FIELDS = ", ".join(f"{name}: string" for name in PROPERTIES)
FEATURE_SCHEMA = f"struct<properties struct<{_PROPERTY_FIELDS}>, geometry string>"
COLLECTION_SCHEMA = f"struct<type string, features array<{FEATURE_SCHEMA}>>"

_POSITION_START = r"\[\s*-?[0-9]"


def parse_boundary_features(files: DataFrame) -> DataFrame:
    """One row per feature, with its properties and its geometry as GeoJSON text.

    A file that is not a valid feature collection gives no rows.
    """
    # The parser salvages what it can of a broken document. A marker after it is reached only if it is whole.
    marked = concat(lit('{"document": '), "content", lit(', "is_whole": true}'))
    parsed = from_json(
        marked,
        f"document {COLLECTION_SCHEMA}, is_whole boolean",
        {"allowSingleQuotes": "false"},
    )
    # Unpacking by a generator keeps the optimizer from parsing the document again for each field it uses.
    features = (
        files.select("file_name", inline(array(parsed)))
        .filter("is_whole AND document.type = 'FeatureCollection'")
        .select("file_name", posexplode("document.features").alias("index", "feature"))
    )
    geometry = col("feature.geometry")
    points = regexp_count(
        get_json_object(geometry, "$.coordinates"), lit(_POSITION_START)
    )
    return features.select(
        "file_name",
        (col("index") + 1).alias("feature_no"),
        *[
            col(f"feature.properties.{name}").try_cast(data_type).alias(name.lower())
            for name, data_type in PROPERTIES.items()
        ],
        get_json_object(geometry, "$.type").alias("geometry_type"),
        greatest(points, lit(0)).cast("bigint").alias("point_count"),
        geometry,
    )
