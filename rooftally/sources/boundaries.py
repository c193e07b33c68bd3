"""Read GeoJSON district boundaries and normalize geometry to nested arrays: polygon, ring, vertex, ``[x, y]``."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.errors import BoundaryError
from rooftally.functions.geo import WGS84, WEB_MERCATOR
from rooftally.plans.checkpoints import checkpoint
from rooftally.plans.shapes import with_columns_once
from rooftally.sources.datasets import is_parquet
from rooftally.sources.whole_files import read_whole_files

# Nesting depth varies by geometry type, so coordinates stay as strings until the type is known.
_COLLECTION_SCHEMA = """
    type string,
    crs struct<properties: struct<name: string>>,
    features array<struct<
        properties: struct<DistrictName: string, DistrictType: string>,
        geometry: struct<type: string, coordinates: string>>>
"""

_POLYGONS_SQL = """
    from_json(
        CASE feature.geometry.type
            WHEN 'MultiPolygon' THEN feature.geometry.coordinates
            WHEN 'Polygon' THEN concat('[', feature.geometry.coordinates, ']')
        END,
        'array<array<array<array<double>>>>')
"""

# The default CRS in the GeoJSON specification: degrees in (longitude, latitude) order.
GEOJSON_DEFAULT_CRS = "urn:ogc:def:crs:OGC:1.3:CRS84"

# Aliases that GIS tools use when exporting the supported coordinate systems.
_CRS_ALIASES = {
    GEOJSON_DEFAULT_CRS: WGS84,
    "urn:ogc:def:crs:EPSG::4326": WGS84,
    "urn:ogc:def:crs:EPSG::3857": WEB_MERCATOR,
}


class Layer(NamedTuple):
    """Features ``(feature_id, district_name, district_type, polygons)`` in one coordinate system."""

    features: DataFrame
    crs: str = WGS84


def read_boundary_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read GeoJSON documents from individual files or a Parquet table as ``(file_name, content)``."""
    if is_parquet(spark, path):
        return spark.read.parquet(path)
    return read_whole_files(spark, path).select("file_name", "content")


def parse_collections(documents: DataFrame) -> DataFrame:
    """Parse each FeatureCollection into ``(file_name, crs, features)``, skipping other documents."""
    json_text = F.regexp_replace("content", r"\A\x{FEFF}", "")
    parsed = with_columns_once(
        documents, {"json": F.from_json(json_text, _COLLECTION_SCHEMA)}
    )
    return parsed.filter("json.type = 'FeatureCollection'").selectExpr(
        "file_name",
        f"coalesce(json.crs.properties.name, '{WGS84}') AS crs",
        "json.features",
    )


def explode_features(collections: DataFrame) -> DataFrame:
    """Explode collections into one row per feature, in file order. Non-polygon geometries become null."""
    features = collections.selectExpr(
        "file_name", "crs", "posexplode(features) AS (feature_index, feature)"
    )
    return features.selectExpr(
        "file_name",
        "feature_index",
        "feature.properties.DistrictName AS district_name",
        "feature.properties.DistrictType AS district_type",
        "crs",
        f"{_POLYGONS_SQL} AS polygons",
    )


def measure_geometry(features: DataFrame) -> DataFrame:
    """Replace ``polygons`` with its polygon, ring and vertex counts and its bounding box."""
    with_rings = features.withColumn(
        "rings", F.expr("array_compact(flatten(array_compact(polygons)))")
    )
    with_vertices = with_rings.withColumn("vertices", F.flatten("rings"))
    counts = {
        name: F.expr(f"IF(size(vertices) > 0, size({array_col}), 0)")
        for name, array_col in (
            ("polygon_count", "polygons"),
            ("ring_count", "rings"),
            ("vertex_count", "vertices"),
        )
    }
    bounds = {
        f"{bound}_{axis}": F.expr(
            f"array_{bound}(transform(vertices, vertex -> get(vertex, {axis_index})))"
        )
        for bound in ("min", "max")
        for axis_index, axis in enumerate("xy")
    }
    return with_vertices.withColumns(counts | bounds).drop(
        "polygons", "rings", "vertices"
    )


def read_boundaries(spark: SparkSession, path: str) -> Layer:
    """Read a boundary layer from a GeoJSON file or a Parquet table of WGS84 features."""
    if is_parquet(spark, path):
        return Layer(spark.read.parquet(path))
    collections = checkpoint(parse_collections(read_boundary_documents(spark, path)))
    crs_rows = collections.select("crs").take(2)
    if len(crs_rows) != 1:
        raise BoundaryError(f"{path} must hold exactly one GeoJSON FeatureCollection")
    features = explode_features(collections).withColumnRenamed(
        "feature_index", "feature_id"
    )
    return Layer(features, _CRS_ALIASES.get(crs_rows[0].crs, crs_rows[0].crs))
