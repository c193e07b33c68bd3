"""Spatial queries on sales: school districts, map layers and comparables."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions.geo import WEB_MERCATOR
from rooftally.operators import comparables, districts, maps
from rooftally.queries import inputs
from rooftally.sources.boundaries import parse_collections, read_boundary_documents
from rooftally.sources.tables import BOUNDARY_FILES, table_path


def project_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project sales with valid coordinates to Web Mercator, in metres."""
    projected = districts.project_points(
        inputs.read_sales(spark, data_dir), WEB_MERCATOR
    )
    return projected.select("row_id", "longitude", "latitude", "x", "y")


def points_within_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales with valid coordinates to all containing unified districts, exposing overlaps and gaps."""
    pairs = districts.join_containing_districts(
        inputs.read_sales(spark, data_dir), inputs.read_districts(spark, data_dir)
    )
    return pairs.select("row_id", "feature_id", "district_name")


def assign_districts_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sale a unified district for each version of the GeoJSON boundaries."""
    boundary_versions = parse_collections(
        read_boundary_documents(spark, table_path(data_dir, BOUNDARY_FILES))
    )
    assigned = districts.assign_district_per_edition(
        inputs.read_sales(spark, data_dir), boundary_versions
    )
    return assigned.select("row_id", "file_name", "feature_index", "district_name")


def district_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded districts, sales with valid coordinates, and matched and unmatched sales."""
    boundaries = inputs.read_districts(spark, data_dir)
    return districts.district_coverage(
        districts.assign_district(inputs.read_sales(spark, data_dir), boundaries),
        boundaries,
    )


def nearest_district_for_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest unified district for sales on a boundary, in a polygon hole or just outside all districts."""
    nearest = districts.nearest_district_for_unmatched(
        inputs.read_sales(spark, data_dir), inputs.read_districts(spark, data_dir)
    )
    return nearest.withColumnRenamed("distance", "distance_degrees")


def district_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each unified district's price-per-square-foot premium or discount relative to its county."""
    return districts.district_price_premium(
        inputs.read_sales(spark, data_dir), inputs.read_districts(spark, data_dir)
    )


def district_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare agent-entered school districts with those derived from coordinates."""
    assigned = districts.assign_district(
        inputs.read_sales(spark, data_dir), inputs.read_districts(spark, data_dir)
    )
    return districts.district_label_audit(assigned)


def price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales counts and median prices on a 1/16-degree grid."""
    return maps.price_grid(inputs.read_sales(spark, data_dir))


def sales_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas of unusually high sales density, regardless of county or city boundaries."""
    return maps.sales_hotspots(inputs.read_sales(spark, data_dir))


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each sale, find the five nearest sales within 1 km that closed in the preceding 180 days."""
    return comparables.find_comparable_sales(inputs.read_sales(spark, data_dir))
