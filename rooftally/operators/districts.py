"""Assign homes to unified school districts and compute district-level metrics."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftally.errors import BoundaryError
from rooftally.functions.geo import (
    WGS84,
    SUPPORTED_CRS,
    has_valid_coordinates,
    project_coordinates,
)
from rooftally.functions.numbers import safe_divide
from rooftally.functions.text import normalize_text
from rooftally.operators.records import coerce, select_typed
from rooftally.plans.checkpoints import checkpoint
from rooftally.plans.concurrency import run_concurrently
from rooftally.plans.polygons import PolygonIndex
from rooftally.plans.quantiles import median, summarise
from rooftally.plans.tallies import CountExprs, count_rows
from rooftally.schema import COORDINATES, COUNTY, DISTRICT
from rooftally.sources.boundaries import GEOJSON_DEFAULT_CRS, Layer, explode_features

log = logging.getLogger(__name__)

UNIFIED = "Unified"

# Every record is repeated once per boundary file, and the file names are embedded in the query plan.
MAX_EDITIONS = 10_000

# Distances that differ by less than this are treated as equal.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Districts:
    """The districts of one type in a boundary layer, with a reusable spatial index."""

    features: DataFrame
    index: PolygonIndex
    point: tuple[Column, Column]

    @classmethod
    def of(cls, layer: Layer, district_type: str = UNIFIED) -> "Districts":
        """Build a spatial index over the layer's districts of the given type."""
        point = _projected_point(layer.crs)
        features = filter_districts(layer.features, district_type)
        return cls(
            features,
            PolygonIndex.build(
                features.select("feature_id", "district_name", "polygons")
            ),
            point,
        )

    def containing(self, records: DataFrame) -> DataFrame:
        """Add ``_hits``, the districts that contain each record, lowest ``feature_id`` first."""
        return self.index.containing(
            coerce(records, COORDINATES), *self.point, into="_hits"
        )


def filter_districts(features: DataFrame, district_type: str = UNIFIED) -> DataFrame:
    """Keep the features whose type exactly matches ``district_type``."""
    return features.filter(F.col("district_type") == district_type)


def filter_valid_geo(records: DataFrame) -> DataFrame:
    """Keep the records with valid coordinates."""
    return coerce(records, COORDINATES).filter(has_valid_coordinates())


def project_points(records: DataFrame, crs: str) -> DataFrame:
    """Keep the records with valid coordinates and add ``x`` and ``y`` projected to ``crs``."""
    return filter_valid_geo(records).withColumns(dict(zip("xy", _projected_point(crs))))


def assign_district(records: DataFrame, districts: Districts) -> DataFrame:
    """Add each record's district, taking the first match where several overlap. Supports streaming DataFrames."""
    first_match = F.get("_hits", 0)["district_name"]
    return districts.containing(records).withColumn(DISTRICT, first_match).drop("_hits")


def join_containing_districts(records: DataFrame, districts: Districts) -> DataFrame:
    """Left join each record with valid coordinates to every district that contains it."""
    return (
        districts.containing(filter_valid_geo(records))
        .select("*", F.inline_outer("_hits"))
        .drop("_hits")
    )


def assign_district_per_edition(
    records: DataFrame, collections: DataFrame
) -> DataFrame:
    """Return one row per record and boundary file, with that file's first unified district containing the record.

    Files that share a coordinate system share an index, so the records are scanned once however many
    editions there are. Only the list of files is collected; those with an unsupported CRS are logged
    and skipped.
    """
    collections = checkpoint(collections.replace(GEOJSON_DEFAULT_CRS, WGS84, "crs"))
    editions = collections.select("file_name", "crs").take(MAX_EDITIONS + 1)
    file_names = []
    if len(editions) > MAX_EDITIONS:
        raise BoundaryError(
            f"more than {MAX_EDITIONS} boundary files; compare them a part at a time"
        )
    for file_name, crs in editions:
        if crs in SUPPORTED_CRS:
            file_names.append(file_name)
        else:
            log.warning(
                "skipping %s: coordinate system %s is not supported", file_name, crs
            )

    def build_index(crs: str) -> PolygonIndex:
        features = filter_districts(
            explode_features(collections.filter(F.col("crs") == crs))
        )
        return PolygonIndex.build(
            features.select("file_name", "feature_index", "district_name", "polygons")
        )

    indexes = run_concurrently(
        records.sparkSession, *(partial(build_index, crs) for crs in SUPPORTED_CRS)
    )
    hit_columns = [f"_hits_{i}" for i in range(len(indexes))]
    with_hits = coerce(records, COORDINATES)
    for crs, crs_index, hit_column in zip(SUPPORTED_CRS, indexes, hit_columns):
        with_hits = crs_index.containing(with_hits, *_projected_point(crs), hit_column)
    all_hits = f"flatten(array_compact(array({', '.join(hit_columns)})))"
    return (
        with_hits.withColumn(
            "file_name", F.explode(F.lit(file_names).cast("array<string>"))
        )
        .withColumn(
            "_first",
            F.expr(f"get(filter({all_hits}, hit -> hit.file_name = file_name), 0)"),
        )
        .select(
            *records.columns,
            "file_name",
            "_first.feature_index",
            "_first.district_name",
        )
    )


def coverage_counts() -> CountExprs:
    """Return count expressions for records with valid coordinates, with a district and without one."""
    return {
        "valid_coordinate_rows": F.count_if(has_valid_coordinates()),
        "matched_rows": F.count(DISTRICT),
        "unmatched_rows": F.count("*") - F.count(DISTRICT),
    }


def district_coverage(assigned: DataFrame, districts: Districts) -> DataFrame:
    """Return one row of counts: districts loaded, records with valid coordinates, and matched and unmatched records."""
    return with_district_count(count_rows(assigned, coverage_counts()), districts)


def with_district_count(counts: DataFrame, districts: Districts) -> DataFrame:
    """Build the :func:`district_coverage` row from precomputed :func:`coverage_counts`."""
    return counts.select(
        districts.features.agg(F.count("*")).scalar().alias("unified_districts"),
        *coverage_counts(),
    )


def nearest_district_for_unmatched(
    records: DataFrame, districts: Districts, radius: float = 0.05
) -> DataFrame:
    """Find the nearest district within ``radius`` (in layer units) for each unmatched record with valid coordinates.

    Ties go to the lowest ``feature_id``. The district and distance columns are null if none is in range.
    """
    unmatched = join_containing_districts(records, districts).filter(
        "feature_id IS NULL"
    )
    nearest = f"get(filter(nearby, n -> n.distance <= array_min(nearby.distance) + {_TOLERANCE}), 0)"
    return (
        districts.index.near(unmatched, *districts.point, radius + _TOLERANCE)
        .withColumn("nearest", F.expr(nearest))
        .selectExpr(
            "row_id",
            "nearest.feature.*",
            f"IF(nearest.distance < {_TOLERANCE}, 0, nearest.distance) AS distance",
        )
    )


def district_price_premium(sales: DataFrame, districts: Districts) -> DataFrame:
    """Compare each district's median price per square foot with its county's median."""
    typed_sales = select_typed(
        sales.dropna(subset=COUNTY),
        "row_id",
        COUNTY,
        "close_price",
        "living_area",
        *COORDINATES,
    )
    assigned = assign_district(
        typed_sales.filter("close_price > 0 AND living_area > 0"), districts
    )
    # A null district marks the county-level rollup, which includes every sale.
    rollup_rows = assigned.select(
        COUNTY,
        F.expr(f"explode(array_distinct(array(NULL, {DISTRICT}))) AS {DISTRICT}"),
        safe_divide("close_price", "living_area").alias("ppsf"),
    )
    medians = summarise(
        rollup_rows,
        [COUNTY, DISTRICT],
        {"sale_count": F.count("*"), "district_median_ppsf": median("ppsf")},
    )
    county_median = F.max(
        F.when(F.isnull(DISTRICT), F.col("district_median_ppsf"))
    ).over(Window.partitionBy(COUNTY))
    return (
        medians.withColumn("county_median_ppsf", county_median)
        .withColumn(
            "premium_ratio", safe_divide("district_median_ppsf", "county_median_ppsf")
        )
        .dropna(subset=DISTRICT)
    )


def district_label_audit(
    assigned: DataFrame, label_column: str = "high_school_district"
) -> DataFrame:
    """For each district, count the agent-entered labels that match it and report the most frequent mismatch."""
    label_counts = (
        assigned.dropna(subset=DISTRICT)
        .groupBy(DISTRICT, normalize_text(label_column).alias("label"))
        .count()
    )
    is_match = F.col("label").eqNullSafe(normalize_text(DISTRICT))
    return (
        label_counts.withColumn("agrees", F.when(F.isnotnull("label"), is_match))
        .groupBy(DISTRICT)
        .agg(
            F.expr("sum(count) AS sale_count"),
            F.expr("sum(IF(label IS NULL, 0, count)) AS labelled_rows"),
            F.expr("sum(IF(agrees, count, 0)) AS agreeing_rows"),
            F.expr(
                "min(IF(NOT agrees, struct(-count, label), NULL)).label AS top_other_label"
            ),
        )
    )


def _projected_point(crs: str) -> tuple[Column, Column]:
    """Return a record's ``(x, y)`` projected to ``crs``; ``x`` is null if its coordinates are invalid."""
    return project_coordinates(
        F.when(has_valid_coordinates(), F.col("longitude")), F.col("latitude"), crs
    )
