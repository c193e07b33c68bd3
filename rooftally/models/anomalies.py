"""Multivariate anomaly detection for sales whose values are individually normal but mutually inconsistent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.dates import elapsed_days
from rooftally.functions.geo import MARKET_BBOX, BoundingBox, haversine_distance_m
from rooftally.models.places import (
    PLACE_COLUMNS,
    PLACE_ID_COLUMNS,
    build_place_ids,
    aggregate_target_by_place,
    with_place_target_encoding,
)
from rooftally.operators.cleaning import TIMELINE_COLUMNS
from rooftally.operators.records import select_typed
from rooftally.plans.checkpoints import Stored, materialise
from rooftally.plans.joins import lookup
from rooftally.plans.quantiles import describe, median, summarise
from rooftally.schema import COORDINATES, KEY_FIELDS

# Minimum z-score denominator for each residual. Without this floor, a residual with near-zero
# spread would turn a negligible deviation into a very large score.
_MIN_SPREAD = {
    "price_for_size_and_place": 0.05,
    "price_against_asking": 0.05,
    "area_for_rooms": 0.05,
    "days_against_dates": 10.0,
    "time_to_close": 10.0,
    "distance_from_postal_code": 0.5,
}

_IQR_OF_NORMAL = 1.349
_MIN_NEIGHBOURS = 3


def score_anomalous_sales(
    sales: DataFrame, threshold: float = 6, region: BoundingBox = MARKET_BBOX
) -> DataFrame:
    """Compute a multivariate anomaly score for sales that passed the univariate outlier filters.

    Each residual gets a robust z-score based on its median and interquartile range, or null if an input is
    missing. ``unusual_score`` is the L2 norm of the z-scores, ``main_reason`` names the residual with the
    largest absolute z-score, and ``is_unusual`` flags scores above the threshold.
    """
    residuals = materialise(_compute_residuals(_build_observations(sales, region)))
    quartiles = (
        describe(residuals, list(_MIN_SPREAD), {"q1": 0.25, "middle": 0.5, "q3": 0.75})
        .fillna(0)
        .collect()
    )

    def z_score(field: str, q1: float, q2: float, q3: float) -> Column:
        spread = max((q3 - q1) / _IQR_OF_NORMAL, _MIN_SPREAD[field])
        return ((F.col(field) - q2) / spread).alias(f"{field}_z")

    scored_df = residuals.frame.select(
        "row_id", "listing_key", "close_price", *(z_score(*row) for row in quartiles)
    )
    score = F.expr(
        f"sqrt({' + '.join(f'coalesce(pow({name}_z, 2), 0)' for name in _MIN_SPREAD)})"
    )
    max_z = F.expr(
        f"greatest({', '.join(f'struct(abs({name}_z), {name!r} AS name)' for name in _MIN_SPREAD)})"
    )
    return scored_df.withColumns(
        {
            "unusual_score": score,
            "main_reason": F.when(score > 0, max_z["name"]),
            "is_unusual": score > threshold,
        }
    )


def _build_observations(sales: DataFrame, region: BoundingBox) -> Stored:
    """Materialise per-sale features with market-wide log-log regressions of price on area and area on rooms."""
    room_columns = ("bedrooms_total", "bathrooms_total_integer")
    typed_df = select_typed(
        sales,
        "row_id",
        "listing_key",
        "list_price",
        *KEY_FIELDS,
        *room_columns,
        *TIMELINE_COLUMNS,
        *COORDINATES,
        *PLACE_COLUMNS,
    )
    observations_df = typed_df.select(
        "row_id",
        "listing_key",
        "close_price",
        *build_place_ids(),
        *(F.when(region.contains(), F.col(axis)).alias(axis) for axis in COORDINATES),
        F.expr("ln(close_price) AS log_price"),
        F.expr("ln(living_area) AS log_area"),
        F.expr(f"ln(1 + {' + '.join(room_columns)}) AS log_rooms"),
        F.expr("ln(close_price) - ln(list_price) AS price_against_asking"),
        (F.col("days_on_market") - elapsed_days(*TIMELINE_COLUMNS[:2])).alias(
            "days_against_dates"
        ),
        elapsed_days(*TIMELINE_COLUMNS[1:]).alias("time_to_close"),
    )
    # Estimate expected prices only from close prices within a factor of two of the list price.
    with_trusted_price_df = observations_df.withColumn(
        "trusted_price",
        F.expr("IF(abs(price_against_asking) < ln(2), log_price, NULL)"),
    )
    return materialise(
        with_trusted_price_df,
        price_slope=F.expr("coalesce(regr_slope(trusted_price, log_area), 0)"),
        price_level=F.expr(
            "coalesce(regr_intercept(trusted_price, log_area), avg(trusted_price), 0)"
        ),
        area_slope=F.expr("coalesce(regr_slope(log_area, log_rooms), 0)"),
    )


def _compute_residuals(observations: Stored) -> DataFrame:
    """Compute the residuals listed in ``_MIN_SPREAD`` for each sale."""
    coefficients = observations.figures
    postal_key = PLACE_ID_COLUMNS[-1]
    size_effect = F.col("log_area") * coefficients["price_slope"]
    adjusted_df = observations.frame.withColumn(
        "trusted_level", F.col("trusted_price") - size_effect
    )
    place_totals = materialise(aggregate_target_by_place(adjusted_df, "trusted_level"))
    encoded_df = with_place_target_encoding(
        adjusted_df,
        place_totals,
        coefficients["price_level"],
        prior_sales=3,
        leave_out="trusted_level",
    )

    aggregations = {
        "neighbours": F.count("latitude"),
        **{f"usual_{axis}": median(axis) for axis in COORDINATES},
    }
    centres_df = (
        summarise(observations, [postal_key], aggregations)
        .filter(F.col("neighbours") >= _MIN_NEIGHBOURS)
        .dropna()
    )
    distance_m = haversine_distance_m(
        *map(F.col, [*COORDINATES, "usual_latitude", "usual_longitude"])
    )
    residuals = {
        "price_for_size_and_place": F.col("log_price")
        - size_effect
        - F.col("place_level"),
        "area_for_rooms": F.col("log_area")
        - F.col("log_rooms") * coefficients["area_slope"],
        "distance_from_postal_code": F.log1p(distance_m / 1000),
    }
    residuals_df = lookup(encoded_df, centres_df, [postal_key]).withColumns(residuals)
    return residuals_df.select("row_id", "listing_key", "close_price", *_MIN_SPREAD)
