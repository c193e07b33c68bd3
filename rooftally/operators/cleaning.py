"""Data quality flags, cleaning transformations and their reports.

Flags are never null. A null input does not set any flag except ``missing_coordinate_flag``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rooftally.functions.geo import MARKET_BBOX, BoundingBox, haversine_distance_m
from rooftally.functions.numbers import null_to_false
from rooftally.operators.records import coerce, select_typed
from rooftally.plans.joins import lookup
from rooftally.plans.quantiles import median, summarise
from rooftally.plans.shapes import explode_records
from rooftally.plans.tallies import counts_to_df
from rooftally.schema import COORDINATES, METADATA_COLUMNS, data_columns

TIMELINE_COLUMNS = ("listing_contract_date", "purchase_contract_date", "close_date")
VALIDATED_FIELDS = (
    "close_price",
    "living_area",
    "days_on_market",
    "bedrooms_total",
    "bathrooms_total_integer",
)

# Categorical columns whose nulls are filled with "Unknown".
CATEGORY_COLUMNS = (
    "county_or_parish",
    "city",
    "property_sub_type",
    "state_or_province",
    "postal_code",
)

INVALID_FLAG = "invalid_numeric_flag"
QUALITY_FLAGS = (
    "listing_after_close_flag",
    "purchase_after_close_flag",
    "negative_timeline_flag",
    "missing_coordinate_flag",
    "zero_coordinate_flag",
    "positive_longitude_flag",
    "implausible_coordinate_flag",
    INVALID_FLAG,
)

_POSTAL_CENTRE_COLUMNS = ("usual_latitude", "usual_longitude")


def flag_timeline(sales: DataFrame) -> DataFrame:
    """Flag sales whose listing, purchase contract and close dates are out of order."""
    listing_date, purchase_date, close_date = map(F.col, TIMELINE_COLUMNS)
    return _with_flags(
        coerce(sales, TIMELINE_COLUMNS),
        listing_after_close_flag=listing_date > close_date,
        purchase_after_close_flag=purchase_date > close_date,
        negative_timeline_flag=purchase_date < listing_date,
    )


def flag_coordinates(sales: DataFrame, region: BoundingBox = MARKET_BBOX) -> DataFrame:
    """Flag coordinates that are null, zero, outside the region or have a positive longitude. Flags can overlap."""
    return _with_flags(
        coerce(sales, COORDINATES),
        missing_coordinate_flag=F.expr("latitude IS NULL OR longitude IS NULL"),
        zero_coordinate_flag=F.expr("0 IN (latitude, longitude)"),
        positive_longitude_flag=F.expr("longitude > 0"),
        implausible_coordinate_flag=~region.contains(),
    )


def flag_invalid_numeric(sales: DataFrame, name: str = INVALID_FLAG) -> DataFrame:
    """Flag sales with a non-positive price or area, or with negative days on market or room counts."""
    has_non_positive = F.least("close_price", "living_area") <= 0
    has_negative = (
        F.least("days_on_market", "bedrooms_total", "bathrooms_total_integer") < 0
    )
    return _with_flags(
        coerce(sales, VALIDATED_FIELDS), **{name: has_non_positive | has_negative}
    )


def flag_quality(sales: DataFrame, region: BoundingBox = MARKET_BBOX) -> DataFrame:
    """Add all of :data:`QUALITY_FLAGS`."""
    sales = coerce(sales, [*TIMELINE_COLUMNS, *COORDINATES, *VALIDATED_FIELDS])
    return (
        sales.transform(flag_timeline)
        .transform(flag_coordinates, region)
        .transform(flag_invalid_numeric)
    )


def drop_metadata(
    sales: DataFrame, columns: Sequence[str] = METADATA_COLUMNS
) -> DataFrame:
    """Drop the metadata columns, if present."""
    return sales.drop(*columns)


def fill_unknown(
    sales: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Fill nulls with ``Unknown`` in the categorical columns that are present."""
    existing_columns = (name for name in columns if name in sales.columns)
    return sales.withColumns(
        {
            name: F.expr(f"coalesce(string({name}), 'Unknown')")
            for name in existing_columns
        }
    )


def clean_sold(
    sales: DataFrame,
    region: BoundingBox = MARKET_BBOX,
    observation: Observation | None = None,
) -> DataFrame:
    """Cast, trim, fill and flag sales. Rows with invalid numeric values are dropped; other flags are informational.

    If ``observation`` is given, it collects flag counts for :func:`cleaning_report` while the result is written.
    """
    prepared_df = (
        sales.transform(drop_metadata).transform(coerce).transform(fill_unknown)
    )
    flagged_df = flag_quality(prepared_df, region)
    if observation:
        flagged_df = flagged_df.observe(observation, *_flag_counts())
    return flagged_df.filter(~F.col(INVALID_FLAG))


def cleaning_report(
    sales: DataFrame,
    region: BoundingBox = MARKET_BBOX,
    observation: Observation | None = None,
) -> DataFrame:
    """Summarise the effect of :func:`clean_sold` as numbered report lines. Flags are counted before filtering.

    Pass the ``observation`` populated while writing the cleaned sales to avoid rescanning the input.
    """
    columns = data_columns(sales)
    dropped_columns = [name for name in METADATA_COLUMNS if name in columns]
    counts_df = (
        counts_to_df(sales.sparkSession, observation.get)
        if observation
        else flag_quality(sales, region).agg(*_flag_counts())
    )
    metrics = {
        "rows_before_cleaning": F.col("row_count"),
        "rows_after_cleaning": F.col("row_count") - F.col(INVALID_FLAG),
        "columns_before_cleaning": F.lit(len(columns)),
        "columns_after_cleaning": F.lit(
            len({*columns, *QUALITY_FLAGS}) - len(dropped_columns)
        ),
        "columns_dropped": F.lit(", ".join(dropped_columns)),
        **{
            f"{flag}_removed" if flag == INVALID_FLAG else flag: F.col(flag)
            for flag in QUALITY_FLAGS
        },
    }
    return counts_df.select(
        explode_records(
            {
                "line_number": F.lit(line_number),
                "item": F.lit(metric),
                "item_value": value.cast("string"),
            }
            for line_number, (metric, value) in enumerate(metrics.items(), start=1)
        )
    )


def quality_by_file(sales: DataFrame, region: BoundingBox = MARKET_BBOX) -> DataFrame:
    """Count the rows with each quality flag and the rows with a duplicate listing key, per source file."""
    file_counts = flag_quality(sales, region).groupBy("source_file")
    file_counts = file_counts.agg(
        F.count("*").alias("row_count"),
        *(F.count_if(flag).alias(flag.removesuffix("_flag")) for flag in QUALITY_FLAGS),
        F.count_if(F.greatest(*QUALITY_FLAGS)).alias("any_problem"),
        F.count("listing_key").alias("keyed_rows"),
    )
    # Count duplicates as keyed rows minus first occurrences to avoid a join on the listing key.
    first_occurrences = sales.dropna(subset="listing_key").groupBy("listing_key")
    first_occurrences = first_occurrences.agg(
        F.min_by("source_file", "row_id").alias("source_file")
    )
    first_counts_df = first_occurrences.groupBy("source_file").agg(
        F.count("*").alias("first_rows")
    )
    return (
        file_counts.join(first_counts_df, "source_file", "left")
        .withColumn("repeated_key", F.col("keyed_rows") - F.zeroifnull("first_rows"))
        .drop("keyed_rows", "first_rows")
    )


def fill_missing_coordinates(
    sales: DataFrame, region: BoundingBox = MARKET_BBOX
) -> DataFrame:
    """Impute each null coordinate with the median of in-region sales in the same postal code.

    ``latfilled`` and ``lonfilled`` flag the imputed values, matching the convention in revised files.
    """
    imputed_columns = {axis: F.coalesce(axis, f"usual_{axis}") for axis in COORDINATES}
    imputed_flags = {
        f"{axis[:3]}filled": F.isnull(axis) & F.isnotnull(f"usual_{axis}")
        for axis in COORDINATES
    }
    return (
        _with_postal_centre(sales, region)
        .withColumns(imputed_columns | imputed_flags)
        .drop(*_POSTAL_CENTRE_COLUMNS)
    )


def repair_coordinates(
    sales: DataFrame, max_distance_m: float = 25_000, region: BoundingBox = MARKET_BBOX
) -> DataFrame:
    """Fix swapped coordinates and sign errors when the corrected point is in-region and near its postal code's centre.

    ``repair`` is ``swapped``, ``sign`` or null. Points already inside the region are left unchanged.
    """

    def correct_sign(column: str, axis: str) -> Column:
        return (F.abs(column) * F.signum(f"usual_{axis}")).alias(axis)

    def build_candidate(repair_type: str, *source_columns: str) -> Column:
        point = list(map(correct_sign, source_columns, COORDINATES))
        is_near = (
            haversine_distance_m(*point, *map(F.col, _POSTAL_CENTRE_COLUMNS))
            <= max_distance_m
        )
        return F.when(
            region.contains(*point) & is_near,
            F.struct(*point, F.lit(repair_type).alias("repair")),
        )

    best_candidate = F.coalesce(
        build_candidate("sign", *COORDINATES),
        build_candidate("swapped", *reversed(COORDINATES)),
    )
    with_candidate_df = _with_postal_centre(sales, region).withColumn(
        "_best", F.when(~region.contains(), best_candidate)
    )
    repaired_columns = {axis: F.coalesce(f"_best.{axis}", axis) for axis in COORDINATES}
    return with_candidate_df.withColumns(
        {**repaired_columns, "repair": F.col("_best.repair")}
    ).drop("_best", *_POSTAL_CENTRE_COLUMNS)


def _with_postal_centre(sales: DataFrame, region: BoundingBox) -> DataFrame:
    """Add the median coordinates of the in-region sales in each row's postal code."""
    in_region_df = select_typed(
        sales.dropna(subset="postal_code"), "postal_code", *COORDINATES
    ).filter(region.contains())
    centres_df = summarise(
        in_region_df,
        ["postal_code"],
        dict(zip(_POSTAL_CENTRE_COLUMNS, map(median, COORDINATES))),
    )
    return lookup(coerce(sales, COORDINATES), centres_df, ["postal_code"])


def _flag_counts() -> list[Column]:
    return [
        F.count("*").alias("row_count"),
        *(F.count_if(flag).alias(flag) for flag in QUALITY_FLAGS),
    ]


def _with_flags(sales: DataFrame, **rules: Column) -> DataFrame:
    return sales.withColumns(
        {name: null_to_false(rule) for name, rule in rules.items()}
    )
