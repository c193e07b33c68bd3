"""Approximate summaries from mergeable sketches: a single scan, no materialisation and a known error."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.operators.outliers import IQR_MULTIPLIER, QUARTILES, with_fences
from rooftally.operators.records import add_month, select_typed
from rooftally.operators.segments import MEASURE_SOURCE_COLUMNS
from rooftally.plans.shapes import literal_rows, explode_records, union_by_name
from rooftally.schema import COUNTY, KEY_FIELDS, PROFILED_FIELDS

# Maps each participant type to the column used for its distinct count.
PARTICIPANTS = {
    "listings": "listing_key",
    "offices": "list_office_name",
    "agents": "list_agent_full_name",
}

# 2^14 registers give a standard error of 0.8% on distinct counts.
_HLL_LOG_REGISTERS = 14

# Number of shards per field in the first stage of the quantile aggregation.
_SHARDS = 256


def approx_numeric_distribution(
    records: DataFrame,
    fields: Sequence[str] = PROFILED_FIELDS,
    rank_error: float = 0.001,
) -> DataFrame:
    """Return each field's exact count and range, and its percentiles within a relative ``rank_error``."""
    percentiles = {f"p{pct:02d}": pct / 100 for pct in (1, 5, 25, 50, 75, 95, 99)}
    return _sketch_fields(records, fields, percentiles, rank_error)


def approx_fences(
    sales: DataFrame,
    fields: Sequence[str] = KEY_FIELDS,
    k: float = IQR_MULTIPLIER,
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute each field's outlier fences from quartiles estimated within a relative ``rank_error``."""
    return with_fences(
        _sketch_fields(sales, fields, QUARTILES, rank_error).drop(
            "min_value", "max_value"
        ),
        k,
    )


def approx_segment_medians(
    features: DataFrame, keys: Mapping[str, str], rank_error: float = 0.002
) -> DataFrame:
    """Return exact volume and mean price, plus four approximate medians, for each single-column segmentation."""
    segments = explode_records(
        {"segment": F.lit(name), "segment_key": F.col(key)}
        for name, key in keys.items()
    )
    medians = (
        "median_close_price",
        "median_price_ratio",
        "median_ppsf",
        "median_days_on_market",
    )
    return (
        features.select("*", segments)
        .groupBy("segment", "segment_key")
        .agg(
            F.count("listing_key").alias("transactions"),
            F.avg("close_price").alias("average_close_price"),
            *(
                F.percentile_approx(
                    MEASURE_SOURCE_COLUMNS[name], 0.5, round(2 / rank_error)
                ).alias(name)
                for name in medians
            ),
        )
    )


def participant_sketches(listings: DataFrame) -> DataFrame:
    """Return the record count and a HyperLogLog sketch per participant type, by county and listing month."""
    dated_listings = add_month(listings, "listing_contract_date").dropna(
        subset="listing_contract_date"
    )
    # The sketch ignores empty strings, which are valid values here; the prefix ensures they are counted.
    sketches = (
        F.hll_sketch_agg(F.concat(F.lit(":"), column), _HLL_LOG_REGISTERS).alias(name)
        for name, column in PARTICIPANTS.items()
    )
    return dated_listings.groupBy(COUNTY, "year_month").agg(
        F.count("*").alias("record_count"), *sketches
    )


def distinct_participants(sketches: DataFrame) -> DataFrame:
    """Merge the monthly sketches to estimate distinct participants per county by month, by year and overall."""
    sketches_by_span = sketches.selectExpr(
        "*", "explode(array(year_month, left(year_month, 4), 'all')) AS time_span"
    )
    return sketches_by_span.groupBy(COUNTY, "time_span").agg(
        F.sum("record_count").alias("record_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"distinct_{name}")
            for name in PARTICIPANTS
        ),
    )


def _sketch_fields(
    records: DataFrame,
    fields: Sequence[str],
    quantiles: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Return one row per field with its exact count and range and its approximate quantiles.

    A single global sketch would make one task merge the sketches of all input tasks. Instead, each input
    shard is sketched and reduced to evenly spaced quantiles, which serve as a weighted sample of its values.
    Each of the two steps may shift a rank by a quarter of the allowed error.
    """
    num_points = round(2 / rank_error)
    probabilities_sql = ", ".join(
        f"{(i + 0.5) / num_points}D" for i in range(num_points)
    )
    unpivoted = select_typed(records, *fields).unpivot(
        [], list(fields), "field", "value"
    )
    shard_stats = unpivoted.groupBy("field", F.spark_partition_id() % _SHARDS).agg(
        F.count("value").alias("count"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        F.expr(
            f"approx_percentile(value, array({probabilities_sql}), {2 * num_points}) AS points"
        ),
    )
    defaults = literal_rows(
        records.sparkSession, ({"field": field, "count": 0} for field in fields)
    )
    weighted = union_by_name([shard_stats, defaults]).select(
        "*", F.posexplode_outer("points").alias("place", "point")
    )
    estimates = F.percentile("point", list(quantiles.values()), F.col("count"))
    return weighted.groupBy("field").agg(
        F.expr("sum(IF(place > 0, 0, count)) AS value_count"),
        F.min("lowest").alias("min_value"),
        F.max("highest").alias("max_value"),
        *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
    )
