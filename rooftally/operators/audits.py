"""Dataset-level audits: reconciliation between feeds and drift detection between consecutive deliveries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftally.operators.records import select_typed
from rooftally.plans.checkpoints import checkpoint, materialise
from rooftally.plans.joins import lookup
from rooftally.plans.running import OrderedGroups
from rooftally.plans.shapes import union_by_name
from rooftally.schema import COUNTY, LISTING, PROFILED_FIELDS, SOLD

# Fields present in both feeds that should not change when a listing sells.
SHARED_FIELDS = (
    COUNTY,
    "postal_code",
    "property_sub_type",
    "listing_contract_date",
    "original_list_price",
    "living_area",
    "bedrooms_total",
    "bathrooms_total_integer",
)

# The two-sample Kolmogorov-Smirnov coefficient for a significance level of 0.001.
KS_COEFFICIENT = 1.95


def reconcile_feeds(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Return one row per listing key with ``finding``, ``differing_fields`` and the ``listing`` and ``sold`` structs.

    Each feed is deduplicated to the last row of each key's latest file month. Fields are compared only when
    both values are non-null. The feeds are unioned and aggregated rather than joined, so partial aggregation
    reduces skewed keys before the shuffle.
    """
    common_columns = ("file_month", "row_id", "source_file", *SHARED_FIELDS)
    feeds = {
        LISTING: (listings, (*common_columns, "mls_status")),
        SOLD: (sales, common_columns),
    }
    unioned_df = union_by_name(
        select_typed(df.dropna(subset="listing_key"), "listing_key", *columns).select(
            "listing_key", F.struct(*columns).alias(feed)
        )
        for feed, (df, columns) in feeds.items()
    )
    mismatches_sql = ", ".join(
        f"IF(listing.{field} != sold.{field}, '{field}', NULL)"
        for field in SHARED_FIELDS
    )
    finding_sql = """CASE WHEN listing IS NULL THEN 'sale_without_listing'
                      WHEN sold IS NULL THEN IF(listing.mls_status = 'Closed', 'closed_without_sale', 'listing_only')
                      WHEN differing_fields IS NULL THEN 'matched'
                      ELSE 'conflict' END"""
    return (
        unioned_df.groupBy("listing_key")
        .agg(*(F.max(feed).alias(feed) for feed in feeds))
        .withColumn(
            "differing_fields", F.expr(f"nullif(concat_ws(',', {mismatches_sql}), '')")
        )
        .withColumn("finding", F.expr(finding_sql))
    )


def detect_distribution_drift(
    feeds: Mapping[str, DataFrame], coefficient: float = KS_COEFFICIENT
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between consecutive file months for each feed and numeric field.

    ``drifted`` is true if the distance is significant, or if the field is entirely null in exactly one of the two files.
    """

    def unpivot_feed(feed: str, df: DataFrame) -> DataFrame:
        fields = [field for field in PROFILED_FIELDS if field in df.columns]
        unpivoted_df = select_typed(df, "file_month", *fields).unpivot(
            "file_month", fields, "field", "value"
        )
        return unpivoted_df.withColumn("feed", F.lit(feed))

    group_keys = ["feed", "file_month", "field"]
    value_counts_df = checkpoint(
        union_by_name(unpivot_feed(*feed) for feed in feeds.items())
        .groupBy(*group_keys, "value")
        .count()
    )
    month_window = Window.partitionBy("feed", "field").orderBy("file_month")
    lag_lead_columns = {
        "previous_month": F.lag("file_month").over(month_window),
        "previous_value_count": F.lag("value_count").over(month_window),
        "next_month": F.lead("file_month").over(month_window),
    }
    file_stats = materialise(
        value_counts_df.groupBy(*group_keys)
        .agg(F.expr("sum(IF(value IS NULL, 0, count)) AS value_count"))
        .withColumns(lag_lead_columns)
    )

    # Emit each value twice: in the current sample for its own month and the reference sample for the next.
    stack_sql = "stack(2, file_month, count, 0L, next_month, 0L, count) AS (file_month, ours, theirs)"
    samples_df = (
        lookup(value_counts_df.dropna(), file_stats, group_keys)
        .selectExpr("feed", "field", "value", stack_sql)
        .dropna()
    )
    frequencies_df = samples_df.groupBy(*group_keys, "value").agg(
        F.sum("ours").alias("ours"), F.sum("theirs").alias("theirs")
    )
    cumulative_counts = OrderedGroups.of(
        frequencies_df, group_keys, ["value"]
    ).with_totals_before({"ours_below": F.col("ours"), "theirs_below": F.col("theirs")})
    cdf_diff_sql = "abs(try_divide(ours_below + ours, value_count) - try_divide(theirs_below + theirs, previous_value_count))"
    distances_df = (
        lookup(cumulative_counts.rows(), file_stats, group_keys)
        .groupBy(*group_keys)
        .agg(F.expr(f"max({cdf_diff_sql}) AS ks_distance"))
    )

    drifted_sql = f"""IF(ks_distance IS NULL, value_count + previous_value_count > 0,
                     ks_distance > {coefficient}D * sqrt(1 / value_count + 1 / previous_value_count)) AS drifted"""
    results_df = lookup(
        file_stats.frame.dropna(subset="previous_month"), distances_df, group_keys
    )
    return results_df.selectExpr(
        *group_keys,
        "previous_month",
        "value_count",
        "previous_value_count",
        "ks_distance",
        drifted_sql,
    )
