"""Mortgage rate enrichment: monthly means, as-of joins and coverage checks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.functions.dates import date_to_month_index, year_month
from rooftally.operators.records import add_month, coerce, first_records, select_typed
from rooftally.plans.checkpoints import materialise
from rooftally.plans.joins import lookup
from rooftally.plans.shapes import union_by_name, with_columns_once
from rooftally.plans.tallies import CountExprs, count_rows
from rooftally.schema import LISTING, RATE, SOLD

# For each feed, the date column that determines a record's month, and the corresponding price column.
FEED_DATE_COLUMNS = {SOLD: "close_date", LISTING: "listing_contract_date"}
FEED_PRICE_COLUMNS = {SOLD: "close_price", LISTING: "list_price"}

LOAN_MONTHS = 360
PREVIEW_ROWS = 5


def monthly_mean_rates(rate_series: DataFrame) -> DataFrame:
    """Compute the unweighted mean rate for each calendar month present in the series."""
    by_month = rate_series.dropna(subset="date").groupBy(
        year_month("date").alias("year_month")
    )
    return by_month.agg(
        F.count("rate").alias("observations"), F.avg("rate").alias(RATE)
    )


def attach_rates(
    records: DataFrame, monthly_rates: DataFrame, date_column: str
) -> DataFrame:
    """Add ``year_month`` and that month's mean rate. Missing rates are not filled from other months."""
    return join_monthly_rate(add_month(records, date_column), monthly_rates)


def join_monthly_rate(records: DataFrame, monthly_rates: DataFrame) -> DataFrame:
    """Left join the monthly mean rate on ``year_month``, preserving the row count."""
    records = records.drop(RATE)
    # One row per calendar month, so the broadcast stays small regardless of the number of observations.
    joined = records.join(
        F.broadcast(monthly_rates.select("year_month", RATE)), "year_month", "left"
    )
    return joined.select(*records.columns, RATE)


def rate_counts() -> CountExprs:
    """Return aggregate expressions counting total rows, null rates and null months in a rate-enriched feed."""
    null_checks = {"null_rate_rows": RATE, "undated_rows": "year_month"}
    return {
        "row_count": F.count("*"),
        **{name: F.count_if(F.isnull(column)) for name, column in null_checks.items()},
    }


def rate_coverage(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count null rates in each rate-enriched feed. The status is ``passed`` only if no feed has any."""
    return with_coverage_status(
        {feed: count_rows(records, rate_counts()) for feed, records in feeds.items()}
    )


def with_coverage_status(counts: Mapping[str, DataFrame]) -> DataFrame:
    """Build the :func:`rate_coverage` report from each feed's row of :func:`rate_counts`."""
    feed_counts = union_by_name(
        counts_df.select(F.lit(feed).alias("feed"), "*")
        for feed, counts_df in counts.items()
    )
    summary = feed_counts.selectExpr(
        "collect_list(struct(*)) AS feeds", "sum(null_rate_rows) AS gaps"
    )
    return summary.selectExpr(
        "inline(sort_array(feeds, false))",
        "IF(gaps = 0, 'passed', 'warning') AS verdict",
    )


def rate_preview(records: DataFrame, feed: str, count: int = PREVIEW_ROWS) -> DataFrame:
    """Return the date, month, price and rate of a feed's first records, for spot-checking the join."""
    return select_typed(
        first_records(records, count),
        FEED_DATE_COLUMNS[feed],
        "year_month",
        FEED_PRICE_COLUMNS[feed],
        RATE,
    )


def rate_at_contract(sales: DataFrame, rate_series: DataFrame) -> DataFrame:
    """Add the latest rate as of the purchase contract date and the resulting monthly payment.

    The as-of join is an equi-join on month followed by a filter over that month's few observations,
    which avoids sorting or shuffling the sales.
    """
    candidates = materialise(
        _asof_candidates_by_month(rate_series), last_month=F.max("_month")
    )
    month_key = F.least(
        date_to_month_index("purchase_contract_date"),
        F.lit(candidates.figures["last_month"]),
    )
    keyed_sales = coerce(sales, ["purchase_contract_date", "close_price"]).withColumn(
        "_month", month_key
    )
    latest_observation = F.expr(
        "array_max(filter(_observations, seen -> seen.date <= purchase_contract_date))"
    )
    joined = with_columns_once(
        lookup(keyed_sales, candidates, ["_month"]), {"_latest": latest_observation}
    )

    price = F.col("close_price")
    monthly_rate = F.col("_latest.rate") / 1200
    annuity_denominator = -F.expm1(F.log1p(monthly_rate) * -LOAN_MONTHS)
    return joined.withColumns(
        {
            "rate_date": F.col("_latest.date"),
            "contract_rate": F.col("_latest.rate"),
            "monthly_payment": F.when(
                (price > 0) & (monthly_rate > 0),
                price * monthly_rate / annuity_denominator,
            ),
        }
    ).drop("_month", "_observations", "_latest")


def _asof_candidates_by_month(rate_series: DataFrame) -> DataFrame:
    """Return the as-of join candidates for each month, from the first observed month to one past the last."""
    daily_rates = rate_series.dropna().groupBy("date").agg(F.avg("rate").alias("rate"))
    observations = daily_rates.select(
        date_to_month_index("date").alias("_month"),
        F.struct("date", "rate").alias("seen"),
    )
    latest_per_month = observations.groupBy("_month").agg(F.max("seen").alias("seen"))
    # The array stays small: one entry per calendar month, regardless of the number of observations.
    sorted_months = latest_per_month.selectExpr(
        "sort_array(collect_list(struct(_month, seen))) AS months"
    )
    intervals = sorted_months.selectExpr(
        "inline(arrays_zip(months, slice(months._month, 2, size(months)))) AS (last, until)"
    )
    forward_filled = intervals.selectExpr(
        "explode(sequence(last._month + 1, coalesce(until, last._month + 1)))",
        "last.seen",
    )
    return (
        observations.union(forward_filled)
        .groupBy("_month")
        .agg(F.collect_list("seen").alias("_observations"))
    )
