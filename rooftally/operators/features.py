"""Price and timeline metrics for sales, and the strict and standard eligibility rules for summaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.dates import elapsed_days, year_month
from rooftally.functions.numbers import safe_divide
from rooftally.operators.records import coerce, first_records
from rooftally.schema import DISTRICT

# Each ratio divides the close price by another column.
RATIO_DENOMINATORS = {
    "price_ratio": "list_price",
    "close_to_original_list_ratio": "original_list_price",
    "price_per_sqft": "living_area",
}
DURATIONS = {
    "listing_to_contract_days": ("listing_contract_date", "purchase_contract_date"),
    "contract_to_close_days": ("purchase_contract_date", "close_date"),
}
DERIVED_METRICS = (*RATIO_DENOMINATORS, *DURATIONS)

_AMOUNT_COLUMNS = ("close_price", *RATIO_DENOMINATORS.values())
_DATE_COLUMNS = ("close_date", "purchase_contract_date", "listing_contract_date")

SAMPLE_ROWS = 10
STRICT_SAMPLE_COLUMNS = (
    *_AMOUNT_COLUMNS,
    *RATIO_DENOMINATORS,
    "days_on_market",
    "yr_mo",
    *DURATIONS,
    DISTRICT,
)
SAMPLE_COLUMNS = (
    "listing_key",
    "property_type",
    "property_sub_type",
    "county_or_parish",
    *_DATE_COLUMNS,
    *STRICT_SAMPLE_COLUMNS,
)


def add_price_metrics(sales: DataFrame) -> DataFrame:
    """Add the ratios of close price to list price, original list price and living area."""
    ratios = {
        name: safe_divide("close_price", denominator)
        for name, denominator in RATIO_DENOMINATORS.items()
    }
    return coerce(sales, _AMOUNT_COLUMNS).withColumns(ratios)


def add_timeline_metrics(sales: DataFrame) -> DataFrame:
    """Add the closing month and the listing-to-contract and contract-to-close days, which may be negative."""
    durations = {
        name: elapsed_days(*date_columns) for name, date_columns in DURATIONS.items()
    }
    return coerce(sales, [*_DATE_COLUMNS, "days_on_market"]).withColumns(
        {"yr_mo": year_month("close_date")} | durations
    )


def add_metrics(sales: DataFrame) -> DataFrame:
    """Add the price and timeline metrics without dropping any rows."""
    return add_timeline_metrics(
        add_price_metrics(
            coerce(sales, [*_AMOUNT_COLUMNS, *_DATE_COLUMNS, "days_on_market"])
        )
    )


def is_metric_ready() -> Column:
    """Return the strict predicate: all three prices and the area are positive, and days on market is non-negative."""
    return F.expr(
        " AND ".join(
            [*(f"{amount} > 0" for amount in _AMOUNT_COLUMNS), "days_on_market >= 0"]
        )
    )


def is_summary_eligible() -> Column:
    """Return the standard predicate: all ratios are non-null and all day counts are non-null and non-negative.

    Unlike the strict rule, it accepts a close price of zero or less and rejects out-of-order dates.
    """
    not_null = (f"{name} IS NOT NULL" for name in RATIO_DENOMINATORS)
    non_negative = (f"{name} >= 0" for name in ("days_on_market", *DURATIONS))
    return F.expr(" AND ".join([*not_null, *non_negative]))


def filter_metric_ready(sales: DataFrame) -> DataFrame:
    """Keep the sales that pass :func:`is_metric_ready`."""
    return coerce(sales, [*_AMOUNT_COLUMNS, "days_on_market"]).filter(is_metric_ready())


def filter_summary_eligible(features: DataFrame) -> DataFrame:
    """Keep the sales that pass :func:`is_summary_eligible`. The input must already have the metric columns."""
    return features.filter(is_summary_eligible())


def metric_readiness(features: DataFrame) -> DataFrame:
    """Return one row with each metric's null count and the number of sales passing each rule and both."""
    return features.agg(
        F.count("*").alias("row_count"),
        *(
            F.count_if(F.isnull(metric)).alias(f"null_{metric}")
            for metric in DERIVED_METRICS
        ),
        F.count_if(is_metric_ready()).alias("strict_rows"),
        F.count_if(is_summary_eligible()).alias("eligible_rows"),
        F.count_if(is_metric_ready() & is_summary_eligible()).alias("both_rows"),
    )


def metric_sample(
    features: DataFrame,
    columns: Sequence[str] = SAMPLE_COLUMNS,
    count: int = SAMPLE_ROWS,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Return the first ``count`` sales with their input and metric columns, for manual spot checks."""
    return first_records(features, count, order_by).select(*columns)
