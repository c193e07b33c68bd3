"""Measure how revised files and late-arriving records change a month's data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftally.functions.dates import (
    format_month_index,
    date_to_month_index,
    parse_month_index_column,
)
from rooftally.functions.numbers import percent
from rooftally.operators.records import select_typed
from rooftally.plans.shapes import union_by_name

COMPARED_FIELDS = ("close_price", "latitude", "longitude")

_SIDES = ("old", "new")


def revision_changes(base: DataFrame, revised: DataFrame) -> DataFrame:
    """Return the listings that were ``added``, ``removed`` or ``changed`` in price or location, by file month.

    Duplicate keys within a file are resolved by keeping the last row.
    """
    keys = ["file_month", "listing_key"]
    combined = union_by_name(
        select_typed(
            records.dropna(subset=keys), *keys, "row_id", *COMPARED_FIELDS
        ).withColumnRenamed("row_id", f"{side}_row")
        for side, records in zip(_SIDES, (base, revised))
    )
    latest_values: dict[str, Column] = {
        f"{side}_{field}": F.max_by(field, f"{side}_row")
        for field in COMPARED_FIELDS
        for side in _SIDES
    }
    comparison = combined.groupBy(*keys).agg(
        *(F.count(f"{side}_row").alias(f"{side}_rows") for side in _SIDES),
        *(value.alias(name) for name, value in latest_values.items()),
    )
    is_unchanged = " AND ".join(
        f"old_{field} <=> new_{field}" for field in COMPARED_FIELDS
    )
    change_type = f"""CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed'
                      WHEN NOT ({is_unchanged}) THEN 'changed' END"""
    return comparison.select(
        *keys, F.expr(change_type).alias("change_type"), *latest_values
    ).dropna(subset="change_type")


def reporting_lag(sales: DataFrame) -> DataFrame:
    """Count sales by closing month and the number of months until they were first reported.

    ``reported_percent`` is the cumulative share of the month's sales, which shows how much the latest
    months' figures are still likely to change. A sale is identified by its listing key and closing month.
    """
    reports = select_typed(sales, "listing_key", "file_month", "close_date").dropna()
    first_reports = reports.groupBy(
        "listing_key", date_to_month_index("close_date").alias("closed")
    ).agg(F.min(parse_month_index_column("file_month")).alias("reported"))
    lag_counts = first_reports.groupBy(
        "closed", F.expr("reported - closed AS lag_months")
    ).count()
    month_window = Window.partitionBy("closed")
    cumulative_count = F.sum("count").over(month_window.orderBy("lag_months"))
    return lag_counts.select(
        format_month_index(F.col("closed")).alias("year_month"),
        "lag_months",
        F.col("count").alias("sale_count"),
        percent(cumulative_count, F.sum("count").over(month_window)).alias(
            "reported_percent"
        ),
    )
