"""Input readers and reporting period constants shared by the named queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rooftally.operators.districts import Districts
from rooftally.operators.features import (
    add_metrics,
    filter_metric_ready,
    filter_summary_eligible,
)
from rooftally.operators.rates import monthly_mean_rates
from rooftally.operators.records import filter_property_type
from rooftally.plans.checkpoints import scratch_folder
from rooftally.schema import SOLD
from rooftally.sources import tables
from rooftally.sources.boundaries import read_boundaries
from rooftally.sources.datasets import Output
from rooftally.sources.extracts import LandedTables
from rooftally.sources.monthly import plan_load
from rooftally.sources.rates import read_rate_series

# Logical run date, fixed so that query results are reproducible.
AS_OF = date(2026, 7, 15)

# Exclusive end date of the analysis period.
PERIOD_END = date(2026, 6, 1)
LAST_MONTH = "202605"

# Train/test split: models are trained on the months before this date and tested on the remaining months.
TRAINING_END = date(2026, 1, 1)
LAST_TRAINING_MONTH = "202512"


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all Residential rows from the base sold files."""
    return filter_property_type(
        tables.read_table(spark, data_dir, tables.SOLD_EXTRACTS)
    )


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all Residential rows from the listing files."""
    return filter_property_type(
        tables.read_table(spark, data_dir, tables.LISTING_EXTRACTS)
    )


def read_period_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read Residential sales from the analysis period's monthly files, preferring revisions over base files."""
    load_plan = plan_load(LandedTables(spark, data_dir), PERIOD_END, feeds=[SOLD])
    return tables.repartition_if_needed(filter_property_type(load_plan.read(SOLD)))


def read_eligible_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows from :func:`read_sales` that are eligible for summaries, with derived metrics."""
    return filter_summary_eligible(add_metrics(read_sales(spark, data_dir)))


def read_metric_ready_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows from :func:`read_sales` that pass the strict metric-ready filter, with derived metrics."""
    return filter_metric_ready(add_metrics(read_sales(spark, data_dir)))


def read_weekly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the weekly mortgage rates."""
    return read_rate_series(spark, tables.table_path(data_dir, tables.MORTGAGE_RATES))


def read_monthly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean mortgage rate for each month."""
    return monthly_mean_rates(read_weekly_rates(spark, data_dir))


def read_districts(spark: SparkSession, data_dir: str) -> Districts:
    """Read the unified school districts from the current boundary layer."""
    return Districts.of(
        read_boundaries(spark, tables.table_path(data_dir, tables.SCHOOL_DISTRICTS))
    )


def output(
    spark: SparkSession, output_dir: str | None, file_format: str = "parquet"
) -> Output:
    """Return a query's output destination, defaulting to a new scratch directory."""
    return Output(spark, output_dir or scratch_folder(spark, "output"), file_format)
