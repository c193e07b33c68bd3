"""Outlier detection for Residential sales, and market summaries that exclude outliers."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.operators import outliers
from rooftally.operators.market import market_rollup
from rooftally.queries import inputs


def iqr_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quartiles, IQR fences, percentiles and outlier counts for price, living area and days on market."""
    return outliers.iqr_report(inputs.read_sales(spark, data_dir))


def outlier_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts and medians before and after removing invalid records and outliers."""
    sales_df = inputs.read_sales(spark, data_dir)
    return outliers.outlier_impact(
        outliers.flag_for_removal(
            sales_df, outliers.collect_bounds(outliers.iqr_fences(sales_df))
        )
    )


def local_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers using per-county IQR fences, since global fences misclassify values in local markets."""
    return outliers.find_group_outliers(inputs.read_sales(spark, data_dir))


def iterative_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim outliers until convergence and return the iteration, if any, in which each sale was removed."""
    return outliers.trim_outliers_iteratively(
        inputs.read_sales(spark, data_dir)
    ).select("row_id", "removed_in_round", "kept")


def market_rollup_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales at the market, county and city levels, excluding outliers."""
    return market_rollup(outliers.remove_outliers(inputs.read_sales(spark, data_dir)))
