"""Data profiling and data quality reports for sold records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.operators import cleaning, profiling
from rooftally.operators.features import (
    add_metrics,
    filter_summary_eligible,
    metric_readiness,
)
from rooftally.plans.checkpoints import checkpoint
from rooftally.plans.shapes import union_by_name
from rooftally.queries import inputs
from rooftally.schema import COORDINATES
from rooftally.sources.tables import SOLD_EXTRACTS, read_table


def column_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in the sold feed and report how often it parses as a number or date."""
    return profiling.infer_column_types(read_table(spark, data_dir, SOLD_EXTRACTS))


def property_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of sold records for each raw property type, before any filtering."""
    return profiling.value_share(
        read_table(spark, data_dir, SOLD_EXTRACTS), "property_type"
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the columns of Residential sales by null rate."""
    return profiling.null_profile(inputs.read_sales(spark, data_dir))


def drop_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List columns that are over 90% null and indicate which are core fields to keep."""
    return profiling.drop_recommendations(null_profile(spark, data_dir))


def numeric_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, mean and exact percentiles of nine numeric fields."""
    return profiling.numeric_distribution(inputs.read_sales(spark, data_dir))


def stage_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for the raw sold records and after each stage that changes either count."""
    sales = inputs.read_sales(spark, data_dir)
    stages = {
        "landed": read_table(spark, data_dir, SOLD_EXTRACTS),
        "residential": sales,
        "cleaned": cleaning.clean_sold(sales),
        "summary_eligible": filter_summary_eligible(add_metrics(sales)),
    }
    return union_by_name(
        profiling.table_shape(df).select(F.lit(stage).alias("stage"), "*")
        for stage, df in stages.items()
    )


def metric_readiness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales missing each derived metric and those passing the strict and standard filters."""
    return metric_readiness(add_metrics(inputs.read_sales(spark, data_dir)))


def cleaning_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report row and column changes from cleaning and counts per quality flag. Also write the report as CSV."""
    report = checkpoint(cleaning.cleaning_report(inputs.read_sales(spark, data_dir)))
    inputs.output(spark, output_dir).write_report("cleaning_report", report)
    return report


def cleaned_missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize missing values per column after cleaning."""
    return profiling.missing_summary(
        cleaning.clean_sold(inputs.read_sales(spark, data_dir))
    )


def quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each data quality issue per source file to help identify bad files."""
    return cleaning.quality_by_file(inputs.read_sales(spark, data_dir))


def fill_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's coordinates, imputing missing values from its postal code and flagging them."""
    imputed = cleaning.fill_missing_coordinates(inputs.read_sales(spark, data_dir))
    return imputed.select("row_id", *COORDINATES, "latfilled", "lonfilled")


def repair_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's coordinates, fixing swaps and sign errors when its postal code confirms the fix."""
    return cleaning.repair_coordinates(inputs.read_sales(spark, data_dir)).select(
        "row_id", *COORDINATES, "repair"
    )
