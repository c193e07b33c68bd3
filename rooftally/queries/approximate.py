"""Sketch-based approximations of the exact summaries, for use when multiple scans are too expensive."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.jobs.outliers import screen_approximately
from rooftally.operators import sketches
from rooftally.queries import inputs
from rooftally.schema import COUNTY


def approx_numeric_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of nine numeric fields with a relative rank error of at most 0.001."""
    return sketches.approx_numeric_distribution(inputs.read_sales(spark, data_dir))


def approx_segment_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise sales by county and by listing office using approximate medians."""
    keys = {"county": COUNTY, "list_office": "list_office_name"}
    return sketches.approx_segment_medians(
        inputs.read_eligible_sales(spark, data_dir), keys
    )


def approx_outlier_screen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sales with outlier flags based on approximate quartiles, and return the IQR fences used."""
    fences_df = screen_approximately(
        inputs.read_sales(spark, data_dir), inputs.output(spark, output_dir)
    )
    return fences_df.drop("iqr", "outlier_percent")


def approx_distinct_participants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct listings, offices and agents per county and period from persisted monthly sketches."""
    sketches_df = sketches.participant_sketches(inputs.read_listings(spark, data_dir))
    stored_df = inputs.output(spark, output_dir).write_dataset(
        "participant_sketches", sketches_df
    )
    return sketches.distinct_participants(stored_df)
