"""Clean a sold dataset and write data quality reports."""

from pyspark.sql import DataFrame, Observation

from rooftally.functions.geo import MARKET_BBOX, BoundingBox
from rooftally.operators.cleaning import clean_sold, cleaning_report
from rooftally.operators.profiling import column_types, missing_summary, null_counts
from rooftally.operators.records import TYPED_COLUMNS
from rooftally.plans.tallies import ObservedCounts
from rooftally.schema import data_columns
from rooftally.sources.datasets import Dataset, Output, open_dataset

CLEANED_DATASET = "sold_cleaned"


def clean_dataset(
    sold: Dataset, output: Output, bbox: BoundingBox = MARKET_BBOX
) -> DataFrame:
    """Write the cleaned dataset and its three reports. Unknown columns are preserved.

    Report counts are collected as observed metrics during the write.
    """
    sales_df = open_dataset(output.spark, sold)
    flag_observation = Observation()
    valid_df = clean_sold(sales_df, bbox, flag_observation)
    observed_nulls = ObservedCounts(valid_df, null_counts(data_columns(valid_df)))
    cleaned_df = output.write_dataset(CLEANED_DATASET, observed_nulls.watched)
    output.tallies[CLEANED_DATASET] = observed_nulls
    # Strings such as "NA" are read back from CSV as null, so CSV null counts must come from the written data.
    null_count_source = cleaned_df if output.file_format == "csv" else observed_nulls
    output.write_reports(
        {
            "cleaning_report": lambda: cleaning_report(
                sales_df, bbox, flag_observation
            ),
            "converted_column_types": lambda: column_types(cleaned_df, TYPED_COLUMNS),
            "missing_summary": lambda: missing_summary(null_count_source),
        }
    )
    return cleaned_df
