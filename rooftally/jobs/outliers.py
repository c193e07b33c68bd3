"""Flag invalid values and outliers in a sold dataset, and write the analysis dataset without them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.operators import outliers
from rooftally.operators.cleaning import VALIDATED_FIELDS
from rooftally.operators.records import coerce, select_typed
from rooftally.operators.sketches import approx_fences
from rooftally.plans.checkpoints import checkpoint, materialise
from rooftally.plans.concurrency import run_concurrently
from rooftally.plans.tallies import ObservedCounts
from rooftally.schema import DERIVED_NUMBER_COLUMNS, KEY_FIELDS
from rooftally.sources.datasets import Dataset, Output, open_dataset

FLAGGED_DATASET = "sold_flagged"
ANALYSIS_DATASET = "sold_analysis"


def screen_dataset(
    sold: Dataset, output: Output, k: float = outliers.IQR_MULTIPLIER
) -> dict[str, DataFrame]:
    """Write the flagged and analysis datasets plus three reports, and return the datasets by name."""
    sales_df = open_dataset(output.spark, sold)
    # Filtering depends only on these columns, so they are enough to compute the medians before and after it.
    filter_inputs = materialise(select_typed(sales_df, *KEY_FIELDS, *VALIDATED_FIELDS))
    fences_df = outliers.fences_and_percentiles(
        filter_inputs.derive(filter_inputs.frame.select(*KEY_FIELDS)), k
    )
    bounds = outliers.collect_bounds(fences_df)
    with_flags_df = outliers.flag_for_removal(
        coerce(sales_df, DERIVED_NUMBER_COLUMNS), bounds
    )
    row_count_metric = {"row_count": F.count("*")}
    flagged_counts = ObservedCounts(
        with_flags_df,
        {
            **row_count_metric,
            **outliers.outlier_counts(bounds),
            **outliers.removal_counts(),
        },
    )
    flagged_df = output.write_dataset(FLAGGED_DATASET, flagged_counts.watched)

    analysis_counts = ObservedCounts(
        outliers.filter_analysis_rows(flagged_df), row_count_metric
    )
    analysis_values = filter_inputs.derive(
        outliers.filter_analysis_rows(
            outliers.flag_for_removal(filter_inputs.frame, bounds)
        )
    )
    reports = {
        "iqr_report": lambda: outliers.with_outlier_counts(
            fences_df, flagged_counts.row()
        ),
        "median_shift": lambda: outliers.median_shift(fences_df, analysis_values),
        "row_comparison": lambda: flagged_counts.row().select(
            *outliers.removal_counts()
        ),
    }
    analysis_df, _ = run_concurrently(
        output.spark,
        lambda: output.write_dataset(ANALYSIS_DATASET, analysis_counts.watched),
        lambda: output.write_reports(reports),
    )
    output.tallies.update(
        {FLAGGED_DATASET: flagged_counts, ANALYSIS_DATASET: analysis_counts}
    )
    return {FLAGGED_DATASET: flagged_df, ANALYSIS_DATASET: analysis_df}


def screen_approximately(
    sold: Dataset, output: Output, k: float = outliers.IQR_MULTIPLIER
) -> DataFrame:
    """Write the flagged dataset using approximate quartiles, and return the IQR fences with exact outlier counts."""
    sales_df = open_dataset(output.spark, sold)
    # Quantile sketches depend on merge order, so checkpoint the fences before using them.
    fences_df = checkpoint(approx_fences(sales_df, k=k))
    bounds = outliers.collect_bounds(fences_df)
    flagged_counts = ObservedCounts(
        outliers.flag_for_removal(sales_df, bounds), outliers.outlier_counts(bounds)
    )
    output.write_dataset(FLAGGED_DATASET, flagged_counts.watched)
    report_df = checkpoint(
        outliers.with_outlier_counts(fences_df, flagged_counts.row())
    )
    output.write_report("iqr_report", report_df)
    return report_df
