"""Derive metrics and districts for a sold dataset, and summarise its market segments."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.operators import features as metrics
from rooftally.operators import segments as segmenting
from rooftally.operators.districts import (
    Districts,
    assign_district,
    coverage_counts,
    with_district_count,
)
from rooftally.operators.profiling import (
    MISSING_SUMMARY_COLUMNS,
    funnel_counts,
    null_counts,
    null_profile_from_counts,
    with_removal_stats,
)
from rooftally.operators.records import TYPED_COLUMNS, coerce
from rooftally.plans.checkpoints import checkpoint
from rooftally.plans.concurrency import run_concurrently
from rooftally.plans.shapes import PackedRows
from rooftally.plans.tallies import ObservedCounts
from rooftally.sources.boundaries import read_boundaries
from rooftally.sources.datasets import Dataset, Output, open_dataset

FEATURES_DATASET = "sold_features"


def build_features(
    sold: Dataset,
    boundaries_path: str,
    output: Output,
    strict: bool = False,
    first_month: str | None = None,
) -> DataFrame:
    """Write the feature dataset, its segment summaries, a sample and coverage reports.

    By default, all sales are written and seven summaries cover the eligible ones. With ``strict``, only
    metric-ready sales are written and five shorter summaries cover all of them. Report counts are collected as
    observed metrics during the write. Pass the earliest ``file_month`` as ``first_month`` to avoid scanning later
    months when that month has enough rows for the sample.
    """
    packed = PackedRows(
        open_dataset(output.spark, sold), [*TYPED_COLUMNS, "file_month"]
    )
    sales_df = coerce(packed.frame)
    districts = Districts.of(read_boundaries(output.spark, boundaries_path))
    if strict:
        observed_funnel = ObservedCounts(
            sales_df, funnel_counts(metrics.is_metric_ready())
        )
        metrics_df = metrics.add_metrics(
            metrics.filter_metric_ready(observed_funnel.watched)
        )
        segments, sample_columns = (
            segmenting.STRICT_SEGMENTS,
            metrics.STRICT_SAMPLE_COLUMNS,
        )
    else:
        observed_funnel = ObservedCounts(
            metrics.add_metrics(sales_df), funnel_counts(metrics.is_summary_eligible())
        )
        metrics_df = observed_funnel.watched
        segments, sample_columns = segmenting.SEGMENTS, metrics.SAMPLE_COLUMNS
    in_first_month = F.col("file_month") == first_month if first_month else F.lit(False)
    count_exprs = {
        **coverage_counts(),
        **null_counts(metrics.DERIVED_METRICS),
        "first_month_rows": F.count_if(
            in_first_month if strict else in_first_month & metrics.is_summary_eligible()
        ),
    }
    observed_counts = ObservedCounts(
        assign_district(metrics_df, districts), count_exprs
    )
    features_df = output.write_dataset(
        FEATURES_DATASET, packed.unpack(observed_counts.watched)
    )
    output.tallies[FEATURES_DATASET] = observed_counts

    eligible_df = (
        features_df if strict else metrics.filter_summary_eligible(features_df)
    )
    first_month_has_enough_rows = (
        observed_counts.figures()["first_month_rows"] >= metrics.SAMPLE_ROWS
    )
    sample_source_df = (
        eligible_df.filter(in_first_month)
        if first_month_has_enough_rows
        else eligible_df
    )
    reports = {
        "filter_funnel": lambda: with_removal_stats(observed_funnel.row()),
        "metric_sample": lambda: metrics.metric_sample(
            sample_source_df, sample_columns
        ),
        "district_coverage": lambda: with_district_count(
            observed_counts.row(), districts
        ),
        "metric_null_counts": lambda: null_profile_from_counts(
            observed_counts.row(), metrics.DERIVED_METRICS
        ).select(*MISSING_SUMMARY_COLUMNS),
    }
    run_concurrently(
        output.spark,
        partial(write_summaries, eligible_df, segments, output),
        partial(output.write_reports, reports),
    )
    return features_df


def write_summaries(
    features: DataFrame, segments: Mapping[str, segmenting.Segment], output: Output
) -> DataFrame:
    """Write one CSV summary per segmentation, sorted by descending transaction count, and return their union."""
    summaries_df = checkpoint(segmenting.segment_summaries(features, segments))

    def build_summary(name: str) -> DataFrame:
        return segmenting.sort_by_transactions(
            segmenting.select_segment(summaries_df, name, segments[name])
        )

    output.write_reports(
        {f"{name}_summary": partial(build_summary, name) for name in segments}
    )
    return summaries_df
