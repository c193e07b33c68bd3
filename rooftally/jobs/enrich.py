"""Enrich the Residential records of both feeds with monthly mean mortgage rates."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.operators.rates import (
    FEED_DATE_COLUMNS,
    PREVIEW_ROWS,
    attach_rates,
    monthly_mean_rates,
    rate_counts,
    rate_preview,
    with_coverage_status,
)
from rooftally.operators.records import filter_property_type
from rooftally.plans.checkpoints import checkpoint
from rooftally.plans.concurrency import run_concurrently
from rooftally.plans.shapes import PackedRows
from rooftally.plans.tallies import ObservedCounts, count_rows
from rooftally.schema import FEEDS
from rooftally.sources.datasets import Output
from rooftally.sources.extracts import ExtractSource
from rooftally.sources.monthly import FIRST_MONTH, MonthlyLoadPlan, plan_load
from rooftally.sources.rates import read_rate_series

log = logging.getLogger(__name__)


def enrich_extracts(
    source: ExtractSource,
    rates_path: str,
    output: Output,
    as_of: date,
    start_month: str = FIRST_MONTH,
    save_datasets: bool = True,
) -> dict[str, DataFrame]:
    """Enrich the months available in both feeds and return the enriched datasets by feed."""
    return enrich_load(
        plan_load(source, as_of, start_month, cap_rule="both"),
        rates_path,
        output,
        save_datasets,
    )


def enrich_load(
    load_plan: MonthlyLoadPlan,
    rates_path: str,
    output: Output,
    save_datasets: bool = True,
) -> dict[str, DataFrame]:
    """Enrich the files in a load plan and report rate coverage. Records without a rate only log a warning."""
    monthly_rates_df = checkpoint(
        monthly_mean_rates(read_rate_series(output.spark, rates_path))
    )
    counts_by_feed, first_month_dfs = {}, {}

    def enrich_feed(feed: str) -> DataFrame:
        packed = PackedRows(
            filter_property_type(load_plan.read(feed)),
            [FEED_DATE_COLUMNS[feed], "file_month"],
        )
        enriched_df = attach_rates(
            packed.frame, monthly_rates_df, FEED_DATE_COLUMNS[feed]
        )
        if not save_datasets:
            counts_by_feed[feed] = count_rows(enriched_df, rate_counts())
            return packed.unpack(enriched_df)
        in_first_month = F.col("file_month") == get_first_month(load_plan, feed)
        observed_counts = ObservedCounts(
            enriched_df,
            {**rate_counts(), "first_month_rows": F.count_if(in_first_month)},
        )
        written_df = output.write_dataset(
            get_dataset_name(load_plan, feed), packed.unpack(observed_counts.watched)
        )
        output.tallies[get_dataset_name(load_plan, feed)] = observed_counts
        counts_by_feed[feed] = count_rows(observed_counts, rate_counts())
        # If the first month has enough rows for the preview, avoid scanning later months.
        if observed_counts.figures()["first_month_rows"] >= PREVIEW_ROWS:
            first_month_dfs[feed] = written_df.filter(in_first_month)
        return written_df

    enriched_dfs = dict(
        zip(
            FEEDS,
            run_concurrently(
                output.spark, *(partial(enrich_feed, feed) for feed in FEEDS)
            ),
        )
    )
    output.write_reports(
        {
            "rate_coverage": lambda: _warn_on_missing_rates(
                checkpoint(with_coverage_status(counts_by_feed))
            ),
            "missing_months": lambda: load_plan.missing.orderBy("feed", "file_month"),
            **{
                f"{feed}_preview": partial(
                    rate_preview, first_month_dfs.get(feed, enriched_dfs[feed]), feed
                )
                for feed in FEEDS
            },
        }
    )
    return enriched_dfs


def get_dataset_name(load_plan: MonthlyLoadPlan, feed: str) -> str:
    """Return the output name of a feed's enriched dataset."""
    return f"{feed}_with_rates_{load_plan.span}"


def get_first_month(load_plan: MonthlyLoadPlan, feed: str) -> str:
    """Return the earliest ``file_month`` that a feed's enriched dataset can contain."""
    return min(
        (file.file_month for file in load_plan.files if file.feed == feed),
        default=load_plan.start_month,
    )


def _warn_on_missing_rates(coverage_df: DataFrame) -> DataFrame:
    for row in coverage_df.filter("null_rate_rows > 0").collect():
        log.warning(
            "%d of %d %s rows have no mortgage rate",
            row.null_rate_rows,
            row.row_count,
            row.feed,
        )
    return coverage_df
