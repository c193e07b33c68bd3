"""Combine the monthly extracts of both feeds into two Residential datasets."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.jobs.reconciliation import reconcile_counts
from rooftally.operators.profiling import load_audit, observe_load_counts
from rooftally.operators.records import filter_property_type
from rooftally.plans.checkpoints import checkpoint
from rooftally.plans.concurrency import run_concurrently
from rooftally.plans.tallies import ObservedCounts
from rooftally.schema import FEEDS
from rooftally.sources.datasets import Output
from rooftally.sources.extracts import ExtractSource
from rooftally.sources.monthly import FIRST_MONTH, plan_load

_COUNT_COLUMNS = ("rows_loaded", "rows_kept")


def combine_extracts(
    source: ExtractSource, output: Output, as_of: date, start_month: str = FIRST_MONTH
) -> dict[str, DataFrame]:
    """Write each feed's raw Residential records through the last month completed by ``as_of``.

    Also reports missing months and per-file row counts, and fails if those counts do not reconcile with the
    loaded and written totals. All counts are observed during the writes. Returns the written datasets by feed.
    """
    load_plan = plan_load(source, as_of, start_month)
    file_names = {
        feed: [file.source_file for file in load_plan.files if file.feed == feed]
        for feed in FEEDS
    }
    input_counts = {
        feed: observe_load_counts(load_plan.read(feed), file_names[feed])
        for feed in FEEDS
    }
    output_counts = {
        feed: ObservedCounts(
            filter_property_type(input_counts[feed].watched),
            {"row_count": F.count("*")},
        )
        for feed in FEEDS
    }

    def write_feed(feed: str) -> DataFrame:
        return output.write_dataset(
            f"combined_{feed}_residential_{load_plan.span}", output_counts[feed].watched
        )

    datasets = run_concurrently(
        output.spark, *(partial(write_feed, feed) for feed in FEEDS)
    )
    audit_df = checkpoint(load_audit(input_counts))
    output.write_reports(
        {
            "load_audit": lambda: audit_df.orderBy(
                "feed", F.asc_nulls_last("source_file")
            ),
            "missing_months": lambda: load_plan.missing.orderBy("feed", "file_month"),
        }
    )
    feed_totals = audit_df.filter("source_file IS NULL").collect()
    audit_counts = {
        (row.feed, column): row[column]
        for row in feed_totals
        for column in _COUNT_COLUMNS
    }
    observed_counts = {
        (feed, column): counts[feed]
        for feed in FEEDS
        for column, counts in zip(_COUNT_COLUMNS, (input_counts, output_counts))
    }
    reconcile_counts(
        output,
        {
            " ".join(key): (
                audit_counts.get(key, 0),
                observed_counts[key].figures()["row_count"],
            )
            for key in observed_counts
        },
    )
    return dict(zip(FEEDS, datasets))
