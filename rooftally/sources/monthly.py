"""Which months a run covers, which files it loads for them, and whether the counts add up."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.errors import NoExtractsError
from rooftally.functions.dates import (
    format_month_index,
    parse_month_index,
    parse_month_index_column,
)
from rooftally.plans.checkpoints import checkpoint
from rooftally.plans.shapes import explode_records
from rooftally.schema import FEEDS, SOLD
from rooftally.sources.extracts import ExtractSource, MonthlyFile, collect_monthly_files

log = logging.getLogger(__name__)

FIRST_MONTH = "202401"

# The feeds whose latest delivered month caps the window, by rule.
CAP_RULES: Mapping[str, Sequence[str]] = {"none": (), "sold": (SOLD,), "both": FEEDS}


@dataclass(frozen=True)
class MonthlyLoadPlan:
    """The files that a run loads, and the months for which it found none."""

    source: ExtractSource
    start_month: str
    end_month: str
    files: Sequence[MonthlyFile]
    missing: DataFrame

    @property
    def span(self) -> str:
        """The month range as it appears in the names of datasets."""
        return f"{self.start_month}_{self.end_month}"

    def read(self, feed: str) -> DataFrame:
        """All records of a feed's files, of every property type."""
        return self.source.read(feed, self.files)


def plan_load(
    source: ExtractSource,
    as_of: date,
    start_month: str = FIRST_MONTH,
    feeds: Sequence[str] = FEEDS,
    cap_rule: str = "none",
) -> MonthlyLoadPlan:
    """Choose the files of a run.

    Missing months are only logged. An empty window, or a capping feed with no monthly file at all, is an error.
    """
    chosen = checkpoint(source.manifest(feeds).filter("chosen"))
    ends = compute_window_ends(chosen, [as_of], [cap_rule], start_month)
    end_month, problem = ends.select("end_month", "problem").first()
    if problem:
        raise NoExtractsError(
            f"nothing to load from {source.folder} as of {as_of}: {problem}"
        )

    files = [
        file
        for file in collect_monthly_files(chosen)
        if start_month <= file.file_month <= end_month
    ]
    expected = parse_month_index(end_month) - parse_month_index(start_month) + 1
    for feed in feeds:
        found = sum(file.feed == feed for file in files)
        if found < expected:
            log.warning(
                "%d of %d months have no %s file", expected - found, expected, feed
            )
    missing = missing_months(reporting_window(ends), chosen, feeds)
    return MonthlyLoadPlan(source, start_month, end_month, files, missing)


def compute_window_ends(
    manifest: DataFrame,
    as_of_dates: Sequence[date],
    cap_rules: Sequence[str] = tuple(CAP_RULES),
    start_month: str = FIRST_MONTH,
) -> DataFrame:
    """For each as-of date and cap rule, the window's last month, or the ``problem`` that leaves it empty.

    The window ends with the last completed month, or earlier if a capping feed has not delivered that far.
    """
    latest = manifest.agg(
        *(
            F.expr(f"max(IF(feed = '{feed}', file_month, NULL)) AS {feed}")
            for feed in FEEDS
        )
    )

    def cap(rule: str) -> dict[str, Column]:
        absent = (
            F.when(F.isnull(feed), f"the {feed} feed has no monthly file")
            for feed in CAP_RULES[rule]
        )
        return {
            "cap_rule": F.lit(rule),
            "cap": F.array_min(F.array(*CAP_RULES[rule]).cast("array<string>")),
            "problem": F.coalesce(*absent, F.lit(None).cast("string")),
        }

    def completed(as_of: date) -> dict[str, Column]:
        previous = parse_month_index(f"{as_of:%Y%m}") - 1
        return {
            "as_of": F.lit(as_of.isoformat()),
            "completed": format_month_index(F.lit(previous), ""),
        }

    cases = latest.select(explode_records(map(cap, cap_rules))).select(
        "*", explode_records(map(completed, as_of_dates))
    )
    end = F.least("completed", "cap")
    too_early = F.when(
        end < start_month,
        F.format_string(f"the window ends in %s, before {start_month}", end),
    )
    return cases.select(
        "as_of",
        "cap_rule",
        F.lit(start_month).alias("start_month"),
        end.alias("end_month"),
        F.coalesce("problem", too_early).alias("problem"),
    )


def reporting_window(ends: DataFrame) -> DataFrame:
    """One row for every month of each window from :func:`window_ends` that is not empty."""
    every_month = F.sequence(
        parse_month_index_column("start_month"), parse_month_index_column("end_month")
    )
    months = ends.filter("problem IS NULL").withColumn("month", F.explode(every_month))
    return months.select(
        "as_of",
        "cap_rule",
        format_month_index(F.col("month"), "").alias("file_month"),
        "end_month",
    )


def missing_months(
    window: DataFrame, manifest: DataFrame, feeds: Sequence[str] = FEEDS
) -> DataFrame:
    """The months of a window for which a feed delivered no monthly file."""
    expected = window.select(F.explode(F.lit(list(feeds))).alias("feed"), "file_month")
    return expected.join(manifest.filter("chosen"), ["feed", "file_month"], "left_anti")
