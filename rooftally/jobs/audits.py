"""Data quality audits for the source extracts. Findings are written and logged but never fail a run."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.operators.audits import (
    SHARED_FIELDS,
    reconcile_feeds,
    detect_distribution_drift,
)
from rooftally.operators.records import filter_property_type
from rooftally.plans.checkpoints import checkpoint, materialise_as_parquet
from rooftally.plans.concurrency import run_concurrently
from rooftally.plans.shapes import union_by_name
from rooftally.schema import FEEDS, LISTING, SOLD
from rooftally.sources.datasets import Output
from rooftally.sources.extracts import BASE, ExtractSource, collect_monthly_files

log = logging.getLogger(__name__)

_FINDING_COLUMNS = (
    "listing_key",
    "finding",
    "listing.source_file AS listing_file",
    "sold.source_file AS sold_file",
    "differing_fields",
)


def audit_feeds(source: ExtractSource, output: Output) -> DataFrame:
    """Reconcile the Residential records of the two feeds and return the finding for each listing key.

    Writes datasets of conflicts (with both feeds' values), sales without a listing and closed listings without a
    sale. Also reports the number of keys per finding and the number of rows with a null key.
    """
    files = collect_monthly_files(source.manifest().filter("chosen"))
    feed_dfs = {feed: filter_property_type(source.read(feed, files)) for feed in FEEDS}
    findings_df = materialise_as_parquet(
        reconcile_feeds(feed_dfs[LISTING], feed_dfs[SOLD])
    ).frame

    def write_findings(name: str, finding: str, *included_feeds: str) -> None:
        value_exprs = (
            f"{feed}.{field} AS {feed}_{field}"
            for field in SHARED_FIELDS
            for feed in included_feeds
        )
        output.write_dataset(
            name,
            findings_df.filter(F.col("finding") == finding).selectExpr(
                *_FINDING_COLUMNS, *value_exprs
            ),
        )

    null_key_counts = (
        df.selectExpr(f"'{feed}' AS feed", "count_if(listing_key IS NULL) AS rows")
        for feed, df in feed_dfs.items()
    )
    run_concurrently(
        output.spark,
        lambda: write_findings("conflicts", "conflict", LISTING, SOLD),
        lambda: write_findings("sales_without_listing", "sale_without_listing", SOLD),
        lambda: write_findings("closed_without_sale", "closed_without_sale", LISTING),
        lambda: output.write_report(
            "keys_per_finding",
            findings_df.groupBy("finding").count().orderBy("finding"),
        ),
        lambda: output.write_report("rows_without_key", union_by_name(null_key_counts)),
    )
    return findings_df.selectExpr(*_FINDING_COLUMNS)


def audit_drift(source: ExtractSource, output: Output) -> DataFrame:
    """Compare each base file's Residential records with its feed's previous file and warn about each drifted field."""
    base_files = [
        file
        for file in collect_monthly_files(source.manifest())
        if file.variant == BASE
    ]
    drift_df = detect_distribution_drift(
        {feed: filter_property_type(source.read(feed, base_files)) for feed in FEEDS}
    )
    # The report is small: one row per feed, calendar month and field.
    report_df = checkpoint(
        drift_df.coalesce(1).sortWithinPartitions("feed", "file_month", "field")
    )
    output.write_report("delivery_drift", report_df)
    for row in report_df.filter("drifted").collect():
        log.warning(
            "%s file %s: %s has drifted since %s",
            row.feed,
            row.file_month,
            row.field,
            row.previous_month,
        )
    return report_df
