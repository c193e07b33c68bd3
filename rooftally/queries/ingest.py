"""Queries that audit delivered files and ingest them into tables."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.jobs import loading, revisions
from rooftally.operators import deliveries, profiling
from rooftally.operators.records import coerce_with_failure_count, select_typed
from rooftally.plans.checkpoints import checkpoint
from rooftally.queries import inputs
from rooftally.schema import DATE_COLUMNS, FEEDS, NUMBER_COLUMNS, SOLD
from rooftally.sources import monthly, tables
from rooftally.sources.boundaries import measure_geometry
from rooftally.sources.csv_documents import profile_header_drift, read_documents
from rooftally.sources.extracts import (
    BASE,
    FILLED,
    SOLD_BASE,
    LandedTables,
    collect_monthly_files,
    file_names_by_month,
)

log = logging.getLogger(__name__)

WINDOW_DATES = (date(2025, 1, 15), inputs.AS_OF, date(2026, 10, 1))


def extract_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every landed file with its month, variant and whether it would be selected for loading."""
    manifest_df = LandedTables(spark, data_dir).manifest()
    return manifest_df.select(
        "table_name",
        "source_file",
        "feed",
        "variant",
        "file_month",
        "row_count",
        "last_landed_at",
        "chosen",
    )


def reporting_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting months for three as-of dates, under each rule for capping by delivered files."""
    window_ends_df = checkpoint(
        monthly.compute_window_ends(
            LandedTables(spark, data_dir).manifest(), WINDOW_DATES
        )
    )
    for row in window_ends_df.filter("problem IS NOT NULL").collect():
        log.warning("as of %s, cap rule %s: %s", row.as_of, row.cap_rule, row.problem)
    return monthly.reporting_window(window_ends_df)


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completed months for which a feed delivered no file."""
    return monthly.plan_load(LandedTables(spark, data_dir), inputs.AS_OF).missing


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per loaded file and feed, before and after the Residential filter."""
    load_plan = monthly.plan_load(LandedTables(spark, data_dir), inputs.AS_OF)
    return profiling.load_audit({feed: load_plan.read(feed) for feed in FEEDS})


def load_csv_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw CSV extracts into one typed table, handling header drift between files."""
    csv_dir = tables.table_path(data_dir, tables.SOLD_CSV_FILES)
    string_columns = (
        "listing_key",
        "property_type",
        "postal_code",
        "list_office_name",
        "public_remarks",
    )
    loaded_df = loading.load_csv_files(csv_dir, inputs.output(spark, output_dir))
    return loaded_df.select(
        "file_id",
        *string_columns,
        "close_date",
        "close_price",
        "list_price",
        "latitude"
    )


def export_under_source_headers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export raw Residential records with their source headers, then read them back as one row per cell."""
    csv_dir = tables.table_path(data_dir, tables.SOLD_CSV_FILES)
    exported_df = loading.export_csv_files(csv_dir, inputs.output(spark, output_dir))
    records_df = exported_df.select(
        F.map_from_arrays(F.lit(exported_df.columns), F.array("*")).alias("cells")
    )
    return records_df.selectExpr(
        "cells['ListingKey'] AS listing_key",
        "explode(cells) AS (header_name, cell_text)",
    )


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report columns added, removed or reordered between the raw CSV extracts."""
    return profile_header_drift(
        read_documents(spark, tables.table_path(data_dir, tables.SOLD_CSV_FILES))
    )


def load_boundary_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the GeoJSON editions into a feature table and return each feature's size and extent."""
    geojson_path = tables.table_path(data_dir, tables.BOUNDARY_FILES)
    return measure_geometry(
        loading.load_boundaries(geojson_path, inputs.output(spark, output_dir))
    )


def export_dataset_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the Residential sales as CSV and read them back as the next stage would."""
    exported_df = inputs.output(spark, output_dir, "csv").write_dataset(
        "sold_residential", inputs.read_sales(spark, data_dir)
    )
    address_columns = ("postal_code", "unparsed_address")
    return exported_df.select(
        "row_id",
        "listing_key",
        "property_type",
        *address_columns,
        "list_office_name",
        "close_price",
        "public_remarks"
    )


def coerce_sold_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each sold record's date and numeric fields and count its parse failures."""
    sold_df = tables.read_table(spark, data_dir, tables.SOLD_EXTRACTS)
    return coerce_with_failure_count(
        sold_df.select("row_id", *DATE_COLUMNS, *NUMBER_COLUMNS)
    )


def revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each revised file against its base file to find added, removed, repriced or relocated sales."""
    source = LandedTables(spark, data_dir)
    files = collect_monthly_files(source.manifest([SOLD]))
    revised_months = (
        file_names_by_month(files, BASE).keys()
        & file_names_by_month(files, FILLED).keys()
    )
    base_files, revised_files = (
        [f for f in files if f.variant == variant and f.file_month in revised_months]
        for variant in (BASE, FILLED)
    )
    return deliveries.revision_changes(
        source.read(SOLD, base_files), source.read(SOLD, revised_files)
    )


def reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag, in monthly base files, between a sale's closing month and its first appearance."""
    return deliveries.reporting_lag(
        inputs.read_sales(spark, data_dir).withColumn("file_month", SOLD_BASE.month())
    )


def apply_month_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sold files by month, overwrite the revised months, and report each month's resulting contents."""
    return revisions.apply_month_revisions(
        LandedTables(spark, data_dir), inputs.output(spark, output_dir)
    )


def upsert_latest_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the base and revised deliveries into a table with one current record per listing."""
    output = inputs.output(spark, output_dir)
    for table_name, is_revision in (
        (tables.SOLD_EXTRACTS, False),
        (tables.SOLD_REVISIONS, True),
    ):
        revisions.upsert_sales_batch(
            tables.read_table(spark, data_dir, table_name),
            table_name,
            output,
            is_revision,
        )
    current_df = revisions.get_latest_sales_table(output).current()
    return select_typed(
        current_df, "listing_key", "source_file", "row_id", "close_date", "close_price"
    )
