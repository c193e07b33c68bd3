"""Change history queries for listings, properties, deliveries and published metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.jobs.audits import audit_drift, audit_feeds
from rooftally.jobs.history import (
    read_listing_history,
    upsert_listing_batch,
    backfill_monthly_metrics,
)
from rooftally.operators import history
from rooftally.operators.restatements import RunSchedule
from rooftally.queries import inputs
from rooftally.sources import tables
from rooftally.sources.extracts import LandedTables
from rooftally.sources.monthly import FIRST_MONTH

# The initial load of the listing history uses records that landed before this date.
HISTORY_BUILD_DATE = date(2026, 1, 1)


def build_listing_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each listing's status and price history from an initial load, then upsert later deliveries."""
    output = inputs.output(spark, output_dir)
    listings_df = tables.read_table(spark, data_dir, tables.LISTING_EXTRACTS)
    is_initial_load = F.col("landed_at") < HISTORY_BUILD_DATE
    upsert_listing_batch(listings_df.filter(is_initial_load), "earlier", output)
    upsert_listing_batch(listings_df.filter(~is_initial_load), "later", output)
    return read_listing_history(output)


def relisting_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each property's listings into selling attempts that span withdrawals and relistings."""
    return history.relisting_spells(
        inputs.read_listings(spark, data_dir), inputs.read_sales(spark, data_dir)
    )


def replay_monthly_figures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill point-in-time county metrics for each past monthly run, alongside the previous run's values."""
    schedule = RunSchedule(FIRST_MONTH, f"{inputs.AS_OF:%Y%m}", inputs.AS_OF.day)
    return backfill_monthly_metrics(
        LandedTables(spark, data_dir), inputs.output(spark, output_dir), schedule
    )


def reconcile_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report sales without a listing, closed listings without a sale, and field mismatches between the feeds."""
    return audit_feeds(LandedTables(spark, data_dir), inputs.output(spark, output_dir))


def check_delivery_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check each monthly file's numeric fields for distribution drift against the previous delivery."""
    return audit_drift(LandedTables(spark, data_dir), inputs.output(spark, output_dir))
