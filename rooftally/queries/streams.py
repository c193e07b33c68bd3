"""Streaming jobs backfilled from the landing tables in micro-batches. Each returns its final table.

Rerunning a job with the same ``output_dir`` resumes it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rooftally.operators.records import select_typed
from rooftally.queries import inputs
from rooftally.schema import LISTING, RATE, SOLD
from rooftally.sources.tables import (
    LISTING_EXTRACTS,
    SOLD_EXTRACTS,
    SOLD_REVISIONS,
    table_path,
)
from rooftally.streaming import listings, matching, sales
from rooftally.streaming.feeds import backfill_feed


class _Backfill:
    """Backfill context that stages landing tables in a job's working directory and reads them as streams."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None
    ) -> None:
        self.spark, self.data_dir = spark, data_dir
        self.folder = inputs.output(spark, output_dir).folder

    def feed(self, table: str, schema: StructType) -> DataFrame:
        """Read a landing table as a streaming DataFrame."""
        return backfill_feed(
            self.spark,
            table_path(self.data_dir, table),
            schema,
            f"{self.folder}/staging/{table}",
        )


def stream_enrich_sold(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast incoming sales, add the monthly mortgage rate and quarantine invalid records."""
    backfill = _Backfill(spark, data_dir, output_dir)
    sold_stream = backfill.feed(SOLD_EXTRACTS, sales.SOLD_SCHEMA)
    ingested = sales.ingest_sales(
        sold_stream, inputs.read_monthly_rates(spark, data_dir), backfill.folder
    )
    accepted = ingested.filter(F.col("route") == sales.ACCEPTED)
    return accepted.select(
        "row_id", "listing_key", "year_month", "close_price", "price_per_sqft", RATE
    )


def stream_county_month_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running totals by county and closing month, ignoring duplicates and including late records."""
    backfill = _Backfill(spark, data_dir, output_dir)
    return sales.aggregate_by_county_month(
        backfill.feed(SOLD_EXTRACTS, sales.TOTALS_SCHEMA), backfill.folder
    )


def stream_month_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the Residential sold table up to date as base and revised files arrive in any order."""
    backfill = _Backfill(spark, data_dir, output_dir)
    base, revisions = (
        backfill.feed(table, sales.SOLD_SCHEMA)
        for table in (SOLD_EXTRACTS, SOLD_REVISIONS)
    )
    current = sales.ingest_month_revisions(base, revisions, backfill.folder)
    return select_typed(
        current, "file_month", "source_file", "row_id", "listing_key", "close_price"
    )


def stream_listing_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each listing's current status, price and price range."""
    backfill = _Backfill(spark, data_dir, output_dir)
    return listings.track_listings(
        backfill.feed(LISTING_EXTRACTS, listings.STATE_SCHEMA), backfill.folder
    )


def stream_listing_sale_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match listings to their closed sales as records arrive on both streams."""
    backfill = _Backfill(spark, data_dir, output_dir)
    listing_stream = backfill.feed(LISTING_EXTRACTS, matching.MATCH_SCHEMAS[LISTING])
    sold_stream = backfill.feed(SOLD_EXTRACTS, matching.MATCH_SCHEMAS[SOLD])
    return matching.match_listings_to_sales(
        listing_stream, sold_stream, backfill.folder
    )


def stream_district_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute monthly counts and mean list prices of incoming listing records by unified school district."""
    backfill = _Backfill(spark, data_dir, output_dir)
    listing_stream = backfill.feed(LISTING_EXTRACTS, listings.ACTIVITY_SCHEMA)
    return listings.count_by_district(
        listing_stream, inputs.read_districts(spark, data_dir), backfill.folder
    )


def stream_outlier_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit alerts for incoming listings priced outside the range of their county's closed sales."""
    backfill = _Backfill(spark, data_dir, output_dir)
    listing_stream = backfill.feed(LISTING_EXTRACTS, listings.ALERT_SCHEMA)
    return listings.alert_on_asking_prices(
        listing_stream, inputs.read_sales(spark, data_dir), backfill.folder
    )
