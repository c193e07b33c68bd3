"""Incrementally match listing records to closed sales as both feeds arrive.

Spark's stream-stream join would keep every record in the state store indefinitely and process all records
for a key in one task. Instead, history is stored in a narrow, self-compacting Parquet table. It is
partitioned by a hash of the join key and sorted by period, so a micro-batch reads only the buckets for its
keys and the periods that its dates can match. Skewed keys are split across tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rooftally.functions.dates import date_to_day_index, elapsed_days
from rooftally.functions.numbers import safe_divide
from rooftally.operators.rates import FEED_DATE_COLUMNS, FEED_PRICE_COLUMNS
from rooftally.operators.records import filter_property_type, select_typed
from rooftally.plans.checkpoints import checkpoint, materialise
from rooftally.plans.joins import block_join, lookup
from rooftally.plans.shapes import union_by_name
from rooftally.schema import FEEDS, LISTING, SOLD, landed_schema
from rooftally.sources.batches import BatchTable, CompactingTable
from rooftally.streaming.feeds import run_stream

MATCH_SCHEMAS = {
    feed: landed_schema(
        "row_id",
        "listing_key",
        "property_type",
        FEED_DATE_COLUMNS[feed],
        FEED_PRICE_COLUMNS[feed],
    )
    for feed in FEEDS
}

MAX_DAYS_TO_CLOSE = 365

# This period length guarantees that a matching sale falls in its listing's period or the next one.
_PERIOD_DAYS = MAX_DAYS_TO_CLOSE + 1

# Changing the bucket count invalidates existing history tables.
_KEY_BUCKETS = 8

_EVENT_SCHEMA = "listing_key string, row_id long, date timestamp_ntz, price double, feed string, period long, bucket int"


def listing_sale_matches_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the table that :func:`match_listings_to_sales` appends to."""
    return BatchTable(spark, f"{folder}/matches")


def match_history_table(spark: SparkSession, folder: str) -> CompactingTable:
    """Return the table of all valid records from both feeds processed by :func:`match_listings_to_sales`."""
    return CompactingTable(
        spark,
        f"{folder}/events",
        StructType.fromDDL(_EVENT_SCHEMA),
        "bucket",
        ["period", "listing_key"],
    )


def match_listings_to_sales(
    listings: DataFrame, sold: DataFrame, folder: str, interval: str | None = None
) -> DataFrame:
    """Join listing records by key to sales that close 0 to 365 days later, appending each pair exactly once."""
    spark = listings.sparkSession
    history = match_history_table(spark, folder)
    matches = listing_sale_matches_table(spark, folder)
    events = union_by_name([_to_events(listings, LISTING), _to_events(sold, SOLD)])

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = checkpoint(batch_df)
        history.add(new_events, batch_id)
        candidates = new_events.withColumn("is_new", F.lit(True))
        if batch_id:
            candidates = candidates.unionByName(
                checkpoint(
                    _find_candidate_events(history.before(batch_id), new_events)
                ).withColumn("is_new", F.lit(False))
            )
        matches.append(_find_new_matches(candidates), batch_id)

    run_stream(spark, events.writeStream.foreachBatch(match_batch), folder, interval)
    return matches.read().drop("batch")


def _to_events(records: DataFrame, feed: str) -> DataFrame:
    typed_df = select_typed(
        filter_property_type(records),
        "listing_key",
        "row_id",
        FEED_DATE_COLUMNS[feed],
        FEED_PRICE_COLUMNS[feed],
    )
    events = typed_df.toDF("listing_key", "row_id", "date", "price").dropna(
        subset=["listing_key", "date"]
    )
    period = F.floor(date_to_day_index("date") / _PERIOD_DAYS)
    bucket = F.pmod(F.hash("listing_key"), _KEY_BUCKETS)
    return events.withColumns({"feed": F.lit(feed), "period": period, "bucket": bucket})


def _find_candidate_events(history: DataFrame, new_events: DataFrame) -> DataFrame:
    """Return historical events that share a key with a new event, pruned to the batch's periods and adjacent ones."""
    distinct_keys = new_events.select("listing_key", "bucket", "period").distinct()
    keys = materialise(
        distinct_keys, buckets=F.collect_set("bucket"), periods=F.collect_set("period")
    )
    scan_periods = {
        period + offset for period in keys.figures["periods"] for offset in (-1, 0, 1)
    }
    pruned_df = history.filter(
        F.col("bucket").isin(list(keys.figures["buckets"]))
        & F.col("period").isin(scan_periods)
    )
    return lookup(pruned_df, keys, ["listing_key"], "left_semi")


def _find_new_matches(events: DataFrame) -> DataFrame:
    """Return the matches in which at least one record is new.

    ``new_listing`` is part of the join key: all sales join to new listings, but only new sales join to
    historical listings, so previously emitted pairs are not duplicated.
    """
    listings = events.filter(F.col("feed") == LISTING).selectExpr(
        "listing_key",
        "is_new AS new_listing",
        "row_id AS listing_row_id",
        "date AS listed",
        "price AS asked",
    )
    sales = events.filter(F.col("feed") == SOLD).selectExpr(
        "listing_key",
        "explode(IF(is_new, array(true, false), array(true))) AS new_listing",
        "row_id AS sold_row_id",
        "date AS closed",
        "price AS paid",
    )
    pairs = block_join(listings, sales, ["listing_key", "new_listing"]).select(
        "listing_row_id",
        "sold_row_id",
        "listing_key",
        elapsed_days("listed", "closed").alias("days_to_close"),
        safe_divide("paid", "asked").alias("price_ratio"),
    )
    return pairs.filter(F.col("days_to_close").between(0, MAX_DAYS_TO_CLOSE))
