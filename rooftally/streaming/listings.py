"""Streaming jobs for listing state, district activity and list price alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.functions.numbers import positive_or_null
from rooftally.operators.districts import Districts, assign_district
from rooftally.operators.outliers import QUARTILES, collect_bounds, with_fences
from rooftally.operators.records import (
    add_month,
    coerce,
    filter_property_type,
    select_typed,
)
from rooftally.plans.checkpoints import materialise
from rooftally.plans.joins import lookup
from rooftally.plans.quantiles import describe
from rooftally.schema import COORDINATES, COUNTY, DISTRICT, landed_schema
from rooftally.sources.batches import KeyedTable
from rooftally.streaming.feeds import run_stream

_PRICE_BASE_COLUMNS = ("row_id", "property_type", "list_price")
STATE_SCHEMA = landed_schema(
    *_PRICE_BASE_COLUMNS, "listing_key", "mls_status", "contract_status_change_date"
)
ACTIVITY_SCHEMA = landed_schema(
    *_PRICE_BASE_COLUMNS, "listing_contract_date", *COORDINATES
)
ALERT_SCHEMA = landed_schema(*_PRICE_BASE_COLUMNS, COUNTY)


def listing_states_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table maintained by :func:`track_listings`."""
    return KeyedTable(spark, f"{folder}/listings", ["listing_key"])


def track_listings(
    listings: DataFrame, folder: str, interval: str | None = None
) -> DataFrame:
    """Maintain each listing's current status and its current, lowest and highest list prices.

    The current record is the one with the latest status change, so a late-arriving older record never overwrites it.
    """
    valid_listings = filter_property_type(listings).filter("listing_key IS NOT NULL")
    latest_record = F.max(
        F.struct("contract_status_change_date", "row_id", "mls_status", "list_price")
    )
    states = (
        coerce(valid_listings, ["contract_status_change_date", "list_price"])
        .groupBy("listing_key")
        .agg(
            *(
                latest_record[name].alias(name)
                for name in ("row_id", "mls_status", "list_price")
            ),
            F.count("*").alias("record_count"),
            F.max(positive_or_null("list_price")).alias("highest_list_price"),
            F.min(positive_or_null("list_price")).alias("lowest_list_price"),
        )
    )
    return _run_upsert_stream(
        states, listing_states_table(listings.sparkSession, folder), folder, interval
    )


def district_activity_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table maintained by :func:`count_by_district`."""
    return KeyedTable(spark, f"{folder}/activity", [DISTRICT, "year_month"])


def count_by_district(
    listings: DataFrame, districts: Districts, folder: str, interval: str | None = None
) -> DataFrame:
    """Maintain the listing record count and average list price per district and listing month."""
    with_district = assign_district(
        coerce(filter_property_type(listings), ["list_price"]), districts
    )
    activity = (
        add_month(with_district, "listing_contract_date")
        .groupBy(DISTRICT, "year_month")
        .agg(
            F.count("*").alias("record_count"),
            F.avg(positive_or_null("list_price")).alias("average_list_price"),
        )
    )
    return _run_upsert_stream(
        activity,
        district_activity_table(listings.sparkSession, folder),
        folder,
        interval,
    )


def alert_on_asking_prices(
    listings: DataFrame, sales: DataFrame, folder: str, interval: str | None = None
) -> DataFrame:
    """Append to ``alerts`` each listing priced outside the IQR outlier bounds of its county's closed ``sales``.

    Listings whose county is unknown or has no sales fall back to the market-wide bounds.
    """
    spark = listings.sparkSession
    path = f"{folder}/alerts"
    prices = materialise(
        select_typed(sales, COUNTY, "close_price").dropna(subset="close_price")
    )
    market_bounds = collect_bounds(
        with_fences(describe(prices, ["close_price"], QUARTILES))
    )["close_price"]
    county_bounds = with_fences(
        describe(prices, ["close_price"], QUARTILES, by=[COUNTY])
    ).dropna(subset=COUNTY)

    bound_cols = ("lower_bound", "upper_bound")
    list_prices = select_typed(
        filter_property_type(listings), "row_id", COUNTY, "list_price"
    )
    with_bounds = lookup(
        list_prices, county_bounds.select(COUNTY, *bound_cols), [COUNTY]
    ).withColumns(
        {
            name: F.coalesce(name, F.lit(fallback))
            for name, fallback in zip(bound_cols, market_bounds)
        }
    )
    direction = "CASE WHEN list_price < lower_bound THEN 'low' WHEN list_price > upper_bound THEN 'high' END"
    alerts = with_bounds.withColumn("direction", F.expr(direction)).filter(
        "direction IS NOT NULL"
    )
    run_stream(
        spark,
        alerts.writeStream.format("parquet").option("path", path),
        folder,
        interval,
    )
    return spark.read.schema(alerts.schema).parquet(path)


def _run_upsert_stream(
    agg_df: DataFrame, table: KeyedTable, folder: str, interval: str | None
) -> DataFrame:
    """Run a streaming aggregation, upserting the groups updated by each micro-batch into ``table``."""
    run_stream(
        table.spark,
        agg_df.writeStream.outputMode("update").foreachBatch(table.upsert),
        folder,
        interval,
    )
    return table.current()
