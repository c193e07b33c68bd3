"""Queries for price, mortgage rate and supply trends."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.operators import market, profiling, rates, supply
from rooftally.queries import inputs
from rooftally.schema import LISTING, SOLD
from rooftally.sources.monthly import FIRST_MONTH


def county_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median close price of all Residential sales in each named county."""
    return profiling.county_median_price(inputs.read_sales(spark, data_dir))


def top_counties_by_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten counties with the highest median close price."""
    return profiling.top_counties(inputs.read_sales(spark, data_dir))


def monthly_mortgage_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the weekly mortgage rates by calendar month."""
    return inputs.read_monthly_rates(spark, data_dir)


def rate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether every Residential sale and listing joins to a monthly mortgage rate."""
    return rates.rate_coverage(_feeds_with_rates(spark, data_dir))


def rate_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five sales and listings with their month and rate, for spot-checking the join."""
    sales_df, listings_df = (
        rates.rate_preview(df, feed).selectExpr(f"'{feed}'", "*")
        for feed, df in _feeds_with_rates(spark, data_dir).items()
    )
    return sales_df.union(listings_df).toDF(
        "feed", "record_date", "year_month", "price", "rate_30yr_fixed"
    )


def rate_at_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly rate as of each sale's contract date and the implied monthly payment."""
    sales_with_rates_df = rates.rate_at_contract(
        inputs.read_sales(spark, data_dir), inputs.read_weekly_rates(spark, data_dir)
    )
    return sales_with_rates_df.select(
        "row_id", "rate_date", "contract_rate", "monthly_payment"
    )


def county_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales and median price per county, with MoM and YoY comparisons and the mortgage rate."""
    return market.county_monthly_trend(
        inputs.read_sales(spark, data_dir), inputs.read_monthly_rates(spark, data_dir)
    )


def sale_to_list_by_rate_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often homes sell above, below or at list price in each mortgage rate band."""
    return market.sale_to_list_by_rate_band(
        inputs.read_sales(spark, data_dir), inputs.read_monthly_rates(spark, data_dir)
    )


def listings_versus_closings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare new listings with closed sales by county and month."""
    return supply.listings_versus_closings(
        inputs.read_listings(spark, data_dir), inputs.read_sales(spark, data_dir)
    )


def listing_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure listing-to-sale conversion and time to close for each monthly cohort of new listings."""
    return supply.listing_conversion(
        inputs.read_listings(spark, data_dir), inputs.read_sales(spark, data_dir)
    )


def price_cut_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's new listings that had a price cut, a leading indicator of a county market slowdown."""
    return supply.price_cut_activity(inputs.read_listings(spark, data_dir))


def month_end_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-end active inventory and months of supply by county."""
    listings_df = inputs.read_listings(spark, data_dir)
    sales_df = inputs.read_sales(spark, data_dir)
    return supply.month_end_inventory(
        listings_df, sales_df, FIRST_MONTH, inputs.LAST_MONTH
    )


def time_on_market_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of homes still unsold by days on market, including listings that never sold."""
    return supply.time_on_market_survival(
        inputs.read_listings(spark, data_dir), inputs.read_sales(spark, data_dir)
    )


def _feeds_with_rates(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    monthly_rates_df = inputs.read_monthly_rates(spark, data_dir)
    feeds = {
        SOLD: inputs.read_sales(spark, data_dir),
        LISTING: inputs.read_listings(spark, data_dir),
    }
    return {
        feed: rates.attach_rates(df, monthly_rates_df, rates.FEED_DATE_COLUMNS[feed])
        for feed, df in feeds.items()
    }
