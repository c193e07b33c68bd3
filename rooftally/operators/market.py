"""Price aggregates by area, month and mortgage rate."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftally.functions.dates import format_month_index, date_to_month_index
from rooftally.functions.numbers import safe_divide
from rooftally.operators.profiling import sale_to_list_measures
from rooftally.operators.rates import attach_rates, join_monthly_rate
from rooftally.operators.records import select_typed
from rooftally.plans.checkpoints import materialise
from rooftally.plans.quantiles import median, summarise
from rooftally.schema import COUNTY, KEY_FIELDS, RATE


def market_rollup(sales: DataFrame) -> DataFrame:
    """Compute sale counts and medians for the whole market, each county and each city within its county."""
    typed_sales = materialise(select_typed(sales, COUNTY, "city", *KEY_FIELDS))
    keys = ["area_level", COUNTY, "city"]
    levels = (
        f"stack(3, 'all', NULL, NULL, 'county', {COUNTY}, NULL, 'city', {COUNTY}, city)"
    )
    stacked = typed_sales.frame.select(
        F.expr(levels).alias(*keys),
        *KEY_FIELDS,
        safe_divide("close_price", "living_area").alias("ppsf"),
    )
    measures = {
        "sale_count": F.count("*"),
        "median_close_price": median("close_price"),
        "median_ppsf": median("ppsf"),
        "median_days_on_market": median("days_on_market"),
    }
    return summarise(typed_sales.derive(stacked, copies=3), keys, measures)


def county_monthly_trend(
    sales: DataFrame, monthly_rates: DataFrame, rolling_months: int = 3
) -> DataFrame:
    """Compute each county's monthly sale count and median price, with prior-period ratios and the mortgage rate.

    The rolling median is computed over the pooled sales of the last ``rolling_months`` calendar months.
    """
    valid_sales = select_typed(sales, COUNTY, "close_date", "close_price").filter(
        "close_date IS NOT NULL AND close_price > 0"
    )
    prices = materialise(
        valid_sales.select(
            COUNTY, date_to_month_index("close_date").alias("closed"), "close_price"
        )
    )
    # Explode each sale into the rolling windows of its closing month and the months that follow.
    windowed = prices.frame.selectExpr(
        "*", f"explode(sequence(closed, closed + {rolling_months - 1})) AS month"
    )
    windowed = windowed.selectExpr(
        "*", "IF(month = closed, close_price, NULL) AS own_price"
    )
    measures = {
        "sale_count": F.count("own_price"),
        "median_close_price": median("own_price"),
        "rolling_median_price": median("close_price"),
    }
    monthly_stats = summarise(
        prices.derive(windowed, rolling_months), [COUNTY, "month"], measures
    )

    def ratio_to_prior(lag_months: int) -> Column:
        prior_window = (
            Window.partitionBy(COUNTY)
            .orderBy("month")
            .rangeBetween(-lag_months, -lag_months)
        )
        return F.col("median_close_price") / F.max("median_close_price").over(
            prior_window
        )

    trend = monthly_stats.filter("sale_count > 0").select(
        COUNTY,
        format_month_index(F.col("month")).alias("year_month"),
        *measures,
        ratio_to_prior(1).alias("ratio_to_previous_month"),
        ratio_to_prior(12).alias("ratio_to_previous_year"),
    )
    return join_monthly_rate(trend, monthly_rates)


def sale_to_list_by_rate_band(
    sales: DataFrame, monthly_rates: DataFrame, band_bp: int = 25
) -> DataFrame:
    """Summarise how often homes close above, below or at list price, by the closing month's mortgage rate band."""
    typed_sales = select_typed(sales, "close_date", "close_price", "list_price")
    with_rates = attach_rates(
        typed_sales.filter("close_price IS NOT NULL AND list_price > 0"),
        monthly_rates,
        "close_date",
    )
    # Round to integer millionths so floating-point error cannot put a mean of exactly 6.5 in the band below.
    rate_millionths = F.floor(F.col(RATE) * 1e6 + 0.5)
    banded = with_rates.select(
        (F.floor(rate_millionths / (band_bp * 10_000)) * band_bp).alias("rate_band_bp"),
        "close_price",
        "list_price",
        safe_divide("close_price", "list_price").alias("price_ratio"),
    )
    measures = {
        "sale_count": F.count("*"),
        **sale_to_list_measures(),
        "median_price_ratio": median("price_ratio"),
    }
    return summarise(banded, ["rate_band_bp"], measures)
