"""Monthly median price forecasts by county.

Monthly medians are noisy for small counties, so each county's base level is the median of all its
training sales. That level is extrapolated with a single growth rate pooled across all counties.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftally.functions.dates import (
    format_month_index,
    date_to_month_index,
    parse_month_index,
)
from rooftally.models.linear import clip
from rooftally.models.valuation import median_relative_errors
from rooftally.operators.records import select_typed
from rooftally.plans.checkpoints import materialise
from rooftally.plans.quantiles import median, summarise
from rooftally.schema import COUNTY
from rooftally.sources.datasets import Output

# Cap on a month's log deviation from its county's base level, to limit the effect of mistyped prices.
_MAX_DEVIATION = 0.5

# Shrinks the growth rate towards zero for small samples. Units: sales * months^2.
_GROWTH_RIDGE_PENALTY = 1_000


def forecast_county_prices(
    sales: DataFrame,
    first_month: str,
    last_month: str,
    output: Output,
    months_ahead: int = 5,
) -> DataFrame:
    """Train on ``first_month`` to ``last_month`` and return forecasts and actuals for the next ``months_ahead`` months.

    Reports the median relative error of the model and of a naive baseline that repeats each county's
    last training month.
    """
    train_start = parse_month_index(first_month)
    train_end = parse_month_index(last_month)
    monthly_df = _compute_monthly_medians(sales, train_start, train_end, months_ahead)
    base_level = F.max(F.expr("IF(month IS NULL, price, NULL)")).over(
        Window.partitionBy(COUNTY)
    )
    mean_month = F.max(F.expr("IF(month IS NULL, mean_month, NULL)")).over(
        Window.partitionBy(COUNTY)
    )
    with_level_df = monthly_df.withColumns(
        {"level": base_level, "centre": mean_month}
    ).dropna(subset=["level", "month"])
    weighted_df = with_level_df.withColumns(
        {
            "leverage": F.expr(
                f"IF(month <= {train_end}, sales * (month - centre), 0)"
            ),
            "deviation": clip("ln(price / level)", -_MAX_DEVIATION, _MAX_DEVIATION),
        }
    )
    county_stats = materialise(
        weighted_df.groupBy(COUNTY, "level", "centre").agg(
            F.expr("sum(leverage * deviation) AS covariation"),
            F.expr("sum(leverage * (month - centre)) AS variation"),
            F.expr(f"max_by(price, IF(month <= {train_end}, month, NULL)) AS baseline"),
            F.expr("map_from_entries(collect_list(struct(month, price))) AS prices"),
        ),
        growth=F.expr(
            f"coalesce(sum(covariation) / (sum(variation) + {_GROWTH_RIDGE_PENALTY}), 0)"
        ),
    )

    horizon_df = county_stats.frame.withColumn(
        "month",
        F.expr(f"explode(sequence({train_end + 1}, {train_end + months_ahead}))"),
    )
    forecasts_df = horizon_df.select(
        COUNTY,
        format_month_index(F.col("month")).alias("year_month"),
        F.expr("prices[month] AS actual_median_price"),
        F.expr(
            f"level * exp({county_stats.figures['growth']}D * (month - centre)) AS forecast_median_price"
        ),
        "baseline",
    )
    output.write_report(
        "errors",
        median_relative_errors(
            forecasts_df, "actual_median_price", "forecast_median_price", "baseline"
        ),
    )
    return forecasts_df.drop("baseline")


def _compute_monthly_medians(
    sales: DataFrame, train_start: int, train_end: int, months_ahead: int
) -> DataFrame:
    """Compute the median ``price`` by county and month, plus a training-period rollup with a null month."""
    valid_df = select_typed(
        sales.dropna(subset=COUNTY), COUNTY, "close_date", "close_price"
    ).filter("close_price > 0")
    with_month_df = valid_df.withColumn("closed", date_to_month_index("close_date"))
    exploded_df = with_month_df.filter(
        F.col("closed").between(train_start, train_end + months_ahead)
    ).selectExpr(
        COUNTY,
        "closed",
        "close_price",
        f"explode(IF(closed <= {train_end}, array(closed, NULL), array(closed))) AS month",
    )
    aggregations = {
        "sales": F.count("*"),
        "mean_month": F.avg("closed"),
        "price": median("close_price"),
    }
    return summarise(exploded_df, [COUNTY, "month"], aggregations)
