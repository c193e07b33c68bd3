"""Queries that fit models to Residential sales."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.models import (
    above_list,
    anomalies,
    clusters,
    forecast,
    hedonic,
    price_index,
    valuation,
)
from rooftally.operators.outliers import remove_outliers
from rooftally.queries import inputs
from rooftally.sources.monthly import FIRST_MONTH


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly house price index from homes that sold more than once."""
    return price_index.compute_repeat_sales_index(
        inputs.read_sales(spark, data_dir), FIRST_MONTH, inputs.LAST_MONTH
    )


def hedonic_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-county regression of price on size and room counts, excluding outliers."""
    return hedonic.fit_hedonic_price_model(
        remove_outliers(inputs.read_sales(spark, data_dir))
    )


def estimate_close_price(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict close prices for test-period sales using a model trained on earlier sales."""
    sales_df = inputs.read_sales(spark, data_dir)
    output = inputs.output(spark, output_dir)
    return valuation.estimate_close_price(sales_df, inputs.TRAINING_END, output)


def predict_above_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each test-period sale's probability of closing above list, using features known at contract date."""
    sales_df = inputs.read_sales(spark, data_dir)
    output = inputs.output(spark, output_dir)
    return above_list.predict_above_list(sales_df, inputs.TRAINING_END, output)


def cluster_postal_markets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster postal codes into five market segments by price level, home size and time on market."""
    return clusters.cluster_postal_markets(
        inputs.read_sales(spark, data_dir), inputs.output(spark, output_dir)
    )


def forecast_county_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each county's median price five months ahead and compare with actuals."""
    sales_df = inputs.read_sales(spark, data_dir)
    output = inputs.output(spark, output_dir)
    return forecast.forecast_county_prices(
        sales_df, FIRST_MONTH, inputs.LAST_TRAINING_MONTH, output
    )


def sale_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute multivariate anomaly scores from price, size, location and timing for sales within the IQR fences."""
    return anomalies.score_anomalous_sales(
        remove_outliers(inputs.read_sales(spark, data_dir))
    )
