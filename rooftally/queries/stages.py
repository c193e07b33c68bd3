"""Entry points that run the batch jobs on a landing directory. Each writes all outputs and returns the main one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.jobs.clean import clean_dataset
from rooftally.jobs.combine import combine_extracts
from rooftally.jobs.enrich import enrich_extracts
from rooftally.jobs.features import build_features
from rooftally.jobs.monthly import run_month
from rooftally.jobs.outliers import FLAGGED_DATASET, screen_dataset
from rooftally.jobs.profile import profile_sold
from rooftally.operators.cleaning import CATEGORY_COLUMNS, QUALITY_FLAGS
from rooftally.operators.features import DURATIONS, RATIO_DENOMINATORS
from rooftally.operators.rates import FEED_PRICE_COLUMNS
from rooftally.operators.records import select_typed
from rooftally.plans.shapes import union_by_name
from rooftally.queries import inputs
from rooftally.schema import DISTRICT, KEY_FIELDS, RATE
from rooftally.sources.extracts import open_extracts
from rooftally.sources.tables import MORTGAGE_RATES, SCHOOL_DISTRICTS, table_path

_RECORD_KEY = ("source_file", "row_id")


def combine_monthly_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine the monthly files of both feeds into two Residential CSV datasets."""
    datasets = combine_extracts(
        open_extracts(spark, data_dir),
        inputs.output(spark, output_dir, "csv"),
        inputs.AS_OF,
    )
    output_columns = (
        "file_month",
        *_RECORD_KEY,
        "listing_key",
        "property_type",
        "postal_code",
        "list_price",
    )
    return union_by_name(
        df.select(F.lit(feed).alias("feed"), *output_columns)
        for feed, df in datasets.items()
    )


def profile_sold_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write profiling reports for the sold extracts and return the key market metrics."""
    return profile_sold(
        open_extracts(spark, data_dir), inputs.output(spark, output_dir), inputs.AS_OF
    )


def enrich_with_mortgage_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rates_path: str | None = None,
) -> DataFrame:
    """Add the monthly mean mortgage rate to each sale and listing, using the rates in ``data_dir`` by default."""
    source = open_extracts(spark, data_dir)
    resolved_rates_path = rates_path or table_path(data_dir, MORTGAGE_RATES)
    datasets = enrich_extracts(
        source, resolved_rates_path, inputs.output(spark, output_dir), inputs.AS_OF
    )

    def select_output_columns(feed: str) -> DataFrame:
        df = select_typed(
            datasets[feed],
            *_RECORD_KEY,
            "listing_key",
            "year_month",
            FEED_PRICE_COLUMNS[feed],
            RATE
        )
        return df.select(F.lit(feed).alias("feed"), "*").withColumnRenamed(
            FEED_PRICE_COLUMNS[feed], "price"
        )

    return union_by_name(map(select_output_columns, datasets))


def clean_sold_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast, flag and clean the sales in the analysis period."""
    cleaned = clean_dataset(
        inputs.read_period_sales(spark, data_dir), inputs.output(spark, output_dir)
    )
    return cleaned.select(
        *_RECORD_KEY, "close_date", "close_price", *CATEGORY_COLUMNS, *QUALITY_FLAGS
    )


def build_market_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add metrics and a school district to each sale in the analysis period and write seven segment summaries."""
    return _build_features(spark, data_dir, output_dir, strict=False)


def build_market_features_strict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return only metric-ready sales, with metrics and school district, and write five segment summaries."""
    return _build_features(spark, data_dir, output_dir, strict=True)


def screen_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag invalid values and outliers among the sales in the analysis period."""
    flagged = screen_dataset(
        inputs.read_period_sales(spark, data_dir), inputs.output(spark, output_dir)
    )[FLAGGED_DATASET]
    return flagged.select(
        *_RECORD_KEY,
        *KEY_FIELDS,
        *(name for name in flagged.columns if name.endswith("_flag"))
    )


def monthly_market_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run or resume the full pipeline from monthly extracts to the analysis dataset."""
    rates_path, boundaries_path = (
        table_path(data_dir, name) for name in (MORTGAGE_RATES, SCHOOL_DISTRICTS)
    )
    output = inputs.output(spark, output_dir)
    analysis = run_month(
        open_extracts(spark, data_dir),
        rates_path,
        boundaries_path,
        output,
        inputs.AS_OF,
    )
    return analysis.select(
        *_RECORD_KEY, "year_month", RATE, "close_price", "price_per_sqft", DISTRICT
    )


def _build_features(
    spark: SparkSession, data_dir: str, output_dir: str | None, strict: bool
) -> DataFrame:
    sales = inputs.read_period_sales(spark, data_dir)
    boundaries_path = table_path(data_dir, SCHOOL_DISTRICTS)
    features = build_features(
        sales, boundaries_path, inputs.output(spark, output_dir), strict
    )
    return features.select(
        *_RECORD_KEY,
        *RATIO_DENOMINATORS,
        "days_on_market",
        "yr_mo",
        *DURATIONS,
        DISTRICT
    )
