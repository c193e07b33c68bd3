"""Market segment summaries. Single-segmentation summaries are also written as CSV, by descending sales count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rooftally.jobs.features import write_summaries
from rooftally.operators import features, segments
from rooftally.operators.districts import assign_district
from rooftally.operators.records import first_records
from rooftally.plans.checkpoints import checkpoint
from rooftally.queries import inputs


def segment_county(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize sales count, price, price per square foot and time to sell by county."""
    return _summary(inputs.read_eligible_sales(spark, data_dir), "county", output_dir)


def segment_property(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize prices and time to sell by property type and subtype."""
    return _summary(inputs.read_eligible_sales(spark, data_dir), "property", output_dir)


def segment_area(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize prices and time to sell by county and market area."""
    return _summary(inputs.read_eligible_sales(spark, data_dir), "area", output_dir)


def segment_office(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize each office's listing-side and buyer-side sales separately."""
    sides = {name: segments.SEGMENTS[name] for name in ("list_office", "buyer_office")}
    summaries = write_summaries(
        inputs.read_eligible_sales(spark, data_dir),
        sides,
        inputs.output(spark, output_dir),
    )
    return summaries.selectExpr(
        "replace(segment, '_office') AS side",
        "key_1 AS office_name",
        *segments.MEASURE_SOURCE_COLUMNS,
    )


def segment_office_pair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize sales for each observed pair of listing office and buyer office."""
    return _summary(
        inputs.read_eligible_sales(spark, data_dir), "office_pair", output_dir
    )


def segment_district(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize prices and time to sell by unified school district."""
    return _summary(
        _with_districts(inputs.read_eligible_sales(spark, data_dir), data_dir),
        "district",
        output_dir,
    )


def segment_summaries_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five segment summaries of metric-ready sales, each with its own measures."""
    sales = _with_districts(inputs.read_metric_ready_sales(spark, data_dir), data_dir)
    return segments.segment_summaries(sales, segments.STRICT_SEGMENTS)


def top_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten groups by sales count in each of the seven segmentations."""
    sales = _with_districts(inputs.read_eligible_sales(spark, data_dir), data_dir)
    return segments.top_segments(sales, segments.SEGMENTS)


def metric_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten summary-eligible sales with their input columns and derived metrics."""
    return _sample(
        inputs.read_eligible_sales(spark, data_dir), data_dir, features.SAMPLE_COLUMNS
    )


def metric_sample_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten metric-ready sales with their prices, area and derived metrics."""
    return _sample(
        inputs.read_metric_ready_sales(spark, data_dir),
        data_dir,
        features.STRICT_SAMPLE_COLUMNS,
    )


def _summary(sales: DataFrame, name: str, output_dir: str | None) -> DataFrame:
    summary = checkpoint(segments.segment_summary(sales, segments.SEGMENTS[name].keys))
    inputs.output(sales.sparkSession, output_dir).write_report(
        f"{name}_summary", segments.sort_by_transactions(summary)
    )
    return summary


def _sample(sales: DataFrame, data_dir: str, columns: Sequence[str]) -> DataFrame:
    # Limit first so that the district join only processes the sample rows.
    sample = _with_districts(first_records(sales, features.SAMPLE_ROWS), data_dir)
    return features.metric_sample(sample, ("row_id", *columns))


def _with_districts(sales: DataFrame, data_dir: str) -> DataFrame:
    return assign_district(sales, inputs.read_districts(sales.sparkSession, data_dir))
