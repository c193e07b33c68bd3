"""Read the weekly mortgage rate series."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions.parsing import parse_date, parse_number
from rooftally.sources.datasets import read_dataset


def read_rate_series(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV or Parquet series as ``(date, rate)``. Unparseable values become null.

    The two columns are selected by position because publishers name the rate column after the series.
    """
    raw_df = read_dataset(spark, path)
    if len(raw_df.columns) != 2:
        raise ValueError(
            f"a rate series has two columns, date and rate; {path} has {raw_df.columns}"
        )
    date, rate = (raw_df[position].cast("string") for position in (0, 1))
    return raw_df.select(
        parse_date(date).alias("date"), parse_number(rate).alias("rate")
    )
