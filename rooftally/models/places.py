"""Hierarchical target encoding of a place as a single numeric feature for linear models.

The encoding starts from the global mean and is refined by county, city and postal code in turn, each
weighted by its sale count. A null or unseen place falls back to the parent level's estimate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.text import normalize_text
from rooftally.plans.checkpoints import Stored
from rooftally.plans.joins import lookup
from rooftally.schema import COUNTY

PLACE_COLUMNS = (COUNTY, "city", "postal_code")
PLACE_ID_COLUMNS = tuple(f"{column}_id" for column in PLACE_COLUMNS)


def build_place_ids() -> list[Column]:
    """Build :data:`PLACE_ID_COLUMNS` by hashing each place name, ignoring case and surrounding whitespace."""
    return [
        F.when(
            F.isnotnull(column), F.xxhash64(F.lit(column), normalize_text(column))
        ).alias(id_column)
        for column, id_column in zip(PLACE_COLUMNS, PLACE_ID_COLUMNS)
    ]


def aggregate_target_by_place(df: DataFrame, target: str) -> DataFrame:
    """Compute the sum and count of the target for each county, city and postal code."""
    exploded_df = df.select(
        F.explode(F.array(*PLACE_ID_COLUMNS)).alias("place"), target
    ).dropna()
    return exploded_df.groupBy("place").agg(
        F.sum(target).alias("place_sum"), F.count("*").alias("place_count")
    )


def with_place_target_encoding(
    df: DataFrame,
    totals: Stored,
    global_mean: float,
    prior_sales: float,
    leave_out: str | None = None,
) -> DataFrame:
    """Add the ``place_level`` encoding, smoothing each level towards its parent with weight ``prior_sales``.

    For rows included in ``totals``, pass the target column as ``leave_out`` to use leave-one-out
    encoding and avoid target leakage.
    """
    row_target = leave_out or "NULL"
    loo_sum = f"place_sum - coalesce({row_target}, 0)"
    loo_count = f"place_count - int({row_target} IS NOT NULL)"
    smoothed_mean = (
        f"({loo_sum} + {prior_sales}D * place_level) / ({loo_count} + {prior_sales}D)"
    )
    base_df = df = df.withColumn("place_level", F.lit(float(global_mean)))
    for join_key in PLACE_ID_COLUMNS:
        joined_df = lookup(
            df,
            totals.derive(totals.frame.withColumnRenamed("place", join_key)),
            [join_key],
            keys=base_df,
        )
        df = joined_df.withColumn(
            "place_level", F.expr(f"coalesce({smoothed_mean}, place_level)")
        )
        df = df.drop("place_sum", "place_count")
    return df
