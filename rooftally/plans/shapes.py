"""DataFrame reshaping helpers shared across operators."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expensive expression only once per row.

    Catalyst pushes downstream filters through a projection by inlining the expression into every predicate
    that references it. A generator blocks this pushdown, so the values come from a single-row ``inline``.
    """
    if not columns:
        return df
    temp_names = [f"_new_{name}" for name in columns]
    evaluated_df = df.select(
        "*", F.inline(F.array(F.struct(*columns.values()))).alias(*temp_names)
    )
    return evaluated_df.withColumns(dict(zip(columns, map(F.col, temp_names)))).drop(
        *temp_names
    )


class PackedRows:
    """A wide DataFrame, exposed as ``frame``, with all columns except ``used_columns`` packed into one struct.

    Spark rebuilds rows field by field at every operator it cannot fuse with the next, such as a higher-order array
    function or ``observe``. A struct is copied as one block of bytes, regardless of how many fields it has.
    """

    def __init__(self, df: DataFrame, used_columns: Collection[str]) -> None:
        self._order = df.columns
        self._bundle = unique_column_name(df, "_carried")
        top_level_columns = (
            quoted(name) for name in df.columns if name.lower() in used_columns
        )
        packed_columns = (
            quoted(name) for name in df.columns if name.lower() not in used_columns
        )
        self.frame = df.select(
            *top_level_columns, F.struct(*packed_columns).alias(self._bundle)
        )

    def unpack(self, df: DataFrame) -> DataFrame:
        """Unpack a DataFrame derived from ``frame``, restoring the original column order with new columns last."""
        top_level_columns = {
            name.lower(): quoted(name) for name in df.columns if name != self._bundle
        }
        original_columns = [
            top_level_columns.pop(name.lower(), f"{self._bundle}.{quoted(name)}")
            for name in self._order
        ]
        return df.select(*original_columns, *top_level_columns.values())


def quoted(name: str) -> str:
    """Quote and escape a column name that may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Build a generator that explodes each input row into one row per record. Records must share field names."""
    structs = (
        F.named_struct(
            *(arg for name, value in record.items() for arg in (F.lit(name), value))
        )
        for record in records
    )
    return F.inline(F.array(*structs))


def literal_rows(
    spark: SparkSession, records: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Build a small DataFrame from literal records so they can be written as a report."""
    literals = (
        {name: F.lit(value) for name, value in record.items()} for record in records
    )
    return spark.range(1, numPartitions=1).select(explode_records(literals))


def literal_map(entries: Mapping, map_type: str) -> Column:
    """Convert a small, possibly empty dictionary to a map column of the given type."""
    return F.map_from_arrays(F.lit(list(entries)), F.lit(list(entries.values()))).cast(
        map_type
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark limits each group to ``limit`` rows per input task before the shuffle, so no single task
    receives all rows of a very large group.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(F.col(rank_col) <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[Column | str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order, 1, "_rank").drop("_rank")
