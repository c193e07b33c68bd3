"""Grouped aggregations with exact, linearly interpolated quantiles, for groups of any size.

Spark's ``percentile`` collects every distinct value of a group in one task. Here only groups within
the row limit are sorted in memory. For larger groups, histograms iteratively refine the value ranges
containing the target ranks until each range is a single value, so only bucket counts are shuffled.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftally.plans.checkpoints import Stored, checkpoint, materialise
from rooftally.plans.joins import lookup
from rooftally.plans.shapes import union_by_name
from rooftally.session import max_group_rows

# The initial histogram uses log-scale buckets about 1.6% wide, so the value range need not be known. The
# logarithm of a positive double exceeds -746, so the offset keeps negative and positive values in separate buckets.
_COARSE_BUCKET_SQL = "CASE WHEN value = 0 THEN 0D ELSE signum(value) * rint(64 * (ln(abs(value)) + 746)) END"
_BUCKETS_PER_RANGE = 4096


@dataclass(frozen=True)
class Quantile:
    """The value at 0-based position ``fraction * (n - 1)`` among a column's n sorted non-null values."""

    column: str
    fraction: float


def median(column: str) -> Quantile:
    """Return an exact median measure for use with :func:`summarise`."""
    return Quantile(column, 0.5)


def summarise(
    source: DataFrame | Stored,
    keys: Sequence[str],
    measures: Mapping[str, Column | Quantile],
) -> DataFrame:
    """Return one row per group with the named measures, each a Spark aggregate or a :class:`Quantile`.

    Quantiles require checkpointing the input, so select only the required columns first.
    """
    quantiles = {
        name: measure
        for name, measure in measures.items()
        if isinstance(measure, Quantile)
    }
    agg_exprs = [
        measure.alias(name)
        for name, measure in measures.items()
        if name not in quantiles
    ]
    if not quantiles:
        return (
            (source.frame if isinstance(source, Stored) else source)
            .groupBy(*keys)
            .agg(*agg_exprs)
        )
    stored = source if isinstance(source, Stored) else materialise(source)
    row_limit = max_group_rows(stored.frame.sparkSession)
    if stored.rows <= row_limit:
        summary_df = _summarise_small_groups(stored.frame, keys, agg_exprs, quantiles)
    elif keys:
        summary_df = _summarise_by_group_size(
            stored.frame, keys, agg_exprs, quantiles, row_limit
        )
    else:
        single_group_df = stored.frame.withColumn("_group", F.lit(0))
        summary_df = _with_large_group_quantiles(
            single_group_df.agg(F.lit(0).alias("_group"), *agg_exprs),
            single_group_df,
            quantiles,
            row_limit,
        )
    return summary_df.select(*keys, *measures)


def describe(
    source: DataFrame | Stored,
    fields: Sequence[str],
    statistics: Mapping[str, float | Callable[[str], Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and ``field``. Each statistic is a quantile fraction or an aggregate function."""
    measures = {
        f"{field}_{name}": (
            statistic(field) if callable(statistic) else Quantile(field, statistic)
        )
        for field in fields
        for name, statistic in statistics.items()
    }
    field_structs = (
        f"struct('{field}' AS field, {', '.join(f'{field}_{name} AS {name}' for name in statistics)})"
        for field in fields
    )
    return summarise(source, by, measures).select(
        *by, F.expr(f"inline(array({', '.join(field_structs)}))")
    )


def _fractions_by_column(
    quantiles: Mapping[str, Quantile],
) -> dict[str, dict[str, float]]:
    """Group the requested quantiles as ``{column: {measure name: fraction}}``."""
    column_fractions = defaultdict(dict)
    for name, quantile in quantiles.items():
        column_fractions[quantile.column][name] = quantile.fraction
    return column_fractions


def _interpolation_sql(lower: str, upper: str) -> str:
    """Build SQL that linearly interpolates between the sorted values on either side of position ``place``."""
    return f"IF({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * (place - floor(place)))"


def _summarise_small_groups(
    df: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    quantiles: Mapping[str, Quantile],
) -> DataFrame:
    """Aggregate groups known to be within the row limit, sorting their values in memory."""
    sorted_arrays = []
    quantile_arrays = {}
    quantile_columns = {}
    for column, fractions in _fractions_by_column(quantiles).items():
        values_col = f"_{column}_values"
        sorted_arrays.append(
            F.expr(f"sort_array(collect_list(double({column}))) AS {values_col}")
        )
        positions_sql = ", ".join(
            f"{fraction}D * (size({values_col}) - 1)" for fraction in fractions.values()
        )
        quantile_sql = _interpolation_sql(
            f"get({values_col}, int(floor(place)))",
            f"get({values_col}, int(ceil(place)))",
        )
        quantile_arrays[values_col] = F.expr(
            f"transform(array({positions_sql}), place -> {quantile_sql})"
        )
        quantile_columns.update(
            {
                name: F.expr(f"{values_col}[{index}]")
                for index, name in enumerate(fractions)
            }
        )
    # Spark collects lists with a sort-based aggregation. A leading hash key lets it compare numbers, not strings.
    hash_keys = [F.xxhash64(*keys).alias("_key_hash")] if keys else []
    aggregated_df = (
        df.groupBy(*hash_keys, *keys).agg(*agg_exprs, *sorted_arrays).drop("_key_hash")
    )
    return aggregated_df.withColumns(quantile_arrays).withColumns(quantile_columns)


def _summarise_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    quantiles: Mapping[str, Quantile],
    row_limit: int,
) -> DataFrame:
    """Count rows per group, then use an in-memory sort for small groups and range refinement for large ones."""
    sizes_df = df.groupBy(*keys).agg(F.count("*").alias("_size"), *agg_exprs)
    large_groups = materialise(
        sizes_df.filter(F.col("_size") > row_limit).withColumn(
            "_group", F.monotonically_increasing_id()
        )
    )
    if not large_groups.rows:
        return _summarise_small_groups(df, keys, agg_exprs, quantiles)
    tagged_df = lookup(
        df, large_groups.derive(large_groups.frame.select(*keys, "_group")), keys
    )
    small_summary_df = _summarise_small_groups(
        tagged_df.filter("_group IS NULL"), keys, agg_exprs, quantiles
    )
    return union_by_name(
        [
            small_summary_df,
            _with_large_group_quantiles(
                large_groups.frame,
                tagged_df.filter("_group IS NOT NULL"),
                quantiles,
                row_limit,
            ),
        ]
    )


def _with_large_group_quantiles(
    groups_df: DataFrame,
    rows_df: DataFrame,
    quantiles: Mapping[str, Quantile],
    row_limit: int,
) -> DataFrame:
    """Add quantiles computed from ``rows_df`` to ``groups_df``, which has one row per ``_group``."""
    combined_df = union_by_name(
        [groups_df, _quantiles_by_range_refinement(rows_df, quantiles, row_limit)]
    )
    return combined_df.groupBy("_group").agg(
        *(
            F.expr(f"any_value({name}, true) AS {name}")
            for name in groups_df.columns
            if name != "_group"
        ),
        *(
            F.expr(f"max(IF(_name = '{name}', _value, NULL)) AS {name}")
            for name in quantiles
        ),
    )


def _quantiles_by_range_refinement(
    df: DataFrame, quantiles: Mapping[str, Quantile], row_limit: int
) -> DataFrame:
    """Return one ``(_group, _name, _value)`` row per group and quantile, without collecting the values.

    Each range records that ``count`` of a field's ``total`` values lie in ``[low, high]`` and ``below`` are less
    than ``low``. Each pass splits unresolved ranges into buckets and keeps those adjacent to a target position.
    """
    column_fractions = _fractions_by_column(quantiles)
    positions_sql = " ".join(
        f"WHEN {field_index} THEN map({', '.join(f'{name!r}, {p}D * (total - 1)' for name, p in fractions.items())})"
        for field_index, fractions in enumerate(column_fractions.values())
    )
    targets_sql = f"map_filter(CASE field {positions_sql} END, (name, place) -> below - 1 < place AND place < below + count)"
    has_target_sql = f"size({targets_sql}) > 0"

    fields_sql = ", ".join(f"double({column})" for column in column_fractions)
    values_df = df.selectExpr(
        "_group", f"posexplode(array({fields_sql})) AS (field, value)"
    ).dropna(subset="value")
    bucketed_df = values_df.selectExpr(
        "*", "0L AS below", "bigint(NULL) AS total", f"{_COARSE_BUCKET_SQL} AS piece"
    )
    resolved_dfs = []
    while True:
        ranges = materialise(
            _buckets_to_ranges(bucketed_df).filter(has_target_sql),
            open=F.expr("max(IF(low < high, count, 0))"),
        )
        resolved_dfs.append(ranges.frame.filter("low = high"))
        if not ranges.figures["open"]:
            break
        unresolved_ranges = ranges.derive(ranges.frame.filter("low < high"))
        candidates_df = lookup(
            values_df, unresolved_ranges, ["_group", "field"], "inner"
        ).filter("value BETWEEN low AND high")
        if ranges.figures["open"] > row_limit:
            # Checkpoint so that later passes scan only the remaining candidate values.
            candidates_df = checkpoint(candidates_df)
            values_df = candidates_df.select(*values_df.columns)
        linear_bucket_sql = f"rint((value - low) / (high - low) * {_BUCKETS_PER_RANGE})"
        bucketed_df = candidates_df.withColumn(
            "piece", F.expr(f"IF(count <= {row_limit}, value, {linear_bucket_sql})")
        )

    bounds_df = union_by_name(resolved_dfs).selectExpr(
        "_group", "low", f"explode({targets_sql}) AS (_name, place)"
    )
    quantile_expr = F.expr(_interpolation_sql("min(low)", "max(low)")).alias("_value")
    return (
        bounds_df.groupBy("_group", "_name", "place").agg(quantile_expr).drop("place")
    )


def _buckets_to_ranges(bucketed_df: DataFrame) -> DataFrame:
    """Aggregate each histogram bucket into a subrange with its own bounds, count and rank offset."""
    parent_keys = ["_group", "field", "below", "total"]
    histogram_df = bucketed_df.groupBy(*parent_keys, "piece").agg(
        F.count("*").alias("count"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    parent_window = Window.partitionBy(*parent_keys)
    cumulative_count = F.sum("count").over(parent_window.orderBy("low"))
    return histogram_df.drop("piece").withColumns(
        {
            "below": F.col("below") + cumulative_count - F.col("count"),
            "total": F.coalesce("total", F.sum("count").over(parent_window)),
        }
    )
