"""Data profiling: row counts, column types, missing values, distributions and summary statistics."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.numbers import null_to_false, percent
from rooftally.functions.parsing import INTEGER_PATTERN, parse_date, parse_number
from rooftally.functions.text import matches_stripped
from rooftally.operators.records import has_property_type, select_typed
from rooftally.plans.checkpoints import Stored, materialise
from rooftally.plans.quantiles import describe, median, summarise
from rooftally.plans.shapes import literal_map, union_by_name
from rooftally.plans.tallies import (
    CountExprs,
    ObservedGroupCounts,
    ObservedCounts,
    count_groups,
    count_rows,
    counts_to_df,
)
from rooftally.schema import COUNTY, PROFILED_FIELDS, data_columns

# Fields required by the analysis, regardless of their null rate.
CORE_FIELDS = (
    *PROFILED_FIELDS,
    "close_date",
    "listing_contract_date",
    "county_or_parish",
    "city",
    "property_type",
)

MISSING_SUMMARY_COLUMNS = ("column_name", "missing_count", "missing_percent")


def table_shape(records: DataFrame) -> DataFrame:
    """Return a single row with the row count and the number of data columns."""
    return records.agg(
        F.count("*").alias("row_count"),
        F.lit(len(data_columns(records))).alias("column_count"),
    )


def funnel_counts(predicate: Column) -> CountExprs:
    """Return aggregate expressions counting input rows and rows that match the predicate."""
    return {
        "rows_loaded": F.count("*"),
        "rows_kept": F.count_if(null_to_false(predicate)),
    }


def filter_funnel(
    records: DataFrame | ObservedGroupCounts,
    predicate: Column,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Count the input rows and the rows kept and removed by a filter."""
    return with_removal_stats(count_groups(records, funnel_counts(predicate), group_by))


def observe_load_counts(
    records: DataFrame, files: Sequence[str]
) -> ObservedGroupCounts:
    """Observe the per-file counts needed by :func:`load_audit` while a feed's records are written."""
    return ObservedGroupCounts(
        records,
        {"rows_loaded": F.lit(True), "rows_kept": has_property_type()},
        "source_file",
        files,
    )


def load_audit(feeds: Mapping[str, DataFrame | ObservedGroupCounts]) -> DataFrame:
    """Return per-file row counts before and after the Residential filter, plus a total row per feed."""
    file_counts = union_by_name(
        filter_funnel(records, has_property_type(), ["source_file"]).withColumn(
            "feed", F.lit(feed)
        )
        for feed, records in feeds.items()
    )
    totals = file_counts.groupingSets(
        [["feed", "source_file"], ["feed"]], "feed", "source_file"
    ).agg(
        F.count("*").alias("files_used"),
        *(F.sum(name).alias(name) for name in ("rows_loaded", "rows_kept")),
    )
    return with_removal_stats(totals)


def column_types(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the schema data type of each given column, skipping missing columns."""
    types = {name: dtype for name, dtype in records.dtypes if name in columns}
    type_entries = F.explode(literal_map(types, "map<string, string>")).alias(
        "column_name", "data_type"
    )
    return records.sparkSession.range(1, numPartitions=1).select(type_entries)


@dataclass(frozen=True)
class Census:
    """Per-column counts of inferred value types from a single scan, split by whether the row matches a filter."""

    names: Sequence[str]
    tallies: Stored

    @staticmethod
    def of(records: DataFrame, predicate: Column) -> "Census":
        """Count the values in each data column by inferred type and predicate result."""
        names = data_columns(records)
        unpivot_expr = F.expr(
            f"posexplode(array({', '.join(f'string(`{name}`)' for name in names)}))"
        )
        unpivoted = records.withColumn("_kept", null_to_false(predicate)).select(
            "_kept", unpivot_expr
        )
        value = F.col("col")
        numeric_type = F.when(
            matches_stripped(value, INTEGER_PATTERN), "whole"
        ).otherwise("number")
        # Fast path: most text starts with a letter and can be classified without a regex.
        value_type = (
            F.when(value.isNull(), "null")
            .when(value.between("A", "~"), "other")
            .when(parse_number(value).isNotNull(), numeric_type)
            .when(parse_date(value).isNotNull(), "date")
            .otherwise("other")
        )
        type_counts = materialise(
            unpivoted.groupBy("pos", "_kept", value_type.alias("kind")).count(),
            rows=F.expr("coalesce(sum(IF(pos = 0, count, 0)), 0)"),
            kept_rows=F.expr("coalesce(sum(IF(pos = 0 AND _kept, count, 0)), 0)"),
        )
        return Census(names, type_counts)

    @property
    def rows(self) -> int:
        """Total number of rows."""
        return self.tallies.figures["rows"]

    @property
    def kept_rows(self) -> int:
        """Number of rows that match the filter."""
        return self.tallies.figures["kept_rows"]

    def null_profile(self) -> DataFrame:
        """Return the :func:`null_profile` of the rows that match the filter."""
        nulls_by_pos = dict(
            self.tallies.frame.filter("_kept AND kind = 'null'")
            .select("pos", "count")
            .collect()
        )
        counts = {
            "row_count": self.kept_rows,
            **{
                f"nulls_{pos}": nulls_by_pos.get(pos, 0)
                for pos in range(len(self.names))
            },
        }
        return null_profile_from_counts(
            counts_to_df(self.tallies.frame.sparkSession, counts), self.names
        )

    def column_types(self) -> DataFrame:
        """Infer column types from all rows, ignoring the filter. See :func:`infer_column_types`."""
        column_positions = self.tallies.frame.sparkSession.range(
            len(self.names), numPartitions=1
        )
        value_types = ("null", "whole", "number", "date", "other")
        counts = (
            union_by_name(
                [self.tallies.frame, column_positions.selectExpr("int(id) AS pos")]
            )
            .groupBy("pos")
            .agg(
                *(
                    F.expr(
                        f"sum(IF(kind = '{value_type}', count, 0)) AS {value_type}_count"
                    )
                    for value_type in value_types
                )
            )
        )
        return counts.withColumn(
            "column_name", F.get(F.lit(self.names), "pos")
        ).selectExpr(
            "column_name",
            """CASE WHEN date_count + other_count > 0 THEN 'string'
                    WHEN whole_count > 0 AND null_count + number_count = 0 THEN 'bigint'
                    ELSE 'double' END AS data_type""",
            "null_count",
            "whole_count + number_count AS number_count",
            "date_count",
            "other_count",
        )


def infer_column_types(records: DataFrame) -> DataFrame:
    """Infer each string column's data type from all its values, and report value counts by type.

    A column is ``bigint`` if it contains only integers, ``double`` if it contains only numbers
    and nulls, and ``string`` otherwise.
    """
    return Census.of(records, F.lit(True)).column_types()


def value_share(records: DataFrame, column: str = "property_type") -> DataFrame:
    """Return the row count and percentage for each distinct raw value of a column, including null."""
    counts = records.groupBy(column).agg(F.count("*").alias("row_count"))
    return counts.withColumn(
        "row_percent", percent("row_count", counts.agg(F.sum("row_count")).scalar())
    )


def null_counts(columns: Sequence[str]) -> CountExprs:
    """Return aggregate expressions for the row count and each column's null count, named by column position."""
    null_exprs = {
        f"nulls_{pos}": F.expr(f"count(*) - count(`{name}`)")
        for pos, name in enumerate(columns)
    }
    return {"row_count": F.count("*"), **null_exprs}


def null_profile(
    records: DataFrame | ObservedCounts, columns: Sequence[str] | None = None
) -> DataFrame:
    """Rank data columns by descending null count, using a single scan or observed :func:`null_counts`."""
    columns = columns or data_columns(records)
    return null_profile_from_counts(count_rows(records, null_counts(columns)), columns)


def null_profile_from_counts(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a :func:`null_profile` from a row of :func:`null_counts` for the same columns."""
    sort_keys = ", ".join(
        f"struct(-nulls_{pos} AS shortfall, '{name}' AS name)"
        for pos, name in enumerate(columns)
    )
    ranked = counts.selectExpr(
        "row_count", f"posexplode(sort_array(array({sort_keys})))"
    )
    missing_count = -F.col("col.shortfall")
    return ranked.select(
        F.col("col.name").alias("column_name"),
        missing_count.alias("missing_count"),
        percent(missing_count, "row_count").alias("missing_percent"),
        (missing_count * 10 > F.col("row_count") * 9).alias("above_90_percent"),
        (F.col("pos") + 1).alias("missing_rank"),
    )


def missing_summary(
    records: DataFrame | ObservedCounts, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the null count and percentage of each data column."""
    return null_profile(records, columns).select(*MISSING_SUMMARY_COLUMNS)


def drop_recommendations(
    profile: DataFrame, core_fields: Sequence[str] = CORE_FIELDS, threshold: float = 90
) -> DataFrame:
    """Recommend retaining or dropping each :func:`null_profile` column that is over ``threshold`` percent null."""
    recommendation = F.when(
        F.col("column_name").isin(*core_fields), "Retain core field"
    ).otherwise("Consider dropping")
    return profile.filter(F.col("missing_percent") > threshold).select(
        "column_name",
        "missing_count",
        "missing_percent",
        recommendation.alias("drop_recommendation"),
    )


def numeric_distribution(
    records: DataFrame | Stored, fields: Sequence[str] = PROFILED_FIELDS
) -> DataFrame:
    """Compute the min, max, mean and exact percentiles of each given field present in the table."""
    values = _materialise_typed(records, *fields)
    statistics = {
        "min_value": F.min,
        "max_value": F.max,
        "mean_value": F.avg,
        "median_value": 0.5,
    }
    percentiles = {f"p{pct:02d}": pct / 100 for pct in (1, 5, 25, 75, 95, 99)}
    return describe(values, values.frame.columns, statistics | percentiles)


def sale_to_list_measures() -> dict[str, Column]:
    """Return aggregates for the percentage sold above, below and at list, among sales with a positive list price."""
    close_price = F.col("close_price")
    list_price = F.col("list_price")
    conditions = {
        "above": close_price > list_price,
        "below": close_price < list_price,
        "at": close_price == list_price,
    }
    return {
        f"{name}_list_percent": F.avg(
            F.when(list_price > 0, condition.cast("int") * 100)
        )
        for name, condition in conditions.items()
    }


def market_summary(sales: DataFrame | Stored) -> DataFrame:
    """Return one row with mean and median close price, sale-to-list percentages and a closed-before-listed count.

    The last two are omitted if their input columns are missing.
    """
    values = _materialise_typed(
        sales, "close_price", "list_price", "close_date", "listing_contract_date"
    )
    measures = {
        "average_close_price": F.avg("close_price"),
        "median_close_price": median("close_price"),
    }
    if "list_price" in values.frame.columns:
        measures |= sale_to_list_measures()
    if {"close_date", "listing_contract_date"} <= set(values.frame.columns):
        measures["closed_before_listed"] = F.count_if(
            F.col("close_date") < F.col("listing_contract_date")
        )
    return summarise(values, [], measures)


def county_median_price(sales: DataFrame | Stored) -> DataFrame:
    """Compute the median close price per county, excluding null counties."""
    prices = _materialise_typed(sales, COUNTY, "close_price")
    county_prices = prices.derive(prices.frame.dropna(subset=COUNTY))
    return summarise(
        county_prices, [COUNTY], {"median_close_price": median("close_price")}
    )


def top_counties(sales: DataFrame | Stored, top_n: int = 10) -> DataFrame:
    """Rank the top counties by descending median close price, breaking ties by name."""
    sort_keys = county_median_price(sales).selectExpr(
        f"struct(isnull(median_close_price), -median_close_price, {COUNTY}, median_close_price) AS standing"
    )
    top_ranked = (
        sort_keys.orderBy("standing")
        .limit(top_n)
        .agg(F.sort_array(F.collect_list("standing")).alias("all"))
    )
    return top_ranked.select(F.posexplode("all")).selectExpr(
        f"col.{COUNTY}", "col.median_close_price", "pos + 1 AS price_rank"
    )


def with_removal_stats(counts: DataFrame) -> DataFrame:
    """Add ``rows_removed`` and ``kept_percent`` to the results of :func:`funnel_counts`."""
    return counts.withColumns(
        {
            "rows_removed": F.col("rows_loaded") - F.col("rows_kept"),
            "kept_percent": percent("rows_kept", "rows_loaded"),
        }
    )


def _materialise_typed(records: DataFrame | Stored, *columns: str) -> Stored:
    """Select, cast and materialise the given columns, skipping missing ones. ``Stored`` input must already be typed."""
    if isinstance(records, Stored):
        return records.derive(
            records.frame.select(
                *(name for name in columns if name in records.frame.columns)
            )
        )
    return materialise(
        select_typed(records, *(name for name in columns if name in records.columns))
    )
