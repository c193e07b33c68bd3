"""Profile the sold extracts: column types, null counts, distributions and summary metrics."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.errors import MissingColumnError
from rooftally.functions.numbers import percent
from rooftally.operators import profiling
from rooftally.operators.records import (
    filter_property_type,
    has_property_type,
    select_typed,
)
from rooftally.plans.checkpoints import checkpoint, materialise
from rooftally.plans.concurrency import run_concurrently
from rooftally.plans.shapes import explode_records, union_by_name
from rooftally.plans.tallies import counts_to_df
from rooftally.schema import COUNTY, KEY_FIELDS, PROFILED_FIELDS, SOLD
from rooftally.sources.datasets import Output
from rooftally.sources.extracts import ExtractSource
from rooftally.sources.monthly import FIRST_MONTH, plan_load

REQUIRED_COLUMNS = ("property_type", "close_price")

_PROFILE_INPUT_COLUMNS = (
    COUNTY,
    "close_date",
    "listing_contract_date",
    *PROFILED_FIELDS,
)

# Maps each summary column to its (report, item) key in Profile.figures().
_SUMMARY_METRICS = {
    "residential_rows": ("shape", "rows"),
    "above_list_percent": ("sale_to_list", "above"),
    "below_list_percent": ("sale_to_list", "below"),
    "at_list_percent": ("sale_to_list", "at"),
    "closed_before_listed": ("date_order", "closed_before_listed"),
}


@dataclass(frozen=True)
class Profile:
    """The main profiling reports for a feed. ``top_counties`` is None if the feed has no county column."""

    column_count: int
    headline: DataFrame
    distribution: DataFrame
    top_counties: DataFrame | None

    def figures(self) -> DataFrame:
        """Return metrics in long format (``report``, ``item``, ``figure``) to compare feeds with different schemas."""
        metrics = {
            key: F.col(name)
            for name, key in _SUMMARY_METRICS.items()
            if name in self.headline.columns
        }
        metrics["shape", "columns"] = F.lit(self.column_count)
        metric_rows = (
            {
                "report": F.lit(report),
                "item": F.lit(item),
                "figure": value.cast("double"),
            }
            for (report, item), value in metrics.items()
        )
        metric_dfs = [
            self.headline.select(explode_records(metric_rows)),
            self.distribution.select(F.lit("median"), "field", "median_value"),
        ]
        if self.top_counties is not None:
            metric_dfs.append(
                self.top_counties.select(
                    F.lit("top_counties"), COUNTY, "median_close_price"
                )
            )
        return union_by_name(df.toDF("report", "item", "figure") for df in metric_dfs)


def profile_sold(
    source: ExtractSource,
    output: Output,
    as_of: date,
    start_month: str = FIRST_MONTH,
    save_dataset: bool = False,
) -> DataFrame:
    """Write the profile reports and, optionally, the Residential dataset. Return the summary row."""
    load_plan = plan_load(source, as_of, start_month, feeds=[SOLD], cap_rule="sold")
    sold_df = load_plan.read(SOLD)
    metadata_cols = F.lit(load_plan.end_month).alias("end_month"), F.lit(
        len(load_plan.files)
    ).cast("long").alias("files_used")
    profile = profile_records(sold_df, output, *metadata_cols)
    if save_dataset:
        output.write_dataset(
            f"sold_residential_{load_plan.span}", filter_property_type(sold_df)
        )
    return profile.headline


def profile_records(
    sold_df: DataFrame, output: Output, *metadata_cols: Column
) -> Profile:
    """Write the profile reports for sold records, prepending ``metadata_cols`` to the summary row.

    :data:`REQUIRED_COLUMNS` must be present; metrics that depend on any other missing column are skipped.
    One full scan collects counts, types and nulls, and numeric and date columns are parsed only once.
    """
    if missing_columns := [
        name for name in REQUIRED_COLUMNS if name not in sold_df.columns
    ]:
        raise MissingColumnError(
            f"cannot profile a sold feed without {' and '.join(missing_columns)}"
        )
    table_stats, sales = run_concurrently(
        output.spark,
        lambda: profiling.Census.of(sold_df, has_property_type()),
        lambda: materialise(
            select_typed(
                filter_property_type(sold_df),
                *(name for name in _PROFILE_INPUT_COLUMNS if name in sold_df.columns),
            )
        ),
    )
    rows_loaded, residential_rows = (
        F.lit(count).cast("long") for count in (table_stats.rows, table_stats.kept_rows)
    )
    row_count_cols = (
        rows_loaded.alias("rows_loaded"),
        residential_rows.alias("residential_rows"),
        percent(residential_rows, rows_loaded).alias("residential_percent"),
    )
    summary_df, distribution_df, top_counties_df = run_concurrently(
        output.spark,
        lambda: checkpoint(
            profiling.market_summary(sales).select(*metadata_cols, *row_count_cols, "*")
        ),
        lambda: checkpoint(profiling.numeric_distribution(sales)),
        lambda: profiling.top_counties(sales) if COUNTY in sold_df.columns else None,
    )
    null_profile_df = table_stats.null_profile()
    reports = {
        "column_types": lambda: table_stats.column_types()
        .coalesce(1)
        .sortWithinPartitions("column_name"),
        "property_types": lambda: profiling.value_share(sold_df).orderBy(
            F.desc("row_count"), "property_type"
        ),
        "table_shape": lambda: counts_to_df(
            output.spark,
            {"row_count": table_stats.rows, "column_count": len(table_stats.names)},
        ),
        "null_summary": lambda: null_profile_df,
        "high_missing_columns": lambda: profiling.drop_recommendations(null_profile_df),
        "numeric_distribution": lambda: distribution_df,
        "key_field_distribution": lambda: distribution_df.filter(
            F.col("field").isin(*KEY_FIELDS)
        ),
        "headline": lambda: summary_df,
    }
    output.write_reports(
        reports
        if top_counties_df is None
        else {"top_counties_by_median_price": lambda: top_counties_df, **reports}
    )
    return Profile(len(table_stats.names), summary_df, distribution_df, top_counties_df)
