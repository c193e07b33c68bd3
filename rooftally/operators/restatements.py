"""Point-in-time reconstruction of past monthly runs and the restatements caused by late or revised files."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.dates import (
    format_month_index,
    date_to_month_index,
    parse_month_index,
    parse_month_index_column,
    year_month,
)
from rooftally.operators.records import filter_property_type, select_typed
from rooftally.plans.checkpoints import checkpoint
from rooftally.plans.joins import lookup
from rooftally.plans.quantiles import median, summarise
from rooftally.plans.shapes import literal_map
from rooftally.schema import COUNTY

_GROUP_KEYS = (COUNTY, "year_month")


@dataclass(frozen=True)
class RunSchedule:
    """Monthly runs at the start of ``day`` through ``last_run``, reading prior months' files from ``start_month`` on."""

    start_month: str
    last_run: str
    day: int = 15

    def with_visibility(self, records: DataFrame, is_revised: Column) -> DataFrame:
        """Add each record's validity interval as run month indexes, dropping records that no run used.

        ``since`` (inclusive) is the first run after both the record's landing time and its file month. ``until``
        (exclusive) is one past ``last_run`` or, for a base record, the first run that sees a revision of its month.
        """
        first_run_after_landing = date_to_month_index("landed_at") + (
            F.day("landed_at") >= self.day
        ).cast("int")
        valid_from = F.greatest(
            first_run_after_landing, parse_month_index_column("file_month") + 1
        )
        eligible_records = records.filter(
            F.col("file_month") >= self.start_month
        ).withColumn("since", valid_from)
        # Safe to collect: one row per calendar month.
        first_revision_runs = dict(
            eligible_records.filter(is_revised)
            .groupBy("file_month")
            .agg(F.min("since"))
            .collect()
        )
        superseded_at = F.when(
            ~is_revised,
            literal_map(first_revision_runs, "map<string, int>")[F.col("file_month")],
        )
        return eligible_records.withColumn(
            "until", F.least(superseded_at, F.lit(parse_month_index(self.last_run) + 1))
        ).filter("since < until")

    def files_used(self, visible_records: DataFrame) -> DataFrame:
        """Return the source files used by each run and the number of rows that had landed from each."""
        interval_counts = visible_records.groupBy(
            "source_file", "since", "until"
        ).count()
        by_run = interval_counts.withColumn(
            "run", F.expr("explode(sequence(since, until - 1))")
        )
        run_month = format_month_index(F.col("run")).alias("run_month")
        return by_run.groupBy(run_month, "source_file").agg(
            F.sum("count").alias("rows")
        )

    def county_figures(self, visible_records: DataFrame) -> DataFrame:
        """Compute sale count and median price per run, county and closing month, with the previous run's values.

        A group's metrics change only in the few runs where it gains or loses sales. Medians are computed only for
        those runs and forward-filled, which avoids duplicating each sale for every run.
        """
        typed_sales = select_typed(
            filter_property_type(visible_records),
            COUNTY,
            "close_date",
            "close_price",
            "since",
            "until",
        )
        valid_sales = typed_sales.filter("close_date IS NOT NULL AND close_price > 0")
        sales = checkpoint(
            valid_sales.withColumn("year_month", year_month("close_date")).drop(
                "close_date"
            )
        )
        change_points = sales.groupBy(*_GROUP_KEYS).agg(
            F.array_union(F.collect_set("since"), F.collect_set("until")).alias("turns")
        )
        sales_by_interval = (
            lookup(sales, change_points, _GROUP_KEYS, "inner")
            .withColumn(
                "start",
                F.expr(
                    "explode(filter(turns, turn -> since <= turn AND turn < until))"
                ),
            )
            .selectExpr(
                *_GROUP_KEYS,
                "start",
                "array_min(filter(turns, turn -> turn > start)) AS stop",
                "close_price",
            )
        )
        interval_metrics = summarise(
            sales_by_interval,
            [*_GROUP_KEYS, "start", "stop"],
            {"sales": F.count("*"), "price": median("close_price")},
        )
        by_run = interval_metrics.withColumn(
            "run",
            F.expr(
                f"explode(sequence(start, least(stop, {parse_month_index(self.last_run)})))"
            ),
        )
        return by_run.groupBy(
            format_month_index(F.col("run")).alias("run_month"), *_GROUP_KEYS
        ).agg(
            F.expr("max(IF(run < stop, sales, 0)) AS sale_count"),
            F.expr("max(IF(run < stop, price, NULL)) AS median_close_price"),
            F.expr("max(IF(run > start, sales, 0)) AS previous_sale_count"),
            F.expr("max(IF(run > start, price, NULL)) AS previous_median_close_price"),
        )
