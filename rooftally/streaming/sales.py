"""Structured Streaming pipelines for sold records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.functions.dates import year_month
from rooftally.operators.cleaning import INVALID_FLAG, flag_invalid_numeric
from rooftally.operators.features import add_price_metrics
from rooftally.operators.rates import attach_rates
from rooftally.operators.records import coerce, filter_property_type
from rooftally.plans.checkpoints import checkpoint
from rooftally.plans.shapes import union_by_name
from rooftally.schema import COUNTY, LANDING_TYPES, SOLD_COLUMNS, landed_schema
from rooftally.sources.batches import BatchTable, KeyedTable
from rooftally.sources.datasets import write_dataset
from rooftally.sources.extracts import FILLED, SOLD_BASE, SOLD_FILLED
from rooftally.streaming.feeds import run_stream

SOLD_SCHEMA = landed_schema(*LANDING_TYPES, *SOLD_COLUMNS)
TOTALS_SCHEMA = landed_schema(
    "row_id", "listing_key", "property_type", COUNTY, "close_date", "close_price"
)

ACCEPTED = "accepted"
QUARANTINED = "quarantined"

_FILE_KEY_COLUMNS = ("file_month", "variant")


def ingest_sales(
    sold: DataFrame,
    monthly_rates: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Cast and enrich Residential sales, append them to the ``sales`` table and return that table.

    The table is partitioned by ``route``: ``accepted``, or ``quarantined`` for invalid numeric values.
    A single commit covers both partitions, so each micro-batch is read once and written atomically.
    """
    spark = sold.sparkSession
    path = f"{output_dir}/sales"
    sales = attach_rates(
        coerce(filter_property_type(sold)), checkpoint(monthly_rates), "close_date"
    )
    route = F.when(F.col(INVALID_FLAG), QUARANTINED).otherwise(ACCEPTED)
    routed = (
        flag_invalid_numeric(add_price_metrics(sales))
        .withColumn("route", route)
        .drop(INVALID_FLAG)
    )
    run_stream(
        spark,
        routed.writeStream.format("parquet").partitionBy("route").option("path", path),
        output_dir,
        interval,
    )
    return spark.read.schema(routed.schema).parquet(path)


def county_month_totals_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table maintained by :func:`aggregate_by_county_month`."""
    return KeyedTable(spark, f"{output_dir}/totals", [COUNTY, "year_month"])


def aggregate_by_county_month(
    sold: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Maintain the sale count, volume, and average and maximum price by county and closing month.

    Records are deduplicated on listing key, county, date and price, however late a duplicate arrives.
    """
    spark = sold.sparkSession
    table = county_month_totals_table(spark, output_dir)
    typed = coerce(filter_property_type(sold), ["close_date", "close_price"])
    valid_records = typed.filter(
        "close_date IS NOT NULL AND close_price > 0"
    ).withColumns(
        {
            "unkeyed_row": F.when(F.isnull("listing_key"), F.col("row_id")),
            "batch_time": F.current_timestamp(),
        }
    )
    # Unlike dropDuplicates, an aggregation combines duplicates before the shuffle. A sale is new when
    # its earliest and latest batch timestamps are equal.
    sales = valid_records.groupBy(
        "listing_key", "unkeyed_row", COUNTY, "close_date", "close_price"
    ).agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))

    def upsert_totals(batch_df: DataFrame, batch_id: int) -> None:
        new_sales = batch_df.filter("is_new").withColumn(
            "year_month", year_month("close_date")
        )
        partial_totals = [
            new_sales.selectExpr(
                *table.keys,
                "is_new",
                "1L AS sale_count",
                "close_price AS sales_volume",
                "close_price AS max_close_price",
            )
        ]
        if batch_id:
            partial_totals.append(table.current(before=batch_id))
        totals = union_by_name(partial_totals).groupBy(*table.keys)
        totals = totals.agg(
            F.expr("sum(sale_count) AS sale_count"),
            F.expr("sum(sales_volume) AS sales_volume"),
            F.expr("sum(sales_volume) / sum(sale_count) AS average_close_price"),
            F.expr("max(max_close_price) AS max_close_price"),
            F.expr("bool_or(is_new) AS changed"),
        )
        table.upsert(totals.filter("changed").drop("changed"), batch_id)

    run_stream(
        spark,
        sales.writeStream.outputMode("update").foreachBatch(upsert_totals),
        output_dir,
        interval,
    )
    return table.current()


def ingest_month_revisions(
    base: DataFrame,
    filled: DataFrame,
    output_dir: str,
    interval: str | None = None,
    prefix: str = "",
) -> DataFrame:
    """Maintain the Residential sold table from base and filled files that may arrive in any order.

    The table is partitioned by month and variant. The first row of a filled file marks its month as
    revised, which supersedes that month's base partitions without rewriting them. Base rows that arrive
    later for that month are dropped. Read the table with :func:`read_current_sold`.
    """
    spark = base.sparkSession
    sold_table, revisions_table = _sold_tables(spark, output_dir)
    combined_stream = union_by_name(
        stream.withColumns(
            {"file_month": extract.month(prefix), "variant": F.lit(extract.variant)}
        )
        for stream, extract in ((base, SOLD_BASE), (filled, SOLD_FILLED))
    ).filter("file_month IS NOT NULL")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        revisions_table.append(
            batch_df.filter(F.col("variant") == FILLED).select("file_month").distinct(),
            batch_id,
        )
        current_df = batch_df.filter(
            _is_current_file(
                revisions_table, revisions_table.batches(before=batch_id + 1)
            )
        )
        sold_table.append(
            filter_property_type(current_df), batch_id, partition_by=_FILE_KEY_COLUMNS
        )

    run_stream(
        spark,
        combined_stream.writeStream.foreachBatch(write_batch),
        output_dir,
        interval,
    )
    return read_current_sold(spark, output_dir)


def read_current_sold(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the table maintained by :func:`ingest_month_revisions`, pruning superseded partitions."""
    sold_table, revisions_table = _sold_tables(spark, output_dir)
    batch_ids = sold_table.batches()
    stored_df = sold_table.read(
        batch_ids, landed_schema(*SOLD_SCHEMA.names, *_FILE_KEY_COLUMNS)
    )
    return stored_df.filter(_is_current_file(revisions_table, batch_ids)).drop(
        "batch", "variant"
    )


def compact_sold(spark: SparkSession, source_dir: str, target_path: str) -> None:
    """Compact :func:`read_current_sold` into a month-partitioned dataset without superseded rows or small files."""
    write_dataset(
        read_current_sold(spark, source_dir), target_path, partition_by="file_month"
    )


def _sold_tables(spark: SparkSession, output_dir: str) -> tuple[BatchTable, BatchTable]:
    return BatchTable(spark, f"{output_dir}/sold"), BatchTable(
        spark, f"{output_dir}/revised_months"
    )


def _is_current_file(revisions_table: BatchTable, batch_ids: Sequence[int]) -> Column:
    """Return a predicate for rows whose source file is not superseded as of the given batches.

    The list collected to the driver is small: at most one entry per calendar month.
    """
    revised_months = (
        revisions_table.read(batch_ids, landed_schema("file_month"))
        .agg(F.collect_set("file_month"))
        .first()[0]
    )
    return (F.col("variant") == FILLED) | ~F.col("file_month").isin(revised_months)
