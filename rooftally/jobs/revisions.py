"""Incrementally update the stored sold tables as revised and corrected extracts arrive."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rooftally.errors import MissingColumnError
from rooftally.functions.parsing import parse_date
from rooftally.operators.records import coerce
from rooftally.plans.checkpoints import materialise_as_parquet
from rooftally.plans.shapes import first_per_group, literal_map, union_by_name
from rooftally.schema import COORDINATES, SOLD, landed_schema
from rooftally.sources.batches import KeyedTable
from rooftally.sources.datasets import Output
from rooftally.sources.extracts import (
    BASE,
    FILLED,
    ExtractSource,
    drop_fill_markers,
    collect_monthly_files,
    file_names_by_month,
)
from rooftally.sources.filesystem import exists
from rooftally.sources.tables import repartition_if_needed

SOLD_BY_MONTH_TABLE = "sold_by_month"
LATEST_SALES_TABLE = "latest_sales"

_MONTH_SUMMARY_INPUTS = landed_schema(
    "source_file", "landed_at", "close_price", *COORDINATES, "file_month"
)

# A listing's current record is the one that sorts highest on these columns; nulls sort lowest.
_PRECEDENCE_COLUMNS = ("changed_at", "is_revision", "row_id")
_CHANGE_DATE_COLUMN = "contract_status_change_date"


def apply_month_revisions(source: ExtractSource, output: Output) -> DataFrame:
    """Update the ``sold_by_month`` table and return a summary of each month.

    Base files are written first, then filled files overwrite their month partitions. Only partitions that differ
    from the source file are written, so a rerun repairs an interrupted write and leaves the rest untouched.
    """
    spark = output.spark
    table_path = output.path(SOLD_BY_MONTH_TABLE)
    files = collect_monthly_files(source.manifest([SOLD]))
    base_files, filled_files = (
        file_names_by_month(files, variant) for variant in (BASE, FILLED)
    )
    source_df = source.read(SOLD, files)

    def read_target() -> DataFrame:
        return spark.read.schema(_MONTH_SUMMARY_INPUTS).parquet(table_path)

    source_stats = _collect_file_stats(source_df)
    target_stats = (
        _collect_file_stats(read_target()) if exists(spark, table_path) else {}
    )
    changed_files = {
        name for name, stats in source_stats.items() if target_stats.get(name) != stats
    }
    unrevised_files = {
        name
        for month, name in base_files.items()
        if filled_files.get(month) not in target_stats
    }
    _overwrite_month_partitions(source_df, changed_files & unrevised_files, table_path)
    _overwrite_month_partitions(
        source_df, changed_files & set(filled_files.values()), table_path
    )

    replaced_counts = {
        name: source_stats[base_files[month]].rows
        for month, name in filled_files.items()
        if base_files.get(month) in source_stats
    }
    return (
        coerce(read_target())
        .groupBy("file_month", "source_file")
        .agg(
            F.count("*").alias("row_count"),
            F.zeroifnull(
                literal_map(replaced_counts, "map<string, bigint>")[
                    F.col("source_file")
                ]
            ).alias("replaced_rows"),
            F.expr("count(latitude, longitude) AS rows_with_coordinates"),
            F.sum("close_price").alias("close_price_total"),
        )
    )


def get_latest_sales_table(output: Output) -> KeyedTable:
    """Return the table holding the latest raw record for each sold listing."""
    return KeyedTable(output.spark, output.path(LATEST_SALES_TABLE), ["listing_key"])


def upsert_sales_batch(
    batch_df: DataFrame, batch_name: str, output: Output, is_revision: bool = False
) -> None:
    """Upsert sold records into :func:`get_latest_sales_table`; rows with a null key go to ``unkeyed/<batch_name>``.

    Precedence is latest status change, then revisions, then highest ``row_id``. Only records that supersede
    the stored ones are written, so the upsert is idempotent and batches may arrive in any order.

    Raw files from the service have no ``row_id``. Their records are assigned ids above the stored maximum,
    so the later batch takes precedence when dates tie.
    """
    if "listing_key" not in batch_df.columns:
        raise MissingColumnError(f"delivery {batch_name} has no listing key")
    table = get_latest_sales_table(output)
    batch_ids = table.batches()
    batch_df = drop_fill_markers(batch_df)
    if "row_id" not in batch_df.columns:
        max_row_id = (
            table.current().agg(F.zeroifnull(F.max("row_id"))).first()[0]
            if batch_ids
            else 0
        )
        ingestion_cols = {
            "row_id": F.monotonically_increasing_id() + max_row_id + 1,
            "source_file": F.lit(batch_name),
        }
        batch_df = materialise_as_parquet(batch_df.withColumns(ingestion_cols)).frame
    output.within("unkeyed").write_dataset(
        batch_name, batch_df.filter("listing_key IS NULL")
    )

    change_date = (
        F.col(_CHANGE_DATE_COLUMN)
        if _CHANGE_DATE_COLUMN in batch_df.columns
        else F.lit(None)
    )
    ranking_cols = {
        "changed_at": parse_date(change_date.cast("string")),
        "is_revision": F.lit(is_revision),
        "_stored": F.lit(False),
    }
    candidate_dfs = [
        batch_df.filter("listing_key IS NOT NULL").withColumns(ranking_cols)
    ]
    if batch_ids:
        candidate_dfs.append(
            table.current().select(
                *table.keys, *_PRECEDENCE_COLUMNS, F.lit(True).alias("_stored")
            )
        )
    sort_order = [
        F.desc_nulls_last(column) for column in (*_PRECEDENCE_COLUMNS, "_stored")
    ]
    latest_df = first_per_group(union_by_name(candidate_dfs), table.keys, sort_order)
    table.upsert(
        latest_df.filter("NOT _stored").drop("_stored"), max(batch_ids, default=-1) + 1
    )


def _collect_file_stats(df: DataFrame) -> dict[str, Row]:
    """Collect the row count and landing time of each file. Files are monthly, so the result is small."""
    stats_df = df.groupBy("source_file").agg(
        F.count("*").alias("rows"), F.max("landed_at")
    )
    return {row.source_file: row for row in stats_df.collect()}


def _overwrite_month_partitions(
    df: DataFrame, file_names: set[str], table_path: str
) -> None:
    updates_df = repartition_if_needed(
        df.filter(F.col("source_file").isin(file_names)), by="source_file"
    )
    updates_df.write.option("partitionOverwriteMode", "dynamic").parquet(
        table_path, "overwrite", partitionBy="file_month"
    )
