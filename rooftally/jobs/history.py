"""Maintain history tables for listing status and price, and for the metrics published by past runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.operators.history import (
    STATE_KEY,
    TRACKED_COLUMNS,
    assign_version_numbers,
)
from rooftally.operators.records import filter_property_type, select_typed
from rooftally.operators.restatements import RunSchedule
from rooftally.plans.checkpoints import checkpoint
from rooftally.plans.concurrency import run_concurrently
from rooftally.plans.joins import lookup
from rooftally.schema import SOLD
from rooftally.sources.batches import KeyedTable
from rooftally.sources.datasets import Output
from rooftally.sources.extracts import (
    FILLED,
    ExtractSource,
    collect_monthly_files,
    file_names_by_month,
)

LISTING_STATES_TABLE = "listing_states"
MONTHLY_METRICS_TABLE = "monthly_figures"

_CHANGE_DATE_COLUMN = "contract_status_change_date"


def upsert_listing_batch(batch_df: DataFrame, batch_name: str, output: Output) -> None:
    """Upsert Residential listing records into the history table.

    Rows with a null key or change date are quarantined in ``set_aside/<batch_name>``. The table keeps every dated
    state, including unchanged ones, because a late-arriving record can make any of them the start of a new version.
    Versions are recomputed only for listings in this batch and committed together, so batches can be applied in any
    order and replayed idempotently.
    """
    typed_df = select_typed(
        filter_property_type(batch_df),
        "listing_key",
        _CHANGE_DATE_COLUMN,
        "row_id",
        *TRACKED_COLUMNS
    )
    incoming_df = checkpoint(
        typed_df.withColumnRenamed(_CHANGE_DATE_COLUMN, "changed_at")
    )
    output.within("set_aside").write_dataset(
        batch_name, incoming_df.filter("listing_key IS NULL OR changed_at IS NULL")
    )

    table = _get_states_table(output)
    states_df = incoming_df.dropna(subset=STATE_KEY)
    batch_ids = table.batches()
    if batch_ids:
        affected_states_df = lookup(
            table.current(),
            states_df.select("listing_key").distinct(),
            ["listing_key"],
            "left_semi",
        )
        states_df = states_df.unionByName(affected_states_df.select(*states_df.columns))
    table.upsert(assign_version_numbers(states_df), max(batch_ids, default=-1) + 1)


def read_listing_history(output: Output) -> DataFrame:
    """Return each listing's status and asking price history as SCD Type 2 versions with validity periods."""
    versions_df = _get_states_table(output).current().filter("opens_version")
    validity_exprs = (
        "changed_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )
    return versions_df.selectExpr(
        "listing_key", "version_number", "row_id", *TRACKED_COLUMNS, *validity_exprs
    )


def backfill_monthly_metrics(
    source: ExtractSource, output: Output, schedule: RunSchedule
) -> DataFrame:
    """Backfill county metrics for every past run, partitioned by run month, and report the files each run used."""
    files = collect_monthly_files(source.manifest([SOLD]))
    is_revised = F.col("source_file").isin(
        list(file_names_by_month(files, FILLED).values())
    )
    sales_df = schedule.with_visibility(source.read(SOLD, files), is_revised)
    metrics_df, _ = run_concurrently(
        output.spark,
        lambda: output.write_dataset(
            MONTHLY_METRICS_TABLE,
            schedule.county_figures(sales_df),
            partition_by="run_month",
        ),
        lambda: output.write_report(
            "files_used",
            schedule.files_used(sales_df).orderBy("run_month", "source_file"),
        ),
    )
    return metrics_df


def _get_states_table(output: Output) -> KeyedTable:
    return KeyedTable(output.spark, output.path(LISTING_STATES_TABLE), STATE_KEY)
