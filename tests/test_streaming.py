"""Tests that streaming output is independent of record order, micro-batch boundaries and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rooftally.queries.catalog import equivalent_sql, named_queries
from rooftally.schema import RATE
from rooftally.sources.batches import BatchTable
from rooftally.streaming import feeds, listings, sales
from rooftally.streaming.feeds import backfill_feed, read_feed
from tests.builders import frame, make_record_table, make_sold_df
from tests.compare import assert_matches_sql, assert_rows_equal


class Inbox:
    """A streaming source directory that tests write Parquet files to."""

    def __init__(self, folder: Path):
        self.folder = folder
        folder.mkdir()

    def deliver(self, *rows):
        pq.write_table(
            make_record_table(rows),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )

    def stream(self, spark):
        return read_feed(spark, str(self.folder), sales.SOLD_SCHEMA, files_per_batch=1)


@pytest.mark.parametrize(
    "name, stop_after_writing",
    [
        ("stream_county_month_totals", True),
        ("stream_county_month_totals", False),
        ("stream_month_revisions", True),
        ("stream_listing_state", True),
        ("stream_listing_sale_match", True),
        ("stream_district_activity", False),
    ],
)
def test_stream_recovers_from_mid_batch_failure(
    spark, odd_market, tmp_path, monkeypatch, name, stop_after_writing
):
    query = named_queries()[name]
    original_append = BatchTable.append

    def fail_on_second_batch(table, rows, batch, **options):
        if batch != 1 or stop_after_writing:
            original_append(table, rows, batch, **options)
        if batch == 1:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(BatchTable, "append", fail_on_second_batch)
        query(spark, odd_market, str(tmp_path))
    assert_matches_sql(
        query(spark, odd_market, str(tmp_path)), equivalent_sql(name), odd_market
    )
    assert (tmp_path / "checkpoint/commits/2").exists()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_invalid_sales_are_quarantined_and_restart_reads_only_new_files(
    spark, tmp_path
):
    inbox = Inbox(tmp_path / "inbox")
    rates = frame(spark, year_month=["2024-01"], rate_30yr_fixed=[6.5])
    inbox.deliver(
        {"listing_key": "a"},
        {"listing_key": "b", "living_area": 0},
        {"property_type": "Land"},
    )
    sales.ingest_sales(inbox.stream(spark), rates, str(tmp_path / "job"))
    inbox.deliver({"listing_key": "c", "close_date": "2001-01-01"})
    ingested = sales.ingest_sales(inbox.stream(spark), rates, str(tmp_path / "job"))
    expected = [
        ("a", "accepted", 6.5),
        ("b", "quarantined", 6.5),
        ("c", "accepted", None),
    ]
    assert_rows_equal(ingested.select("listing_key", "route", RATE), expected)


def test_alerts_are_not_duplicated_after_restart(spark, tmp_path):
    inbox = Inbox(tmp_path / "inbox")
    closed_sales = make_sold_df(spark, {"close_price": 10}, {"close_price": 20})
    for row_id, price in ((1, 99), (2, 1)):
        inbox.deliver(
            {"row_id": row_id, "list_price": price},
            {"row_id": 10 + row_id, "list_price": 15},
        )
        alerts = listings.alert_on_asking_prices(
            inbox.stream(spark), closed_sales, str(tmp_path / "job")
        )
    assert_rows_equal(alerts.select("row_id", "direction"), [(1, "high"), (2, "low")])


def test_multi_file_table_is_backfilled_in_bounded_batches_without_staging(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(feeds, "MAX_FILES_PER_BATCH", 2)
    inbox = Inbox(tmp_path / "table")
    for row_id in range(4):
        inbox.deliver({"row_id": row_id, "listing_key": "same sale"})
    stream = backfill_feed(
        spark,
        str(inbox.folder),
        sales.TOTALS_SCHEMA,
        str(tmp_path / "staging"),
        batches=1,
    )
    totals = sales.aggregate_by_county_month(stream, str(tmp_path / "job"))
    assert_rows_equal(totals.select("year_month", "sale_count"), [("2024-01", 1)])
    assert sales.county_month_totals_table(spark, str(tmp_path / "job")).batches() == [
        0,
        1,
    ]
    assert not (tmp_path / "staging").exists()


def test_any_revision_row_permanently_supersedes_base_rows_for_its_month(
    spark, tmp_path
):
    base = Inbox(tmp_path / "base")
    revisions = Inbox(tmp_path / "filled")

    def ingest_and_get_keys():
        ingested = sales.ingest_month_revisions(
            base.stream(spark), revisions.stream(spark), str(tmp_path / "job")
        )
        return sorted(row.listing_key for row in ingested.collect())

    base.deliver(
        {"listing_key": "january"},
        {"listing_key": "february", "source_file": "Sold202402.csv"},
    )
    assert ingest_and_get_keys() == ["february", "january"]
    revisions.deliver({"source_file": "Sold202401_filled.csv", "property_type": "Land"})
    assert ingest_and_get_keys() == ["february"]
    base.deliver({"listing_key": "late january"})
    revisions.deliver(
        {"source_file": "Sold202401_filled.csv", "listing_key": "revised"}
    )
    assert ingest_and_get_keys() == ["february", "revised"]
    sales.compact_sold(spark, str(tmp_path / "job"), str(tmp_path / "compact"))
    compacted = spark.read.parquet(str(tmp_path / "compact")).select(
        "file_month", "listing_key"
    )
    assert_rows_equal(compacted, [(202401, "revised"), (202402, "february")])
