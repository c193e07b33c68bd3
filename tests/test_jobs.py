"""Tests for batch job outputs, idempotency and failure recovery."""

import csv
import logging
from datetime import date
from pathlib import Path

import pytest

from rooftally.cli import main
from rooftally.errors import MissingColumnError, ReconciliationError
from rooftally.jobs import monthly
from rooftally.jobs.clean import clean_dataset
from rooftally.jobs.combine import combine_extracts
from rooftally.jobs.enrich import enrich_extracts
from rooftally.jobs.features import build_features
from rooftally.jobs.history import read_listing_history, upsert_listing_batch
from rooftally.jobs.outliers import screen_dataset
from rooftally.jobs.profile import profile_records
from rooftally.jobs.reconciliation import reconcile_counts
from rooftally.jobs.revisions import (
    SOLD_BY_MONTH_TABLE,
    apply_month_revisions,
    get_latest_sales_table,
    upsert_sales_batch,
)
from rooftally.operators.cleaning import cleaning_report
from rooftally.operators.profiling import missing_summary
from rooftally.operators.segments import STRICT_SEGMENTS
from rooftally.schema import DISTRICT, RATE
from rooftally.sources.csv_files import header_of
from rooftally.sources.datasets import Output
from rooftally.sources.extracts import LandedTables
from tests.builders import (
    COLUMNS,
    box,
    make_geojson,
    make_record_table,
    make_sold_df,
    write_landing,
)
from tests.compare import assert_rows_equal, physical_plan, read_report

AS_OF = date(2024, 4, 10)
RATES = [("2024-01-04", "6"), ("2024-01-11", "7")]
DISTRICTS = [("Valley", "Unified", [[box(-119, 34, -118, 35)]])]
RECORDS = {
    "sold_extracts": [
        *(
            {"close_price": price}
            for price in (400_000, 450_000, 500_000, 550_000, 9_000_000)
        ),
        {"bedrooms_total": -1, "county_or_parish": "Birch"},
        {"property_type": "Land"},
        {"source_file": "Sold202403.csv", "listing_key": "replaced"},
    ],
    "sold_revisions": [
        {
            "source_file": "Sold202403_filled.csv",
            "listing_key": "R1",
            "close_date": "2024-03-05",
        }
    ],
    "listing_extracts": [
        {"source_file": "Listing202403.csv", "listing_contract_date": "2024-01-02"}
    ],
}

# Synthetic test data: a duplicate record, null keys, null placeholder strings and malformed numbers.
EDGE_CASE_SALES = [
    *[{"row_id": 1, "listing_key": "twice", "close_price": 400_000}] * 2,
    {
        "listing_key": None,
        "county_or_parish": None,
        "latitude": None,
        "close_price": 450_000,
    },
    {"city": "NA", "postal_code": "", "close_price": "12d", "close_date": "soon"},
    *[{"bathrooms_total_integer": -1}] * 2,
    {"close_price": 9_000_000},
]


@pytest.fixture
def landing(tmp_path):
    return write_landing(tmp_path / "landing", RATES, DISTRICTS, **RECORDS)


@pytest.fixture
def delivered(tmp_path):
    """Write the test records as raw files in the formats used by the listing service and data publishers."""
    raw_dir = tmp_path / "delivered"
    raw_dir.mkdir()
    for table, rows in RECORDS.items():
        records = make_record_table(rows, table).to_pylist()
        for name in {record["source_file"] for record in records}:
            csv_rows = (
                [record[c] for c in COLUMNS[table]]
                for record in records
                if record["source_file"] == name
            )
            with (raw_dir / name).open("w", newline="") as file:
                csv.writer(file).writerows([map(header_of, COLUMNS[table]), *csv_rows])
    (raw_dir / "rates.csv").write_text(
        "\n".join(map(",".join, [("day", "percent"), *RATES]))
    )
    (raw_dir / "districts.geojson").write_text(make_geojson(DISTRICTS))
    return str(raw_dir)


def run(command, input_path, output, *options):
    assert (
        main([command, "--input", input_path, "--output", output.folder, *options]) == 0
    )


def list_output_dirs(output):
    return {entry.name for entry in Path(output.folder).iterdir() if entry.is_dir()}


def column(output, report_name, column_name):
    return [row[column_name] for row in read_report(output.path(report_name))]


def list_part_files(directory):
    return set(Path(directory).rglob("part-*"))


def test_combine_reports_missing_months_and_row_counts(delivered, output):
    run("combine", delivered, output, "--as-of", str(AS_OF))
    keys = column(output, "combined_sold_residential_202401_202403", "listing_key")
    assert sorted(keys) == ["K1", "K2", "K3", "K4", "K5", "K6", "R1"]
    assert column(output, "missing_months", "file_month") == [
        "202401",
        "202402",
        "202402",
    ]
    assert column(output, "load_audit", "rows_loaded") == ["1", "1", "7", "1", "8"]
    assert column(output, "reconciliation", "found") == ["8", "7", "1", "1"]


def test_profile_writes_all_reports(landing, output):
    run("profile", landing, output, "--as-of", "2025-01-01", "--save")
    assert "sold_residential_202401_202403" in list_output_dirs(output)
    assert column(output, "property_types", "property_type") == ["Residential", "Land"]
    assert read_report(output.path("table_shape")) == [
        {"row_count": "8", "column_count": "51"}
    ]
    assert column(output, "null_summary", "missing_rank") == [
        str(rank) for rank in range(1, 52)
    ]
    assert "year_built" in column(output, "high_missing_columns", "column_name")
    assert len(column(output, "column_types", "data_type")) == 51
    assert len(column(output, "numeric_distribution", "field")) == 9
    assert column(output, "key_field_distribution", "median_value") == [
        "500000.0",
        "2000.0",
        "20.0",
    ]
    assert column(output, "top_counties_by_median_price", "county_or_parish") == [
        "Alder",
        "Birch",
    ]


def test_profile_allows_missing_optional_columns_but_requires_close_price(
    spark, output
):
    sales_df = make_sold_df(
        spark, {"close_price": 1}, {"close_price": 4}, {"property_type": "Land"}
    )
    profile = profile_records(
        sales_df.select("property_type", "close_price", "close_date"), output
    )
    assert_rows_equal(
        profile.figures(),
        [
            ("shape", "rows", 2.0),
            ("shape", "columns", 3.0),
            ("median", "close_price", 2.5),
        ],
    )
    assert "null_summary" in list_output_dirs(
        output
    ) and "top_counties_by_median_price" not in list_output_dirs(output)
    with pytest.raises(MissingColumnError, match="close_price"):
        profile_records(sales_df.drop("close_price"), output)


def test_enrich_warns_on_missing_rates_and_can_skip_saving_datasets(
    spark, landing, output, caplog
):
    with caplog.at_level(logging.WARNING):
        rates_path = f"{landing}/mortgage_rates.parquet"
        enrich_extracts(
            LandedTables(spark, landing), rates_path, output, AS_OF, save_datasets=False
        )
    assert "1 of 7 sold rows have no mortgage rate" in caplog.messages
    assert list_output_dirs(output) == {
        "rate_coverage",
        "missing_months",
        "sold_preview",
        "listing_preview",
    }
    assert column(output, "sold_preview", RATE) == ["6.5"] * 5


def test_pipeline_runs_end_to_end_on_raw_files_with_csv_intermediates(
    delivered, output
):
    input_args = [
        "--rates",
        f"{delivered}/rates.csv",
        "--boundaries",
        f"{delivered}/districts.geojson",
    ]
    run(
        "monthly",
        delivered,
        output,
        "--as-of",
        str(AS_OF),
        "--format",
        "csv",
        *input_args,
    )
    assert sorted(column(output, "outliers/sold_analysis", "listing_key")) == [
        "K1",
        "K2",
        "K3",
        "K4",
        "R1",
    ]
    assert set(column(output, "outliers/sold_analysis", DISTRICT)) == {"Valley"}
    assert column(output, "outliers/row_comparison", "rows_removed") == ["2"]
    median_shift = {
        row.pop("field"): list(row.values())
        for row in read_report(output.path("outliers/median_shift"))
    }
    assert median_shift["close_price"] == ["500000.0", "500000.0", "0.0"]
    assert sorted(column(output, "outliers/iqr_report", "outlier_count")) == [
        "0",
        "0",
        "1",
    ]
    assert column(output, "enrich/rate_coverage", "null_rate_rows") == ["1", "0"]
    assert column(output, "features/metric_null_counts", "missing_count") == ["0"] * 5
    assert column(output, "features/county_summary", "transactions") == ["6", "1"]
    assert (
        sum(
            name.endswith("_summary")
            for name in list_output_dirs(output.within("features"))
        )
        == 7
    )
    assert column(output, "features/district_coverage", "matched_rows") == ["7"]
    assert column(output, "clean/cleaning_report", "item_value")[:4] == [
        "7",
        "6",
        "53",
        "35",
    ]
    assert len(list_part_files(output.path("clean/cleaning_report"))) == 1
    assert set(column(output, "clean/converted_column_types", "data_type")) == {
        "double",
        "timestamp_ntz",
    }


def test_standalone_stages_accept_csv_without_landing_columns(spark, delivered, output):
    sales_path = f"{delivered}/Sold202401.csv"
    run("clean", sales_path, output)
    run(
        "features",
        sales_path,
        output,
        "--strict",
        "--boundaries",
        f"{delivered}/districts.geojson",
    )
    run("outliers", output.path("sold_features"), output, "--fence-width", "1000")
    counts = [
        spark.read.parquet(output.path(f"sold_{name}")).count()
        for name in ("cleaned", "features", "analysis")
    ]
    assert counts == [6, 7, 6]
    assert column(output, "filter_funnel", "rows_removed") == ["0"]
    assert len(read_report(output.path("metric_sample"))[0]) == 12
    assert list(read_report(output.path("office_pair_summary"))[0])[2:] == list(
        STRICT_SEGMENTS["office_pair"].measures
    )


def test_pipeline_resumes_from_last_completed_stage(
    spark, landing, output, monkeypatch
):
    def run_month():
        input_paths = (
            f"{landing}/{name}.parquet"
            for name in ("mortgage_rates", "school_districts")
        )
        return monthly.run_month(
            LandedTables(spark, landing), *input_paths, output, AS_OF
        )

    def fail_after_partial_write(sales_df, stage_output):
        stage_output.write_dataset(
            "sold_analysis", make_sold_df(spark, {"listing_key": "half-written"})
        )
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(monthly, "screen_dataset", fail_after_partial_write)
        run_month()
    completed_files = list_part_files(output.folder) - list_part_files(
        output.path("outliers")
    )
    assert_rows_equal(
        run_month().select("listing_key"), [("K1",), ("K2",), ("K3",), ("K4",), ("R1",)]
    )
    assert completed_files < list_part_files(output.folder)


def test_stage_reruns_after_input_change_or_failed_attempt(spark, output):
    def successful_stage(stage_output):
        return {"numbers": stage_output.write_dataset("numbers", spark.range(3))}

    def failing_stage(stage_output):
        raise InterruptedError

    first_result = monthly.run_stage(output, ["january"], successful_stage)
    assert monthly.run_stage(output, ["january"], failing_stage) == first_result
    with pytest.raises(InterruptedError):
        monthly.run_stage(output, ["february"], failing_stage)
    assert (
        monthly.run_stage(output, ["january"], successful_stage).attempt
        != first_result.attempt
    )


def test_reconciliation_raises_on_count_mismatch(output):
    with pytest.raises(ReconciliationError, match="kept: expected 5, found 4"):
        reconcile_counts(output, {"loaded": (9, 9), "kept": (5, 4)})
    assert column(output, "reconciliation", "found") == ["9", "4"]


def test_revisions_overwrite_only_affected_partitions_and_rerun_repairs_partial_write(
    spark, tmp_path, landing, output
):
    def apply_revisions(landing_dir):
        summary_df = apply_month_revisions(LandedTables(spark, landing_dir), output)
        return summary_df.select("source_file", "row_count", "replaced_rows").collect()

    table_path = output.path(SOLD_BY_MONTH_TABLE)
    initial_landing = write_landing(
        tmp_path / "early", sold_extracts=RECORDS["sold_extracts"]
    )
    assert_rows_equal(
        apply_revisions(initial_landing),
        [("Sold202401.csv", 7, 0), ("Sold202403.csv", 1, 0)],
    )
    january_files = list_part_files(f"{table_path}/file_month=202401")

    expected = [("Sold202401.csv", 7, 0), ("Sold202403_filled.csv", 1, 1)]
    assert_rows_equal(apply_revisions(landing), expected)
    assert list_part_files(f"{table_path}/file_month=202401") == january_files
    assert (
        "latfilled" not in spark.read.parquet(f"{table_path}/file_month=202403").columns
    )

    march_files = list_part_files(f"{table_path}/file_month=202403")
    make_sold_df(spark, {}).write.parquet(
        f"{table_path}/file_month=202401", mode="overwrite"
    )
    assert_rows_equal(apply_revisions(landing), expected)
    assert list_part_files(f"{table_path}/file_month=202403") == march_files


def test_sales_upsert_is_idempotent_and_handles_out_of_order_batches(spark, output):
    def make_batch(*records):
        return make_sold_df(
            spark,
            *(
                {"listing_key": k, "contract_status_change_date": d, "city": c}
                for k, d, c in records
            ),
        )

    base_df = make_batch(
        ("a", "2024-02-01", "newer"),
        ("b", "2024-01-01", "base"),
        ("c", None, "1"),
        ("c", "?", "2"),
    )
    revision_df = make_batch(
        ("b", "2024-01-01", "revised"),
        ("a", "2024-01-01", "older"),
        (None, None, "unkeyed"),
    )
    for name, batch_df in (
        ("revision", revision_df),
        ("base", base_df),
        ("revision", revision_df),
    ):
        upsert_sales_batch(batch_df, name, output, is_revision=name == "revision")
    table = get_latest_sales_table(output)
    assert_rows_equal(
        table.current().select("listing_key", "city"),
        [("a", "newer"), ("b", "revised"), ("c", "2")],
    )
    assert table.read([2]).isEmpty()
    assert_rows_equal(
        spark.read.parquet(output.path("unkeyed/revision")).select("city"),
        [("unkeyed",)],
    )


def test_csv_merge_breaks_ties_by_latest_batch(tmp_path, output):
    for name, content in (("first", "a,1\nb,2\nb,3\n"), ("second", "a,4\n")):
        (tmp_path / f"{name}.csv").write_text(f"ListingKey,ClosePrice\n{content}")
        run("merge", str(tmp_path / f"{name}.csv"), output, "--name", name)
    assert_rows_equal(
        get_latest_sales_table(output).current().select("listing_key", "close_price"),
        [("a", "4"), ("b", "3")],
    )


def test_listing_upsert_is_idempotent(spark, output):
    dates = ["2024-01-01", "2024-01-02", None]
    records = [
        {"listing_key": "a", "contract_status_change_date": day, "mls_status": day}
        for day in dates
    ]
    for _ in range(2):
        upsert_listing_batch(
            spark.createDataFrame(make_record_table(records, "listing_extracts")),
            "january",
            output,
        )
    assert_rows_equal(
        read_listing_history(output).select("version_number", "is_current"),
        [(1, False), (2, True)],
    )
    assert_rows_equal(
        spark.read.parquet(output.path("set_aside/january")).select("row_id"), [(3,)]
    )


def test_cli_runs_queries_and_reports_errors(landing, output, tmp_path, capsys):
    run("query", landing, output, "--format", "csv", "property_type_share")
    assert sorted(column(output, "property_type_share_result", "row_count")) == [
        "1",
        "7",
    ]
    assert main(["list"]) == 0 and "segment_county" in capsys.readouterr().out
    assert (
        main(
            ["profile", "--input", str(tmp_path / "absent"), "--output", output.folder]
        )
        == 1
    )
    assert "holds no extracts" in capsys.readouterr().err


def test_passthrough_columns_are_excluded_from_generate_nodes(
    spark, landing, output, monkeypatch
):
    generate_nodes = []
    original_write = Output.write_dataset

    def spy_write_dataset(self, name, df):
        generate_nodes.extend(
            line for line in physical_plan(df).splitlines() if "Generate inline" in line
        )
        return original_write(self, name, df)

    monkeypatch.setattr(Output, "write_dataset", spy_write_dataset)
    sales_df = enrich_extracts(
        LandedTables(spark, landing), f"{landing}/mortgage_rates.parquet", output, AS_OF
    )["sold"]
    features_df = build_features(
        sales_df, f"{landing}/school_districts.parquet", output
    )
    assert features_df.columns[: len(sales_df.columns)] == sales_df.columns
    assert generate_nodes and not any("listing_key" in node for node in generate_nodes)


def test_pipeline_avoids_extra_scans_for_row_counts(spark, landing, output, scans):
    def run_and_count_scans():
        scans.clear()
        input_paths = (
            f"{landing}/{name}.parquet"
            for name in ("mortgage_rates", "school_districts")
        )
        monthly.run_month(LandedTables(spark, landing), *input_paths, output, AS_OF)
        assert column(output, "reconciliation", "found") == ["7", "7", "5", "6"]
        dataset_names = (
            "sold_with_rates",
            "listing_with_rates",
            "sold_cleaned",
            "sold_flagged",
            "sold_analysis",
        )
        return [sum(f"/{name}" in scan for scan in scans) for name in dataset_names]

    assert run_and_count_scans() == [3, 1, 0, 1, 0]
    assert run_and_count_scans() == [0, 0, 0, 0, 0]


@pytest.mark.parametrize(
    "file_format, records",
    [("parquet", EDGE_CASE_SALES), ("csv", EDGE_CASE_SALES), ("parquet", [])],
)
def test_cleaning_reports_match_full_scans_of_input_and_output(
    spark, tmp_path, file_format, records
):
    output = Output(spark, str(tmp_path), file_format)
    sales_df = make_sold_df(spark, *records)
    cleaned_df = clean_dataset(sales_df, output)
    expected_reports = {
        "cleaning_report": cleaning_report(sales_df),
        "missing_summary": missing_summary(cleaned_df),
    }
    for name, expected_df in expected_reports.items():
        output.write_report("scanned", expected_df)
        assert read_report(output.path(name)) == read_report(output.path("scanned"))


def test_medians_after_outlier_filter_include_duplicates_and_exclude_removed_rows(
    spark, output
):
    screen_dataset(make_sold_df(spark, *EDGE_CASE_SALES), output)
    median_shift = {
        row.pop("field"): list(row.values())
        for row in read_report(output.path("median_shift"))
    }
    assert median_shift["close_price"] == ["475000.0", "400000.0", "-75000.0"]


@pytest.mark.parametrize("january_sales", [0, 4, 5])
def test_preview_scans_only_first_month_when_it_has_enough_rows(
    spark, tmp_path, output, scans, january_sales
):
    march_rows = [{"source_file": "Sold202403.csv", "close_price": 3}] * 5
    rows = [*march_rows, {"property_type": None}, *[{"close_price": 1}] * january_sales]
    landing_dir = write_landing(
        tmp_path / "in",
        RATES,
        sold_extracts=rows,
        listing_extracts=RECORDS["listing_extracts"],
    )
    enrich_extracts(
        LandedTables(spark, landing_dir),
        f"{landing_dir}/mortgage_rates.parquet",
        output,
        AS_OF,
    )
    assert column(output, "sold_preview", "close_price") == ["1.0"] * january_sales + [
        "3.0"
    ] * (5 - january_sales)
    assert any("EqualTo(file_month,202401)" in scan for scan in scans) == (
        january_sales == 5
    )


@pytest.mark.parametrize("january_sales", [9, 10])
def test_sample_scans_only_first_month_when_it_has_enough_rows(
    spark, landing, output, scans, january_sales
):
    march_row = {"source_file": "Sold202403.csv", "close_price": 3}
    sales_df = make_sold_df(
        spark, march_row, {"close_price": None}, *[{"close_price": 1}] * january_sales
    )
    with_month_df = sales_df.selectExpr(
        "*", "substring(source_file, 5, 6) AS file_month"
    )
    build_features(
        with_month_df,
        f"{landing}/school_districts.parquet",
        output,
        first_month="202401",
    )
    assert column(output, "metric_sample", "close_price") == ["1.0"] * january_sales + [
        "3.0"
    ] * (10 - january_sales)
    assert any("EqualTo(file_month,202401)" in scan for scan in scans) == (
        january_sales == 10
    )


def test_combine_scans_each_table_only_for_file_listing_and_write(
    spark, landing, output, scans
):
    combine_extracts(LandedTables(spark, landing), output, AS_OF)
    assert [
        sum(f"/{table}.parquet" in scan for scan in scans) for table in RECORDS
    ] == [2, 2, 2]


def test_load_audit_counts_duplicates_and_nulls_and_skips_empty_feed(
    spark, tmp_path, output
):
    null_type_rows = [{"source_file": "Sold202402.csv", "property_type": None}] * 2
    rows = [
        *EDGE_CASE_SALES,
        {"property_type": " Residential\t"},
        *null_type_rows,
        {"source_file": None},
    ]
    combine_extracts(
        LandedTables(spark, write_landing(tmp_path / "in", sold_extracts=rows)),
        output,
        AS_OF,
    )
    assert [list(row.values()) for row in read_report(output.path("load_audit"))] == [
        ["sold", "Sold202401.csv", "1", "8", "8", "0", "100.0"],
        ["sold", "Sold202402.csv", "1", "2", "0", "2", "0.0"],
        ["sold", "", "2", "10", "8", "2", "80.0"],
    ]
    assert column(output, "reconciliation", "found") == ["10", "8", "0", "0"]
