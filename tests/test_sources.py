"""Tests for reporting windows, rate series, boundaries and batch tables."""

from datetime import date, datetime

import pytest

from rooftally.errors import BoundaryError, NoExtractsError
from rooftally.sources.batches import BatchTable, CompactingTable, KeyedTable
from rooftally.sources.boundaries import (
    explode_features,
    measure_geometry,
    parse_collections,
    read_boundaries,
)
from rooftally.sources.extracts import LandedTables, open_extracts
from rooftally.sources.monthly import plan_load, compute_window_ends
from rooftally.sources.rates import read_rate_series
from tests.builders import box, frame, make_geojson, write_landing
from tests.compare import assert_rows_equal


def make_landed_tables(spark, landing_dir, **files_by_table):
    records = {
        table: [{"source_file": name} for name in file_names]
        for table, file_names in files_by_table.items()
    }
    return LandedTables(spark, write_landing(landing_dir, **records))


def test_reporting_window_ends_at_last_completed_or_delivered_month(spark, tmp_path):
    source = make_landed_tables(
        spark,
        tmp_path,
        sold_revisions=["Sold202501_filled.csv"],
        listing_extracts=["Listing202411.csv"],
    )
    window_ends = compute_window_ends(
        source.manifest(), [date(2025, 1, 15), date(2025, 4, 1)]
    )
    assert_rows_equal(
        window_ends.filter("problem IS NULL").select("as_of", "cap_rule", "end_month"),
        [
            ("2025-01-15", "none", "202412"),
            ("2025-01-15", "sold", "202412"),
            ("2025-01-15", "both", "202411"),
            ("2025-04-01", "none", "202503"),
            ("2025-04-01", "sold", "202501"),
            ("2025-04-01", "both", "202411"),
        ],
    )


def test_plan_load_raises_descriptive_error_when_nothing_to_load(spark, tmp_path):
    source = make_landed_tables(
        spark, tmp_path / "landing", sold_extracts=["Sold202311.csv", "Sold202501.csv"]
    )
    with pytest.raises(NoExtractsError, match="listing feed has no monthly file"):
        plan_load(source, date(2025, 1, 15), cap_rule="both")
    with pytest.raises(NoExtractsError, match="ends in 202312, before 202401"):
        plan_load(source, date(2024, 1, 31))
    with pytest.raises(NoExtractsError, match="holds no extracts"):
        plan_load(open_extracts(spark, str(tmp_path / "absent")), date(2024, 6, 1))


def test_plan_load_reports_missing_months_when_all_files_are_outside_window(
    spark, tmp_path
):
    source = make_landed_tables(
        spark, tmp_path, sold_extracts=["Sold202311.csv", "Sold202501.csv"]
    )
    load_plan = plan_load(source, date(2024, 3, 1), feeds=["sold"], cap_rule="sold")
    assert load_plan.files == []
    assert_rows_equal(load_plan.missing, [("sold", "202401"), ("sold", "202402")])


def test_rate_series_columns_are_read_by_position(spark, tmp_path):
    (tmp_path / "rates.csv").write_text(
        "DATE,SERIES30\n2024-01-04,6.62\n2024-01-11,.\n"
    )
    series = read_rate_series(spark, str(tmp_path / "rates.csv"))
    assert_rows_equal(
        series, [(datetime(2024, 1, 4), 6.62), (datetime(2024, 1, 11), None)]
    )


def test_geometry_is_measured_only_for_polygons(spark):
    collection = """\ufeff{"type": "FeatureCollection", "features": [
        {"geometry": {"type": "Polygon", "coordinates": [[[0, 1, 99], [2e0, 1, 99], [2, 3.5, 99], [0, 1, 99]]]}},
        {"geometry": {"type": "Polygon", "coordinates": []}, "properties": {"DistrictName": 12}},
        {"geometry": {"type": "MultiLineString", "coordinates": [[[0, 1], [2, 3]]]}, "properties": null},
        {"geometry": null}]}"""
    files = frame(
        spark,
        file_name=["a", "b", "c"],
        content=[collection, '{"type": "Feature"}', "[]"],
    )
    geometry_stats = measure_geometry(explode_features(parse_collections(files))).drop(
        "file_name", "district_type", "crs"
    )
    empty_stats = (0, 0, 0, None, None, None, None)
    expected = [
        (0, None, 1, 1, 4, 0.0, 1.0, 2.0, 3.5),
        (1, "12", *empty_stats),
        (2, None, *empty_stats),
        (3, None, *empty_stats),
    ]
    assert_rows_equal(geometry_stats, expected)


@pytest.mark.parametrize("crs", ["EPSG:3857", "urn:ogc:def:crs:EPSG::3857"])
def test_read_boundaries_loads_layer_and_rejects_invalid_geojson(spark, tmp_path, crs):
    (tmp_path / "good.geojson").write_text(
        make_geojson([("Hill", "Unified", [[box(0, 0, 1, 1)]])], crs)
    )
    (tmp_path / "bad.geojson").write_text("{}")
    layer = read_boundaries(spark, str(tmp_path / "good.geojson"))
    assert layer.crs == "EPSG:3857"
    assert_rows_equal(
        layer.features.select("feature_id", "district_name", "polygons"),
        [(0, "Hill", [[box(0, 0, 1, 1)]])],
    )
    with pytest.raises(BoundaryError):
        read_boundaries(spark, str(tmp_path / "bad.geojson"))


def test_uncommitted_batch_is_ignored_and_append_is_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    table.append(frame(spark, value=[1]), 0)
    no_marker_writer = frame(spark, value=[99]).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    no_marker_writer.parquet(str(tmp_path / "batch=1"))
    assert_rows_equal(table.read(), [(1, 0)])
    for value in (2, 3):
        table.append(frame(spark, value=[value]), 1)
    assert_rows_equal(table.read(), [(1, 0), (2, 1)])


def test_upserts_write_only_changes_until_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_every=3)
    for batch_id, keys in enumerate(
        [["a", "b", None], ["a"], ["c", None], ["b"], ["a"]]
    ):
        table.upsert(
            frame(spark, key=keys, written_in=[batch_id] * len(keys)), batch_id
        )
    assert_rows_equal(table.current(), [("a", 4), ("b", 3), ("c", 2), (None, 2)])
    assert_rows_equal(table.current(before=2), [("a", 1), ("b", 0), (None, 0)])
    assert_rows_equal(
        table.read().groupBy("batch").count(), [(0, 3), (1, 1), (2, 2), (3, 4), (4, 1)]
    )


def test_compaction_limits_input_files_per_batch(spark, tmp_path):
    def make_batch_df(value):
        return spark.sql(f"SELECT {value} AS value, 0 AS bucket")

    table = CompactingTable(
        spark, str(tmp_path), make_batch_df(0).schema, "bucket", ["value"]
    )
    file_counts = []
    for batch_id in range(50):
        table.add(make_batch_df(batch_id), batch_id)
        file_counts.append(len(table.before(batch_id + 1).inputFiles()))
    table.add(make_batch_df(-1), 49)
    assert max(file_counts) == 8 and file_counts[15] == 1 and file_counts[49] == 5
    assert_rows_equal(table.before(50), [(batch_id, 0) for batch_id in range(50)])
    assert len(table.superseded()) == 45
