"""Tests for point-in-polygon, nearest-edge and comparable-sales searches, checked against brute-force results."""

import math
import random
from datetime import date, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rooftally.operators import comparables
from rooftally.operators.comparables import find_comparable_sales
from rooftally.operators.districts import (
    Districts,
    assign_district,
    assign_district_per_edition,
    nearest_district_for_unmatched,
)
from rooftally.plans.polygons import PolygonIndex
from rooftally.schema import DISTRICT
from rooftally.sources.boundaries import Layer, parse_collections
from tests.builders import DISTRICT_SCHEMA, box, frame, make_geojson, make_sold_df
from tests.compare import assert_rows_equal, physical_plan


def make_layer(spark, *geometries):
    rows = [
        dict(zip(DISTRICT_SCHEMA.names, (n, f"D{n}", "Unified", geometry)))
        for n, geometry in enumerate(geometries)
    ]
    return Layer(spark.createDataFrame(pa.Table.from_pylist(rows, DISTRICT_SCHEMA)))


def contains(polygons, x, y):
    """Check whether a point is strictly inside the polygons by casting a ray north (even-odd rule).

    The arithmetic is exact because all coordinates are small multiples of 0.5.
    """
    crossings = 0
    for ring in (ring for polygon in polygons for ring in polygon):
        for (x1, y1), (x2, y2) in map(sorted, zip(ring, ring[1:])):
            cross_product = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
            if cross_product == 0 and x1 <= x <= x2 and min(y1, y2) <= y <= max(y1, y2):
                return False
            crossings += x1 <= x < x2 and cross_product < 0
    return crossings % 2 == 1


def test_polygon_index_matches_brute_force(spark, either_plan):
    rng = random.Random(3)

    def make_ring(radius, num_vertices):
        angles = [2 * math.pi * i / num_vertices for i in range(num_vertices)]
        points = [
            [
                round(rng.uniform(0.7, 1) * radius * f(angle))
                for f in (math.cos, math.sin)
            ]
            for angle in angles
        ]
        return [*points, points[0]]

    random_vertices = [[rng.randint(-16, 16), rng.randint(-16, 16)] for _ in range(9)]
    geometries = [
        [[make_ring(16, 120), make_ring(7, 40)], [make_ring(3, 12)]],
        [[make_ring(12, 90)]],
        [[box(-16, -16, 16, 16), box(-8, -4, 0, 4)]],
        [[[*random_vertices, random_vertices[0]]]],
    ]
    xs, ys = zip(*((x / 2, y / 2) for x in range(-34, 35) for y in range(-34, 35)))
    index = PolygonIndex.build(
        make_layer(spark, *geometries).features.select("feature_id", "polygons")
    )
    matches = index.containing(frame(spark, x=xs, y=ys), F.col("x"), F.col("y"), "hits")
    expected = [
        (x, y, n)
        for x, y in zip(xs, ys)
        for n, geometry in enumerate(geometries)
        if contains(geometry, x, y)
    ]
    assert_rows_equal(matches.select("x", "y", F.explode("hits.feature_id")), expected)


def test_assign_district_picks_lowest_feature_id_without_shuffling_sales(spark):
    open_ring = box(-119, 34, -118, 35)[:-1]
    districts = Districts.of(
        make_layer(spark, None, [[[]]], [[open_ring]], [[box(-120, -1, 120, 36)]])
    )
    points = [
        (34.5, -118.5),
        (35.5, -118.5),
        (34, -118.5),
        (0, -118.5),
        (34.5, 118.5),
        (None, -118.5),
    ]
    assigned = assign_district(
        make_sold_df(spark, *({"latitude": y, "longitude": x} for y, x in points)),
        districts,
    )
    assert "Exchange hashpartitioning" not in physical_plan(assigned)
    assert [row[DISTRICT] for row in assigned.orderBy("row_id").collect()] == [
        "D2",
        "D3",
        "D3",
        None,
        None,
        None,
    ]


def test_nearest_district_handles_boundaries_holes_and_out_of_range_points(spark):
    polygon_with_hole = [
        [box(-119, 34, -118, 35), box(-118.5625, 34.4375, -118.4375, 34.5625)]
    ]
    districts = Districts.of(
        make_layer(spark, [[box(-118, 34, -117, 35)]], polygon_with_hole)
    )
    points = [
        (34.25, -118),
        (34.5, -118.53125),
        (35.03, -119.04),
        (35.06, -118.5),
        (34.25, -118.25),
    ]
    sales = make_sold_df(spark, *({"latitude": y, "longitude": x} for y, x in points))
    expected = [
        (1, 0, "D0", 0.0),
        (2, 1, "D1", 0.03125),
        (3, 1, "D1", 0.05),
        (4, None, None, None),
    ]
    assert_rows_equal(nearest_district_for_unmatched(sales, districts), expected)


def test_boundary_file_with_unsupported_crs_is_logged_and_skipped(spark, caplog):
    files = frame(
        spark, file_name=["feet.geojson"], content=[make_geojson([], "EPSG:2229")]
    )
    assert assign_district_per_edition(
        make_sold_df(spark, {}), parse_collections(files)
    ).isEmpty()
    assert (
        "skipping feet.geojson: coordinate system EPSG:2229 is not supported"
        in caplog.messages
    )


def test_same_day_sales_in_dense_cluster_are_not_paired(spark, monkeypatch):
    pair_counts = []
    original_pairs = comparables._pairs

    def spy_on_pairs(*args):
        pairs = original_pairs(*args)
        pair_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(comparables, "_pairs", spy_on_pairs)
    cluster = [
        {"latitude": 36.000001 + step * 1e-10, "close_date": "2024-03-01"}
        for step in range(4_000)
    ]
    sales = make_sold_df(
        spark, {"latitude": 36.000001, "close_date": "2024-02-29"}, *cluster
    )
    assert_rows_equal(
        find_comparable_sales(sales, radius_m=3).groupBy("comparable_row_id").count(),
        [(1, 4_000)],
    )
    assert sum(pair_counts) == 2 * 4_000


@pytest.mark.parametrize("block_rows", [10, 20], ids=["crowded", "sparse"])
def test_candidate_pairs_per_partition_are_bounded(spark, monkeypatch, block_rows):
    partition_sizes = []
    original_nearest = comparables._nearest

    def spy_on_nearest(pairs, *args):
        partition_sizes.extend(
            row["count"]
            for row in pairs.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_nearest(pairs, *args)

    monkeypatch.setattr(comparables, "_nearest", spy_on_nearest)
    monkeypatch.setattr(comparables, "_MAX_BLOCK_ROWS", block_rows)
    monkeypatch.setattr(comparables, "_PAIRS_PER_TASK", 3_000, raising=False)
    records = [
        {
            "latitude": 33 + street * 0.09,
            "longitude": -119 + house * 1e-4,
            "close_date": date(2024, 3, 1 + house),
        }
        for street in range(40)
        for house in range(20)
    ]
    assert find_comparable_sales(make_sold_df(spark, *records)).count() == 40 * (
        1 + 2 + 3 + 4 + 15 * 5
    )
    assert max(partition_sizes) <= 3_000 < sum(partition_sizes)


def test_comparables_match_brute_force_in_dense_areas(spark, monkeypatch):
    monkeypatch.setattr(comparables, "_MAX_BLOCK_ROWS", 40)
    rng = random.Random(8)

    def make_sales(count, spread, days):
        return [
            (
                36 + rng.uniform(-spread, spread),
                -119 + rng.uniform(-spread, spread),
                rng.choice(days),
            )
            for _ in range(count)
        ]

    sales = (
        make_sales(250, 0, [0, 1, 180, 181])
        + make_sales(250, 0.0003, range(400))
        + make_sales(250, 0.03, range(400))
    )
    rng.shuffle(sales)

    def haversine_m(a, b):
        dlat = math.radians(b[0] - a[0])
        dlon = math.radians(b[1] - a[1])
        cos_lat_product = math.cos(math.radians(a[0])) * math.cos(math.radians(b[0]))
        half_chord = math.sqrt(
            math.sin(dlat / 2) ** 2 + cos_lat_product * math.sin(dlon / 2) ** 2
        )
        return round(2 * 6_371_000 * math.asin(half_chord))

    expected = []
    for row_id, sale in enumerate(sales, start=1):
        prior_sales = [
            (haversine_m(sale, other), n)
            for n, other in enumerate(sales, start=1)
            if 1 <= sale[2] - other[2] <= 180
        ]
        nearest = sorted(
            candidate for candidate in prior_sales if candidate[0] <= 1000
        )[:5]
        expected += [
            (row_id, rank, n, distance, 250.0)
            for rank, (distance, n) in enumerate(nearest, start=1)
        ]

    rows = (
        {"latitude": y, "longitude": x, "close_date": date(2024, 1, 1) + timedelta(day)}
        for y, x, day in sales
    )
    assert_rows_equal(
        find_comparable_sales(
            make_sold_df(spark, *rows, {"close_date": None}, {"latitude": "north"})
        ),
        expected,
    )


def test_pairs_are_ranked_without_shuffle(spark, monkeypatch):
    plans, original_nearest = [], comparables._nearest

    def spy_on_nearest(*args):
        ranked = original_nearest(*args)
        plans.append(physical_plan(ranked))
        return ranked

    monkeypatch.setattr(comparables, "_nearest", spy_on_nearest)
    assert_rows_equal(
        find_comparable_sales(make_sold_df(spark, {}, {"close_date": "2024-02-01"})),
        [(2, 1, 1, 0, 250.0)],
    )
    (plan,) = plans
    ranking_plan, join_input_plan = plan.split("Join", 1)
    assert "Exchange" not in ranking_plan and join_input_plan.count("Exchange") == 2


@pytest.mark.parametrize("block_rows", [3, 300], ids=["crowded", "sparse"])
def test_comparables_handle_duplicate_and_null_row_ids(
    spark, monkeypatch, either_plan, block_rows
):
    monkeypatch.setattr(comparables, "_MAX_BLOCK_ROWS", block_rows)
    ids_by_day = {
        "2024-01-01": [2],
        "2024-01-02": [1, 1],
        "2024-01-03": [None],
        "2024-01-04": [3, 4, 4, 4, 5],
    }
    sales = make_sold_df(
        spark,
        *(
            {"row_id": row_id, "close_date": day}
            for day, ids in ids_by_day.items()
            for row_id in ids
        ),
    )
    comparables_by_day = {
        "2024-01-02": [2],
        "2024-01-03": [1, 1, 2],
        "2024-01-04": [None, 1, 1],
    }
    expected = [
        (row_id, rank, comparable_id, 0, 250.0)
        for day, comparable_ids in comparables_by_day.items()
        for row_id in ids_by_day[day]
        for rank, comparable_id in enumerate(comparable_ids, start=1)
    ]
    assert_rows_equal(find_comparable_sales(sales, count=3, radius_m=3), expected)


def test_comparables_are_empty_without_valid_sales(spark):
    assert find_comparable_sales(make_sold_df(spark)).isEmpty()
    assert find_comparable_sales(
        make_sold_df(spark, {"close_date": None}, {"longitude": None})
    ).isEmpty()
