"""Tests for operators against hand-computed or brute-force expected results."""

import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from rooftally.operators import cleaning, features, outliers, profiling, rates, segments
from rooftally.operators.brokers import office_network_rank
from rooftally.operators.office_names import (
    resolve_office_names,
    with_canonical_offices,
)
from rooftally.operators.records import coerce, filter_property_type
from rooftally.queries import participants
from rooftally.queries.inputs import read_eligible_sales
from rooftally.schema import COUNTY, RATE
from tests.builders import frame, make_sold_df, write_landing
from tests.compare import assert_rows_equal, physical_plan


def row_ids(df):
    return sorted(row.row_id for row in df.select("row_id").collect())


def test_property_type_filter_ignores_padding_and_is_case_sensitive(spark):
    property_types = [
        "\tResidential\xa0",
        "residential",
        "ResidentialLease",
        None,
        "Residential",
    ]
    filtered_df = filter_property_type(
        make_sold_df(spark, *({"property_type": value} for value in property_types))
    )
    assert_rows_equal(
        filtered_df.select("property_type"),
        [(property_types[0],), (property_types[4],)],
    )


def test_coerce_handles_non_string_columns(spark):
    mixed_df = spark.sql(
        "SELECT 5 AS close_price, double('NaN') AS list_price, DATE'2024-01-05' AS close_date, 7 AS city"
    )
    assert_rows_equal(coerce(mixed_df), [(5.0, None, datetime(2024, 1, 5), 7)])


def test_coordinate_flags_overlap_and_are_never_null(spark):
    points = [(32, -125), (None, -118), (0, 0), (None, 118)]
    flagged_df = cleaning.flag_coordinates(
        make_sold_df(spark, *({"latitude": y, "longitude": x} for y, x in points))
    )
    assert_rows_equal(
        flagged_df.select("row_id", *cleaning.QUALITY_FLAGS[3:7]),
        [
            (1, False, False, False, False),
            (2, True, False, False, False),
            (3, False, True, False, True),
            (4, True, False, True, True),
        ],
    )


def test_cleaning_drops_rows_with_invalid_numbers_but_keeps_nulls(spark):
    rows = [
        {"close_price": None},
        {"close_price": 0},
        {"days_on_market": 0},
        {"bedrooms_total": -1},
    ]
    cleaned_df = cleaning.clean_sold(
        make_sold_df(spark, *rows).withColumn("pool", F.lit("yes")).drop("high_school")
    )
    assert row_ids(cleaned_df) == [1, 3]
    assert "pool" in cleaned_df.columns and "list_office_name" not in cleaned_df.columns


def test_coordinates_are_repaired_only_when_consistent_with_postal_code(spark):
    points = [
        (34.5, -118.5),
        (34.6, 118.4),
        (-118.4, 34.6),
        (118.4, 34.6),
        (40.0, 120.0),
        (34.6, None),
    ]
    rows = [{"latitude": y, "longitude": x} for y, x in points] + [
        {"longitude": 118.5, "postal_code": "lonely"}
    ]
    assert_rows_equal(
        cleaning.repair_coordinates(make_sold_df(spark, *rows)).select(
            "row_id", "latitude", "longitude", "repair"
        ),
        [
            (1, 34.5, -118.5, None),
            (2, 34.6, -118.4, "sign"),
            (3, 34.6, -118.4, "swapped"),
            (4, 34.6, -118.4, "swapped"),
            (5, 40.0, 120.0, None),
            (6, 34.6, None, None),
            (7, 34.5, 118.5, None),
        ],
    )


def test_fill_unknown_handles_numeric_categorical_column(spark):
    assert_rows_equal(
        cleaning.fill_unknown(frame(spark, postal_code=[90210, None])),
        [("90210",), ("Unknown",)],
    )


def test_eligibility_filters_differ_on_zero_prices_and_reversed_dates(spark):
    reversed_dates = {
        "listing_contract_date": "2023-12-21 12:00:00",
        "purchase_contract_date": "2023-12-21 06:00:00",
    }
    sales_df = make_sold_df(
        spark, {}, {"close_price": 0}, reversed_dates, {"living_area": None}
    )
    assert row_ids(features.filter_metric_ready(sales_df)) == [1, 3]
    assert row_ids(
        features.filter_summary_eligible(features.add_metrics(sales_df))
    ) == [1, 2]


def test_null_listing_keys_are_excluded_from_transaction_count_but_not_medians(spark):
    rows = [
        {"listing_key": key, "close_price": price, COUNTY: None}
        for key, price in (("a", 1), ("a", 2), (None, 9))
    ]
    sales_df = features.add_metrics(make_sold_df(spark, *rows))
    measures = ["transactions", "median_close_price", "average_close_price"]
    assert_rows_equal(
        segments.segment_summary(sales_df, [COUNTY], measures), [(None, 2, 2.0, 4.0)]
    )
    assert segments.segment_summaries(
        sales_df, {"county": segments.STRICT_SEGMENTS["county"]}
    ).isEmpty()


def test_drop_recommendations_exclude_columns_exactly_90_percent_null(spark):
    df = frame(spark, city=["x", *[None] * 9]).selectExpr(
        "*", "int(NULL) AS year_built", "int(NULL) AS pool"
    )
    result_df = profiling.drop_recommendations(profiling.null_profile(df))
    assert_rows_equal(
        result_df,
        [
            ("year_built", 10, 100.0, "Retain core field"),
            ("pool", 10, 100.0, "Consider dropping"),
        ],
    )


def test_missing_monthly_rate_is_not_imputed(spark):
    rates_df = frame(
        spark,
        date=[datetime(2024, 1, day) for day in (4, 11, 18)],
        rate=[6.0, 7.0, None],
    )
    sales_df = make_sold_df(
        spark, *({"close_date": day} for day in ("2024-01-31", "2024-02-01", None))
    )
    enriched_df = rates.attach_rates(
        sales_df, rates.monthly_mean_rates(rates_df), "close_date"
    )
    assert_rows_equal(
        enriched_df.select("year_month", RATE),
        [("2024-01", 6.5), ("2024-02", None), (None, None)],
    )
    assert_rows_equal(
        rates.rate_coverage({"sold": enriched_df.filter("row_id = 1")}),
        [("sold", 1, 0, 0, "passed")],
    )


def test_iqr_bounds_are_interpolated_and_inclusive(spark):
    prices = [1, 2, 3, 4, 100, None]
    areas = [1, 2, 3, 4, 7, None]
    rows = (
        {"close_price": price, "living_area": area, "days_on_market": None}
        for price, area in zip(prices, areas)
    )
    report_df = outliers.iqr_report(make_sold_df(spark, *rows))
    assert_rows_equal(
        report_df.select(
            "field",
            "lower_bound",
            "upper_bound",
            "p95",
            "outlier_count",
            "outlier_percent",
        ),
        [
            ("close_price", -1.0, 7.0, 80.8, 1, 100 / 6),
            ("living_area", -1.0, 7.0, 6.4, 0, 0.0),
            ("days_on_market", None, None, None, 0, 0.0),
        ],
    )


def test_iterative_outlier_trimming_matches_numpy_reference(spark, either_plan):
    values = np.random.default_rng(1).lognormal(sigma=0.8, size=(120, 2)).round(2)
    values[::11, 0] = values[::13, 1] = np.nan
    removal_round = np.zeros(len(values), dtype=int)
    while True:
        q1, q3 = np.nanquantile(values[removal_round == 0], [0.25, 0.75], axis=0)
        is_outlier = (
            (values < q1 - 1.5 * (q3 - q1)) | (values > q3 + 1.5 * (q3 - q1))
        ).any(axis=1) & (removal_round == 0)
        if not is_outlier.any():
            break
        removal_round[is_outlier] = removal_round.max() + 1
    assert removal_round.max() >= 3

    sales_df = make_sold_df(
        spark, *({"close_price": price, "living_area": area} for price, area in values)
    )
    expected = [
        (row_id, round_num or None, not round_num)
        for row_id, round_num in enumerate(removal_round.tolist(), start=1)
    ]
    assert_rows_equal(
        outliers.trim_outliers_iteratively(sales_df).select(
            "row_id", "removed_in_round", "kept"
        ),
        expected,
    )


def test_office_rank_matches_exact_pagerank_solution(spark):
    rng = random.Random(6)
    edges = [
        (rng.randrange(9), min(rng.randrange(12), rng.randrange(12)))
        for _ in range(300)
    ]
    weights = np.zeros((12, 12), dtype=int)
    for buyer, seller in edges:
        weights[buyer, seller] += buyer != seller
    out_degree = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degree > 0, weights / np.maximum(out_degree, 1), 1 / 12
    )
    scores = np.linalg.solve(
        np.eye(12) - 0.85 * transition_matrix.T, np.full(12, 0.15 / 12)
    )

    rows = (
        {"buyer_office_name": buyer, "list_office_name": seller}
        for buyer, seller in [*edges, (None, 1), (13, 13)]
    )
    expected = zip(
        map(str, range(12)),
        weights.sum(axis=0).tolist(),
        out_degree.ravel().tolist(),
        scores.tolist(),
    )
    assert_rows_equal(
        office_network_rank(make_sold_df(spark, *rows)), expected, tolerance=1e-8
    )


def test_office_name_resolution_merges_variants_but_not_similarly_named_firms(spark):
    # Synthetic offices and agents: (raw name, agent, mention count, expected canonical name).
    cases = [
        ("Harbor Realty", "Ann", 40, "Harbor Realty"),
        ("HARBOR REALTY ", "Ann", 2, "Harbor Realty"),
        ("Harbor Realty, L.L.C.", None, 1, "Harbor Realty"),
        ("Habror Realty", "Ann", 9, "Harbor Realty"),
        ("Harbr Realty", None, 1, "Harbor Realty"),
        ("Arbor Realty", "Bo", 3, "Arbor Realty"),
        ("Arbor Realt", "Bo", 1, "Arbor Realty"),
        ("Harbor Realty 2", "Ann", 1, "Harbor Realty 2"),
        ("Summit Homes", "Ann", 1, "Summit Homes"),
        ("Côte & Sons", "Cy", 5, "Côte & Sons"),
        ("Cote and Sons Inc.", "Di", 4, "Côte & Sons"),
        ("--", None, 1, "--"),
        ("??", None, 1, "??"),
    ]
    names, agents = zip(
        *((name, agent) for name, agent, count, _ in cases for _ in range(count))
    )
    resolved_df = resolve_office_names(frame(spark, office_name=names, agent=agents))
    assert_rows_equal(
        resolved_df.select("office_name", "mentions", "canonical_name"),
        [(n, c, f) for n, _, c, f in cases],
    )
    canonical_df = with_canonical_offices(
        frame(spark, office=["Harbr Realty", "New Firm", None]), resolved_df, "office"
    )
    assert_rows_equal(canonical_df, [("Harbor Realty",), ("New Firm",), (None,)])


def test_firm_summary_merges_offices_and_preserves_all_sales(spark, tmp_path):
    names = [
        "Harbor Realty",
        "Harbor Realty",
        "harbor realty llc",
        "Summit Homes",
        None,
    ]
    rows = [
        {"list_office_name": name, "close_price": price}
        for price, name in enumerate(names, start=1)
    ]
    firms_df = participants.segment_firm(
        spark, write_landing(tmp_path, sold_extracts=rows)
    )
    expected = [("Harbor Realty", 3, 2.0), ("Summit Homes", 1, 4.0), (None, 1, 5.0)]
    assert_rows_equal(
        firms_df.select("firm", "transactions", "median_close_price"), expected
    )


@pytest.mark.parametrize("unused", ["public_remarks", "latitude"])
def test_summary_scan_uses_column_pruning_and_predicate_pushdown(
    spark, small_market, unused
):
    plan = physical_plan(
        read_eligible_sales(spark, small_market).select(COUNTY, "price_ratio")
    )
    assert unused not in plan and "StringContains(property_type" in plan
