"""Tests for models against reference solutions and holdout sales."""

import math
import random
from datetime import date

import numpy as np
import pytest

from rooftally.models.above_list import predict_above_list
from rooftally.models.anomalies import score_anomalous_sales
from rooftally.models.clusters import cluster_postal_markets
from rooftally.models.forecast import forecast_county_prices
from rooftally.models.hedonic import fit_hedonic_price_model
from rooftally.models.price_index import compute_repeat_sales_index
from rooftally.models.valuation import estimate_close_price
from rooftally.operators.records import select_typed
from rooftally.queries import inputs, models
from rooftally.schema import COUNTY, SOLD_COLUMNS
from tests.builders import make_sold_df
from tests.compare import assert_rows_equal, read_report


def read_metrics(output, report_name):
    return {
        key: float(value)
        for key, value in read_report(output.path(report_name))[0].items()
    }


def test_hedonic_fit_matches_least_squares_when_solution_is_unique(spark):
    rng = np.random.default_rng(3)
    area = rng.integers(600, 4000, 40)
    bedrooms = rng.integers(1, 6, 40)
    bathrooms = rng.integers(1, 4, 40)
    price = (
        900 * area**0.8 * 1.05**bathrooms * rng.lognormal(sigma=0.1, size=40)
    ).round()
    design_matrix = np.column_stack([np.ones(40), np.log(area), bedrooms, bathrooms])
    coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, np.log(price))

    counties = {
        "regular": zip([*price, None], [*area, 900], [*bedrooms, 1], [*bathrooms, 1]),
        "few": zip(price[:9], area, bedrooms, bathrooms),
        "one price": zip([7e5] * 40, area, bedrooms, bathrooms),
        "one size": zip(price, [1234] * 40, bedrooms, bathrooms),
        "collinear": zip(price, area, bedrooms, 3 * bedrooms + 1),
    }
    columns = (
        "close_price",
        "living_area",
        "bedrooms_total",
        "bathrooms_total_integer",
    )
    sales_df = make_sold_df(
        spark,
        *(
            {COUNTY: c, **dict(zip(columns, row))}
            for c, rows in counties.items()
            for row in rows
        ),
    )
    unfitted_rows = [
        (county, 9 if county == "few" else 40, *[None] * 5)
        for county in counties
        if county != "regular"
    ]
    r_squared = 1 - rss / (40 * np.log(price).var())
    assert_rows_equal(
        fit_hedonic_price_model(sales_df),
        [("regular", 40, *coefficients, r_squared), *unfitted_rows],
    )


def test_price_index_matches_least_squares_and_is_null_for_disconnected_months(spark):
    sales_by_address = {
        "1 Elm St": [(1, 100), (2, 999), (2, 110), (3, 121)],
        "2 Elm St": [(1, 100), (3, 130)],
        "3 Elm St": [(5, 100), (6, 200)],
        "4 Elm St": [(1, 100), (4, 201)],
        " ": [(1, 100), (7, 100)],
    }
    rows = (
        {
            "unparsed_address": address + " " * month,
            "close_date": f"2024-0{month}-09",
            "close_price": price,
        }
        for address, history in sales_by_address.items()
        for month, price in history
    )
    log_levels = np.linalg.lstsq(
        np.array([[1, 0], [-1, 1], [0, 1]]), np.log([1.1, 1.1, 1.3])
    )[0]
    february_index, march_index = 100 * np.exp(log_levels)
    connected_rows = [
        ("2024-01", 2, 100.0),
        ("2024-02", 2, february_index),
        ("2024-03", 2, march_index),
    ]
    index_df = compute_repeat_sales_index(
        make_sold_df(spark, *rows), "202401", "202412"
    )
    assert_rows_equal(
        index_df, [*connected_rows, ("2024-05", 1, None), ("2024-06", 1, None)]
    )


def test_valuation_outperforms_county_baseline_on_holdout(spark, market, output):
    estimates = (
        models.estimate_close_price(spark, market, output.folder)
        .toPandas()
        .set_index("row_id")
    )
    sales_df = select_typed(
        inputs.read_sales(spark, market),
        "row_id",
        COUNTY,
        "close_date",
        "close_price",
        "living_area",
    )
    sales_df = (
        sales_df.where("close_price > 0 AND living_area > 0")
        .toPandas()
        .set_index("row_id")
    )
    train = sales_df[sales_df.close_date < "2026"]
    holdout = sales_df[sales_df.close_date >= "2026"]
    ppsf = train.close_price / train.living_area
    baseline = (
        holdout[COUNTY].map(ppsf.groupby(train[COUNTY]).median()).fillna(ppsf.median())
        * holdout.living_area
    )

    errors = [
        (predicted / holdout.close_price - 1).abs().median()
        for predicted in (estimates.estimated_price, baseline)
    ]
    assert sorted(estimates.index) == sorted(holdout.index)
    assert errors[0] <= 0.9 * errors[1]
    assert list(read_metrics(output, "errors").values()) == pytest.approx(
        [len(holdout), *errors]
    )


def test_above_list_model_meets_roc_auc_threshold_on_holdout(spark, market, output):
    predictions = models.predict_above_list(spark, market, output.folder).toPandas()
    positives, negatives = (
        predictions.probability[predictions.sold_above_list == label].to_numpy()
        for label in (True, False)
    )
    roc_auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert roc_auc >= 0.64
    assert read_metrics(output, "accuracy")["roc_area"] == pytest.approx(
        roc_auc, abs=1e-3
    )


@pytest.mark.parametrize("model", [estimate_close_price, predict_above_list])
@pytest.mark.parametrize("training_rows", [0, 1, 30])
def test_scoring_handles_edge_case_features_without_target_leakage(
    spark, output, model, training_rows
):
    train = [
        {"close_price": 480_000 + 1_500 * n, "living_area": 1_500 + 40 * n}
        for n in range(training_rows)
    ]
    null_row = dict.fromkeys(set(SOLD_COLUMNS) - {"list_price", "living_area"})
    unseen_row = {
        COUNTY: "New",
        "city": "New",
        "year_built": 1e300,
        "days_on_market": -5,
        "original_list_price": 0,
    }
    holdout = [
        {**row, "close_date": "9999-12-31", "close_price": price}
        for row in (null_row, unseen_row)
        for price in (1, 9e6)
    ]
    scores = [
        row[-1]
        for row in sorted(
            model(
                make_sold_df(spark, *train, *holdout), date(2026, 1, 1), output
            ).collect()
        )
    ]
    assert len(scores) == 4 and all(
        math.isfinite(score) and score >= 0 for score in scores
    )
    assert scores[0] == scores[1] and scores[2] == scores[3]


def test_postal_clusters_are_compact_and_non_empty(spark, market, output):
    assignments = models.cluster_postal_markets(spark, market, output.folder).toPandas()
    features = np.log1p(assignments.filter(like="median_"))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(assignments.cluster_id).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4] and assignments.sale_count.min() >= 3
    )
    assert (squared_distances.argmin(axis=1) == assignments.cluster_id).mean() >= 0.95
    assert (
        squared_distances[assignments.index, assignments.cluster_id].sum()
        <= 0.55 * (features**2).sum().sum()
    )
    cluster_sizes = [
        int(cluster["postal_codes"]) for cluster in read_report(output.path("clusters"))
    ]
    assert cluster_sizes == assignments.cluster_id.value_counts().sort_index().tolist()


def test_clustering_handles_constant_features_and_fewer_points_than_clusters(
    spark, output
):
    prices = {"01": 2e5, "01 ": 2e5, "02": 9e5, None: 5e5}
    rows = [
        {"postal_code": code, "close_price": price} for code, price in prices.items()
    ] * 3
    low_volume_rows = [
        {"postal_code": "03"},
        {"postal_code": "03"},
        {"postal_code": "03", "days_on_market": -1},
    ]
    assignments_df = cluster_postal_markets(
        make_sold_df(spark, *rows, *low_volume_rows), output
    )
    assert_rows_equal(
        assignments_df.select("postal_code", "cluster_id"),
        [("01", 0), ("01 ", 0), ("02", 1)],
    )


def test_forecast_outperforms_naive_last_month_baseline(spark, market, output):
    forecasts = models.forecast_county_prices(spark, market, output.folder).toPandas()
    errors = read_metrics(output, "errors")
    assert (forecasts.groupby(COUNTY).size() == 5).all() and (
        forecasts.forecast_median_price > 0
    ).all()
    expected_error = (
        (forecasts.forecast_median_price / forecasts.actual_median_price - 1)
        .abs()
        .median()
    )
    assert errors["model_error"] == pytest.approx(expected_error)
    assert errors["model_error"] < errors["baseline_error"]


def test_forecast_extrapolates_constant_growth_from_training_rows_only(spark, output):
    train = [
        {"close_date": f"2024-{month:02d}-15", "close_price": 1e5 * 1.01**month}
        for month in range(1, 13)
    ] * 80
    holdout = [
        {"close_date": "2025-01-15", "close_price": 5e6},
        {"close_date": "2025-01-15", COUNTY: "New"},
    ]
    forecasts_df = forecast_county_prices(
        make_sold_df(spark, *train, *holdout),
        "202401",
        "202412",
        output,
        months_ahead=2,
    )
    expected = [
        ("Alder", "2025-01", 5e6, 1e5 * 1.01**13),
        ("Alder", "2025-02", None, 1e5 * 1.01**14),
    ]
    assert_rows_equal(forecasts_df, expected, tolerance=0.01)


def test_injected_anomalies_are_flagged_with_expected_reason(spark):
    rng = random.Random(9)

    def make_sale(city_id, area, **overrides):
        price = round(area * (200, 900)[city_id] * rng.uniform(0.95, 1.05))
        location = {
            "city": city_id,
            "postal_code": city_id,
            "latitude": 34 + 3 * city_id + rng.random() / 100,
        }
        size = {
            "living_area": area,
            "bedrooms_total": area // 600,
            "bathrooms_total_integer": area // 900,
        }
        return {
            **location,
            **size,
            "close_price": price,
            "list_price": price,
            **overrides,
        }

    anomalies = {
        "price_for_size_and_place": make_sale(
            0, 1200, close_price=1_100_000, list_price=1_100_000
        ),
        "price_against_asking": make_sale(0, 2000, list_price=1_500_000),
        "area_for_rooms": make_sale(
            1, 3000, bedrooms_total=0, bathrooms_total_integer=1
        ),
        "days_against_dates": make_sale(1, 2000, days_on_market=140),
        "time_to_close": make_sale(0, 2000, close_date="2023-10-01"),
        "distance_from_postal_code": make_sale(0, 2000, latitude=37),
    }
    normal_rows = [make_sale(n % 2, rng.randrange(1000, 3200)) for n in range(300)] + [
        dict.fromkeys(SOLD_COLUMNS)
    ]
    sales_df = make_sold_df(
        spark,
        *normal_rows,
        *({**row, "listing_key": reason} for reason, row in anomalies.items()),
    )
    scores = score_anomalous_sales(sales_df).collect()
    assert len(scores) == len(normal_rows) + len(anomalies)
    assert {
        row.listing_key: row.main_reason for row in scores if row.is_unusual
    } == dict(zip(anomalies, anomalies))


def test_valuation_is_positive_and_finite_for_extreme_living_area(spark, output):
    train = (
        {"living_area": 1500 + 50 * i, "close_price": 400_000 + 9_000 * i}
        for i in range(20)
    )
    holdout = (
        {"close_date": "2024-06-01", "living_area": area} for area in (1e308, 5e-324)
    )
    estimates = estimate_close_price(
        make_sold_df(spark, *train, *holdout), date(2024, 3, 1), output
    ).collect()
    assert len(estimates) == 2 and all(
        0 < row.estimated_price < math.inf for row in estimates
    )
