"""Tests that approximate aggregations stay within their documented error bounds."""

import numpy as np
import pytest

from rooftally.jobs.outliers import FLAGGED_DATASET, screen_approximately
from rooftally.operators import sketches
from rooftally.queries import approximate, inputs
from rooftally.schema import COUNTY
from tests.compare import assert_rows_equal


@pytest.fixture(scope="module")
def many_sales(spark):
    return spark.range(60_000, numPartitions=12).selectExpr(
        "exp(pmod(hash(id), 1000000) / 1e5) AS close_price",
        "IF(id % 3 = 0, 1500, id) AS living_area",
        "double(NULL) AS days_on_market",
        "3 AS bedrooms_total",
        "2 AS bathrooms_total_integer",
    )


def assert_near_rank(values, estimate, quantile, relative_error, slack=1):
    assert (values < estimate).sum() <= (quantile + relative_error) * len(
        values
    ) + slack
    assert (values > estimate).sum() <= (1 - quantile + relative_error) * len(
        values
    ) + slack


def test_approx_percentiles_are_within_rank_error_bound(many_sales):
    sales_pdf = many_sales.toPandas()
    price, all_null, area = sorted(
        sketches.approx_numeric_distribution(
            many_sales, many_sales.columns[:3]
        ).collect()
    )
    assert all_null == ("days_on_market", 0, *[None] * 9)
    for row in (price, area):
        column = sales_pdf[row.field]
        assert (row.value_count, row.min_value, row.max_value) == (
            len(column),
            column.min(),
            column.max(),
        )
        for percentile in (1, 5, 25, 50, 75, 95, 99):
            assert_near_rank(column, row[f"p{percentile:02d}"], percentile / 100, 0.001)


def test_written_outlier_flags_match_reported_iqr_bounds(spark, many_sales, output):
    price_stats = (
        screen_approximately(many_sales, output).where("field = 'close_price'").first()
    )
    flagged = spark.read.parquet(output.path(FLAGGED_DATASET)).toPandas()
    is_outlier = ~flagged.close_price.between(
        price_stats.lower_bound, price_stats.upper_bound
    )
    assert (
        len(flagged) == 60_000
        and (flagged.close_price_iqr_outlier_flag == is_outlier).all()
    )
    assert price_stats.outlier_count == is_outlier.sum() > 0
    assert_near_rank(flagged.close_price, price_stats.q1, 0.25, 0.001)
    assert_near_rank(flagged.close_price, price_stats.q3, 0.75, 0.001)


def test_segment_medians_are_within_rank_error_bound(spark, market):
    sales = (
        inputs.read_eligible_sales(spark, market)
        .select(COUNTY, "listing_key", "close_price", "price_ratio")
        .toPandas()
    )
    counties = (
        approximate.approx_segment_medians(spark, market)
        .where("segment = 'county'")
        .collect()
    )
    assert len(counties) == sales[COUNTY].nunique(dropna=False)
    for county in counties:
        group = sales[sales[COUNTY].isin([county.segment_key])]
        assert county.transactions == group.listing_key.count()
        assert county.average_close_price == pytest.approx(group.close_price.mean())
        assert_near_rank(
            group.price_ratio, county.median_price_ratio, 0.5, 0.01, slack=0
        )


def test_segment_medians_are_accurate_with_skewed_group_sizes(many_sales):
    sales = many_sales.selectExpr(
        "IF(living_area = 1500, NULL, string(living_area DIV 5)) AS office",
        "string(NULL) AS listing_key",
        *(
            f"close_price AS {name}"
            for name in (
                "close_price",
                "price_ratio",
                "price_per_sqft",
                "days_on_market",
            )
        ),
    )
    offices = sketches.approx_segment_medians(sales, {"office": "office"}).toPandas()
    joined = sales.toPandas().merge(offices, left_on="office", right_on="segment_key")
    assert len(joined) == 60_000 and (offices.transactions == 0).all()
    for mask in (
        joined.close_price < joined.median_close_price,
        joined.close_price > joined.median_close_price,
    ):
        assert mask.groupby(joined.office, dropna=False).mean().max() <= 0.51


def test_monthly_sketches_merge_without_double_counting(spark):
    listings = spark.range(90_000).selectExpr(
        f"string(NULL) AS {COUNTY}",
        "elt(int(id % 4) + 1, '2024-11-05', '2024-12-05', '2025-01-05', 'soon') AS listing_contract_date",
        "string(id DIV 4) AS listing_key",
        "repeat(' ', int(id % 3)) AS list_office_name",
        "string(NULL) AS list_agent_full_name",
    )
    spans = sketches.distinct_participants(
        sketches.participant_sketches(listings)
    ).collect()
    months_per_span = {
        "2024-11": 1,
        "2024-12": 1,
        "2025-01": 1,
        "2024": 2,
        "2025": 1,
        "all": 3,
    }
    assert_rows_equal(
        [
            (
                span.time_span,
                span.record_count,
                span.distinct_offices,
                span.distinct_agents,
            )
            for span in spans
        ],
        [(span, 22_500 * count, 3, 0) for span, count in months_per_span.items()],
    )
    np.testing.assert_allclose(
        [span.distinct_listings for span in spans], 22_500, rtol=0.05
    )
