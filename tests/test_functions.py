"""Tests for column expression helpers."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rooftally.errors import BoundaryError
from rooftally.functions.dates import (
    elapsed_days,
    format_month_index,
    date_to_month_index,
    year_month,
)
from rooftally.functions.geo import (
    WEB_MERCATOR,
    haversine_distance_m,
    project_coordinates,
)
from rooftally.functions.numbers import percent, safe_divide
from rooftally.functions.parsing import parse_date, parse_number
from rooftally.functions.text import normalize_text, normalize_words, strip
from tests.builders import frame


def evaluate(spark, expression, **columns):
    return [row[0] for row in frame(spark, **columns).select(expression).collect()]


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {
        "1e3": 1000.0,
        "-1": -1.0,
        "+.5": 0.5,
        "7.": 7.0,
        "\xa0 4.5E-1\t": 0.45,
        "007": 7.0,
    }
    invalid = [
        "1,000",
        "$5",
        "12d",
        "3f",
        "0x1p3",
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "",
        ".",
        "1 2",
        "٣",
        "\x011",
        None,
    ]
    assert evaluate(spark, parse_number(F.col("text")), text=[*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_date_accepts_only_valid_iso_dates_with_optional_time(spark):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "\t2024-03-10T02:30:00\xa0": datetime(2024, 3, 10, 2, 30),
        "0987-05-04 23:59:59": datetime(987, 5, 4, 23, 59, 59),
    }
    invalid = [
        "2025-02-29",
        "2024-03",
        "2024-1-5",
        "03/05/2024",
        "2024-01-05 24:00:00",
        "2024-01-05 10:00",
        "0000-01-01",
    ]
    assert evaluate(spark, parse_date(F.col("text")), text=[*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_date_tries_fallback_formats_after_iso(spark):
    parsed = evaluate(
        spark,
        parse_date(F.col("text"), ["MM/dd/yyyy"]),
        text=["03/05/2024", "2024-05-03", "soon"],
    )
    assert parsed == [datetime(2024, 3, 5), datetime(2024, 5, 3), None]


def test_elapsed_days_rounds_down_and_ignores_daylight_saving(spark):
    start = [
        datetime(2024, 1, 1, 12),
        datetime(2024, 1, 1, 12),
        datetime(2024, 3, 9, 12),
        None,
    ]
    end = [
        datetime(2024, 1, 1, 6),
        datetime(2024, 1, 3, 11),
        datetime(2024, 3, 10, 12),
        datetime(2024, 1, 1),
    ]
    assert evaluate(spark, elapsed_days("start", "end"), start=start, end=end) == [
        -1,
        1,
        1,
        None,
    ]


def test_month_formatting_pads_years_to_four_digits(spark):
    dates = [datetime(2024, 12, 31, 23, 59), datetime(987, 1, 1)]
    assert evaluate(spark, year_month("day"), day=dates) == ["2024-12", "0987-01"]
    assert evaluate(
        spark, format_month_index(date_to_month_index("day") + 1), day=dates
    ) == ["2025-01", "0987-02"]


def test_text_functions_strip_unicode_whitespace(spark):
    text = ["\xa0 12  Élm\tSt\n", "\u2003", None]
    assert evaluate(spark, strip("text"), text=text) == ["12  Élm\tSt", "", None]
    assert evaluate(spark, normalize_text("text"), text=text) == [
        "12  élm\tst",
        None,
        None,
    ]
    assert evaluate(spark, normalize_words("text"), text=text) == [
        "12 élm st",
        None,
        None,
    ]


def test_ratios_are_null_for_invalid_denominators(spark):
    columns = {"a": [100.0] * 4, "b": [50.0, 0.0, -1.0, None]}
    assert evaluate(spark, safe_divide("a", "b"), **columns) == [2.0, None, None, None]
    assert evaluate(spark, percent("a", "b"), **columns) == [
        200.0,
        None,
        -10_000.0,
        None,
    ]


def test_projection_returns_null_y_at_pole_and_rejects_unsupported_crs(spark):
    point = F.array(*project_coordinates(F.col("east"), F.col("north"), WEB_MERCATOR))
    mid_latitude, pole = evaluate(
        spark, point, east=[-180.0, -180.0], north=[45.0, 90.0]
    )
    assert mid_latitude == pytest.approx([-20037508.342789244, 5621521.486192066])
    assert pole[1] is None
    with pytest.raises(BoundaryError, match="EPSG:2229"):
        project_coordinates(F.col("east"), F.col("north"), "EPSG:2229")


def test_haversine_distance_for_one_degree_of_latitude_is_111_km(spark):
    distance = haversine_distance_m(
        F.col("north"), F.lit(-118.0), F.col("north") + 1, F.lit(-118.0)
    )
    assert evaluate(spark, distance, north=[34.0]) == pytest.approx([111_194.93])
