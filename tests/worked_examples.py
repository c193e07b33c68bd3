"""Small synthetic inputs and hand-calculated expected results for each query.

Records override the defaults in ``builders.DEFAULT_SALE``; row IDs and keys are numbered from 1.
"""

from dataclasses import dataclass
from datetime import datetime

from tests.builders import box, make_geojson


@dataclass(frozen=True)
class Example:
    """Input tables for a query and its expected output rows after applying the ``where`` filter."""

    tables: dict
    expected: list[tuple]
    where: str = "true"


def rows(columns: str, *values) -> list[dict]:
    """Build record dicts from space-separated column names and row values."""
    column_names = columns.split()
    return [
        dict(zip(column_names, row if len(column_names) > 1 else [row], strict=True))
        for row in values
    ]


def make_sold_tables(columns: str, *values, **other_tables) -> dict:
    """Build input tables with ``sold_extracts`` populated by :func:`rows`."""
    return {"sold_extracts": rows(columns, *values), **other_tables}


def make_listing_tables(columns: str, *values, **other_tables) -> dict:
    """Build input tables with ``listing_extracts`` populated by :func:`rows`."""
    return {"listing_extracts": rows(columns, *values), **other_tables}


VALLEY_DISTRICTS = [("Valley", "Unified", [[box(-119, 34, -118, 35)]])]
JANUARY = "Sold202401.csv"
FEBRUARY = "Sold202402.csv"
APRIL = "Sold202404.csv"
REVISED_FILE = "Sold202401_filled.csv"

EXAMPLES = {
    "revision_changes": Example(
        make_sold_tables(
            "listing_key close_price latitude",
            *[
                ("same", "5e2", None),
                ("gone", 1, 34),
                ("cut", 9, 34),
                ("cut", 8, 34),
                ("moved", 1, None),
                (None, 1, 34),
            ],
            sold_revisions=rows(
                "listing_key close_price latitude source_file",
                *[
                    ("same", 500, "?", REVISED_FILE),
                    ("cut", 9, 34, REVISED_FILE),
                    ("moved", 1, 35, REVISED_FILE),
                    ("new", 2, 34, REVISED_FILE),
                ],
            ),
        ),
        [
            ("202401", "gone", "removed", 1.0, None, 34.0, None, -118.5, None),
            ("202401", "cut", "changed", 8.0, 9.0, 34.0, 34.0, -118.5, -118.5),
            ("202401", "moved", "changed", 1.0, 1.0, None, 35.0, -118.5, -118.5),
            ("202401", "new", "added", None, 2.0, None, 34.0, None, -118.5),
        ],
    ),
    "reporting_lag": Example(
        make_sold_tables(
            "listing_key source_file",
            ("a", APRIL),
            ("a", JANUARY),
            ("b", JANUARY),
            ("c", JANUARY),
            ("d", APRIL),
            (None, APRIL),
        ),
        [("2024-01", 0, 3, 75.0), ("2024-01", 3, 1, 100.0)],
    ),
    "column_type_profile": Example(
        make_sold_tables(
            "bedrooms_total living_area year_built close_date",
            (" +3\t", "1e3", 1990, "2024-02-29"),
            (-1, 5, None, "2025-02-29"),
        ),
        [
            ("bedrooms_total", "bigint", 0, 2, 0, 0),
            ("living_area", "double", 0, 2, 0, 0),
            ("year_built", "double", 1, 1, 0, 0),
            ("close_date", "string", 0, 0, 1, 1),
            ("city", "double", 2, 0, 0, 0),
        ],
        "column_name IN ('bedrooms_total', 'living_area', 'year_built', 'close_date', 'city')",
    ),
    "stage_shapes": Example(
        {
            "sold_extracts": [
                {},
                {"property_type": "Land"},
                {"close_price": 0},
                {"list_price": None},
                {"close_date": "?"},
            ]
        },
        [
            ("landed", 5, 51),
            ("residential", 4, 51),
            ("cleaned", 3, 33),
            ("summary_eligible", 2, 57),
        ],
    ),
    "metric_readiness_report": Example(
        {
            "sold_extracts": [
                *(
                    {"days_on_market": 0},
                    {"close_price": 0},
                    {"close_price": "?"},
                    {"list_price": 0},
                ),
                *(
                    {"close_date": "2023-12-20 23:00:00"},
                    {"listing_contract_date": None},
                ),
            ]
        },
        [(6, 2, 1, 1, 1, 0, 3, 2, 1)],
    ),
    "cleaned_missing_summary": Example(
        make_sold_tables(
            "close_price close_date",
            ("$5", None),
            (5, "2024-13-01"),
            (5, "2024-01-01"),
            (5, "2024-01-01"),
            (0, None),
        ),
        [
            ("close_price", 1, 25.0),
            ("close_date", 2, 50.0),
            ("city", 0, 0.0),
            ("year_built", 4, 100.0),
        ],
        "column_name IN ('close_price', 'close_date', 'city', 'year_built')",
    ),
    "quality_by_file": Example(
        {
            "sold_extracts": [
                *(
                    {"latitude": 42.5},
                    {"close_date": "2023-11-30"},
                    {"latitude": 0, "longitude": 118},
                ),
                {
                    "source_file": "stray",
                    "listing_key": "K1",
                    "latitude": None,
                    "purchase_contract_date": "2023-11-30",
                },
                *[{"source_file": "stray", "listing_key": None, "bedrooms_total": -1}]
                * 2,
            ]
        },
        [
            (JANUARY, 3, 1, 1, 0, 0, 1, 1, 1, 0, 2, 0),
            ("stray", 3, 0, 0, 1, 1, 0, 0, 0, 2, 3, 1),
        ],
    ),
    "fill_missing_coordinates": Example(
        make_sold_tables(
            "postal_code latitude longitude",
            *[
                ("1", 34, -118),
                ("1", 35, -120),
                ("1", 50, -119),
                (None, 36, -119),
                ("1", None, 0),
                ("01", None, None),
                (None, 0, None),
            ],
        ),
        [
            (5, 34.5, 0.0, True, False),
            (6, None, None, False, False),
            (7, 0.0, None, False, False),
        ],
        "row_id > 4",
    ),
    "local_iqr_outliers": Example(
        make_sold_tables(
            "county_or_parish close_price",
            *((None, price) for price in (1, 4, 5, 6, 10)),
            *(("Birch", price) for price in (20, 20, 20, 20, 90)),
        ),
        [
            (5, "close_price", None, 10.0, 1.0, 9.0, False),
            (10, "close_price", "Birch", 90.0, 20.0, 20.0, True),
        ],
    ),
    "market_rollup_without_outliers": Example(
        make_sold_tables(
            "city close_price bedrooms_total",
            ("A", 2000, 1),
            ("A", 4000, 1),
            (None, 8000, 1),
            ("A", 6000, -1),
            ("B", 14001, 1),
        ),
        [
            ("all", None, None, 3, 4000.0, 2.0, 20.0),
            ("county", "Alder", None, 3, 4000.0, 2.0, 20.0),
            ("city", "Alder", "A", 2, 3000.0, 1.5, 20.0),
            ("city", "Alder", None, 1, 8000.0, 4.0, 20.0),
        ],
    ),
    "top_segments": Example(
        make_sold_tables(
            "county_or_parish listing_key close_price",
            (None, "k", 1),
            *((name, "k", 1) for name in "ABCDEFGHIJZZ"),
            ("B", None, 4),
        ),
        [
            ("county", 1, "Z", None, 2, 1.0),
            *(
                ("county", rank, name, None, 1, 2.5 if name == "B" else 1.0)
                for rank, name in enumerate("ABCDEFGHI", 2)
            ),
        ],
        "segment = 'county'",
    ),
    "assign_districts_from_files": Example(
        make_sold_tables(
            "longitude",
            *(-118.5, -118, -116),
            boundary_files={
                "degrees": make_geojson(
                    [
                        ("High", "High", VALLEY_DISTRICTS[0][2]),
                        *VALLEY_DISTRICTS,
                        ("Wide", "Unified", [[box(-120, 33, -117, 36)]]),
                    ],
                    "urn:ogc:def:crs:OGC:1.3:CRS84",
                ),
                "metres": make_geojson(
                    [("West", "Unified", [[box(-1.32e7, 4e6, -1.315e7, 4.2e6)]])],
                    "EPSG:3857",
                ),
                "feet": make_geojson(VALLEY_DISTRICTS, "EPSG:2229"),
            },
        ),
        [
            *[
                (1, "degrees", 1, "Valley"),
                (2, "degrees", 2, "Wide"),
                (3, "degrees", None, None),
            ],
            *[
                (1, "metres", 0, "West"),
                (2, "metres", None, None),
                (3, "metres", None, None),
            ],
        ],
    ),
    "district_price_premium": Example(
        make_sold_tables(
            "longitude close_price",
            (-118.5, 8000),
            (-118.5, 12_000),
            (-118, 2000),
            (-117, 2000),
            (-118.5, 0),
            districts=VALLEY_DISTRICTS,
        ),
        [("Alder", "Valley", 2, 5.0, 2.5, 2.0)],
    ),
    "district_label_audit": Example(
        make_sold_tables(
            "high_school_district",
            " VALLEY\t",
            "Hill",
            "hill ",
            "Dale",
            "dale",
            "Bay",
            " ",
            None,
            districts=VALLEY_DISTRICTS,
        ),
        [("Valley", 8, 6, 1, "dale")],
    ),
    "price_grid": Example(
        make_sold_tables(
            "latitude longitude close_price living_area",
            (32, -114, 6, 0),
            (34, -118.01, 2, 1),
            (34.06, -118.0625, 5, None),
            (31.9, -118, 1, 1),
        ),
        [(-1824, 512, 1, 6.0, None), (-1889, 544, 2, 3.5, 2.0)],
    ),
    "sales_hotspots": Example(
        make_sold_tables(
            "latitude longitude",
            *[(34, -118), (33.9375, -117.9375), (36, -118)] * 4,
            *((latitude, -120) for latitude in range(33, 39)),
        ),
        [
            (-1888, 544, 4, -1888, 544, 2, 8),
            (-1887, 543, 4, -1888, 544, 2, 8),
            (-1888, 576, 4, -1888, 576, 1, 4),
        ],
    ),
    "rate_at_contract": Example(
        make_sold_tables(
            "purchase_contract_date",
            *("2024-01-03 23:59:59", "2024-01-04", "2024-03-06", "2030-01-01", None),
            rates=[
                ("2024-01-04", "11"),
                ("2024-01-04", "13"),
                ("2024-02-01", "."),
                ("2024-03-07", "0"),
            ],
        ),
        [
            *((row_id, None, None, None) for row_id in (1, 5)),
            *(
                (row_id, datetime(2024, 1, 4), 12.0, 5000 / (1 - 1.01**-360))
                for row_id in (2, 3)
            ),
            (4, datetime(2024, 3, 7), 0.0, None),
        ],
    ),
    "county_monthly_trend": Example(
        make_sold_tables(
            "close_date close_price",
            *[
                ("2024-01-31", 1),
                ("2024-01-01", 3),
                ("2024-02-01", 8),
                ("2024-04-01", 2),
                ("2025-01-01", 5),
                ("2025-01-01", 0),
            ],
            rates=[("2024-02-01", "6"), ("2024-02-08", "7")],
        ),
        [
            ("Alder", "2024-01", 2, 2.0, 2.0, None, None, None),
            ("Alder", "2024-02", 1, 8.0, 3.0, 4.0, None, 6.5),
            ("Alder", "2024-04", 1, 2.0, 5.0, None, None, None),
            ("Alder", "2025-01", 1, 5.0, 5.0, None, 2.5, None),
        ],
    ),
    "sale_to_list_by_rate_band": Example(
        make_sold_tables(
            "close_date close_price list_price",
            *[
                ("2024-01-05", 3, 2),
                ("2024-02-05", 2, 2),
                ("2024-03-05", 1, 2),
                (None, 0, 2),
                ("2024-01-05", 3, 0),
            ],
            rates=[
                ("2024-01-04", "6.25"),
                ("2024-02-01", "6.49"),
                ("2024-03-07", "6.5"),
            ],
        ),
        [
            (625, 2, 50.0, 0.0, 50.0, 1.25),
            (650, 1, 0.0, 100.0, 0.0, 0.5),
            (None, 1, 0.0, 100.0, 0.0, 0.0),
        ],
    ),
    "listings_versus_closings": Example(
        make_listing_tables(
            "listing_key county_or_parish",
            *[("a", None), ("a", None), ("b", None), (None, None)],
            **make_sold_tables(
                "county_or_parish close_date",
                (None, "2023-12-31"),
                ("Alder", "2024-01-01"),
                ("Alder", None),
            ),
        ),
        [(None, "2023-12", 2, 1, 0.5), ("Alder", "2024-01", 0, 1, None)],
    ),
    "listing_conversion": Example(
        make_listing_tables(
            "listing_key listing_contract_date",
            *[
                ("a", None),
                ("a", "2024-01-10 12:00:00"),
                ("a", "2023-05-01"),
                *((key, "2024-01-10") for key in "bcd"),
            ],
            **make_sold_tables(
                "listing_key close_date",
                ("a", "2024-01-10"),
                ("a", "2024-01-14"),
                ("a", "2024-02-01"),
                ("b", "2024-01-10"),
                ("c", "2024-01-09"),
            ),
        ),
        [("Alder", "2024-01", 4, 2, 50.0, 1.5)],
    ),
    "price_cut_activity": Example(
        make_listing_tables(
            "listing_key original_list_price list_price",
            ("a", 100, 100),
            ("a", 200, 90),
            ("a", 100, 0),
            ("b", 100, 70),
            ("c", 100, 100),
            ("d", 100, 120),
        ),
        [("Alder", "2023-12", 4, 2, 50.0, 20.0)],
    ),
    "month_end_inventory": Example(
        make_listing_tables(
            "listing_key listing_contract_date mls_status contract_status_change_date",
            *[
                ("open", "2026-04-30", None, "2026-04-30"),
                ("sold", "2026-03-01", "Active", "2026-03-02"),
            ],
            *[
                ("brief", "2026-03-01", "Withdrawn", "2026-03-31"),
                ("old", "2020-01-01", "Expired", "2024-02-01"),
            ],
            **make_sold_tables(
                "listing_key purchase_contract_date close_date",
                ("sold", "2026-05-01", "2026-05-20"),
                ("other", None, "2026-05-21"),
            ),
        ),
        [
            ("Alder", "2024-01", 1, 0, None),
            ("Alder", "2026-03", 1, 0, None),
            ("Alder", "2026-04", 2, 0, None),
            ("Alder", "2026-05", 1, 2, 0.5),
        ],
    ),
    "time_on_market_survival": Example(
        make_listing_tables(
            "listing_key days_on_market",
            *[("a", 99), ("c", 7), ("d", 1), ("d", 500), ("e", -1)],
            **make_sold_tables("listing_key days_on_market", ("a", 7), ("b", 14.5)),
        ),
        [
            ("Alder", 7, 4, 1, 0.75),
            ("Alder", 14, 2, 1, 0.75),
            *(("Alder", days, 1, 2, 0.375) for days in (30, 60, 90, 180)),
        ],
    ),
    "office_market_share": Example(
        make_sold_tables(
            "list_office_name close_price",
            ("Z", 20),
            ("Z", 30),
            *((name, 10) for name in "EDCBA"),
            (None, 99),
            ("A", 0),
        ),
        [
            ("Alder", 1, "Z", 2, 50.0, 50.0, 3000.0),
            *(
                ("Alder", rank, name, 1, 10.0, 10.0, 3000.0)
                for rank, name in enumerate("ABCD", 2)
            ),
        ],
    ),
    "top_agents": Example(
        make_sold_tables(
            "listing_key list_agent_email close_price county_or_parish",
            *[
                ("k", "b", 99, "X"),
                ("k", "b", 4, "Y"),
                (None, " A", 2, "X"),
                (None, "a\t", 2, None),
                ("j", "c", 50, "X"),
                ("j", " ", 50, "X"),
            ],
        ),
        [(2024, 1, "a", 2, 4.0, 1), (2024, 2, "b", 1, 4.0, 1)],
    ),
    "repeat_sale_pairs": Example(
        make_sold_tables(
            "unparsed_address close_date close_price",
            *[
                ("1 Elm", "2024-01-01 23:00:00", 1),
                (" 1  ELM", "2024-01-01 22:00:00", 2),
                ("1\telm", "2024-01-02", 3),
            ],
            *[
                ("1 Elm", "2024-03-01", 6),
                ("2 Elm", "2024-02-01", 9),
                (" ", "2024-01-01", 1),
                (" ", "2024-02-01", 1),
            ],
        ),
        [(3, 2, "01234", 1, 1.5), (4, 3, "01234", 59, 2.0)],
    ),
    "link_property_records": Example(
        make_listing_tables(
            "listing_key unparsed_address",
            *[(None, None), ("a", "1 Elm"), ("b", "1  ELM "), ("b", "1 Elm St")],
            **make_sold_tables(
                "listing_key unparsed_address",
                (None, "1 elm st"),
                ("c", None),
                (None, None),
            ),
        ),
        [
            *(
                (feed, row_id, "listing", 2, 4, 2)
                for feed, row_id in [
                    ("listing", 2),
                    ("listing", 3),
                    ("listing", 4),
                    ("sold", 1),
                ]
            ),
            *[
                ("listing", 1, "listing", 1, 1, 0),
                ("sold", 2, "sold", 2, 1, 1),
                ("sold", 3, "sold", 3, 1, 0),
            ],
        ],
    ),
    "stream_listing_state": Example(
        make_listing_tables(
            "listing_key contract_status_change_date mls_status list_price",
            *[
                ("a", "2024-02-01", "Pending", 8),
                ("a", "2024-02-01", "Closed", None),
                ("a", "2024-01-01", "Active", 9),
            ],
            *[
                ("a", None, "Active", 0),
                ("b", None, None, -1),
                (None, None, "Active", 1),
            ],
        ),
        [("a", 2, "Closed", None, 4, 9.0, 8.0), ("b", 5, None, -1.0, 1, None, None)],
    ),
    "stream_listing_sale_match": Example(
        make_listing_tables(
            "listing_key listing_contract_date list_price",
            *[
                ("a", "2023-01-20", 250_000),
                ("a", "2023-01-19", 1),
                ("b", "2024-01-20 06:00:00", 1),
                ("b", "2024-01-20", 0),
                (None, "2024-01-01", 1),
            ],
            **make_sold_tables("listing_key", "b", None, "a", "a"),
        ),
        [(1, 3, "a", 365, 2.0), (1, 4, "a", 365, 2.0), (4, 1, "b", 0, None)],
    ),
    "stream_district_activity": Example(
        make_listing_tables(
            "longitude listing_contract_date list_price",
            *[
                (-118.5, "2024-01-01", 2),
                (-118, "2024-01-01", 0),
                (-118.5, "?", 7),
                (-118.5, "2024-01-31", 5),
                (-118.5, "2024-01-02", -1),
            ],
            districts=VALLEY_DISTRICTS,
        ),
        [
            ("Valley", "2024-01", 3, 3.5),
            (None, "2024-01", 1, None),
            ("Valley", None, 1, 7.0),
        ],
    ),
    "stream_outlier_alerts": Example(
        make_listing_tables(
            "county_or_parish list_price",
            *[
                ("Alder", 25),
                ("Alder", 26),
                ("Alder", 4),
                ("Birch", 26),
                (None, 41),
                ("Alder", None),
            ],
            **make_sold_tables(
                "county_or_parish close_price", ("Alder", 10), ("Alder", 20), (None, 30)
            ),
        ),
        [
            (2, "Alder", 26.0, 5.0, 25.0, "high"),
            (3, "Alder", 4.0, 5.0, 25.0, "low"),
            (5, None, 41.0, 0.0, 40.0, "high"),
        ],
    ),
    "profile_sold_extracts": Example(
        {
            "sold_extracts": [
                *rows(
                    "close_price list_price",
                    (0, 2),
                    (2, 2),
                    (3, 2),
                    (4, 2),
                    (11, 0),
                    (None, 2),
                ),
                *(
                    {"close_price": None, "close_date": "2023-11-30"},
                    {"property_type": "Land", "source_file": APRIL},
                ),
            ]
        },
        [("202404", 2, 8, 7, 87.5, 4.0, 3.0, 50.0, 25.0, 25.0, 1)],
    ),
    "outlier_impact": Example(
        make_sold_tables(
            "close_price bedrooms_total", (1, 1), (4, 1), (5, -1), (6, 1), (10, 1)
        ),
        [("close_price", 5.0, 4.0, -1.0, 5, 3, 2, 1, 1)],
        "field = 'close_price'",
    ),
    "monthly_market_run": Example(
        make_listing_tables(
            "source_file",
            "Listing202403.csv",
            sold_extracts=[{}],
            rates=[("2024-01-04", "6")],
            districts=VALLEY_DISTRICTS,
        ),
        [(JANUARY, 1, "2024-01", 6.0, 500_000.0, 250.0, "Valley")],
    ),
    "build_listing_history": Example(
        make_listing_tables(
            "listing_key contract_status_change_date list_price landed_at",
            *[
                ("a", f"2024-01-0{day}", price, datetime(2024, 2, 1))
                for day, price in [(2, 9), (4, "9.0"), (5, 1), (6, None), (7, "?")]
            ],
            *[
                ("a", f"2024-01-0{day}", price, datetime(2026, 2, 1))
                for day, price in [(1, 9), (3, 8), (5, 9)]
            ],
            *[
                ("a", None, 3, datetime(2026, 2, 1)),
                ("b", "2024-01-01", 3, datetime(2024, 2, 1)),
            ],
        ),
        [
            ("a", 1, 6, None, 9.0, datetime(2024, 1, 1), datetime(2024, 1, 3), False),
            ("a", 2, 7, None, 8.0, datetime(2024, 1, 3), datetime(2024, 1, 4), False),
            ("a", 3, 2, None, 9.0, datetime(2024, 1, 4), datetime(2024, 1, 6), False),
            ("a", 4, 4, None, None, datetime(2024, 1, 6), None, True),
            ("b", 1, 10, None, 3.0, datetime(2024, 1, 1), None, True),
        ],
    ),
    "relisting_spells": Example(
        make_listing_tables(
            "listing_key unparsed_address listing_contract_date days_on_market original_list_price",
            *[
                ("a", "1 Elm", "2023-01-01", 10, 1e6),
                ("b", "1 Elm", "2020-01-01", 1, 1),
                ("c", "1 elm", "2023-04-12", 0, 1),
                ("d", "1 Elm", "2023-07-12", 1, 1),
            ],
            **make_sold_tables(
                "listing_key unparsed_address listing_contract_date",
                ("b", "1  ELM", "2023-04-11 23:00:00"),
            ),
        ),
        [
            ("a", "b", 2, 30.0, True, 0.5),
            ("c", "c", 1, 0.0, False, None),
            ("d", "d", 1, 1.0, False, None),
        ],
    ),
    "replay_monthly_figures": Example(
        make_sold_tables(
            "close_price landed_at",
            *[(2, datetime(2026, 3, 14, 23)), (4, datetime(2026, 3, 15))],
            sold_revisions=rows(
                "source_file county_or_parish landed_at",
                (REVISED_FILE, None, datetime(2026, 6, 1)),
            ),
        ),
        [
            ("2026-03", "Alder", "2024-01", 1, 2.0, 0, None),
            ("2026-04", "Alder", "2024-01", 2, 3.0, 1, 2.0),
            ("2026-05", "Alder", "2024-01", 2, 3.0, 2, 3.0),
            ("2026-06", "Alder", "2024-01", 0, None, 2, 3.0),
            ("2026-06", None, "2024-01", 1, 500_000.0, 0, None),
            ("2026-07", None, "2024-01", 1, 500_000.0, 1, 500_000.0),
        ],
    ),
    "reconcile_feeds": Example(
        make_listing_tables(
            "listing_key source_file mls_status postal_code living_area",
            *[
                ("a", "Listing202402.csv", None, None, "2e3"),
                ("a", "Listing202401.csv", None, "9", 1),
                ("b", "Listing202401.csv", None, "1234", 1),
            ],
            *[
                ("c", "Listing202401.csv", "Closed", "1", 1),
                ("d", "Listing202401.csv", "closed", "1", 1),
                ("e", "stray", None, "1", 1),
            ],
            **make_sold_tables("listing_key", "a", "b", "e", None),
        ),
        [
            ("a", "matched", "Listing202402.csv", JANUARY, None),
            ("b", "conflict", "Listing202401.csv", JANUARY, "postal_code,living_area"),
            ("c", "closed_without_sale", "Listing202401.csv", None, None),
            ("d", "listing_only", "Listing202401.csv", None, None),
            ("e", "sale_without_listing", None, JANUARY, None),
        ],
    ),
    "check_delivery_drift": Example(
        make_sold_tables(
            "source_file living_area",
            *[
                (JANUARY, 1),
                (JANUARY, 3),
                *[(FEBRUARY, 1)] * 6,
                *[(FEBRUARY, 3)] * 2,
                *[(APRIL, 4)] * 8,
            ],
            *[("Sold202405.csv", "?"), ("Sold202406.csv", None)],
        ),
        [
            ("sold", "202402", "living_area", "202401", 8, 2, 0.25, False),
            ("sold", "202404", "living_area", "202402", 8, 8, 1.0, True),
            ("sold", "202405", "living_area", "202404", 0, 8, None, True),
            ("sold", "202406", "living_area", "202405", 0, 0, None, False),
        ],
        "field = 'living_area'",
    ),
}
