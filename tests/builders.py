"""Builders for small in-memory landing tables. All records, including names and addresses, are synthetic."""

import json
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rooftally.schema import FILL_MARKERS, SOLD_COLUMNS

_LANDING = [
    ("row_id", pa.int64()),
    ("source_file", pa.string()),
    ("landed_at", pa.timestamp("us")),
]
_SOLD_ONLY = ("close_date", "purchase_contract_date", "close_price")

COLUMNS = {
    "sold_extracts": SOLD_COLUMNS,
    "sold_revisions": (
        *sorted(name for name in SOLD_COLUMNS if "compensation" not in name),
        *FILL_MARKERS,
    ),
    "listing_extracts": (
        "mls_status",
        *(name for name in SOLD_COLUMNS if name not in _SOLD_ONLY),
    ),
}

DISTRICT_SCHEMA = pa.schema(
    [
        ("feature_id", pa.int64()),
        ("district_name", pa.string()),
        ("district_type", pa.string()),
        ("polygons", pa.list_(pa.list_(pa.list_(pa.list_(pa.float64()))))),
    ]
)

DEFAULT_SALE = {
    "source_file": "Sold202401.csv",
    "property_type": "Residential",
    "county_or_parish": "Alder",
    "postal_code": "01234",
    "listing_contract_date": "2023-12-01",
    "purchase_contract_date": "2023-12-21",
    "close_date": "2024-01-20",
    "close_price": 500_000,
    "list_price": 500_000,
    "original_list_price": 500_000,
    "living_area": 2_000,
    "bedrooms_total": 3,
    "bathrooms_total_integer": 2,
    "days_on_market": 20,
    "latitude": 34.5,
    "longitude": -118.5,
}


def make_record_table(
    rows: Iterable[Mapping], table_name: str = "sold_extracts"
) -> pa.Table:
    """Build an Arrow table from per-row overrides of ``DEFAULT_SALE``.

    Row IDs and listing keys are numbered from 1 by default, and source values are cast to strings.
    """
    records = []
    for row_number, row in enumerate(rows, start=1):
        values = {**DEFAULT_SALE, "listing_key": f"K{row_number}", **row}
        string_values = {
            name: None if value is None else str(value)
            for name, value in values.items()
        }
        metadata = {
            "row_id": row.get("row_id", row_number),
            "landed_at": row.get("landed_at", datetime(2026, 7, 1)),
        }
        records.append({**string_values, **metadata})
    return pa.Table.from_pylist(
        records,
        pa.schema(_LANDING + [(name, pa.string()) for name in COLUMNS[table_name]]),
    )


def make_sold_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Build a DataFrame of sold records using :func:`make_record_table`."""
    return spark.createDataFrame(make_record_table(rows))


def frame(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Build a DataFrame from equal-length columns."""
    return spark.createDataFrame(pa.table(columns))


def box(west: float, south: float, east: float, north: float) -> list[list[float]]:
    """Return the closed polygon ring for a bounding box."""
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def make_geojson(districts: Iterable[tuple], crs: str | None = None) -> str:
    """Serialize ``(name, type, polygons)`` tuples as a GeoJSON FeatureCollection."""

    def make_geometry(polygons: list | None) -> dict | None:
        if polygons and len(polygons) == 1:
            return {"coordinates": polygons[0], "type": "Polygon"}
        return (
            None
            if polygons is None
            else {"type": "MultiPolygon", "coordinates": polygons}
        )

    features = [
        {
            "type": "Feature",
            "geometry": make_geometry(polygons),
            "properties": {"DistrictName": name, "DistrictType": kind},
        }
        for name, kind, polygons in districts
    ]
    crs_member = {"crs": {"type": "name", "properties": {"name": crs}}} if crs else {}
    return json.dumps(
        {"features": features, "type": "FeatureCollection", **crs_member}, indent=1
    )


def write_landing(
    folder: Path,
    rates: Sequence[tuple] = (),
    districts: Sequence[tuple] = (),
    boundary_files: Mapping[str, str] | None = None,
    csv_files: Sequence[str] = (),
    **records: Iterable[Mapping],
) -> str:
    """Write all landing tables to ``folder`` and return its path. Omitted tables are written empty."""

    def make_string_table(columns: Sequence[str], rows: Iterable[tuple]) -> pa.Table:
        return pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows],
            pa.schema((c, pa.string()) for c in columns),
        )

    csv_table = make_string_table(
        ["file_path", "content"],
        ((f"drop/{n}.csv", text) for n, text in enumerate(csv_files)),
    )
    features = [
        dict(zip(DISTRICT_SCHEMA.names, (i, *district)))
        for i, district in enumerate(districts)
    ]
    tables = {
        **{name: make_record_table(records.get(name, ()), name) for name in COLUMNS},
        "mortgage_rates": make_string_table(["observation_date", "rate_30yr"], rates),
        "school_districts": pa.Table.from_pylist(features, DISTRICT_SCHEMA),
        "boundary_files": make_string_table(
            ["file_name", "content"], (boundary_files or {}).items()
        ),
        "sold_csv_files": csv_table.add_column(
            0, "file_id", pa.array(range(len(csv_files)), pa.int64())
        ),
    }
    folder.mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


EDGE_CASE_DISTRICTS = [
    ("Ring", "Unified", [[box(-119, 34, -118, 35), box(-118.75, 34.25, -118.5, 34.5)]]),
    (
        "Isles",
        "Unified",
        [[box(-118.25, 34.5, -117.75, 35)], [box(-118.625, 34.25, -118.5, 34.375)]],
    ),
    (None, "Unified", [[[[-118, 34], [-117.5, 34], [-118, 34.5], [-118, 34]]]]),
    ("Padded", "Unified ", [[box(-120, 33, -117, 36)]]),
    ("Nowhere", "Unified", None),
    ("Empty", "Unified", []),
]


def make_dirty_records(
    count: int, source_files: Sequence[str], seed: int
) -> list[dict]:
    """Generate records with nulls, malformed values and duplicates, skewed on county, office, key and address."""
    rng = random.Random(seed)

    def maybe_corrupt(value: object, *dirty_values: object) -> object:
        return (
            rng.choice([None, f" {value}\t", *dirty_values])
            if rng.random() < 0.12
            else value
        )

    def dirty_number(value: float) -> object:
        return maybe_corrupt(
            value, 0, -1, "NaN", "inf", "12d", "1,000", "1e999", ".5", value * 40
        )

    def dirty_date(dt: datetime) -> object:
        return maybe_corrupt(
            dt.date(),
            dt,
            dt.isoformat(),
            "2025-02-30",
            "2024-03",
            "0987-05-04",
            "2999-12-31",
        )

    def skewed_name(prefix: str, cardinality: int) -> object:
        return maybe_corrupt(
            f"{prefix} {0 if rng.random() < 0.34 else rng.randrange(cardinality)}",
            f"{prefix.upper()}  0",
            " ",
        )

    records = []
    for _ in range(count):
        if records and rng.random() < 0.1:
            records.append(rng.choice(records))
            continue
        closed_at = datetime(2024, 1, 1) + timedelta(
            days=rng.randrange(0, 900, 7), hours=rng.randrange(24)
        )
        accepted_at = closed_at - timedelta(days=rng.randrange(-2, 40))
        list_price = rng.randrange(300, 900, 25) * 1000
        records.append(
            {
                "source_file": rng.choice(source_files),
                "listing_key": skewed_name("key", count // 2),
                "mls_status": rng.choice(
                    ["Active", "Active", "Pending", "Closed", None]
                ),
                "property_type": maybe_corrupt(
                    "Residential", "residential", "ResidentialLease"
                ),
                **{
                    column: skewed_name("place", 4)
                    for column in ("county_or_parish", "city", "mls_area_major")
                },
                **{
                    column: skewed_name("office", 9)
                    for column in ("list_office_name", "buyer_office_name")
                },
                "property_sub_type": skewed_name("kind", 2),
                "postal_code": skewed_name("00", 4),
                "unparsed_address": skewed_name("Émile  Road", count // 8),
                "list_agent_email": skewed_name("agent", 150),
                "high_school_district": rng.choice(
                    [None, "\t", " ring", "Isles", "Other"]
                ),
                "public_remarks": rng.choice(
                    [None, 'a "b", c\\', "two\r\nlines\n", " padded "]
                ),
                "close_date": dirty_date(closed_at),
                "purchase_contract_date": dirty_date(accepted_at),
                "listing_contract_date": dirty_date(
                    accepted_at - timedelta(days=rng.randrange(-2, 90))
                ),
                "contract_status_change_date": dirty_date(closed_at.replace(day=1)),
                "close_price": dirty_number(list_price + rng.randrange(-2, 3) * 5000),
                "list_price": dirty_number(list_price),
                "original_list_price": dirty_number(list_price + 10_000),
                "living_area": dirty_number(rng.randrange(700, 3000)),
                "bedrooms_total": dirty_number(rng.randrange(6)),
                "bathrooms_total_integer": dirty_number(rng.randrange(4)),
                "days_on_market": dirty_number(
                    rng.choice([7, 30, 180, 180.5, rng.randrange(90)])
                ),
                "latitude": maybe_corrupt(
                    34 + rng.randrange(-1, 10) / 8 + rng.choice([0, 1 / 256]),
                    0,
                    90,
                    -118.5,
                    1e300,
                ),
                "longitude": maybe_corrupt(
                    -119 + rng.randrange(-1, 13) / 8 - rng.choice([0, 1 / 256]),
                    0,
                    118.5,
                    -1e300,
                ),
            }
        )
    return records


def write_dirty_landing(folder: Path) -> str:
    """Write landing tables from :func:`make_dirty_records`, with invalid file names, rate gaps and edge-case districts."""
    base_files = [
        "Sold202312.csv",
        "Sold202401.csv",
        "Sold202402.csv",
        "Sold202605.csv",
        "Sold202606.csv",
    ]
    invalid_files = [
        "Sold202413.csv",
        "Sold202401_filled.csv",
        "sold202403.csv",
        "Sold202404.csv\n",
    ]
    filled_files = ["Sold202402_filled.csv", "Sold202503_filled.csv", "Sold202605.csv"]
    listing_files = [
        "Listing202401.csv",
        "Listing202605.csv",
        "Listing202402_filled.csv",
    ]
    weeks = (
        datetime(2024, 2, 1) + timedelta(weeks=week)
        for week in range(100)
        if week % 20 > 6
    )
    rates = [(f"{week:%Y-%m-%d}", str(6 + week.day / 20)) for week in weeks]
    return write_landing(
        folder,
        rates=[
            *rates,
            rates[3],
            (rates[5][0], "9"),
            (None, "7"),
            ("2024-01-04", "."),
            ("2024-02-30", "7"),
        ],
        districts=EDGE_CASE_DISTRICTS,
        boundary_files={
            "degrees.geojson": make_geojson(EDGE_CASE_DISTRICTS),
            "metres.geojson": make_geojson(
                [("Wide", "Unified", [[box(-1.322e7, 4.05e6, -1.313e7, 4.15e6)]])],
                "EPSG:3857",
            ),
            "feet.geojson": make_geojson(EDGE_CASE_DISTRICTS, "EPSG:2229"),
            "blank.geojson": make_geojson([]),
            "broken.geojson": "{not json",
        },
        csv_files=["ListingKey,ClosePrice,PropertyType\nA,1,Residential\n", ""],
        sold_extracts=make_dirty_records(400, base_files * 3 + invalid_files, seed=1),
        sold_revisions=make_dirty_records(120, filled_files, seed=2),
        listing_extracts=make_dirty_records(300, listing_files, seed=3),
    )
