"""Test CSV reads and writes against Python's csv module. The edge-case strings are synthetic test data."""

import csv
import io
import random
from collections import defaultdict
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rooftally.errors import StorageError
from rooftally.jobs.loading import load_csv_files
from rooftally.operators.records import coerce
from rooftally.queries import ingest
from rooftally.schema import SOLD
from rooftally.sources.csv_documents import profile_header_drift, parse_documents
from rooftally.sources.csv_files import NULL_MARKERS, normalize_column_names
from rooftally.sources.datasets import read_dataset, write_dataset
from rooftally.sources.extracts import open_extracts
from rooftally.sources.monthly import plan_load
from tests.builders import frame, write_landing
from tests.compare import assert_rows_equal, read_report

TEXT_HEADERS = [
    "ListingKey",
    "PropertyType",
    "PostalCode",
    "ListOfficeName",
    "PublicRemarks",
]
TEXT_COLUMNS = normalize_column_names(TEXT_HEADERS)


def random_edge_case_text(rng):
    fragments = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        "\\",
        " ",
        "\t",
        "#",
        "é",
        "🏠",
        "007",
        "NA",
        "x",
    ]
    return "".join(rng.choices(fragments, k=rng.randrange(6)))


def make_documents(spark, *contents):
    return frame(
        spark,
        file_id=range(len(contents)),
        file_path=["a.csv"] * len(contents),
        content=contents,
    )


def parse_with_stdlib_csv(contents):
    for file_id, content in contents:
        for record in csv.DictReader(
            io.StringIO(content.lstrip("\ufeff").lstrip("\r\n"), newline="")
        ):
            yield file_id, *(
                None if record.get(name) in NULL_MARKERS else record.get(name)
                for name in TEXT_HEADERS
            )


def test_parse_documents_matches_stdlib_csv(spark):
    rng = random.Random(2)
    contents = [
        "",
        "\ufeff",
        "\r\n\n",
        "ListingKey",
        'PublicRemarks\n"' + 'long ""cell"", ' * 8_000 + '"',
    ]
    for _ in range(80):
        header = rng.sample(
            [*TEXT_HEADERS, "listing_key", " PostalCode", "Roof, Type"],
            rng.randint(1, 7),
        )
        buffer = io.StringIO(newline="")
        buffer.write(rng.choice(["", "\ufeff", "\n"]))
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_ending = rng.choice(["\n", "\r\n"])
        records = (
            [random_edge_case_text(rng) for _ in range(rng.randint(0, len(header)))]
            for _ in range(rng.randrange(8))
        )
        csv.writer(buffer, quoting=quoting, lineterminator=line_ending).writerows(
            [header, *records]
        )
        contents.append(buffer.getvalue().removesuffix(rng.choice(["", line_ending])))
    parsed_df = parse_documents(make_documents(spark, *contents))
    assert {"roof_type", "listing_key_", "postal_code_"} < set(parsed_df.columns)
    assert_rows_equal(
        parsed_df.select("file_id", *TEXT_COLUMNS),
        parse_with_stdlib_csv(enumerate(contents)),
    )


def test_packed_extracts_match_stdlib_csv(spark, market):
    files = pq.read_table(f"{market}/sold_csv_files.parquet").to_pydict()
    loaded_df = ingest.load_csv_extracts(spark, market)
    assert_rows_equal(
        loaded_df.select("file_id", *TEXT_COLUMNS),
        parse_with_stdlib_csv(zip(files["file_id"], files["content"])),
    )

    header_positions = defaultdict(list)
    for content in files["content"]:
        for position, name in enumerate(
            next(csv.reader(io.StringIO(content.lstrip("\ufeff\r\n"))), []), start=1
        ):
            header_positions[name].append(position)
    expected = [
        (
            name,
            len(positions),
            len(files["content"]) - len(positions),
            min(positions),
            max(positions),
        )
        for name, positions in header_positions.items()
    ]
    assert_rows_equal(ingest.header_drift_report(spark, market), expected)


def test_header_drift_counts_each_file_once_and_includes_blank_headers_in_positions(
    spark,
):
    drift_df = profile_header_drift(
        make_documents(spark, '\ufeff\r\n"A,1",,B,B\r\nx,y\r\n', "B, b", "")
    )
    assert_rows_equal(
        drift_df, [("A,1", 1, 2, 1, 1), ("B", 2, 1, 1, 4), (" b", 1, 2, 2, 2)]
    )


def test_every_unknown_header_becomes_a_column(spark):
    headers = ",".join(f"Extra{i}" for i in range(600))
    (record,) = parse_documents(
        make_documents(spark, f"{headers}\n{','.join(map(str, range(600)))}")
    ).collect()
    assert [record[f"extra{i}"] for i in range(600)] == [str(i) for i in range(600)]


def test_export_preserves_source_headers(spark, tmp_path):
    files = [
        '\ufeffListingKey,PropertyType,"Roof, Type",latfilled\r\n01, Residential,"say ""hi"",\r\nok",True\r\n',
        "PropertyType,MLSAreaMajor,HOA.Fee `x`\nResidential,NA,\\5 \nLand,x,y\n",
        "OnlyAHeader",
    ]
    landing_dir = write_landing(tmp_path / "landing", csv_files=files)
    headers = [
        "ListingKey",
        "PropertyType",
        "Roof, Type",
        "MLSAreaMajor",
        "HOA.Fee `x`",
        "OnlyAHeader",
    ]
    records = [
        ["01", " Residential", 'say "hi",\r\nok', None, None, None],
        [None, "Residential", None, None, "\\5 ", None],
    ]
    cells_df = ingest.export_under_source_headers(
        spark, landing_dir, str(tmp_path / "out")
    )
    assert_rows_equal(
        cells_df,
        [(record[0], *cell) for record in records for cell in zip(headers, record)],
    )
    assert set(read_report(tmp_path / "out/sold_residential")[0]) == set(headers)


def test_reads_each_part_file_with_its_own_header(spark, tmp_path, output):
    parts = [
        "ListingKey,ClosePrice,ListPrice\na,100,200\n",
        "ListingKey,ListPrice,ClosePrice\nb,200,100\n",
        "\nClosePrice,PoolPrivateYN,ListingKey\n100,Y,c\n",
        '"Two\nLines",ListingKey,ClosePrice\nx,d,100\n',
        '"Two\nLines",ClosePrice,ListingKey\nx,100,e\n',
        "",
    ]
    month_dir = tmp_path / "in box/Sold202401.csv"
    month_dir.mkdir(parents=True)
    for i, content in enumerate(parts):
        (month_dir / f"part [{i}] 5%.csv").write_text(content)
    expected = [
        ("a", "200", None),
        ("b", "200", None),
        ("c", None, "Y"),
        ("d", None, None),
        ("e", None, None),
    ]
    load_plan = plan_load(
        open_extracts(spark, str(month_dir.parent)), date(2024, 2, 1), feeds=[SOLD]
    )
    for df in (read_dataset(spark, str(month_dir)), load_plan.read(SOLD)):
        assert_rows_equal(
            df.filter("close_price = '100'").select(
                "listing_key", "list_price", "pool_private_yn"
            ),
            expected,
        )
    written_df = replace(output, file_format="csv", source_headers=True).write_dataset(
        "again", coerce(df)
    )
    assert written_df.columns == df.columns
    assert {"ListingKey", "ClosePrice", "PoolPrivateYN", "Two\nLines"} < set(
        read_report(output.path("again"))[0]
    )


def test_loads_csv_directory_as_one_typed_table(tmp_path, output):
    (tmp_path / "drop/year=2024").mkdir(parents=True)
    (tmp_path / "drop/a.csv").write_text(
        "ListingKey,ClosePrice,CloseDate\n01,1e3,03/05/2024\n"
    )
    (tmp_path / "drop/year=2024/b.csv").write_text("ClosePrice,ListingKey\n$5,02\n")
    (tmp_path / "drop/notes.txt").write_text("ListingKey\n03\n")
    loaded_df = load_csv_files(
        str(tmp_path / "drop"), output, date_formats=["MM/dd/yyyy"]
    )
    actual_df = loaded_df.selectExpr(
        "right(file_path, 5)", "listing_key", "close_price", "day(close_date)"
    )
    assert_rows_equal(
        actual_df, [("a.csv", "01", 1000.0, 5), ("b.csv", "02", None, None)]
    )


def test_export_round_trips_text_and_overwrites_previous_output(spark, tmp_path):
    rng = random.Random(4)
    texts = [
        None,
        "",
        "None",
        "y" * 50_000,
        *(random_edge_case_text(rng) for _ in range(600)),
    ]
    rows = list(zip(range(len(texts)), texts, reversed(texts)))
    path = str(tmp_path / "export")
    for _ in range(2):
        write_dataset(
            frame(
                spark, row_id=range(len(texts)), city=texts, public_remarks=texts[::-1]
            ),
            path,
            "csv",
        )
    assert_rows_equal(
        read_dataset(spark, path),
        [[None if cell in NULL_MARKERS else cell for cell in row] for row in rows],
    )
    raw_rows = (record.values() for record in read_report(path))
    assert_rows_equal(
        raw_rows,
        [(str(row_id), city or "", remarks or "") for row_id, city, remarks in rows],
    )


def test_refuses_to_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "Sold202401.csv").write_text("ListingKey\n1\n")
    with pytest.raises(StorageError, match="Sold202401.csv"):
        write_dataset(spark.range(1), str(tmp_path))
    assert (tmp_path / "Sold202401.csv").exists()


def test_single_unrelated_file_among_many_part_files_blocks_overwrite(spark, tmp_path):
    for i in range(1000):
        (tmp_path / f"part-{i:05d}.csv").touch()
    for name in ("partners.txt", "p", "zebra.txt"):
        (tmp_path / name).touch()
        with pytest.raises(StorageError, match=repr(name)):
            write_dataset(spark.range(1), str(tmp_path))
        (tmp_path / name).unlink()


def test_overwrites_all_partitions_unless_one_contains_unrelated_files(spark, tmp_path):
    for month in (1, 2):
        write_dataset(
            spark.sql(f"SELECT 'x' AS value, {month} AS month"),
            str(tmp_path),
            partition_by="month",
        )
    assert_rows_equal(read_dataset(spark, str(tmp_path)), [("x", 2)])
    (tmp_path / "month=2/notes.txt").touch()
    with pytest.raises(StorageError, match="notes.txt"):
        write_dataset(
            spark.sql("SELECT 'x' AS value, 3 AS month"),
            str(tmp_path),
            partition_by="month",
        )


def test_monthly_files_union_by_name_and_revisions_replace_originals(spark, tmp_path):
    files = {
        "BoardSold202401.csv": '\ufeffListingKey,ClosePrice,MLSAreaMajor\r\n01,1,"say ""hi"",\nok"\r\n02,NA,x\r\n',
        "BoardSold202402.csv": "ListingKey,ClosePrice\nreplaced,2\n",
        "BoardSold202402_filled.csv": "latfilled,ClosePrice,ListingKey,PoolPrivateYN\nTrue,3,03,Y\n",
        "BoardSold202404.csv/part-0.csv": "ListingKey\n04\n",
        "BoardSold202404.csv/part-1.csv": "ListingKey\n05\n",
        "BoardSold202403 (1).csv": "ListingKey\nstray\n",
        "BoardListing202403.csv": "ListingKey\nother feed\n",
        "archive/BoardSold202403.csv": "ListingKey\nelsewhere\n",
    }
    for name, content in files.items():
        Path(tmp_path, name).parent.mkdir(exist_ok=True)
        Path(tmp_path, name).write_bytes(content.encode())
    load_plan = plan_load(
        open_extracts(spark, str(tmp_path), "Board"),
        date(2024, 9, 9),
        feeds=[SOLD],
        cap_rule="sold",
    )
    df = load_plan.read(SOLD).orderBy("row_id")
    assert "latfilled" not in df.columns
    assert_rows_equal(load_plan.missing, [("sold", "202403")])
    assert_rows_equal(
        df.select(
            "file_month",
            "listing_key",
            "close_price",
            "mls_area_major",
            "pool_private_yn",
        ),
        [
            ("202401", "01", "1", 'say "hi",\nok', None),
            ("202401", "02", None, "x", None),
            ("202402", "03", "3", None, "Y"),
            ("202404", "04", None, None, None),
            ("202404", "05", None, None, None),
        ],
    )


def test_non_multiline_csv_is_splittable_and_supports_custom_date_formats(
    spark, tmp_path
):
    raw_dates = ["01/02/2024", "2024-01-03", "soon"] * 2_000
    (tmp_path / "Sold202401.csv").write_text(
        "\n".join(
            ["ListingKey,CloseDate", *(f"k,{raw_date}" for raw_date in raw_dates)]
        )
    )
    source = open_extracts(
        spark, str(tmp_path), multiline=False, date_formats=["MM/dd/yyyy"]
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    try:
        df = plan_load(source, date(2024, 2, 1), feeds=[SOLD]).read(SOLD)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(df.inputFiles()) > 1
    assert_rows_equal(
        df.groupBy(F.day("close_date")).count(), [(2, 2_000), (3, 2_000), (None, 2_000)]
    )
