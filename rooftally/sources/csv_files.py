"""Read listing service CSV files, handling schema drift, escaped quotes and multiline fields."""

import csv
import io
import re
from collections.abc import Collection, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from rooftally.plans.shapes import union_by_name
from rooftally.schema import FILL_MARKERS, SOLD_COLUMNS
from rooftally.sources.filesystem import read_first_bytes, uri_to_literal_path

CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# String values that are treated as null.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
)


def header_of(column: str) -> str:
    """Return the listing service's source header for a column name."""
    if column in FILL_MARKERS:
        return column
    return re.sub(
        "^Mls(?=Area)|Aor$",
        lambda acronym: acronym[0].upper(),
        column.title().replace("_", ""),
    )


KNOWN_HEADERS = {header_of(column): column for column in (*SOLD_COLUMNS, *FILL_MARKERS)}


def normalize_column_names(
    headers: Sequence[str], reserved: Collection[str] = ()
) -> list[str]:
    """Return a unique snake_case name for each header. Unknown headers never get a ``reserved`` name."""
    used_names = {
        *reserved,
        *(KNOWN_HEADERS[header] for header in headers if header in KNOWN_HEADERS),
    }

    def generate_unique_name(header: str) -> str:
        words = re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z0-9]+", header)
        name = "_".join(words).lower() or "unnamed"
        while name in used_names:
            name += "_"
        used_names.add(name)
        return name

    return [
        KNOWN_HEADERS.get(header) or generate_unique_name(header) for header in headers
    ]


def attach_header_metadata(df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Store unknown source headers in column metadata, which survives filters, joins and Parquet round trips."""
    unknown = {
        name: header
        for name, header in headers.items()
        if header != name and header not in KNOWN_HEADERS
    }
    annotated_cols = (
        (
            F.col(name).alias(name, metadata={"header": unknown[name]})
            if name in unknown
            else name
        )
        for name in df.columns
    )
    return df.select(*annotated_cols) if unknown else df


def restore_source_headers(df: DataFrame) -> DataFrame:
    """Rename source columns to their original headers. Columns added by the library keep their names."""
    known = {
        column: header_of(column) for column in (*KNOWN_HEADERS.values(), "mls_status")
    }
    return df.toDF(
        *(
            field.metadata.get("header") or known.get(field.name, field.name)
            for field in df.schema
        )
    )


def csv_reader(spark: SparkSession, multiline: bool = True) -> DataFrameReader:
    """Return a reader for :data:`CSV_DIALECT`. Files are splittable across tasks only if ``multiline`` is off."""
    return spark.read.format("csv").options(**CSV_DIALECT, multiLine=multiline)


def nullify_markers(df: DataFrame) -> DataFrame:
    """Replace string values that exactly match one of :data:`NULL_MARKERS` with null."""
    # One set lookup per value. DataFrame.replace would generate a branch per marker and run three times slower.
    template = "IF({0} IN {1}, NULL, {0}) AS {0}"
    return df.selectExpr(
        *(
            (
                template.format(f"`{name}`", NULL_MARKERS)
                if dtype == "string"
                else f"`{name}`"
            )
            for name, dtype in df.dtypes
        )
    )


def read_csv_files(
    spark: SparkSession, paths: Sequence[str], multiline: bool = True
) -> DataFrame:
    """Read CSV files as string columns, unioned by header name, with file metadata in ``_file``.

    Spark maps CSV columns by position within a scan, so each distinct header gets its own scan. A path may be
    a directory, in which case each part file is mapped by its own header.
    """

    def scan_files(headers: Sequence[str], files: Sequence[str]) -> DataFrame:
        schema = ", ".join(f"`{column_names[header]}` string" for header in headers)
        return (
            csv_reader(spark, multiline)
            .load(list(files), schema=schema)
            .withColumn("_file", F.col("_metadata"))
        )

    # Blank files have no header, but a scan needs at least one column.
    files_by_header = _group_files_by_header(spark, paths) or {("ListingKey",): paths}
    all_headers = list(
        dict.fromkeys(name for headers in files_by_header for name in headers)
    )
    column_names = dict(zip(all_headers, normalize_column_names(all_headers)))
    records = nullify_markers(
        union_by_name(scan_files(*group) for group in files_by_header.items())
    )
    return attach_header_metadata(
        records, {name: header for header, name in column_names.items()}
    )


def _group_files_by_header(
    spark: SparkSession, paths: Sequence[str]
) -> dict[tuple[str, ...], list[str]]:
    """Group files by header in a single text scan. Only file paths and header lines are collected to the driver."""
    lines = spark.read.text(list(paths), recursiveFileLookup=True)
    non_blank = lines.filter(
        "_metadata.file_block_start = 0 AND trim(value) NOT IN ('', '\ufeff')"
    )
    numbered = non_blank.selectExpr(
        "_metadata.file_path AS file",
        "value",
        "monotonically_increasing_id() AS number",
    )
    headers = numbered.groupBy("file").agg(F.min_by("value", "number").alias("line"))
    groups = headers.groupBy("line").agg(F.collect_list("file")).collect()
    files_by_header = {}
    for file, line in sorted((file, line) for line, files in groups for file in files):
        files_by_header.setdefault(_read_header(spark, file, line), []).append(
            uri_to_literal_path(file)
        )
    return files_by_header


def _read_header(spark: SparkSession, uri: str, text: str) -> tuple[str, ...]:
    """Parse a file's header names from its first line. Empty or duplicate names are suffixed with their index.

    More of the file is read only if that line ends inside a quoted name.
    """
    read_size = 1 << 16
    while True:
        records = filter(
            None, csv.reader(io.StringIO(text.lstrip("\ufeff") + "\nend", newline=""))
        )
        names = next(records)
        if next(records, None) or len(
            head := read_first_bytes(spark, unquote(uri), read_size)
        ) <= len(text.encode()):
            break
        text = head.decode(errors="replace")
        read_size = 2 * read_size
    return tuple(
        name if name and name not in names[:index] else f"{name or '_c'}{index}"
        for index, name in enumerate(names)
    )
