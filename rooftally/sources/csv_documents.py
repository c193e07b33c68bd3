"""Read large numbers of small CSV files, each with its own header, in a single scan.

A directory is loaded as a table of documents, ``(file_id, file_path, content)``, whether the files are stored
individually or packed into Parquet. Each file is parsed against its own header in the task that reads it, so
no shuffle is needed regardless of the number of header layouts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.plans.shapes import with_columns_once
from rooftally.sources.csv_files import (
    KNOWN_HEADERS,
    nullify_markers,
    normalize_column_names,
    attach_header_metadata,
)
from rooftally.sources.datasets import is_parquet
from rooftally.sources.whole_files import read_whole_files

# Columns that identify a parsed record's source file and position.
PROVENANCE_COLUMNS = ("file_id", "file_path", "record_number")

# Possessive quantifiers avoid backtracking and recursion, regardless of cell length.
_FIELD = r'(?:"[^"]*+")*+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"\G(?:\A\x{{FEFF}})?+(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"
_CELL = r',"?+((?<=")(?:[^"]++|"")*+|[^,]*+)[^,]*+'


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read CSV documents from a directory of files or a Parquet table, returning one row per file."""
    if is_parquet(spark, folder):
        return spark.read.parquet(folder)
    files = read_whole_files(
        spark, folder, recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    return files.selectExpr("xxhash64(file_path) AS file_id", "file_path", "content")


def profile_header_drift(documents: DataFrame) -> DataFrame:
    """For each header name, count the files with and without it and report its minimum and maximum position."""
    header_columns = documents.select(_parse_header().alias("header")).selectExpr(
        "header", "explode(array_remove(array_distinct(header), '')) AS column_name"
    )
    column_stats = header_columns.groupBy("column_name").agg(
        F.count("*").alias("files_with"),
        F.expr("int(min(array_position(header, column_name))) AS min_position"),
        F.expr(
            "int(max(size(header) + 1 - array_position(reverse(header), column_name))) AS max_position"
        ),
    )
    files_without = documents.agg(F.count("*")).scalar() - F.col("files_with")
    return column_stats.select(
        "column_name",
        "files_with",
        files_without.alias("files_without"),
        "min_position",
        "max_position",
    )


def collect_headers(documents: DataFrame) -> list[str]:
    """Collect distinct header names across all files, ordered by mean position. Each becomes a table column."""
    avg_positions = (
        documents.select(F.posexplode(_parse_header()))
        .filter("col != ''")
        .groupBy("col")
        .agg(F.avg("pos"))
    )
    return [
        name
        for _, name in sorted(
            (position, name) for name, position in avg_positions.collect()
        )
    ]


def parse_documents(
    documents: DataFrame, headers: Sequence[str] | None = None
) -> DataFrame:
    """Parse CSV documents into one row per data record, with a string column per header.

    ``headers`` defaults to all known and discovered headers. Names are matched exactly against each file's header.
    """
    headers = list(
        dict.fromkeys(headers or [*KNOWN_HEADERS, *collect_headers(documents)])
    )
    column_names = normalize_column_names(headers, reserved=PROVENANCE_COLUMNS)

    files = with_columns_once(documents, {"header": _parse_header()}).withColumn(
        "places",
        F.transform(
            F.lit(headers),
            lambda name: F.array_position("header", name).cast("int") - 1,
        ),
    )
    records_expr = F.posexplode(F.regexp_extract_all("content", F.lit(_RECORD))).alias(
        "record_number", "record"
    )
    records = (
        files.select("*", records_expr)
        .filter("record_number > 0")
        .withColumn("cells", _split_cells(F.col("record")))
    )
    columns = [
        _unescape(F.expr(f"get(cells, places[{i}])")).alias(name)
        for i, name in enumerate(column_names)
    ]
    return attach_header_metadata(
        nullify_markers(records.select(*PROVENANCE_COLUMNS, *columns)),
        dict(zip(column_names, headers)),
    )


def _parse_header() -> Column:
    return F.transform(_split_cells(F.regexp_extract("content", _RECORD, 1)), _unescape)


def _split_cells(record: Column) -> Column:
    """Split a record into cells and strip enclosing quotes. Inner quotes remain escaped (doubled)."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_CELL))


def _unescape(cell: Column) -> Column:
    return F.replace(cell, F.lit('""'), F.lit('"'))
