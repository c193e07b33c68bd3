"""Ingest raw files into tables and export Residential records as CSV."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rooftally.operators.records import coerce, filter_property_type
from rooftally.schema import FILL_MARKERS
from rooftally.sources.boundaries import (
    explode_features,
    parse_collections,
    read_boundary_documents,
)
from rooftally.sources.csv_documents import (
    PROVENANCE_COLUMNS,
    collect_headers,
    parse_documents,
    read_documents,
)
from rooftally.sources.csv_files import csv_reader, header_of, restore_source_headers
from rooftally.sources.datasets import Output, write_dataset


def load_csv_files(
    input_dir: str, output: Output, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Load a directory of sold CSV files into one typed table, recording each row's source file."""
    records_df = parse_documents(read_documents(output.spark, input_dir))
    return output.write_dataset(
        "sold_records", coerce(records_df, date_formats=date_formats)
    )


def export_csv_files(input_dir: str, output: Output) -> DataFrame:
    """Export the Residential records from a directory of sold CSV files as one CSV dataset with the source headers.

    Values are unchanged and no columns are added, so tools that read the source files by header can also read the
    export. Only the fill marker columns are dropped. Returns the exported dataset, read back from CSV.
    """
    documents_df = read_documents(output.spark, input_dir)
    output_path = output.path("sold_residential")
    headers = [
        header for header in collect_headers(documents_df) if header not in FILL_MARKERS
    ]
    records_df = filter_property_type(
        parse_documents(documents_df, [*headers, header_of("property_type")])
    )
    write_dataset(
        restore_source_headers(records_df.drop(*PROVENANCE_COLUMNS)), output_path, "csv"
    )
    return csv_reader(output.spark).load(
        output_path, maxColumns=len(records_df.columns)
    )


def load_boundaries(path: str, output: Output) -> DataFrame:
    """Load GeoJSON features into a table with their full geometry and each file's coordinate reference system."""
    features_df = explode_features(
        parse_collections(read_boundary_documents(output.spark, path))
    )
    return output.write_dataset("boundary_features", features_df)
