"""Read and write the Parquet or CSV datasets and reports that jobs produce and share."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rooftally.errors import StorageError
from rooftally.plans.concurrency import run_concurrently
from rooftally.plans.shapes import quoted
from rooftally.plans.tallies import ObservedCounts
from rooftally.schema import LANDING_TYPES
from rooftally.sources.csv_files import (
    CSV_DIALECT,
    nullify_markers,
    csv_reader,
    read_csv_files,
    restore_source_headers,
)
from rooftally.sources.filesystem import list_entry_names, read_first_bytes

FORMATS = ("parquet", "csv")

# A job input: either a DataFrame or the path of a stored dataset.
Dataset = DataFrame | str

# Matches names that do not start with "part-", "_" or ".". The file system applies it to the whole directory listing.
_NON_PART_FILES_GLOB = "{[!p_.]*,p,p[!a]*,pa,pa[!r]*,par,par[!t]*,part,part[!-]*}"

_PARQUET_MAGIC = b"PAR1"


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether a path ends in ``.parquet`` or its first data file, at any depth, has the Parquet magic bytes."""
    return (
        path.endswith(".parquet")
        or read_first_bytes(spark, path, len(_PARQUET_MAGIC)) == _PARQUET_MAGIC
    )


def write_dataset(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: str | None = None,
) -> None:
    """Write a DataFrame, overwriting any existing dataset. Raise ``StorageError`` if the path holds unrelated files.

    Part files are numbered in row order, so sort order is preserved. With ``partition_by``, the output is instead
    partitioned into one subdirectory per value of that column.
    """
    for name in list_entry_names(df.sparkSession, path, _NON_PART_FILES_GLOB):
        is_partition = partition_by and name.startswith(f"{partition_by}=")
        if unexpected := (
            list_entry_names(df.sparkSession, f"{path}/{name}", _NON_PART_FILES_GLOB)
            if is_partition
            else [name]
        ):
            raise StorageError(
                f"{path} holds {unexpected[0]!r}, which is no part of a dataset; not replacing it"
            )
    writer = (
        df.hint("rebalance", partition_by).write.partitionBy(partition_by)
        if partition_by
        else df.write
    )
    options = CSV_DIALECT if file_format == "csv" else {}
    writer.save(
        path,
        format=file_format,
        mode="overwrite",
        partitionOverwriteMode="static",
        **options,
    )


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet or CSV dataset. CSV data columns are returned as strings, which operators parse as needed."""
    if is_parquet(spark, path):
        return spark.read.parquet(path)
    raw_df = read_csv_files(spark, [path]).drop("_file")
    return raw_df.withColumns(
        {
            name: raw_df[name].try_cast(dtype)
            for name, dtype in LANDING_TYPES.items()
            if name in raw_df.columns
        }
    )


def open_dataset(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Read the dataset if given a path; otherwise return the DataFrame unchanged."""
    return read_dataset(spark, dataset) if isinstance(dataset, str) else dataset


@dataclass(frozen=True)
class Output:
    """A job's output directory, with one named subdirectory per dataset or report.

    With ``source_headers``, datasets are written with the listing service's original headers.
    Jobs store the counts observed during each write in ``tallies``, keyed by dataset name.
    """

    spark: SparkSession
    folder: str
    file_format: str = "parquet"
    source_headers: bool = False
    tallies: dict[str, ObservedCounts] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def within(self, name: str) -> "Output":
        """Return an ``Output`` for a subdirectory, with the same settings."""
        return replace(self, folder=self.path(name))

    def write_dataset(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a dataset and read it back from storage with the column names of ``df``."""
        output_df = restore_source_headers(df) if self.source_headers else df
        write_dataset(output_df, self.path(name), self.file_format, partition_by)
        reader = (
            csv_reader(self.spark)
            if self.file_format == "csv"
            else self.spark.read.format(self.file_format)
        )
        stored_df = reader.load(self.path(name), schema=output_df.schema)
        if stored_df.columns != df.columns:
            stored_df = stored_df.select(*map(quoted, output_df.columns)).toDF(
                *df.columns
            )
        return nullify_markers(stored_df) if self.file_format == "csv" else stored_df

    def row_count(self, name: str, df: DataFrame) -> int:
        """Return the row count of a newly written dataset, scanning it only if no count was observed on write."""
        return (
            self.tallies[name].figures()["row_count"]
            if name in self.tallies
            else df.count()
        )

    def write_report(self, name: str, report: DataFrame) -> None:
        """Write a report as CSV with a header, preserving row order."""
        write_dataset(report, self.path(name), "csv")

    def write_reports(self, reports: Mapping[str, Callable[[], DataFrame]]) -> None:
        """Compute and write several reports concurrently."""

        def write(name: str) -> None:
            self.write_report(name, reports[name]())

        run_concurrently(self.spark, *(partial(write, name) for name in reports))
