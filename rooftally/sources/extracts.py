"""Monthly extract sources: landed Parquet tables or a directory of raw CSV files.

A monthly file is named ``SoldYYYYMM.csv``, ``SoldYYYYMM_filled.csv`` or ``ListingYYYYMM.csv``, with an
optional prefix. A filled file is a revision that fully replaces that month's base file. Files with any
other name are classified as unrecognized and are never loaded.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cache, partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rooftally.errors import NoExtractsError
from rooftally.functions.parsing import parse_date
from rooftally.plans.checkpoints import scratch_folder
from rooftally.plans.shapes import union_by_name
from rooftally.schema import (
    DATE_COLUMNS,
    FEEDS,
    FILL_MARKERS,
    LANDING_TYPES,
    LISTING,
    SOLD,
    SOLD_COLUMNS,
    landed_schema,
)
from rooftally.sources import tables
from rooftally.sources.csv_files import read_csv_files
from rooftally.sources.datasets import Output
from rooftally.sources.filesystem import list_entry_names, exists

BASE = "base"
FILLED = "filled"
UNRECOGNIZED = "stray"


class FileKind(NamedTuple):
    """A type of monthly file, defined by its feed, naming pattern and landing table."""

    feed: str
    variant: str
    stem: str
    ending: str
    table: str

    def month(self, prefix: str = "") -> Column:
        """Extract ``YYYYMM`` from ``source_file``, or return null if the name does not match this kind."""
        start = re.escape(prefix + self.stem)
        end = re.escape(self.ending)
        pattern = rf"(?<=\A{start})[0-9]{{4}}(?:0[1-9]|1[0-2])(?={end}\z)"
        return F.regexp_substr("source_file", F.lit(pattern))


SOLD_BASE = FileKind(SOLD, BASE, "Sold", ".csv", tables.SOLD_EXTRACTS)
SOLD_FILLED = FileKind(SOLD, FILLED, "Sold", "_filled.csv", tables.SOLD_REVISIONS)
LISTING_BASE = FileKind(LISTING, BASE, "Listing", ".csv", tables.LISTING_EXTRACTS)
FILE_KINDS = (SOLD_BASE, SOLD_FILLED, LISTING_BASE)


class MonthlyFile(NamedTuple):
    """A monthly source file. ``stamp`` changes when the file is redelivered."""

    feed: str
    file_month: str
    variant: str
    source_file: str
    stamp: str


class ExtractSource(ABC):
    """Base class for a directory of monthly extracts. ``prefix`` is the listing service's file name prefix."""

    def __init__(self, spark: SparkSession, folder: str, prefix: str = "") -> None:
        self.spark = spark
        self.folder = folder
        self.prefix = prefix

    def settings(self) -> list[object]:
        """Return the settings that, together with the files themselves, determine what is read."""
        return [self.folder, self.prefix]

    def manifest(self, feeds: Sequence[str] = FEEDS) -> DataFrame:
        """Return one row per source file with its feed, variant, month and whether it is selected for loading."""
        return prefer_revision(
            self._files([kind for kind in FILE_KINDS if kind.feed in feeds])
        )

    def read(self, feed: str, files: Sequence[MonthlyFile]) -> DataFrame:
        """Read a feed's files, union them by column name and add ``file_month``."""
        kinds = [kind for kind in FILE_KINDS if kind.feed == feed]
        files_by_kind = {
            kind: [
                file.source_file
                for file in files
                if (file.feed, file.variant) == (feed, kind.variant)
            ]
            for kind in kinds
        }
        month = F.substring("source_file", len(self.prefix + kinds[0].stem) + 1, 6)
        return drop_fill_markers(self._records(files_by_kind)).withColumn(
            "file_month", month
        )

    def _classify(self, files: DataFrame, kinds: Sequence[FileKind]) -> DataFrame:
        """Derive each file's feed, variant and month from its name. Unrecognized files keep their existing feed."""
        months = {kind: kind.month(self.prefix) for kind in kinds}

        def build_match_cases(attribute: str) -> list[Column]:
            return [
                F.when(month.isNotNull(), getattr(kind, attribute))
                for kind, month in months.items()
            ]

        return files.withColumns(
            {
                "feed": F.coalesce(*build_match_cases("feed"), "feed"),
                "variant": F.coalesce(
                    *build_match_cases("variant"), F.lit(UNRECOGNIZED)
                ),
                "file_month": F.coalesce(*months.values()),
            }
        )

    @abstractmethod
    def _files(self, kinds: Sequence[FileKind]) -> DataFrame:
        """Return the classified files with ``last_landed_at`` and, where known, ``row_count``."""

    @abstractmethod
    def _records(self, files_by_kind: dict[FileKind, list[str]]) -> DataFrame:
        """Read the records of the given files, including the landing metadata columns."""


class LandedTables(ExtractSource):
    """Extracts landed in Parquet tables, where each record includes its source file name."""

    def __init__(self, spark: SparkSession, folder: str, prefix: str = "") -> None:
        super().__init__(spark, folder, prefix)
        self._table = cache(partial(tables.read_table, spark, folder))

    def _files(self, kinds: Sequence[FileKind]) -> DataFrame:
        def list_source_files(kind: FileKind) -> DataFrame:
            by_file = self._table(kind.table).groupBy("source_file")
            file_stats = by_file.agg(
                F.count("*").alias("row_count"),
                F.max("landed_at").alias("last_landed_at"),
            )
            tagged_files = file_stats.withColumns(
                {"table_name": F.lit(kind.table), "feed": F.lit(kind.feed)}
            )
            return self._classify(tagged_files, [kind])

        return union_by_name(map(list_source_files, kinds))

    def _records(self, files_by_kind: dict[FileKind, list[str]]) -> DataFrame:
        return union_by_name(
            self._table(kind.table).filter(F.col("source_file").isin(files))
            for kind, files in files_by_kind.items()
        )


class CsvFolder(ExtractSource):
    """Extracts stored as CSV files. A large extract may be a directory of part files, named like the monthly file.

    Disable ``multiline`` if no field contains a line break, so that Spark can also split individual large files.
    With ``date_formats``, dates are parsed on load and those Spark datetime patterns are also accepted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        prefix: str = "",
        multiline: bool = True,
        date_formats: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, folder, prefix)
        self.multiline = multiline
        self.date_formats = date_formats

    def settings(self) -> list[object]:
        return [*super().settings(), self.multiline, *self.date_formats]

    def _files(self, kinds: Sequence[FileKind]) -> DataFrame:
        if not list_entry_names(self.spark, self.folder, "*.csv"):
            raise NoExtractsError(f"{self.folder} holds no extracts")
        raw_files = self.spark.read.format("binaryFile").load(f"{self.folder}/*.csv")
        files = raw_files.groupBy(_file_name("path").alias("source_file")).agg(
            F.max("modificationTime").cast("timestamp_ntz").alias("last_landed_at")
        )
        return self._classify(
            files.selectExpr("*", "bigint(NULL) AS row_count", "string(NULL) AS feed"),
            kinds,
        )

    def _records(self, files_by_kind: dict[FileKind, list[str]]) -> DataFrame:
        paths = sorted(
            f"{self.folder}/{name}"
            for files in files_by_kind.values()
            for name in files
        )
        if not paths:
            return self.spark.createDataFrame(
                [], landed_schema(*LANDING_TYPES, *SOLD_COLUMNS)
            )
        records = read_csv_files(self.spark, paths, self.multiline).drop(*LANDING_TYPES)
        if self.date_formats:
            date_cols = (name for name in DATE_COLUMNS if name in records.columns)
            records = records.withColumns(
                {name: parse_date(F.col(name), self.date_formats) for name in date_cols}
            )
        landing_df = records.select(
            F.monotonically_increasing_id().alias("row_id"),
            F.url_decode(_file_name("_file.file_path")).alias("source_file"),
            F.col("_file.file_modification_time")
            .cast("timestamp_ntz")
            .alias("landed_at"),
            "*",
        )
        # Stage to Parquet so that the CSV is parsed only once and row IDs stay stable.
        staging = Output(self.spark, scratch_folder(self.spark, "landing"))
        return staging.write_dataset("records", landing_df.drop("_file"))


def open_extracts(
    spark: SparkSession, folder: str, prefix: str = "", **csv_options: Any
) -> ExtractSource:
    """Return a Parquet or CSV source based on the directory's contents. Options are passed to :class:`CsvFolder`."""
    if exists(spark, tables.table_path(folder, tables.SOLD_EXTRACTS)):
        return LandedTables(spark, folder, prefix)
    return CsvFolder(spark, folder, prefix, **csv_options)


def prefer_revision(files: DataFrame) -> DataFrame:
    """Flag each month's filled file as ``chosen``, falling back to its base file."""
    month_window = Window.partitionBy("feed", F.coalesce("file_month", "source_file"))
    is_filled = F.col("variant") == FILLED
    return files.withColumn(
        "chosen",
        is_filled
        | ((F.col("variant") == BASE) & ~F.bool_or(is_filled).over(month_window)),
    )


def collect_monthly_files(manifest: DataFrame) -> list[MonthlyFile]:
    """Collect a manifest's monthly files to the driver. The naming scheme allows at most three per calendar month."""
    stamp = F.concat_ws(" ", "row_count", "last_landed_at")
    recognized = manifest.filter(F.col("variant") != UNRECOGNIZED).withColumn(
        "stamp", stamp
    )
    return sorted(
        MonthlyFile(*row) for row in recognized.select(*MonthlyFile._fields).collect()
    )


def file_names_by_month(files: Sequence[MonthlyFile], variant: str) -> dict[str, str]:
    """Map each month to its file name for the given variant. ``files`` must belong to a single feed."""
    return {
        file.file_month: file.source_file for file in files if file.variant == variant
    }


def drop_fill_markers(records: DataFrame) -> DataFrame:
    """Drop the fill marker columns if present. Only revised files have them."""
    return records.drop(*FILL_MARKERS)


def _file_name(path_col: str) -> Column:
    """Extract the source file name from a path column. For a part file, this is the parent directory's name."""
    return F.regexp_extract(path_col, r"([^/]+\.csv)(?:/[^/]+)?\z", 1)
