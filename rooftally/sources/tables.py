"""Read the landing directory, which holds one Parquet table (a file or a directory) per input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.sources.filesystem import count_input_files

SOLD_EXTRACTS = "sold_extracts"
SOLD_REVISIONS = "sold_revisions"
LISTING_EXTRACTS = "listing_extracts"
SOLD_CSV_FILES = "sold_csv_files"
MORTGAGE_RATES = "mortgage_rates"
SCHOOL_DISTRICTS = "school_districts"
BOUNDARY_FILES = "boundary_files"

_LOW_PARALLELISM_THRESHOLD = 4
_MIN_ROWS_PER_TASK = 5_000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a landed table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed table, including any columns outside the library's schema."""
    return spark.read.parquet(table_path(data_dir, name))


def repartition_if_needed(df: DataFrame, by: str = "row_id") -> DataFrame:
    """Repartition a scan before expensive per-row work if it would otherwise leave most cores idle.

    Each Parquet row group is read by one task, and a single-file table may have only one row group. A
    table with more than a few files is returned unchanged, without a shuffle.
    """
    if count_input_files(df) > _LOW_PARALLELISM_THRESHOLD:
        return df
    active_tasks, row_count = (
        df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.count("*"), F.sum("count"))
        .first()
    )
    target_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism,
        (row_count or 0) // _MIN_ROWS_PER_TASK,
    )
    return (
        df.repartition(target_tasks, by)
        if active_tasks <= _LOW_PARALLELISM_THRESHOLD
        and 2 * active_tasks < target_tasks
        else df
    )
