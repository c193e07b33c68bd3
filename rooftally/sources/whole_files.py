"""Read files that are parsed as a single string, such as GeoJSON documents and small CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.session import MAX_WHOLE_FILE_BYTES_KEY, max_whole_file_bytes


def read_whole_files(
    spark: SparkSession, path: str, **options: str | bool
) -> DataFrame:
    """Read each file into one ``(file_path, file_name, content)`` row.

    A file over the size limit fails the job with an error that names it. The check uses only the size on disk,
    so Spark applies it during file listing, before any file is opened.
    """
    limit = max_whole_file_bytes(spark)
    size = F.col("_metadata.file_size")
    file_path = F.col("_metadata.file_path")
    error_msg = F.format_string(
        f"%s has %d bytes; split it or raise {MAX_WHOLE_FILE_BYTES_KEY}",
        file_path,
        size,
    )
    files = spark.read.text(path, wholetext=True, **options).filter(
        F.assert_true(size <= limit, error_msg).isNull()
    )
    return files.selectExpr(
        "_metadata.file_path", "_metadata.file_name", "value AS content"
    )
