"""Spark session setup and size limits read from the session configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

MAX_GROUP_ROWS_KEY = "spark.rooftally.maxGroupRows"
MAX_BROADCAST_BYTES_KEY = "spark.rooftally.maxBroadcastBytes"
MAX_WHOLE_FILE_BYTES_KEY = "spark.rooftally.maxWholeFileBytes"

_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the library's defaults. Results do not depend on these settings."""
    builder = SparkSession.builder.appName("rooftally").config(
        map={**_DEFAULT_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key for a single task. Larger groups are split across tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, "250000"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes. Tables with a larger measured size use a shuffle join."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES_KEY, str(64 * 1024 * 1024)))


def max_whole_file_bytes(spark: SparkSession) -> int:
    """Return the size limit for whole-file reads. Larger files fail the job before exhausting executor memory."""
    return int(spark.conf.get(MAX_WHOLE_FILE_BYTES_KEY, str(256 * 1024 * 1024)))
