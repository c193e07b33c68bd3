"""Read landed records as streams and run streaming queries."""

import math
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from rooftally.sources.filesystem import exists, count_input_files

# State is never evicted, so store it on disk in RocksDB rather than on the heap, unless the session overrides this.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SETTINGS_LOCK = threading.Lock()

MAX_FILES_PER_BATCH = 1000


def read_feed(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a directory as they arrive, using the given schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def backfill_feed(
    spark: SparkSession, table: str, schema: StructType, staging: str, batches: int = 3
) -> DataFrame:
    """Replay an existing table as a stream of about ``batches`` micro-batches, or more if needed.

    Each batch has at most :data:`MAX_FILES_PER_BATCH` files, which limits reprocessing after a restart.
    The file source reads whole files, so a table with too few is first rewritten to ``staging`` as smaller files.
    A completed staging copy is reused, so an interrupted backfill can resume.
    """
    records = spark.read.schema(schema).parquet(table)
    if count_input_files(records) < max(batches, 2):
        if not exists(spark, f"{staging}/_SUCCESS"):
            writer = records.write.option(
                "maxRecordsPerFile", math.ceil(records.count() / batches)
            )
            writer.parquet(staging, mode="overwrite")
        table = staging
        records = spark.read.schema(schema).parquet(staging)
    return read_feed(
        spark,
        table,
        schema,
        min(math.ceil(count_input_files(records) / batches), MAX_FILES_PER_BATCH),
    )


def run_stream(
    spark: SparkSession, writer: DataStreamWriter, folder: str, interval: str | None
) -> None:
    """Process all available data and return or, given a trigger ``interval``, run until stopped."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _apply_state_defaults(spark):
        query = writer.trigger(**trigger).start(
            checkpointLocation=f"{folder}/checkpoint"
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for any unset state store configs. A query copies them when it starts."""
    with _SETTINGS_LOCK:
        unset_keys = [
            key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_DEFAULTS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
