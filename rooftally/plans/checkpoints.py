"""Materialise intermediate results in the shared checkpoint directory so they survive executor loss."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from rooftally.errors import StorageError
from rooftally.sources.filesystem import resolve_hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_ROWS_PER_TASK = 20_000

# Scratch folders allocated by this process and not yet released, and those of the innermost scope.
_OWNED_FOLDERS: set[str] = set()
_SCRATCH_SCOPE: ContextVar[list[str]] = ContextVar("scratch_folders")


@dataclass(frozen=True)
class Stored:
    """A checkpointed DataFrame with upper bounds on its row count and byte size, and metrics observed on write."""

    frame: DataFrame
    rows: int
    size: int
    figures: dict[str, Any] = field(default_factory=dict)
    folder: str | None = None

    def derive(self, df: DataFrame, copies: int = 1) -> "Stored":
        """Propagate the bounds to a cheap view that emits at most ``copies`` similarly sized rows per input row."""
        return Stored(df, self.rows * copies, self.size * copies)

    def fitted(self, df: DataFrame) -> DataFrame:
        """Coalesce a DataFrame with about this many rows to avoid unnecessary tasks and small files."""
        return df.coalesce(max(math.ceil(self.rows / _ROWS_PER_TASK), 1))

    def release(self) -> None:
        """Delete the table written by :func:`materialise_as_parquet`. Call only after its last read."""
        _delete_owned_folder(self.frame.sparkSession, self.folder)


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage."""
    _get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialise(df: DataFrame, **metrics: Column) -> Stored:
    """Checkpoint ``df``, collecting its row count, size and the aggregates in ``metrics`` in the same pass."""
    return _write_with_metrics(df, checkpoint, metrics)


def materialise_as_parquet(df: DataFrame, **metrics: Column) -> Stored:
    """Like :func:`materialise`, but write a Parquet table. Use this for the state of an iterative algorithm.

    A checkpoint inherits its plan's size estimate, which every join multiplies. After a dozen iterations the
    estimate has millions of digits and planning stalls; reading a table resets it to the actual size.
    """
    folder = scratch_folder(df.sparkSession, "table")

    def write_and_reload(observed_df: DataFrame) -> DataFrame:
        observed_df.write.parquet(folder)
        return observed_df.sparkSession.read.schema(observed_df.schema).parquet(folder)

    return replace(_write_with_metrics(df, write_and_reload, metrics), folder=folder)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Register and return a unique scratch path under the shared checkpoint directory."""
    folder = f"{_get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    _OWNED_FOLDERS.add(folder)
    _SCRATCH_SCOPE.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders created inside the block. Write out any results to keep before then."""
    scope_folders: list[str] = []
    token = _SCRATCH_SCOPE.set(scope_folders)
    try:
        yield
    finally:
        _SCRATCH_SCOPE.reset(token)
        for folder in scope_folders:
            _delete_owned_folder(spark, folder)


def _delete_owned_folder(spark: SparkSession, folder: str | None) -> None:
    if folder in _OWNED_FOLDERS:
        _OWNED_FOLDERS.discard(folder)
        fs, path = resolve_hadoop_path(spark, folder)
        fs.delete(path, True)


def _write_with_metrics(
    df: DataFrame, write: Callable[[DataFrame], DataFrame], metrics: dict[str, Column]
) -> Stored:
    row_bytes_sql = " + ".join(
        _bytes_sql(f"`{column.name}`", column.dataType) for column in df.schema
    )
    all_metrics = {
        "_rows": F.expr("count(*)"),
        "_size": F.expr(f"sum(8L + {row_bytes_sql})"),
        **metrics,
    }
    observation = Observation()
    written_df = write(
        df.observe(
            observation, *(metric.alias(name) for name, metric in all_metrics.items())
        )
    )
    metric_values = observation.get
    return Stored(
        written_df,
        metric_values.pop("_rows"),
        metric_values.pop("_size") or 0,
        metric_values,
    )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions may fall back to a temporary one."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_dir
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise StorageError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="rooftally-")
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def _bytes_sql(value_sql: str, data_type: DataType) -> str:
    """Build a SQL expression for a value's in-row size in bytes: a fixed slot plus its contents."""
    if isinstance(data_type, StringType | BinaryType):
        return f"16L + coalesce(octet_length({value_sql}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(_bytes_sql(f"{value_sql}.`{f.name}`", f.dataType) for f in data_type),
            ]
        )
    if isinstance(data_type, ArrayType):
        item_bytes_sql = _bytes_sql("item", data_type.elementType)
        return f"24L + coalesce(aggregate({value_sql}, 0L, (so_far, item) -> so_far + {item_bytes_sql}), 0)"
    return "8L"
