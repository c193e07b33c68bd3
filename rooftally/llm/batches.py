"""Pass rows to Python workers in Arrow batches of a few megabytes, regardless of text length."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rooftally.llm.arrays import chunk_by_size

Batches = Iterator[pa.RecordBatch]

MAX_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# Bytes of text a task processes at a time.
SLICE_BYTES = 4 << 20

# Just under two slices, since Spark only ends a batch after the row that exceeds the limit.
BATCH_BYTES = 2 * SLICE_BYTES - (256 << 10)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` to wide rows, releasing unused memory to the OS after each batch.

    The JVM and the worker each hold several off-heap copies of a batch, so :data:`MAX_BATCH_BYTES` is lowered from
    Spark's default of 64 MB to :data:`BATCH_BYTES` unless the session already sets it. Spark reads the setting at
    execution time, so it is left in place for the rest of the session.
    """
    conf = df.sparkSession.conf
    if conf.get(MAX_BATCH_BYTES, None) is None:
        conf.set(MAX_BATCH_BYTES, str(BATCH_BYTES))
    return df.mapInArrow(
        lambda batches: func(_iter_with_memory_release(batches)), schema
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches to hold at most ``max_bytes`` of ``text`` each; an oversized text gets its own batch."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for row_slice in chunk_by_size(sizes, max_bytes):
            yield batch[row_slice]


def _iter_with_memory_release(batches: Batches) -> Batches:
    """Release memory after each batch. Arrow and NumPy retain freed memory, which builds up in reused workers."""
    for batch in batches:
        yield batch
        del batch
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
