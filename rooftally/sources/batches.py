"""Parquet tables written incrementally in numbered batches.

Each batch has its own directory and is committed once Spark writes its ``_SUCCESS`` marker. Partial writes
are therefore invisible to readers, and batch writes are idempotent.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rooftally.errors import StorageError
from rooftally.plans.shapes import first_per_group, union_by_name
from rooftally.sources.filesystem import list_entry_names, exists


@dataclass(frozen=True)
class BatchTable:
    """An append-only table."""

    spark: SparkSession
    path: str

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return [
            batch_id
            for batch_id in self._started(before)
            if self._is_complete(batch_id)
        ]

    def append(
        self, rows: DataFrame, batch_id: int, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a batch unless it is already committed."""
        if self._is_complete(batch_id):
            # A replayed micro-batch must still be computed, or the streaming state would not be saved.
            rows.write.format("noop").mode("overwrite").save()
            return
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(
            self._folder(batch_id),
            mode="overwrite",
            partitionBy=list(partition_by) or None,
        )

    def read(
        self, batch_ids: Sequence[int] | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read the given batches (all committed batches by default), including the ``batch`` column.

        Partitioned tables require ``schema`` because an empty partitioned batch has no data files.
        """
        batch_ids = self.batches() if batch_ids is None else batch_ids
        if not batch_ids:
            raise StorageError(f"{self.path} has no complete batch yet")
        reader = self.spark.read.option("basePath", self.path)
        if schema:
            reader = reader.schema(StructType(list(schema)).add("batch", "integer"))
        return reader.parquet(*map(self._folder, batch_ids))

    def _started(self, before: int | None) -> list[int]:
        batch_ids = (
            int(name.removeprefix("batch="))
            for name in list_entry_names(self.spark, self.path, "batch=*")
        )
        return sorted(
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def _is_complete(self, batch_id: int) -> bool:
        return exists(self.spark, f"{self._folder(batch_id)}/_SUCCESS")


@dataclass(frozen=True)
class CompactingTable(BatchTable):
    """An append-only table of consecutive batches that uses tiered compaction to limit active directories.

    Every ``fan_in``-th batch compacts the batches since the previous compaction, every ``fan_in``-th compaction does
    the same at the next tier, and so on. Active directories are derived from the batch ID alone, without a directory
    listing. Both their count and the write amplification grow logarithmically with the number of batches.
    """

    schema: StructType
    partition_by: str
    sort_by: Sequence[str]
    fan_in: int = 4

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch, merging in any earlier batches that are due for compaction."""
        ids_to_compact = sorted(
            set(self._holders(batch_id)) - set(self._holders(batch_id + 1))
        )
        if ids_to_compact:
            rows = rows.unionByName(
                self.read(ids_to_compact, self.schema).drop("batch")
            ).hint("rebalance", self.partition_by)
        self.append(
            rows.sortWithinPartitions(self.partition_by, *self.sort_by),
            batch_id,
            partition_by=[self.partition_by],
        )

    def before(self, batch_id: int) -> DataFrame:
        """Read all rows written before ``batch_id``. At least one earlier batch must exist."""
        return self.read(self._holders(batch_id), self.schema).drop("batch")

    def superseded(self) -> list[str]:
        """List directories the caller can expire because neither reads nor a replay of the latest batch need them."""
        *earlier_ids, latest_id = self.batches() or [0]
        return [
            self._folder(batch_id)
            for batch_id in earlier_ids
            if batch_id not in self._holders(latest_id)
        ]

    def _holders(self, batch_count: int) -> list[int]:
        """Return the IDs of the batch directories that together contain the first ``batch_count`` batches."""
        active_ids, span = [], 1
        while batch_count:
            while batch_count % (span * self.fan_in) == 0:
                span *= self.fan_in
            active_ids.append(batch_count - 1)
            batch_count -= span
        return active_ids


@dataclass(frozen=True)
class KeyedTable(BatchTable):
    """A merge-on-read table with one current row per key.

    Each batch stores only changed rows, so upsert cost scales with the size of the change. Every
    ``compact_every``-th batch stores a full snapshot instead, limiting how many batches a reader must merge.
    """

    keys: Sequence[str]
    compact_every: int = 16

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Insert or replace rows. ``changes`` must have at most one row per key."""
        if batch_id % self.compact_every == 0 and self._recent(before=batch_id):
            previous_snapshot = self.current(before=batch_id).withColumn(
                "batch", F.lit(batch_id - 1)
            )
            changes = self._newest(
                [previous_snapshot, changes.withColumn("batch", F.lit(batch_id))]
            )
        self.append(changes, batch_id)

    def current(self, before: int | None = None) -> DataFrame:
        """Return the current snapshot, or the snapshot preceding batch ``before`` if given."""
        batch_ids = self._recent(before)
        if len(batch_ids) <= 1:
            return self.read(batch_ids).drop("batch")
        return self._newest([self.read([batch_id]) for batch_id in batch_ids])

    def superseded(self) -> list[str]:
        """List directories the caller can expire because neither reads nor a replay of the latest batch need them."""
        *earlier_ids, latest_id = self.batches() or [0]
        required_ids = self._recent(before=latest_id)
        return [
            self._folder(batch_id)
            for batch_id in earlier_ids
            if batch_id not in required_ids
        ]

    def _recent(self, before: int | None) -> list[int]:
        """Return the committed batch IDs from the latest full snapshot onward, without checking older batches."""
        batch_ids = []
        for batch_id in filter(self._is_complete, reversed(self._started(before))):
            batch_ids.insert(0, batch_id)
            if batch_id % self.compact_every == 0:
                break
        return batch_ids

    def _newest(self, versions: Sequence[DataFrame]) -> DataFrame:
        return first_per_group(
            union_by_name(versions), self.keys, [F.desc("batch")]
        ).drop("batch")
