"""Partition a corpus into size-balanced shards without splitting groups (minimax contiguous partitioning).

Groups are sorted by key. A binary search finds the smallest shard capacity at which greedy packing fits all groups,
and that packing determines the shard boundaries.
"""

from bisect import bisect_right
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.plans.checkpoints import materialise_as_parquet
from rooftally.plans.running import exclusive_running_totals

ROW_OVERHEAD = 8

# Groups are fetched in pages of this many size units. Only pages near a candidate shard boundary are fetched.
PAGE_SIZE = 1 << 18


def text_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 for null) plus a fixed per-row overhead."""
    return F.zeroifnull(F.octet_length("text")).cast("long") + ROW_OVERHEAD


def text_group_key() -> Column:
    """Return a hash key that groups identical texts, including nulls. Sorting by it gives a reproducible random order."""
    return F.unhex(F.sha2("text", 256))


def assign_shards(
    df: DataFrame,
    num_shards: int,
    group_key: Column,
    size: Column,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, the row's zero-based position in its shard, ordered by group and ``doc_id``.

    Minimises the largest shard over all contiguous partitions of that order. An oversized group gets its own shard,
    and the other groups are balanced across the remaining shards. Shards are empty only if there are fewer groups
    than shards. Null keys form one group, sizes that are null or below 1 count as 1, and duplicate rows each get a slot.

    All columns are shuffled, so pass only those needed in the output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    packed_df = df.select(
        F.struct("*").alias("row"),
        group_key.alias("group"),
        F.greatest(size, F.lit(1)).alias("size"),
    )
    sum_exprs = {"start": F.col("size"), "rank": F.lit(1)}
    offsets_df = materialise_as_parquet(
        exclusive_running_totals(
            materialise_as_parquet(packed_df).frame,
            [],
            ["group", "row.doc_id"],
            sum_exprs,
        )
    ).frame
    extents_df = offsets_df.groupBy("group").agg(
        F.min("start").alias("start"),
        F.max(F.col("start") + F.col("size")).alias("end"),
        F.min("rank").alias("rank"),
    )
    groups = materialise_as_parquet(extents_df.drop("group"), total=F.max("end"))
    starts, ranks = (
        _ShardLayout(groups.frame, groups.figures["total"], page_size).cut(num_shards)
        if groups.rows
        else ([0], [0])
    )

    shard = _bisect_last_le(
        F.lit(starts).cast("array<long>"), len(starts), F.col("start")
    )
    slot = F.col("rank") - F.lit(ranks).cast("array<long>")[F.col("shard")]
    assigned_row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", slot)
    )
    return (
        offsets_df.withColumn("shard", shard)
        .select(assigned_row.alias("row"))
        .select("row.*")
    )


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write the documents to a new Parquet directory partitioned by shard, keeping identical texts together.

    Each shard is written by multiple tasks, and each file is sorted by ``slot``.
    """
    sharded_df = assign_shards(docs, num_shards, text_group_key(), text_size())
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _bisect_last_le(sorted_array: Column, length: int, value: Column) -> Column:
    """Return the index of the last element that is at most ``value``, using binary search."""
    steps = F.lit([1 << bit for bit in reversed(range(length.bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda idx, step: F.when(
            F.get(sorted_array, idx + step) <= value, idx + step
        ).otherwise(idx),
    )


@dataclass
class _ShardLayout:
    """Compute shard boundaries from ``groups`` ``(start, end, rank)``, collecting only the few groups needed.

    Unfetched ranges are assumed to be splittable at any offset, so the computed capacity is a lower bound. Once
    every boundary falls in a fetched page, that capacity is also feasible and therefore optimal.
    """

    groups: DataFrame
    total: int
    page_size: int
    pages: set[int] = field(default_factory=set)
    known: dict[int, tuple[int, int]] = field(default_factory=dict)
    starts: list[int] = field(default_factory=list)

    def cut(self, num_shards: int) -> tuple[list[int], list[int]]:
        """Return the start offset and first row rank of each non-empty shard."""
        self._learn(
            self.groups.orderBy(F.col("start") - F.col("end"), "start").limit(
                num_shards
            )
        )
        last_group_starts = self._learn(
            self.groups.orderBy(F.desc("start")).limit(num_shards)
        )
        while True:
            boundaries = self._fill(self._smallest_capacity(num_shards), num_shards)[
                :-1
            ]
            pages = {boundary // self.page_size for boundary in boundaries}
            if pages <= self.pages:
                break
            self._fetch(
                {page + delta for page in pages for delta in (-1, 0, 1)} - self.pages
            )
        # Greedy packing may leave trailing shards empty; move the last groups into them.
        starts = [
            min(boundary, max_start)
            for boundary, max_start in zip(boundaries, last_group_starts)
        ]
        return starts, [self.known[start][1] for start in starts]

    def _smallest_capacity(self, num_shards: int) -> int:
        low, high = 1, self.total
        while low < high:
            mid = (low + high) // 2
            low, high = (
                (low, mid)
                if self._fill(mid, num_shards)[-1] == self.total
                else (mid + 1, high)
            )
        return low

    def _fill(self, capacity: int, num_shards: int) -> list[int]:
        """Pack groups greedily, at least one per shard, and return each shard's start offset plus the final end offset."""
        boundaries = [0]
        for _ in range(num_shards):
            limit = min(boundaries[-1] + capacity, self.total)
            start = self.starts[bisect_right(self.starts, limit) - 1]
            end = self.known[start][0]
            boundaries.append(
                limit
                if not start < limit < end
                else start if start > boundaries[-1] else end
            )
        return boundaries

    def _fetch(self, pages: set[int]) -> None:
        first_page = F.expr(f"start DIV {self.page_size}")
        last_page = F.expr(f"end DIV {self.page_size}")
        page_ids = sorted(pages)
        spans_page = (last_page - first_page > 1) & F.exists(
            F.lit(page_ids), lambda page: page.between(first_page, last_page)
        )
        self._learn(
            self.groups.filter(
                first_page.isin(page_ids) | last_page.isin(page_ids) | spans_page
            )
        )
        self.pages |= pages

    def _learn(self, groups_df: DataFrame) -> list[int]:
        collected = {start: (end, rank) for start, end, rank in groups_df.collect()}
        self.known |= collected
        self.starts = sorted(self.known)
        return sorted(collected)
