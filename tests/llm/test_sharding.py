"""Test shard assignment against an exhaustive search over split points."""

import random
from collections import defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from rooftally.llm.sharding import (
    assign_shards,
    text_group_key,
    text_size,
    write_shards,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    collect_clashing_values,
    make_documents,
    with_clashing_columns,
)


def min_shard_capacity(sizes, num_shards):
    @cache
    def find_min_capacity(start, remaining_shards):
        if remaining_shards == 1:
            return sum(sizes[start:])
        return min(
            max(sum(sizes[start:stop]), find_min_capacity(stop, remaining_shards - 1))
            for stop in range(start, len(sizes) + 1)
        )

    return find_min_capacity(0, num_shards)


def compute_shard_sizes(spark, sizes, num_shards):
    docs = make_documents(spark, enumerate("x" * size for size in sizes))
    assigned = sorted(
        assign_shards(
            docs, num_shards, F.col("doc_id"), F.length("text"), page_size=8
        ).collect()
    )
    assert [row.shard for row in assigned] == sorted(row.shard for row in assigned)
    return [
        sum(len(row.text) for row in assigned if row.shard == shard)
        for shard in range(num_shards)
    ]


@pytest.mark.parametrize("seed", range(3))
def test_minimizes_largest_shard_size(spark, seed):
    rng = random.Random(seed)
    sizes = [int(rng.lognormvariate(2.5, 0.6 + seed / 2)) + 1 for _ in range(150)]
    shard_sizes = compute_shard_sizes(spark, sizes, 7)
    assert max(shard_sizes) == min_shard_capacity(sizes, 7) and min(shard_sizes) > 0


@pytest.mark.parametrize(
    "sizes, shards, expected",
    [
        ([10] * 6 + [900] + [10] * 6, 5, [30, 30, 900, 30, 30]),
        ([5] * 5, 4, [10, 5, 5, 5]),
        ([3, 4], 4, [3, 4, 0, 0]),
        ([3, 4], 1, [7]),
        ([], 3, [0, 0, 0]),
    ],
    ids=["huge group", "ties", "few groups", "one shard", "empty"],
)
def test_balances_shards_without_splitting_groups(spark, sizes, shards, expected):
    assert compute_shard_sizes(spark, sizes, shards) == expected


def test_write_shards_colocates_identical_texts_and_assigns_contiguous_slots(
    spark, tmp_path
):
    rows = [(doc_id, f"text {doc_id % 20}") for doc_id in range(60)]
    rows += [
        (60, None),
        (61, None),
        (62, ""),
        (None, "é"),
        (5, "text 5"),
        (63, "long " * 200_000),
    ]
    write_shards(
        with_clashing_columns(make_documents(spark, rows)), str(tmp_path / "shards"), 4
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows_equal(written_df.select("doc_id", "text"), rows)
    assert collect_clashing_values(written_df) == {"theirs"}
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in written_df.collect():
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[row.text].add(row.shard)
    assert sorted(slots_by_shard) == [0, 1, 2, 3] and all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    reassigned_df = assign_shards(
        make_documents(spark, rows[::-1]).repartition(5),
        4,
        text_group_key(),
        text_size(),
    )
    assert_rows_equal(
        reassigned_df, written_df.select(*reassigned_df.columns).collect()
    )
