"""Tests for the scalable plan utilities, checked against brute-force results."""

import math
import random
import re
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from rooftally.errors import StorageError
from rooftally.plans import joins
from rooftally.plans.checkpoints import (
    scratch_folder,
    scratch_scope,
    materialise,
    materialise_as_parquet,
)
from rooftally.plans.components import connected_components
from rooftally.plans.concurrency import run_concurrently
from rooftally.plans.joins import RepeatedLookup, block_join, lookup
from rooftally.plans.quantiles import Quantile, describe, median, summarise
from rooftally.plans.running import OrderedGroups
from rooftally.plans.shapes import PackedRows, top_per_group, with_columns_once
from rooftally.plans.tallies import ObservedGroupCounts, count_groups
from tests.builders import frame
from tests.compare import assert_rows_equal, physical_plan

FRACTIONS = (0, 0.01, 0.25, 0.5, 0.95, 1)


def make_edge_case_groups():
    rng = random.Random(5)
    return {
        "wide": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(200)
        ],
        "adjacent doubles": [1 + rng.randrange(60) * math.ulp(1.0) for _ in range(150)]
        + [1.004],
        "mostly one value": [7.0] * 90 + [6.0, 8.0, None],
        "about zero": [0.0, -0.0, 5e-324, -5e-324, 1.0, -1.0] * 4,
        None: [rng.gauss(0, 1) for _ in range(101)],
        "pair": [1.0, 2.0],
        "only nulls": [None] * 20,
    }


def test_quantiles_are_exact_for_groups_of_any_size(spark, either_plan):
    groups = make_edge_case_groups()
    keys, values = zip(
        *(
            (key, value)
            for key, group_values in groups.items()
            for value in group_values
        )
    )
    measures = {
        "rows": F.count("*"),
        **{f"q{n}": Quantile("value", p) for n, p in enumerate(FRACTIONS)},
    }

    def compute_expected(group_values):
        non_null = [value for value in group_values if value is not None]
        return (
            np.quantile(non_null, FRACTIONS).tolist()
            if non_null
            else [None] * len(FRACTIONS)
        )

    summary = summarise(frame(spark, key=keys, value=values), ["key"], measures)
    assert_rows_equal(
        summary,
        [(key, len(group), *compute_expected(group)) for key, group in groups.items()],
        tolerance=1e-15,
    )


def test_ungrouped_quantiles_include_all_null_columns(spark, either_plan):
    df = spark.range(1, 21).selectExpr("id AS whole", "double(NULL) AS absent")
    summary = describe(df, ["whole", "absent"], {"n": F.count, "middle": 0.5})
    assert_rows_equal(summary, [("whole", 20, 10.5), ("absent", 0, None)])


def test_large_group_quantiles_avoid_collect_list(spark, large_data_plans):
    summary = summarise(spark.range(100), [], {"middle": median("id")})
    assert "collect_list" not in physical_plan(summary)


def test_object_hash_aggregate_puts_numeric_key_before_string_keys(spark):
    sales = frame(spark, office=["Oak", "Oak", None], price=[1.0, 2.0, 5.0])
    summary = summarise(sales, ["office"], {"middle": median("price")})
    assert re.findall(
        r"ObjectHashAggregate\(keys=\[\w+#\d+(L?)", physical_plan(summary)
    ) == ["L", "L"]
    assert_rows_equal(summary, [("Oak", 1.5), (None, 5.0)])


def test_pack_unpack_round_trip_matches_direct_transform(spark):
    def transform(df):
        return df.withColumns(
            {
                "price": F.col("price") * 2,
                "label": F.lit("new"),
                "added": F.col("price"),
            }
        )

    input_df = spark.sql("VALUES ('x', 1, 'old', 7), (NULL, NULL, NULL, NULL)").toDF(
        "a.`b", "Price", "Label", "_carried"
    )
    for df in (input_df, input_df.select("Price")):
        packed = PackedRows(df, ["price"])
        unpacked = packed.unpack(transform(packed.frame))
        assert len(packed.frame.columns) == 2
        assert unpacked.dtypes == transform(df).dtypes
        assert unpacked.collect() == transform(df).collect()


def test_lookup_matches_null_keys_and_keeps_unmatched_rows(spark, either_plan):
    keys = ["hot"] * 60 + [None] * 30 + ["cold", "unknown"]
    facts = frame(spark, row_id=range(len(keys)), key=keys)
    labels = {"hot": 1, None: 2, "cold": 3}
    joined = lookup(
        facts, frame(spark, key=list(labels), label=list(labels.values())), ["key"]
    )
    assert_rows_equal(
        joined, [(row_id, key, labels.get(key)) for row_id, key in enumerate(keys)]
    )


def test_lookup_above_broadcast_threshold_salts_skewed_key(spark, large_data_plans):
    facts = spark.range(400).selectExpr("id AS row_id", "IF(id < 390, 0, id) AS key")
    joined = lookup(facts, spark.range(5).toDF("key"), ["key"])
    assert "SortMergeJoin" in physical_plan(joined)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        partition_sizes = [
            row["count"]
            for row in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(partition_sizes) == 400 and max(partition_sizes) < 130


def test_block_join_returns_each_pair_once(spark):
    left_keys = ["both"] * 20 + ["left"] * 15 + ["right"]
    right_keys = ["both"] * 17 + ["right"] * 12 + ["left"]
    left = frame(spark, key=left_keys, a=range(36))
    right = frame(spark, key=right_keys, b=range(30))
    expected = [
        (key, a, b)
        for a, key in enumerate(left_keys)
        for b, right_key in enumerate(right_keys)
        if key == right_key
    ]
    assert_rows_equal(block_join(left, right, ["key"], block_rows=4), expected)


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = range(0, 2000)
    star = range(3000, 3500)
    cycle = range(4000, 4005)
    edges = [
        *zip(chain, chain[1:]),
        *((star[-1], leaf) for leaf in star),
        *zip(cycle, [*cycle[1:], cycle[0]]),
    ]
    src, dst = zip(*edges, (5000, 5000))
    labels = connected_components(frame(spark, a=src, b=dst)).frame
    components = (
        labels.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")).alias("nodes"))
        .collect()
    )
    assert sorted(row.nodes for row in components) == [
        list(chain),
        list(star),
        list(cycle),
        [5000],
    ]
    assert all(row.component in row.nodes for row in components)


def test_top_per_group_limits_rows_before_shuffle(spark):
    top_rows = top_per_group(
        spark.range(100).selectExpr("id", "id % 2 AS key"),
        ["key"],
        [F.desc("id")],
        2,
        "rank",
    )
    assert "Partial" in physical_plan(top_rows).split("Exchange")[1]
    assert_rows_equal(top_rows, [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])


def test_expensive_expression_is_not_inlined_into_filters(spark):
    hashed = with_columns_once(
        spark.range(9), {"digest": F.md5(F.col("id").cast("string"))}
    )
    assert (
        physical_plan(hashed.filter("digest > '4' AND digest < 'c'")).count("md5") == 1
    )


def test_materialised_size_includes_strings_nested_in_arrays(spark):
    result = materialise(
        spark.range(10).selectExpr("array(struct(repeat('x', 1000)), NULL) AS items"),
        top=F.max(F.lit(3)),
    )
    assert (result.rows, result.figures) == (10, {"top": 3})
    assert 10_000 < result.size < 12_000


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch_folder(configured_spark, "work").startswith("hdfs:///shared/work-")
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "work")


def test_all_skewed_keys_are_salted_when_key_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(joins, "_MAX_HEAVY_KEYS", 2)
    facts = spark.range(400).selectExpr("id AS row_id", "id % 5 AS key")
    salted = joins._add_salt(
        facts, ["key"], joins._heavy_keys(facts, ["key"], 20), "salt"
    )
    assert_rows_equal(
        salted.groupBy("key").agg(F.countDistinct("salt")),
        [(key, 4) for key in range(5)],
    )


def test_repeated_lookup_detects_skewed_keys_once(spark, large_data_plans, monkeypatch):
    monkeypatch.setattr(joins, "_heavy_keys", Mock(wraps=joins._heavy_keys))
    facts = RepeatedLookup(
        spark.range(30).selectExpr("id AS row_id", "1L AS key"), ["key"]
    )
    for value in (2, 3):
        assert_rows_equal(
            facts.join(materialise(frame(spark, key=[1], value=[value]))).agg(
                F.sum("value")
            ),
            [(30 * value,)],
        )
    assert joins._heavy_keys.call_count == 1


def test_large_ordered_group_is_split_across_partitions(
    spark, large_data_plans, uncoalesced
):
    groups = {None: [i / 8 for i in range(200)], "small": [0.0, 0.5, 1.0]}
    df = frame(
        spark,
        key=[key for key in groups for _ in groups[key]],
        days=sum(groups.values(), []),
    )
    marker = F.when(F.col("days") % 10 == 0, F.col("days"))
    ordered = OrderedGroups.of(df, ["key"], ["days"])
    assert (
        ordered.frame.groupBy(ordered.part).count().agg(F.max("count")).first()[0] < 60
    )
    windowed = ordered.with_totals_before({"total": F.col("days")}).with_nearest(
        "last", marker
    )
    expected = [
        (
            key,
            day,
            float(sum(days[:i])),
            max(
                (other_day for other_day in days[:i] if other_day % 10 == 0),
                default=None,
            ),
            min(
                (other_day for other_day in days[i + 1 :] if other_day % 10 == 0),
                default=None,
            ),
        )
        for key, days in groups.items()
        for i, day in enumerate(days)
    ]
    assert_rows_equal(
        windowed.with_nearest("next", marker, later=True).rows(), expected
    )


def test_scratch_scope_deletes_only_tables_created_inside_it(spark):
    outer_table = materialise_as_parquet(spark.range(1))
    with scratch_scope(spark):
        (inner_table,) = run_concurrently(
            spark, lambda: materialise_as_parquet(spark.range(1))
        )
        assert Path(inner_table.folder.removeprefix("file:")).exists()
    assert not Path(inner_table.folder.removeprefix("file:")).exists()
    assert outer_table.frame.count() == 1


@pytest.mark.parametrize("strays", [[], ["other", "another"], [None]])
@pytest.mark.parametrize("groups", [1, 382])
def test_group_counts_are_exact_with_unexpected_keys_and_empty_groups(
    spark, strays, groups
):
    sizes = {f"group {number}": 1 + number % 7 for number in range(groups)}
    keys = [*(key for key, size in sizes.items() for _ in range(size)), *strays]
    conditions = {"rows": F.lit(True), "later": ~F.col("key").eqNullSafe("group 0")}
    observed = ObservedGroupCounts(
        frame(spark, key=keys).repartition(4), conditions, "key", [*sizes, "empty"]
    )
    observed.watched.write.save(format="noop", mode="overwrite")
    count_exprs = {
        name: F.count_if(condition) for name, condition in conditions.items()
    }
    expected = [
        (key, size, 0 if key == "group 0" else size) for key, size in sizes.items()
    ]
    assert_rows_equal(
        count_groups(observed, count_exprs, ["key"]),
        [*expected, *((key, 1, 1) for key in strays)],
    )
    assert (observed.groups() is None) == bool(strays)
