"""Near-duplicate detection using similarity sketches, LSH banding, exact verification and connected components.

No step materialises all pairs within a group.

1. Documents with identical shingle sets are collapsed into one *node*, so exact duplicates add no further work.
2. Each node is verified against one pivot per bucket, which connects a group of near duplicates in linear time.
3. If a bucket still spans several components, the nodes outside its most frequent component are compared with all
   its members. These comparisons run in tiles of bounded size, each returning only a spanning forest.

The resulting components are the same as if every candidate pair had been verified.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from rooftally.llm.arrays import from_list_array, to_list_array
from rooftally.llm.batches import map_batches, split_text_batches
from rooftally.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    select_keyed_texts,
    deduplicate_by_key,
    exclude_by_key,
)
from rooftally.llm.sketching import (
    Banding,
    compute_intersection_sizes,
    compute_shingle_sets,
)
from rooftally.plans.checkpoints import (
    Stored,
    checkpoint,
    materialise,
    materialise_as_parquet,
)
from rooftally.plans.components import connected_components
from rooftally.plans.joins import broadcast_if_small, lookup, salted_lookup

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
FALSE_NEGATIVE_RATE = 1e-6
TILE_SHINGLES = 250_000

# Each set counts as at least this many shingles, which bounds a tile's row count as well as its shingle count.
_MIN_WEIGHT = 500

# Bytes of text to shingle and sketch per chunk.
_CHUNK_BYTES = 1 << 20


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity_percent: int = SIMILARITY_PERCENT,
    false_negative_rate: float = FALSE_NEGATIVE_RATE,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``kept``.

    Words are split on ASCII whitespace, with A to Z lowercased. Two documents are linked if the Jaccard similarity
    of their full shingle sets, stored as 64-bit hashes, is at least ``similarity_percent``. LSH banding misses a pair
    exactly at the threshold with a probability of about ``false_negative_rate``. ``component_id`` is the smallest id
    in the connected component, and that document is the one kept.

    The result has one row per input row. Text shorter than a shingle is treated as one shingle. Rows with null text,
    no words or a null id are never linked and always kept. Rows sharing an id are each evaluated on their own text.
    """
    if (
        shingle_words < 1
        or not 0 < similarity_percent <= 100
        or not 0 < false_negative_rate < 1
    ):
        raise ValueError(
            "need a positive shingle width, a similarity of 1 to 100 percent and a chance between 0 and 1"
        )
    texts = select_keyed_texts(docs)
    banding = Banding.for_similarity(similarity_percent / 100, false_negative_rate)
    schema = f"{KEY_SCHEMA}, n_shingles long, fingerprint binary, buckets array<long>"
    sketches = materialise_as_parquet(
        map_batches(texts, partial(_sketch_batches, shingle_words, banding), schema)
    ).frame
    is_comparable = F.expr("n_shingles > 0 AND doc_id IS NOT NULL")
    nodes = _deduplicate_sketches(sketches.filter(is_comparable))

    labelled = nodes.drop("buckets").withColumn("component", F.col("node"))
    if (members := _find_candidate_buckets(nodes)).rows:
        shingle_sets = _compute_candidate_shingles(texts, members, shingle_words)
        components = connected_components(
            _find_pivot_edges(members, shingle_sets, similarity_percent)
        )
        labelled = _with_component(labelled, components)
        if (candidate_groups := _group_unresolved_buckets(members, components)).rows:
            cross_edges = _find_cross_component_edges(
                candidate_groups, shingle_sets, similarity_percent, tile_shingles
            )
            labelled = _with_component(
                labelled.withColumn("node", F.col("component")),
                connected_components(cross_edges),
            )

    groups = labelled.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), F.sum("copies").alias("size")
    )
    assignments = lookup(
        labelled, groups.filter("size > 1"), ["component"], "inner"
    ).select("fingerprint", "component_id")
    component_id = F.coalesce(F.when(is_comparable, F.col("component_id")), "doc_id")
    return lookup(sketches.drop("buckets"), assignments, ["fingerprint"]).select(
        *KEY_COLUMNS,
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity_percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicate_groups` marks as ``kept``, preserving all columns.

    Kept rows with the same id and text are deduplicated to one row. Rows with no words or a null id are all
    retained.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, similarity_percent)
    representatives = groups.filter("kept AND n_shingles > 0 AND doc_id IS NOT NULL")
    return deduplicate_by_key(
        exclude_by_key(docs, groups.filter("NOT kept")), representatives
    )


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Return one numbered node per distinct shingle set, with its first document and its number of ``copies``."""
    first_doc = F.min(F.struct(*KEY_COLUMNS, "n_shingles", "buckets")).alias("first")
    deduplicated = sketches.groupBy("fingerprint").agg(
        first_doc, F.count("*").alias("copies")
    )
    return materialise_as_parquet(
        deduplicated.select(
            F.monotonically_increasing_id().alias("node"),
            "fingerprint",
            "copies",
            "first.*",
        )
    ).frame


def _find_candidate_buckets(nodes: DataFrame) -> Stored:
    """Return the members of every bucket with more than one node, along with the bucket's ``pivot`` and ``size``."""
    members = nodes.select(
        "node", *KEY_COLUMNS, "n_shingles", F.explode("buckets").alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.min_by("node", "doc_id").alias("pivot"), F.count("*").alias("size")
    )
    return materialise_as_parquet(
        lookup(members, buckets.filter("size > 1"), ["bucket"], "inner")
    )


def _compute_candidate_shingles(
    texts: DataFrame, members: Stored, shingle_words: int
) -> DataFrame:
    """Compute the ``shingles`` of each ``node`` that shares a bucket. Only those texts are tokenised again."""
    candidate_keys = materialise(
        members.fitted(members.frame.select("node", *KEY_COLUMNS).distinct())
    )
    node_texts = (
        texts.join(broadcast_if_small(candidate_keys), KEY_COLUMNS)
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    return materialise_as_parquet(
        map_batches(
            node_texts,
            partial(_shingle_batches, shingle_words),
            "node long, shingles array<long>",
        )
    ).frame


def _find_pivot_edges(
    members: Stored, shingle_sets: DataFrame, similarity_percent: int
) -> DataFrame:
    candidates = members.frame.filter("node != pivot").selectExpr(
        "pivot AS a", "node AS b"
    )
    pairs = checkpoint(members.fitted(candidates.distinct()))
    pair_shingles = salted_lookup(
        pairs, shingle_sets.toDF("a", "ours"), ["a"], "inner"
    ).join(shingle_sets.toDF("b", "theirs").hint("merge"), "b")
    intersection_size = F.size(F.array_intersect("ours", "theirs")).cast("long")
    return pair_shingles.filter(
        _meets_jaccard_threshold(
            intersection_size,
            F.size("ours").cast("long") + F.size("theirs"),
            similarity_percent,
        )
    ).select("a", "b")


def _meets_jaccard_threshold(intersection_size, size_sum, similarity_percent: int):
    """Check the Jaccard threshold using integer arithmetic. Accepts Spark columns or NumPy arrays."""
    return (
        100 + similarity_percent
    ) * intersection_size >= similarity_percent * size_sum


def _with_component(df: DataFrame, components: Stored) -> DataFrame:
    labelled = lookup(df.drop("component"), components, ["node"])
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _group_unresolved_buckets(members: Stored, components: Stored) -> Stored:
    """Return the members of buckets in which some pair of components has not been compared yet.

    Buckets with the same most frequent component are merged into one candidate group (the ``crowd`` column), so a
    shingle set that collides with the same candidates in many bands is shuffled only once.
    """
    candidates = _with_component(
        members.frame.filter("size > 2 AND node != pivot"), components
    )
    component_counts = candidates.groupBy("bucket", "component").count()
    dominant_component = F.max_by("component", F.struct("count", "component")).alias(
        "crowd"
    )
    unresolved_buckets = (
        component_counts.groupBy("bucket")
        .agg(dominant_component, F.count("*").alias("parts"))
        .filter("parts > 1")
    )
    candidate_groups = lookup(
        candidates, members.fitted(unresolved_buckets), ["bucket"], "inner"
    )
    return materialise_as_parquet(
        members.fitted(
            candidate_groups.select(
                "crowd", "node", "component", "n_shingles"
            ).distinct()
        )
    )


def _find_cross_component_edges(
    candidate_groups: Stored,
    shingle_sets: DataFrame,
    similarity_percent: int,
    tile_shingles: int,
) -> DataFrame:
    """Find edges ``(a, b)`` between components that pivot verification left disconnected."""
    block_counts = _compute_block_counts(candidate_groups, tile_shingles)
    if block_counts.figures["large_crowds"]:
        large_groups = lookup(candidate_groups.frame, block_counts, ["crowd"]).filter(
            "outer_blocks > 1"
        )
        candidate_groups = materialise_as_parquet(
            lookup(
                candidate_groups.frame,
                _find_prunable_members(large_groups, shingle_sets, similarity_percent),
                ["crowd", "node"],
                "left_anti",
            )
        )
        block_counts = _compute_block_counts(candidate_groups, tile_shingles)

    # Nodes outside the dominant component go in the first blocks. A tile pairs one with itself or any later block.
    block_expr = """IF(component != crowd, pmod(xxhash64(node), outer_blocks),
                  outer_blocks + pmod(xxhash64(node), inner_blocks))"""
    partner_expr = "explode(sequence(0, outer_blocks - 1 + IF(component != crowd, inner_blocks, 0)))"
    tiles = (
        lookup(candidate_groups.frame, block_counts, ["crowd"])
        .join(shingle_sets.hint("merge"), "node")
        .selectExpr(
            "crowd",
            "component",
            "shingles",
            f"{block_expr} AS block",
            f"{partner_expr} AS partner",
        )
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, similarity_percent)

    return tiles.groupBy("crowd", "low", "high").applyInArrow(
        find_tile_edges, "a long, b long"
    )


def _compute_block_counts(candidate_groups: Stored, tile_shingles: int) -> Stored:
    def block_count_expr(condition: str) -> str:
        weight = f"least(greatest(n_shingles, {_MIN_WEIGHT}), {tile_shingles})"
        return f"ceil(sum(IF({condition}, {weight}, 0)) / {tile_shingles})"

    counts = candidate_groups.frame.groupBy("crowd").agg(
        F.expr(block_count_expr("component != crowd")).alias("outer_blocks"),
        F.expr(block_count_expr("component = crowd")).alias("inner_blocks"),
    )
    return materialise(
        candidate_groups.fitted(counts),
        large_crowds=F.count_if(F.col("outer_blocks") > 1),
    )


def _find_prunable_members(
    candidate_groups: DataFrame, shingle_sets: DataFrame, similarity_percent: int
) -> DataFrame:
    """Find members with too many unique shingles to be similar to any other member of their candidate group.

    Documents that share only a common passage collide in its buckets. Counting shingles prunes them in linear time.
    """
    node_shingles = candidate_groups.join(shingle_sets.hint("merge"), "node").select(
        "crowd", "node", "n_shingles", F.explode("shingles").alias("shingle")
    )
    shingle_frequencies = node_shingles.groupBy("crowd", "shingle").agg(
        F.count("*").alias("holders"),
        F.min("node").alias("node"),
        F.min("n_shingles").alias("n_shingles"),
    )
    unique_counts = (
        shingle_frequencies.filter("holders = 1")
        .groupBy("crowd", "node", "n_shingles")
        .count()
    )
    return unique_counts.filter(
        f"100 * (n_shingles - count) < {similarity_percent} * n_shingles"
    ).select("crowd", "node")


def _sketch_batches(
    width: int, banding: Banding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _CHUNK_BYTES):
        offsets, shingles = compute_shingle_sets(batch["text"], width)
        columns = {
            "n_shingles": np.diff(offsets),
            "fingerprint": [
                xxh3_128_digest(shingles[start:stop])
                for start, stop in pairwise(offsets.tolist())
            ],
            "buckets": to_list_array(
                np.arange(len(offsets)) * banding.bands,
                banding.keys(offsets, shingles).ravel(),
            ),
        }
        yield pa.record_batch(
            {**{name: batch[name] for name in KEY_COLUMNS}, **columns}
        )


def _shingle_batches(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _CHUNK_BYTES):
        offsets, shingles = compute_shingle_sets(batch["text"], width)
        yield pa.record_batch(
            {
                "node": batch["node"],
                "shingles": to_list_array(offsets, shingles.view(np.int64)),
            }
        )


def _find_spanning_edges(tile: pa.Table, similarity_percent: int) -> pa.Table:
    """Return a spanning forest over the components connected by a tile's similar pairs."""
    offsets, shingles = from_list_array(tile["shingles"].combine_chunks())
    sizes = np.diff(offsets)
    block = tile["block"].to_numpy()
    component = tile["component"].to_numpy().copy()
    left = block == tile["low"][0].as_py()
    right = block == tile["high"][0].as_py()
    is_similar = _meets_jaccard_threshold(
        compute_intersection_sizes(offsets, shingles, left, right),
        sizes[left, None] + sizes[right],
        similarity_percent,
    )
    edges = []
    for row, match_mask in zip(np.flatnonzero(left), is_similar):
        adjacent_components = set(component[right][match_mask].tolist()) - {
            component[row]
        }
        if adjacent_components:
            edges += [(component[row], other) for other in adjacent_components]
            component[np.isin(component, list(adjacent_components))] = component[row]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"])
