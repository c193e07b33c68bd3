"""Test sketches against theoretical bounds and near-duplicate groups against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rooftally.llm.arrays import lengths_to_offsets
from rooftally.llm.near_duplicates import (
    TILE_SHINGLES,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from rooftally.llm.sketching import Banding, compute_shingle_sets, compute_sketches
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    collect_clashing_values,
    make_documents,
    random_text,
    with_clashing_columns,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def reference_near_duplicates(texts, width):
    shingle_sets = [shingles(text, width) for text in texts]
    component_ids = list(range(len(texts)))
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        if set_a and 100 * len(set_a & set_b) >= 80 * len(set_a | set_b):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(component_ids)
    ]


def mutate_text(text, rng, num_changes):
    words = text.split()
    for position in rng.sample(range(len(words)), num_changes):
        words[position] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def test_shingle_set_sizes_and_overlaps_match_python_sets():
    rng = random.Random(1)
    texts = [
        None,
        "",
        *(" ".join(rng.choices("aAbÉé", k=rng.randrange(12))) for _ in range(80)),
    ]
    offsets, hashes = compute_shingle_sets(pa.array(texts), 3)
    hash_sets = [set(hashes[start:stop]) for start, stop in zip(offsets, offsets[1:])]
    assert np.diff(offsets).tolist() == [len(shingles(text, 3)) for text in texts]
    for a, b in combinations(range(len(texts)), 2):
        assert len(hash_sets[a] & hash_sets[b]) == len(
            shingles(texts[a], 3) & shingles(texts[b], 3)
        )


@pytest.mark.parametrize("union", [10, 100, 2000])
def test_sketch_error_is_within_minhash_bound_and_banding_has_full_recall(union):
    elements = (
        np.random.default_rng(union).integers(0, 2**63, (300, union)).astype(np.uint64)
    )
    size = union * 9 // 10
    banding = Banding.for_similarity(0.8, 1e-6)
    sides = [
        (lengths_to_offsets([size] * 300), part.ravel())
        for part in (elements[:, :size], elements[:, -size:])
    ]
    estimates = np.equal(*(compute_sketches(*side, 128) for side in sides)).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert estimates.std() < 1.1 * np.sqrt(0.8 * 0.2 / 128)
    assert np.equal(*(banding.keys(*side) for side in sides)).any(axis=1).all()


def test_single_element_set_fills_every_sketch_coordinate():
    sketch_a, sketch_b = compute_sketches(
        np.array([0, 1, 2]), np.array([5, 6], np.uint64), 200
    )
    assert (sketch_a != sketch_b).all() and len(set(sketch_a)) == 200


@pytest.mark.parametrize("tile_shingles", [TILE_SHINGLES, 5_000])
def test_groups_match_brute_force_reference(spark, tile_shingles):
    rng = random.Random(1)
    chain = [random_text(1, 100)]
    for _ in range(25):
        chain.append(mutate_text(chain[-1], rng, 2))
    # Variants near the similarity threshold. Their source text is omitted so pivot comparisons resolve few pairs.
    borderline = [
        mutate_text(random_text(2, 150), rng, rng.choice([1, 2, 2, 3, 3, 4]))
        for _ in range(80)
    ]
    shared_prefix = [
        random_text(3, 70) + " " + random_text(100 + i, rng.randrange(5, 30))
        for i in range(80)
    ]
    texts = [
        *chain,
        *borderline,
        *shared_prefix,
        *[random_text(4, 40)] * 60,
        *(random_text(seed, 30) for seed in range(5, 20)),
    ]
    rng.shuffle(texts)
    groups_df = find_near_duplicate_groups(
        make_documents(spark, enumerate(texts)),
        shingle_words=4,
        tile_shingles=tile_shingles,
    )
    assert_rows_equal(groups_df.drop("text_hash"), reference_near_duplicates(texts, 4))


def test_finds_duplicate_pair_when_no_bucket_pivot_matches(spark):
    base_text = random_text(1, 84)
    non_duplicates = [f"{base_text} {random_text(seed, 21)}" for seed in range(2, 60)]
    texts = [*non_duplicates, base_text, f"{base_text} more"]
    groups_df = find_near_duplicate_groups(make_documents(spark, enumerate(texts)))
    assert_rows_equal(
        groups_df.filter("NOT kept").select("doc_id", "component_id"), [(59, 58)]
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_text = random_text(1, 200_000)
    rows = [
        (1, "a b c d e f g h i", 5, 1, True),
        (2, "A  B\tC\nD E F G H", 4, 1, False),
        (3, "a b c d e f g", 3, 3, True),
        (4, "tiny text", 1, 4, True),
        (5, "Tiny text", 1, 4, False),
        (5, "tiny", 1, 5, True),
        (6, None, 0, 6, True),
        (7, " ", 0, 7, True),
        (8, " ", 0, 8, True),
        (None, "tiny text", 1, None, True),
        (9, long_text, 199_996, 9, True),
        (9, long_text, 199_996, 9, True),
        (10, long_text + " end", 199_997, 9, False),
    ]
    docs = with_clashing_columns(make_documents(spark, [row[:2] for row in rows]))
    assert_rows_equal(
        find_near_duplicate_groups(docs).drop("text_hash"),
        [(row[0], *row[2:]) for row in rows],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        list({row[:2] for row in rows if row[-1]}),
    )
    assert collect_clashing_values(deduplicated_df) == {"theirs"}


def test_deduplicates_repeated_document(spark):
    null_text_rows = [(2, None, "a"), (2, None, "a")]
    rows = [*((1, "same text", source) for source in "cab" * 50), *null_text_rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert_rows_equal(
        drop_near_duplicates(docs), [(1, "same text", "a"), *null_text_rows]
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []
