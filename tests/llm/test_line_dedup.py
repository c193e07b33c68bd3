"""Tests for patience diff and duplicate block removal."""

import random
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rooftally.llm.line_dedup import (
    remove_duplicate_blocks_with_stats,
    remove_duplicate_blocks,
)
from rooftally.llm.patience import align, find_common_blocks, find_moved_blocks
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    collect_clashing_values,
    make_documents,
    random_text,
    with_clashing_columns,
)


def longest_common_subsequence(a, b):
    row = [0] * (len(b) + 1)
    for a_item in a:
        prev_row = row[:]
        for column, b_item in enumerate(b):
            row[column + 1] = (
                prev_row[column] + 1
                if a_item == b_item
                else max(row[column], prev_row[column + 1])
            )
    return row[-1]


def reference_block_dedup(texts, min_block_chars):
    seen = set()
    for lines in (tuple(doc.split("\n")) for doc in texts):
        min_chars = max(min(min_block_chars, len("".join(lines))), 1)
        blocks = {
            range(start, stop): lines[start:stop]
            for start, stop in combinations(range(len(lines) + 1), 2)
        }
        removed = {
            i
            for span, block in blocks.items()
            if block in seen and len("".join(block)) >= min_chars
            for i in span
        }
        seen.update(blocks.values())
        yield text(*(line for i, line in enumerate(lines) if i not in removed))


def text(*lines):
    return "\n".join(lines)


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 6), max_size=25)] * 2)
def test_align_matches_equal_items_in_order(a, b):
    matches = align(a, b)
    assert all(a[i] == b[j] for i, j in matches)
    assert all(i < k and j < m for (i, j), (k, m) in pairwise(matches))
    assert bool(matches) == bool(set(a) & set(b))


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 30), unique=True)] * 2)
def test_align_finds_longest_common_subsequence_of_unique_items(a, b):
    assert len(align(a, b)) == longest_common_subsequence(a, b)


def test_alignment_anchors_on_unique_items_and_splits_blocks_at_gaps():
    assert align("x--A", "yA--") == [(3, 1)]
    assert find_common_blocks("abcXde", "YabZcde") == [
        range(1, 3),
        range(4, 5),
        range(5, 7),
    ]


@settings(deadline=None)
@given(*[st.text("abcdefg", max_size=25)] * 2)
def test_aligned_and_moved_blocks_are_common_substrings_covering_all_shared_items(
    earlier, later
):
    aligned = find_common_blocks(earlier, later)
    blocks = aligned + find_moved_blocks(earlier, later, aligned)
    assert all(later[block.start : block.stop] in earlier for block in blocks)
    assert {i for block in blocks for i in block} == {
        i for i, item in enumerate(later) if item in earlier
    }


def test_removes_moved_and_repeated_blocks(spark):
    first, second = (
        [random_text(seed + line, 8) for line in range(4)] for seed in (0, 10)
    )
    long_doc_lines = [random_text(seed, 20) for seed in range(100, 20_100)]
    rows = [
        (1, text(*first, "between", *second)),
        (2, text(*second, "swapped", *first)),
        (3, text(*first, "twice", *first)),
        (4, text(second[0], "single lines", first[0])),
        (5, text(*long_doc_lines)),
        (6, text("reversed", *reversed(long_doc_lines))),
    ]
    expected = [
        rows[0],
        (2, "swapped"),
        (3, "twice"),
        rows[3],
        rows[4],
        (6, "reversed"),
    ]
    assert_rows_equal(remove_duplicate_blocks(make_documents(spark, rows)), expected)


def test_removes_duplicate_blocks_from_later_documents_only(spark, either_plan):
    first, second, unique_line = (random_text(seed, 55) for seed in range(3))
    short_lines = [random_text(seed, 8) for seed in range(10, 13)]
    boilerplate = "All rights reserved."
    cases = [
        (1, text(boilerplate, "intro", first, *short_lines), None, []),
        (2, text(second, "", boilerplate), None, []),
        (
            3,
            text("top", f"  {first}\r", "middle", second, "end"),
            text("top", "middle", "end"),
            [1, 2],
        ),
        (4, text(unique_line, *short_lines), unique_line, [1]),
        (5, text(short_lines[0], "apart", short_lines[2], boilerplate), None, []),
        (6, text(second, "", boilerplate), "", [2]),
        (7, boilerplate, "", [1]),
        (8, text(random_text(20, 55), random_text(20, 55)), None, []),
    ]
    result = remove_duplicate_blocks_with_stats(
        make_documents(spark, [case[:2] for case in reversed(cases)])
    )
    expected = [
        (doc_id, before if after is None else after, sources)
        for doc_id, before, after, sources in cases
    ]
    assert_rows_equal(result.select("doc_id", "text", "copied_from"), expected)


def test_removes_block_of_common_lines_regardless_of_document_frequency(spark):
    passage = [random_text(seed, 8) for seed in range(7)]
    docs = make_documents(
        spark, [(doc_id, text(f"own {doc_id}", *passage)) for doc_id in range(300)]
    )
    result = remove_duplicate_blocks_with_stats(docs).select(
        "doc_id", "text", "n_lines_removed"
    )
    assert_rows_equal(
        result,
        [
            (0, text("own 0", *passage), 0),
            *((doc_id, f"own {doc_id}", 7) for doc_id in range(1, 300)),
        ],
    )


@pytest.mark.parametrize("size", [60, 20])
def test_removes_block_whose_lines_first_appear_in_different_documents(spark, size):
    a, b = "a" * size, "b" * size
    rows = [
        (1, a),
        (2, b),
        (3, text("c" * 100, a, b, "end")),
        (4, text(a, b)),
        (5, text(a, b)),
    ]
    result = remove_duplicate_blocks_with_stats(make_documents(spark, rows)).select(
        "doc_id", "text", "copied_from"
    )
    assert_rows_equal(
        result, [*((*row, []) for row in rows[:3]), (4, "", [3]), (5, "", [3])]
    )


def test_finds_contiguous_block_split_by_alignment():
    aligned = find_common_blocks("aXab", "ab")
    assert aligned == [range(0, 1), range(1, 2)] and find_moved_blocks(
        "aXab", "ab", aligned
    ) == [range(0, 2)]


def test_deduplication_matches_brute_force_reference(spark, either_plan):
    rng = random.Random(1)
    lines = [
        letter * size
        for letter, size in zip("abcdefghi", (0, 0, 1, 20, 40, 50, 60, 99, 100))
    ]
    texts = [text(*rng.choices(lines, k=rng.randint(1, 14))) for _ in range(600)]
    result = remove_duplicate_blocks_with_stats(
        make_documents(spark, enumerate(texts))
    ).select("doc_id", "text")
    assert_rows_equal(result, list(enumerate(reference_block_dedup(texts, 100))))


def test_removed_lines_are_independent_of_duplicate_count(spark):
    cases = []
    for n_copies in (49, 50, 51, 52):
        first_id, boilerplate, body = (
            1000 * n_copies,
            f"stock {n_copies}".ljust(50, "s"),
            f"own {n_copies}".ljust(80, "o"),
        )
        cases += [
            (first_id, boilerplate, boilerplate),
            (first_id + 1, text(boilerplate, body), text(boilerplate, body)),
        ]
        cases += [
            (first_id + offset, text(boilerplate, body), "")
            for offset in range(2, n_copies + 1)
        ]
    result = remove_duplicate_blocks_with_stats(
        make_documents(spark, [case[:2] for case in cases])
    )
    assert_rows_equal(
        result.select("doc_id", "text"), [(doc_id, after) for doc_id, _, after in cases]
    )


@pytest.mark.parametrize("others", [0, 60])
def test_block_sources_are_independent_of_other_line_frequencies(spark, others):
    block = random_text(1, 55)
    rows = [
        (1, block),
        (2, text(block, "two", "stock")),
        (3, text(block, "three", "stock")),
    ]
    rows += [
        (doc_id, text(f"own {doc_id}", "stock")) for doc_id in range(4, 4 + others)
    ]
    result = remove_duplicate_blocks_with_stats(make_documents(spark, rows)).filter(
        "doc_id = 3"
    )
    assert_rows_equal(
        result.select("text", "copied_from"), [(text("three", "stock"), [1])]
    )


def test_handles_edge_case_documents(spark):
    block = random_text(1, 55)
    long_doc_lines = [f"line {i}" for i in range(50_000)]
    unchanged = [
        (1, block),
        (1, block),
        (1, text("x", block)),
        (None, block),
        (2, None),
        (3, ""),
        (4, "\n"),
        (5, "\n"),
    ]
    rows = [
        *unchanged,
        (6, block),
        (7, text(*long_doc_lines)),
        (8, text(*long_doc_lines[:30_000], "new", *long_doc_lines[30_000:])),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    deduped_df = remove_duplicate_blocks(docs)
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [*unchanged, (7, text(*long_doc_lines)), (8, "new")],
    )
    assert deduped_df.columns == docs.columns and collect_clashing_values(
        deduped_df
    ) == {"theirs"}
    assert remove_duplicate_blocks_with_stats(make_documents(spark, [])).collect() == []
