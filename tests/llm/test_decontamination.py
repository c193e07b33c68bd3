"""Tests comparing positional index search with a brute-force scan."""

import random

import pyarrow as pa
import pytest

from rooftally.llm.decontamination import (
    compute_contamination,
    drop_contaminated,
    find_matches,
    read_index,
    write_index,
)
from rooftally.llm.postings import Phrases, Segment
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    collect_clashing_values,
    make_documents,
    random_text,
    with_clashing_columns,
)


def make_benchmark(spark, rows):
    return make_documents(spark, rows).toDF("item_id", "text")


def reference_contamination_scan(texts, items, window, slop):
    matches = set()
    for item_id, words in enumerate(map(str.split, items)):
        for phrase in (
            words[i : i + window]
            for i in range(max(len(words) - window + 1, bool(words)))
        ):
            for doc_id, doc_words in enumerate(map(str.split, texts)):
                for start in (
                    start for start, word in enumerate(doc_words) if word == phrase[0]
                ):
                    n_matched = 0
                    for end, word in enumerate(
                        doc_words[start : start + len(phrase) + slop], start + 1
                    ):
                        n_matched += word == phrase[n_matched]
                        if n_matched == len(phrase):
                            matches.add((doc_id, item_id, start, end))
                            break
    return matches


@pytest.mark.parametrize("window", [1, 2, 4])
@pytest.mark.parametrize("slop", [0, 1, 3])
def test_phrase_and_proximity_search_match_reference(window, slop):
    for seed in range(25):
        rng = random.Random(seed)
        texts, items = (
            [
                " ".join(rng.choices("aaabbcd", k=rng.randrange(word_limit)))
                for _ in range(6)
            ]
            for word_limit in (25, 7)
        )
        batches = Segment.of(pa.array(texts)).search(
            Phrases.windows_of(pa.array(items), window), slop
        )
        assert {
            match for batch in batches for match in zip(*batch)
        } == reference_contamination_scan(texts, items, window, slop)


def test_contamination_report_handles_edge_case_documents_and_items(spark, either_plan):
    passage = random_text(1, 20)
    words = passage.split()
    docs = [
        (1, passage.upper().replace(" ", ", ")),
        (2, " ".join(words[:13]) + " " + random_text(2, 247)),
        (3, " ".join(words[:13]) + " " + random_text(3, 248)),
        (4, " ".join(words[:12])),
        (5, " ".join(words[12:])),
        (6, "ÉTÉ été Short item, short ITEM"),
        (6, "same id, other text"),
        (7, "unnamed"),
        (7, "unnamed"),
        (8, None),
        (9, ""),
        (None, passage),
        (10, random_text(4, 300_000) + " " + passage),
    ]
    items = [
        (9, passage),
        (9, passage),
        (10, " ".join(words[5:])),
        (3, "short item"),
        (None, "unnamed"),
        (4, None),
        (5, "?!"),
    ]
    index = write_index(with_clashing_columns(make_documents(spark, docs)))
    report = compute_contamination(
        index, find_matches(index, make_benchmark(spark, items))
    ).drop("text_hash")
    expected = [
        (1, 20, 20, ["10", "9"], True),
        (2, 260, 13, ["9"], True),
        (3, 261, 13, ["9"], False),
        (4, 12, 0, [], False),
        (5, 8, 0, [], False),
        (6, 6, 4, ["3"], True),
        (6, 4, 0, [], False),
        (7, 1, 1, [], True),
        (7, 1, 1, [], True),
        (8, 0, 0, [], False),
        (9, 0, 0, [], False),
        (None, 20, 20, ["10", "9"], True),
        (10, 300_020, 20, ["10", "9"], False),
    ]
    assert_rows_equal(report, expected)


def test_searches_persisted_index_in_blocks(spark, tmp_path):
    items = [(item_id, random_text(item_id, 13)) for item_id in range(6)]
    write_index(
        make_documents(
            spark, [(100 + item_id, f"x {text} y") for item_id, text in items]
        ),
        str(tmp_path / "index"),
    )
    matches = find_matches(
        read_index(spark, str(tmp_path / "index")),
        make_benchmark(spark, items),
        block_bytes=200,
    )
    assert_rows_equal(
        matches.drop("text_hash"),
        [(100 + item_id, str(item_id), 1, 14) for item_id in range(6)],
    )


def test_drop_contaminated_matches_within_slop_and_preserves_other_columns(spark):
    words = random_text(1, 13).split()
    docs = with_clashing_columns(
        make_documents(
            spark,
            [(1, " ".join([*words[:6], "um", *words[6:]])), (1, "clean"), (2, None)],
        )
    )
    clean_df = drop_contaminated(
        docs, make_benchmark(spark, [(1, " ".join(words))]), slop=1
    )
    assert_rows_equal(clean_df.select("doc_id", "text"), [(1, "clean"), (2, None)])
    assert clean_df.columns == docs.columns and collect_clashing_values(clean_df) == {
        "theirs"
    }


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        drop_contaminated(
            make_documents(spark, []), make_benchmark(spark, [(1, "a b")])
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            make_documents(spark, [(1, "a b")]), make_benchmark(spark, [])
        ).count()
        == 1
    )
