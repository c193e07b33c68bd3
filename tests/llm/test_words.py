"""Test word splitting and per-word result caching."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rooftally.llm.arrays import chunk_by_size
from rooftally.llm.tokenizing import flatten_ids
from rooftally.llm.word_memo import WordCache
from rooftally.llm.words import WHITESPACE, build_byte_map, split_words

WHITESPACE_BYTE_MAP = build_byte_map(WHITESPACE, lower=False)
TEXTS = st.lists(
    st.none() | st.text("aaaaabé\x00 \n", max_size=60), min_size=1, max_size=8
)


def reference_split_words(texts):
    return [re.findall(r"[^ \n]+", text or "") for text in texts]


@settings(deadline=None)
@given(TEXTS)
def test_split_words_matches_regex_without_hash_collisions(texts):
    words = split_words(
        pa.array(["left out", *texts], pa.string())[1:], WHITESPACE_BYTE_MAP
    )
    strings = words.strings().to_pylist()
    assert [
        strings[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])
    ] == reference_split_words(texts)
    hashes = words.hashes().tolist()
    assert len(set(strings)) == len(set(hashes)) == len(set(zip(strings, hashes)))


@settings(deadline=None)
@given(st.lists(TEXTS, max_size=6))
def test_undersized_cache_returns_correct_results(batches):
    cache = WordCache(np.int32, slot_bits=2, max_values=16)
    for texts in batches:
        words = split_words(pa.array(texts, pa.string()), WHITESPACE_BYTE_MAP)
        lengths, values = cache.lookup(
            words,
            lambda misses: flatten_ids(word.encode() for word in misses.to_pylist()),
        )
        expected = [
            word.encode()
            for text_words in reference_split_words(texts)
            for word in text_words
        ]
        assert (lengths.tolist(), values.tolist()) == (
            list(map(len, expected)),
            list(b"".join(expected)),
        )


def test_cache_computes_each_word_once():
    cache, computed_words = WordCache(np.int32), []

    def compute(words):
        computed_words.extend(words.to_pylist())
        return flatten_ids([[7]] * len(words))

    for text in ("to be or not to be", "be quick"):
        cache.lookup(split_words(pa.array([text]), WHITESPACE_BYTE_MAP), compute)
    assert computed_words == ["to", "be", "or", "not", "quick"]


def test_oversized_item_gets_its_own_chunk():
    assert list(chunk_by_size([2, 3, 9, 1, 4, 1], 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]
