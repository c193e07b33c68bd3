"""Tests comparing the trie-based BPE encoder with the tokenizers library."""

import json
import random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from rooftally.llm import bpe
from rooftally.llm.bpe_trie import Merges, TrieEncoder
from rooftally.llm.tokenizing import resolve_tokenizer_path
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, with_clashing_columns


def random_model(rng):
    """Build a BPE tokenizer from random merges over a two-letter alphabet, leaving many tokens unreachable."""
    vocabulary = {
        symbol: token_id
        for token_id, symbol in enumerate(sorted(pre_tokenizers.ByteLevel.alphabet()))
    }
    tokens, merges = ["a", "b"], []
    while len(merges) < 25:
        left, right = rng.choices(
            tokens, [1 / len(token) ** 2 for token in tokens], k=2
        )
        if left + right not in vocabulary:
            vocabulary[left + right] = len(vocabulary)
            tokens.append(left + right)
            merges.append((left, right))
    return Tokenizer(models.BPE(vocabulary, merges))


@pytest.mark.parametrize("seed", range(20))
def test_trie_encoder_matches_reference_for_random_merges(seed):
    rng = random.Random(seed)
    reference = random_model(rng)
    encoder = TrieEncoder(
        Merges.of(json.loads(reference.to_str())["model"]), max_pairs=50
    )
    for _ in range(3):
        words = {"".join(rng.choices("ab", k=rng.randint(1, 16))) for _ in range(150)}
        assert encoder.encode(map(str.encode, words)) == {
            word.encode(): tuple(reference.encode(word).ids) for word in words
        }


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_and_decoded_text_match_reference(spark, name):
    reference = Tokenizer.from_file(resolve_tokenizer_path(name))
    rng = random.Random(1)
    unicode_text = " ".join(
        f"a{chr(code)}B {chr(code)}'S .{chr(code)}1" for code in range(1, 0x700)
    )
    random_texts = [
        "".join(rng.choices("aabstTE'.,1 \né́ß中", k=rng.randrange(60)))
        for _ in range(300)
    ]
    vocab_text = " ".join(
        token.removesuffix("</w>") for token in sorted(reference.get_vocab())[::9]
    )
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *random_texts,
                unicode_text,
                vocab_text,
                "so long. " * 30_000,
            ]
        ),
        (None, "x"),
        (3, "one"),
    ]
    encodings = [
        reference.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    expected = [
        (row[0], ids, reference.decode(ids, skip_special_tokens=False))
        for row, ids in zip(rows, encodings)
    ]
    assert_rows_equal(
        bpe.round_trip(
            with_clashing_columns(make_documents(spark, rows)),
            resolve_tokenizer_path(name),
        ),
        expected,
    )


def test_decode_handles_encoded_null_and_out_of_range_ids(spark, tokenizer_path):
    encoded = bpe.encode(make_documents(spark, [(1, "The  cat")]), tokenizer_path)
    edge_cases = spark.createDataFrame(
        [(2, None), (3, [None, -5, 10**6, 49407])], encoded.schema
    )
    decoded = bpe.decode(encoded.union(edge_cases).coalesce(1), tokenizer_path).select(
        "doc_id", "decoded"
    )
    assert_rows_equal(decoded, [(1, "the</w> cat</w>"), (2, ""), (3, "<|endoftext|>")])


@pytest.mark.parametrize("rows, expected", [([], []), ([(1, None)], [(1, [], "")])])
def test_round_trip_handles_empty_input_and_null_text(
    spark, tokenizer_path, rows, expected
):
    assert_rows_equal(
        bpe.round_trip(make_documents(spark, rows), tokenizer_path), expected
    )
