"""Round-trip tests for the range coder and token files."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rooftally.llm.range_coder import CorruptBlockError, compress, decompress
from rooftally.llm.token_files import read_token_files, write_token_files
from rooftally.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_clashing_columns,
)


def bits_per_id(ids):
    block = compress(ids)
    assert np.array_equal(decompress(block), ids)
    return 8 * len(block) / len(ids)


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(0, 3) | st.integers(0, 2**32 - 1), max_size=80))
def test_arbitrary_ids_round_trip(ids):
    assert decompress(compress(np.array(ids, np.uint32))).tolist() == ids


@pytest.mark.parametrize("count", [511, 512, 513, 300_000])
def test_high_cardinality_ids_round_trip_at_any_lane_length(count):
    bits_per_id(np.random.default_rng(count).integers(0, 2**32, count))


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(1)
    skewed_ids = rng.geometric(0.1, 200_000)
    probabilities = np.unique(skewed_ids, return_counts=True)[1] / len(skewed_ids)
    assert (
        bits_per_id(skewed_ids) < -(probabilities * np.log2(probabilities)).sum() + 0.5
    )

    # Each ID is uniform over 64 values, so an order-0 model alone needs 6 bits per ID.
    a, b = rng.integers(0, 64, (2, 100_000))
    assert bits_per_id(np.column_stack([a, (a + 1) % 64, (a + 2) % 64]).ravel()) < 4
    columns = [a[:10_000], b[:10_000]]
    for _ in range(18):
        columns.append((columns[-1] + columns[-2]) % 64)
    assert bits_per_id(np.column_stack(columns).ravel()) < 2


def test_detects_truncation_and_corruption_at_every_byte():
    # The corruption is synthetic: truncate the block or flip one bit.
    block = compress(np.arange(40) % 7)
    for offset in range(len(block)):
        for corrupt_block in (
            block[:offset],
            block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :],
        ):
            with pytest.raises(CorruptBlockError):
                decompress(corrupt_block)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_match_reference_tokenizer_in_doc_id_order(
    spark, uncoalesced, tmp_path, name
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(seed, 30) for seed in range(40)),
        "so long. " * 30_000,
    ]
    sorted_rows = [(None, "no id"), (-4, "twice"), (-4, "twice"), *enumerate(texts)]
    docs = with_clashing_columns(make_documents(spark, sorted_rows[::-1]))
    write_token_files(
        docs, str(tmp_path / "tokens"), resolve_tokenizer_path(name), end_id=1
    )
    assert len(list((tmp_path / "tokens").glob("part-*"))) > 1

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    expected = []
    offset = 0
    for doc_id, text in sorted_rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()))
        offset += len(ids)
    assert (
        read_token_files(spark, str(tmp_path / "tokens")).orderBy("start").collect()
        == expected
    )


def test_blocks_within_task_are_contiguous_and_corrupt_block_fails_read(
    spark, tmp_path, tokenizer_path
):
    path = str(tmp_path / "tokens")
    corrupt_path = str(tmp_path / "damaged")
    write_token_files(
        make_documents(spark, [(7, "information " * 250_000)] * 3),
        path,
        tokenizer_path,
        end_id=1,
    )
    assert sorted(row.start for row in read_token_files(spark, path).collect()) == [
        0,
        250_001,
        500_002,
    ]
    blocks_df = spark.read.parquet(path)
    assert blocks_df.count() == 3
    blocks_df.withColumn(
        "block", F.expr("overlay(block PLACING X'DEADBEEF' FROM 50)")
    ).write.parquet(corrupt_path)
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, corrupt_path).collect()


def test_handles_empty_input(spark, tmp_path, tokenizer_path):
    write_token_files(
        make_documents(spark, []), str(tmp_path / "tokens"), tokenizer_path, end_id=1
    )
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []
