"""Read and write a corpus as compressed token ids, in ascending ``doc_id`` order.

Each range-coded block holds the ids for a few megabytes of documents and is encoded and checksummed independently.
Blocks are stored as Parquet rows alongside their document ids and lengths. This lets Spark commit them
atomically on any file system, split them across readers, and list the documents without decoding any blocks.
"""

import json
import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rooftally.llm.arrays import lengths_to_offsets, to_single_list_array
from rooftally.llm.batches import map_batches, split_text_batches
from rooftally.llm.bpe_trie import token_spelling
from rooftally.llm.documents import large_row_writer, select_texts
from rooftally.llm.range_coder import CorruptBlockError, compress, decompress
from rooftally.llm.tokenizing import (
    Encoder,
    CachedWordEncoder,
    flatten_ids,
    supports_per_word_encoding,
)
from rooftally.llm.word_memo import RaggedArray, get_or_build_per_worker
from rooftally.plans.joins import lookup

_BLOCK_SCHEMA = (
    "offset long, n_tokens long, doc_ids array<long>, lengths array<long>, block binary"
)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int
) -> None:
    """Encode each text without special tokens, truncation or padding, append ``end_id``, and write to a new directory.

    Null text is treated as empty and produces only ``end_id``. Null ids sort first, ties on id are broken
    by the text hash, and duplicate rows are preserved. Other columns are ignored.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        {"file": Path(tokenizer_path).read_text(encoding="utf-8")}
    )
    encode_blocks = partial(_encode_blocks, tokenizer, end_id)
    sort_keys = ["doc_id", F.xxhash64("text")]
    blocks = map_batches(
        select_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys),
        encode_blocks,
        _BLOCK_SCHEMA,
    )
    large_row_writer(blocks.withColumn("part", F.spark_partition_id())).parquet(
        path, compression="none"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document with ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian uint32 values, the layout a data loader maps. A corrupt block fails the
    job.
    """
    blocks = spark.read.schema(f"{_BLOCK_SCHEMA}, part int").parquet(path)
    # There is only one row per write task, so an unpartitioned window is safe.
    partition_sizes = blocks.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    partition_offsets = partition_sizes.select(
        "part",
        (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("origin"),
    )
    blocks_with_start = lookup(blocks, partition_offsets, ["part"]).selectExpr(
        "origin + offset AS start", "doc_ids", "lengths", "block"
    )
    return map_batches(
        blocks_with_start,
        _decode_blocks,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _build_hf_encoder(tokenizer_json: str) -> Encoder:
    """Build a single-threaded Hugging Face ``tokenizers`` encoder that caches per-word results where safe."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    config = json.loads(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> RaggedArray:
        return flatten_ids(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        )

    def encode_texts(texts: pa.Array) -> RaggedArray:
        return encode(texts.to_pylist())

    if not supports_per_word_encoding(config):
        return encode_texts
    tokenize = tokenizer.model.tokenize

    def encode_pieces(pieces: pa.Array) -> RaggedArray:
        """Encode pieces directly with the tokenizer model, since they are already normalised and pre-tokenized."""
        byte_level_pieces = map(
            token_spelling, pieces.cast(pa.binary()).to_numpy(zero_copy_only=False)
        )
        return flatten_ids(
            [token.id for token in tokenize(piece)] for piece in byte_level_pieces
        )

    return CachedWordEncoder(
        encode_pieces,
        encode_texts,
        (token["content"] for token in config["added_tokens"]),
    )


def _encode_blocks(
    tokenizer: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode = get_or_build_per_worker(
        tokenizer, lambda value: _build_hf_encoder(value["file"])
    )
    offset = 0
    for batch in split_text_batches(batches):
        lengths, ids = encode(batch["text"])
        terminated_ids = np.insert(ids, np.cumsum(lengths), end_id)
        columns = [
            [offset],
            [len(terminated_ids)],
            to_single_list_array(batch["doc_id"]),
            to_single_list_array(lengths + 1),
            [compress(terminated_ids)],
        ]
        yield pa.record_batch(
            columns, names=["offset", "n_tokens", "doc_ids", "lengths", "block"]
        )
        offset += len(terminated_ids)


def _decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, block in zip(*batch.columns):
            ids = decompress(block.as_py())
            offsets = lengths_to_offsets(lengths.values.to_numpy())
            if offsets[-1] != len(ids):
                raise CorruptBlockError(
                    "the block does not hold the ids of its documents"
                )
            buffers = [
                None,
                pa.py_buffer((offsets * ids.itemsize).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            packed_ids = pa.Array.from_buffers(pa.binary(), len(doc_ids), buffers)
            columns = [
                doc_ids.values,
                start.as_py() + offsets[:-1],
                lengths.values,
                packed_ids,
            ]
            yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])
