"""Byte-level BPE encoding and decoding that match the output of the ``tokenizers`` library.

Each task collects the distinct uncached words in a batch and encodes them with a trie (see ``bpe_trie``), which avoids
both a shuffle and re-encoding frequent words. The library is used only to normalise and pre-tokenize text.
"""

import json
import re
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from rooftally.llm.arrays import lengths_to_offsets, chunk_by_size, to_list_array
from rooftally.llm.batches import map_batches, split_text_batches
from rooftally.llm.bpe_trie import Merges, TrieEncoder, token_to_bytes
from rooftally.llm.documents import select_texts
from rooftally.llm.tokenizing import (
    Encoder,
    CachedWordEncoder,
    flatten_ids,
    supports_per_word_encoding,
)
from rooftally.llm.word_memo import RaggedArray, WordCache, get_or_build_per_worker

_ENCODED_SCHEMA = "doc_id long, token_ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, decoded string"
_BYTES_PER_TRIE = 1 << 12

# Bytes of text encoded at a time. The per-word and per-token arrays use about 60 times as much memory.
_CHUNK_BYTES = 1 << 18

# With 16-bit ids, a worker's cache of encoded words takes 40 MB.
_CACHE_SLOT_BITS = 20


def encode(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each text, without adding special tokens, truncating or padding.

    Special tokens already in the text map to their ids, and a null text produces an empty list. Rows are encoded
    independently, regardless of ``doc_id``. Other columns are ignored.
    """
    return map_batches(
        select_texts(docs_df),
        partial(
            _encode_batches, _broadcast_tokenizer(docs_df.sparkSession, tokenizer_path)
        ),
        _ENCODED_SCHEMA,
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and the ``decoded`` text, including special tokens.

    Null and unknown ids are skipped, and a null list decodes to an empty string. If the tokenizer has no decoder,
    the raw vocabulary tokens are joined with spaces.
    """
    token_ids_df = encoded_df.selectExpr(
        "bigint(doc_id) AS doc_id", "CAST(token_ids AS array<int>) AS token_ids"
    )
    return map_batches(
        token_ids_df,
        partial(
            _decode_batches,
            _broadcast_tokenizer(encoded_df.sparkSession, tokenizer_path),
        ),
        _DECODED_SCHEMA,
    )


def round_trip(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in a single pass through Python."""
    tables = _broadcast_tokenizer(docs_df.sparkSession, tokenizer_path)
    return map_batches(
        select_texts(docs_df),
        lambda batches: _decode_batches(tables, _encode_batches(tables, batches)),
        _DECODED_SCHEMA,
    )


def _broadcast_tokenizer(spark: SparkSession, tokenizer_path: str) -> Broadcast:
    """Load a tokenizer file and broadcast its lookup tables, whose size is proportional to the vocabulary."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    decoder_type = (config["decoder"] or {}).get("type")
    added_tokens = config["added_tokens"]
    if decoder_type not in (None, "ByteLevel") or "ByteLevel" not in json.dumps(
        config["pre_tokenizer"]
    ):
        raise ValueError("only byte-level tokenizers are supported")
    unsupported_flags = [
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if tokenizer.normalizer else []),
    ]
    if any(token[flag] for token in added_tokens for flag in unsupported_flags):
        raise ValueError("added tokens must match literally")
    id_to_token = [
        tokenizer.id_to_token(token_id)
        for token_id in range(max(tokenizer.get_vocab().values()) + 1)
    ]
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    id_to_bytes = [
        token
        and (
            token_to_bytes(token)
            if decoder_type and token not in special_tokens
            else token.encode()
        )
        for token in id_to_token
    ]
    tables = {
        "merges": tuple(Merges.of(config["model"])),
        "special": special_tokens,
        "normalizer": tokenizer.normalizer,
        "pre_tokenizer": tokenizer.pre_tokenizer,
        "word_wise": supports_per_word_encoding(config),
        "spellings": pa.array(id_to_bytes, pa.binary()),
        "separator": b"" if decoder_type else b" ",
    }
    return spark.sparkContext.broadcast(tables)


def _build_trie_encoder(tables: dict) -> Encoder:
    trie_encoder = TrieEncoder(Merges(*tables["merges"]))
    normalizer = tables["normalizer"]
    special_tokens = tables["special"]
    special_pattern = re.compile(
        f"({'|'.join(map(re.escape, sorted(special_tokens, key=len, reverse=True))) or '(?!)'})"
    )

    def encode_distinct(words: set[bytes]) -> dict[bytes, tuple[int, ...]]:
        """Encode in sorted chunks. Adjacent words share the longest prefixes, so small tries work as well as one."""
        sorted_words, ids_by_word = sorted(words), {}
        for chunk in chunk_by_size(list(map(len, sorted_words)), _BYTES_PER_TRIE):
            ids_by_word.update(trie_encoder.encode(sorted_words[chunk]))
        return ids_by_word

    def encode_pieces(pieces: pa.Array) -> RaggedArray:
        words = pieces.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        return flatten_ids(map(encode_distinct(set(words)).get, words))

    def pre_tokenize(text: str) -> Iterator[bytes | int]:
        """Split a text, yielding words as bytes and special tokens as ids."""
        for part in special_pattern.split(text):
            if part in special_tokens:
                yield special_tokens[part]
            else:
                words = tables["pre_tokenizer"].pre_tokenize_str(
                    normalizer.normalize_str(part) if normalizer else part
                )
                yield from (token_to_bytes(word) for word, _ in words if word)

    def encode_texts(texts: pa.Array) -> RaggedArray:
        split_texts = [list(pre_tokenize(text)) for text in texts.to_pylist()]
        ids_by_word = encode_distinct(
            {part for parts in split_texts for part in parts if isinstance(part, bytes)}
        )
        return flatten_ids(
            [token_id for part in parts for token_id in ids_by_word.get(part, [part])]
            for parts in split_texts
        )

    if not tables["word_wise"]:
        return encode_texts
    word_cache = WordCache(
        np.uint16 if len(tables["spellings"]) <= 1 << 16 else np.int32, _CACHE_SLOT_BITS
    )
    return CachedWordEncoder(encode_pieces, encode_texts, special_tokens, word_cache)


def _encode_batches(
    tables: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode_texts = get_or_build_per_worker(tables, _build_trie_encoder)
    for batch in split_text_batches(batches, _CHUNK_BYTES):
        lengths, flat_ids = encode_texts(batch["text"])
        token_ids = to_list_array(
            lengths_to_offsets(lengths), flat_ids.astype(np.int32)
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "token_ids": token_ids})


def _decode_batches(
    broadcast: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    id_to_bytes = broadcast.value["spellings"]
    separator = broadcast.value["separator"]
    in_vocab = np.append(id_to_bytes.is_valid().to_numpy(zero_copy_only=False), False)
    for batch in batches:
        flat_ids = batch["token_ids"].flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(
            batch["token_ids"].value_lengths().fill_null(0).to_numpy()
        )
        is_known = in_vocab[np.clip(flat_ids, -1, len(id_to_bytes))]
        if not is_known.all():
            offsets = lengths_to_offsets(is_known)[offsets]
            flat_ids = flat_ids[is_known]
        text_bytes = pc.binary_join(
            to_list_array(offsets, id_to_bytes.take(flat_ids)), separator
        )
        texts = [text.decode(errors="replace") for text in text_bytes.to_pylist()]
        yield batch.append_column("decoded", pa.array(texts, pa.string()))
