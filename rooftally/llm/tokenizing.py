"""Shared tokenization utilities: tokenizer path resolution and cached per-word encoding."""

import os
from collections.abc import Callable, Iterable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rooftally.llm.arrays import lengths_to_offsets, concat_ranges
from rooftally.llm.word_memo import RaggedArray, WordCache
from rooftally.llm.words import WHITESPACE, build_byte_map, split_words

# Maps an array of strings to the token ids of each string.
Encoder = Callable[[pa.Array], RaggedArray]

# Configuration of a tokenizer that lowercases its input and drops whitespace between words.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_WHITESPACE_BYTE_MAP = build_byte_map(WHITESPACE, lower=False)

# Printable Latin characters except the dotted capital I. They are already normalised, and every Unicode version
# classifies them identically and lowercases them one-to-one.
_PLAIN_LATIN_PATTERN = "^[!-~¡-įı-ɏ]+$"


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def supports_per_word_encoding(config: dict) -> bool:
    """Return whether encoding whitespace-separated words individually is known to match encoding the full text."""
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
        and not any(token["normalized"] for token in config["added_tokens"])
    )


def flatten_ids(encodings: Iterable[Sequence[int]]) -> RaggedArray:
    """Flatten lists of token ids into the ``(lengths, ids)`` format returned by an :data:`Encoder`."""
    encodings = list(encodings)
    return np.fromiter(map(len, encodings), np.int64), np.fromiter(
        chain.from_iterable(encodings), np.int32
    )


class CachedWordEncoder:
    """A caching :data:`Encoder` of full texts for tokenizers that satisfy :func:`supports_per_word_encoding`.

    Only cache misses are encoded. Plain Latin words are lowercased and pre-tokenized here, so that
    ``The`` and ``the,`` share a cached piece, and uncached pieces go to ``encode_pieces``. All other
    words, and those containing one of the ``added_tokens``, fall back to ``encode_texts``.
    """

    def __init__(
        self,
        encode_pieces: Encoder,
        encode_texts: Encoder,
        added_tokens: Iterable[str],
        cache: WordCache | None = None,
    ) -> None:
        self._encode_pieces = encode_pieces
        self._encode_texts = encode_texts
        self._added_tokens = list(added_tokens)
        self._memo = cache or WordCache(np.int32)

    def __call__(self, texts: pa.Array) -> RaggedArray:
        return self._by_word(texts, self._encode_words)

    def _by_word(self, texts: pa.Array, encode: Encoder) -> RaggedArray:
        words = split_words(texts, _WHITESPACE_BYTE_MAP)
        lengths, ids = self._memo.lookup(words, encode)
        return np.diff(lengths_to_offsets(lengths)[words.bounds]), ids

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        lowercased = pc.utf8_lower(words)
        is_plain = pc.match_substring_regex(words, _PLAIN_LATIN_PATTERN)
        for token in self._added_tokens:
            is_plain = pc.and_not(
                is_plain, pc.match_substring(lowercased, token.lower())
            )
        pieces = pc.replace_substring_regex(
            lowercased.filter(is_plain), _WORD_PATTERN, "\\0 "
        )
        encodings = [
            self._encode_texts(words.filter(pc.invert(is_plain))),
            self._by_word(pieces, self._encode_pieces),
        ]
        lengths, ids = map(np.concatenate, zip(*encodings))
        inverse_order = np.empty(len(words), np.int64)
        inverse_order[
            np.argsort(is_plain.to_numpy(zero_copy_only=False), kind="stable")
        ] = np.arange(len(words))
        return (
            lengths[inverse_order],
            ids[
                concat_ranges(
                    lengths_to_offsets(lengths)[inverse_order], lengths[inverse_order]
                )
            ],
        )
