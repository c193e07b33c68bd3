"""Gap-weighted subsequence kernel for word similarity (Lodhi et al., JMLR 2002)."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, takewhile
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from rooftally.llm.arrays import (
    lengths_to_offsets,
    owners,
    chunk_by_size,
    concat_ranges,
    run_start_mask,
    mix64,
)

# Each subsequence occurrence is packed into one integer: 13-bit word index, 45-bit character hash, 6-bit gap count.
_WORD_SHIFT, _GAP_BITS = 51, 6
_LETTER_MASK = (1 << _WORD_SHIFT) - (1 << _GAP_BITS)
_CHARS_PER_CHUNK = 1 << 12

# Above this many subsequences, dynamic programming computes the same values faster than enumeration.
_MAX_ENUMERATED_SUBSEQUENCES = 1 << 15
_MAX_DENSE_SIZE = 1 << 21


@dataclass(frozen=True)
class SubsequenceVectors:
    """Sparse subsequence vectors stored as ``(word index, key, weight)`` entries, with per-word ``norms``.

    ``long`` indexes the words with too many distinct subsequences to store, which are compared individually instead.
    """

    owners: np.ndarray
    keys: np.ndarray
    weights: np.ndarray
    norms: np.ndarray
    long: np.ndarray


@dataclass(frozen=True)
class SubsequenceKernel:
    """Word similarity based on shared subsequences of ``length`` characters, including the two boundary markers.

    Each skipped character multiplies an occurrence's weight by ``decay``, with no limit on the gap size.
    The cosine similarity is raised to the power ``degree``.
    """

    length: int = 3
    decay: float = 0.8
    degree: int = 3

    def __post_init__(self) -> None:
        if self.length < 2 or not 0 < self.decay <= 1 or self.degree < 1:
            raise ValueError(
                "need a length from 2, a decay in (0, 1] and a positive degree"
            )

    def embed(self, words: pa.Array) -> Iterator[tuple[slice, SubsequenceVectors]]:
        """Yield the slice and subsequence vectors for each chunk of words."""
        max_length = max(
            size
            for size in range(1 << _GAP_BITS)
            if comb(size, self.length) <= _MAX_ENUMERATED_SUBSEQUENCES
        )
        for chunk in chunk_by_size(
            pc.utf8_length(words).to_numpy() + 2, _CHARS_PER_CHUNK
        ):
            codes, offsets = _encode_with_boundaries(words[chunk])
            word_ids = owners(offsets)
            is_long = np.diff(offsets) > max_length
            letter_hashes = [
                _hash_letters(codes, position) for position in range(self.length)
            ]
            remaining_chars = offsets[word_ids + 1] - np.arange(len(codes)) - 1
            last_positions = np.flatnonzero(~is_long[word_ids])
            occurrences = (word_ids.view(np.uint64) << _WORD_SHIFT | letter_hashes[0])[
                last_positions
            ]
            for hashes in letter_hashes[1:]:
                counts = remaining_chars[last_positions]
                skipped = concat_ranges(np.zeros_like(last_positions), counts)
                last_positions = np.repeat(last_positions + 1, counts) + skipped
                occurrences = (
                    np.repeat(occurrences, counts) ^ hashes[last_positions]
                ) + skipped.view(np.uint64)
            occurrences.sort()
            is_run_start = run_start_mask(occurrences >> _GAP_BITS)
            gaps = (occurrences & (1 << _GAP_BITS) - 1).view(np.int64)
            weights = np.bincount(
                np.cumsum(is_run_start) - 1, (self.decay ** np.arange(max_length))[gaps]
            )
            occurrences = occurrences[is_run_start]
            parts = [
                (
                    (occurrences >> _WORD_SHIFT).view(np.int64),
                    occurrences & _LETTER_MASK,
                    weights,
                )
            ]
            long_word_ids = []
            squared_norms = np.zeros(len(is_long))
            for word_id in np.flatnonzero(is_long):
                word_codes = codes[offsets[word_id] : offsets[word_id + 1]]
                if len(np.unique(word_codes)) ** self.length <= _MAX_DENSE_SIZE:
                    keys, weights = self._dense(word_codes)
                    parts.append((np.full(len(keys), word_id), keys, weights))
                else:
                    long_word_ids.append(word_id)
                    squared_norms[word_id] = self.products(
                        word_codes, word_codes, np.array([0, len(word_codes)])
                    )[0]
            row_indices, keys, weights = map(np.concatenate, zip(*parts))
            squared_norms += np.bincount(row_indices, weights**2, len(squared_norms))
            yield chunk, SubsequenceVectors(
                row_indices,
                keys,
                weights,
                np.sqrt(np.where(squared_norms > 0, squared_norms, 1)),
                np.array(long_word_ids, int),
            )

    def products(
        self, query_codes: np.ndarray, codes: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Compute inner products of one boundary-marked word with several others, without enumerating subsequences."""
        word_ids = owners(offsets)
        max_length = np.diff(offsets).max()
        steps = takewhile(
            lambda step: step < max_length and self.decay**step > 0,
            (1 << bit for bit in range(32)),
        )
        step_decays = [
            (step, self.decay**step * (word_ids[step:] == word_ids[:-step]))
            for step in steps
        ]
        is_same_word = word_ids[1:] == word_ids[:-1]
        prefixes = np.zeros((self.length - 1, len(codes)))
        total = np.zeros(len(codes))
        for code in query_codes:
            is_match = codes == code
            match_weights = is_match.astype(float)
            for prefix in prefixes:
                extended_weights = prefix * is_match
                for step, step_decay in step_decays:
                    match_weights[step:] += step_decay * match_weights[:-step]
                prefix *= self.decay
                prefix[1:] += match_weights[:-1] * is_same_word
                match_weights = extended_weights
            total += match_weights
        return np.add.reduceat(total, offsets[:-1])

    def _dense(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the subsequence keys and weights of a boundary-marked word in time linear in its length."""
        alphabet, letters = np.unique(codes, return_inverse=True)
        levels = [
            np.zeros((len(alphabet),) * size) for size in range(self.length, 0, -1)
        ]
        for letter in letters.tolist():
            for longer, shorter in pairwise(levels):
                longer[letter] += shorter
                shorter *= self.decay
            levels[-1][letter] += 1
        nonzero_indices = np.nonzero(levels[0])
        keys = [
            _hash_letters(alphabet, position)[letter]
            for position, letter in enumerate(reversed(nonzero_indices))
        ]
        return np.bitwise_xor.reduce(keys), levels[0][nonzero_indices]


class LandmarkIndex:
    """Inverted subsequence index over a small, fixed set of landmark words, for comparing a word with all at once."""

    def __init__(self, kernel: SubsequenceKernel, words: pa.Array) -> None:
        self.kernel, self.words = kernel, words
        parts = [
            (
                vectors.owners + chunk.start,
                vectors.keys,
                vectors.weights,
                vectors.norms,
                vectors.long + chunk.start,
            )
            for chunk, vectors in kernel.embed(words)
        ]
        word_ids, keys, weights, self._norms, self._long = map(
            np.concatenate, zip(*parts)
        )
        order = np.argsort(keys, kind="stable")
        unique_keys, self._counts = np.unique(keys, return_counts=True)
        self._keys, self._starts = pd.Index(unique_keys), lengths_to_offsets(
            self._counts
        )
        self._owners = word_ids[order]
        self._weights = weights[order]

    def similarities(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield the word-by-landmark kernel matrix in chunks of rows."""
        for chunk, vectors in self.kernel.embed(words):
            cosines = (
                self._products(words[chunk], vectors)
                / np.outer(vectors.norms, self._norms)
            ).astype(np.float32)
            powers = cosines.copy()
            for _ in range(self.kernel.degree - 1):
                powers *= cosines
            yield powers.reshape(-1, len(self.words))

    def matrix(self, words: pa.Array) -> np.ndarray:
        """Concatenate the chunks from :meth:`similarities` into the full kernel matrix."""
        return np.concatenate(
            [np.empty((0, len(self.words)), np.float32), *self.similarities(words)]
        )

    def weigh(self, words: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Return each word's weighted sum of similarities without materialising the full matrix."""
        return np.concatenate(
            [np.empty(0), *(rows @ weights for rows in self.similarities(words))]
        )

    def _products(self, words: pa.Array, vectors: SubsequenceVectors) -> np.ndarray:
        key_indices = self._keys.get_indexer(vectors.keys)
        matched = np.flatnonzero(key_indices >= 0)
        key_indices = key_indices[matched]
        counts = self._counts[key_indices]
        posting_indices = concat_ranges(self._starts[key_indices], counts)
        flat_indices = (
            np.repeat(vectors.owners[matched] * len(self.words), counts)
            + self._owners[posting_indices]
        )
        terms = (
            np.repeat(vectors.weights[matched], counts) * self._weights[posting_indices]
        )
        products = np.asarray(
            np.bincount(flat_indices, terms, len(words) * len(self.words)), float
        ).reshape(len(words), -1)
        for row in vectors.long:
            products[row] = self.kernel.products(
                _encode_with_boundaries(words[row : row + 1])[0],
                *_encode_with_boundaries(self.words)
            )
        for column in self._long:
            products[:, column] = self.kernel.products(
                _encode_with_boundaries(self.words[column : column + 1])[0],
                *_encode_with_boundaries(words)
            )
        return products


def _hash_letters(codes: np.ndarray, position: int) -> np.ndarray:
    return mix64(codes + (position + 1 << 32)) & _LETTER_MASK


def _encode_with_boundaries(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each word in boundary markers and return the concatenated code points and word offsets."""
    marked_text = "\n" + " \n".join(words.to_numpy(zero_copy_only=False)) + " "
    codes = np.frombuffer(marked_text.encode("utf-32-le"), "<u4").astype(np.uint64)
    return codes, lengths_to_offsets(pc.utf8_length(words).to_numpy() + 2)
