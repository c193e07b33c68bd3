"""Shingling, fast similarity sketching (Dahlgaard, Knudsen and Thorup, FOCS 2017) and exact intersection sizes."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from rooftally.llm.arrays import (
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_start_mask,
    mix64,
)
from rooftally.llm.words import WHITESPACE, build_byte_map, split_words

_WORD_BYTE_MAP = build_byte_map(WHITESPACE, lower=True)
_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_EMPTY_BIN = np.iinfo(np.uint64).max
_COLUMNS_PER_CHUNK = 4096


@dataclass(frozen=True)
class Banding:
    """LSH banding for a sketch of size ``bands * rows``. Two sets are candidates if all rows of any band match."""

    bands: int
    rows: int

    @staticmethod
    def for_similarity(threshold: float, false_negative_rate: float) -> "Banding":
        """Choose a banding that meets the target false negative rate at the similarity threshold.

        Bands are sized so that a pair at the threshold matches each with a probability of about 1/3.
        """
        if threshold == 1:
            return Banding(1, 16)
        rows = min(max(round(math.log(1 / 3, threshold)), 1), 16)
        return Banding(
            math.ceil(math.log(false_negative_rate, 1 - threshold**rows)), rows
        )

    def keys(self, offsets: np.ndarray, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per set and band."""
        num_bins = self.bands * self.rows
        bin_hashes = mix64(
            compute_sketches(offsets, shingles, num_bins)
            + mix64(np.arange(num_bins, dtype=np.uint64))
        )
        return bin_hashes.reshape(-1, self.bands, self.rows).sum(axis=2).view(np.int64)


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and sorted 64-bit hashes of each text's distinct ``width``-word shingles.

    A non-blank text with fewer than ``width`` words yields a single shingle.
    """
    words = split_words(texts, _WORD_BYTE_MAP)
    lengths = np.diff(words.bounds)
    # Zero-pad each text so that no shingle crosses into the next text.
    padded_offsets = lengths_to_offsets(lengths + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = words.hashes()
    ngram_hashes = padded[:-width]
    for shift in range(1, width):
        ngram_hashes = (ngram_hashes ^ (ngram_hashes >> 29)) * _GOLDEN_RATIO + padded[
            shift : shift - width
        ]

    counts = np.maximum(lengths - width + 1, lengths > 0)
    offsets = lengths_to_offsets(counts)
    shingles = ngram_hashes[concat_ranges(padded_offsets[:-1], counts)]
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    distinct_mask = run_start_mask(shingles)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return lengths_to_offsets(distinct_mask)[offsets], shingles[distinct_mask]


def compute_sketches(
    offsets: np.ndarray, shingles: np.ndarray, num_bins: int
) -> np.ndarray:
    """Compute one sketch per set. Two sets match in each bin with probability equal to their Jaccard similarity.

    Each round hashes all elements into the bins, and a bin keeps the minimum hash from the first round that hits it.
    After ``num_bins`` rounds, each further round targets a single bin, so all bins are filled within ``2 * num_bins``
    rounds. A set stops early once its bins are full, which takes one round for a large set. The fraction of matching
    bins satisfies the same Chernoff bounds as independent MinHashes.
    """
    bins = np.full((len(offsets) - 1, num_bins), _EMPTY_BIN, np.uint64)
    set_ids = owners(offsets)
    unfilled = np.diff(offsets) > 0
    for round_idx in range(2 * num_bins):
        if not len(shingles):
            break
        hashes = mix64(shingles + (round_idx + 1) * _GOLDEN_RATIO % 2**64)
        bin_ids = (
            (((hashes >> 40) * num_bins) >> 24).view(np.int64)
            if round_idx < num_bins
            else round_idx - num_bins
        )
        np.minimum.at(
            bins.reshape(-1),
            set_ids * num_bins + bin_ids,
            (hashes & (2**40 - 1)) | (round_idx << 40),
        )
        unfilled[unfilled] = (bins[unfilled] == _EMPTY_BIN).any(axis=1)
        is_active = unfilled[set_ids]
        set_ids = set_ids[is_active]
        shingles = shingles[is_active]
    return bins


def compute_intersection_sizes(
    offsets: np.ndarray, shingles: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact pairwise intersection sizes between the sets selected by the ``left`` and ``right`` masks."""
    set_ids = owners(offsets)
    shingle_ids = pa.array(shingles).dictionary_encode().indices.to_numpy()
    is_shared = (np.bincount(shingle_ids) > 1) & (
        np.bincount(shingle_ids, left[set_ids])
        * np.bincount(shingle_ids, right[set_ids])
        > 0
    )
    keep_mask = is_shared[shingle_ids]
    set_ids = set_ids[keep_mask]
    column_ids = lengths_to_offsets(is_shared)[shingle_ids[keep_mask]]
    sizes = np.zeros((left.sum(), right.sum()), np.int64)
    num_columns = int(is_shared.sum())
    for chunk_start in range(0, num_columns, _COLUMNS_PER_CHUNK):
        membership = np.zeros(
            (len(left), min(_COLUMNS_PER_CHUNK, num_columns - chunk_start)), np.float32
        )
        in_chunk = (chunk_start <= column_ids) & (
            column_ids < chunk_start + _COLUMNS_PER_CHUNK
        )
        membership[set_ids[in_chunk], column_ids[in_chunk] - chunk_start] = 1
        sizes += (membership[left] @ membership[right].T).astype(np.int64)
    return sizes
