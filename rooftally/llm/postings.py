"""Positional inverted index segments and phrase search."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rooftally.llm.arrays import (
    lengths_to_offsets,
    owners,
    chunk_by_size,
    concat_ranges,
    run_start_mask,
)
from rooftally.llm.words import NOT_ALPHANUMERIC, build_byte_map, split_words

_TERM_BYTE_MAP = build_byte_map(NOT_ALPHANUMERIC, lower=True)
_CANDIDATES_PER_CHUNK = 1 << 20
_POSITION_MASK = 0xFFFFFFFF


@dataclass(frozen=True)
class Phrases:
    """Query phrases. Row i of ``words`` is a phrase from item ``items[i]``, as ``terms`` indices padded with -1."""

    terms: pa.Array
    words: np.ndarray
    items: np.ndarray

    @staticmethod
    def windows_of(texts: pa.Array, window: int) -> "Phrases":
        """Extract every n-gram of ``window`` words. A shorter text with at least one word becomes a single phrase."""
        words = split_words(texts, _TERM_BYTE_MAP)
        encoded = words.strings().dictionary_encode()
        lengths = np.diff(words.bounds)
        ngram_counts = np.maximum(lengths - window + 1, lengths > 0)
        item_idx = owners(lengths_to_offsets(ngram_counts))
        positions = concat_ranges(words.bounds[:-1], ngram_counts)[:, None] + np.arange(
            window
        )
        term_ids = np.append(encoded.indices.to_numpy(), np.int32(-1))
        return Phrases(
            encoded.dictionary,
            term_ids[
                np.where(positions < words.bounds[item_idx + 1, None], positions, -1)
            ],
            item_idx,
        )


@dataclass(frozen=True)
class Segment:
    """Posting lists for a batch of documents, with word positions numbered consecutively across the batch.

    ``positions`` concatenates the sorted posting lists in term order; ``terms[i]`` has ``counts[i]`` entries.
    """

    lengths: np.ndarray
    terms: pa.Array
    counts: np.ndarray
    positions: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> "Segment":
        """Build an index segment from the texts."""
        words = split_words(texts, _TERM_BYTE_MAP)
        encoded = words.strings().dictionary_encode()
        term_ids = encoded.indices.to_numpy().astype(np.int64)
        positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype("<u4")
        return Segment(
            np.diff(words.bounds), encoded.dictionary, np.bincount(term_ids), positions
        )

    def search(self, phrases: Phrases, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield ``(doc_idx, item_idx, start, end)`` arrays for all phrase matches.

        A phrase matches where its words appear in order with a total of at most ``slop`` other words between them.
        """
        unknown_id = len(self.terms)
        term_id_map = (
            pc.index_in(phrases.terms, self.terms)
            .fill_null(unknown_id)
            .to_numpy()
            .astype(np.int64)
        )
        term_ids = np.append(term_id_map, -1)[phrases.words]
        candidate_phrases = np.flatnonzero((term_ids != unknown_id).all(axis=1))
        if not len(candidate_phrases):
            return
        term_ids = term_ids[candidate_phrases]
        term_counts = np.where(
            term_ids < 0, np.iinfo(np.int32).max, self.counts[term_ids]
        )
        posting_offsets = lengths_to_offsets(self.counts)
        doc_offsets = lengths_to_offsets(self.lengths)
        postings = np.append(
            owners(posting_offsets) << 32 | self.positions, np.iinfo(np.int64).max
        )

        for chunk in chunk_by_size(
            term_counts.min(axis=1).astype(np.int64) * (slop + 1), _CANDIDATES_PER_CHUNK
        ):
            phrase_idx, start = _intersect_postings(
                postings,
                posting_offsets,
                term_ids[chunk],
                np.argsort(term_counts[chunk], axis=1),
                slop,
            )
            end, in_order = _find_match_ends(
                postings, term_ids[chunk], phrase_idx, start, slop
            )
            doc_idx = np.searchsorted(doc_offsets, start, "right") - 1
            is_match = in_order & (end <= doc_offsets[doc_idx + 1])
            item_idx = phrases.items[candidate_phrases[chunk][phrase_idx[is_match]]]
            doc_start = doc_offsets[doc_idx[is_match]]
            yield doc_idx[is_match], item_idx, start[is_match] - doc_start, end[
                is_match
            ] - doc_start


def _next_position(
    postings: np.ndarray, term_id: np.ndarray, min_position: np.ndarray
) -> np.ndarray:
    """Return each term's first position at or after ``min_position``, or a value above all valid positions if none."""
    return postings[np.searchsorted(postings, (term_id << 32) + min_position)] - (
        term_id << 32
    )


def _intersect_postings(
    postings: np.ndarray,
    posting_offsets: np.ndarray,
    term_ids: np.ndarray,
    rarest_first: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(phrase_idx, start)`` candidates by intersecting posting lists shifted back by each word's offset."""
    anchor_offset = rarest_first[:, 0]
    rarest_term = term_ids[np.arange(len(term_ids)), anchor_offset]
    posting_counts = posting_offsets[rarest_term + 1] - posting_offsets[rarest_term]
    phrase_idx = owners(lengths_to_offsets(posting_counts))
    max_start = (
        postings[concat_ranges(posting_offsets[rarest_term], posting_counts)]
        & _POSITION_MASK
    ) - anchor_offset[phrase_idx]
    starts = max_start[:, None] - np.arange(slop + 1)
    candidates = np.sort(((phrase_idx[:, None] << 32) + starts)[starts >= 0])
    candidates = candidates[run_start_mask(candidates)]
    phrase_idx = candidates >> 32
    start = candidates & _POSITION_MASK
    for word_offsets in rarest_first.T[1:]:
        offset = word_offsets[phrase_idx]
        term_id = term_ids[phrase_idx, offset]
        within_slop = (term_id < 0) | (
            _next_position(postings, term_id, start + offset) <= start + offset + slop
        )
        phrase_idx = phrase_idx[within_slop]
        start = start[within_slop]
    return phrase_idx, start


def _find_match_ends(
    postings: np.ndarray,
    term_ids: np.ndarray,
    phrase_idx: np.ndarray,
    start: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the end of the shortest match from each start, and a mask of the starts that match within ``slop``."""
    end = start
    phrase_lengths = (term_ids >= 0).sum(axis=1)
    for column in term_ids.T:
        term_id = column[phrase_idx]
        end = np.where(
            term_id < 0,
            end,
            np.minimum(_next_position(postings, term_id, end), _POSITION_MASK - 1) + 1,
        )
    first_term_matches = (
        _next_position(postings, term_ids[phrase_idx, 0], start) == start
    )
    return end, first_term_matches & (end - start <= phrase_lengths[phrase_idx] + slop)
