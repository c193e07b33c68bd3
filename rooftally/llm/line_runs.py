"""Hashes of runs of consecutive lines, used as join keys to find earlier documents containing the same block."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from rooftally.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    owners,
    chunk_by_size,
    concat_ranges,
    mix64,
)
from rooftally.llm.batches import Batches
from rooftally.llm.documents import KEY_COLUMNS, KEY_SCHEMA

RUN_SCHEMA = f"{KEY_SCHEMA}, run long, is_block boolean"

_RUNS_PER_CHUNK = 1 << 16


def hash_runs(min_block_chars: int, outlines: Batches) -> Batches:
    """Hash each run from :func:`_iter_minimal_spans`. ``is_block`` marks runs with at least ``needed`` characters."""
    for batch in outlines:
        (doc_offsets, hashes), (_, line_lengths) = from_list_array(
            batch["hashes"]
        ), from_list_array(batch["chars"])
        doc_idx = owners(doc_offsets)
        char_offsets = lengths_to_offsets(line_lengths)
        nonblank_idx = np.flatnonzero(line_lengths)
        # Run-length encode blank lines so that long stretches of them add no hashing cost.
        packed = np.column_stack(
            [hashes[nonblank_idx], np.diff(nonblank_idx, append=0)]
        ).tobytes()
        for starts, stops in _iter_minimal_spans(
            doc_offsets, line_lengths, max(min_block_chars, 1)
        ):
            first = np.searchsorted(nonblank_idx, starts)
            last = np.searchsorted(nonblank_idx, stops) - 1
            byte_ranges = zip((16 * first).tolist(), (16 * last + 8).tolist())
            content_hashes = np.fromiter(
                (xxh3_64_intdigest(packed[start:stop]) for start, stop in byte_ranges),
                np.uint64,
            )
            outer_blanks = (nonblank_idx[first] - starts) << 32 | (
                stops - 1 - nonblank_idx[last]
            )
            run_hashes = (content_hashes ^ mix64(outer_blanks.view(np.uint64))).view(
                np.int64
            )
            is_block = (
                char_offsets[stops] - char_offsets[starts]
                >= batch["needed"].to_numpy()[doc_idx[starts]]
            )
            keys = batch.select(KEY_COLUMNS).take(doc_idx[starts])
            yield keys.append_column("run", pa.array(run_hashes)).append_column(
                "is_block", pa.array(is_block)
            )


def _iter_minimal_spans(
    doc_offsets: np.ndarray, line_lengths: np.ndarray, min_chars: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(starts, stops)`` of the shortest runs of at least ``min_chars`` that start or end at each line.

    These cover every longer run. A shorter document may appear anywhere inside another, so runs below ``min_chars``
    with at most one blank end are also included. There are fewer than ``2 * min_chars`` of those per line.
    """
    doc_idx = owners(doc_offsets)
    char_offsets = lengths_to_offsets(line_lengths)
    nonblank_idx = np.flatnonzero(line_lengths)
    line_idx = np.arange(len(line_lengths))
    nonblank_before = lengths_to_offsets(line_lengths > 0)
    stop = np.searchsorted(char_offsets, char_offsets[:-1] + min_chars)
    start = np.searchsorted(char_offsets, char_offsets[1:] - min_chars, "right") - 1
    starts_span = stop <= doc_offsets[doc_idx + 1]
    ends_span = (start >= doc_offsets[doc_idx]) & (stop[start] != line_idx + 1)
    n_forward = (
        nonblank_before[np.minimum(stop - 1, doc_offsets[doc_idx + 1])]
        - nonblank_before[:-1]
    )
    n_backward = (
        nonblank_before[:-1]
        - nonblank_before[np.maximum(start + 1, doc_offsets[doc_idx])]
    ) * (line_lengths == 0)
    for chunk in chunk_by_size(n_forward + n_backward + 2, _RUNS_PER_CHUNK):
        first_lines = line_idx[chunk][starts_span[chunk]]
        last_lines = line_idx[chunk][ends_span[chunk]]
        short_stops = (
            nonblank_idx[concat_ranges(nonblank_before[chunk], n_forward[chunk])] + 1
        )
        short_starts = nonblank_idx[
            concat_ranges(nonblank_before[chunk] - n_backward[chunk], n_backward[chunk])
        ]
        yield (
            np.concatenate(
                [
                    first_lines,
                    start[last_lines],
                    np.repeat(line_idx[chunk], n_forward[chunk]),
                    short_starts,
                ]
            ),
            np.concatenate(
                [
                    stop[first_lines],
                    last_lines + 1,
                    short_stops,
                    np.repeat(line_idx[chunk] + 1, n_backward[chunk]),
                ]
            ),
        )
