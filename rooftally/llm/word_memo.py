"""Cache expensive per-word results so that each worker computes them roughly once per distinct word."""

from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from rooftally.llm.arrays import lengths_to_offsets, concat_ranges, mix64
from rooftally.llm.words import Words

# Variable-length numeric lists stored as (lengths, flattened values).
RaggedArray = tuple[np.ndarray, np.ndarray]

_ENTRY_DTYPE = np.dtype(
    [("low", np.uint64), ("high", np.uint64), ("start", np.int32), ("length", np.int32)]
)

_T = TypeVar("_T")


def get_or_build_per_worker(broadcast: Broadcast, build: Callable[[dict], _T]) -> _T:
    """Return ``build(broadcast.value)``, cached in the worker's copy of the dictionary for reuse across tasks."""
    if "built" not in broadcast.value:
        broadcast.value["built"] = build(broadcast.value)
    return broadcast.value["built"]


class WordCache:
    """A fixed-size, direct-mapped cache of one numeric list per word. Caching never changes a result.

    A slot collision evicts the previous entry. The cache is cleared once it holds more than ``max_values`` values.
    """

    def __init__(
        self, dtype: type, slot_bits: int = 21, max_values: int = 1 << 23
    ) -> None:
        self._slot_bits = slot_bits
        self._max_values = max_values
        self._entries = np.zeros(1 << slot_bits, _ENTRY_DTYPE)
        self._values = np.empty(max_values, dtype)
        self._used = 0
        self._depth = 0

    def lookup(
        self, words: Words, compute: Callable[[pa.Array], RaggedArray]
    ) -> RaggedArray:
        """Return each word's values. ``compute`` receives the distinct cache misses and may perform nested lookups."""
        if self._used > self._max_values and not self._depth:
            self._entries[:], self._used = 0, 0
        low, high = words.keys()
        slots = (mix64(low + 31 * high) >> 64 - self._slot_bits).view(np.int64)
        entries = self._entries.take(slots)
        misses = np.flatnonzero((entries["low"] != low) | (entries["high"] != high))
        if len(misses):
            uncached_words = words.strings(misses).dictionary_encode()
            self._depth += 1
            lengths, values = compute(uncached_words.dictionary)
            self._depth -= 1
            word_ids = uncached_words.indices.to_numpy()
            starts = self._append(values) + lengths_to_offsets(lengths)
            new_entries = np.rec.fromarrays(
                [low[misses], high[misses], starts[word_ids], lengths[word_ids]],
                _ENTRY_DTYPE,
            )
            entries.put(misses, new_entries)
            self._entries.put(slots[misses], new_entries)
        lengths = entries["length"].astype(np.int64)
        return lengths, self._values.take(concat_ranges(entries["start"], lengths))

    def _append(self, values: np.ndarray) -> int:
        start, self._used = self._used, self._used + len(values)
        if self._used > len(self._values):
            self._values = np.resize(self._values, self._used)
        self._values[start : self._used] = values
        return start
