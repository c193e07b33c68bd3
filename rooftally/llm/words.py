"""Split Arrow text columns into words without allocating a Python object per word.

Separators are ASCII characters, so splitting operates directly on UTF-8 bytes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from rooftally.llm.arrays import lengths_to_offsets, concat_ranges, mix64

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_EIGHT_SPACES = int.from_bytes(b" " * 8, "little")


def build_byte_map(separators: bytes, lower: bool) -> bytes:
    """Build a translation table for :func:`split_words` that maps separators to spaces and optionally lowercases A-Z."""
    byte_map = bytes.maketrans(separators, b" " * len(separators))
    return byte_map.lower() if lower else byte_map


@dataclass(frozen=True)
class Words:
    """Words from a batch of texts: word i is ``data[starts[i]:ends[i]]``, and ``bounds`` holds word offsets per text.

    ``original`` holds the texts, each followed by a space, and ``data`` is the same buffer with the byte map applied.
    """

    original: bytes
    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def strings(self, indices: np.ndarray | None = None) -> pa.StringArray:
        """Return the words at ``indices``, or all words by default."""
        if indices is None:
            lengths = self.ends - self.starts
            word_bytes = self.data.translate(None, b" ")
        else:
            lengths = self.ends[indices] - self.starts[indices]
            word_bytes = np.frombuffer(self.data, np.uint8)[
                concat_ranges(self.starts[indices], lengths)
            ]
        offsets = lengths_to_offsets(lengths).astype(np.int32)
        return pa.StringArray.from_buffers(
            len(lengths), pa.py_buffer(offsets), pa.py_buffer(word_bytes)
        )

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a ``(low, high)`` key per word: its packed bytes if it has at most 16, otherwise its 128-bit hash.

        Bytes are XORed with the space character, which no word contains, so zero bytes can only be padding.
        """
        uint64_windows = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts
        low = (uint64_windows[self.starts] ^ _EIGHT_SPACES) & _LOW_BYTE_MASKS.take(
            lengths, mode="clip"
        )
        high = np.zeros_like(low)
        long_indices = np.flatnonzero(lengths > 8)
        tail_lengths = lengths[long_indices] - 8
        high[long_indices] = (
            uint64_windows[self.starts[long_indices] + 8] ^ _EIGHT_SPACES
        ) & _LOW_BYTE_MASKS.take(tail_lengths, mode="clip")
        hashed_indices = long_indices[tail_lengths > 8]
        spans = zip(
            self.starts[hashed_indices].tolist(), self.ends[hashed_indices].tolist()
        )
        digests = b"".join(
            xxh3_128_digest(self.data[start:end]) for start, end in spans
        )
        low[hashed_indices], high[hashed_indices] = (
            np.frombuffer(digests, "<u8").reshape(-1, 2).T
        )
        return low, high

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        low, high = self.keys()
        return mix64(low + mix64(high))


def split_words(texts: pa.Array, byte_map: bytes) -> Words:
    """Split texts into words using a table from :func:`build_byte_map`. Null texts produce no words."""
    padded_texts = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " "
    )
    offsets = lengths_to_offsets(pc.binary_length(padded_texts).to_numpy())
    original = padded_texts.buffers()[2].to_pybytes()[: offsets[-1]]
    data = original.translate(byte_map)
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != _SPACE, prepend=False)
    )
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return Words(original, data, starts, ends, np.searchsorted(starts, offsets))
