"""An adaptive context-mixing range coder for blocks of token ids.

A block is split into lanes of consecutive ids. Each lane has its own range coder, and all lanes advance together in
one vectorised NumPy step. The lanes share one model, which is reset for each block and updated after every step.

Block layout (little-endian)::

    magic "CMR1" | CRC-32 of the rest | id count | CRC-32 of the ids | alphabet byte length     5 x 4 bytes
    alphabet: the block's distinct ids, delta-encoded, 4 bytes each, deflated
    word count per lane, 2 bytes each
    encoded words of all lanes, 4 bytes each
"""

import struct
import zlib

import numpy as np
import pyarrow as pa

from rooftally.llm.arrays import lengths_to_offsets, concat_ranges

_MAGIC = b"CMR1"
_IDS_PER_LANE = 512
_WEIGHT_BITS = 10
_ORDER_2_BITS = 17
_MAX_SYMBOLS = 1 << 20
_RESCALE_STEPS = 64
_WORD = 1 << 32


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


class _MixtureModel:
    """Model each lane's next-symbol distribution as a weighted mixture of three sources.

    Sources 0 and 1 each predict a single symbol, from the order-2 and order-1 context respectively. Source 2 is the
    order-0 frequency table. The weights are selected by a state that encodes the predictions' confidence and whether
    they agree, and reflect how often each source has supplied the symbol in that state. All arithmetic is
    integer-only, so encoded blocks are portable across machines.
    """

    def __init__(self, alphabet_size: int, num_lanes: int) -> None:
        self.symbols = alphabet_size
        self.frequency_bits = max(16, (alphabet_size - 1).bit_length() + 2)
        self.total_bits = self.frequency_bits + _WEIGHT_BITS
        self.predictions = np.zeros(alphabet_size + (1 << _ORDER_2_BITS), np.int32)
        self.contexts = np.zeros((2, num_lanes), np.int64)
        self.previous = np.zeros(num_lanes, np.uint32)
        self.symbol_counts = np.ones(alphabet_size, np.int64)
        self.source_counts = np.ones((32, 3), np.int64)
        self.unscaled: list[tuple[np.ndarray, np.ndarray]] = []
        self.steps = 0
        self._rescale()
        self._predict()

    def choice_for(self, symbol: np.ndarray) -> np.ndarray:
        """Return the highest-order source that can encode the symbol, as an index into the flattened weight table."""
        missed = (self.guesses != symbol).view(np.uint8)
        return self.state + (missed[0] + (missed[0] & missed[1]))

    def symbol_at(self, point: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol and source choice whose interval contains ``point``."""
        past_first = point >= self.floors.take(self.state + 1)
        past_second = point >= self.floors.take(self.state + 2)
        choice = self.state + (past_first.view(np.uint8) + past_second.view(np.uint8))
        if self.symbol_of_slot is None:
            self.symbol_of_slot = np.repeat(
                np.arange(self.symbols, dtype=np.int32), self.widths[1:].view(np.int64)
            )
        slot = (point - self.floors.take(choice)) // self.weights.take(choice)
        predicted = np.where(past_first, self.guesses[1], self.guesses[0])
        return (
            np.where(
                past_second,
                self.symbol_of_slot.take(slot.view(np.int64), mode="clip"),
                predicted,
            ),
            choice,
        )

    def interval(
        self, symbol: np.ndarray, choice: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of the symbol's coding interval, out of ``2 ** total_bits``."""
        row = ((symbol + 1) * (choice - self.state >> 1)).astype(np.intp)
        choice = choice.astype(np.intp)
        weight = self.weights.take(choice)
        return self.floors.take(choice) + weight * self.starts.take(
            row
        ), weight * self.widths.take(row)

    def learn(self, symbol: np.ndarray, choice: np.ndarray) -> None:
        """Update all three sources and the mixture weights, then advance to the next step."""
        # Confidence is a saturating counter (0 to 3): a hit increments it and a miss decrements it.
        # Predictions with zero confidence are replaced.
        hit = self.guesses == symbol
        is_confident = self.trust > 0
        delta = (hit & (self.trust < 3)).view(np.int8) - (is_confident & ~hit).view(
            np.int8
        )
        updated_entries = (
            self.entries + delta + ~is_confident * (symbol - self.guesses << 2)
        )
        # When lanes share a context, the last lane's entry overwrites the others.
        self.predictions[self.contexts.ravel()] = updated_entries.ravel()
        self.contexts[0] = (
            self.previous * self.symbols + symbol.view(np.uint32)
        ) * 0x9E3779B1 >> 32 - _ORDER_2_BITS
        self.contexts[1] = symbol + (1 << _ORDER_2_BITS)
        self.previous = symbol.view(np.uint32)
        self.unscaled.append((symbol, choice))
        self.steps += 1
        if self.steps.bit_count() == 1 or self.steps % _RESCALE_STEPS == 0:
            symbols, choices = map(np.concatenate, zip(*self.unscaled))
            self.symbol_counts += 4 * np.bincount(symbols, minlength=self.symbols)
            self.source_counts += (
                np.bincount(choices, minlength=96).reshape(32, 3)
                - self.source_counts // 2
            )
            self.unscaled.clear()
            self._rescale()
        self._predict()

    def _predict(self) -> None:
        self.entries = self.predictions.take(self.contexts)
        self.guesses, self.trust = self.entries >> 2, self.entries.astype(np.uint8) & 3
        self.state = (
            24 * self.trust[0]
            + 6 * self.trust[1]
            + 3 * (self.guesses[0] == self.guesses[1]).view(np.uint8)
        )

    def _rescale(self) -> None:
        weights = _quantize_counts(self.source_counts, 1 << _WEIGHT_BITS)
        self.weights = weights.ravel().astype(np.uint64)
        self.floors = (
            (weights.cumsum(axis=1) - weights << self.frequency_bits)
            .ravel()
            .astype(np.uint64)
        )
        # Row 0 represents a predicted symbol, which occupies its source's entire interval.
        frequencies = _quantize_counts(self.symbol_counts, 1 << self.frequency_bits)
        self.widths = np.append(1 << self.frequency_bits, frequencies).astype(np.uint64)
        self.starts = np.append(0, lengths_to_offsets(frequencies)[:-1]).astype(
            np.uint64
        )
        self.symbol_of_slot = None


def _quantize_counts(counts: np.ndarray, total: int) -> np.ndarray:
    """Scale the counts to positive integers that sum to at most ``total`` along the last axis."""
    return 1 + counts * (total - counts.shape[-1]) // counts.sum(axis=-1, keepdims=True)


def _block_shape(num_ids: int) -> tuple[int, int]:
    """Return the number of lanes and steps for a block of ``num_ids`` ids."""
    num_lanes = max(-(-num_ids // _IDS_PER_LANE), 1)
    return num_lanes, -(-num_ids // num_lanes)


def compress(ids: np.ndarray) -> bytes:
    """Compress unsigned 32-bit ids into a self-contained block. Supports up to 2 ** 20 distinct ids."""
    ids = np.ascontiguousarray(ids, "<u4")
    dict_encoded = pa.array(ids).dictionary_encode()
    alphabet, ranks = np.unique(dict_encoded.dictionary.to_numpy(), return_inverse=True)
    if len(alphabet) > _MAX_SYMBOLS:
        raise ValueError(
            f"a block can hold {_MAX_SYMBOLS} distinct ids, not {len(alphabet)}"
        )
    symbols = np.zeros(_block_shape(len(ids)), np.int32)
    symbols.reshape(-1)[: len(ids)] = ranks.astype(np.int32)[
        dict_encoded.indices.to_numpy()
    ]
    lane_sizes, words = _encode(np.ascontiguousarray(symbols.T), max(len(alphabet), 1))

    alphabet_bytes = zlib.compress(np.diff(alphabet, prepend=0).astype("<u4").tobytes())
    header = struct.pack("<3I", len(ids), zlib.crc32(ids), len(alphabet_bytes))
    body = b"".join(
        [
            header,
            alphabet_bytes,
            lane_sizes.astype("<u2").tobytes(),
            words.astype("<u4").tobytes(),
        ]
    )
    return _MAGIC + struct.pack("<I", zlib.crc32(body)) + body


def decompress(block: bytes) -> np.ndarray:
    """Decompress a block into its ids. Raises :class:`CorruptBlockError` if either checksum does not match."""
    body = memoryview(block)[8:]
    if len(body) < 12 or block[:8] != _MAGIC + struct.pack("<I", zlib.crc32(body)):
        raise CorruptBlockError("the block's bytes do not match their checksum")
    num_ids, checksum, alphabet_nbytes = struct.unpack_from("<3I", body)
    alphabet = np.cumsum(
        np.frombuffer(zlib.decompress(body[12 : 12 + alphabet_nbytes]), "<u4")
    ).astype("<u4")
    num_lanes, num_steps = _block_shape(num_ids)
    lane_sizes = np.frombuffer(body, "<u2", num_lanes, 12 + alphabet_nbytes)
    words = np.frombuffer(
        body, "<u4", offset=12 + alphabet_nbytes + lane_sizes.nbytes
    ).astype(np.uint64)
    ids = alphabet[
        _decode(lane_sizes, words, num_steps, max(len(alphabet), 1)).T.reshape(-1)[
            :num_ids
        ]
    ]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return ids


def _encode(symbols: np.ndarray, alphabet_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode one column of symbols per lane. Return the word count per lane and the concatenated words."""
    num_steps, num_lanes = symbols.shape
    model = _MixtureModel(alphabet_size, num_lanes)
    low = np.zeros(num_lanes, np.uint64)
    span = np.full(num_lanes, 2**64 - 1, np.uint64)
    lane_starts = np.arange(num_lanes) * (num_steps + 2)
    out = np.zeros(num_lanes * (num_steps + 2), np.uint64)
    cursor = lane_starts.copy()
    for symbol in symbols:
        choice = model.choice_for(symbol)
        start, width = model.interval(symbol, choice)
        unit = span >> model.total_bits
        new_low = low + unit * start
        out[cursor[np.flatnonzero(new_low < low)] - 1] += 1
        low, span = new_low, unit * width
        renorm_lanes = np.flatnonzero(span < _WORD)
        out[cursor[renorm_lanes]] = low[renorm_lanes] >> 32
        cursor[renorm_lanes] += 1
        low[renorm_lanes] <<= 32
        span[renorm_lanes] <<= 32
        model.learn(symbol, choice)
    out[cursor], out[cursor + 1] = low >> 32, low % _WORD
    lane_sizes = cursor + 2 - lane_starts
    words = out[concat_ranges(lane_starts, lane_sizes)]
    while len(overflowed := np.flatnonzero(words >= _WORD)):
        words[overflowed] -= _WORD
        words[overflowed - 1] += 1
    return lane_sizes, words


def _decode(
    lane_sizes: np.ndarray, words: np.ndarray, num_steps: int, alphabet_size: int
) -> np.ndarray:
    model = _MixtureModel(alphabet_size, len(lane_sizes))
    cursor = lengths_to_offsets(lane_sizes)[:-1] + 2
    offset = words[cursor - 2] << 32 | words[cursor - 1]
    span = np.full(len(lane_sizes), 2**64 - 1, np.uint64)
    symbols = np.empty((num_steps, len(lane_sizes)), np.int32)
    for step in range(num_steps):
        unit = span >> model.total_bits
        symbols[step], choice = model.symbol_at(offset // unit)
        start, width = model.interval(symbols[step], choice)
        offset, span = offset - unit * start, unit * width
        renorm_lanes = np.flatnonzero(span < _WORD)
        offset[renorm_lanes] = offset[renorm_lanes] << 32 | words[cursor[renorm_lanes]]
        cursor[renorm_lanes] += 1
        span[renorm_lanes] <<= 32
        model.learn(symbols[step], choice)
    return symbols
