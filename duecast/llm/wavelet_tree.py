"""An entropy-compressed wavelet tree with vectorised rank queries."""

from typing import NamedTuple

import numpy as np

from duecast.llm.words import counts_to_offsets


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._before = counts_to_offsets(np.bitwise_count(self._words)).astype(np.int32)
        self.nbytes = self._words.nbytes + self._before.nbytes

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        low_mask = ~(-1 << (positions & 63))
        return self._before[word_idx] + np.bitwise_count(
            self._words[word_idx] & low_mask.view(np.uint64)
        )


class _Level(NamedTuple):
    """All nodes at one depth, concatenated. Positions are offsets into the sorted sequence."""

    first_symbol: int
    first_place: int
    first_node: int
    shift: int
    bits: RankBitVector
    ones_before_node: np.ndarray
    right_child_place: np.ndarray

    def descend(self, codes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        node = (codes >> self.shift + 1) - self.first_node
        ones = (
            self.bits.ones_before(positions - self.first_place)
            - self.ones_before_node[node]
        )
        return np.where(
            codes >> self.shift & 1,
            self.right_child_place[node] + ones,
            positions - ones,
        )


class WaveletTree:
    """A sequence of small integers, stored only as the bits of their Shannon codes.

    If symbols are numbered in descending order of frequency, the average code length is within one
    bit of the entropy, and frequent symbols are also the fastest to query.
    """

    def __init__(self, sequence: np.ndarray):
        counts = np.bincount(sequence)
        weights = np.maximum(counts, 1)
        depths = np.ceil(np.log2(weights.sum() / weights)).astype(np.int64)
        depths = np.maximum.accumulate(np.maximum(depths, 1))
        height = int(depths[-1])
        starts = counts_to_offsets(counts)
        codes = self._codes = counts_to_offsets(1 << height - depths)[:-1]
        self._levels: list[_Level] = []

        permuted_codes = codes[sequence]
        for depth in range(height):
            first_symbol, shift = (
                np.searchsorted(depths, depth, "right"),
                height - 1 - depth,
            )
            active_codes = permuted_codes[starts[first_symbol] :].copy()
            bits = RankBitVector((active_codes >> shift & 1).astype(bool))
            nodes = np.arange(
                codes[first_symbol] >> shift + 1, (codes[-1] >> shift + 1) + 1
            )
            left, right = (
                starts[np.searchsorted(codes, 2 * nodes + bit << shift)]
                for bit in (0, 1)
            )
            node_directory = bits.ones_before(
                left - starts[first_symbol]
            ), right.astype(np.int32)
            level = _Level(
                first_symbol,
                starts[first_symbol],
                nodes[0],
                shift,
                bits,
                *node_directory
            )
            permuted_codes[
                level.descend(
                    active_codes, np.arange(starts[first_symbol], len(sequence))
                )
            ] = active_codes
            self._levels.append(level)

    @property
    def n_symbols(self) -> int:
        return len(self._codes)

    @property
    def bit_bytes(self) -> int:
        """The size in bytes of the bit vectors, the only part that grows with sequence length."""
        return sum(level.bits.nbytes for level in self._levels)

    def sorted_places(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the total count of smaller symbols plus the symbol's rank at each position (LF mapping).

        `positions` has one column per symbol and any number of rows.
        """
        order = np.argsort(symbols)
        symbols = symbols[order]
        mapped = positions[:, order]
        codes = self._codes[symbols]
        for level in self._levels:
            first_active = np.searchsorted(symbols, level.first_symbol)
            mapped[:, first_active:] = level.descend(
                codes[first_active:], mapped[:, first_active:]
            )
        result = np.empty_like(mapped)
        result[:, order] = mapped
        return result
