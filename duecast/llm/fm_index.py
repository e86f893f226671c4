"""An FM-index over one shard's texts, with matching statistics computed by backward search.

The index stores the Burrows-Wheeler transform in a wavelet tree and the longest common prefix (LCP)
array in a range-minimum segment tree; neither the texts nor their suffix array stay in memory. The
search follows Ohlebusch, Gog and Kuegel, "Computing Matching Statistics and Maximal Exact Matches
on Compressed Full-Text Indexes", 2010, vectorised across all queries.
"""

import numpy as np

from duecast.llm.wavelet_tree import WaveletTree


class FMIndex:
    """An index of the texts `symbols[offsets[i] : offsets[i + 1]]`. Symbol IDs start at 1."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        sequence = np.insert(symbols.astype(np.int64), offsets[1:], 0)
        suffix_array, lcp = _build_suffix_array(sequence)
        self._size = len(sequence)
        self._transform = WaveletTree(sequence[suffix_array - 1])

        self._leaves = 1 << self._size.bit_length()
        self._minima = np.zeros(
            2 * self._leaves, np.min_scalar_type(lcp.max(initial=0))
        )
        self._minima[self._leaves + 1 : self._leaves + self._size] = lcp
        for width in (self._leaves >> n for n in range(1, self._leaves.bit_length())):
            children = self._minima[2 * width : 4 * width]
            self._minima[width : 2 * width] = np.minimum(children[0::2], children[1::2])

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, min_counts: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of the query texts.

        A match for query `i` must occur at least `min_counts[i]` times in the index. Each query is
        scanned right to left. If extending a match leaves too few occurrences, the match is
        shortened to its parent LCP interval.
        """
        match_lengths = np.zeros(len(symbols), np.int64)
        in_alphabet = symbols < self._transform.n_symbols
        query_ids = np.flatnonzero(np.diff(offsets))
        position = offsets[query_ids + 1] - 1
        length = np.zeros(len(query_ids), np.int64)
        interval = np.tile([[0], [self._size]], len(query_ids))
        while len(query_ids):
            next_interval = self._transform.sorted_places(
                symbols[position] * in_alphabet[position], interval
            )
            can_extend = in_alphabet[position] & (
                next_interval[1] - next_interval[0] >= min_counts[query_ids]
            )
            must_shorten = ~can_extend & (length > 0)
            interval = np.where(can_extend, next_interval, interval)
            length = length + can_extend
            interval[:, must_shorten], length[must_shorten] = self._enclosing(
                interval[:, must_shorten]
            )
            match_lengths[position] = length
            position = position - ~must_shorten
            is_active = position >= offsets[query_ids]
            query_ids = query_ids[is_active]
            position = position[is_active]
            length = length[is_active]
            interval = interval[:, is_active]
        return match_lengths

    def _enclosing(self, interval: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent LCP interval and the length of the prefix its suffixes share."""
        length = self._minima[self._leaves + interval].max(axis=0)
        parent_interval = np.tile([[0], [self._size]], len(length))
        is_non_root = length > 0
        for side, step in enumerate((-1, 1)):
            parent_interval[side, is_non_root] = self._next_below(
                interval[side, is_non_root], length[is_non_root], step
            )
        return parent_interval, length

    def _next_below(
        self, positions: np.ndarray, thresholds: np.ndarray, step: int
    ) -> np.ndarray:
        """From each position, find the first in direction `step` with LCP below its threshold."""
        node = self._leaves + positions
        near_child = int(step < 0)
        ascending = np.arange(len(node))
        while len(
            ascending := ascending[
                self._minima[node[ascending]] >= thresholds[ascending]
            ]
        ):
            neighbour = node[ascending] + step
            node[ascending] = neighbour >> (neighbour % 2 == near_child)
        descending = np.arange(len(node))
        while len(descending := descending[node[descending] < self._leaves]):
            child = 2 * node[descending] + near_child
            node[descending] = child + step * (
                self._minima[child] >= thresholds[descending]
            )
        return node - self._leaves


def _build_suffix_array(sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix and LCP arrays by prefix doubling. Each 0 is a distinct separator."""
    separator_counts = np.cumsum(sequence == 0)
    rank = np.unique(
        np.where(sequence == 0, separator_counts, separator_counts[-1] + sequence),
        return_inverse=True,
    )[1]
    rank_levels = []
    while rank.max() + 1 < len(sequence):
        shifted_rank = np.roll(rank, -(1 << len(rank_levels)))
        rank_levels.append(rank.astype(np.int32))
        rank = np.unique(rank * len(sequence) + shifted_rank, return_inverse=True)[1]
    suffix_array = np.empty_like(rank)
    suffix_array[rank] = np.arange(len(rank))

    lcp = np.zeros(len(sequence) - 1, np.int64)
    for level, ranks in reversed(list(enumerate(rank_levels))):
        lcp += (ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, lcp
