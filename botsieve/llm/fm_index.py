"""FM-index: a compressed full-text index that each task builds over one shard of passages."""

import numpy as np

from botsieve.llm.tokens import lengths_to_offsets


class BitVector:
    """A packed bit vector with constant-time rank queries (set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words)).astype(
            np.int32
        )
        self.zeros = len(bits) - int(self._ones_before[-1])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_index = positions >> 6
        low_bits_mask = (
            np.uint64(1) << (positions & 63).astype(np.uint64)
        ) - np.uint64(1)
        return self._ones_before[word_index] + np.bitwise_count(
            self._words[word_index] & low_bits_mask
        )


class WaveletTree:
    """A wavelet tree with one bit vector per level and frequency-based code lengths.

    A symbol with probability p gets a code of ceil(-log2 p) bits, so the sequence takes less than
    its entropy plus one bit per symbol. The layout follows Claude, Navarro and Ordóñez, "The wavelet
    matrix" (2015): each level is stably partitioned with zeros before ones, and codes that end at
    a level sort last and are omitted from deeper levels.
    """

    def __init__(self, symbols: np.ndarray):
        counts = np.bincount(symbols)
        self._depths = np.ceil(np.log2(len(symbols) / counts)).clip(1).astype(np.int8)
        self._codes = np.zeros(len(counts), np.int64)
        self._levels = []
        prefixes = np.zeros(1, np.int64)
        for level in range(self._depths.max()):
            leaf_symbols = np.flatnonzero(self._depths == level + 1)
            prefixes = np.concatenate([prefixes, prefixes | (1 << level)])
            prefixes, self._codes[leaf_symbols] = np.split(
                prefixes, [len(prefixes) - len(leaf_symbols)]
            )
        codes = self._codes[symbols]
        for level in range(self._depths.max()):
            bits = (codes & (1 << level)) > 0
            self._levels.append(BitVector(bits))
            next_level_size = counts[self._depths > level + 1].sum()
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])[
                :next_level_size
            ]
        self._origins = self._descend(
            np.arange(len(counts)), np.zeros((1, len(counts)), int)
        )[0]

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbols[j]`` before ``positions[i, j]``."""
        return self._descend(symbols, positions) - self._origins[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        order = np.argsort(self._depths[symbols], kind="stable")
        depths = self._depths[symbols[order]]
        codes = self._codes[symbols[order]]
        offsets = positions.take(order, axis=1)
        for level, bits in enumerate(self._levels):
            first_active = np.searchsorted(depths, level, side="right")
            ones = bits.rank(offsets[:, first_active:])
            goes_right = codes[first_active:] & (1 << level)
            offsets[:, first_active:] = np.where(
                goes_right, bits.zeros + ones, offsets[:, first_active:] - ones
            )
        leaf_offsets = np.empty_like(offsets)
        leaf_offsets[:, order] = offsets
        return leaf_offsets


class FMIndex:
    """The Burrows-Wheeler transform of a set of passages in a wavelet tree, plus their suffix tree.

    ``text`` must contain every symbol from 1 to its maximum, with a 0 terminating each passage.
    """

    def __init__(self, text: np.ndarray):
        suffix_array, self._shared = _build_suffix_and_lcp_arrays(text)
        self._smaller = lengths_to_offsets(np.bincount(text))
        self._transform = WaveletTree(text[suffix_array - 1])
        self._node_start = _previous_smaller(self._shared)
        self._node_end = len(text) - _previous_smaller(self._shared[::-1])[::-1]

    def matching_statistics(
        self, text: np.ndarray, min_occurrences: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest indexed match starting at each position of ``text``.

        A match from the i-th passage must occur at least ``min_occurrences[i]`` times. Backward
        search is vectorized across all passages. A match that cannot be extended falls back to its
        parent in the suffix tree (Ohlebusch, Gog and Kügel, 2010), so the amortized cost is at
        most two steps per symbol.
        """
        statistics = np.zeros(len(text), np.int32)
        positions = np.flatnonzero(text == 0) - 1
        intervals = np.repeat([[0], [self._smaller[-1]]], len(positions), axis=1)
        match_lengths = np.zeros(len(positions), np.int32)
        while (active := text[positions] > 0).any():
            positions = positions[active]
            match_lengths = match_lengths[active]
            min_occurrences = min_occurrences[active]
            intervals = intervals[:, active]
            symbols = text[positions]
            extended = self._smaller[symbols] + self._transform.rank(symbols, intervals)
            can_extend = extended[1] - extended[0] >= min_occurrences
            falls_back = ~can_extend & (match_lengths > 0)
            intervals = np.where(can_extend, extended, intervals)
            match_lengths += can_extend
            low, high = intervals[:, falls_back]
            boundary = np.where(self._shared[low] >= self._shared[high], low, high)
            intervals[:, falls_back] = (
                self._node_start[boundary],
                self._node_end[boundary],
            )
            match_lengths[falls_back] = self._shared[boundary]
            statistics[positions] = match_lengths
            positions -= ~falls_back
        return statistics


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and its longest common prefix (LCP) array."""
    is_end = text == 0
    # Unique sentinels stop comparisons at the end of a passage, which bounds the doubling rounds.
    ranks = [
        np.where(is_end, np.cumsum(is_end), text + is_end.sum()).astype(np.int32) - 1
    ]
    while ranks[-1].max() < len(text) - 1:
        shifted_ranks = np.roll(ranks[-1], -(1 << (len(ranks) - 1)))
        rank_pairs = ranks[-1].astype(np.int64) * len(text) + shifted_ranks
        ranks.append(np.unique(rank_pairs, return_inverse=True)[1].astype(np.int32))
    suffix_array = np.empty(len(text), np.int32)
    suffix_array[ranks.pop()] = np.arange(len(text))
    lcp = np.zeros(len(text) - 1, np.int32)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp[rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]] += 1 << level
    return suffix_array, np.pad(lcp, 1, constant_values=-1)


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Find the index of the previous smaller value for each inner position, by pointer jumping."""
    nearest = np.arange(-1, len(values) - 1, dtype=np.int32)
    pending = np.arange(1, len(values) - 1)
    while len(pending := pending[values[nearest[pending]] >= values[pending]]):
        nearest[pending] = nearest[nearest[pending]]
    return nearest
