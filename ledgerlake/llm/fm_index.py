"""A compressed full-text index (FM-index) over word ids, with batched pattern search.

The index stores neither the text nor its suffix array, only the Burrows-Wheeler transform as a
bit-packed wavelet tree (Ferragina and Manzini, 2000; Claude et al., "The wavelet matrix", 2015).
"""

import numpy as np

from ledgerlake.llm.arrays import sizes_to_offsets, run_start_mask

SEPARATOR = 0


class RankBitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words)).astype(
            np.int32
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before.take(word_idx) + np.bitwise_count(
            self._words.take(word_idx) & mask
        )


class WaveletTree:
    """A balanced wavelet tree that concatenates the nodes of each level into one bit vector."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        self._levels: list[tuple[RankBitVector, int]] = []
        for level in range((alphabet_size - 1).bit_length()):
            bits = (symbols >> level & 1).astype(bool)
            zero_bit_symbols = symbols.compress(~bits)
            self._levels.append((RankBitVector(bits), len(zero_bit_symbols)))
            symbols = np.concatenate([zero_bit_symbols, symbols.compress(bits)])
        self._leaf_starts = self._descend(
            np.arange(alphabet_size), np.zeros(alphabet_size, np.int64)
        )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position (or column of positions, if 2-D)."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for level, (bits, n_zeros) in enumerate(self._levels):
            n_ones = bits.rank(positions)
            positions = np.where(
                symbols >> level & 1, n_zeros + n_ones, positions - n_ones
            )
        return positions


class FMIndex:
    """An FM-index over passages of positive symbols, each passage terminated by ``SEPARATOR``."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._smaller = sizes_to_offsets(np.bincount(symbols))
        self._alphabet = len(self._smaller) - 1
        self._transform = WaveletTree(
            symbols[build_suffix_array(symbols) - 1], self._alphabet
        )

    def matching_statistics(
        self,
        query: np.ndarray,
        ends: np.ndarray,
        max_length: int,
        min_occurrences: int = 1,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest match length ending at each exclusive end offset in ``query``.

        A match must occur at least ``min_occurrences`` times in the index and is capped at
        ``max_length``. Also returns each match's first row in the index, which identifies it among
        matches of the same length.
        """
        lengths = np.zeros(len(ends), np.int64)
        first_rows = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        intervals = np.stack([first_rows, first_rows + self._smaller[-1]])
        masked_query = np.append(
            np.where(query < self._alphabet, query, SEPARATOR), SEPARATOR
        )
        for length in range(1, max_length + 1):
            symbols = masked_query[ends[active] - length]
            intervals = self._smaller[symbols] + self._transform.rank(
                symbols, intervals
            )
            is_match = (symbols != SEPARATOR) & (
                intervals[1] - intervals[0] >= min_occurrences
            )
            active = active[is_match]
            intervals = intervals.compress(is_match, axis=1)
            lengths[active], first_rows[active] = length, intervals[0]
        return lengths, first_rows


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling.

    Each separator sorts as a distinct symbol, so no comparison runs past the end of a passage and
    the number of iterations depends only on the longest passage.
    """
    size = len(symbols)
    ranks = np.where(
        symbols == SEPARATOR, np.arange(size), symbols.astype(np.int64) + size
    )
    prefix_length = 1
    while True:
        keys = ranks << 32
        keys[:-prefix_length] |= ranks[prefix_length:]
        order = np.argsort(keys)
        is_new_key = run_start_mask(keys[order])
        if is_new_key.all():
            return order
        ranks[order] = np.cumsum(is_new_key)
        prefix_length *= 2
