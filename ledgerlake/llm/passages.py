"""Split texts into overlapping passages so that identical word windows get the same anchor.

A window's anchor is its minimizer: the smallest hash among its word n-grams (Roberts et al., 2004).
Adjacent windows usually share a minimizer, and those that do form one passage. Every window belongs
to exactly one passage, and two identical windows always belong to different passages.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ledgerlake.llm.arrays import sizes_to_offsets, concat_ranges, run_start_mask
from ledgerlake.llm.words import Words, ngram_hashes

_OFFSET_BITS = 16
MAX_WINDOW = 1 << _OFFSET_BITS


@dataclass(frozen=True)
class Passages:
    """The anchor, text index, starting word offset and window count of each passage."""

    words: Words
    hashes: np.ndarray
    anchors: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    windows: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, window_size: int, anchor_words: int) -> "Passages":
        """Split texts into passages, skipping texts with fewer than ``window_size`` words."""
        words = Words.of(texts)
        hashes = words.hashes()
        ngrams, ngram_offsets = ngram_hashes(hashes, words.bounds, anchor_words)
        window_counts = np.maximum(words.counts - window_size + 1, 0)
        positions = concat_ranges(ngram_offsets[:-1], window_counts)
        offsets = sizes_to_offsets(window_counts)
        minimizers = _sliding_minimum(ngrams, window_size - anchor_words + 1)[
            positions
        ].view(np.int64)
        run_starts = np.flatnonzero(
            run_start_mask(positions + (minimizers & (MAX_WINDOW - 1)))
        )
        row_indices = np.searchsorted(offsets, run_starts, "right") - 1
        run_lengths = np.diff(run_starts, append=len(positions))
        anchors = minimizers[run_starts] >> _OFFSET_BITS
        return cls(
            words,
            hashes,
            anchors,
            row_indices,
            run_starts - offsets[row_indices],
            run_lengths,
        )

    @property
    def first_words(self) -> np.ndarray:
        """The index of each passage's first word in the flattened words of all texts."""
        return self.words.bounds[self.owners] + self.starts

    def find(self, row_indices: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return a mask of the passages starting at any given (text index, word offset) pair."""
        return np.isin(
            self.owners << 32 | self.starts, row_indices << 32 | starts, kind="sort"
        )


def _sliding_minimum(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost minimum of each sliding window, with its offset in the low bits."""
    minima = hashes >> np.uint64(_OFFSET_BITS) << np.uint64(_OFFSET_BITS)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:] + np.uint64(step))
        current_width += step
    return minima
