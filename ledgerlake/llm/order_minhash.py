"""Order MinHash, a locality-sensitive hash for edit distance.

Standard MinHash treats shingles as a set, so it cannot distinguish a text from a reordered or
repeated version. Order MinHash labels each shingle with its occurrence number, samples the few with
the smallest hashes, and hashes those in text order (Marcais et al., "Locality-sensitive hashing for
the edit distance", 2019).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerlake.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_start_mask,
    mix64,
)
from ledgerlake.llm.words import Words, ngram_hashes

_POSITION_MASK = np.uint64((1 << 30) - 1)
_SELECTED_SENTINEL = ~np.uint64(0)


@dataclass(frozen=True)
class Shingles:
    """The hashed word shingles of a batch of texts, in text order."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, size: int) -> "Shingles":
        """Shingle the lowercased words. A text with fewer than ``size`` words gives one shingle."""
        words = Words.of(pc.utf8_lower(texts))
        offsets = sizes_to_offsets(np.maximum(words.counts, size))
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
        return cls(*ngram_hashes(padded, offsets, size))

    def row(self, index: int) -> np.ndarray:
        """Return the shingle hashes of the text at ``index``."""
        return self.hashes[self.bounds[index] : self.bounds[index + 1]]

    def labelled(self) -> np.ndarray:
        """Hash each shingle with the number of its earlier occurrences in the same text."""
        order = np.argsort(self.hashes, kind="stable")
        is_run_start = run_start_mask(self.hashes[order]) | run_start_mask(
            offsets_to_row_indices(self.bounds)[order]
        )
        positions = np.arange(len(order))
        occurrences = np.empty(len(order), np.uint64)
        occurrences[order] = positions - np.maximum.accumulate(positions * is_run_start)
        return mix64(self.hashes + occurrences * GOLDEN_GAMMA)

    def sketch(self, bands: int, minima: int) -> np.ndarray:
        """Return ``bands`` keys per text, each a hash of ``minima`` shingles in text order."""
        labelled = self.labelled()
        positions = np.arange(len(labelled), dtype=np.uint64)
        shingles = np.append(self.hashes, np.uint64(0))
        keys = np.empty((len(self.bounds) - 1, bands), np.uint64)
        for band, multiplier in enumerate(
            mix64(np.arange(1, bands + 1)) | np.uint64(1)
        ):
            ranks = labelled * multiplier & ~_POSITION_MASK | positions
            sampled_positions = []
            for _ in range(minima):
                min_ranks = np.minimum.reduceat(ranks, self.bounds[:-1])
                ranks[min_ranks[min_ranks != _SELECTED_SENTINEL] & _POSITION_MASK] = (
                    _SELECTED_SENTINEL
                )
                sampled_positions.append(
                    np.minimum(min_ranks & _POSITION_MASK, len(labelled))
                )
            key = np.full(len(keys), multiplier)
            for position in np.sort(sampled_positions, axis=0):
                key = mix64(key + shingles[position])
            keys[:, band] = key
        return keys.view(np.int64)
