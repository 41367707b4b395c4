"""Split Arrow texts into words and hash them, without allocating a Python object per word."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ledgerlake.llm.arrays import (
    GOLDEN_GAMMA,
    bounded_slices,
    sizes_to_offsets,
    concat_ranges,
    mix64,
    to_list_array,
)

# Intermediate arrays use tens of bytes per input byte, so process texts in chunks of this size.
SLICE_BYTES = 1 << 20

_BLOCK_BYTES = 8
_LONG_WORD_BYTES = 4 * _BLOCK_BYTES
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(_BLOCK_BYTES + 1)], np.uint64
)


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``target_bytes`` each, never splitting a text."""
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and per-text offsets, treating null as empty."""
    filled = texts.fill_null("").cast(pa.large_string())
    _, offsets_buffer, data = filled.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(filled) + 1, 8 * filled.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy string array by splitting ``data`` at ``offsets``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, delimited by ASCII whitespace."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split the texts into words. A null text has no words."""
        raw, text_offsets = text_bytes(texts)
        data = np.concatenate([raw, np.full(_BLOCK_BYTES, ord(" "), np.uint8)])
        is_word_byte = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        stops = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(data, starts, stops, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.hash_spans(self.starts, self.stops)

    def hash_spans(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte range."""
        blocks = np.ndarray(
            len(self.data) - _BLOCK_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        sizes = stops - starts
        first_block = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, _BLOCK_BYTES)]
        hashes = mix64(first_block + sizes.astype(np.uint64) * GOLDEN_GAMMA)
        pending = np.flatnonzero(sizes > _BLOCK_BYTES)
        for offset in range(_BLOCK_BYTES, _LONG_WORD_BYTES, _BLOCK_BYTES):
            remaining = sizes[pending] - offset
            block = (
                blocks[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, _BLOCK_BYTES)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining > _BLOCK_BYTES]
        for span in pending:
            hashes[span] = xxhash.xxh3_64_intdigest(
                self.data[starts[span] : stops[span]]
            )
        return hashes

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices."""
        offsets = np.append(np.column_stack([self.starts, self.stops]), len(self.data))
        return strings_from_offsets(self.data, offsets).take(2 * indices)

    def joined(self, indices: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Join the words at ``indices`` with spaces, one string per row defined by ``offsets``."""
        return pc.binary_join(
            to_list_array(self.strings(indices).cast(pa.string()), offsets), " "
        )


def ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every n-gram of length ``size`` within each row, returning the hashes and row offsets."""
    rolling = hashes[: max(len(hashes) - size + 1, 0)].copy()
    for shift in range(1, size):
        rolling *= GOLDEN_GAMMA
        rolling += hashes[shift : shift + len(rolling)]
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    return mix64(rolling[concat_ranges(offsets[:-1], counts)]), sizes_to_offsets(counts)
