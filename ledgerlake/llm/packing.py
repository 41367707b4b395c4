"""Harmonic bin packing of tokenized documents into training sequences.

A piece of n tokens has size class k = capacity // n, and a bin of class k is closed once it holds k
pieces (Lee and Lee, "A simple on-line bin-packing algorithm", 1985). Pieces are classified
independently, so each task packs its own documents as it tokenizes them, with one open bin per
class and no shuffle. Without splitting, over a quarter of the capacity would be padding, so a
document that fits its class poorly is split at a class boundary, where padding is minimal.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    concat,
    inline,
    lit,
    rpad,
    when,
)

from ledgerlake.llm.arrays import sizes_to_offsets, to_list_array
from ledgerlake.llm.columns import select_id_and_text
from ledgerlake.llm.tokenizing import CachingTokenizer, broadcast_tokenizer
from ledgerlake.llm.words import text_slices

SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, pieces array<struct<"
    "doc_id long, start long, length long, doc_tokens long, offset long, token_ids binary>>"
)

_TOKENIZE_BATCH_BYTES = 4 << 20
_SEQUENCES_PER_BATCH = 1024
_SEQUENCE_BITS = 36


class Piece(NamedTuple):
    """A contiguous span of tokens from one document."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    token_ids: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    end_id: int = 0,
    max_padding: float = 0.02,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack documents into sequences with a ``sequence_id``, ``n_tokens`` and ordered ``pieces``.

    Each document is tokenized and terminated with ``end_id``. Every token belongs to exactly one
    piece, whose ``token_ids`` are encoded as little-endian uint32. After filling whole sequences, a
    document is split further only if its padding would exceed ``max_padding`` times its length.

    A null or empty text is encoded as just ``end_id``. Every row is packed, even if its id is null
    or duplicated. Other columns are ignored, and empty input gives empty output. Which pieces share
    a sequence depends on the partitioning of ``docs``; sequence ids are unique but not consecutive.
    """
    if capacity < 1 or max_padding < 0:
        raise ValueError(
            "capacity must be positive and max_padding must not be negative."
        )
    get_tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (
            Piece(
                doc_id,
                start,
                length,
                len(token_ids),
                token_ids[start : start + length].tobytes(),
            )
            for doc_id, token_ids in _tokenize_batches(batches, get_tokenizer(), end_id)
            for start, length in compute_piece_spans(
                len(token_ids), capacity, max_padding
            )
        )
        next_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
        for bins in batched(pack_harmonic(pieces, capacity), _SEQUENCES_PER_BATCH):
            yield _build_sequence_batch(bins, next_id)
            next_id += len(bins)
        # The worker outlives the task, and may next run something that does not use Arrow's pool.
        pa.default_memory_pool().release_unused()

    return select_id_and_text(docs, id_col, text_col).mapInArrow(
        pack_partition, SEQUENCE_SCHEMA
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``sequence_id`` and ``offset`` in that sequence."""
    return sequences.select("sequence_id", inline("pieces"))


def pad_sequences(
    sequences: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate each sequence's ``token_ids`` and pad unless its length is a power of two."""
    length = col("n_tokens")
    num_bytes = when(bit_count(length) == 1, length).otherwise(capacity) * 4
    token_ids = aggregate("pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    padded = rpad(token_ids, num_bytes.cast("int"), lit(pad_id.to_bytes(4, "little")))
    return sequences.select("sequence_id", length, padded.alias("token_ids"))


def compute_piece_spans(
    num_tokens: int, capacity: int, max_padding: float
) -> Iterator[tuple[int, int]]:
    """Yield the start and length of each piece of a document."""
    start = 0
    while start < num_tokens:
        length = min(num_tokens - start, capacity)
        pieces_per_bin = capacity // length
        if capacity // pieces_per_bin - length > max_padding * num_tokens:
            length = capacity // (pieces_per_bin + 1)
        yield start, length
        start += length


def pack_harmonic(pieces: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Yield bins of k pieces of size class k, then repack the unfilled bins using first fit."""
    open_bins = defaultdict(list)
    for piece in pieces:
        pieces_per_bin = capacity // piece.length
        open_bins[pieces_per_bin].append(piece)
        if len(open_bins[pieces_per_bin]) == pieces_per_bin:
            yield open_bins.pop(pieces_per_bin)
    yield from _pack_first_fit(
        [piece for k in sorted(open_bins) for piece in open_bins[k]], capacity
    )


def _pack_first_fit(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    bins, free_space = [], []
    for piece in pieces:
        bin_index = next(
            (i for i, free in enumerate(free_space) if free >= piece.length), len(bins)
        )
        if bin_index == len(bins):
            bins.append([])
            free_space.append(capacity)
        bins[bin_index].append(piece)
        free_space[bin_index] -= piece.length
    return bins


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], tokenizer: CachingTokenizer, end_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in batches:
        for rows in text_slices(batch["text"], _TOKENIZE_BATCH_BYTES):
            token_ids, offsets = tokenizer.encode(batch["text"][rows])
            terminated_ids = np.insert(token_ids.astype("<u4"), offsets[1:], end_id)
            starts = offsets + np.arange(len(offsets))
            yield from zip(
                batch["id"][rows].to_pylist(), np.split(terminated_ids, starts[1:-1])
            )


def _build_sequence_batch(
    bins: tuple[list[Piece], ...], first_id: int
) -> pa.RecordBatch:
    bin_sizes = np.array([len(pieces) for pieces in bins])
    doc_ids, starts, lengths, doc_lengths, token_ids = zip(
        *(piece for pieces in bins for piece in pieces)
    )
    bin_offsets = sizes_to_offsets(bin_sizes)
    token_offsets = sizes_to_offsets(np.array(lengths))
    offsets = token_offsets[:-1] - np.repeat(token_offsets[bin_offsets[:-1]], bin_sizes)
    int_columns = [
        pa.array(values, pa.int64())
        for values in (doc_ids, starts, lengths, doc_lengths, offsets)
    ]
    pieces = pa.StructArray.from_arrays(
        [*int_columns, pa.array(token_ids, pa.binary())],
        ["doc_id", "start", "length", "doc_tokens", "offset", "token_ids"],
    )
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(len(bins)),
            "n_tokens": np.diff(token_offsets[bin_offsets]),
            "pieces": to_list_array(pieces, bin_offsets),
        }
    )
