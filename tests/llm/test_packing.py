"""Tests that sequence packing preserves all tokens, respects the maximum length and limits padding."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlake.llm import queries
from ledgerlake.llm.packing import (
    Piece,
    compute_piece_spans,
    pack_harmonic,
    pack_documents,
    pad_sequences,
    explode_pieces,
)
from tests.llm.support import make_documents, text, with_conflicting_columns


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


def assert_contiguous_spans(spans, total_length=None):
    position = 0
    for start, length in sorted(spans):
        assert start == position and length > 0
        position += length
    assert position == total_length if total_length else position <= 1024


def test_every_sample_token_is_packed_exactly_once(spark, sample_dir, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    encodings = tokenizer.encode_batch(
        [doc.text for doc in docs], add_special_tokens=False
    )
    ids = {doc.doc_id: [*encoding.ids, 0] for doc, encoding in zip(docs, encodings)}
    spans_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for piece in queries.harmonic_packing(spark, sample_dir).collect():
        piece_tokens = np.array(
            ids[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(piece_tokens),
            len(ids[piece.doc_id]),
        )
        spans_by_doc[piece.doc_id].append((piece.start, piece.length))
        spans_by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    for doc_id, tokens in ids.items():
        assert_contiguous_spans(spans_by_doc[doc_id], len(tokens))
    for spans in spans_by_sequence.values():
        assert_contiguous_spans(spans)
    assert sum(map(len, ids.values())) > 0.98 * 1024 * len(spans_by_sequence)


def test_bin_closes_at_size_class_capacity():
    pieces = [
        Piece(None, 0, length, length, b"") for length in (4, 6, 3, 4, 5, 12, 4, 2, 5)
    ]
    bins = [
        [piece.length for piece in packed_bin]
        for packed_bin in pack_harmonic(pieces, 12)
    ]
    assert bins == [[6, 5], [12], [4, 4, 4], [5, 3, 2]]


def test_document_is_split_only_when_waste_exceeds_threshold():
    assert [*compute_piece_spans(700, 1024, 0.02)] == [(0, 512), (512, 170), (682, 18)]
    assert [*compute_piece_spans(700, 1024, 1.0)] == [(0, 700)]
    assert [*compute_piece_spans(2040, 1024, 0.02)] == [(0, 1024), (1024, 1016)]


def test_edge_case_rows_round_trip(spark, vocabulary):
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "no id"),
        (4, text(0, 200_000)),
    ]
    sequences = pack_documents(
        with_conflicting_columns(make_documents(spark, rows)), vocabulary, 64, end_id=7
    )
    pieces = sorted(explode_pieces(sequences).collect(), key=lambda piece: piece.start)
    tokenizer = Tokenizer.from_file(vocabulary)
    for (doc_id, content), copies in Counter(rows).items():
        token_buffers = [piece.token_ids for piece in pieces if piece.doc_id == doc_id]
        *ids, end_id = np.frombuffer(b"".join(token_buffers[::copies]), "<u4").tolist()
        assert (tokenizer.decode(ids), end_id, len(token_buffers) % copies) == (
            content or "",
            7,
            0,
        )


@pytest.mark.parametrize(
    "empty_texts, ids", [(3, [0, 0, 0, 9, 9, 9, 9, 9]), (4, [0, 0, 0, 0])]
)
def test_sequence_is_padded_unless_length_is_power_of_two(
    spark, vocabulary, empty_texts, ids
):
    docs = make_documents(
        spark, [(doc_id, "") for doc_id in range(empty_texts)]
    ).coalesce(1)
    (sequence,) = pad_sequences(
        pack_documents(docs, vocabulary, 8), 8, pad_id=9
    ).collect()
    assert np.frombuffer(sequence.token_ids, "<u4").tolist() == ids


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert pack_documents(make_documents(spark, []), vocabulary).collect() == []
