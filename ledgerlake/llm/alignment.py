"""Verify near-duplicate candidates by aligning their shingle sequences."""

from collections.abc import Iterator, Sequence

import numpy as np

from ledgerlake.llm.arrays import sizes_to_offsets, concat_ranges, row_sums
from ledgerlake.llm.order_minhash import Shingles

_COLUMNS_PER_STEP = 256


def banded_edit_distance(first: Sequence[int], second: Sequence[int], band: int) -> int:
    """Return the edit distance if it is at most ``band``, and otherwise a value above ``band``.

    Only cells within ``band`` of the diagonal are computed, one column at a time, as bit vectors
    (Myers, "A fast bit-vector algorithm for approximate string matching", 1999). Bit i of
    ``v_pos`` or ``v_neg`` marks a vertical delta of +1 or -1 at row ``top + i``.
    """
    if abs(len(first) - len(second)) > band or not second:
        return abs(len(first) - len(second))
    top = bottom = v_pos = v_neg = top_distance = 0
    for start in range(0, len(second), _COLUMNS_PER_STEP):
        columns = second[start : start + _COLUMNS_PER_STEP]
        new_top = max(0, start - band)
        new_bottom = min(len(first), start + len(columns) + band)
        v_pos |= ((1 << new_bottom - bottom) - 1) << bottom - top
        dropped_mask = (1 << new_top - top) - 1
        top_distance += (
            len(columns)
            + (v_pos & dropped_mask).bit_count()
            - (v_neg & dropped_mask).bit_count()
        )
        v_pos = v_pos >> new_top - top
        v_neg = v_neg >> new_top - top
        top, bottom = new_top, new_bottom

        match_masks = dict.fromkeys(columns, 0)
        for row, symbol in enumerate(first[top:bottom]):
            if symbol in match_masks:
                match_masks[symbol] |= 1 << row
        row_mask = (1 << bottom - top) - 1
        for symbol in columns:
            match_or_neg = match_masks[symbol] | v_neg
            diag_zero = ((match_or_neg & v_pos) + v_pos ^ v_pos) | match_or_neg
            h_pos = (v_neg | row_mask ^ (diag_zero | v_pos)) << 1 | 1
            h_neg = (v_pos & diag_zero) << 1
            v_pos = (h_neg | row_mask ^ (diag_zero | h_pos)) & row_mask
            v_neg = h_pos & diag_zero & row_mask
    return top_distance + v_pos.bit_count() - v_neg.bit_count()


def find_spanning_edges(
    shingles: Shingles, component_ids: np.ndarray, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield spanning edges of the graph that links texts with edit similarity >= ``threshold``.

    Texts with equal ``component_ids`` are already connected. A visited text is never a candidate
    again, so a near-duplicate cluster needs one alignment per text. The shingle overlap of two
    texts is an upper bound on their matches, which prunes most other pairs without aligning them.
    """
    sizes = np.diff(shingles.bounds)
    _, shingle_ids, counts = np.unique(
        shingles.labelled(), return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    shared_counts = row_sums(is_shared, shingles.bounds).astype(np.int64)
    shingle_ids, offsets = shingle_ids[is_shared], sizes_to_offsets(shared_counts)
    in_current_doc = np.zeros(len(counts), bool)
    unvisited = shared_counts >= _min_required_matches(sizes, threshold)

    def visit_component(doc: int) -> list[int]:
        members = np.flatnonzero(unvisited & (component_ids == component_ids[doc]))
        unvisited[members] = False
        return members.tolist()

    def find_candidates(doc: int) -> np.ndarray:
        min_matches = _min_required_matches(np.maximum(sizes, sizes[doc]), threshold)
        candidates = np.flatnonzero(
            unvisited & (np.minimum(shared_counts, shared_counts[doc]) >= min_matches)
        )
        doc_shingles = shingle_ids[offsets[doc] : offsets[doc + 1]]
        in_current_doc[doc_shingles] = True
        overlap = in_current_doc[
            shingle_ids[concat_ranges(offsets[candidates], shared_counts[candidates])]
        ]
        in_current_doc[doc_shingles] = False
        return candidates[
            row_sums(overlap, sizes_to_offsets(shared_counts[candidates]))
            >= min_matches[candidates]
        ]

    for seed in np.flatnonzero(unvisited):
        stack = visit_component(seed) if unvisited[seed] else []
        while stack and unvisited.any():
            doc = stack.pop()
            for candidate in find_candidates(doc):
                if unvisited[candidate] and _is_similar(
                    shingles.row(doc), shingles.row(candidate), threshold
                ):
                    yield doc, int(candidate)
                    stack += visit_component(candidate)


def _min_required_matches(sizes: np.ndarray | int, threshold: float) -> np.ndarray:
    return np.ceil(sizes * threshold - 1e-9)


def _is_similar(first: np.ndarray, second: np.ndarray, threshold: float) -> bool:
    max_length = max(len(first), len(second))
    band = max_length - int(_min_required_matches(max_length, threshold))
    return banded_edit_distance(first.tolist(), second.tolist(), band) <= band
