"""Tests for near-duplicate detection against brute-force pairwise alignment."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.llm import alignment, queries
from ledgerlake.llm.linking import find_cluster_roots
from ledgerlake.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from ledgerlake.llm.order_minhash import Shingles
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents,
    find_component_roots,
    prose,
    text,
    with_conflicting_columns,
)
from tests.support import collect_as_dict, rows

SYMBOLS = st.lists(st.integers(0, 2), max_size=30)


def edit_distance(first, second) -> int:
    row = [*range(len(second) + 1)]
    for i, left in enumerate(first, start=1):
        prev_row, row = row, [i]
        for j, right in enumerate(second):
            row.append(
                min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (left != right))
            )
    return row[-1]


def hash_shingles(content: str) -> list[int]:
    words = content.lower().split()
    return [hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, 1))]


def cluster_by_brute_force(
    texts: dict[int, str], distance_fn=edit_distance
) -> dict[int, int]:
    sequences = {doc_id: hash_shingles(content) for doc_id, content in texts.items()}
    shingles = {doc_id: set(sequence) for doc_id, sequence in sequences.items()}

    def is_similar(left, right):
        first, second = sequences[left], sequences[right]
        max_len = max(len(first), len(second))
        if (
            shingles[left].isdisjoint(shingles[right])
            or sum(s in shingles[right] for s in first) < max_len / 2
        ):
            return False
        return distance_fn(first, second) * 5 <= max_len

    return find_component_roots(
        texts, [pair for pair in combinations(texts, 2) if is_similar(*pair)]
    )


def apply_random_edits(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    words = [*words]
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = prose(
            rng.random(), rng.randrange(2)
        )
    return words


@pytest.mark.parametrize("step", [1, 3, 256])
def test_banded_edit_distance_is_exact_within_band(monkeypatch, step):
    monkeypatch.setattr(alignment, "_COLUMNS_PER_STEP", step)

    @settings(deadline=None, max_examples=400)
    @given(SYMBOLS, SYMBOLS, st.integers(0, 15))
    def assert_matches_reference(first, second, band):
        actual = alignment.banded_edit_distance(first, second, band)
        expected = edit_distance(first, second)
        assert actual == expected if expected <= band else actual > band

    assert_matches_reference()


def test_sketch_is_sensitive_to_order_and_repetition():
    parts = [text(seed, 100) for seed in range(8)]
    variants = [parts, [*parts, "one more"], parts[::-1], parts * 3]
    keys = Shingles.of(pa.array(map(" ".join, variants)), 5).sketch(400, 3)
    near_duplicate, reordered, repeated = np.mean(keys[1:] == keys[0], axis=1)
    assert near_duplicate > 0.95 and reordered < 0.1 and repeated < 0.1


@pytest.mark.parametrize(
    "block_bytes", [1 << 21, 4_000], ids=["one block", "many blocks"]
)
def test_clusters_match_brute_force(spark, block_bytes):
    rng, corpus = random.Random(0), []
    for seed, copies in enumerate([60, 10, 3, 2, 1, 1]):
        corpus += [
            apply_random_edits(prose(seed, 70), rng.randrange(7), rng)
            for _ in range(copies)
        ]
    for _ in range(15):
        corpus.append(apply_random_edits(corpus[-1], 2, rng))
    corpus += [prose("notice", 40) + prose(f"own {i}", 25) for i in range(30)]
    rng.shuffle(corpus)
    texts = dict(enumerate(map(" ".join, corpus)))
    config = SimilarityConfig(block_bytes=block_bytes)
    clusters = cluster_near_duplicates(make_documents(spark, texts.items()), config)
    assert collect_as_dict(clusters, "doc_id", "class_id") == cluster_by_brute_force(
        texts
    )


def test_clusters_match_brute_force_on_sample_data(spark, sample_dir):
    def unbanded_edit_distance(first, second):
        return alignment.banded_edit_distance(first, second, len(first) + len(second))

    texts = collect_as_dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    actual = collect_as_dict(
        queries.near_dedup(spark, sample_dir), "doc_id", "class_id"
    )
    assert actual == cluster_by_brute_force(texts, unbanded_edit_distance)


def test_edge_chain_spanning_multiple_tasks_forms_one_cluster(spark):
    ids = spark.range(0, 40, numPartitions=4)
    edges = ids.selectExpr("id * 17 % 41 AS node", "(id + 1) * 17 % 41 AS peer")
    assert rows(find_cluster_roots(edges, links_per_task=10)) == [
        (node, 0) for node in range(1, 41)
    ]


def test_handles_edge_case_rows(spark):
    long_text = text(0, 50_000)
    short_text = text(1, 50)
    texts = [
        (1, None),
        (2, " \n"),
        (3, "two words"),
        (4, "Two  WORDS"),
        (5, "two words more"),
    ]
    texts += [(6, short_text), (6, short_text), (None, short_text), (None, "alone")]
    docs = with_conflicting_columns(
        make_documents(spark, [*texts, (7, long_text), (8, f"a {long_text} z")])
    )
    clusters = cluster_near_duplicates(docs)
    assert rows(clusters, "doc_id", "class_id", "class_size", "kept") == [
        *[
            (1, 1, 2, True),
            (2, 1, 2, False),
            (3, 3, 2, True),
            (4, 3, 2, False),
            (5, 5, 1, True),
        ],
        *[(6, 6, 3, True), (6, 6, 3, True), (7, 7, 2, True), (8, 7, 2, False)],
        *[(None, 6, 3, False), (None, None, 1, True)],
    ]
    assert_conflicting_columns_preserved(clusters)
    deduped = drop_near_duplicates(docs)
    assert rows(deduped, "doc_id") == [(1,), (3,), (5,), (6,), (7,), (None,)]
    assert deduped.columns == docs.columns
    assert cluster_near_duplicates(docs.limit(0)).collect() == []
