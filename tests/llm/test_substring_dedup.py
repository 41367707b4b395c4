"""Tests for the FM-index and substring deduplication against brute-force search."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64

from ledgerlake.llm.fm_index import SEPARATOR, FMIndex
from ledgerlake.llm.substring_dedup import remove_duplicate_substrings
from ledgerlake.session import changed_settings
from ledgerlake.sources.scratch import materialize
from tests.llm.support import make_documents, prose, text, with_conflicting_columns
from tests.support import rows

PASSAGES = st.lists(
    st.lists(st.integers(1, 3), min_size=1, max_size=40), min_size=1, max_size=6
)


@settings(deadline=None)
@given(PASSAGES, st.lists(st.integers(1, 5), max_size=20), st.integers(1, 2))
def test_matching_statistics_return_longest_indexed_suffix_lengths(
    passages, query, min_count
):
    indexed = [symbol for passage in passages for symbol in (*passage, SEPARATOR)]

    def longest_match_length(end):
        def count_matches(length):
            suffix = query[end - length : end]
            return sum(indexed[i : i + length] == suffix for i in range(len(indexed)))

        return max(
            (n for n in range(1, min(end, 6) + 1) if count_matches(n) >= min_count),
            default=0,
        )

    ends = np.arange(len(query) + 1)
    index = FMIndex(np.array(indexed))
    lengths, _ = index.matching_statistics(np.array(query, int), ends, 6, min_count)
    assert lengths.tolist() == [longest_match_length(end) for end in ends]


def remove_by_brute_force(texts: list[str], window: int) -> list[tuple]:
    seen, result = set(), []
    for doc_id, words in enumerate(map(str.split, texts)):
        removed = set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        deduped_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        starts = sorted(position for position in removed if position - 1 not in removed)
        stops = sorted(
            position + 1 for position in removed if position + 1 not in removed
        )
        result.append(
            (doc_id, deduped_text, len(words), len(removed), tuple(zip(starts, stops)))
        )
    return result


def generate_overlapping_texts(count: int) -> list[str]:
    """Generate texts that combine random words, slices of shared passages and repeating patterns."""
    rng = random.Random(0)
    shared = [prose(f"shared {n}", 70) for n in range(3)] + [
        ["ha"] * 70,
        ["tick", "tock"] * 35,
    ]

    def generate_segment():
        if rng.random() < 0.4:
            return prose(rng.random(), rng.randrange(30), rng.choice([2, 5_000]))
        return rng.choice(shared)[rng.randrange(30) : rng.randrange(30, 71)]

    word_lists = (
        sum((generate_segment() for _ in range(rng.randrange(4))), [])
        for _ in range(count)
    )
    return [
        "".join(word + rng.choice([" ", "\n", " \t"]) for word in words)
        for words in word_lists
    ]


@pytest.mark.parametrize(
    "options",
    [
        {"window": 20},
        {"window": 20, "crowd": 3, "shard_bytes": 2_000},
        {"window": 6, "anchor_words": 1, "crowd": 40, "shard_bytes": 500},
        {"window": 1},
    ],
    ids=str,
)
def test_matches_brute_force_regardless_of_sharding(spark, options):
    texts = generate_overlapping_texts(300)
    docs = make_documents(spark, reversed([*enumerate(texts)]))
    with changed_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 25}):
        actual = rows(remove_duplicate_substrings(docs, **options))
    assert actual == remove_by_brute_force(texts, options["window"])


def test_default_minimum_match_length_is_twenty_words(spark):
    words = prose(0, 20)
    docs = make_documents(
        spark, enumerate(" ".join(w) for w in (words, words[1:], ["x", *words, "y"]))
    )
    assert rows(remove_duplicate_substrings(docs), "doc_id", "n_removed") == [
        (0, 0),
        (1, 0),
        (2, 20),
    ]


def test_handles_edge_case_rows(spark):
    first = text(1, 25)
    second = text(2, 25)
    long_text = text(3, 300_000)
    texts = [(1, None), (2, " "), (3, first), (3, first), (4, second), (None, second)]
    texts += [(5, f"{first} a"), (5, text(4, 26)), (6, f"{long_text} {long_text}")]
    docs = with_conflicting_columns(make_documents(spark, texts))
    assert rows(
        remove_duplicate_substrings(docs), "doc_id", "n_words", "n_removed"
    ) == [
        *[
            (1, 0, 0),
            (2, 0, 0),
            (3, 25, 0),
            (3, 25, 0),
            (4, 25, 25),
            (5, 26, 0),
            (5, 26, 25),
        ],
        *[(6, 600_000, 300_000), (None, 25, 0)],
    ]
    assert remove_duplicate_substrings(docs.limit(0)).collect() == []


def test_null_id_documents_are_treated_as_distinct_and_ordered_by_hash(spark):
    docs = make_documents(
        spark, [(None, content) for content in set(generate_overlapping_texts(200))]
    )
    sorted_texts = [row.text for row in docs.orderBy(xxhash64("text")).collect()]
    expected = [row[1:] for row in remove_by_brute_force(sorted_texts, 20)]
    assert rows(remove_duplicate_substrings(docs, crowd=10).drop("doc_id")) == rows(
        expected
    )


def test_texts_are_shuffled_once(spark):
    docs = materialize(
        make_documents(spark, enumerate(generate_overlapping_texts(50))), "documents"
    )
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result = remove_duplicate_substrings(docs)
        result.collect()
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert plan.count("FileScan parquet [doc_id") == 1
