"""Tests for deduplication with the digest index across batches, sessions and crashes."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerlake.llm.digest_index import DigestIndex
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents,
    with_conflicting_columns,
)
from tests.support import rows

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "it's an index"


@pytest.fixture
def index(spark, folder):
    return DigestIndex(spark, str(folder), buckets=4)


def test_deduplicates_against_index_across_sessions(spark, index, folder):
    first_df = index.add(make_documents(spark, [(1, "Old"), (2, "OLD"), (3, "É")]))
    reopened = DigestIndex(session := spark.newSession(), str(folder))
    second_df = reopened.add(
        make_documents(session, [(9, "old"), (8, "é"), (7, "new"), (6, "New")])
    )
    assert rows(first_df, *RESULT_COLUMNS) == [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
    ]
    expected = [(6, 7, 2, False), (7, 7, 2, True), (8, 8, 1, True), (9, 2, 1, False)]
    assert rows(second_df, *RESULT_COLUMNS) == expected
    assert rows(index.entries(), "keep_id") == [(2,), (3,), (7,), (8,)]


def test_rerun_completes_partial_write_idempotently(spark, index):
    docs_df = make_documents(
        spark, [(doc_id, f"text {doc_id // 2}") for doc_id in range(20)]
    )
    index.add(docs_df.filter("doc_id < 10"))
    for _ in range(2):
        assert rows(index.add(docs_df).filter("kept"), "doc_id") == [
            (n,) for n in range(1, 20, 2)
        ]
        assert index.entries().count() == 10


def test_bucketed_anti_join_does_not_shuffle_index(spark, index):
    index.add(make_documents(spark, [(1, "a")]))
    unseen_df = index.unseen(
        spark.range(3).selectExpr("CAST(CAST(id AS string) AS binary) AS digest")
    )
    plan = unseen_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_copy_writes_one_sorted_file_per_bucket(spark, index, folder, tmp_path):
    for start in (0, 50):
        index.add(
            make_documents(
                spark, [(doc_id, str(doc_id)) for doc_id in range(start, start + 50)]
            )
        )
    index_copy = index.copy_to(str(tmp_path / "copy"), buckets=2)
    file_digests = [
        pq.read_table(f)["digest"].to_pylist()
        for f in Path(tmp_path, "copy").glob("part*")
    ]
    assert len(file_digests) == 2 and all(
        digests == sorted(digests) for digests in file_digests
    )
    assert rows(index_copy.entries()) == rows(index.entries())
    with pytest.raises(ValueError, match="4 buckets"):
        DigestIndex(spark, str(folder), buckets=2)


def test_handles_edge_case_rows(spark, index):
    long_text = "x" * 3_000_000
    texts = [(1, None), (2, ""), (3, "a"), (3, "a"), (None, "A"), (None, "b")]
    docs_df = make_documents(
        spark, [*texts, (4, f"{long_text}1"), (5, f"{long_text}2")]
    )
    assert index.add(docs_df.limit(0)).collect() == []
    deduped_df = index.new_documents(with_conflicting_columns(docs_df))
    assert rows(deduped_df, "doc_id") == [(2,), (3,), (4,), (5,), (None,)]
    assert_conflicting_columns_preserved(deduped_df)
    tied_df = index.add(with_conflicting_columns(docs_df)).filter("keep_id = 3")
    assert rows(tied_df, *RESULT_COLUMNS) == [
        (3, 3, 3, False),
        (3, 3, 3, True),
        (None, 3, 3, False),
    ]
