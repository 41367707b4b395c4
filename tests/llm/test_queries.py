"""Tests for the query entry points: parity with the reference SQL and physical plan checks."""

import re

import duckdb
import pytest

from ledgerlake.llm import digest_index, line_dedup, mixing, queries, substring_dedup
from ledgerlake.sources.scratch import materialize
from tests.support import rows

SQL_BY_QUERY = {
    queries.exact_dedup: digest_index.EXACT_DEDUP_SQL,
    queries.line_dedup: line_dedup.LINE_DEDUP_SQL,
    queries.substring_dedup: substring_dedup.SUBSTRING_DEDUP_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(SQL_BY_QUERY[query])
        result = query(spark, sample_dir)
        assert result.columns == expected.columns
        assert rows(result) == rows(expected.fetchall())


@pytest.mark.parametrize("query", [queries.line_dedup, queries.source_mixture])
def test_native_operators_run_entirely_in_jvm(spark, sample_dir, monkeypatch, query):
    captured_dfs = []

    def materialize_spy(df, purpose):
        captured_dfs.append(df)
        return materialize(df, purpose)

    for module in (line_dedup, mixing, queries):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    captured_dfs.append(query(spark, sample_dir))
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString() for df in captured_dfs
    )
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plans)
