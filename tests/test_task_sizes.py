"""Tests that task count, not task size, scales with row count. All test data is synthetic."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, spark_partition_id, when

from ledgerlake import frames, session
from ledgerlake.plans.reports import audit_statements
from ledgerlake.plans.silver import Curation
from ledgerlake.presets import BALANCE_SHEET, CASH_FLOW, INCOME_STATEMENT
from ledgerlake.queries import analytics, consolidation, quality, statements
from ledgerlake.sources.tables import ParquetFolder
from tests.support import (
    company,
    create_df,
    make_curated_line,
    make_raw_line,
    rows,
    write_tables,
)
from tests.test_lookups import NAMES, BROADCAST_THRESHOLD_KEY, find_plan_nodes

CODES = ("1", "1.01", "1.01")
NUM_PARTITIONS = 20


@pytest.fixture(scope="module")
def filings_dir(tmp_path_factory) -> str:
    """Write filings with one parent account and a duplicated child account per company."""
    lines = [
        make_raw_line(code, cnpj_cia=name, ds_conta=f"Conta {code}", st_conta_fixa="S")
        for name in NAMES
        for code in CODES
    ]
    return write_tables(tmp_path_factory.mktemp("filings"), map(company, NAMES), lines)


@pytest.fixture(autouse=True)
def small_tasks(spark, monkeypatch):
    """Lower the size limits so the filings need more than the session's eight partitions."""
    monkeypatch.setattr(
        session, "ROWS_PER_PARTITION", len(NAMES) * len(CODES) // NUM_PARTITIONS
    )
    monkeypatch.setattr(frames, "MAX_HASHED_BYTES", 30_000)
    with session.changed_settings(spark, {BROADCAST_THRESHOLD_KEY: "200k"}):
        yield


@pytest.fixture
def line_steps(monkeypatch) -> list[str]:
    """Capture the shuffle and join plan nodes for labelled lines at the time of each write."""
    plan_nodes = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        plan_nodes.extend(
            find_plan_nodes(writer._df, "Exchange|.*Join", "cnpj_cia#.*ds_conta#")
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return plan_nodes


def get_partition_counts(nodes: list[str]) -> set[int]:
    return {
        *map(
            int,
            re.findall(r"hashpartitioning\(.*cnpj_cia.*, (\d+)\)", "\n".join(nodes)),
        )
    }


@pytest.mark.parametrize("count, partitions", [(0, 8), (900, 20), (9000, 200)])
def test_shuffle_partitions_scale_with_row_count_within_context(
    spark, count, partitions
):
    def get_settings() -> list[int]:
        keys = (session.SHUFFLE_PARTITIONS, *session.PARTITION_SIZE_SETTINGS)
        return [session.get_setting_bytes(spark, key) for key in keys]

    with session.changed_settings(spark, {session.PARTITION_SIZE_SETTINGS[0]: "1m"}):
        original_settings = get_settings()
        with session.tasks_sized_for(spark.range(count)):
            assert get_settings() == [partitions, 1 << 20, session.MAX_TASK_BYTES]
        assert get_settings() == original_settings


def test_large_consolidation_avoids_sort_merge_join_on_lines(
    spark, filings_dir, line_steps
):
    result = consolidation.consolidate_statements(spark, filings_dir)
    assert get_partition_counts(line_steps) == {NUM_PARTITIONS}
    assert not any("SortMergeJoin" in node for node in line_steps)
    assert (
        rows(result, "cd_conta", "is_leaf")
        == [("1", False)] * 300 + [("1.01", True)] * 600
    )


def test_duplicate_lines_scales_shuffle_partitions(spark, filings_dir, line_steps):
    result = quality.duplicate_lines(spark, filings_dir)
    assert get_partition_counts(line_steps + find_plan_nodes(result, "Exchange")) == {
        NUM_PARTITIONS
    }
    assert rows(result, "cd_conta", "ocorrencias") == [("1.01", 2)] * 300


def test_top_duplicates_scales_shuffle_partitions(spark, filings_dir, line_steps):
    result = quality.top_duplicates(spark, filings_dir)
    assert get_partition_counts(line_steps) == {NUM_PARTITIONS}
    assert find_plan_nodes(result, "Sort") == []
    assert rows(result.where("place = 20"), "cnpj_cia") == [(NAMES[19],)]
    assert rows(result, "cnpj_cia", "ocorrencias") == [(name, 2) for name in NAMES[:20]]


def test_level_labels_scales_shuffle_partitions(spark, filings_dir, line_steps):
    result = statements.level_labels(spark, filings_dir)
    assert get_partition_counts(line_steps) == {NUM_PARTITIONS}
    assert rows(result, "cd_conta", "ds_nivel_1", "ds_nivel_2") == [
        ("1", "Conta 1", None),
        ("1.01", "Conta 1", "Conta 1.01"),
    ]


def test_synonym_grouping_scales_shuffle_partitions(spark, filings_dir, line_steps):
    result = analytics.label_synonym_groups(spark, filings_dir)
    assert get_partition_counts(line_steps) == {NUM_PARTITIONS}
    assert rows(result, "group_label", "label_count") == [
        ("Conta 1", 1),
        ("Conta 1.01", 1),
    ]


def test_store_statement_scales_sort_partitions(
    spark, lake, filings_dir, line_steps, monkeypatch
):
    job = Curation(ParquetFolder(spark, filings_dir), lake.curated)
    job.select_companies()
    job.consolidate()
    line_steps.clear()
    monkeypatch.setattr(session, "SORTED_ROWS_PER_PARTITION", 25)
    job.store_statement(BALANCE_SHEET)
    assert get_partition_counts(line_steps) == {900 // 25}
    assert spark.conf.get(session.SHUFFLE_PARTITIONS) == "8"
    expected = [("1", None)] * 300 + [("1.01", "Conta 1.01")] * 600
    assert (
        rows(lake.curated.read(BALANCE_SHEET.table), "cd_conta", "ds_nivel_2")
        == expected
    )


def test_skewed_join_key_is_split_when_exceeding_sort_task_size(spark, monkeypatch):
    monkeypatch.setattr(session, "MAX_TASK_BYTES", 1024)
    monkeypatch.setattr(session, "SORTED_ROWS_PER_PARTITION", 500)
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    lines = spark.range(0, 30_000, numPartitions=16).withColumn("key", skewed_key)
    lookup = spark.range(30_000).toDF("key").hint("merge")
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session.changed_settings(spark, no_coalesce_conf), session.tasks_sized_to_sort(
        lines
    ):
        joined = frames.join_lookup(lines, lookup, ["key"])
        partition_ids = joined.withColumn("task", spark_partition_id()).toPandas()[
            "task"
        ]
    assert len(partition_ids) == 30_000
    assert partition_ids.value_counts().max() < 3_000


def test_audit_statements_scales_shuffle_partitions(spark, lake, monkeypatch):
    statement_codes = [
        (BALANCE_SHEET, ["1"]),
        (INCOME_STATEMENT, ["3.01", "3.01"]),
        (CASH_FLOW, []),
    ]
    companies = [None, *NAMES[1:]]
    for statement, codes in statement_codes:
        lines = [
            make_curated_line(code, cnpj_cia=name)
            for name in companies
            for code in codes
        ]
        lake.curated.table(statement.table).replace(create_df(spark, lines))
    shuffles = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        shuffles.extend(find_plan_nodes(writer._df, "Exchange", "cnpj_cia"))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    assert audit_statements(lake.curated, lake.reports).count() == 20
    assert get_partition_counts(shuffles) == {NUM_PARTITIONS}
    duplicates = rows(
        lake.reports.read("dre_duplicates"), "cnpj_cia", "ds_conta", "ocorrencias"
    )
    assert duplicates == rows((name, None, 2) for name in companies)
