"""Test join strategy selection by in-memory lookup size. All names and figures are synthetic."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from ledgerlake import frames
from ledgerlake.operators import audits, curation, hierarchy, labels, selection
from ledgerlake.operators.lines import get_exercise_lines
from ledgerlake.plans.merge import merge_restatements
from ledgerlake.plans.reports import audit_statements
from ledgerlake.plans.silver import Curation
from ledgerlake.presets import (
    BALANCE_SHEET,
    CONSOLIDATED_TABLE,
    INCOME_STATEMENT,
    ParentRepair,
)
from ledgerlake.queries import analytics, consolidation, inputs, quality, statements
from ledgerlake.schemas import CONSOLIDATED_SCHEMA, REGISTRY_SCHEMA
from ledgerlake.session import changed_settings, get_setting_bytes
from ledgerlake.sources.scratch import materialize
from ledgerlake.sources.tables import ParquetFolder
from ledgerlake.streaming.statements import LatestLinesTable
from tests.support import (
    company,
    create_df,
    make_curated_line,
    create_raw_df,
    make_raw_line,
    rows,
    write_tables,
)

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"

# These names total far more than the tests' broadcast threshold in memory, but far less in Parquet.
NAMES = [f"{number:0>1000}" for number in range(300)]


@pytest.fixture(autouse=True)
def low_threshold(spark):
    with changed_settings(spark, {BROADCAST_THRESHOLD_KEY: "200k"}):
        yield


def find_plan_nodes(df, node_pattern: str, column_pattern: str = "") -> list[str]:
    """Return the physical plan nodes whose name and output columns match the given patterns."""
    matches = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        node = node.initialPlan() if node.nodeName() == "AdaptiveSparkPlan" else node
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if re.fullmatch(node_pattern, node.nodeName()) and re.search(
            column_pattern, node.output().toString()
        ):
            matches.append(node.simpleString(100))
    return matches


def find_broadcast_exchanges(df, column_pattern: str = "") -> list[str]:
    return find_plan_nodes(df, "BroadcastExchange", column_pattern)


def curated(spark, lines, statement):
    companies = [company(name) for name in {line["cnpj_cia"] for line in lines}]
    return curation.curate_statement(
        create_df(spark, lines, CONSOLIDATED_SCHEMA),
        create_df(spark, companies, REGISTRY_SCHEMA),
        statement,
    )


@pytest.mark.parametrize(
    "text, size",
    [("-1", -1), ("0", 0), ("12b", 12), ("256k", 256 << 10), ("10MB", 10 << 20)],
)
def test_get_setting_bytes_parses_size_units(spark, text, size):
    with changed_settings(spark, {BROADCAST_THRESHOLD_KEY: text}):
        assert get_setting_bytes(spark, BROADCAST_THRESHOLD_KEY) == size


def test_join_strategy_depends_on_in_memory_size(spark, monkeypatch):
    names = materialize(
        frames.create_literal_df(spark, zip(NAMES), "name string"), "names"
    )

    def get_join_strategy(lookup):
        (join,) = find_plan_nodes(
            frames.join_lookup(names, lookup, ["name"], "inner"), ".*Join"
        )
        return join.split()[0]

    assert (
        get_join_strategy(frames.with_join_hint(names.filter(names.name < NAMES[9])))
        == "BroadcastHashJoin"
    )
    assert get_join_strategy(frames.with_join_hint(names)) == "ShuffledHashJoin"
    assert (
        get_join_strategy(frames.with_join_hint(names, may_outweigh_rows=True))
        == "SortMergeJoin"
    )
    monkeypatch.setattr(frames, "MAX_HASHED_BYTES", 1000)
    assert get_join_strategy(frames.with_join_hint(names)) == "SortMergeJoin"


def test_long_level_label_is_not_broadcast_per_account_code(spark):
    lines = [
        make_curated_line("1", ds_conta=NAMES[0]),
        *(make_curated_line(f"1.{i}") for i in range(300)),
    ]
    result = curated(spark, lines, BALANCE_SHEET)
    assert find_broadcast_exchanges(result, "ds_nivel_1") == []
    assert rows(result, "ds_nivel_1") == [(NAMES[0],)] * 301


def test_large_validation_status_lookup_is_not_broadcast(spark):
    result = curated(
        spark,
        [make_curated_line("3.01", cnpj_cia=name) for name in NAMES],
        INCOME_STATEMENT,
    )
    assert find_broadcast_exchanges(result, "cnpj_cia") == []
    assert rows(result, "cnpj_cia", "status_math") == [
        (name, "SEM_DADOS") for name in NAMES
    ]


@pytest.fixture(scope="module")
def restated_dir(tmp_path_factory) -> str:
    """Write raw tables in which each company files three accounts and restates them once."""
    lines = [
        make_raw_line(code, version, cnpj_cia=name, versao=version)
        for name in NAMES
        for version in ("1", "2")
        for code in ("1", "1.01", "3.01")
    ]
    return write_tables(tmp_path_factory.mktemp("restated"), map(company, NAMES), lines)


def test_large_version_lookup_is_not_broadcast(spark, restated_dir):
    lines = get_exercise_lines(inputs.read_raw_lines(spark, restated_dir))
    versions = curation.select_current_versions(
        lines, inputs.read_registry(spark, restated_dir)
    )
    result = curation.select_current_lines(lines, versions)
    assert find_broadcast_exchanges(result) == []
    assert rows(result, "versao") == [("2",)] * 900


@pytest.mark.parametrize("dedupe", [True, False])
@pytest.mark.parametrize(
    "select", [selection.restrict_to_universe, selection.attach_sector]
)
def test_large_registry_is_not_broadcast(spark, restated_dir, select, dedupe):
    lines = create_df(
        spark,
        [make_curated_line("1", cnpj_cia=name) for name in [*NAMES, "other"]],
        CONSOLIDATED_SCHEMA,
    )
    result = select(lines, inputs.read_registry(spark, restated_dir), dedupe)
    assert find_broadcast_exchanges(result) == []
    assert rows(result, "cnpj_cia") == [*zip(NAMES)]


def test_large_account_label_lookup_is_not_broadcast(spark):
    lines = [make_curated_line(f"1.{i}", ds_conta=name) for i, name in enumerate(NAMES)]
    result = labels.build_level_labels(create_df(spark, lines))
    assert find_broadcast_exchanges(result) == []
    assert rows(result, "ds_nivel_2") == [*zip(NAMES)]


def test_large_leaf_sum_lookup_is_not_broadcast(spark):
    lines = [make_curated_line("1", 1, cnpj_cia=name, is_leaf=False) for name in NAMES]
    lines += [make_curated_line("1.01", 7, cnpj_cia=name) for name in NAMES]
    result = curated(spark, lines, BALANCE_SHEET)
    assert find_broadcast_exchanges(result, "cnpj_cia") == []
    assert rows(result, "vl_conta_tratado") == [(7,)] * 600


def test_consolidation_shuffles_full_rows_once_without_sorting(spark, restated_dir):
    lines = get_exercise_lines(inputs.read_raw_lines(spark, restated_dir))
    result = curation.consolidate(
        lines, inputs.read_registry(spark, restated_dir)
    ).lines
    (shuffle,) = find_plan_nodes(result, "Exchange|Sort", "denom_cia")
    assert "cnpj_cia" in shuffle and "cd_conta" not in shuffle
    leaf_flags = [("1", False), ("1.01", True), ("3.01", True)]
    assert rows(result, "cd_conta", "is_leaf") == sorted(leaf_flags * 300)


def test_splitting_filing_into_buckets_preserves_lines_and_leaf_flags(
    spark, monkeypatch
):
    monkeypatch.setattr(hierarchy, "PARENTS_PER_BUNDLE", 4)
    leaf_flags = [(f"1.{i}", i % 3 == 0) for i in range(60)]
    leaf_flags += [(f"1.{i}.1.1", True) for i in range(60) if i % 3] * 2
    raw = [make_raw_line(code) for code, _ in leaf_flags]
    # Zero-amount lines and lines superseded within their source table do not count as children.
    raw += [
        make_raw_line("1.0.1", 0),
        make_raw_line("2", cd_conta="1.3.1"),
        make_raw_line("2", versao="2"),
    ]
    lines = get_exercise_lines(create_raw_df(spark, raw))
    registry = create_df(spark, [company()], REGISTRY_SCHEMA)
    result = curation.consolidate(lines, registry).lines
    assert rows(result, "cd_conta", "is_leaf") == sorted([*leaf_flags, ("2", True)])


@pytest.fixture
def written(monkeypatch) -> list:
    """Capture every DataFrame written to Parquet during the test."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return written_dfs


def test_merge_does_not_shuffle_full_rows_by_account_code(
    spark, lake, tmp_path, written
):
    folder = write_tables(tmp_path / "raw", [company()], [make_raw_line("1")])
    Curation(ParquetFolder(spark, folder), lake.curated).consolidate()
    written.clear()
    with changed_settings(spark, {BROADCAST_THRESHOLD_KEY: -1}):
        incoming_df = create_raw_df(spark, [make_raw_line("1.01")])
        merge_restatements(
            incoming_df, inputs.read_registry(spark, folder), lake.curated, "june"
        )
        shuffles = [
            node
            for df in written
            for node in find_plan_nodes(df, "Exchange", "denom_cia")
        ]
    assert shuffles and not any("cd_conta" in keys for keys in shuffles)
    merged = lake.curated.read(CONSOLIDATED_TABLE)
    assert rows(merged, "cd_conta", "is_leaf") == [("1", False), ("1.01", True)]


def test_comparatives_resolve_versions_without_broadcast_or_sort(spark, restated_dir):
    result = consolidation.comparative_differences(spark, restated_dir)
    assert find_plan_nodes(result, "BroadcastExchange|Sort", "versao") == []


@pytest.mark.parametrize(
    "query",
    [
        quality.duplicate_lines,
        quality.top_duplicates,
        statements.level_labels,
        analytics.label_synonym_groups,
    ],
)
def test_reports_resolve_versions_without_broadcast_or_sort(
    spark, restated_dir, written, query
):
    result = query(spark, restated_dir)
    for df in [*written, result]:
        assert find_broadcast_exchanges(df, "versao") == []
        assert find_plan_nodes(df, "Sort", "versao.*cd_conta") == []


def test_restatement_diff_avoids_broadcast_and_sort(spark, restated_dir):
    result = consolidation.restatement_diff(spark, restated_dir)
    assert find_plan_nodes(result, "BroadcastExchange|Sort") == []
    assert (
        rows(result, "difference_kind", "old_amount", "new_amount")
        == [("changed", 1, 2)] * 900
    )


def test_curation_does_not_broadcast_large_lookups(spark, lake, restated_dir, written):
    results = Curation(ParquetFolder(spark, restated_dir), lake.curated).run()
    assert [result.counts["rows"] for result in results.values()] == [
        300,
        900,
        600,
        300,
        0,
    ]
    for df in written:
        assert (
            find_broadcast_exchanges(
                df, "_origem_tabela|sources|leaf_sum|versao.*cd_conta"
            )
            == []
        )


def test_materialized_lines_join_child_sums_without_broadcast(spark):
    amounts = [("3.04", 9), ("3.04.01", 2), ("3.04.02", 3)]
    lines = [
        make_curated_line(code, amount, cnpj_cia=name)
        for name in NAMES
        for code, amount in amounts
    ]
    result = hierarchy.parent_child_pairs(
        materialize(create_df(spark, lines).coalesce(1), "lines")
    )
    assert find_broadcast_exchanges(result) == []
    assert rows(result, "cnpj_cia", "vl_pai", "soma_filhos") == [
        (name, 9, 5) for name in NAMES
    ]


def test_large_cash_balance_lookup_is_not_broadcast(spark):
    lines = [
        make_curated_line(code, 7, cnpj_cia=name)
        for name in NAMES
        for code in ("1.01.01", "6.05.02")
    ]
    lines_df = materialize(create_df(spark, lines).coalesce(1), "lines")
    result = audits.reconcile_cash(lines_df, lines_df)
    assert find_broadcast_exchanges(result) == []
    assert rows(result, "cnpj_cia", "diagnostico") == [
        (name, audits.CASH_MATCHES) for name in NAMES
    ]


def test_audit_does_not_broadcast_lines_or_periods(spark, lake, restated_dir, written):
    Curation(ParquetFolder(spark, restated_dir), lake.curated).run()
    written.clear()
    assert audit_statements(lake.curated, lake.reports).count() == 20
    assert (
        written
        and [
            node for df in written for node in find_broadcast_exchanges(df, "cnpj_cia")
        ]
        == []
    )


def test_table_wide_repair_uses_single_join(spark):
    lines = hierarchy.flag_leaves(
        create_df(
            spark,
            [make_curated_line("1", 1), make_curated_line("1.01", 7)],
            CONSOLIDATED_SCHEMA,
        )
    )
    result = hierarchy.rebuild_parents(lines, ParentRepair.TABLE_WIDE)
    assert len(find_plan_nodes(result, ".*Join")) == 1
    assert rows(result, "cd_conta", "vl_conta_tratado") == [("1", 7), ("1.01", 7)]


def test_large_micro_batch_does_not_broadcast_or_sort_lines(
    spark, lake, restated_dir, written
):
    lines = get_exercise_lines(inputs.read_raw_lines(spark, restated_dir))
    latest = LatestLinesTable(lake.live, "lines")
    for version in ("1", "2"):
        latest.update(lines.filter(lines.versao == version), batch=version)
    incoming_dfs = [
        df for df in written if any(restated_dir in file for file in df.inputFiles())
    ]
    assert len(incoming_dfs) == 4
    assert not any(
        find_broadcast_exchanges(df) or find_plan_nodes(df, "Sort", "denom_cia")
        for df in incoming_dfs
    )
    assert rows(latest.lines.read(), "versao") == [("2",)] * 900
