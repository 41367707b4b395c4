"""Tests that reports match hand-calculated values and the expected column types and row order."""

import re
from collections import defaultdict
from decimal import Decimal

import pytest

from ledgerlake.operators import audits, profiles
from ledgerlake.operators.hierarchy import rebuild_parents
from ledgerlake.operators.labels import normalize_labels
from ledgerlake.operators.lines import get_exercise_lines
from ledgerlake.operators.versions import get_accounts_as_of
from ledgerlake.presets import CURRENT_EXERCISE, RAW_LAYER, ParentRepair
from ledgerlake.queries import analytics, companies, consolidation, statements
from ledgerlake.queries.inputs import read_raw_lines
from ledgerlake.schemas import (
    AMOUNT,
    CODE,
    LABEL,
    LOADED_AT,
    SOURCE_PERIOD_KEY,
    VERSION,
)
from tests.support import (
    ASSETS,
    CASH,
    INCOME,
    LIABILITIES,
    company,
    create_df,
    make_curated_line,
    make_raw_line,
    rows,
    write_tables,
)

Y2018 = "2018-12-31"
Y2020 = "2020-12-31"
Y2021 = "2021-12-31"
FROM_ASSETS, FROM_LIABILITIES = (
    f"{RAW_LAYER}.{table}" for table in (ASSETS, LIABILITIES)
)
EARLY = "2024-01-01 00:00:00.000000"
LATE = "2026-01-01 00:00:00.000000"
TOTAL_TYPE = "decimal(38,10)"


def make_filing_lines(date, amounts, **columns):
    return [
        make_raw_line(code, value, dt_refer=date, **columns)
        for code, value in amounts.items()
    ]


@pytest.fixture(scope="module")
def story(tmp_path_factory):
    """Write a company with two registry rows, no 2019 filing and a late 2020 asset restatement."""
    lines = [
        *make_filing_lines(Y2018, {"1": 1}),
        *make_filing_lines(Y2020, {"1": 90, "1.01": 50, "1.03": 40}, versao="9"),
        *make_filing_lines(
            Y2020,
            {"1": 100, "1.01": 50, "1.02": 50},
            versao="10",
            metadata_data_carga=LATE,
        ),
        *make_filing_lines(Y2020, {"2.01": 25, "2.02": 15, "2.03": 50}, versao="9"),
        *make_filing_lines(Y2020, {"3.01": 200, "3.03": 50, "3.11": 10}, versao="10"),
        *make_filing_lines(Y2020, {"6.05.01": 5, "6.05": 3, "6.05.02": 8}, versao="10"),
        *make_filing_lines(Y2021, {"3.01": 250, "3.02": 0, "3.03": "many"}),
        *make_filing_lines(Y2021, {"3.01": 190}, ordem_exerc="PENÚLTIMO"),
        *make_filing_lines(Y2021, {"6.05.01": 10, "6.05.02": 11}),
    ]
    registry = [company(), company(setor_ativ="Papel")]
    return write_tables(tmp_path_factory.mktemp("story"), registry, lines)


EXPECTED = {
    consolidation.restatement_diff: (
        f"{'string ' * 7}{TOTAL_TYPE} {TOTAL_TYPE}",
        [
            (FROM_ASSETS, "A", Y2020, "10", "9", "1", "changed", 90, 100),
            (FROM_ASSETS, "A", Y2020, "10", "9", "1.02", "added", None, 50),
            (FROM_ASSETS, "A", Y2020, "10", "9", "1.03", "removed", 40, None),
        ],
    ),
    consolidation.comparative_differences: (
        f"{'string ' * 5}{TOTAL_TYPE} {TOTAL_TYPE} {TOTAL_TYPE}",
        [(f"{RAW_LAYER}.{INCOME}", "A", Y2021, Y2020, "3.01", 200, 190, -10)],
    ),
    consolidation.version_conflicts: (
        "string string int int int array<string>",
        [("A", Y2020, 10, 9, 4, (FROM_LIABILITIES,))],
    ),
    consolidation.stage_counts: (
        f"string {'bigint ' * 6}",
        [
            (ASSETS, 7, 7, 7, 4, 4, 4),
            (LIABILITIES, 3, 3, 3, 3, 3, 3),
            (CASH, 5, 5, 5, 5, 5, 5),
            (INCOME, 7, 6, 5, 5, 5, 4),
        ],
    ),
    analytics.cash_rollforward: (
        f"string string {TOTAL_TYPE} {TOTAL_TYPE} {TOTAL_TYPE} {TOTAL_TYPE} string string",
        [
            ("A", Y2020, 5, 3, 8, None, "CONSISTENTE", "SEM_DADOS"),
            ("A", Y2021, 10, 0, 11, 8, "CONSISTENTE", "INCONSISTENTE"),
        ],
    ),
    analytics.filing_gaps: (
        "string int string int int boolean",
        [
            *(
                ("A", 2018, statement, 2018, 2021, False)
                for statement in ("DFC", "DRE")
            ),
            *(
                ("A", 2019, statement, 2018, 2021, True)
                for statement in ("BP", "DFC", "DRE")
            ),
            ("A", 2021, "BP", 2018, 2021, False),
        ],
    ),
    analytics.scale_jumps: (
        f"string string string {TOTAL_TYPE} {TOTAL_TYPE} double",
        [("A", Y2020, Y2018, 100, 1, 100.0)],
    ),
    analytics.financial_ratios: (
        f"string string {'double ' * 6}",
        [
            ("A", Y2018, None, None, None, None, None, None),
            ("A", Y2020, 2.0, 0.4, 0.25, 0.05, 0.2, None),
            ("A", Y2021, None, None, None, None, None, 0.25),
        ],
    ),
    companies.registry_fanout: (
        f"string {'bigint ' * 6}",
        [("A", 2, 2, 2, 16, 32, 64)],
    ),
    statements.legacy_balance_changes: (
        f"string string string {TOTAL_TYPE} string {TOTAL_TYPE} string",
        [
            ("A", Y2020, "10", None, "SEM_DADOS", None, None),
            ("A", Y2020, "9", None, "SEM_DADOS", 0, "BALANCEADO"),
        ],
    ),
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_report_matches_expected_types_and_rows(spark, story, query):
    result = query(spark, story)
    expected_types, expected_rows = EXPECTED[query]
    assert [dtype for _, dtype in result.dtypes] == expected_types.split()
    assert rows(result) == expected_rows


def test_chart_of_accounts(spark, story):
    chart = analytics.chart_of_accounts(spark, story).filter(
        f"{CODE} IN ('1', '6.05.02')"
    )
    assert rows(chart) == [
        ("BP", "1", 1, None, (), 2, 1, 1, 1, "Conta 1"),
        ("DFC", "6.05.02", 3, "6.05", ("6", "6.05"), 2, 2, 1, 1, "Conta 6.05.02"),
    ]


def test_common_size_statements(spark, story):
    result = analytics.common_size_statements(spark, story).filter(
        f"{CODE} IN ('1.01', '6.05.02')"
    )
    assert [dtype for _, dtype in result.dtypes[4:]] == [
        TOTAL_TYPE,
        "double",
        TOTAL_TYPE,
        "double",
    ]
    assert rows(result) == [
        ("BP", "A", Y2020, "1.01", 50, 0.5, None, None),
        ("DFC", "A", Y2020, "6.05.02", 8, 0.04, None, None),
        ("DFC", "A", Y2021, "6.05.02", 11, 0.044, 8, 0.375),
    ]


def test_sql_totals_reflect_restatement(spark, story):
    totals = statements.curated_sql_access(spark, story)
    assert [
        dtype for _, dtype in totals.dtypes
    ] == f"int string int bigint bigint {TOTAL_TYPE}".split()
    assert rows(
        totals.filter("table_name IN ('n0_empresas_selecionadas', 'n1_bp')")
    ) == [
        (1, "n0_empresas_selecionadas", None, 2, 1, None),
        (1, "n1_bp", 2018, 1, 1, 1),
        (1, "n1_bp", 2020, 6, 1, 270),
        (2, "n0_empresas_selecionadas", None, 2, 1, None),
        (2, "n1_bp", 2018, 1, 1, 1),
        (2, "n1_bp", 2020, 6, 1, 290),
    ]


def replay_loads(lines) -> list[tuple]:
    """Build the expected account history by recomputing each period's snapshot after each load."""
    entries_by_period, history = defaultdict(list), []
    for *period, version, code, amount, loaded_at in lines:
        entries_by_period[tuple(period)].append((int(version), code, amount, loaded_at))
    for period, entries in entries_by_period.items():
        open_rows = {}
        for as_of in sorted({entry[-1] for entry in entries}):
            loaded_entries = [entry for entry in entries if entry[-1] <= as_of]
            latest_version, amounts = max(
                entry[0] for entry in loaded_entries
            ), defaultdict(list)
            for version, code, amount, _ in loaded_entries:
                if version == latest_version:
                    amounts[code] += [] if amount is None else [amount]
            snapshot = {
                c: (str(latest_version), sum(a, Decimal()) if a else None)
                for c, a in amounts.items()
            }
            for code in [
                code for code in open_rows if open_rows[code][1] != snapshot.get(code)
            ]:
                valid_from, value = open_rows.pop(code)
                history.append((*period, code, valid_from, as_of, *value))
            open_rows = {
                code: (as_of, value) for code, value in snapshot.items()
            } | open_rows
        for code, (valid_from, value) in open_rows.items():
            history.append((*period, code, valid_from, None, *value))
    return history


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_account_history_matches_replayed_loads(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lines = get_exercise_lines(
        read_raw_lines(spark, data_dir), CURRENT_EXERCISE, LOADED_AT
    )
    expected = replay_loads(
        rows(lines, *SOURCE_PERIOD_KEY, VERSION, CODE, AMOUNT, LOADED_AT)
    )
    assert rows(consolidation.account_history(spark, data_dir)) == rows(expected)


def test_as_of_query_excludes_later_restatements(spark, story):
    history = consolidation.account_history(spark, story)
    assets = history.filter(f"dt_refer = '{Y2020}' AND {CODE} LIKE '1%'")
    assert get_accounts_as_of(assets, "2023").isEmpty()
    assert rows(get_accounts_as_of(assets, EARLY), CODE, "amount") == [
        ("1", 90),
        ("1.01", 50),
        ("1.03", 40),
    ]
    assert rows(get_accounts_as_of(assets, LATE), CODE, "amount") == [
        ("1", 100),
        ("1.01", 50),
        ("1.02", 50),
    ]


def test_reports_use_documented_sort_order(spark):
    common_fields = {"status_math": "SEM_DADOS", "flag_normalizacao": True}
    rare_fields = {
        "status_math": "CONSISTENTE",
        "flag_normalizacao": False,
        "is_leaf": False,
    }
    amounts = {"3.01.01": 5_000, "3.02.01": 1, "3.03": 1, "1": 1}
    lines = [
        make_curated_line(code, amount, **common_fields)
        for code, amount in amounts.items()
    ]
    lines = create_df(
        spark,
        [
            *lines,
            make_curated_line("3.01", **rare_fields),
            make_curated_line("3.02", **rare_fields),
        ],
    )

    def collect_first_two_columns(report):
        return [row[:2] for row in report.collect()]

    expected_order = [("BP", "SEM_DADOS"), ("DRE", "SEM_DADOS"), ("DRE", "CONSISTENTE")]
    assert (
        collect_first_two_columns(profiles.compute_status_distribution(lines))
        == expected_order
    )
    assert [
        row.qtd_linhas for row in profiles.compute_flag_distribution(lines).collect()
    ] == [1, 3, 2]
    assert collect_first_two_columns(profiles.compute_leaf_distribution(lines))[1:] == [
        ("DRE", False),
        ("DRE", True),
    ]
    assert collect_first_two_columns(audits.summarize_vertical_integrity(lines)) == [
        ("DESBALANCEADO", False),
        ("OK", False),
    ]


def test_cash_flow_labels_are_normalized(spark):
    expected_labels = {
        "Caixa Gerado nas Operações": "FCO - FLUXO DE CAIXA OPERACIONAL",
        "Aumento (Redução) de Caixa e Equivalentes": "VARIAÇÃO LÍQUIDA DE CAIXA",
        "Caixa e Equivalentes Caixa Final do Período": "SALDO FINAL DE CAIXA",
    }
    lines = create_df(
        spark, [make_curated_line("6.01", ds_conta=label) for label in expected_labels]
    )
    assert (
        dict(rows(normalize_labels(lines), "ds_conta_reportada", LABEL))
        == expected_labels
    )


@pytest.mark.parametrize("mode", ParentRepair)
def test_parent_repair_overflow_error_identifies_account(spark, mode):
    leaves = [make_curated_line(code, 6 * 10**17) for code in ("1.01.01", "1.01.02")]
    repaired = rebuild_parents(
        create_df(spark, [make_curated_line("1.01", is_leaf=False), *leaves]), mode
    )
    with pytest.raises(
        Exception, match=re.escape(f"A, date {Y2020}, version 1, account 1.01 is")
    ):
        repaired.collect()
