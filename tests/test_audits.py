"""Boundary tests for each audit and quality gate status."""

import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, desc, lit, when

from ledgerlake.frames import create_literal_df
from ledgerlake.operators import audits
from ledgerlake.operators.profiles import find_duplicate_lines, get_top_duplicates
from ledgerlake.operators.ranking import with_row_number
from ledgerlake.operators.scorecards import (
    find_violations,
    evaluate_quality_gates,
    build_scorecards,
)
from ledgerlake.presets import BALANCE_SHEET, CASH_FLOW
from ledgerlake.schemas import COMPANY
from ledgerlake.session import changed_settings
from tests.support import (
    create_df,
    make_curated_line,
    make_company_lines,
    collect_as_dict,
    rows,
)


def create_periods_df(spark, cases, **columns):
    """Create one period per mapping of account codes to amounts, numbering companies from '00'."""
    amounts_by_company = {
        f"{index:02d}": amounts for index, amounts in enumerate(cases)
    }
    return create_df(spark, make_company_lines(amounts_by_company, **columns))


def collect_outcomes(audit_df, column) -> list:
    return [*collect_as_dict(audit_df, COMPANY, column).values()]


def test_root_balance_applies_one_cent_tolerance_before_rounding(spark):
    cases = [
        {"1": "10.01", "2": 10},
        {"1": "10.011", "2": 10},
        {"1.01": 5},
        {"2": "0.015"},
    ]
    audit_df = audits.audit_root_balance(create_periods_df(spark, cases))
    assert collect_outcomes(audit_df, "status_equacao") == [
        "OK",
        "DESBALANCEADO",
        "OK",
        "DESBALANCEADO",
    ]
    assert collect_outcomes(audit_df, "diferenca")[3] == Decimal("-0.02")


def test_cascade_audit_tolerates_difference_up_to_one_thousand(spark):
    cases = [
        {"3.04": parent_amount, "3.04.01": 1} for parent_amount in (1001, 1002, None)
    ]
    audit_df = audits.audit_cascade(create_periods_df(spark, cases))
    assert collect_outcomes(audit_df, "status_par") == [
        "OK",
        "DESBALANCEADO",
        "DESBALANCEADO",
    ]


@pytest.mark.parametrize("rebuilt", [False, True])
def test_small_cash_differences_are_fx_effects_unless_rebuilt(spark, rebuilt):
    pairs = [
        (0, 0),
        (101, 100),
        (1010, 1000),
        (-1010, -1000),
        ("1010.0000000001", 1000),
        (5, 0),
    ]
    cases = [{"6.04": flows, "6.05": net_change} for flows, net_change in pairs] + [
        {"6.05.02": 1}
    ]
    audit_df = audits.audit_cashflow_identity(
        create_periods_df(spark, cases, flag_reconstrucao=rebuilt)
    )
    small_diff_status = "DIVERGE" if rebuilt else "Efeito Cambial (6.04 implícito)"
    expected = [
        "ZERADO",
        "OK",
        small_diff_status,
        small_diff_status,
        "DIVERGE",
        "DIVERGE",
    ]
    assert collect_outcomes(audit_df, "status_identidade") == expected


def test_cash_reconciliation_assigns_each_diagnosis(spark):
    closing_balances = [11_000, 16_000, 8_999, 16_001, None, 1]
    balance_df = create_periods_df(
        spark, [{"1.01.01": 10_000, "1.01.02": 5_000}] * 5 + [{"1.01.01": None}]
    )
    cash_df = create_periods_df(
        spark, [{"6.05.02": amount} for amount in closing_balances]
    )
    assert collect_outcomes(
        audits.reconcile_cash(cash_df, balance_df), "diagnostico"
    ) == [
        "Idêntico a 1.01.01",
        "CPC 03 válido (CDB/LFT em 1.01.02)",
        "Caixa restrito no BP",
        "CPC 31/IFRS 5 (grupos a venda)",
        "Verificar",
        "SEM BP",
    ]


def test_all_rebuilt_cash_above_upper_bound_is_triaged_and_fails_reconciliation(spark):
    balance_df = create_periods_df(spark, [{"1.01.02": 1}] * 12)
    cash_df = create_periods_df(
        spark, [{"6.05.02": 5_000 + n} for n in range(12)], flag_reconstrucao=True
    )
    triage_df = audits.triage_reconciliation(audits.reconcile_cash(cash_df, balance_df))
    assert rows(triage_df, "priority", "place", "gap") == [
        (0, n + 1, 5_011 - n) for n in range(12)
    ]
    violations = find_violations({"DFC": cash_df, "BP": balance_df}, [CASH_FLOW])
    assert violations["DFC", "reconciliation"].count() == 12


def test_account_lookup_filters_by_company_date_and_codes(spark):
    lines_df = create_periods_df(
        spark, [{"3.02": "-1.005", "3.01": None, "3.03": 1}] * 2
    )
    result = audits.lookup_filing_accounts(
        lines_df, "01", "2020-12-31", ["3.01", "3.02", "3.99"]
    ).collect()
    assert [row.cd_conta for row in result] == ["3.01", "3.02"]
    assert [row.valor for row in result] == [None, Decimal("-1.01")]


def test_row_limit_applies_only_to_top_duplicates_report(spark):
    duplicates_df = find_duplicate_lines(
        create_df(spark, [make_curated_line(f"1.{n:02d}") for n in range(25)] * 2)
    )
    assert duplicates_df.count() == 25
    assert rows(get_top_duplicates(duplicates_df), "place", "cd_conta")[-1] == (
        20,
        "1.19",
    )


def create_balance_lines_df(spark, broken=0, rebuilt=0):
    row_id = col("id")
    return spark.range(10_000).select(
        lit("BP").alias("grupo_dfp_tratado"),
        lit(1).alias("vl_conta_tratado"),
        when(row_id < broken, "DESEQUILIBRADO")
        .otherwise("SEM_DADOS")
        .alias("status_math"),
        (row_id < rebuilt).alias("flag_reconstrucao"),
        (row_id > 0).alias("is_leaf"),
    )


@pytest.mark.parametrize(
    "counts, gate, level, approved",
    [
        ({"broken": 500}, "status", "PASSOU", True),
        ({"broken": 501}, "status", "FALHOU", False),
        ({"rebuilt": 5_000}, "rebuilt", "PASSOU", True),
        ({"rebuilt": 5_001}, "rebuilt", "ATENÇÃO", True),
        ({"rebuilt": 10_000}, "rebuilt", "FALHOU", False),
    ],
)
def test_quality_gate_thresholds(spark, counts, gate, level, approved):
    gates_df = evaluate_quality_gates(
        create_balance_lines_df(spark, **counts), [BALANCE_SHEET]
    )
    assert collect_as_dict(gates_df, "gate", "level")[gate] == level
    assert set(rows(build_scorecards(gates_df, {}), "approved")) == {(approved,)}


def test_row_numbers_are_exact_across_many_partitions(spark):
    values = [*range(3_000)]
    random.Random(0).shuffle(values)
    df = create_literal_df(
        spark, [("ab"[v >= 2_900], v) for v in values], "g string, v int"
    )
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_row_number(df, "g", [desc("v")])
    assert len(numbered_df.inputFiles()) > 4
    expected = {value: (2_900 if value < 2_900 else 3_000) - value for value in values}
    assert collect_as_dict(numbered_df, "v", "place") == expected
