"""Tests for company selection, consolidation and statement curation against hand-computed results."""

from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from ledgerlake.operators.curation import conform_schema, consolidate, curate_statement
from ledgerlake.operators.identities import check_identity
from ledgerlake.operators.labels import build_level_labels, normalize_labels
from ledgerlake.operators.lines import (
    get_exercise_lines,
    get_rejected_lines,
    parse_valid_lines,
)
from ledgerlake.operators.selection import (
    select_consolidation_universe,
    eligible_companies,
)
from ledgerlake.operators.versions import latest_version
from ledgerlake.presets import (
    BALANCE_SHEET,
    CASH_FLOW,
    DEFAULT_OPTIONS,
    INCOME_STATEMENT,
    LEGACY_OPTIONS,
    STATEMENTS,
    CurationOptions,
    LabelScope,
    IdentityTerm,
)
from ledgerlake.queries.inputs import read_raw_lines
from ledgerlake.schemas import (
    AMOUNT,
    CODE,
    COMPANY,
    CURATED_SCHEMA,
    LABEL,
    REGISTRY_SCHEMA,
    STATUS,
)
from tests.support import (
    company,
    create_df,
    make_curated_line,
    make_company_lines,
    collect_as_dict,
    create_raw_df,
    make_raw_line,
    rows,
)


def test_property_managers_are_consolidated_but_not_eligible(spark):
    sectors = ["Bancos", "Adm. de Imóveis", None, "bancos"]
    companies = [company(str(sector), setor_ativ=sector) for sector in sectors]
    registry_df = create_df(
        spark, [*companies, company("unlisted", tp_merc=None)], REGISTRY_SCHEMA
    )
    assert rows(eligible_companies(registry_df), COMPANY) == [("None",), ("bancos",)]
    real_estate_flags = collect_as_dict(
        select_consolidation_universe(registry_df), COMPANY, "real_estate"
    )
    assert real_estate_flags == {
        "Adm. de Imóveis": True,
        "None": False,
        "bancos": False,
    }


def test_every_raw_line_is_either_parsed_or_rejected(spark, odd_dir):
    raw_df = read_raw_lines(spark, odd_dir)
    assert (
        parse_valid_lines(raw_df).count() + get_rejected_lines(raw_df).count()
        == raw_df.count()
    )


@pytest.mark.parametrize(
    "order, codes", [("numeric", ["1", "1.02"]), ("text", ["1", "1.01"])]
)
def test_keeps_all_lines_of_latest_version(spark, order, codes):
    code_versions = [("1", "9"), ("1.01", "9"), ("1", "10"), ("1.02", "10")]
    raw_lines = [make_raw_line(code, versao=version) for code, version in code_versions]
    raw_lines.append(make_raw_line("1", versao="99", ordem_exerc="PENÚLTIMO"))
    latest_df = latest_version(
        get_exercise_lines(create_raw_df(spark, raw_lines)), order
    )
    assert [code for (code,) in rows(latest_df, CODE)] == codes


def test_zero_amounts_are_dropped_after_version_selection(spark):
    raw_lines = [
        make_raw_line("3.01", 5),
        make_raw_line("3.01", 0, versao="2"),
        make_raw_line("1", None),
        make_raw_line("1.01", "0.9", escala_moeda="MIL"),
    ]
    lines_df = get_exercise_lines(create_raw_df(spark, raw_lines))
    result_df = consolidate(
        lines_df, create_df(spark, [company()], REGISTRY_SCHEMA)
    ).lines
    assert rows(result_df, CODE, AMOUNT, "is_leaf") == [("1", None, True)]


@pytest.mark.parametrize(
    "options, sectors", [(DEFAULT_OPTIONS, "X"), (LEGACY_OPTIONS, "XXYY")]
)
def test_duplicate_registry_keys_cause_join_fanout_only_with_legacy_options(
    spark, options, sectors
):
    registry_df = create_df(
        spark, [company(setor_ativ="Y"), company(setor_ativ="X")], REGISTRY_SCHEMA
    )
    lines_df = get_exercise_lines(create_raw_df(spark, [make_raw_line("1")]))
    consolidated_df = consolidate(lines_df, registry_df, options).lines
    curated_df = curate_statement(consolidated_df, registry_df, BALANCE_SHEET, options)
    assert "".join(sector for (sector,) in rows(curated_df, "setor_ativ")) == sectors


def test_labels_are_normalized_by_exact_match_per_statement(spark):
    assert [len(statement.labels) for statement in STATEMENTS] == [17, 22, 9]
    reported_labels = {
        "1": "Patrimônio Líquido Consolidado",
        "1.01": "Receita Bruta",
        "3.01": "Receita Bruta",
        "3.02": "Receita Bruta ",
        "6.01": None,
    }
    lines_df = create_df(
        spark,
        [
            make_curated_line(code, ds_conta=label)
            for code, label in reported_labels.items()
        ],
    )
    assert rows(normalize_labels(lines_df), CODE, LABEL, "flag_normalizacao") == [
        ("1", "PATRIMÔNIO LÍQUIDO", True),
        ("1.01", "Receita Bruta", False),
        ("3.01", "RECEITA LÍQUIDA", True),
        ("3.02", "Receita Bruta ", False),
        ("6.01", None, False),
    ]


def test_level_uses_newest_label_regardless_of_frequency(spark):
    root_lines = [
        make_curated_line("1", cnpj_cia=cnpj, ds_conta=label)
        for cnpj, label in zip("ABCD", "yxyy")
    ]
    lines_df = create_df(
        spark,
        [
            *root_lines,
            make_curated_line("1", cnpj_cia="E"),
            make_curated_line("1.01.01", ds_conta="leaf"),
        ],
    )
    levels_df = build_level_labels(lines_df).filter(col(CODE) == "1.01.01")
    assert rows(levels_df) == [("BP", "1.01.01", "x", None, "leaf", None, None)]


def test_filing_scope_resolves_level_labels_per_filing(spark):
    lines = [
        make_curated_line("3", cnpj_cia="A", ds_conta="mine"),
        make_curated_line("3", cnpj_cia="B", ds_conta="theirs"),
    ]
    consolidated_df = create_df(spark, lines).select(*lines[0], "st_conta_fixa")
    registry_df = create_df(spark, [company("A"), company("B")], REGISTRY_SCHEMA)
    options = CurationOptions(label_scope=LabelScope.FILING)
    curated_df = curate_statement(
        consolidated_df, registry_df, INCOME_STATEMENT, options
    )
    assert collect_as_dict(curated_df, COMPANY, "ds_nivel_1") == {
        "A": "mine",
        "B": "theirs",
    }


def test_identity_check_passes_only_below_tolerance(spark):
    filings = {
        "near": {"3.01": 10, "3.02": -6, "3.03": "2.0000000001"},
        "off": {"3.01": 10, "3.02": -6, "3.03": 2},
        "absent": {"3.01": 10, "3.03": 10},
        "blank": {"3.01": 10, "3.02": None, "3.03": 10},
    }
    lines = make_company_lines(filings)
    result_df = check_identity(create_df(spark, lines), INCOME_STATEMENT.identity)
    assert rows(result_df, COMPANY, "gap", STATUS) == [
        ("absent", None, "SEM_DADOS"),
        ("blank", 0, "CONSISTENTE"),
        ("near", Decimal("1.9999999999"), "CONSISTENTE"),
        ("off", 2, "INCONSISTENTE"),
    ]


def test_missing_optional_term_defaults_to_zero(spark):
    flows = {"6.01": 5, "6.02": -2, "6.03": -1}
    lines = [
        make_curated_line(code, value, cnpj_cia=cnpj)
        for cnpj in "AB"
        for code, value in flows.items()
    ]
    lines += [
        make_curated_line("6.05", 2),
        make_curated_line("6.04", 5, cnpj_cia="B"),
        make_curated_line("6.05", 7, cnpj_cia="B"),
    ]
    terms = (*CASH_FLOW.identity.terms, IdentityTerm("cambio", "6.04", required=False))
    result_df = check_identity(
        create_df(spark, lines), replace(CASH_FLOW.identity, terms=terms)
    )
    assert collect_as_dict(result_df, COMPANY, STATUS) == {
        "A": "CONSISTENTE",
        "B": "CONSISTENTE",
    }


@pytest.mark.parametrize(
    "name", ["STATUS_DFC", "status_balanco", "status_math", "unrelated"]
)
def test_conforms_arbitrary_input_to_curated_schema(spark, name):
    conformed_df = conform_schema(
        spark.sql(f"SELECT '1' AS CD_CONTA, 'kept' AS {name}")
    )
    assert conformed_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in CURATED_SCHEMA
    ]
    status = "NAO_APLICAVEL" if name == "unrelated" else "kept"
    assert rows(conformed_df, STATUS, "conta_nome_completo", "setor_ativ") == [
        (status, "1", None)
    ]
    assert rows(conformed_df, "flag_normalizacao", "flag_reconstrucao") == [
        (False, False)
    ]
