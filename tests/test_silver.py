"""Test the curation, merge and report jobs and the tables they write."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerlake.errors import MalformedLinesError, MissingTableError, StateMismatchError
from ledgerlake.operators import audits
from ledgerlake.plans import silver
from ledgerlake.plans.merge import merge_restatements
from ledgerlake.plans.reports import (
    audit_statements,
    count_explained_cash_differences,
    review_statements,
)
from ledgerlake.plans.silver import STEPS, Curation
from ledgerlake.presets import (
    COMPANIES_TABLE,
    CONSOLIDATED_TABLE,
    FIGURES_TABLE,
    CurationOptions,
)
from ledgerlake.schemas import AMOUNT, CODE, COMPANY, DATE, REGISTRY_SCHEMA
from ledgerlake.sources.tables import ParquetFolder
from tests.support import (
    company,
    crash_before_commit,
    create_df,
    make_company_lines,
    create_raw_df,
    make_raw_line,
    rows,
    write_tables,
)

LINES = [
    *(make_raw_line(code, 10) for code in ("1", "1.01", "2", "2.01", "3.01", "6.01")),
    make_raw_line("1.01", 10, cnpj_cia="B"),
    make_raw_line("2.01", 20, cnpj_cia="B"),
    make_raw_line("1.02", versao="first"),
]
COMPANIES = [company("A"), company("B")]


@pytest.fixture
def curation(lake, tmp_path_factory):
    def build_job(lines=LINES, companies=COMPANIES, **options):
        folder = write_tables(tmp_path_factory.mktemp("raw"), companies, lines)
        return Curation(
            ParquetFolder(lake.spark, folder), lake.curated, CurationOptions(**options)
        )

    return build_job


def test_unknown_step_raises(curation):
    with pytest.raises(ValueError, match="Unknown step 'gold'"):
        curation().run("gold")


def test_missing_input_error_names_prerequisite_step(curation, lake):
    for step in ("empresas", "consolidar"):
        with pytest.raises(MissingTableError, match="cad_cia_aberta.*Run 'ingest'"):
            Curation(lake.raw, lake.curated).run(step)
    with pytest.raises(MissingTableError, match="step 'empresas' first"):
        curation().run("bp")
    curation().run("empresas")
    with pytest.raises(MissingTableError, match="step 'consolidar' first"):
        curation().run("bp")
    with pytest.raises(MissingTableError, match="step 'bp' first"):
        audit_statements(lake.curated, lake.reports)


def test_run_resumes_from_failed_step(curation, lake, monkeypatch):
    job = curation()
    original_curate = silver.curate_statement

    def fail_on_income_statement(lines, companies, statement, options):
        if statement.kind == "DRE":
            raise OSError("executor lost")
        return original_curate(lines, companies, statement, options)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="Step 'dre' failed"
    ):
        patch.setattr(silver, "curate_statement", fail_on_income_statement)
        job.run()
    assert [lake.curated.exists(table) for table in STEPS.values()] == [True] * 3 + [
        False
    ] * 2
    assert [*job.run("dre", onwards=True)] == ["dre", "dfc"]

    resumed_tables = {table: rows(lake.curated.read(table)) for table in STEPS.values()}
    results = job.run()
    assert {
        table: rows(lake.curated.read(table)) for table in STEPS.values()
    } == resumed_tables
    assert results["empresas"].counts == {"rows": 2}
    assert results["consolidar"].counts.items() >= {
        ("rows", 8),
        ("leaves", 6),
        ("malformed", 1),
    }
    assert results["bp"].counts == {"rows": 6, "passed": 1, "checkable": 2}


def test_empty_result_is_logged_and_does_not_overwrite_table(curation, lake, caplog):
    curation().consolidate()
    assert "dfp_cia_aberta_dva_con contributes no line" in caplog.text
    assert "dfp_cia_aberta_bpa_con contributes no line" not in caplog.text
    assert not curation([make_raw_line("1", 0)]).consolidate().stored
    assert lake.curated.read(CONSOLIDATED_TABLE).count() == 8
    assert "is empty" in caplog.text


def test_output_files_are_sorted_by_company_date_and_code(spark, lake, odd_dir):
    Curation(ParquetFolder(spark, odd_dir), lake.curated).consolidate()
    files = [*Path(lake.curated.table(CONSOLIDATED_TABLE).path).rglob("*.parquet")]
    assert len({file.parent.parent.name for file in files}) == 7
    for file in files:
        keys = [
            *zip(*pq.ParquetFile(file).read([COMPANY, DATE, CODE]).to_pydict().values())
        ]
        assert keys == sorted(keys)


def test_strict_mode_fails_only_on_malformed_dates_and_amounts(curation, lake):
    with pytest.raises(MalformedLinesError):
        curation(
            [*LINES, make_raw_line("1", "1,5", cnpj_cia=None)], strict=True
        ).consolidate()
    assert not lake.curated.exists(CONSOLIDATED_TABLE)
    assert curation(strict=True).consolidate().counts["malformed"] == 1


def test_merge_recovers_from_crash_and_is_idempotent(spark, curation, lake):
    base_lines = [
        make_raw_line("1", 1),
        make_raw_line("2", 2),
        make_raw_line("3.01", 0, versao="5"),
        make_raw_line("6.01", 6),
        make_raw_line("1", 7, cnpj_cia="B"),
    ]
    curation(base_lines).consolidate()
    incoming_lines = [
        make_raw_line("1.02", 11, versao="10"),
        make_raw_line("2.01", 12),
        make_raw_line("3.01", 13, versao="4"),
        make_raw_line("6.01", 0, versao="2"),
        make_raw_line("1", 14, cnpj_cia="unlisted"),
        make_raw_line("1", "n/a"),
    ]

    def merge():
        registry = create_df(spark, COMPANIES, REGISTRY_SCHEMA)
        merge_restatements(
            create_raw_df(spark, incoming_lines), registry, lake.curated, "june"
        )

    with crash_before_commit(CONSOLIDATED_TABLE), pytest.raises(OSError):
        merge()
    assert lake.curated.read(CONSOLIDATED_TABLE).count() == 4
    for _ in range(2):
        merge()
        assert rows(
            lake.curated.read(CONSOLIDATED_TABLE), COMPANY, CODE, AMOUNT, "is_leaf"
        ) == [
            ("A", "1.02", 11, True),
            ("A", "2", 2, False),
            ("A", "2.01", 12, True),
            ("B", "1", 7, True),
        ]
    assert (
        lake.curated.read(silver.get_rejected_table_name(CONSOLIDATED_TABLE)).count()
        == 1
    )


def merge_lines(lake, incoming_lines, batch_id="june"):
    registry = create_df(lake.spark, COMPANIES, REGISTRY_SCHEMA)
    merge_restatements(
        create_raw_df(lake.spark, incoming_lines), registry, lake.curated, batch_id
    )


def test_batch_can_be_merged_again_after_rebuild(curation, lake):
    for _ in range(2):
        curation([make_raw_line("1", 1)]).consolidate()
        merge_lines(lake, [make_raw_line("1", 2, versao="2")])
        assert rows(lake.curated.read(CONSOLIDATED_TABLE), "versao", AMOUNT) == [
            ("2", 2)
        ]


def test_merge_raises_after_interrupted_rebuild(curation, lake):
    curation([make_raw_line("1", 5, versao="5")]).consolidate()
    rebuild_job = curation([make_raw_line("1", 1)])
    with crash_before_commit(
        silver.get_versions_table_name(CONSOLIDATED_TABLE)
    ), pytest.raises(OSError):
        rebuild_job.consolidate()
    with pytest.raises(StateMismatchError, match="cut short"):
        merge_lines(lake, [make_raw_line("1.01", 2)])
    rebuild_job.consolidate()
    merge_lines(lake, [make_raw_line("1.01", 2)])
    assert rows(lake.curated.read(CONSOLIDATED_TABLE), CODE, AMOUNT) == [
        ("1", 1),
        ("1.01", 2),
    ]


def test_merge_reads_only_affected_year_partitions(curation, lake):
    curation(
        [make_raw_line("1", dt_refer=f"{year}-12-31") for year in range(2017, 2021)]
    ).consolidate()
    files = Path(lake.curated.table(CONSOLIDATED_TABLE).path).rglob("*=201?/*.parquet")
    contents = {file: file.read_bytes() for file in files}
    assert len(contents) == 3
    # Corrupt the unaffected partitions' files so that reading any of them fails.
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    merge_lines(lake, [make_raw_line("1", 7, versao="2")])
    for file, content in contents.items():
        file.write_bytes(content)
    assert rows(lake.curated.read(CONSOLIDATED_TABLE), AMOUNT) == [
        (1,),
        (1,),
        (1,),
        (7,),
    ]


def test_companies_table_is_cleared_when_none_are_eligible(curation, lake):
    curation().select_companies()
    assert curation(companies=[company(sit="CANCELADA")]).select_companies().stored
    assert lake.curated.read(COMPANIES_TABLE).isEmpty()


def store_statements(lake, amounts):
    lines = create_df(lake.spark, make_company_lines(amounts))
    for kind in ("BP", "DRE", "DFC"):
        statement_lines = lines.filter(lines.grupo_dfp_tratado == kind)
        lake.curated.table(f"n1_{kind.lower()}").replace(
            statement_lines, allow_empty=True
        )


def test_figures_table_is_cleared_when_statements_are_empty(curation, lake):
    for amounts in ({"A": {"1": 10}}, {}):
        store_statements(lake, amounts)
        curation().store_figures()
        assert lake.curated.read(FIGURES_TABLE).count() == len(amounts)


def test_review_writes_info_and_failure_findings_and_overwrites_on_rerun(lake):
    amounts = {
        "restricted": {"1": 5, "2": 5, "1.01.01": 9_000, "6.05.02": 2_000},
        "unbalanced": {"1": 5, "2": 8},
    }
    store_statements(lake, amounts)
    findings = review_statements(lake.curated, lake.reports)
    expected = [("restricted", "info", -7_000), ("unbalanced", "failure", -3)]
    assert rows(findings, COMPANY, "severity", "gap") == expected
    assert rows(lake.reports.read("worst_gaps"), COMPANY) == [("unbalanced",)]
    counts_by_reason = count_explained_cash_differences(lake.reports)
    assert [counts_by_reason[reason] for reason in audits.CASH_EXPLANATIONS] == [
        0,
        0,
        1,
    ]

    store_statements(lake, {})
    review_statements(lake.curated, lake.reports)
    assert len(lake.reports.names()) == 4
    assert all(lake.reports.read(name).isEmpty() for name in lake.reports.names())
