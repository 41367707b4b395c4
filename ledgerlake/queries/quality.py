"""Queries that profile, audit and score the data quality of the curated statements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from ledgerlake.operators import audits, hierarchy, identities, profiles, scorecards
from ledgerlake.operators.curation import repair_statements
from ledgerlake.operators.lines import filter_by_statement_type
from ledgerlake.operators.raw_profiles import profile_columns
from ledgerlake.plans.reports import (
    audit_statements,
    summarize_audit,
    review_statements,
)
from ledgerlake.plans.silver import Curation
from ledgerlake.presets import (
    ANNUAL_TABLES,
    BALANCE_SHEET,
    CASH_FLOW,
    INCOME_STATEMENT,
    REGISTRY_TABLE,
    STATEMENTS,
    StatementConfig,
)
from ledgerlake.queries.inputs import (
    materialize_account_lines,
    labelled_lines,
    read_raw_lines,
    build_repaired_lines,
    materialize_reported_lines,
    create_scratch_lake,
)
from ledgerlake.session import tasks_sized_for
from ledgerlake.sources.scratch import materialize
from ledgerlake.sources.tables import ParquetFolder


def raw_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column's null count, maximum length and approximate distinct count."""
    folder = ParquetFolder(spark, data_dir)
    return profile_columns(
        {name: folder.read(name) for name in (REGISTRY_TABLE, *ANNUAL_TABLES)}
    )


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, coverage and missing amounts of each statement."""
    return profiles.compute_table_overview(
        build_repaired_lines(spark, data_dir, *STATEMENTS)
    )


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each statement's lines and periods by validation status."""
    lines = build_repaired_lines(spark, data_dir, *STATEMENTS)
    filings = identities.compute_filing_statuses(lines, line_count=count("*"))
    return profiles.compute_status_distribution(filings, "line_count")


def flag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each statement's lines that were rebuilt, renamed, both or neither."""
    return profiles.compute_flag_distribution(
        build_repaired_lines(spark, data_dir, *STATEMENTS)
    )


def leaf_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of parent and leaf accounts in each statement."""
    return profiles.compute_leaf_distribution(
        materialize_account_lines(spark, data_dir, *STATEMENTS)
    )


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that occur more than once for a company and date."""
    with tasks_sized_for(read_raw_lines(spark, data_dir)):
        duplicates = profiles.find_duplicate_lines(
            labelled_lines(spark, data_dir, *STATEMENTS)
        )
        return materialize(duplicates, "duplicates")


def top_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest duplicate groups in each statement."""
    duplicates = duplicate_lines(spark, data_dir)
    with tasks_sized_for(duplicates):
        return materialize(profiles.get_top_duplicates(duplicates), "top-duplicates")


def root_balance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare total assets with total liabilities and equity per company and date, to the cent."""
    return audits.audit_root_balance(
        build_repaired_lines(spark, data_dir, BALANCE_SHEET)
    )


def parent_child_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each income-statement parent account with the sum of its direct children."""
    return hierarchy.parent_child_pairs(
        materialize_reported_lines(spark, data_dir, INCOME_STATEMENT)
    )


def vertical_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the income-statement parents that do and don't match the sum of their children."""
    return audits.summarize_vertical_integrity(
        materialize_reported_lines(spark, data_dir, INCOME_STATEMENT)
    )


def cashflow_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four cash flows with the change in cash, allowing for exchange-rate effects."""
    lines = labelled_lines(spark, data_dir, CASH_FLOW)
    return audits.audit_cashflow_identity(repair_statements(lines, [CASH_FLOW]))


def cash_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile closing cash with the cash and short-term investments on the balance sheet."""
    tables = _split_by_statement_type(
        build_repaired_lines(spark, data_dir, CASH_FLOW, BALANCE_SHEET)
    )
    return audits.reconcile_cash(tables["DFC"], tables["BP"])


def coverage_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the periods with only a balance sheet, only an income statement, or both."""
    tables = _split_by_statement_type(
        materialize_reported_lines(spark, data_dir, BALANCE_SHEET, INCOME_STATEMENT)
    )
    return audits.summarize_period_coverage(tables["BP"], tables["DRE"])


def verdict_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each status for the four accounting audits."""
    tables = _split_by_statement_type(
        build_repaired_lines(spark, data_dir, *STATEMENTS)
    )
    balance_lines = tables["BP"]
    income_lines = tables["DRE"]
    cashflow_lines = tables["DFC"]
    return audits.count_all_audit_statuses(
        audits.audit_root_balance(balance_lines),
        audits.audit_cascade(income_lines),
        audits.audit_cashflow_identity(cashflow_lines),
        audits.reconcile_cash(cashflow_lines, balance_lines),
    )


def worst_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the periods with the largest balance and cash-flow discrepancies."""
    tables = _split_by_statement_type(
        build_repaired_lines(spark, data_dir, BALANCE_SHEET, CASH_FLOW)
    )
    return audits.worst_gaps(
        audits.audit_root_balance(tables["BP"]),
        audits.audit_cashflow_identity(tables["DFC"]),
    )


def reconciliation_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-priority cash reconciliation cases for review."""
    return audits.triage_reconciliation(cash_reconciliation(spark, data_dir))


def filing_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main cash-flow accounts of periods that passed only as an exchange-rate effect."""
    cashflow_lines = materialize_reported_lines(spark, data_dir, CASH_FLOW)
    audit = audits.audit_cashflow_identity(cashflow_lines)
    flagged_periods = audit.filter(col("status_identidade") == audits.EXCHANGE_EFFECT)
    return audits.lookup_period_accounts(cashflow_lines, flagged_periods)


def quality_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each statement's volume, statuses, repairs and hierarchy as pass, warning or failure."""
    return _evaluate_gates(
        build_repaired_lines(spark, data_dir, *STATEMENTS), *STATEMENTS
    )


def scorecard_bp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six acceptance checks for the balance sheet."""
    return _build_scorecard(spark, data_dir, BALANCE_SHEET)


def scorecard_dre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven acceptance checks for the income statement."""
    return _build_scorecard(spark, data_dir, INCOME_STATEMENT, BALANCE_SHEET)


def scorecard_dfc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven acceptance checks for the cash-flow statement."""
    return _build_scorecard(spark, data_dir, CASH_FLOW, BALANCE_SHEET)


def sanity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run curation and the 20 audit checks, then approve or reject each stored statement."""
    lake = create_scratch_lake(spark)
    Curation(ParquetFolder(spark, data_dir), lake.curated).run()
    return summarize_audit(audit_statements(lake.curated, lake.reports))


def audit_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run curation, then write and return all balance and cash findings (failures and notes)."""
    lake = create_scratch_lake(spark)
    Curation(ParquetFolder(spark, data_dir), lake.curated).run()
    return review_statements(lake.curated, lake.reports)


def _evaluate_gates(lines: DataFrame, *statements: StatementConfig) -> DataFrame:
    filings = identities.compute_filing_statuses(
        lines, statements, **scorecards.build_gate_aggregates()
    )
    return scorecards.evaluate_gate_counts(filings, statements)


def _build_scorecard(
    spark: SparkSession,
    data_dir: str,
    target: StatementConfig,
    *references: StatementConfig
) -> DataFrame:
    tables = _split_by_statement_type(
        build_repaired_lines(spark, data_dir, target, *references)
    )
    gates = _evaluate_gates(tables[target.kind], target)
    return scorecards.build_scorecards(
        gates, scorecards.find_violations(tables, [target])
    ).drop("statement")


def _split_by_statement_type(lines: DataFrame) -> dict[str, DataFrame]:
    return {
        statement.kind: filter_by_statement_type(lines, statement.kind)
        for statement in STATEMENTS
    }
