"""Multi-table reports, written to a separate warehouse without modifying their inputs."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from ledgerlake.concurrency import run_concurrently
from ledgerlake.frames import union_by_name
from ledgerlake.operators import audits, selection
from ledgerlake.operators.profiles import aggregate_by_statement
from ledgerlake.operators.scorecards import (
    find_violations,
    evaluate_quality_gates,
    summarize_scorecards,
    build_scorecards,
)
from ledgerlake.plans.silver import read_curated
from ledgerlake.presets import REGISTRY_TABLE, STATEMENTS
from ledgerlake.schemas import REGISTRY_SCHEMA
from ledgerlake.session import tasks_sized_for
from ledgerlake.sources.scratch import materialize, scratch_scope
from ledgerlake.sources.tables import TableSource, require_tables
from ledgerlake.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def report_universe(raw: TableSource, reports: Warehouse) -> DataFrame:
    """Write the company selection funnel and universe profiles, and return the one-row summary."""
    require_tables(raw, [REGISTRY_TABLE], "Run 'ingest' for the dataset cad first.")
    registry_df = raw.read(REGISTRY_TABLE, REGISTRY_SCHEMA)
    universe_df = selection.select_consolidation_universe(registry_df)
    report_dfs = {
        "universe_summary": selection.summarize_universe(registry_df),
        "selection_funnel": selection.compute_selection_funnel(registry_df),
        "excluded_sectors": selection.count_exclusions_by_sector(registry_df),
        "universe_distributions": selection.compute_distributions(universe_df),
        "modal_categories": selection.get_modal_categories(universe_df),
    }
    _write_reports(report_dfs, reports)
    return reports.read("universe_summary")


def audit_statements(curated: TableSource, reports: Warehouse) -> DataFrame:
    """Run the 20 data quality checks on the curated statements, then write and return the results.

    Results go to the ``checks`` table. Each check that reports violating rows writes them to its
    own table, such as ``bp_equation`` or ``dre_duplicates``, which is empty if the check passed.
    The ``review_statements`` tables are also written.
    """
    review_statements(curated, reports)
    tables = read_curated(curated)
    violations = find_violations(tables)
    table_names = {
        (kind, check): f"{kind.lower()}_{check}" for kind, check in violations
    }
    lines_df = union_by_name(tables.values())
    report_dfs = {table_names[check]: df for check, df in violations.items()}
    with tasks_sized_for(lines_df):
        _write_reports(
            {"quality_gates": evaluate_quality_gates(lines_df), **report_dfs}, reports
        )

    stored_violations = {
        check: reports.read(name) for check, name in table_names.items()
    }
    checks_df = build_scorecards(reports.read("quality_gates"), stored_violations)
    row_counts_df = aggregate_by_statement(
        lines_df, STATEMENTS, total_linhas=count("*")
    )
    _write_reports({"checks": checks_df.join(row_counts_df, "statement")}, reports)
    return reports.read("checks")


def review_statements(curated: TableSource, reports: Warehouse) -> DataFrame:
    """Write and return findings for analyst review, including those that fail no check.

    Writes ``audit_findings``, ``worst_gaps``, ``reconciliation_triage`` and ``verdict_counts``.
    Each audit is evaluated once and reused across these tables.
    """
    tables = read_curated(curated)
    with scratch_scope(reports.spark), tasks_sized_for(union_by_name(tables.values())):
        audit_dfs = [
            audits.audit_root_balance(tables["BP"]),
            audits.audit_cashflow_identity(tables["DFC"]),
            audits.reconcile_cash(tables["DFC"], tables["BP"]),
        ]
        write_tasks = [partial(materialize, df, "audit") for df in audit_dfs]
        balance_df, cashflow_df, reconciliation_df = run_concurrently(
            reports.spark, write_tasks
        )
        cascade_df = audits.audit_cascade(tables["DRE"])
        report_dfs = {
            "audit_findings": audits.audit_findings(
                balance_df, cashflow_df, reconciliation_df
            ),
            "worst_gaps": audits.worst_gaps(balance_df, cashflow_df),
            "reconciliation_triage": audits.triage_reconciliation(reconciliation_df),
            "verdict_counts": audits.count_all_audit_statuses(
                balance_df, cascade_df, cashflow_df, reconciliation_df
            ),
        }
        _write_reports(report_dfs, reports)
    logger.info(
        "Explained cash differences: %s", count_explained_cash_differences(reports)
    )
    return reports.read("audit_findings")


def count_explained_cash_differences(reports: Warehouse) -> dict[str, int]:
    """Count the periods in the latest review for each accepted cash difference reason."""
    reasons = audits.CASH_EXPLANATIONS
    counts_df = reports.read("verdict_counts").filter(col("verdict").isin(*reasons))
    return dict.fromkeys(reasons, 0) | dict(counts_df.select("verdict", "n").collect())


def summarize_audit(checks_df: DataFrame) -> DataFrame:
    """Summarize the output of ``audit_statements`` into an approval status per statement."""
    return summarize_scorecards(checks_df, "total_linhas").orderBy("statement")


def _write_reports(report_dfs: Mapping[str, DataFrame], reports: Warehouse) -> None:
    write_tasks = [
        partial(reports.table(name).replace, df, allow_empty=True)
        for name, df in report_dfs.items()
    ]
    run_concurrently(reports.spark, write_tasks)
