"""Queries that build the three curated statements, end to end or one stage at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerlake.concurrency import run_concurrently
from ledgerlake.frames import union_by_name
from ledgerlake.operators import hierarchy, identities, labels
from ledgerlake.operators.lines import filter_by_statement_type
from ledgerlake.plans.silver import Curation, summarize_steps
from ledgerlake.plans.sql_access import YEARLY_TOTALS_SQL, query_curated
from ledgerlake.presets import (
    BALANCE_SHEET,
    CASH_FLOW,
    INCOME_STATEMENT,
    STATEMENTS,
    LabelScope,
    ParentRepair,
    StatementConfig,
    VersionOrder,
)
from ledgerlake.queries.inputs import (
    FIRST_DELIVERY_END,
    LoadCutoffSource,
    materialize_account_lines,
    read_eligible_lines,
    labelled_lines,
    read_raw_lines,
    build_repaired_lines,
    create_scratch_curation_job,
    materialize_with_leaf_flags,
)
from ledgerlake.schemas import (
    ACCOUNT_KEY,
    AMOUNT,
    LABEL,
    REBUILT,
    RENAMED,
    REPORTED_LABEL,
    STATEMENT,
)
from ledgerlake.session import tasks_sized_for


def curate_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five curation steps in order and summarize each step's output table."""
    job = create_scratch_curation_job(spark, data_dir)
    job.run()
    return summarize_steps(job.curated)


def curated_sql_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the first delivery and then the full dataset, running the same SQL after each."""
    full_job = create_scratch_curation_job(spark, data_dir)
    initial_job = Curation(
        LoadCutoffSource(spark, data_dir, FIRST_DELIVERY_END), full_job.curated
    )
    results = []
    for run_number, job in enumerate((initial_job, full_job), start=1):
        job.run()
        totals = query_curated(full_job.curated, YEARLY_TOTALS_SQL)
        results.append(totals.select(lit(run_number).alias("run_no"), "*"))
    return union_by_name(results)


def balance_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the curated balance sheet, with repaired totals and a balance status."""
    return _curate_and_read_statement(spark, data_dir, BALANCE_SHEET)


def income_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the curated income statement, with its gross profit check status."""
    return _curate_and_read_statement(spark, data_dir, INCOME_STATEMENT)


def cashflow_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the curated cash-flow statement, with its change-in-cash check status."""
    return _curate_and_read_statement(spark, data_dir, CASH_FLOW)


def normalize_labels_bp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported and canonical account labels of each balance-sheet line."""
    return _build_label_comparison(spark, data_dir, BALANCE_SHEET)


def normalize_labels_dre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported and canonical account labels of each income-statement line."""
    return _build_label_comparison(spark, data_dir, INCOME_STATEMENT)


def normalize_labels_dfc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported and canonical account labels of each cash-flow line."""
    return _build_label_comparison(spark, data_dir, CASH_FLOW)


def level_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each code's first five hierarchy levels using a lookup shared by all companies."""
    return _build_level_labels(spark, data_dir, LabelScope.GLOBAL)


def level_labels_per_filing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each account's first five hierarchy levels using the labels in its own filing."""
    return _build_level_labels(spark, data_dir, LabelScope.FILING)


def rebuild_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return balance-sheet lines with each mismatched parent amount replaced by its leaf sum."""
    repaired = hierarchy.rebuild_parents(
        materialize_account_lines(spark, data_dir, BALANCE_SHEET)
    )
    return repaired.select(*ACCOUNT_KEY, "reported", "leaf_sum", AMOUNT, REBUILT)


def rebuild_parents_table_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the legacy repair: a mismatch in one filing overwrites that account in every filing."""
    lines = materialize_account_lines(spark, data_dir, BALANCE_SHEET)
    repaired = hierarchy.rebuild_parents(lines, ParentRepair.TABLE_WIDE)
    return repaired.select(*ACCOUNT_KEY, "reported", "child_sum", AMOUNT, REBUILT)


def rebuild_parents_bottom_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair balance-sheet accounts bottom-up so each parent matches the sum of its children."""
    return hierarchy.rebuild_bottom_up(labelled_lines(spark, data_dir, BALANCE_SHEET))


def balance_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each filing's assets equal its liabilities plus equity after parent repair."""
    return identities.check_identity(
        rebuild_parents(spark, data_dir), BALANCE_SHEET.identity
    )


def legacy_balance_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find filings whose balance status differs under the legacy version ordering and repair.

    A status is null when its rule set selects a different version for the period.
    """
    lines = materialize_with_leaf_flags(
        read_eligible_lines(spark, data_dir, VersionOrder.TEXT)
    )
    balance_lines = filter_by_statement_type(lines, BALANCE_SHEET.kind)
    repaired = hierarchy.rebuild_parents(balance_lines, ParentRepair.TABLE_WIDE)
    legacy_statuses = identities.check_identity(repaired, BALANCE_SHEET.identity)
    return identities.find_status_changes(
        balance_status(spark, data_dir), legacy_statuses
    )


def income_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each filing's revenue plus cost (a negative amount) equals its gross profit."""
    lines = labelled_lines(spark, data_dir, INCOME_STATEMENT)
    return identities.check_identity(lines, INCOME_STATEMENT.identity)


def cashflow_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each filing's three cash flows sum to its change in cash."""
    return identities.check_identity(
        labelled_lines(spark, data_dir, CASH_FLOW), CASH_FLOW.identity
    )


def validation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of checkable filings that satisfy each statement's accounting identity."""
    repaired = build_repaired_lines(spark, data_dir, *STATEMENTS)
    return identities.validation_rate(identities.compute_filing_statuses(repaired))


def _curate_and_read_statement(
    spark: SparkSession, data_dir: str, statement: StatementConfig
) -> DataFrame:
    job = create_scratch_curation_job(spark, data_dir)
    run_concurrently(spark, [job.select_companies, job.consolidate])
    job.store_statement(statement)
    return job.curated.read(statement.table)


def _build_label_comparison(
    spark: SparkSession, data_dir: str, statement: StatementConfig
) -> DataFrame:
    lines = labelled_lines(spark, data_dir, statement)
    return lines.select(*ACCOUNT_KEY, REPORTED_LABEL, LABEL, RENAMED)


def _build_level_labels(
    spark: SparkSession, data_dir: str, scope: LabelScope
) -> DataFrame:
    with tasks_sized_for(read_raw_lines(spark, data_dir)):
        labelled = labels.build_level_labels(
            labelled_lines(spark, data_dir, *STATEMENTS), scope
        )
    return labelled.withColumnRenamed(STATEMENT, "statement")
