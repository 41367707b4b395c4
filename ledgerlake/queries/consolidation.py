"""Queries for consolidating raw statement lines and comparing filing versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerlake.operators import curation, lines, versions
from ledgerlake.operators.selection import select_consolidation_universe
from ledgerlake.plans import merge
from ledgerlake.plans.silver import Curation, get_rejected_table_name, set_aside
from ledgerlake.presets import (
    CONSOLIDATED_TABLE,
    HISTORY_TABLE,
    PRIOR_EXERCISE,
    UNCURATED_STATEMENTS,
)
from ledgerlake.queries.inputs import (
    FIRST_DELIVERY_END,
    LoadCutoffSource,
    read_raw_lines,
    read_registry,
    create_scratch_curation_job,
    create_scratch_lake,
)
from ledgerlake.schemas import AMOUNT, CODE, LABEL, LOADED_AT, SOURCE_FILING_KEY
from ledgerlake.sources.scratch import materialize

_VERSION_COLUMNS = (*SOURCE_FILING_KEY, CODE, LABEL, AMOUNT)


def rejected_lines(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Quarantine and return lines with an invalid company, date, version, code or amount."""
    curated = create_scratch_lake(spark).curated
    set_aside(
        lines.get_rejected_lines(read_raw_lines(spark, data_dir)),
        curated,
        CONSOLIDATED_TABLE,
        strict,
    )
    return curated.read(get_rejected_table_name(CONSOLIDATED_TABLE))


def typed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid lines with parsed dates, amounts in currency units and a statement type."""
    return lines.parse_valid_lines(read_raw_lines(spark, data_dir))


def lenient_amount_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals for the raw filings, treating invalid amounts as zero."""
    return lines.compute_lenient_amount_totals(read_raw_lines(spark, data_dir))


def latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current-year lines of each period's latest version, per source table."""
    return versions.latest_version(_materialize_all_versions(spark, data_dir))


def latest_version_text_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest lines by lexicographic version, flagged where a higher version exists."""
    return versions.get_latest_lines_by_text_order(
        _materialize_all_versions(spark, data_dir)
    )


def version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods whose statements have different latest versions, and list the stale tables."""
    return versions.find_version_conflicts(
        versions.get_latest_versions(_read_all_versions(spark, data_dir))
    )


def restatement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts that each restatement added, removed or changed."""
    return versions.diff_restatements(_materialize_all_versions(spark, data_dir))


def comparative_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prior-year comparatives that differ from the company's latest filing for that year."""
    raw_df = read_raw_lines(spark, data_dir)
    return versions.find_comparative_differences(
        lines.get_exercise_lines(raw_df),
        lines.get_exercise_lines(raw_df, PRIOR_EXERCISE),
    )


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the point-in-time history of each account's amount across loads."""
    job = create_scratch_curation_job(spark, data_dir)
    job.store_history()
    return job.curated.read(HISTORY_TABLE)


def consolidate_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the latest, unit-scaled, non-zero lines of all seven statement tables."""
    job = create_scratch_curation_job(spark, data_dir)
    job.consolidate()
    return job.curated.read(CONSOLIDATED_TABLE)


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw table's rows by consolidation stage."""
    universe_df = select_consolidation_universe(read_registry(spark, data_dir))
    return curation.count_rows_by_stage(read_raw_lines(spark, data_dir), universe_df)


def conform_other_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the three uncurated statements to the curated statement schema."""
    universe_df = select_consolidation_universe(read_registry(spark, data_dir))
    parsed_df = materialize(_read_all_versions(spark, data_dir), "lines")
    consolidated_df = curation.consolidate(parsed_df, universe_df).lines
    return curation.conform_schema(
        lines.filter_by_statement_type(consolidated_df, *UNCURATED_STATEMENTS)
    )


def merge_restatements(
    spark: SparkSession, data_dir: str, cutoff: str = FIRST_DELIVERY_END
) -> DataFrame:
    """Consolidate rows loaded before ``cutoff``, merge the rest and return each period's outcome."""
    curated = create_scratch_lake(spark).curated
    Curation(LoadCutoffSource(spark, data_dir, cutoff), curated).consolidate()
    pre_merge_df = curated.read(CONSOLIDATED_TABLE)
    incremental_df = read_raw_lines(spark, data_dir).filter(col(LOADED_AT) >= cutoff)
    merge.merge_restatements(
        incremental_df, read_registry(spark, data_dir), curated, batch=f"since-{cutoff}"
    )
    return merge.summarize_merge_outcomes(
        pre_merge_df, curated.read(CONSOLIDATED_TABLE)
    )


def _read_all_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.get_exercise_lines(read_raw_lines(spark, data_dir))


def _materialize_all_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the lines so version selection and line lookup share one validation pass."""
    return materialize(
        _read_all_versions(spark, data_dir).select(*_VERSION_COLUMNS), "lines"
    )
