"""Queries on the company registry."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import selection
from ledgerlake.plans.reports import report_universe
from ledgerlake.presets import COMPANIES_TABLE
from ledgerlake.queries.inputs import (
    read_registry,
    create_scratch_curation_job,
    create_scratch_lake,
    read_universe_lines,
)
from ledgerlake.schemas import LINEAGE_COLUMNS
from ledgerlake.sources.tables import ParquetFolder


def eligible_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the active, listed, operating, non-financial companies."""
    job = create_scratch_curation_job(spark, data_dir)
    job.select_companies()
    return job.curated.read(COMPANIES_TABLE)


def consolidation_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the broader company set used for consolidation, which includes property managers."""
    return selection.select_consolidation_universe(read_registry(spark, data_dir)).drop(
        *LINEAGE_COLUMNS
    )


def universe_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the selection funnel and profile reports, and return the universe summary."""
    return report_universe(
        ParquetFolder(spark, data_dir), create_scratch_lake(spark).reports
    )


def selection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the registry rows remaining after each successive selection rule."""
    return selection.compute_selection_funnel(read_registry(spark, data_dir))


def excluded_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active, listed, operating companies excluded only because of their sector."""
    return selection.count_exclusions_by_sector(read_registry(spark, data_dir))


def universe_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the selected companies by sector, state, control type and registration category."""
    return selection.compute_distributions(consolidation_universe(spark, data_dir))


def modal_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent sector, state and control type among the selected companies."""
    return selection.get_modal_categories(consolidation_universe(spark, data_dir))


def registry_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic five-row preview of the registry."""
    return selection.preview_registry(read_registry(spark, data_dir))


def registry_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the join fan-out of each company's lines if the registry were not deduplicated."""
    return selection.compute_registry_fanout(
        read_registry(spark, data_dir), read_universe_lines(spark, data_dir)
    )
