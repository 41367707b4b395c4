"""Shared input stages for queries, computed from a folder of raw tables.

The values match the stored curated tables, but each query starts from the earliest stage that
has what it needs, which avoids unnecessary joins and columns.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from ledgerlake.operators.curation import (
    select_current_lines,
    select_current_versions,
    repair_statements,
)
from ledgerlake.operators.hierarchy import flag_leaves
from ledgerlake.operators.labels import normalize_labels
from ledgerlake.operators.lines import get_exercise_lines, filter_by_statement_type
from ledgerlake.operators.selection import (
    attach_sector,
    select_consolidation_universe,
    eligible_companies,
)
from ledgerlake.operators.versions import get_latest_versions
from ledgerlake.plans.silver import Curation, read_statements
from ledgerlake.presets import REGISTRY_TABLE, StatementConfig, VersionOrder
from ledgerlake.schemas import (
    ACCOUNT_KEY,
    AMOUNT,
    COMPANY_NAME,
    LABEL,
    LOADED_AT,
    REBUILT,
    REGISTRY_SCHEMA,
    SECTOR,
    STATEMENT,
    YEAR,
)
from ledgerlake.sources.scratch import materialize, create_scratch_folder
from ledgerlake.sources.tables import ParquetFolder
from ledgerlake.sources.warehouse import Lake

# Queries that replay two deliveries treat rows loaded before this cutoff as the first delivery.
FIRST_DELIVERY_END = "2025-05-15"


@dataclass(frozen=True)
class LoadCutoffSource(ParquetFolder):
    """A source with the full registry but only the statement rows loaded before ``cutoff``."""

    cutoff: str

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table as of the cutoff. The registry is not filtered."""
        df = super().read(name, schema)
        return df if name == REGISTRY_TABLE else df.filter(col(LOADED_AT) < self.cutoff)


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty temporary lake that is deleted by the time the application exits."""
    return Lake(spark, create_scratch_folder(spark, "lake"))


def create_scratch_curation_job(spark: SparkSession, data_dir: str) -> Curation:
    """Create a curation job that reads raw tables from ``data_dir`` and writes to an empty lake."""
    return Curation(ParquetFolder(spark, data_dir), create_scratch_lake(spark).curated)


def read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the company registry."""
    return ParquetFolder(spark, data_dir).read(REGISTRY_TABLE, REGISTRY_SCHEMA)


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the seven annual statement tables."""
    return read_statements(ParquetFolder(spark, data_dir))


def read_universe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the consolidated lines without computing leaf flags."""
    lines = get_exercise_lines(read_raw_lines(spark, data_dir))
    universe = select_consolidation_universe(read_registry(spark, data_dir))
    return select_current_lines(lines, select_current_versions(lines, universe))


def read_eligible_lines(
    spark: SparkSession, data_dir: str, order: VersionOrder = VersionOrder.NUMERIC
) -> DataFrame:
    """Like ``read_universe_lines``, for eligible companies. The version join adds their sector."""
    lines = get_exercise_lines(read_raw_lines(spark, data_dir))
    companies = eligible_companies(read_registry(spark, data_dir))
    versions = attach_sector(get_latest_versions(lines, order), companies)
    return select_current_lines(lines, materialize(versions, "versions"))


def materialize_with_leaf_flags(lines: DataFrame, *columns: str) -> DataFrame:
    """Materialize the keys, amount and given columns for reuse, then flag leaf accounts."""
    return flag_leaves(
        materialize(lines.select(*ACCOUNT_KEY, STATEMENT, AMOUNT, *columns), "lines")
    )


def labelled_lines(
    spark: SparkSession, data_dir: str, *statements: StatementConfig
) -> DataFrame:
    """Read the given statements' eligible lines with canonical labels, for single-pass use."""
    return _filter_and_normalize_labels(
        read_eligible_lines(spark, data_dir), statements
    )


def materialize_account_lines(
    spark: SparkSession, data_dir: str, *statements: StatementConfig
) -> DataFrame:
    """Like ``labelled_lines``, but with leaf flags and materialized for reuse."""
    lines = materialize_with_leaf_flags(
        read_eligible_lines(spark, data_dir), LABEL, COMPANY_NAME, SECTOR, YEAR
    )
    return _filter_and_normalize_labels(lines, statements)


def build_repaired_lines(
    spark: SparkSession, data_dir: str, *statements: StatementConfig
) -> DataFrame:
    """Like ``materialize_account_lines``, but with amounts repaired as in the curated tables."""
    return repair_statements(
        materialize_account_lines(spark, data_dir, *statements), statements
    )


def materialize_reported_lines(
    spark: SparkSession, data_dir: str, *statements: StatementConfig
) -> DataFrame:
    """Materialize ``labelled_lines`` for reuse, without leaf flags or repairs.

    Leaf flags depend on all statements. Skipping them means only the requested ones are written.
    """
    lines = labelled_lines(spark, data_dir, *statements)
    projected = lines.select(*ACCOUNT_KEY, STATEMENT, AMOUNT, LABEL, COMPANY_NAME)
    return materialize(projected, "lines").withColumn(REBUILT, lit(False))


def _filter_and_normalize_labels(
    lines: DataFrame, statements: Sequence[StatementConfig]
) -> DataFrame:
    statement_types = [statement.kind for statement in statements]
    return normalize_labels(
        filter_by_statement_type(lines, *statement_types), statements
    )
