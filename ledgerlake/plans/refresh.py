"""End-to-end pipeline from landed files to data quality scorecards."""

from dataclasses import replace

from pyspark.sql import DataFrame

from ledgerlake.operators.deliveries import LoadScope
from ledgerlake.plans.bronze import load_bronze
from ledgerlake.plans.reports import audit_statements
from ledgerlake.plans.silver import Curation
from ledgerlake.presets import (
    ANNUAL_DATASET,
    DEFAULT_OPTIONS,
    REGISTRY_DATASET,
    CurationOptions,
)
from ledgerlake.sources.tables import EmptyFallbackSource
from ledgerlake.sources.warehouse import Lake


def refresh_lake(
    landed_df: DataFrame,
    lake: Lake,
    year_scope: LoadScope | None = None,
    options: CurationOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Ingest pending registry and annual files, run curation and return the 20 check results.

    A raw table with no source files is treated as empty, so it surfaces as a failed check
    without blocking the audit of the other statements.
    """
    scope = replace(
        year_scope or LoadScope(), datasets=(REGISTRY_DATASET, ANNUAL_DATASET)
    )
    load_bronze(landed_df, lake, scope)
    Curation(EmptyFallbackSource(lake.raw), lake.curated, options).run()
    return audit_statements(lake.curated, lake.reports)
