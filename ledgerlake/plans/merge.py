"""Incrementally merge newly loaded lines into the consolidated table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from ledgerlake.errors import StateMismatchError
from ledgerlake.frames import filter_by_keys, union_by_name
from ledgerlake.functions.amounts import null_to_zero
from ledgerlake.operators.curation import build_consolidated_lines
from ledgerlake.operators.lines import (
    get_failed_lines,
    get_passed_lines,
    validate_lines,
)
from ledgerlake.operators.selection import (
    select_consolidation_universe,
    restrict_to_universe,
)
from ledgerlake.operators.versions import filter_by_periods, get_latest_versions
from ledgerlake.plans.silver import get_rejected_table_name, get_versions_table_name
from ledgerlake.presets import CONSOLIDATED_TABLE
from ledgerlake.schemas import (
    AMOUNT,
    IS_LEAF,
    LINE_ORDER,
    PERIOD_KEY,
    SOURCE_FILING_KEY,
    SOURCE_PERIOD_KEY,
    VERSION,
)
from ledgerlake.sources.scratch import materialize, scratch_scope
from ledgerlake.sources.tables import require_tables
from ledgerlake.sources.warehouse import Warehouse


def merge_restatements(
    raw: DataFrame,
    registry: DataFrame,
    curated: Warehouse,
    batch: str,
    target: str = CONSOLIDATED_TABLE,
) -> None:
    """Merge raw lines so the table matches a full rebuild with the default consolidation settings.

    A higher version replaces the period for its source, an equal version appends lines and a lower
    version is ignored. Only periods with new lines are rewritten, across all sources because leaf
    flags depend on all of them. Duplicate lines are valid, so ``batch`` is the idempotency key:
    each table applies a batch once, and a rerun completes any outstanding writes. Rebuilding the
    table resets its batch history.
    """
    if not batch:
        raise ValueError("A merge needs a batch name.")
    require_tables(
        curated,
        [target, get_versions_table_name(target)],
        "Run the curation step 'consolidar' first.",
    )
    lines_table = curated.table(target)
    versions_table = curated.table(get_versions_table_name(target))
    if lines_table.batches()[0] != versions_table.batches()[0]:
        raise StateMismatchError(
            f"The last rebuild of {target} was cut short; run it again first."
        )
    if lines_table.has_batch(batch):
        return
    with scratch_scope(curated.spark):
        validated = materialize(validate_lines(raw), "screened")
        curated.table(get_rejected_table_name(target)).append(
            get_failed_lines(validated), batch=batch
        )
        universe = select_consolidation_universe(registry)
        new_lines = materialize(
            restrict_to_universe(get_passed_lines(validated), universe), "arrivals"
        )

        # Read the versions table: a current version with only zero amounts has no stored lines.
        existing_versions = filter_by_keys(versions_table.read(), new_lines, PERIOD_KEY)
        versions = materialize(
            get_latest_versions(union_by_name([existing_versions, new_lines])),
            "versions",
        )
        periods = versions.select(*PERIOD_KEY).distinct()
        versions_table.append(versions, replacing=periods, batch=batch)

        candidates = union_by_name(
            [filter_by_periods(lines_table.read(), periods), new_lines]
        )
        merged = build_consolidated_lines(
            materialize(candidates, "candidates"), versions
        )
        lines_table.append(merged, replacing=periods, batch=batch, sort_by=LINE_ORDER)


def summarize_merge_outcomes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return totals and the merge outcome (inserted, replaced or kept) per source and period."""
    totals = after.groupBy(*SOURCE_FILING_KEY).agg(
        count("*").alias("line_count"),
        count_if(IS_LEAF).alias("leaves"),
        null_to_zero(F.sum(AMOUNT)).alias("total"),
    )
    previous_versions = get_latest_versions(before).withColumnRenamed(
        VERSION, "earlier"
    )
    outcome = (
        when(col("earlier").isNull(), "inserted")
        .when(col("earlier") != col(VERSION), "replaced")
        .otherwise("kept")
    )
    return totals.join(previous_versions, [*SOURCE_PERIOD_KEY], "left").select(
        *totals.columns, outcome.alias("outcome")
    )
