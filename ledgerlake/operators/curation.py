"""Curation pipelines: raw to consolidated lines, and consolidated lines to curated statements."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from ledgerlake.concurrency import run_concurrently
from ledgerlake.frames import (
    with_join_hint,
    join_lookup,
    lowercase_column_names,
    union_by_name,
)
from ledgerlake.functions.amounts import null_to_zero, scale_amount
from ledgerlake.functions.text import account_full_name
from ledgerlake.operators.hierarchy import (
    account_leaf_sums,
    apply_leaf_sums,
    select_lines_with_leaf_flag,
    find_parent_accounts,
    rebuild_parents,
)
from ledgerlake.operators.identities import join_filing_status, compute_filing_statuses
from ledgerlake.operators.labels import (
    join_level_labels,
    code_labels,
    common_labels,
    normalize_labels,
    get_uncommon_level_labels,
    with_common_labels,
)
from ledgerlake.operators.lines import (
    in_exercise,
    is_valid_line,
    drop_zero_amounts,
    filter_by_statement_type,
)
from ledgerlake.operators.selection import attach_sector, restrict_to_universe
from ledgerlake.operators.versions import filter_by_versions, get_latest_versions
from ledgerlake.presets import (
    CURRENT_EXERCISE,
    DEFAULT_OPTIONS,
    NOT_APPLICABLE,
    STATEMENTS,
    CurationOptions,
    ParentRepair,
    StatementConfig,
)
from ledgerlake.schemas import (
    ACCOUNT_KEY,
    CODE,
    COMPANY,
    CONSOLIDATED_SCHEMA,
    CURATED_SCHEMA,
    FILING,
    LABEL,
    LINE_ORDER,
    REBUILT,
    RENAMED,
    SOURCE_TABLE,
    SOURCE_FILING_KEY,
    STATEMENT,
    STATUS,
)
from ledgerlake.sources.scratch import materialize

# Legacy names of the status column.
STATUS_ALIASES = ("status_dfc", "status_balanco")


def select_current_versions(
    lines: DataFrame, universe: DataFrame, options: CurationOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the latest version per source table and period for the companies in ``universe``.

    The result is materialized so that its size is known before any lines are shuffled.
    """
    latest_versions = get_latest_versions(lines, options.version_order)
    return materialize(restrict_to_universe(latest_versions, universe), "versions")


def select_current_lines(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the non-zero lines that match ``versions``, with any extra columns from ``versions``.

    ``select_current_versions`` already restricts versions to the universe, so one join applies both
    filters. It runs before zero amounts are dropped, so an all-zero version supersedes older ones.
    """
    return drop_zero_amounts(filter_by_versions(lines, with_join_hint(versions)))


def build_consolidated_lines(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Return ``select_current_lines`` with a leaf flag. Only one join shuffles full rows."""
    parents = materialize(
        find_parent_accounts(select_current_lines(lines, versions)), "parents"
    )
    return select_lines_with_leaf_flag(drop_zero_amounts(lines), versions, parents).to(
        CONSOLIDATED_SCHEMA
    )


class Consolidation(NamedTuple):
    """The consolidated lines and their source versions."""

    lines: DataFrame
    versions: DataFrame


def consolidate(
    lines: DataFrame, universe: DataFrame, options: CurationOptions = DEFAULT_OPTIONS
) -> Consolidation:
    """Select the latest non-zero lines for the companies in ``universe`` and add a leaf flag.

    The keys of the typed ``lines`` are read three times, so they should come from a stored table.
    """
    versions = select_current_versions(lines, universe, options)
    consolidated = build_consolidated_lines(lines, versions)
    if not options.dedupe_registry:
        consolidated = restrict_to_universe(consolidated, universe, dedupe=False)
    return Consolidation(consolidated.to(CONSOLIDATED_SCHEMA), versions)


def count_rows_by_stage(raw: DataFrame, universe: DataFrame) -> DataFrame:
    """Count the rows of each raw table that remain after each consolidation stage.

    A single scan computes per-filing counts for the row-level filters. The filing-level filters
    are then applied to those counts, so the lines are never rescanned.
    """
    amount = scale_amount(col("vl_conta"), col("escala_moeda"), col(CODE))
    is_current = col("usable") & in_exercise(CURRENT_EXERCISE)
    counts = (
        raw.withColumn("usable", is_valid_line())
        .groupBy(col("source_table").alias(SOURCE_TABLE), *FILING)
        .agg(
            count("*").alias("raw_rows"),
            count_if("usable").alias("well_formed"),
            count_if(is_current).alias("current_exercise"),
            count_if(is_current & ~amount.eqNullSafe(0)).alias("nonzero"),
        )
    )
    filing_counts = materialize(counts, "filing-counts")
    latest_versions = get_latest_versions(
        filing_counts.filter(col("current_exercise") > 0)
    )
    companies = universe.select(COMPANY).distinct().withColumn("selected", lit(True))
    filing_flags = join_lookup(
        latest_versions.withColumn("newest", lit(True)), companies, [COMPANY]
    )

    def sum_if(count_col: str, flag_col: str) -> Column:
        return null_to_zero(F.sum(when(col(flag_col), col(count_col))))

    return (
        join_lookup(filing_counts, filing_flags, SOURCE_FILING_KEY)
        .groupBy(col(SOURCE_TABLE).alias("source_table"))
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("raw_rows", "well_formed", "current_exercise")
            ),
            sum_if("current_exercise", "newest").alias("latest_version"),
            sum_if("current_exercise", "selected").alias("in_universe"),
            sum_if("nonzero", "selected").alias("nonzero"),
        )
    )


def repair_statements(
    lines: DataFrame,
    statements: Sequence[StatementConfig] = STATEMENTS,
    options: CurationOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Rebuild parent totals in the statements that allow it; the others stay as reported."""
    statement_dfs = [
        rebuild_parents(
            filter_by_statement_type(lines, statement.kind), options.parent_repair
        )
        for statement in statements
        if statement.repairs_parents
    ]
    passthrough_types = [
        statement.kind for statement in statements if not statement.repairs_parents
    ]
    if passthrough_types:
        statement_dfs.append(
            filter_by_statement_type(lines, *passthrough_types).withColumn(
                REBUILT, lit(False)
            )
        )
    return union_by_name(statement_dfs)


def curate_statement(
    consolidated: DataFrame,
    companies: DataFrame,
    statement: StatementConfig,
    options: CurationOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Build one curated statement with canonical labels, level labels, repairs and statuses.

    Sector, repair and status are computed on a narrow projection and stored in one lookup, and the
    level labels in another, so full rows are joined only twice. Both lookups are materialized and
    sized, so that lines are shuffled only when a lookup is too large to broadcast.

    Each partition is sorted by ``LINE_ORDER``. The most frequent level labels are added after the
    sort, so that tasks do not buffer a copy of them for every row.
    """
    scope = options.label_scope
    lines = normalize_labels(
        filter_by_statement_type(consolidated, statement.kind), [statement]
    )
    selected_lines = attach_sector(lines, companies, options.dedupe_registry)
    lines_with_status, labels = run_concurrently(
        lines.sparkSession,
        [
            lambda: _judge(lines, companies, statement, options),
            lambda: code_labels(selected_lines, scope),
        ],
    )
    frequent_labels = common_labels(labels, scope)
    level_labels = get_uncommon_level_labels(
        selected_lines, scope, labels, frequent_labels
    )
    sorted_lines = join_level_labels(
        lines_with_status, level_labels, scope, lines
    ).sortWithinPartitions(*LINE_ORDER)
    labelled_lines = with_common_labels(sorted_lines, frequent_labels)
    if statement.keeps_reported_marker:
        labelled_lines = labelled_lines.withColumn(
            "st_conta_fixa_reportada", col("st_conta_fixa")
        )
    return conform_schema(labelled_lines)


def _judge(
    lines: DataFrame,
    companies: DataFrame,
    statement: StatementConfig,
    options: CurationOptions,
) -> DataFrame:
    """Repair the selected companies' lines and add their sector and filing status."""

    def build_status_lookup(repaired_lines: DataFrame) -> DataFrame:
        statuses = compute_filing_statuses(repaired_lines, [statement])
        if options.dedupe_registry:
            statuses = attach_sector(statuses, companies)
        return with_join_hint(materialize(statuses, "filings"))

    if not options.dedupe_registry:
        # Legacy behaviour: lines are duplicated per registry row, and sums include the duplicates.
        lines = attach_sector(lines, companies, dedupe=False)
    if (
        statement.repairs_parents
        and ParentRepair(options.parent_repair) is ParentRepair.PER_FILING
    ):
        leaf_sums = materialize(account_leaf_sums(lines), "leaf-sums")
        parents = with_join_hint(leaf_sums.filter(col("leaf_sum").isNotNull()))
        statuses = build_status_lookup(
            apply_leaf_sums(join_lookup(lines, parents, ACCOUNT_KEY))
        )
        accounts = materialize(
            join_lookup(leaf_sums, statuses.drop(STATEMENT), FILING, "inner"),
            "accounts",
        )
        return apply_leaf_sums(
            join_lookup(lines, with_join_hint(accounts), ACCOUNT_KEY, "inner")
        )
    lines = repair_statements(lines, [statement], options)
    return join_filing_status(lines, build_status_lookup(lines), "inner")


def conform_schema(lines: DataFrame) -> DataFrame:
    """Conform lines to the curated schema, filling missing columns with a default or null."""
    lines = lowercase_column_names(lines)
    for alias in STATUS_ALIASES:
        if STATUS not in lines.columns:
            lines = lines.withColumnRenamed(alias, STATUS)
    defaults = {
        STATUS: lit(NOT_APPLICABLE),
        RENAMED: lit(False),
        REBUILT: lit(False),
        "conta_nome_completo": account_full_name(col(CODE), col(LABEL)),
    }
    missing_cols = {
        name: default for name, default in defaults.items() if name not in lines.columns
    }
    return lines.to(CURATED_SCHEMA).withColumns(missing_cols)
