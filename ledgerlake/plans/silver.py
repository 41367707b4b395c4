"""The five silver-layer curation steps. Each reads stored tables and overwrites its target."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit

from ledgerlake.concurrency import run_concurrently
from ledgerlake.errors import MalformedLinesError
from ledgerlake.frames import create_empty_df, union_by_name
from ledgerlake.functions.amounts import null_to_zero
from ledgerlake.operators.curation import consolidate, curate_statement
from ledgerlake.operators.figures import company_figures
from ledgerlake.operators.identities import validation_rate
from ledgerlake.operators.lines import (
    get_exercise_lines,
    get_failed_lines,
    get_passed_lines,
    validate_lines,
    filter_by_statement_type,
    union_statements,
    get_unparseable_lines,
)
from ledgerlake.operators.selection import (
    select_consolidation_universe,
    eligible_companies,
)
from ledgerlake.operators.versions import build_account_history
from ledgerlake.presets import (
    ANNUAL_TABLES,
    COMPANIES_TABLE,
    CONSOLIDATED_TABLE,
    CURRENT_EXERCISE,
    DEFAULT_OPTIONS,
    FIGURES_TABLE,
    HISTORY_TABLE,
    QUARTERLY_TABLE,
    RAW_LAYER,
    REGISTRY_TABLE,
    STATEMENTS,
    CurationOptions,
    StatementConfig,
)
from ledgerlake.schemas import (
    AMOUNT,
    COMPANY,
    IS_LEAF,
    LINE_ORDER,
    LOADED_AT,
    RAW_STATEMENT_SCHEMA,
    REGISTRY_SCHEMA,
    SOURCE_TABLE,
    STATEMENT,
    YEAR,
)
from ledgerlake.session import tasks_sized_for, tasks_sized_to_sort
from ledgerlake.sources.scratch import materialize, scratch_scope
from ledgerlake.sources.tables import TableSource, require_tables
from ledgerlake.sources.warehouse import Warehouse, WriteResult

logger = logging.getLogger(__name__)

# Step name -> target table, in execution order.
STEPS = {
    "empresas": COMPANIES_TABLE,
    "consolidar": CONSOLIDATED_TABLE,
    **{statement.kind.lower(): statement.table for statement in STATEMENTS},
}
ALL_STEPS = "all"


def get_rejected_table_name(consolidated_table: str) -> str:
    """Return the name of the quarantine table for a consolidated table's malformed lines."""
    return f"{consolidated_table}_rejected"


def get_versions_table_name(consolidated_table: str) -> str:
    """Return the name of the table of selected filing versions, including all-zero versions."""
    return f"{consolidated_table}_versions"


def read_statements(
    source: TableSource, tables: Sequence[str] = ANNUAL_TABLES
) -> DataFrame:
    """Read and union the given raw statement tables."""
    return union_statements(
        {name: source.read(name, RAW_STATEMENT_SCHEMA) for name in tables}
    )


def read_curated(curated: TableSource) -> dict[str, DataFrame]:
    """Read the three curated statement tables, keyed by statement type."""
    for statement in STATEMENTS:
        _require_step(curated, statement.kind.lower())
    return {statement.kind: curated.read(statement.table) for statement in STATEMENTS}


def list_quarterly_tables(raw: Warehouse) -> list[str]:
    """List the raw tables that contain consolidated quarterly statements."""
    names = raw.names()
    return [
        name
        for name in names
        if name.startswith("itr_cia_aberta_") and name.endswith("_con")
    ]


@dataclass(frozen=True)
class Curation:
    """Job that curates raw tables from one source into a target warehouse."""

    raw: TableSource
    curated: Warehouse
    options: CurationOptions = DEFAULT_OPTIONS

    def run(
        self, step: str = ALL_STEPS, onwards: bool = False
    ) -> dict[str, WriteResult]:
        """Run all steps in order, or a single step. With ``onwards``, also run the steps after it.

        A failed step aborts the run, leaving its target table and those of later steps unchanged.
        """
        if step != ALL_STEPS and step not in STEPS:
            raise ValueError(
                f"Unknown step '{step}'; choose {ALL_STEPS} or {', '.join(STEPS)}."
            )
        step_names = [*STEPS]
        if step != ALL_STEPS:
            step_names = step_names[step_names.index(step) :] if onwards else [step]
        results = {}
        for name in step_names:
            try:
                results[name] = self._run_step(name)
            except Exception as error:
                error.add_note(
                    f"Step '{name}' failed; the run can go on from it with 'onwards'."
                )
                raise
        return results

    def select_companies(self) -> WriteResult:
        """Write the eligible registry rows with all columns, even if the result is empty."""
        require_tables(
            self.raw, [REGISTRY_TABLE], "Run 'ingest' for the dataset cad first."
        )
        registry_df = union_by_name(
            [
                create_empty_df(self.raw.spark, REGISTRY_SCHEMA),
                self.raw.read(REGISTRY_TABLE),
            ]
        )
        return self._store(COMPANIES_TABLE, eligible_companies(registry_df))

    def consolidate(
        self, tables: Sequence[str] = ANNUAL_TABLES, target: str = CONSOLIDATED_TABLE
    ) -> WriteResult:
        """Write the consolidated table, along with its quarantine and selected-versions tables.

        The table is partitioned by statement type and year, so downstream steps can prune
        partitions by statement type and merges can prune by year.
        """
        require_tables(
            self.raw, [REGISTRY_TABLE, *tables], "Run 'ingest' for their dataset first."
        )
        spark = self.raw.spark
        raw_df = read_statements(self.raw, tables)
        universe_df = select_consolidation_universe(
            self.raw.read(REGISTRY_TABLE, REGISTRY_SCHEMA)
        )
        source_metrics = {
            name: count_if(col(SOURCE_TABLE) == f"{RAW_LAYER}.{name}")
            for name in tables
        }

        def write_tables(validated_df: DataFrame) -> WriteResult:
            lines_df, versions_df = consolidate(
                get_passed_lines(validated_df), universe_df, self.options
            )
            metrics = {"leaves": count_if(IS_LEAF), **source_metrics}
            # Merges require both tables to have the same build ID.
            build_id = f"build-{uuid.uuid4().hex}"
            table, versions_table = map(
                self.curated.table, (target, get_versions_table_name(target))
            )
            result = table.replace(
                lines_df, [STATEMENT, YEAR], LINE_ORDER, metrics, batch=build_id
            )
            if result.stored:
                versions_table.replace(versions_df, allow_empty=True, batch=build_id)
            return result

        with scratch_scope(spark):
            validated_df = materialize(validate_lines(raw_df), "screened")
            rejected_df = get_failed_lines(validated_df)
            strict = self.options.strict
            quarantine = partial(set_aside, rejected_df, self.curated, target, strict)
            with tasks_sized_for(validated_df):
                if strict:
                    malformed_count, write_result = quarantine(), write_tables(
                        validated_df
                    )
                else:
                    malformed_count, write_result = run_concurrently(
                        spark, [quarantine, partial(write_tables, validated_df)]
                    )
        for name in tables:
            if not write_result.counts[name]:
                logger.warning(
                    "The raw table %s contributes no line to %s.", name, target
                )
        return _report_write_result(target, write_result, malformed=malformed_count)

    def consolidate_quarters(self, tables: Sequence[str]) -> WriteResult:
        """Run ``consolidate`` on quarterly tables, treating each quarter as a separate period."""
        return self.consolidate(tables or ["itr_cia_aberta_bpa_con"], QUARTERLY_TABLE)

    def store_statement(self, statement: StatementConfig) -> WriteResult:
        """Write a curated statement and count the filings that satisfy its accounting identity."""
        _require_step(self.curated, "empresas")
        _require_step(self.curated, "consolidar")
        consolidated_df, companies_df = map(
            self.curated.read, (CONSOLIDATED_TABLE, COMPANIES_TABLE)
        )
        table = self.curated.table(statement.table)
        statement_df = filter_by_statement_type(consolidated_df, statement.kind)
        with scratch_scope(self.curated.spark), tasks_sized_to_sort(statement_df):
            curated_df = curate_statement(
                consolidated_df, companies_df, statement, self.options
            )
            write_result = table.replace(curated_df)
        if not write_result.stored:
            return _report_write_result(statement.table, write_result)
        stats = validation_rate(table.read(), [statement]).first()
        return _report_write_result(
            statement.table,
            write_result,
            passed=stats["passed"],
            checkable=stats["total"],
        )

    def store_figures(self) -> WriteResult:
        """Write the wide table of key financial figures, built from the three curated statements."""
        figures_df = company_figures(union_by_name(read_curated(self.curated).values()))
        return self._store(FIGURES_TABLE, figures_df)

    def store_history(self) -> WriteResult:
        """Write the history of each account's amount as of every load timestamp."""
        require_tables(
            self.raw, ANNUAL_TABLES, "Run 'ingest' for the dataset dfp first."
        )
        lines_df = get_exercise_lines(
            read_statements(self.raw), CURRENT_EXERCISE, LOADED_AT
        )
        with scratch_scope(self.raw.spark):
            return self._store(HISTORY_TABLE, build_account_history(lines_df))

    def _store(self, name: str, rows: DataFrame) -> WriteResult:
        return _report_write_result(
            name, self.curated.table(name).replace(rows, allow_empty=True)
        )

    def _run_step(self, step: str) -> WriteResult:
        if step == "empresas":
            return self.select_companies()
        if step == "consolidar":
            return self.consolidate()
        return self.store_statement(
            next(config for config in STATEMENTS if config.table == STEPS[step])
        )


def summarize_steps(curated: TableSource) -> DataFrame:
    """Return one row per step with the counts and control total of its target table."""
    summary_dfs = []
    for step_number, (step, table) in enumerate(STEPS.items(), start=1):
        _require_step(curated, step)
        agg_exprs = [
            F.count("*").alias("row_count"),
            count_distinct(COMPANY).alias("companies"),
        ]
        if table != COMPANIES_TABLE:
            agg_exprs += [
                count_if(IS_LEAF).alias("leaves"),
                null_to_zero(F.sum(AMOUNT)).alias("total"),
            ]
        labels = {"step_no": step_number, "step": step, "table_name": table}
        label_cols = [lit(value).alias(name) for name, value in labels.items()]
        summary_dfs.append(curated.read(table).agg(*label_cols, *agg_exprs))
    return union_by_name(summary_dfs)


def set_aside(
    rejected_df: DataFrame, curated: Warehouse, target: str, strict: bool = False
) -> int:
    """Quarantine and count malformed lines. If ``strict``, raise on an invalid date or amount."""
    table = curated.table(get_rejected_table_name(target))
    rejected_count = table.replace(rejected_df, allow_empty=True).counts["rows"]
    if strict and not get_unparseable_lines(table.read()).isEmpty():
        raise MalformedLinesError(
            f"There are malformed dates or amounts; see {table.path}."
        )
    return rejected_count


def _require_step(curated: TableSource, step: str) -> None:
    require_tables(curated, [STEPS[step]], f"Run the curation step '{step}' first.")


def _report_write_result(
    table: str, write_result: WriteResult, **extra_counts: int
) -> WriteResult:
    result = WriteResult(write_result.counts | extra_counts, write_result.stored)
    metrics_text = ", ".join(f"{name}={count}" for name, count in result.counts.items())
    if not write_result.stored:
        logger.error(
            "The result for %s is empty; the stored table is left as it was.", table
        )
    elif not write_result.counts["rows"]:
        logger.warning("Created %s without any rows: %s", table, metrics_text)
    else:
        logger.info("Stored %s: %s", table, metrics_text)
    return result
