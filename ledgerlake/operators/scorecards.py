"""Build data quality scorecards that approve or reject each curated statement.

A check is either a *quality gate* (a table-level threshold) or a *violation check* (a query that
must return no rows). Failed checks are reported as results and never raise an exception.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    col,
    collect_list,
    count,
    count_if,
    inline,
    least,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import DecimalType

from ledgerlake.frames import create_literal_df, union_by_name
from ledgerlake.functions.amounts import null_to_zero, rounded_percent
from ledgerlake.operators import audits
from ledgerlake.operators.profiles import find_duplicate_lines, aggregate_by_statement
from ledgerlake.presets import STATEMENTS, StatementConfig
from ledgerlake.schemas import AMOUNT, IS_LEAF, REBUILT, STATEMENT, STATUS

# Gate result levels, and the percentages of lines above which a gate fails or warns.
PASSED = "PASSOU"
WARNED = "ATENÇÃO"
FAILED = "FALHOU"
MAX_INVALID_PERCENT = 5
WARN_REBUILT_PERCENT = 50

# Checks per statement type, in check number order.
CHECKS = {
    "BP": ("volume", "equation", "status", "rebuilt", "tree", "duplicates"),
    "DRE": ("volume", "cascade", "status", "rebuilt", "tree", "duplicates", "coverage"),
    "DFC": (
        "volume",
        "equation",
        "status",
        "rebuilt",
        "tree",
        "duplicates",
        "reconciliation",
    ),
}

METRIC_TYPE = DecimalType(20, 2)

Tables = Mapping[str, DataFrame]
Findings = Mapping[tuple[str, str], DataFrame]


def build_gate_aggregates() -> dict[str, Column]:
    """Return the line count aggregations used by the quality gates."""
    return {
        "total": count("*"),
        "missing": count_if(col(AMOUNT).isNull()),
        "rebuilt": count_if(REBUILT),
        "leaves": count_if(IS_LEAF),
        "parents": count_if(~col(IS_LEAF)),
    }


def evaluate_quality_gates(
    lines: DataFrame, statements: Sequence[StatementConfig] = STATEMENTS
) -> DataFrame:
    """Evaluate the volume, status, rebuilt and tree gates on each statement's curated lines."""
    aggregates = (expr.alias(name) for name, expr in build_gate_aggregates().items())
    return evaluate_gate_counts(
        lines.groupBy(STATEMENT, STATUS).agg(*aggregates), statements
    )


def evaluate_gate_counts(
    status_counts: DataFrame, statements: Sequence[StatementConfig] = STATEMENTS
) -> DataFrame:
    """Evaluate the gates from ``build_gate_aggregates`` counts grouped by statement and status."""
    is_invalid = col(STATUS).isin(
        [statement.identity.breaks for statement in statements]
    )
    counts = aggregate_by_statement(
        status_counts,
        statements,
        broken=F.sum(when(is_invalid, col("total"))),
        **{name: F.sum(name) for name in build_gate_aggregates()},
    )
    total = col("total")
    missing = col("missing")
    rebuilt = col("rebuilt")
    invalid_percent = null_to_zero(rounded_percent(col("broken"), total))
    node_type_count = least("leaves", lit(1)) + least("parents", lit(1))
    all_rebuilt = (rebuilt == total) & (total > 0)
    mostly_rebuilt = rebuilt * 100 > total * WARN_REBUILT_PERCENT
    gates = array(
        _build_gate_result(
            "volume", missing, when(total == 0, FAILED).when(missing > 0, WARNED)
        ),
        _build_gate_result(
            "status",
            invalid_percent,
            when(invalid_percent > MAX_INVALID_PERCENT, FAILED),
        ),
        _build_gate_result(
            "rebuilt",
            null_to_zero(rounded_percent(rebuilt, total)),
            when(all_rebuilt, FAILED).when(mostly_rebuilt, WARNED),
        ),
        _build_gate_result("tree", node_type_count, when(node_type_count < 2, FAILED)),
    )
    return counts.select("statement", inline(gates))


def find_violations(
    tables: Tables, statements: Sequence[StatementConfig] = STATEMENTS
) -> Findings:
    """Return violating rows keyed by statement type and check, given each type's curated lines."""
    return {
        (statement.kind, check): finder(tables)
        for statement in statements
        for check, finder in _FINDERS[statement.kind].items()
    } | {
        (statement.kind, "duplicates"): find_duplicate_lines(tables[statement.kind])
        for statement in statements
    }


def build_scorecards(gates: DataFrame, violations: Findings) -> DataFrame:
    """Return one row per check with its metric, outcome and its statement's ``approved`` flag.

    Warnings count as failures, except on the ``rebuilt`` gate, since rebuilt lines are expected.
    """
    level = col("level")
    passed = (level == PASSED) | ((col("gate") == "rebuilt") & (level == WARNED))
    results = [
        gates.select(
            "statement",
            col("gate").alias("check_name"),
            "metric",
            passed.alias("passed"),
        ),
        *(
            df.agg(
                lit(kind).alias("statement"),
                lit(check).alias("check_name"),
                count("*").cast(METRIC_TYPE).alias("metric"),
                (count("*") == 0).alias("passed"),
            )
            for (kind, check), df in violations.items()
        ),
    ]
    check_numbers = create_literal_df(
        gates.sparkSession,
        [
            (kind, *check)
            for kind, names in CHECKS.items()
            for check in enumerate(names, start=1)
        ],
        "statement string, check_no int, check_name string",
    )
    approved = bool_and("passed").over(Window.partitionBy("statement"))
    return (
        union_by_name(results)
        .join(check_numbers, ["statement", "check_name"])
        .select(*check_numbers.columns, "metric", "passed", approved.alias("approved"))
    )


def summarize_scorecards(checks: DataFrame, *extra_keys: str) -> DataFrame:
    """Summarize ``build_scorecards`` output per statement, listing failed checks in order."""
    failed_checks = collect_list(when(~col("passed"), struct("check_no", "check_name")))
    return checks.groupBy("statement", *extra_keys).agg(
        count("*").cast("int").alias("checks_total"),
        count_if("passed").cast("int").alias("checks_passed"),
        array_join(sort_array(failed_checks)["check_name"], ",").alias("failed_checks"),
        bool_and("passed").alias("approved"),
    )


def _build_gate_result(name: str, metric: Column, severity: Column) -> Column:
    return struct(
        lit(name).alias("gate"),
        metric.cast(METRIC_TYPE).alias("metric"),
        severity.otherwise(PASSED).alias("level"),
    )


def _find_unbalanced_periods(tables: Tables) -> DataFrame:
    audit = audits.audit_root_balance(tables["BP"])
    return audit.filter(col("status_equacao") == audits.OUT_OF_BALANCE)


def _find_unbalanced_parents(tables: Tables) -> DataFrame:
    pairs = audits.audit_cascade(tables["DRE"])
    return pairs.filter(
        (col("status_par") == audits.OUT_OF_BALANCE) & ~col("pai_reconstruido")
    )


def _find_unmatched_periods(tables: Tables) -> DataFrame:
    periods = audits.period_coverage(tables["BP"], tables["DRE"])
    return periods.filter(col("situacao") != audits.IN_BOTH)


def _find_cash_flow_mismatches(tables: Tables) -> DataFrame:
    audit = audits.audit_cashflow_identity(tables["DFC"])
    return audit.filter(col("status_identidade") == audits.DIVERGES)


def _find_reconciliation_errors(tables: Tables) -> DataFrame:
    audit = audits.reconcile_cash(tables["DFC"], tables["BP"])
    return audit.filter(col("diagnostico") == audits.REBUILT_ABOVE_CEILING)


_FINDERS: dict[str, dict[str, Callable[[Tables], DataFrame]]] = {
    "BP": {"equation": _find_unbalanced_periods},
    "DRE": {"cascade": _find_unbalanced_parents, "coverage": _find_unmatched_periods},
    "DFC": {
        "equation": _find_cash_flow_mismatches,
        "reconciliation": _find_reconciliation_errors,
    },
}
