"""Accounting identities, checked once per filing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from ledgerlake.frames import join_lookup, union_by_name
from ledgerlake.functions.amounts import null_to_zero, percent, signed_sum
from ledgerlake.functions.codes import is_child_of
from ledgerlake.operators.lines import filter_by_statement_type
from ledgerlake.operators.profiles import aggregate_by_statement
from ledgerlake.presets import (
    NO_DATA,
    STATEMENTS,
    AccountingIdentity,
    StatementConfig,
    IdentityTerm,
)
from ledgerlake.schemas import AMOUNT, CODE, FILING, STATEMENT, STATUS


def check_identity(
    lines: DataFrame,
    identity: AccountingIdentity,
    *passthrough_cols: str,
    **aggregates: Column
) -> DataFrame:
    """Return one row per filing with the identity's terms, their signed sum (``gap``) and a status.

    A term with no matching line is null, while a null amount counts as 0. The output also includes
    the extra ``aggregates`` and the ``passthrough_cols``, which must be constant within a filing.
    """
    amount = null_to_zero(col(AMOUNT))
    totals = lines.groupBy(*FILING, *passthrough_cols).agg(
        *(
            F.sum(when(_matches_term(term), amount)).alias(term.name)
            for term in identity.terms
        ),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    gap = signed_sum(
        (term.sign, col(term.name) if term.required else null_to_zero(col(term.name)))
        for term in identity.terms
    )
    status = (
        when(col("gap").isNull(), NO_DATA)
        .when(F.abs("gap") < identity.tolerance, identity.holds)
        .otherwise(identity.breaks)
    )
    return totals.withColumn("gap", gap).withColumn(STATUS, status)


def compute_filing_statuses(
    lines: DataFrame,
    statements: Sequence[StatementConfig] = STATEMENTS,
    *passthrough_cols: str,
    **aggregates: Column
) -> DataFrame:
    """Return one status per statement and filing, using each statement's accounting identity.

    Reports grouped by status can pass ``aggregates`` here to avoid joining statuses to the lines.
    """

    def check_statement(statement: StatementConfig) -> DataFrame:
        statement_lines = filter_by_statement_type(lines, statement.kind)
        return check_identity(
            statement_lines, statement.identity, *passthrough_cols, **aggregates
        ).select(
            lit(statement.kind).alias(STATEMENT),
            *FILING,
            *passthrough_cols,
            STATUS,
            *aggregates,
        )

    return union_by_name(map(check_statement, statements))


def join_filing_status(
    lines: DataFrame, statuses: DataFrame, how: str = "left"
) -> DataFrame:
    """Add each line's filing status. Unmatched lines get ``SEM_DADOS``; an inner join drops them."""
    joined = join_lookup(lines, statuses, [STATEMENT, *FILING], how)
    return joined.withColumn(STATUS, coalesce(STATUS, lit(NO_DATA)))


def find_status_changes(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Return filings whose status differs between two ``check_identity`` results or is in only one."""
    legacy_statuses = legacy.select(
        *FILING, col("gap").alias("legacy_gap"), col(STATUS).alias("legacy_status")
    )
    joined = current.select(*FILING, "gap", STATUS).join(
        legacy_statuses, [*FILING], "full"
    )
    return joined.filter(~col(STATUS).eqNullSafe(col("legacy_status")))


def validation_rate(
    statuses: DataFrame, statements: Sequence[StatementConfig] = STATEMENTS
) -> DataFrame:
    """Compute the pass rate of checkable filings from filing-level or line-level statuses."""
    status = col(STATUS)
    counts = aggregate_by_statement(
        statuses.select(STATEMENT, *FILING, STATUS).distinct(),
        statements,
        passed=count_if(
            status.isin([statement.identity.holds for statement in statements])
        ),
        total=count_if(status != NO_DATA),
        unchecked=count_if(status == NO_DATA),
    )
    return counts.withColumn("pct", null_to_zero(percent(col("passed"), col("total"))))


def _matches_term(term: IdentityTerm) -> Column:
    code = col(CODE)
    return is_child_of(code, term.code) if term.children else code == term.code
