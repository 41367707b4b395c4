"""Validate raw statement tables and parse them into typed account lines, without shuffling lines."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    octet_length,
    when,
)

from ledgerlake.frames import align_to_schema, union_by_name
from ledgerlake.functions.amounts import (
    is_amount_or_missing,
    lenient_amount,
    parse_amount,
    scale_amount,
)
from ledgerlake.functions.codes import code_digits, is_account_code
from ledgerlake.functions.dates import date_parts, is_iso_date
from ledgerlake.functions.text import classify_statement
from ledgerlake.presets import (
    CURRENT_EXERCISE,
    EQUITY_TABLES,
    EQUITY_TOTAL_PATTERN,
    RAW_LAYER,
)
from ledgerlake.schemas import (
    AMOUNT,
    CODE,
    COMPANY,
    CONSOLIDATED_SCHEMA,
    DATE,
    FILING,
    IS_LEAF,
    SOURCE_FILE,
    RAW_STATEMENT_SCHEMA,
    SOURCE_TABLE,
    STATEMENT,
    VERSION,
)

FAILED_COLUMN = "failed_column"


def union_statements(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union raw statement tables, batch or streaming, tagging each line with its ``source_table``."""
    return union_by_name(
        align_to_schema(table, RAW_STATEMENT_SCHEMA).withColumn(
            "source_table", lit(name)
        )
        for name, table in tables.items()
    )


def build_column_checks() -> dict[str, Column]:
    """Return the validation predicate for each raw column, in failure reporting order."""
    version = col(VERSION)
    year_end = col("dt_fim_exerc")
    # The fiscal year usually ends on the reporting date, which is already validated.
    is_reporting_date = year_end.eqNullSafe(col(DATE))
    return {
        COMPANY: col(COMPANY).isNotNull(),
        DATE: is_iso_date(col(DATE)),
        "dt_fim_exerc": year_end.isNull() | is_reporting_date | is_iso_date(year_end),
        VERSION: version.isNotNull() & version.rlike(r"\A[1-9][0-9]{0,8}\z"),
        CODE: is_account_code(col(CODE)),
        "vl_conta": is_amount_or_missing(col("vl_conta")),
    }


def is_valid_line() -> Column:
    """Return true for raw lines that pass every check in ``build_column_checks``."""
    return reduce(operator.and_, build_column_checks().values())


def validate_lines(raw: DataFrame) -> DataFrame:
    """Validate raw lines for consolidation in a single pass.

    Returns current fiscal year lines, plus invalid lines of any year with their first ``failed_column``.
    Materialize the result, then split it with ``get_passed_lines`` and ``get_failed_lines``.
    """
    return _with_failed_column(
        raw.filter(in_exercise(CURRENT_EXERCISE) | ~is_valid_line())
    )


def get_passed_lines(validated: DataFrame) -> DataFrame:
    """Return the valid lines from ``validate_lines``, parsed as in ``get_exercise_lines``."""
    return _parse_columns(validated.filter(col(FAILED_COLUMN).isNull()))


def get_failed_lines(validated: DataFrame) -> DataFrame:
    """Return the invalid lines from ``validate_lines``, as in ``get_rejected_lines``."""
    failed = validated.filter(col(FAILED_COLUMN).isNotNull())
    return failed.select(
        "source_table", FAILED_COLUMN, *build_column_checks(), SOURCE_FILE
    )


def get_rejected_lines(raw: DataFrame) -> DataFrame:
    """Return the raw lines that ``parse_valid_lines`` drops, each with its first invalid column."""
    return get_failed_lines(_with_failed_column(raw))


def _with_failed_column(raw: DataFrame) -> DataFrame:
    failures = (when(~check, name) for name, check in build_column_checks().items())
    return raw.withColumn(FAILED_COLUMN, coalesce(*failures))


def get_unparseable_lines(raw: DataFrame) -> DataFrame:
    """Return raw or rejected lines with a malformed date or amount, regardless of other failures."""
    checks = build_column_checks()
    return raw.filter(~(checks[DATE] & checks["dt_fim_exerc"] & checks["vl_conta"]))


def parse_valid_lines(raw: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return valid lines with parsed dates, amounts in currency units and a statement type."""
    return _parse_columns(raw.filter(is_valid_line()), *passthrough_cols)


def _parse_columns(valid_lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    code = col(CODE)
    derived_cols = {
        **date_parts(DATE),
        **date_parts("dt_fim_exerc"),
        STATEMENT: classify_statement(col("grupo_dfp")),
        "cd_conta_qtd_digitos": code_digits(code),
        AMOUNT: scale_amount(col("vl_conta"), col("escala_moeda"), code),
        SOURCE_TABLE: concat(lit(f"{RAW_LAYER}."), "source_table"),
        "coluna_df": when(_has_equity_columns(), col("coluna_df")),
    }
    output_cols = [name for name in CONSOLIDATED_SCHEMA.names if name != IS_LEAF]
    return valid_lines.withColumns(derived_cols).select(
        *output_cols, "coluna_df", *passthrough_cols
    )


def is_equity_total(pattern: str = EQUITY_TOTAL_PATTERN) -> Column:
    """Return true for the grand-total column of changes in equity, and for all other raw tables."""
    equity_column = col("coluna_df")
    # Most names are too short to match, and a length check is far cheaper than case folding.
    is_long_enough = octet_length(equity_column) >= len(pattern.replace("%", ""))
    return ~_has_equity_columns() | (is_long_enough & equity_column.ilike(pattern))


def in_exercise(exercise: str) -> Column:
    """Return true for a filing's single raw line per account in the given fiscal year (``exercise``)."""
    return (col("ordem_exerc") == exercise) & is_equity_total()


def get_exercise_lines(
    raw: DataFrame, exercise: str = CURRENT_EXERCISE, *passthrough_cols: str
) -> DataFrame:
    """Return the parsed lines of one fiscal year (``exercise``), across all filing versions.

    The cheap filter runs first, so most raw rows skip validation.
    """
    return parse_valid_lines(raw.filter(in_exercise(exercise)), *passthrough_cols)


def drop_zero_amounts(lines: DataFrame) -> DataFrame:
    """Drop lines whose amount is 0, keeping null amounts."""
    return lines.filter(~col(AMOUNT).eqNullSafe(0))


def filter_by_statement_type(lines: DataFrame, *statement_types: str) -> DataFrame:
    """Filter lines to the given statement types."""
    return lines.filter(col(STATEMENT).isin(*statement_types))


def compute_lenient_amount_totals(raw: DataFrame) -> DataFrame:
    """Compute unscaled control totals per raw filing and table, treating unparseable amounts as 0."""
    raw_amount = col("vl_conta")
    amounts = raw.withColumns(
        {
            "amount": lenient_amount(raw_amount),
            "unusable": parse_amount(raw_amount).isNull(),
        }
    )
    return amounts.groupBy("source_table", *FILING).agg(
        count("*").alias("line_count"),
        count_if("unusable").alias("defaulted"),
        count_if(col("amount") != 0).alias("nonzero"),
        F.sum("amount").alias("total"),
    )


def _has_equity_columns() -> Column:
    return col("source_table").isin(*EQUITY_TABLES)
