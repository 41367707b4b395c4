"""Descriptive reports on curated lines, for all statements in one pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc

from ledgerlake.frames import create_literal_df
from ledgerlake.functions.amounts import rounded_percent
from ledgerlake.functions.dates import parse_date
from ledgerlake.operators.ranking import (
    asc_nulls_last,
    sum_over_group,
    get_top_n_per_group,
)
from ledgerlake.presets import STATEMENTS, StatementConfig
from ledgerlake.schemas import (
    AMOUNT,
    CODE,
    COMPANY,
    COMPANY_NAME,
    DATE,
    IS_LEAF,
    LABEL,
    NAMED_PERIOD_KEY,
    PERIOD_KEY,
    REBUILT,
    RENAMED,
    STATEMENT,
    STATUS,
)


def statement_name() -> Column:
    """The statement type under the name that reports give it."""
    return col(STATEMENT).alias("statement")


def aggregate_by_statement(
    lines: DataFrame, statements: Sequence[StatementConfig], **aggregates: Column
) -> DataFrame:
    """Exactly one row of aggregates per statement; one without lines has counts of 0."""
    found = lines.groupBy(statement_name()).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    kinds = [(statement.kind,) for statement in statements]
    expected = create_literal_df(lines.sparkSession, kinds, "statement string")
    return expected.join(found, "statement", "left").fillna(0)


def compute_table_overview(
    lines: DataFrame, statements: Sequence[StatementConfig] = STATEMENTS
) -> DataFrame:
    """The size, date range and missing amounts of each statement."""
    # Extremes of dates, unlike those of text, keep the aggregation hash-based.
    date = parse_date(col(DATE))
    return aggregate_by_statement(
        lines,
        statements,
        total_linhas=count("*"),
        total_empresas=count_distinct(COMPANY),
        total_periodos=count_distinct(DATE),
        periodo_mais_antigo=F.min(date).cast("string"),
        periodo_mais_recente=F.max(date).cast("string"),
        total_contas_distintas=count_distinct(CODE),
        nulls_vl_conta=count_if(col(AMOUNT).isNull()),
    )


def compute_status_distribution(
    lines: DataFrame, line_count: str | None = None
) -> DataFrame:
    """Lines, periods and share of lines per verdict, most frequent first.

    If a row stands for several lines, ``line_count`` is the column that says for how many.
    """
    periods = count_distinct(*PERIOD_KEY).alias("qtd_empresa_data")
    shares = _compute_line_shares(lines, [STATUS], periods, line_count=line_count)
    return shares.orderBy("statement", desc("qtd_linhas"), STATUS)


def compute_flag_distribution(lines: DataFrame) -> DataFrame:
    """The share of lines that were rebuilt, renamed, both or neither, most frequent first."""
    shares = _compute_line_shares(lines, [REBUILT, RENAMED])
    return shares.orderBy("statement", desc("qtd_linhas"), REBUILT, RENAMED)


def compute_leaf_distribution(lines: DataFrame) -> DataFrame:
    """Lines, distinct codes and share of lines for parents and then for leaves."""
    shares = _compute_line_shares(
        lines, [IS_LEAF], count_distinct(CODE).alias("contas_distintas")
    )
    return shares.orderBy("statement", IS_LEAF)


def find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Every account that a company has more than once on one date, with its ``ocorrencias``."""
    return (
        lines.groupBy(statement_name(), *NAMED_PERIOD_KEY, CODE, LABEL)
        .agg(count("*").alias("ocorrencias"))
        .filter(col("ocorrencias") > 1)
    )


def get_top_duplicates(duplicates: DataFrame, limit: int = 20) -> DataFrame:
    """The largest groups of ``duplicate_lines`` in each statement."""
    order = [
        desc("ocorrencias"),
        *asc_nulls_last(*PERIOD_KEY, CODE, COMPANY_NAME, LABEL),
    ]
    return get_top_n_per_group(duplicates, "statement", order, limit).select(
        "statement", "place", *NAMED_PERIOD_KEY, CODE, LABEL, "ocorrencias"
    )


def _compute_line_shares(
    lines: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    line_count: str | None = None
) -> DataFrame:
    size = F.sum(line_count) if line_count else count("*")
    groups = lines.groupBy(statement_name(), *keys).agg(
        size.alias("qtd_linhas"), *aggregates
    )
    share = rounded_percent(
        col("qtd_linhas"), sum_over_group("qtd_linhas", "statement")
    )
    return groups.withColumn("pct_total", share)
