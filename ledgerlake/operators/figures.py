"""Key financial figures, ratios and sector totals for dashboards."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    get,
    percentile_approx,
    when,
)

from ledgerlake.frames import join_lookup
from ledgerlake.functions.amounts import (
    difference,
    null_to_zero,
    ratio,
    rounded_percent,
    narrow_precision,
)
from ledgerlake.functions.codes import leading_segments
from ledgerlake.operators.history import prior_year_value
from ledgerlake.operators.ranking import sum_over_group
from ledgerlake.presets import PER_SHARE_PREFIX, STATEMENTS
from ledgerlake.schemas import (
    AMOUNT,
    CODE,
    COMPANY,
    FILING,
    IS_LEAF,
    PERIOD_KEY,
    SECTOR,
    STATEMENT,
    STATUS,
    YEAR,
)
from ledgerlake.sources.scratch import materialize

# Figure name -> (statement type, standard account code).
FIGURES = {
    "total_assets": ("BP", "1"),
    "current_assets": ("BP", "1.01"),
    "current_liabilities": ("BP", "2.01"),
    "noncurrent_liabilities": ("BP", "2.02"),
    "equity": ("BP", "2.03"),
    "revenue": ("DRE", "3.01"),
    "gross_profit": ("DRE", "3.03"),
    "net_income": ("DRE", "3.11"),
    "operating_cash_flow": ("DFC", "6.01"),
    "closing_cash": ("DFC", "6.05.02"),
}
BENCHMARK_RATIOS = ("current_ratio", "debt_ratio", "net_margin", "return_on_equity")


def company_figures(lines: DataFrame) -> DataFrame:
    """Pivot the curated lines of all three statements into one row per company and date.

    A row is ``validated`` if every statement is present and satisfies its accounting identity.
    """
    return _aggregate_by_period(lines, figure_aggregates())


def figure_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions that compute each figure from lines, keyed by name."""
    return {
        name: _sum_figure(statement_type, code)
        for name, (statement_type, code) in FIGURES.items()
    }


def compute_figures_from_filings(filings: DataFrame) -> DataFrame:
    """Like ``company_figures``, but from per-filing statuses and ``figure_aggregates``."""
    return _aggregate_by_period(filings, {name: F.sum(name) for name in FIGURES})


def _aggregate_by_period(df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
    is_validated = bool_and(
        col(STATUS).isin([config.identity.holds for config in STATEMENTS])
    )
    for statement in STATEMENTS:
        is_validated &= bool_or(col(STATEMENT) == statement.kind)
    return df.groupBy(*PERIOD_KEY, YEAR, SECTOR).agg(
        *(expr.alias(name) for name, expr in aggregates.items()),
        is_validated.alias("validated"),
    )


def common_size_statements(lines: DataFrame) -> DataFrame:
    """Compute each account's ``share`` of total assets or revenue, and year-over-year ``growth``.

    ``share`` is null for per-share accounts. Growth is relative to the absolute prior-year amount,
    so its sign matches the direction of the change even for negative amounts.
    """
    totals = lines.groupBy(STATEMENT, *PERIOD_KEY, YEAR, CODE).agg(
        F.sum(AMOUNT).alias(AMOUNT)
    )
    accounts = materialize(totals, "accounts")
    base_codes = [FIGURES[name][1] for name in ("total_assets", "revenue")]
    base_amounts = (
        accounts.filter(col(CODE).isin(base_codes))
        .groupBy(*PERIOD_KEY)
        .agg(
            *(
                figure_aggregates()[name].alias(name)
                for name in ("total_assets", "revenue")
            )
        )
    )
    amount = col(AMOUNT)
    prior_amount = prior_year_value(col(AMOUNT), STATEMENT, CODE)
    base = when(col(STATEMENT) == "BP", col("total_assets")).otherwise(col("revenue"))
    return join_lookup(accounts, base_amounts, PERIOD_KEY).select(
        col(STATEMENT).alias("statement"),
        *PERIOD_KEY,
        CODE,
        amount.alias("amount"),
        when(~col(CODE).startswith(PER_SHARE_PREFIX), ratio(amount, base)).alias(
            "share"
        ),
        prior_amount.alias("previous_amount"),
        ratio(difference(amount, prior_amount), F.abs(prior_amount)).alias("growth"),
    )


def with_ratios(figures: DataFrame) -> DataFrame:
    """Add liquidity, leverage, margins, return and growth; null where a divisor is not positive."""
    revenue = col("revenue")
    net_income = col("net_income")
    short_term_debt = col("current_liabilities")
    long_term_debt = col("noncurrent_liabilities")
    total_debt = narrow_precision(short_term_debt) + narrow_precision(long_term_debt)
    prior_revenue = prior_year_value(revenue)
    return figures.withColumns(
        {
            "current_ratio": ratio(col("current_assets"), short_term_debt),
            "debt_ratio": ratio(total_debt, col("total_assets")),
            "gross_margin": ratio(col("gross_profit"), revenue),
            "net_margin": ratio(net_income, revenue),
            "return_on_equity": ratio(net_income, col("equity")),
            "revenue_growth": ratio(difference(revenue, prior_revenue), prior_revenue),
        }
    )


def financial_ratios(figures: DataFrame) -> DataFrame:
    """Return only the period key and ratio columns of ``with_ratios``."""
    return with_ratios(figures).drop(
        *(name for name in figures.columns if name not in PERIOD_KEY)
    )


def sector_quartiles(
    figures: DataFrame, ratios: Sequence[str] = BENCHMARK_RATIOS, accuracy: int = 1000
) -> DataFrame:
    """Estimate each ratio's quartiles per sector and year, with rank error <= 1 / ``accuracy``.

    The quantile sketches are merged map-side, so a dominant sector does not cause skew.
    """
    ratio_values = with_ratios(figures).unpivot(
        [SECTOR, YEAR], [*ratios], "ratio_name", "value"
    )
    quartiles = (
        ratio_values.filter(col("value").isNotNull())
        .groupBy(SECTOR, YEAR, "ratio_name")
        .agg(
            count("*").alias("n"),
            percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("quartiles"),
        )
    )
    columns = {
        name: get("quartiles", index)
        for index, name in enumerate(["q25", "q50", "q75"])
    }
    return quartiles.withColumns(columns).drop("quartiles")


def balance_by_sector_year(balance: DataFrame) -> DataFrame:
    """Count filings and companies per sector, year and status, with the percentage of filings."""
    counts = (
        balance.select(SECTOR, YEAR, STATUS, *FILING)
        .distinct()
        .groupBy(SECTOR, YEAR, STATUS)
        .agg(count("*").alias("filings"), count_distinct(COMPANY).alias("companies"))
    )
    filing_pct = rounded_percent(
        col("filings"), sum_over_group("filings", SECTOR, YEAR)
    )
    return counts.withColumn("pct", filing_pct)


def leaf_totals(lines: DataFrame) -> DataFrame:
    """Aggregate by sector, year and account group, using only leaves to avoid double counting."""
    return (
        lines.filter(IS_LEAF)
        .groupBy(SECTOR, YEAR, leading_segments(col(CODE), 2).alias("account_group"))
        .agg(
            count("*").alias("line_count"),
            count_distinct(COMPANY).alias("companies"),
            null_to_zero(F.sum(AMOUNT)).alias("total"),
        )
    )


def _sum_figure(statement_type: str, code: str) -> Column:
    return F.sum(
        when((col(CODE) == code) & (col(STATEMENT) == statement_type), col(AMOUNT))
    )
