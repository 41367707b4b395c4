"""Period-over-period checks for each company.

Window functions run on aggregated data with one row per company and date, so partition size is
bounded by the number of reporting dates, regardless of how many lines a company files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_set,
    explode,
    lag,
    lead,
    lit,
    sequence,
    substring,
    when,
)

from ledgerlake.functions.amounts import (
    abs_difference,
    null_to_zero,
    ratio,
    narrow_precision,
)
from ledgerlake.operators.audits import (
    CASH_CHANGE,
    CLOSING_CASH,
    OPENING_CASH,
    sum_accounts,
)
from ledgerlake.presets import (
    CONSISTENT,
    INCONSISTENT,
    NO_DATA,
    STATEMENTS,
    StatementConfig,
)
from ledgerlake.schemas import COMPANY, DATE, PERIOD_KEY, STATEMENT, YEAR


def prior_year_value(value: Column, *keys: str) -> Column:
    """Return ``value`` for the same company and ``keys`` on the same date a year earlier, or null."""
    month_and_day = substring(DATE, 6, 5)
    window = Window.partitionBy(COMPANY, *keys, month_and_day).orderBy(YEAR)
    has_prior_year = lag(YEAR).over(window) == col(YEAR) - 1
    return when(has_prior_year, lag(value).over(window))


def check_cash_rollforward(cash_flow: DataFrame, tolerance: int = 2) -> DataFrame:
    """Check that opening cash matches the prior year's close and, with the net change, closing cash."""

    def consistency_status(left: Column, right: Column) -> Column:
        difference = abs_difference(left, right)
        status = when(difference.isNull(), NO_DATA).when(
            difference < tolerance, CONSISTENT
        )
        return status.otherwise(INCONSISTENT)

    periods = cash_flow.groupBy(*PERIOD_KEY, YEAR).agg(
        sum_accounts(OPENING_CASH).alias("opening"),
        null_to_zero(sum_accounts(CASH_CHANGE)).alias("movement"),
        sum_accounts(CLOSING_CASH).alias("closing"),
    )
    opening = col("opening")
    closing = col("closing")
    expected_closing = narrow_precision(opening) + narrow_precision(col("movement"))
    return (
        periods.withColumn("previous_closing", prior_year_value(closing))
        .withColumn("roll_status", consistency_status(expected_closing, closing))
        .withColumn("link_status", consistency_status(opening, col("previous_closing")))
        .drop(YEAR)
    )


def find_missing_filings(
    lines: DataFrame, statements: Sequence[StatementConfig] = STATEMENTS
) -> DataFrame:
    """Return the statements missing in each year from a company's first filing to its last."""
    year = col(YEAR)
    company_window = Window.partitionBy(COMPANY)
    range_end = coalesce(lead(YEAR).over(company_window.orderBy(YEAR)) - 1, year)
    company_years = (
        lines.groupBy(COMPANY, YEAR)
        .agg(collect_set(STATEMENT).alias("filed"))
        .withColumns(
            {
                "first_year": F.min(YEAR).over(company_window),
                "last_year": F.max(YEAR).over(company_window),
                "covered": sequence(year, range_end),
            }
        )
        .withColumn("missing_year", explode("covered"))
    )
    is_gap_year = col("missing_year") != year
    expected_types = lit([statement.kind for statement in statements])
    missing_types = when(is_gap_year, expected_types).otherwise(
        array_except(expected_types, "filed")
    )
    return company_years.select(
        COMPANY,
        "missing_year",
        explode(missing_types).alias("statement"),
        "first_year",
        "last_year",
        is_gap_year.alias("whole_year"),
    )


def detect_scale_jumps(figures: DataFrame, factor: int = 100) -> DataFrame:
    """Find periods where total assets grew or shrank at least ``factor``-fold, usually a unit error."""
    window = Window.partitionBy(COMPANY).orderBy(DATE)
    with_previous = figures.filter(col("total_assets") > 0).select(
        *PERIOD_KEY,
        lag(DATE).over(window).alias("previous_dt_refer"),
        "total_assets",
        lag("total_assets").over(window).alias("previous_assets"),
    )
    current = narrow_precision(col("total_assets"))
    previous = narrow_precision(col("previous_assets"))
    jumps = with_previous.filter(
        (current >= previous * factor) | (previous >= current * factor)
    )
    return jumps.withColumn("ratio", ratio(current, previous))
