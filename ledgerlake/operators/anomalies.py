"""Score filings by how unusual the composition of their statements is.

A statement's composition is each account's share of the total absolute leaf amount, so it does
not depend on the company's size or currency unit. It is compared with two baselines: the company's
other filings, and the other filings of the same sector and year. Each baseline is a leave-one-out
mean derived from group sums, which avoids a pairwise self-join of filings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    struct,
    try_divide,
    when,
)

from ledgerlake.frames import join_lookup
from ledgerlake.functions.amounts import null_to_zero, ratio
from ledgerlake.functions.codes import leading_segments
from ledgerlake.presets import PER_SHARE_PREFIX
from ledgerlake.schemas import (
    AMOUNT,
    CODE,
    COMPANY,
    FILING,
    IS_LEAF,
    SECTOR,
    STATEMENT,
    YEAR,
)
from ledgerlake.sources.scratch import materialize

_FILING_COLUMNS = (*FILING, YEAR, SECTOR)


def account_shares(lines: DataFrame, depth: int = 3) -> DataFrame:
    """Compute account shares per filing and statement, with accounts rolled up to ``depth``."""
    code = col(CODE)
    is_monetary_leaf = (
        col(IS_LEAF) & (col(AMOUNT) != 0) & ~code.startswith(PER_SHARE_PREFIX)
    )
    weights = (
        lines.filter(is_monetary_leaf)
        .groupBy(
            *_FILING_COLUMNS, STATEMENT, leading_segments(code, depth).alias("account")
        )
        .agg(F.sum(F.abs(AMOUNT)).alias("weight"))
    )
    totals = weights.groupBy(*FILING, STATEMENT).agg(F.sum("weight").alias("total"))
    return join_lookup(weights, totals, [*FILING, STATEMENT]).select(
        *_FILING_COLUMNS,
        STATEMENT,
        "account",
        ratio(col("weight"), col("total")).alias("share")
    )


def filing_anomaly_scores(lines: DataFrame, depth: int = 3) -> DataFrame:
    """Return one row per filing, scored from 0 (typical) to 1 (no overlap with the baselines).

    ``history_distance`` and ``peer_distance`` are total variation distances (the share of the
    amounts that would have to move to match the baseline), averaged over the filing's statements.
    Each is null if there is no baseline, and ``anomaly_score`` is their mean, ignoring nulls.
    ``suspect_account`` exceeds its expected share the most, by ``excess_share``. A filing without
    a monetary leaf account has 0 ``statements`` and a null score.
    """
    shares = materialize(account_shares(lines, depth), "account-shares")
    # A struct makes the join key null-safe, so null sectors form their own peer group.
    shares = shares.withColumn("sector_key", struct(SECTOR))
    with_means = _with_leave_one_out_mean(
        shares, shares, [COMPANY, STATEMENT], "history"
    )
    with_means = _with_leave_one_out_mean(
        with_means, shares, ["sector_key", YEAR, STATEMENT], "peers"
    )
    excess = F.round(col("share") - _mean_ignoring_nulls("history", "peers"), 6)
    statement_scores = with_means.groupBy(*_FILING_COLUMNS, STATEMENT).agg(
        _total_variation_distance("history").alias("history_distance"),
        _total_variation_distance("peers").alias("peer_distance"),
        F.max(when(excess > 0, struct(excess.alias("excess"), "account"))).alias(
            "suspect"
        ),
    )
    filing_scores = statement_scores.groupBy(*_FILING_COLUMNS).agg(
        count("*").cast("int").alias("statements"),
        F.round(avg("history_distance"), 6).alias("history_distance"),
        F.round(avg("peer_distance"), 6).alias("peer_distance"),
        F.max("suspect").alias("suspect"),
    )
    all_filings = lines.select(*_FILING_COLUMNS).distinct()
    return (
        all_filings.join(filing_scores.drop(YEAR, SECTOR), [*FILING], "left")
        .withColumns(
            {
                "statements": null_to_zero(col("statements")),
                "anomaly_score": _mean_ignoring_nulls(
                    "history_distance", "peer_distance"
                ),
                "suspect_account": col("suspect.account"),
                "excess_share": col("suspect.excess"),
            }
        )
        .drop("suspect")
    )


def _with_leave_one_out_mean(
    df: DataFrame, shares: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add the account's mean share in the group's other filings, treating missing shares as 0."""
    share_sums = shares.groupBy(*group_cols, "account").agg(
        F.sum("share").alias("share_sum")
    )
    filing_counts = shares.groupBy(*group_cols).agg(
        count_distinct(*FILING).alias("filings")
    )
    mean_share = try_divide(col("share_sum") - col("share"), col("filings") - 1)
    joined = join_lookup(
        join_lookup(df, share_sums, [*group_cols, "account"]), filing_counts, group_cols
    )
    return joined.withColumn(output_col, mean_share).drop("share_sum", "filings")


def _total_variation_distance(baseline_col: str) -> Column:
    """Sum only the positive share differences, which suffices as both distributions sum to 1."""
    share_diff = col("share") - col(baseline_col)
    return F.sum(when(share_diff < 0, 0.0).otherwise(share_diff))


def _mean_ignoring_nulls(first_col: str, second_col: str) -> Column:
    return (coalesce(first_col, second_col) + coalesce(second_col, first_col)) / 2
