"""Queries for analysts: figures, ratios, company histories, peers and account vocabulary."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring

from ledgerlake.operators import (
    anomalies,
    classifier,
    figures,
    history,
    peers,
    vocabulary,
)
from ledgerlake.operators.identities import check_identity, compute_filing_statuses
from ledgerlake.presets import (
    BALANCE_SHEET,
    CASH_FLOW,
    FIGURES_TABLE,
    STATEMENTS,
    StatementConfig,
)
from ledgerlake.queries.inputs import (
    materialize_account_lines,
    labelled_lines,
    read_raw_lines,
    build_repaired_lines,
    create_scratch_lake,
    read_universe_lines,
    materialize_with_leaf_flags,
)
from ledgerlake.schemas import COMPANY, LABEL, SECTOR, YEAR
from ledgerlake.session import tasks_sized_for
from ledgerlake.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Companies whose tax ID ends in one of these digits form the classifier's held-out test set.
HELD_OUT_DIGITS = ("7", "8", "9")


def balance_by_sector_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count eligible companies whose latest balance sheets balance, by sector and year."""
    lines_df = build_repaired_lines(spark, data_dir, BALANCE_SHEET)
    statuses_df = check_identity(lines_df, BALANCE_SHEET.identity, SECTOR, YEAR)
    return figures.balance_by_sector_year(statuses_df)


def leaf_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum balance sheet leaf accounts by sector, year and account group."""
    return figures.leaf_totals(
        materialize_account_lines(spark, data_dir, BALANCE_SHEET)
    )


def company_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a wide table of key financial figures, one row per company and date."""
    table = create_scratch_lake(spark).curated.table(FIGURES_TABLE)
    table.replace(_build_figures(spark, data_dir), allow_empty=True)
    return table.read()


def financial_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute liquidity, leverage, margin, return and growth ratios per company and date."""
    return figures.financial_ratios(_build_figures(spark, data_dir))


def common_size_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Express each account as a share of total assets or revenue to normalize for company size."""
    return figures.common_size_statements(
        build_repaired_lines(spark, data_dir, *STATEMENTS)
    )


def sector_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the key ratios by sector and year."""
    return figures.sector_quartiles(_build_figures(spark, data_dir))


def scale_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find filings with a 100x jump in total assets, usually caused by a wrong currency unit."""
    return history.detect_scale_jumps(_build_figures(spark, data_dir, [BALANCE_SHEET]))


def cash_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that cash rolls forward within each year and between consecutive years."""
    return history.check_cash_rollforward(labelled_lines(spark, data_dir, CASH_FLOW))


def filing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the years and statements missing from each eligible company's filing history."""
    return history.find_missing_filings(labelled_lines(spark, data_dir, *STATEMENTS))


def peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster validated company-years into eight peer groups by financial structure."""
    return peers.assign_peer_clusters(
        peers.build_structure_features(_build_figures(spark, data_dir))
    )


def filing_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each filing's composition deviates from the company's history and peers."""
    return anomalies.filing_anomaly_scores(
        materialize_account_lines(spark, data_dir, *STATEMENTS)
    )


def chart_of_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the observed chart of accounts, with each code's usage and most common label."""
    return vocabulary.build_chart_of_accounts(
        materialize_with_leaf_flags(read_universe_lines(spark, data_dir), LABEL)
    )


def dictionary_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that differ from a dictionary entry only in case, accents or whitespace."""
    return vocabulary.find_dictionary_near_misses(
        labelled_lines(spark, data_dir, *STATEMENTS)
    )


def label_synonym_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the labels that companies use for the same standard accounts."""
    with tasks_sized_for(read_raw_lines(spark, data_dir)):
        return vocabulary.group_label_synonyms(read_universe_lines(spark, data_dir))


def account_group_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an account group classifier on company-defined labels and predict on the test set."""
    examples_df = classifier.build_labelled_examples(
        read_universe_lines(spark, data_dir)
    )
    examples_df = materialize(examples_df, "examples")
    is_held_out = substring(COMPANY, -1, 1).isin(*HELD_OUT_DIGITS)
    model = classifier.AccountGroupModel.fit(examples_df.filter(~is_held_out))
    predictions_df = materialize(
        model.predict(examples_df.filter(is_held_out)), "predictions"
    )
    logger.info(
        "Accuracy on held-out companies: %s", classifier.accuracy(predictions_df)
    )
    return predictions_df


def _build_figures(
    spark: SparkSession,
    data_dir: str,
    statements: Sequence[StatementConfig] = STATEMENTS,
) -> DataFrame:
    lines_df = build_repaired_lines(spark, data_dir, *statements)
    filings_df = compute_filing_statuses(
        lines_df, statements, YEAR, SECTOR, **figures.figure_aggregates()
    )
    return figures.compute_figures_from_filings(filings_df)
