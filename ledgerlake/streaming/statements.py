"""Incrementally update the latest filings and their balance check results as lines arrive.

A filing can have any number of lines, so the state is kept in tables and not in one state-store
entry per key. Apart from an occasional compaction, a micro-batch writes only its own lines, and
reads stored lines only from the affected year partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.frames import with_join_hint
from ledgerlake.operators.hierarchy import flag_leaves, rebuild_parents
from ledgerlake.operators.identities import check_identity
from ledgerlake.operators.lines import (
    get_exercise_lines,
    drop_zero_amounts,
    filter_by_statement_type,
)
from ledgerlake.operators.selection import eligible_companies, restrict_to_universe
from ledgerlake.operators.versions import (
    filter_by_periods,
    filter_by_versions,
    get_latest_versions,
    cast_version,
)
from ledgerlake.presets import BALANCE_SHEET
from ledgerlake.schemas import (
    AMOUNT,
    CODE,
    PERIOD_KEY,
    SOURCE_FILING_KEY,
    SOURCE_PERIOD_KEY,
    STATEMENT,
    YEAR,
)
from ledgerlake.sources.scratch import materialize
from ledgerlake.sources.warehouse import Lake, Warehouse
from ledgerlake.streaming.batches import for_each_batch

LATEST_LINES_TABLE = "latest_lines"
BALANCE_LINES_TABLE = "balance_lines"
BALANCE_STATUS_TABLE = "balance_status"


class LatestLinesTable:
    """A table that holds only the latest version of each source and period.

    A companion table tracks the versions, so updates do not need to scan the stored lines.
    """

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self.lines = warehouse.table(name)
        self.versions = warehouse.table(f"{name}_versions")

    def update(self, incoming_df: DataFrame, batch: str) -> None:
        """Merge typed lines: replace on a newer version, append on the same, ignore an older one.

        The versions table is written last, so a replayed batch sees the same state.
        """
        versions_df = get_latest_versions(incoming_df)
        stored_df = (
            self.versions.read() if self.versions.exists() else versions_df.limit(0)
        )
        lookup_df = with_join_hint(
            stored_df.select(*SOURCE_PERIOD_KEY, cast_version().alias("known"))
        )
        joined_df = versions_df.join(lookup_df, [*SOURCE_PERIOD_KEY], "left").fillna(
            {"known": 0}
        )
        accepted_df = materialize(
            joined_df.filter(cast_version() >= col("known")), "accepted"
        )
        newer_df = accepted_df.filter(cast_version() > col("known"))
        superseded_keys_df = newer_df.filter(col("known") > 0).select(
            *SOURCE_PERIOD_KEY
        )
        current_df = filter_by_versions(
            incoming_df, with_join_hint(accepted_df.drop("known"))
        )
        self.lines.append(current_df, superseded_keys_df, batch, partition_by=[YEAR])
        self.versions.append(newer_df.drop("known"), superseded_keys_df, batch)


def start_latest_version(
    raw_df: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``latest_lines`` as ``latest_version`` applied to all raw lines so far."""
    latest_table = LatestLinesTable(lake.live, LATEST_LINES_TABLE)

    def merge_batch(batch_df: DataFrame, batch: str) -> None:
        latest_table.update(materialize(batch_df, "arrivals"), batch)

    lines_df = get_exercise_lines(raw_df)
    return for_each_batch(
        lines_df, lake, "latest_version", merge_batch, interval, [latest_table.lines]
    )


def start_balance_status(
    raw_df: DataFrame, registry_df: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Maintain one balance check result per current filing of the eligible companies.

    A new line can change leaf flags, repairs and the latest version, but only within its own
    period. Each affected period is therefore revalidated and its previous results are replaced.
    """
    companies_df = eligible_companies(registry_df)
    latest_table = LatestLinesTable(lake.live, BALANCE_LINES_TABLE)
    status_table = lake.live.table(BALANCE_STATUS_TABLE)

    def update_status(batch_df: DataFrame, batch: str) -> None:
        incoming_df = materialize(
            restrict_to_universe(batch_df, companies_df), "arrivals"
        )
        latest_table.update(incoming_df, batch)
        periods_df = incoming_df.select(*PERIOD_KEY).distinct()
        affected_df = materialize(
            filter_by_periods(drop_zero_amounts(latest_table.lines.read()), periods_df),
            "touched",
        )
        balance_df = filter_by_statement_type(
            flag_leaves(affected_df), BALANCE_SHEET.kind
        )
        status_df = check_identity(rebuild_parents(balance_df), BALANCE_SHEET.identity)
        status_table.append(status_df, replacing=periods_df, batch=batch)

    lines_df = get_exercise_lines(raw_df).select(
        *SOURCE_FILING_KEY, YEAR, STATEMENT, CODE, AMOUNT
    )
    return for_each_batch(
        lines_df, lake, "balance_status", update_status, interval, [latest_table.lines]
    )
