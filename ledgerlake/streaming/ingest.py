"""Load deliveries into the raw tables as they land."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.operators.deliveries import (
    LoadScope,
    get_current_deliveries,
    filter_newer_deliveries,
)
from ledgerlake.operators.members import DELIVERY
from ledgerlake.plans.bronze import RawLoad
from ledgerlake.sources.scratch import materialize
from ledgerlake.sources.warehouse import Lake
from ledgerlake.streaming.batches import for_each_batch

# Tracks which delivery is currently loaded for each archive.
DELIVERIES_TABLE = "deliveries"


def start_ingest(
    landed_df: DataFrame,
    lake: Lake,
    scope: LoadScope | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Sync the raw tables with each archive's latest delivery, even if files arrive out of order.

    A newer delivery replaces the archive's rows in every table; if it is unreadable, those rows
    are deleted. A late-arriving older delivery is skipped without being opened.
    """
    deliveries_table = lake.live.table(DELIVERIES_TABLE)

    def load_batch(files_df: DataFrame, batch: str) -> None:
        # The default scope ends at the current year, which can change while the stream runs.
        batch_scope = scope or LoadScope()
        incoming_df = get_current_deliveries(files_df, batch_scope).select(*DELIVERY)
        if deliveries_table.exists():
            incoming_df = filter_newer_deliveries(incoming_df, deliveries_table.read())
        incoming_df = materialize(incoming_df, "arrivals")
        if incoming_df.isEmpty():
            return
        load = RawLoad(files_df, incoming_df, lake, batch_scope)
        load.store()
        load.finish()
        deliveries_table.append(
            incoming_df, replacing=incoming_df.select("archive"), batch=batch
        )

    return for_each_batch(landed_df, lake, "ingest", load_batch, interval)
