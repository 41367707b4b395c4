"""Aggregate the load log stream into daily activity counts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.operators.load_events import aggregate_daily_activity
from ledgerlake.sources.scratch import materialize
from ledgerlake.sources.warehouse import Lake
from ledgerlake.streaming.batches import for_each_batch

ACTIVITY_TABLE = "load_activity"

# A stream's state partition count is fixed on its first run. A count sized for the batch jobs
# would commit thousands of empty state files in every micro-batch.
STATE_PARTITIONS = 4


def start_load_monitor(
    read_log_stream: Callable[[SparkSession], DataFrame],
    lake: Lake,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``load_activity`` as the result of ``aggregate_daily_activity`` over all events.

    The counts are kept in Spark's state store. With one row per day and log level, the state stays
    small without a watermark, and late events are always counted under their event date.
    ``read_log_stream`` receives a dedicated session, which isolates its config from other jobs.
    """
    activity_table = lake.live.table(ACTIVITY_TABLE)

    def upsert_counts(counts_df: DataFrame, batch: str) -> None:
        updates_df = materialize(counts_df, "activity")
        activity_table.append(
            updates_df,
            replacing=updates_df.select("log_date", "nivel_log"),
            batch=batch,
        )

    session = lake.spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", STATE_PARTITIONS)
    counts_df = aggregate_daily_activity(read_log_stream(session))
    return for_each_batch(counts_df, lake, "load_monitor", upsert_counts, interval)
