"""Run a function on every micro-batch, with checkpoints stored in the lake."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.errors import StateMismatchError
from ledgerlake.sources.scratch import scratch_scope
from ledgerlake.sources.storage import StoragePath
from ledgerlake.sources.warehouse import Lake, Table


def for_each_batch(
    stream_df: DataFrame,
    lake: Lake,
    name: str,
    handler: Callable[[DataFrame, str], None],
    interval: str | None = None,
    append_tables: Sequence[Table] = (),
) -> StreamingQuery:
    """Start a stream that calls ``handler(batch_df, batch_name)`` on each micro-batch.

    After a crash, Spark replays the unfinished batch under the same name. Table writes are
    idempotent by batch name, which gives exactly-once semantics. A new checkpoint replays all input
    under new names, which would duplicate rows in ``append_tables``, so the stream fails if those
    tables were written under a different checkpoint.
    """
    checkpoint = lake.progress_folder(name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            StoragePath(lake.spark, f"{checkpoint}/metadata").read_text()
        )["id"]
        prefix = f"{name}-{query_id}-"
        for table in append_tables:
            if not all(batch.startswith(prefix) for batch in table.batches()):
                raise StateMismatchError(
                    f"{table.path} was filled under another checkpoint than {checkpoint}. "
                    "Restore that checkpoint, or start the stream on an empty lake."
                )
        with scratch_scope(lake.spark):
            handler(batch_df, f"{prefix}{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
