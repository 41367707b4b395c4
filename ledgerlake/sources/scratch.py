"""Intermediate tables in the cluster's shared checkpoint folder."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources.storage import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Readers split files by size, and repeated rows compress to almost nothing. Capping rows per file
# prevents a few kilobytes of input from giving one task an unbounded number of rows.
MAX_ROWS_PER_FILE = 1_000_000

# Parquet is decoded in batches of thousands of rows, but a batch never spans row groups. Small
# row groups prevent rows of about 1 MB from exhausting executor memory.
LARGE_ROW_OPTIONS = {
    "parquet.block.row.count.limit": 32,
    "parquet.enable.dictionary": False,
}

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new folder path scoped to the enclosing ``scratch_scope``, or to the application."""
    if scope_path := _scope.get():
        return f"{scope_path}/{purpose}-{uuid.uuid4().hex}"
    return str(
        TemporaryFolder(spark, _get_scratch_root(spark), f"ledgerlake-{purpose}")
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit so they don't accumulate during long runs."""
    folder = TemporaryFolder(spark, _get_scratch_root(spark), "ledgerlake-job")
    token = _scope.set(str(folder))
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(
    df: DataFrame,
    purpose: str,
    partition_by: Sequence[str] = (),
    large_rows: bool = False,
) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and return a scan of that table.

    This truncates the lineage and survives executor loss. Unlike a row-based checkpoint, it keeps
    column and partition pruning for downstream reads, and joins are planned on the actual size.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, purpose)
    writer = df.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).partitionBy(
        *partition_by
    )
    writer.options(**(LARGE_ROW_OPTIONS if large_rows else {})).parquet(
        folder, mode="append"
    )
    return spark.read.schema(df.schema).parquet(folder)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    return tempfile.gettempdir()
