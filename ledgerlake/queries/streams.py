"""Streaming queries that process all available input and return the final state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from ledgerlake.functions.amounts import null_to_zero
from ledgerlake.operators.lines import union_statements
from ledgerlake.operators.raw_profiles import compute_column_completeness
from ledgerlake.presets import ANNUAL_TABLES, BALANCE_TABLES
from ledgerlake.queries.ingestion import (
    HISTORY_TABLE,
    LANDED_TABLE,
    build_reporting_scope,
    read_raw_tables,
)
from ledgerlake.queries.inputs import read_registry, create_scratch_lake
from ledgerlake.schemas import (
    AMOUNT,
    DELIVERIES_SCHEMA,
    LANDED_FILES_SCHEMA,
    LOAD_LOG_SCHEMA,
    RAW_STATEMENT_SCHEMA,
    SOURCE_FILING_KEY,
)
from ledgerlake.sources.tables import EmptyFallbackSource, ParquetFolder
from ledgerlake.streaming import ingest, monitor, statements


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the deliveries as a stream and summarize the rows per archive and raw table."""
    lake = create_scratch_lake(spark)
    landed_files = ParquetFolder(spark, data_dir).stream(
        LANDED_TABLE, LANDED_FILES_SCHEMA
    )
    ingest.start_ingest(landed_files, lake, build_reporting_scope()).awaitTermination()
    archive_stats = (
        compute_column_completeness(read_raw_tables(lake))
        .groupBy("target_table", "archive", "row_count")
        .agg(F.sum("filled").alias("filled"))
    )
    deliveries = EmptyFallbackSource(lake.live).read(
        ingest.DELIVERIES_TABLE, DELIVERIES_SCHEMA
    )
    return archive_stats.join(deliveries, "archive").select(
        "target_table", "archive", "file_id", "row_count", "filled"
    )


def stream_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the statement lines and summarize the latest filing for each period."""
    lake = create_scratch_lake(spark)
    raw_stream = _read_statement_stream(spark, data_dir, ANNUAL_TABLES)
    statements.start_latest_version(raw_stream, lake).awaitTermination()
    latest_lines = lake.live.read(statements.LATEST_LINES_TABLE)
    return latest_lines.groupBy(*SOURCE_FILING_KEY).agg(
        count("*").alias("line_count"),
        count_if(col(AMOUNT).isNull()).alias("null_amounts"),
        null_to_zero(F.sum(AMOUNT)).alias("total"),
    )


def stream_balance_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream assets and liabilities separately and return each filing's balance status."""
    lake = create_scratch_lake(spark)
    raw_stream = _read_statement_stream(spark, data_dir, BALANCE_TABLES)
    statements.start_balance_status(
        raw_stream, read_registry(spark, data_dir), lake
    ).awaitTermination()
    return lake.live.read(statements.BALANCE_STATUS_TABLE)


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the load log and count events, completed files and schema drift per day and level."""

    def read_log_stream(session: SparkSession) -> DataFrame:
        return ParquetFolder(session, data_dir).stream(HISTORY_TABLE, LOAD_LOG_SCHEMA)

    lake = create_scratch_lake(spark)
    monitor.start_load_monitor(read_log_stream, lake).awaitTermination()
    return lake.live.read(monitor.ACTIVITY_TABLE)


def _read_statement_stream(
    spark: SparkSession, data_dir: str, tables: Sequence[str]
) -> DataFrame:
    folder = ParquetFolder(spark, data_dir)
    return union_statements(
        {name: folder.stream(name, RAW_STATEMENT_SCHEMA) for name in tables}
    )
