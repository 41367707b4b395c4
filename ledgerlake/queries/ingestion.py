"""Queries on the landing zone (``landed_files``) and the log of previous runs (``load_log``)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ledgerlake.operators import deliveries, members, selection
from ledgerlake.operators.deliveries import LoadScope
from ledgerlake.operators.raw_profiles import (
    count_rows_by_archive,
    compute_column_completeness,
)
from ledgerlake.plans.bronze import RawLoad, load_bronze
from ledgerlake.plans.load_log import LoadLog
from ledgerlake.plans.refresh import refresh_lake
from ledgerlake.plans.silver import Curation, list_quarterly_tables
from ledgerlake.presets import (
    DATASETS,
    FIRST_YEAR,
    QUARTERLY_DATASET,
    QUARTERLY_TABLE,
    REGISTRY_DATASET,
    REGISTRY_TABLE,
)
from ledgerlake.queries.inputs import create_scratch_lake
from ledgerlake.schemas import (
    AMOUNT,
    CODE,
    IS_LEAF,
    LABEL,
    LANDED_FILES_SCHEMA,
    LOAD_LOG_SCHEMA,
    REGISTRY_SCHEMA,
    REGISTRY_COLUMNS,
    SOURCE_FILING_KEY,
    STATEMENT,
)
from ledgerlake.sources.archives import LOADED
from ledgerlake.sources.scratch import materialize
from ledgerlake.sources.tables import EmptyFallbackSource, ParquetFolder
from ledgerlake.sources.warehouse import Lake

LANDED_TABLE = "landed_files"
HISTORY_TABLE = "load_log"

# Pin the last reporting year so that query results don't depend on the current date.
LAST_YEAR = 2025


def build_reporting_scope(*datasets: str) -> LoadScope:
    """Build a load scope for the given datasets (default: all) over the fixed reporting years."""
    return LoadScope(datasets or DATASETS, FIRST_YEAR, LAST_YEAR)


def read_raw_tables(lake: Lake) -> dict[str, DataFrame]:
    """Read the lake's raw tables, falling back to an empty registry if none were loaded."""
    tables = {name: lake.raw.read(name) for name in lake.raw.names()}
    return tables or {
        REGISTRY_TABLE: EmptyFallbackSource(lake.raw).read(
            REGISTRY_TABLE, REGISTRY_SCHEMA
        )
    }


def source_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the expected files in each landing folder, with the current delivery of each."""
    return deliveries.source_manifest(
        _read_landed_files(spark, data_dir), build_reporting_scope()
    ).drop("modified_at")


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current deliveries not marked finished in the load log, with the reason for each."""
    current_df = deliveries.get_current_deliveries(
        _read_landed_files(spark, data_dir), build_reporting_scope()
    )
    pending_df = deliveries.pending_files(current_df, _read_load_log(spark, data_dir))
    return pending_df.select("archive", "file_id", "dataset", "ref_year", "reason")


def zip_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the CSV members of the current deliveries with their target raw tables."""
    members_df = members.list_members(
        _read_current_blocks(spark, data_dir, with_text=False)
    )
    return members_df.select(
        "archive", "member", "status", "member_bytes", "target_table"
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted CSV record of the current deliveries, unmodified and with its header."""
    return members.csv_records(_read_current_blocks(spark, data_dir))


def csv_member_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the kept, padded and skipped records per member, and report unreadable members."""
    report_df = members.member_report(_read_current_blocks(spark, data_dir))
    return report_df.select(
        "archive",
        "member",
        "target_table",
        "outcome",
        "column_count",
        "kept",
        "padded",
        "skipped",
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new columns that each member adds to its raw table's schema."""
    members_df = members.list_members(
        _read_current_blocks(spark, data_dir, with_text=False)
    )
    drift_df = members.schema_drift(materialize(members_df, "members"))
    return drift_df.select("archive", "member", "target_table", "drift", "new_columns")


def ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all datasets and return the completeness of each populated column, per archive."""
    return compute_column_completeness(
        read_raw_tables(_build_loaded_lake(spark, data_dir))
    ).filter(col("filled") > 0)


def ingest_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each folder's current registry snapshot and return the raw registry table."""
    lake = _build_loaded_lake(spark, data_dir, REGISTRY_DATASET)
    return EmptyFallbackSource(lake.raw).read(REGISTRY_TABLE, REGISTRY_SCHEMA)


def ingest_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all datasets and return the resulting load log events."""
    return (
        LoadLog(_build_loaded_lake(spark, data_dir).logs)
        .read()
        .drop("file_id", "modified_at")
    )


def ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interrupted load, rerun it and report the recovered state.

    The first load writes the pending files' rows but never marks them finished, which is the worst
    case for recovery. Returns one row per pending file with its row count and completion status.
    """
    landed_df = _read_landed_files(spark, data_dir)
    lake = create_scratch_lake(spark)
    load_log = LoadLog(lake.logs)
    load_log.import_history(_read_load_log(spark, data_dir))
    RawLoad.of_pending(landed_df, lake, build_reporting_scope()).store()
    load_bronze(landed_df, lake, build_reporting_scope())

    current_df = deliveries.get_current_deliveries(landed_df, build_reporting_scope())
    attempted_df = deliveries.pending_files(
        current_df, _read_load_log(spark, data_dir)
    ).drop("reason")
    still_pending_df = deliveries.pending_files(current_df, load_log.read()).select(
        "archive", "reason"
    )
    archive_counts_df = (
        count_rows_by_archive(read_raw_tables(lake))
        .groupBy("archive")
        .agg(
            F.sum("row_count").alias("row_count"),
            count("*").cast("int").alias("table_count"),
        )
    )
    return (
        attempted_df.join(archive_counts_df, "archive", "left")
        .join(still_pending_df, "archive", "left")
        .withColumn("finished", col("reason").isNull())
        .select("archive", "file_id", "row_count", "table_count", "finished")
        .fillna(0)
    )


def eligibility_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the companies that gained or lost eligibility in each republished registry snapshot."""
    scope = build_reporting_scope(REGISTRY_DATASET)
    landed_df = deliveries.filter_expected_files(
        _read_landed_files(spark, data_dir), scope
    )
    snapshots_df = materialize(
        deliveries.get_all_deliveries(landed_df.drop("content"), scope), "deliveries"
    )
    blocks_df = materialize(
        members.member_blocks(landed_df, snapshots_df), "blocks", large_rows=True
    )
    readable_df = members.list_members(blocks_df).filter(col("outcome") == LOADED)
    return selection.detect_eligibility_changes(
        snapshots_df.join(readable_df, "file_id", "left_semi"),
        members.bind_columns(blocks_df, REGISTRY_COLUMNS, "file_id"),
    )


def quarterly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the quarterly archives and consolidate them using the same rules as annual filings."""
    lake = _build_loaded_lake(spark, data_dir, REGISTRY_DATASET, QUARTERLY_DATASET)
    Curation(EmptyFallbackSource(lake.raw), lake.curated).consolidate_quarters(
        list_quarterly_tables(lake.raw)
    )
    quarterly_df = lake.curated.read(QUARTERLY_TABLE)
    return quarterly_df.select(
        *SOURCE_FILING_KEY, STATEMENT, CODE, LABEL, AMOUNT, IS_LEAF
    )


def landing_to_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline: ingestion, curation and the 20 data quality checks."""
    checks_df = refresh_lake(
        _read_landed_files(spark, data_dir),
        create_scratch_lake(spark),
        build_reporting_scope(),
    )
    return checks_df.drop("approved")


def _read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetFolder(spark, data_dir).read(LANDED_TABLE, LANDED_FILES_SCHEMA)


def _read_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetFolder(spark, data_dir).read(HISTORY_TABLE, LOAD_LOG_SCHEMA)


def _read_current_blocks(
    spark: SparkSession, data_dir: str, with_text: bool = True
) -> DataFrame:
    landed_df = deliveries.filter_expected_files(
        _read_landed_files(spark, data_dir), build_reporting_scope()
    )
    # Materialize so Spark knows this list's size and broadcasts it instead of moving the archives.
    current_df = materialize(
        deliveries.get_current_deliveries(landed_df, build_reporting_scope()),
        "deliveries",
    )
    return members.member_blocks(landed_df, current_df, with_text)


def _build_loaded_lake(spark: SparkSession, data_dir: str, *datasets: str) -> Lake:
    lake = create_scratch_lake(spark)
    load_bronze(
        _read_landed_files(spark, data_dir), lake, build_reporting_scope(*datasets)
    )
    return lake
