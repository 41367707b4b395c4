"""Load deliveries that include corrupt files, and retry once valid replacements have landed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from ledgerlake.frames import union_by_name
from ledgerlake.operators.deliveries import (
    LoadScope,
    get_current_deliveries,
    pending_files,
)
from ledgerlake.operators.raw_profiles import count_rows_by_archive
from ledgerlake.plans.bronze import load_bronze
from ledgerlake.plans.load_log import LoadLog
from ledgerlake.sources.warehouse import Lake

_KEYS = ["archive", "target_table"]


def get_load_status(landed: DataFrame, lake: Lake, scope: LoadScope) -> DataFrame:
    """Return the error count, stored row count and ``finished`` flag per archive and raw table.

    The result is a snapshot of the lake at call time and is unaffected by later loads.
    """
    log = LoadLog(lake.logs).read(scope.datasets)
    attempts = log.filter(col("event").isin("loaded", "failed")).select(
        "archive",
        col("tabela_destino").alias("target_table"),
        (col("event") == "failed").alias("failed"),
        lit(0).cast("long").alias("row_count"),
    )
    tables = {name: lake.raw.read(name) for name in lake.raw.names()}
    load_metrics = (
        union_by_name([attempts, count_rows_by_archive(tables)]) if tables else attempts
    )
    pending = pending_files(get_current_deliveries(landed, scope), log).select(
        "archive", "reason"
    )
    return (
        load_metrics.groupBy(_KEYS)
        .agg(count_if("failed").alias("errors"), F.sum("row_count").alias("rows"))
        .join(pending, "archive", "left")
        .select(*_KEYS, "errors", "rows", col("reason").isNull().alias("finished"))
    )


def load_and_recover(
    initial_files: DataFrame, new_files: DataFrame, lake: Lake, scope: LoadScope
) -> DataFrame:
    """Load ``initial_files``, retry with ``new_files`` added, and return the status after each."""
    load_bronze(initial_files, lake, scope)
    initial_status = get_load_status(initial_files, lake, scope)
    landed = initial_files.unionByName(new_files)
    load_bronze(landed, lake, scope)
    final_status = get_load_status(landed, lake, scope).drop("errors")
    return _prefix_columns(initial_status, "first").join(
        _prefix_columns(final_status, "final"), _KEYS, "full"
    )


def _prefix_columns(status: DataFrame, prefix: str) -> DataFrame:
    renames = {name: f"{prefix}_{name}" for name in status.columns if name not in _KEYS}
    return status.withColumnsRenamed(renames)
