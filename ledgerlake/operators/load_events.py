"""Build load log events and aggregate daily counts from the log."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    format_string,
    lit,
    to_date,
    when,
    xxhash64,
)

from ledgerlake.frames import union_by_name
from ledgerlake.functions.text import map_lookup
from ledgerlake.operators.deliveries import is_completion_event
from ledgerlake.operators.members import DELIVERY
from ledgerlake.presets import FINISHED_MESSAGE
from ledgerlake.sources.archives import LOADED, NO_MEMBER, UNREADABLE

# Event type -> (log level, message prefix).
EVENTS = {
    "start": ("INFO", "Load started"),
    "unavailable": ("ERROR", "The file has not landed"),
    "corrupt": ("ERROR", "The file is not a readable ZIP archive"),
    "no_csv": ("WARNING", "The archive has no CSV member"),
    "failed": ("ERROR", "The member can't be read"),
    "drift": ("WARNING", "The member brings new columns"),
    "loaded": ("INFO", "The member was stored"),
    "not_stored": ("FATAL", "The member's table could not be written"),
    "finished": ("SUCCESS", FINISHED_MESSAGE),
}

# Values of tabela_destino for archive-level events.
NO_TABLE = "-"
ALL_TABLES = "TODAS"


def build_start_events(
    files: DataFrame, members: DataFrame, schema_drift: DataFrame
) -> DataFrame:
    """Build the events known before any write: load attempts, file errors and schema drift."""
    attempt_events = array(lit("start"), when(col("file_id").isNull(), "unavailable"))
    error_event = (
        when(col("status") == UNREADABLE, "corrupt")
        .when(col("status") == NO_MEMBER, "no_csv")
        .when(col("outcome") != LOADED, "failed")
    )
    events = [
        files.select(*DELIVERY, explode(attempt_events).alias("event")),
        _build_member_events(members, error_event, col("outcome")),
        _build_member_events(
            schema_drift.filter("drift"), lit("drift"), array_join("new_columns", ", ")
        ),
    ]
    return union_by_name(events).filter(col("event").isNotNull())


def build_completion_events(
    report: DataFrame, failed_tables: Sequence[str]
) -> DataFrame:
    """Build events for member write results and fully loaded archives from a ``member_report``."""
    is_readable = col("outcome") == LOADED
    is_stored = is_readable & ~col("target_table").isin(*failed_tables)
    member_events = _build_member_events(
        report.filter(is_readable),
        when(is_stored, "loaded").otherwise("not_stored"),
        format_string(
            "%d records kept, %d padded, %d skipped", "kept", "padded", "skipped"
        ),
        when(is_stored, col("kept")).alias("row_count"),
    )
    loaded_archives = (
        report.groupBy(*DELIVERY)
        .agg(bool_and(is_stored).alias("complete"))
        .filter("complete")
    )
    return union_by_name(
        [
            member_events,
            loaded_archives.select(*DELIVERY, lit("finished").alias("event")),
        ]
    )


def to_log_rows(events: DataFrame, run_id: str, written_at: datetime) -> DataFrame:
    """Add the log table columns to start or completion events."""
    event = col("event")
    default_target = when(event == "finished", ALL_TABLES).otherwise(NO_TABLE)
    message = map_lookup(event, {name: text for name, (_, text) in EVENTS.items()})
    return events.withColumns(
        {
            "log_id": xxhash64(lit(run_id), "archive", event, "entry"),
            "data_execucao": lit(f"{written_at:%Y-%m-%d %H:%M:%S.%f}").cast(
                "timestamp_ntz"
            ),
            "nivel_log": map_lookup(
                event, {name: level for name, (level, _) in EVENTS.items()}
            ),
            "ano_referencia": col("ref_year"),
            "arquivo_origem": coalesce("member", "archive"),
            "tabela_destino": coalesce("target_table", default_target),
            "mensagem": concat(concat_ws(": ", message, "detail"), lit(".")),
            "schema_drift_detectado": event == "drift",
        }
    )


def aggregate_daily_activity(log: DataFrame) -> DataFrame:
    """Count events, completed archives and drift warnings per day and log level (batch or streaming)."""
    return log.groupBy(to_date("data_execucao").alias("log_date"), "nivel_log").agg(
        count("*").alias("event_count"),
        count_if(is_completion_event()).alias("finishing"),
        count_if("schema_drift_detectado").alias("drifts"),
        F.max("data_execucao").alias("last_event"),
    )


def _build_member_events(
    members: DataFrame, event: Column, detail: Column, *extra_cols: Column
) -> DataFrame:
    member_cols = [*DELIVERY, "entry", "member", "target_table"]
    return members.select(
        *member_cols, event.alias("event"), detail.alias("detail"), *extra_cols
    )
