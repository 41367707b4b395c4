"""Load landed files into string-typed raw tables.

Rows are written before archives are marked finished. Writing an archive replaces any rows from its
earlier attempts or deliveries, so loads are idempotent and can be rerun after any interruption.
"""

import logging
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerlake.concurrency import run_concurrently
from ledgerlake.errors import IncompleteWriteError
from ledgerlake.frames import filter_by_keys
from ledgerlake.operators import load_events, members
from ledgerlake.operators.deliveries import (
    LoadScope,
    filter_expected_files,
    pending_files,
    source_manifest,
)
from ledgerlake.plans.load_log import LoadLog
from ledgerlake.schemas import SOURCE_FILE
from ledgerlake.sources.scratch import materialize, scratch_scope
from ledgerlake.sources.warehouse import Lake

logger = logging.getLogger(__name__)

# The number of raw tables depends on the archive contents, so schemas are fetched in batches.
TABLES_AT_ONCE = 64


def load_bronze(landed: DataFrame, lake: Lake, scope: LoadScope | None = None) -> None:
    """Load every expected file that is not marked finished in the load log.

    Missing, corrupt and unreadable files are logged and stay pending without blocking other files.
    """
    with scratch_scope(lake.spark):
        load = RawLoad.of_pending(landed, lake, scope or LoadScope())
        load.store()
        load.finish()


class RawLoad:
    """A single load of the given manifest rows or deliveries, each extracted exactly once."""

    def __init__(
        self, landed: DataFrame, files: DataFrame, lake: Lake, scope: LoadScope
    ) -> None:
        self._files = files
        self._lake = lake
        self._scope = scope
        self._run_id = uuid.uuid4().hex
        self._started_at = datetime.now(UTC)
        self._failures: dict[str, Exception] = {}
        self._known_columns = {
            name: lake.raw.table(name).columns()
            for name in lake.raw.names()
            if name.startswith(scope.datasets)
        }
        blocks = members.member_blocks(filter_expected_files(landed, scope), files)
        # Partition by hash: table names come from the archives and may be invalid directory names.
        blocks = blocks.withColumn("shelf", F.hash("target_table"))
        self._blocks = materialize(
            blocks, "blocks", partition_by=["shelf"], large_rows=True
        )

    @classmethod
    def of_pending(cls, landed: DataFrame, lake: Lake, scope: LoadScope) -> "RawLoad":
        """Create a load for all files expected in ``scope`` that are not yet finished."""
        log = LoadLog(lake.logs).read(scope.datasets)
        files = materialize(
            pending_files(source_manifest(landed, scope), log), "pending"
        )
        return cls(landed, files, lake, scope)

    def store(self) -> None:
        """Write the rows and log load attempts, file defects and schema drift."""
        archive_members = members.list_members(self._blocks)

        def log_start_events() -> None:
            drift = members.schema_drift(archive_members, self._known_columns)
            self._log(
                load_events.build_start_events(self._files, archive_members, drift)
            )

        def store_tables() -> None:
            for layouts in batched(self._layouts(archive_members), TABLES_AT_ONCE):
                writes = [partial(self._store_table, *layout) for layout in layouts]
                run_concurrently(self._lake.spark, writes)

        run_concurrently(self._lake.spark, [log_start_events, store_tables])

    def finish(self) -> None:
        """Log the loaded members and finished archives, then raise if any table write failed."""
        events = load_events.build_completion_events(
            members.member_report(self._blocks), [*self._failures]
        )
        if self._failures.keys() & self._known_columns.keys():
            # An existing table that failed to update may still hold stale rows from any archive.
            events = events.filter(col("event") != "finished")
        self._log(events)
        if self._failures:
            names = ", ".join(sorted(self._failures))
            cause = next(iter(self._failures.values()))
            raise IncompleteWriteError(
                f"Could not store {names}; load again to retry."
            ) from cause

    def _layouts(self, archive_members: DataFrame) -> Iterator[tuple[str, list[str]]]:
        """Yield the name and incoming columns of each table this load may change.

        Tables without new rows are included: a republished archive may have dropped their member.
        """
        remaining_tables = set(self._known_columns)
        for name, columns in members.table_layouts(archive_members).toLocalIterator():
            remaining_tables.discard(name)
            yield name, columns
        if remaining_tables and not archive_members.isEmpty():
            yield from ((name, []) for name in sorted(remaining_tables))

    def _store_table(self, name: str, columns: list[str]) -> None:
        """Commit to a table only if there are rows to insert or delete."""
        table_filter = (col("shelf") == F.hash(lit(name))) & (
            col("target_table") == name
        )
        lineage = members.load_lineage(self._started_at)
        landed = self._files.filter(col("file_id").isNotNull())
        archives = landed.select(col("archive").alias(SOURCE_FILE))
        table = self._lake.raw.table(name)
        try:
            has_stale_rows = (
                table.exists()
                and not filter_by_keys(table.read(), archives, [SOURCE_FILE]).isEmpty()
            )
            if columns or has_stale_rows:
                rows = members.bind_columns(
                    self._blocks.filter(table_filter), columns, *lineage
                )
                table.append(rows, replacing=archives if has_stale_rows else None)
        except Exception as error:
            logger.exception("Could not store the raw table %s.", name)
            self._failures[name] = error

    def _log(self, events: DataFrame) -> None:
        rows = load_events.to_log_rows(events, self._run_id, datetime.now(UTC))
        LoadLog(self._lake.logs).record(rows, self._scope.datasets)
