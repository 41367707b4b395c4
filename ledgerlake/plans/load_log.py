"""Append-only load log, with one table per dataset."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, substring_index, when

from ledgerlake.concurrency import run_concurrently
from ledgerlake.frames import align_to_schema, create_empty_df, union_by_name
from ledgerlake.presets import DATASETS
from ledgerlake.schemas import LOAD_LOG_SCHEMA
from ledgerlake.sources.scratch import materialize
from ledgerlake.sources.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)

# Fallback for imported events that match no known dataset.
OTHER = "other"


@dataclass(frozen=True)
class LoadLog:
    """Audit log of load events, also used to track which archives are finished."""

    warehouse: Warehouse

    def table(self, dataset: str) -> Table:
        """Return the log table for a dataset."""
        return self.warehouse.table(f"{dataset}_raw_logs_by_timestamp")

    def read(self, datasets: Sequence[str] = (*DATASETS, OTHER)) -> DataFrame:
        """Read all events for the given datasets. The result is empty before the first load."""
        logs = [table.read() for table in map(self.table, datasets) if table.exists()]
        return (
            union_by_name(logs)
            if logs
            else create_empty_df(self.warehouse.spark, LOAD_LOG_SCHEMA)
        )

    def record(self, events: DataFrame, datasets: Sequence[str]) -> None:
        """Append events to the log for their ``dataset``. Write failures are logged, not raised.

        At worst, a lost event causes an archive to be reloaded, which is idempotent.
        """
        try:
            self._append(events, datasets)
        except Exception:
            logger.exception("Could not write to the load log in %s.", self.warehouse)

    def import_history(self, history: DataFrame) -> None:
        """Import another system's load log once, so the archives it finished are skipped."""
        names = [substring_index("arquivo_origem", "/", -1), col("tabela_destino")]
        prefixes = [substring_index(name, "_", 1) for name in names]
        candidates = [when(prefix.isin(*DATASETS), prefix) for prefix in prefixes]
        dataset = coalesce(*candidates, lit(OTHER))
        events = align_to_schema(history, LOAD_LOG_SCHEMA).withColumn(
            "dataset", dataset
        )
        self._append(events, (*DATASETS, OTHER), "history")

    def _append(
        self, events: DataFrame, datasets: Sequence[str], batch: str = ""
    ) -> None:
        if len(datasets) > 1:
            events = materialize(events, "load-events")

        def append(dataset: str) -> None:
            dataset_events = events.filter(col("dataset") == dataset)
            self.table(dataset).append(dataset_events.to(LOAD_LOG_SCHEMA), batch=batch)

        run_concurrently(
            self.warehouse.spark, [partial(append, dataset) for dataset in datasets]
        )
