"""Select which landed files to load, using only file metadata.

An *archive* is identified by a folder and an expected file name. It can be delivered many times.
Its *current* delivery is the most recently modified one, with ties broken by latest arrival.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lit,
    regexp_extract,
    struct,
    substring_index,
    when,
)

from ledgerlake.functions.amounts import null_to_zero
from ledgerlake.presets import DATASETS, FINISHED_MESSAGE, FIRST_YEAR, REGISTRY_DATASET

_MAX_FILE_ID = 2**63 - 1


@dataclass(frozen=True)
class LoadScope:
    """The datasets and inclusive year range to load."""

    datasets: Sequence[str] = DATASETS
    first_year: int = FIRST_YEAR
    last_year: int = field(default_factory=lambda: date.today().year)

    def __post_init__(self) -> None:
        requested = [self.datasets] if isinstance(self.datasets, str) else self.datasets
        names = tuple(dict.fromkeys(name.lower() for name in requested))
        if not names or not set(names) <= set(DATASETS):
            raise ValueError(
                f"Unknown dataset in {requested}; choose from {', '.join(DATASETS)}."
            )
        if not 0 < self.first_year <= self.last_year:
            raise ValueError(
                f"There are no years from {self.first_year} to {self.last_year}."
            )
        object.__setattr__(self, "datasets", names)

    def file_names(self) -> list[str]:
        """Return the file names expected in each landing folder."""
        years = range(self.first_year, self.last_year + 1)
        names = []
        for dataset in self.datasets:
            if dataset == REGISTRY_DATASET:
                names.append(f"{dataset}_cia_aberta.csv")
            else:
                names.extend(f"{dataset}_cia_aberta_{year}.zip" for year in years)
        return names


def delivery_rank() -> Column:
    """Return the sort key for an archive's deliveries; the maximum is the current delivery."""
    return struct("modified_at", "file_id")


def is_completion_event() -> Column:
    """Return a predicate matching log events that mark an archive as fully loaded."""
    return (col("nivel_log") == "SUCCESS") & col("mensagem").startswith(
        FINISHED_MESSAGE
    )


def filter_expected_files(landed_files: DataFrame, scope: LoadScope) -> DataFrame:
    """Keep the landed files whose names ``scope`` expects. The filter is pushed down."""
    return landed_files.filter(f"file_name IN ({_expected_names_sql(scope)})")


def get_all_deliveries(landed_files: DataFrame, scope: LoadScope) -> DataFrame:
    """Return the landed files in ``scope`` with their archive, dataset and year."""
    return _with_archive_metadata(filter_expected_files(landed_files, scope))


def get_current_deliveries(landed_files: DataFrame, scope: LoadScope) -> DataFrame:
    """Return one row per landed archive, with its current delivery and delivery count."""
    return (
        get_all_deliveries(landed_files, scope)
        .groupBy("archive", "dataset", "ref_year")
        .agg(count("*").alias("deliveries"), F.max(delivery_rank()).alias("current"))
        .select("*", "current.*")
        .drop("current")
    )


def source_manifest(landed_files: DataFrame, scope: LoadScope) -> DataFrame:
    """Return one row per folder and expected file, landed or not, with its current delivery."""
    file_names = expr(f"explode(array({_expected_names_sql(scope)})) AS file_name")
    expected = _with_archive_metadata(
        landed_files.select("folder").distinct().select("folder", file_names)
    )
    join_keys = ["archive", "dataset", "ref_year"]
    return expected.join(
        get_current_deliveries(landed_files, scope), join_keys, "left"
    ).select(
        *join_keys,
        null_to_zero(col("deliveries")).alias("deliveries"),
        col("file_id").isNotNull().alias("landed"),
        "file_id",
        "modified_at",
    )


def pending_files(files: DataFrame, load_log: DataFrame) -> DataFrame:
    """Return the deliveries or manifest rows not covered by a completion event, with a ``reason``.

    An event that identifies its delivery covers it and all older ones, so no clocks are compared.
    Imported events identify no delivery and cover everything modified up to the event timestamp.
    """
    high_water_mark = struct(
        coalesce("modified_at", "data_execucao").alias("modified_at"),
        coalesce("file_id", lit(_MAX_FILE_ID)).alias("file_id"),
    )
    history = load_log.groupBy(col("arquivo_origem").alias("archive")).agg(
        count("*").alias("events"),
        F.max(when(is_completion_event(), high_water_mark)).alias("covered"),
    )
    reason = (
        when(col("events").isNull(), "new")
        .when(col("covered").isNull(), "unfinished")
        .when(col("covered") < delivery_rank(), "republished")
    )
    files_with_reason = files.join(history, "archive", "left").select(
        *files.columns, reason.alias("reason")
    )
    return files_with_reason.filter(col("reason").isNotNull())


def filter_newer_deliveries(deliveries: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep deliveries that are newer than their archive's ``stored`` delivery, or have none."""
    stored_ranks = stored.select("archive", delivery_rank().alias("stored_rank"))
    is_newer = col("stored_rank").isNull() | (col("stored_rank") < delivery_rank())
    return (
        deliveries.join(stored_ranks, "archive", "left")
        .filter(is_newer)
        .drop("stored_rank")
    )


def _expected_names_sql(scope: LoadScope) -> str:
    """Format the expected file names as SQL literals to avoid several Py4J calls per name."""
    return ", ".join(f"'{name}'" for name in scope.file_names())


def _with_archive_metadata(files: DataFrame) -> DataFrame:
    year = regexp_extract("file_name", "[0-9]+", 0).try_cast("int")
    return files.withColumns(
        {
            "archive": concat_ws("/", "folder", "file_name"),
            "dataset": substring_index("file_name", "_", 1),
            "ref_year": null_to_zero(year),
        }
    )
