"""Sources for reading input tables by name."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlake.errors import MissingTableError
from ledgerlake.frames import create_empty_df
from ledgerlake.sources.storage import StoragePath


class TableSource(Protocol):
    """Interface for reading tables from a folder, a warehouse or a database."""

    spark: SparkSession

    def exists(self, name: str) -> bool:
        """Return whether the table exists."""

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table, projected to ``schema`` if given. Missing columns are filled with nulls."""


def require_tables(source: TableSource, names: Iterable[str], hint: str) -> None:
    """Raise ``MissingTableError`` if any tables are missing, listing them with a recovery hint."""
    missing = [name for name in names if not source.exists(name)]
    if missing:
        raise MissingTableError(f"Missing from {source}: {', '.join(missing)}. {hint}")


@dataclass(frozen=True)
class ParquetFolder:
    """A read-only folder in which each table is the file or directory ``{name}.parquet``."""

    spark: SparkSession
    path: str

    def __str__(self) -> str:
        return self.path

    def exists(self, name: str) -> bool:
        """Return whether the table exists."""
        return StoragePath(self.spark, f"{self.path}/{name}.parquet").exists()

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table, projected to ``schema`` if given. Missing columns are filled with nulls."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(f"{self.path}/{name}.parquet")

    def stream(
        self, name: str, schema: StructType, batch_bytes: int = 256 << 30
    ) -> DataFrame:
        """Stream the table's files in micro-batches of about ``batch_bytes``."""
        reader = self.spark.readStream.schema(schema).option(
            "maxBytesPerTrigger", batch_bytes
        )
        # The streaming file source only accepts a single file if its path is a glob.
        return reader.parquet(f"{self.path}/{{{name}.parquet}}")


class EmptyFallbackSource:
    """A source wrapper that reads missing tables as empty DataFrames."""

    def __init__(self, source: TableSource) -> None:
        self.spark = source.spark
        self._source = source

    def exists(self, name: str) -> bool:
        """Always return ``True``, since missing tables are treated as empty."""
        return True

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table, or return an empty DataFrame with the given schema if it is missing."""
        if self._source.exists(name):
            return self._source.read(name, schema)
        return create_empty_df(self.spark, schema or StructType())
