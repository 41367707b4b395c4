"""Versioned tables stored as immutable Parquet directories.

Overwriting Parquet in place loses the old table if a job fails mid-write. Each write therefore goes
to a new numbered directory, which becomes visible only once its commit marker exists::

    <table>/rows/_batch=7/                  data files
    <table>/replaced/_batch=7/              delete keys that apply to earlier batches, if any
    <table>/commits/00000007.merge.<name>   written last; holds the table's name and schema

A table is compacted automatically once merge batches exceed half its size, which limits read
amplification. Files are never deleted; ``Table.obsolete_folders`` lists what a retention job may
remove. Concurrent writes to a table are not supported.
"""

import hashlib
import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote, unquote
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import IntegerType, StructField, StructType

from ledgerlake.errors import MissingTableError
from ledgerlake.frames import join_lookup, align_to_schema, create_empty_df
from ledgerlake.presets import CURATED_LAYER, RAW_LAYER
from ledgerlake.sources.storage import StoragePath

BATCH = "_batch"
REPLACED_BY = "_replaced_by"

# Roughly one scan task of typical statement lines. Also caps files of highly compressible data.
MAX_ROWS_PER_FILE = 5_000_000

# Small batches don't add many rows, but each adds a directory that every read has to list.
MAX_LIVE_FOLDERS = 200

# File systems limit names to 255 bytes. Long names are replaced by their hash, with a prefix that
# cannot occur in a URL-encoded name.
_MAX_FOLDER_NAME = 200
_DIGEST_PREFIX = "long+"

# Maps each session's temp view names to their table paths.
_views: WeakKeyDictionary[SparkSession, dict[str, str]] = WeakKeyDictionary()


class _Commit(NamedTuple):
    number: int
    kind: str
    name: str

    def __str__(self) -> str:
        return f"{self.number:08d}.{self.kind}.{quote(self.name, safe='')}"


@dataclass(frozen=True)
class WriteResult:
    """Metrics collected by ``Table.replace``, and whether the write was committed."""

    counts: dict[str, int]
    stored: bool


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table. ``read`` returns a snapshot that later writes do not affect."""

    spark: SparkSession
    path: str
    name: str

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._commits())

    def batches(self) -> list[str]:
        """Return the batch names from the last ``replace`` onward, including compacted batches."""
        return [
            commit.name
            for commit in self._commits_from("replace")
            if commit.kind != "compact"
        ]

    def has_batch(self, name: str) -> bool:
        """Return whether the table contains the named batch."""
        return name in self.batches()

    def columns(self) -> list[str]:
        """Return the column names without running a Spark job; empty if the table is missing."""
        return self._layout()[0].names

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        live_commits = self._live_commits()
        if not live_commits:
            raise MissingTableError(f"No table has been stored at {self.path}.")
        schema, _ = self._layout()
        df = self._scan(
            "rows",
            live_commits,
            StructType([*schema, StructField(BATCH, IntegerType())]),
        )
        merge_commits = [commit for commit in live_commits if commit.kind == "merge"]
        if merge_commits:
            deletes_df = self._scan("replaced", merge_commits)
            keys = [name for name in deletes_df.columns if name != BATCH]
            latest_deletes_df = deletes_df.groupBy(keys).agg(
                F.max(BATCH).alias(REPLACED_BY)
            )
            df = join_lookup(df, latest_deletes_df, keys).filter(
                f"{BATCH} >= coalesce({REPLACED_BY}, 0)"
            )
        return df.to(schema)

    def register_view(self, schema: StructType) -> None:
        """Register a temp view under the table's name, empty until the table exists.

        Writes from this session refresh the view. Re-register it to see other sessions' writes.
        """
        _views.setdefault(self.spark, {})[self.name] = self.path
        df = self.read() if self.exists() else create_empty_df(self.spark, schema)
        df.createOrReplaceTempView(self.name)

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        metrics: Mapping[str, Column] | None = None,
        allow_empty: bool = False,
        batch: str = "",
    ) -> WriteResult:
        """Overwrite the table with ``df``, collecting its row count and ``metrics`` in one pass.

        Empty input usually indicates an upstream failure, so it does not overwrite an existing
        table unless ``allow_empty`` is set. ``sort_by`` orders the rows within each file.
        """
        metric_exprs = {"rows": count("*"), **(metrics or {})}
        observation = Observation()
        aliased_exprs = [expr.alias(name) for name, expr in metric_exprs.items()]
        observed_df = _rebalance_for_write(df, partition_by).observe(
            observation, *aliased_exprs
        )
        batch_id = self._write_rows(observed_df, partition_by, sort_by)
        # Spark reports no metrics for a plan that the optimizer proves empty.
        counts = dict.fromkeys(metric_exprs, 0) | observation.get
        should_commit = counts["rows"] > 0 or allow_empty or not self.exists()
        if should_commit:
            self._commit(_Commit(batch_id, "replace", batch), df.schema, partition_by)
        return WriteResult(counts, should_commit)

    def append(
        self,
        df: DataFrame,
        replacing: DataFrame | None = None,
        batch: str = "",
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> None:
        """Append or upsert rows, evolving the schema to include new columns.

        Existing rows that match a key in ``replacing`` are deleted in the same commit. Writes with
        a ``batch`` name are idempotent. ``partition_by`` applies only to the write that creates
        the table.
        """
        if batch and self.has_batch(batch):
            return
        old_schema, partition_cols = self._layout()
        partition_by = partition_cols if old_schema else partition_by
        schema = StructType(
            [*old_schema, *(f for f in df.schema if f.name not in old_schema.names)]
        )
        batch_id = self._write_rows(
            _rebalance_for_write(df, partition_by), partition_by, sort_by
        )
        is_merge = replacing is not None and bool(old_schema)
        if is_merge:
            replacing.write.parquet(self._folder("replaced", batch_id))
        self._commit(
            _Commit(batch_id, "merge" if is_merge else "append", batch),
            schema,
            partition_by,
        )
        if old_schema and self._needs_compaction():
            self.compact(sort_by)

    def compact(self, sort_by: Sequence[str] = ()) -> None:
        """Rewrite the current snapshot as one batch, so reads no longer scan superseded rows."""
        schema, partition_by = self._layout()
        df = self.read().hint("rebalance", *partition_by)
        batch_id = self._write_rows(df, partition_by, sort_by)
        self._commit(_Commit(batch_id, "compact", ""), schema, partition_by)

    def obsolete_folders(self) -> list[str]:
        """Return the superseded or uncommitted directories that predate the latest commit."""
        live_batch_ids = [commit.number for commit in self._live_commits()]
        return [
            self._folder(subdir, batch_id)
            for subdir in ("rows", "replaced")
            for batch_id in self._numbers(subdir)
            if batch_id < max(live_batch_ids, default=0)
            and batch_id not in live_batch_ids
        ]

    def _needs_compaction(self) -> bool:
        """Return whether merges have doubled the table's size or it has too many live directories.

        Waiting for the size to double keeps compaction cost proportional to the merged data.
        """
        commits = self._live_commits()
        sizes = [
            StoragePath(self.spark, self._folder("rows", c.number)).size()
            for c in commits
        ]
        merge_bytes = sum(
            size for size, commit in zip(sizes, commits) if commit.kind == "merge"
        )
        return 2 * merge_bytes > sum(sizes) or len(commits) > MAX_LIVE_FOLDERS

    def _folder(self, subdir: str, batch_id: int) -> str:
        return f"{self.path}/{subdir}/{BATCH}={batch_id}"

    def _numbers(self, subdir: str) -> list[int]:
        names = StoragePath(self.spark, f"{self.path}/{subdir}").children()
        return sorted(
            int(name.partition("=")[2]) for name in names if name.startswith(BATCH)
        )

    def _scan(
        self, subdir: str, commits: Sequence[_Commit], schema: StructType | None = None
    ) -> DataFrame:
        paths = [self._folder(subdir, commit.number) for commit in commits]
        return self.spark.read.load(
            paths, "parquet", schema, basePath=f"{self.path}/{subdir}"
        )

    def _write_rows(
        self, df: DataFrame, partition_by: Sequence[str], sort_by: Sequence[str]
    ) -> int:
        if sort_by:
            df = df.sortWithinPartitions(*partition_by, *sort_by)
        batch_id = max(self._numbers("rows"), default=0) + 1
        writer = df.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
        writer.partitionBy(*partition_by).parquet(self._folder("rows", batch_id))
        return batch_id

    def _commits(self) -> list[_Commit]:
        markers = StoragePath(self.spark, f"{self.path}/commits").children()
        parts = (marker.split(".", 2) for marker in markers if marker[0].isdigit())
        return [
            _Commit(int(batch_id), kind, unquote(name))
            for batch_id, kind, name in parts
        ]

    def _live_commits(self) -> list[_Commit]:
        return self._commits_from("replace", "compact")

    def _commits_from(self, *kinds: str) -> list[_Commit]:
        commits = self._commits()
        start = max(
            (commit.number for commit in commits if commit.kind in kinds), default=0
        )
        return [commit for commit in commits if commit.number >= start]

    def _commit(
        self, commit: _Commit, schema: StructType, partition_by: Sequence[str]
    ) -> None:
        marker = {
            "name": self.name,
            "schema": schema.toNullable().jsonValue(),
            "partition_by": list(partition_by),
        }
        StoragePath(self.spark, f"{self.path}/commits/{commit}").write_text(
            json.dumps(marker)
        )
        if _views.get(self.spark, {}).get(self.name) == self.path:
            self.register_view(schema)

    def _layout(self) -> tuple[StructType, list[str]]:
        marker = _read_latest_marker(self.spark, self.path)
        if marker is None:
            return StructType(), []
        return StructType.fromJson(marker["schema"]), marker["partition_by"]


def _read_latest_marker(spark: SparkSession, table_path: str) -> dict | None:
    commits_dir = f"{table_path}/commits"
    markers = [
        name for name in StoragePath(spark, commits_dir).children() if name[0].isdigit()
    ]
    if not markers:
        return None
    return json.loads(StoragePath(spark, f"{commits_dir}/{markers[-1]}").read_text())


def _rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files. Spark splits skewed partitions."""
    return df.hint("rebalance", *partition_by) if partition_by else df


@dataclass(frozen=True)
class Warehouse:
    """A directory of tables, usually one layer of the lake."""

    spark: SparkSession
    path: str

    def __str__(self) -> str:
        return self.path

    def table(self, name: str) -> Table:
        """Return the named table. Names can come from data, so they are escaped in the path."""
        dir_name = quote(name, safe="").replace(".", "%2E")
        if len(dir_name) > _MAX_FOLDER_NAME:
            dir_name = _DIGEST_PREFIX + hashlib.sha256(name.encode()).hexdigest()
        return Table(self.spark, f"{self.path}/{dir_name}", name)

    def names(self) -> list[str]:
        """Return the names of all existing tables."""
        dir_names = StoragePath(self.spark, self.path).children()
        return [
            name for name in map(self._name_in, dir_names) if name and self.exists(name)
        ]

    def exists(self, name: str) -> bool:
        """Return whether the table exists."""
        return self.table(name).exists()

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table. If given a schema, select its columns and fill missing ones with null."""
        df = self.table(name).read()
        return align_to_schema(df, schema) if schema else df

    def _name_in(self, dir_name: str) -> str | None:
        if not dir_name.startswith(_DIGEST_PREFIX):
            return unquote(dir_name)
        return (_read_latest_marker(self.spark, f"{self.path}/{dir_name}") or {}).get(
            "name"
        )


class Lake:
    """The data lake's layers and streaming checkpoints, under one root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.raw = Warehouse(spark, f"{root}/{RAW_LAYER}")
        self.curated = Warehouse(spark, f"{root}/{CURATED_LAYER}")
        self.logs = Warehouse(spark, f"{root}/logs")
        self.reports = Warehouse(spark, f"{root}/reports")
        self.live = Warehouse(spark, f"{root}/live")

    def progress_folder(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, which is stored alongside its output tables."""
        return f"{self.root}/progress/{stream_name}"
