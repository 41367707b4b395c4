"""Incremental exact deduplication of each batch against a persistent index of earlier batches.

The index is a Parquet table of SHA-256 digests, bucketed and sorted by digest. Each batch is
reduced to its distinct digests, repartitioned to match the buckets and sort-merge joined with the
index. The index is never shuffled, whatever its size, and texts are not shuffled for comparison.
"""

import hashlib
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    monotonically_increasing_id,
    struct,
)

from ledgerlake.llm.columns import (
    text_or_empty,
    unique_column_name,
    with_lookup_columns,
)
from ledgerlake.sources.scratch import materialize
from ledgerlake.sources.storage import StoragePath

# DuckDB equivalent of ``DigestIndex.add`` on an empty index, for documents with unique ids.
EXACT_DEDUP_SQL = """
WITH hashed AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, text_sha256
FROM hashed WINDOW copies AS (PARTITION BY text_sha256)
"""


class DigestIndex:
    """Persistent index mapping each text's ``digest`` to its canonical document's ``keep_id``.

    ``buckets`` is fixed when the index is created and defaults to the session's number of shuffle
    partitions. Allow about ten million texts per bucket. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        self._spark = spark
        self.path = str(StoragePath(spark, path))
        layout_file = StoragePath(spark, f"{self.path}/_layout.json")
        if not layout_file.exists():
            num_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            layout_file.write_text(json.dumps({"buckets": num_buckets}))
        self.buckets = json.loads(layout_file.read_text())["buckets"]
        if buckets not in (None, self.buckets):
            raise ValueError(
                f"{self.path} has {self.buckets} buckets; use copy_to to change that."
            )

    def entries(self) -> DataFrame:
        """Return a snapshot of the index that is unaffected by later appends."""
        with self._as_table() as table:
            return self._spark.table(table)

    def add(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Index the unseen texts in ``docs``, and return each row's id and deduplication result.

        Texts are duplicates if they match after ASCII lowercasing, with null treated as empty.
        An already indexed text keeps its existing ``keep_id``; otherwise the largest id is used.
        The result contains that ``keep_id``, the ``group_size`` of duplicates in this batch,
        whether the row is ``kept``, and its ``digest``.

        Ties on id and text are broken so that only one row is kept, and null ids rank lowest. Other
        columns are ignored, and empty input is a no-op. The operation is idempotent: retrying a
        batch, e.g. after a crash, appends only missing digests and returns the same results.
        """
        digests = docs.select(id_col, _text_digest(text_col).alias("digest"))
        return self._judge(digests, id_col)

    def new_documents(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Like ``add``, but return the deduplicated rows with all their columns unchanged."""
        wrapped = docs.select(
            struct("*").alias("row"),
            col(id_col).alias("id"),
            _text_digest(text_col).alias("digest"),
        )
        return self._judge(wrapped, "id").filter("kept").select("row.*")

    def copy_to(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Copy the index, compacting the files from many batches into one sorted file per bucket."""
        target_index = DigestIndex(self._spark, path, buckets or self.buckets)
        target_index._append_unseen(self.entries())
        return target_index

    def unseen(self, entries: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index, partitioned to match its buckets."""
        repartitioned = entries.repartition(self.buckets, "digest")
        return repartitioned.join(self.entries().hint("merge"), "digest", "left_anti")

    def _append_unseen(self, entries: DataFrame) -> None:
        new_entries = self.unseen(entries).select("digest", "keep_id")
        with self._as_table() as table:
            new_entries.write.insertInto(table)

    def _judge(self, df: DataFrame, id_col: str) -> DataFrame:
        row_id_col = unique_column_name(df, "serial")
        df = materialize(
            df.withColumn(row_id_col, monotonically_increasing_id()), "digests"
        )
        sort_key = struct(
            col(id_col).cast("long").alias("id"), col(row_id_col).alias("serial")
        )
        groups = df.groupBy("digest").agg(
            F.max(sort_key).alias("best"), count("*").alias("size")
        )
        groups = materialize(groups, "digest-groups")
        self._append_unseen(groups.select("digest", col("best.id").alias("keep_id")))
        indexed_groups = groups.join(self.entries().hint("merge"), "digest")

        def derive_dedup_columns(group: Column) -> dict[str, Column]:
            matches_keep_id = col(id_col).eqNullSafe(group["keep_id"])
            return {
                "keep_id": group["keep_id"],
                "group_size": group["size"],
                "kept": matches_keep_id & (col(row_id_col) == group["best"]["serial"]),
            }

        lookup = indexed_groups.withColumnRenamed("digest", "key")
        return with_lookup_columns(
            df, col("digest"), lookup, derive_dedup_columns
        ).drop(row_id_col)

    @contextmanager
    def _as_table(self) -> Iterator[str]:
        """Temporarily register the index as an external table and yield its name.

        Spark reads bucketing metadata only from the catalog. Dropping the table keeps the files.
        """
        table = f"digest_index_{uuid.uuid4().hex}"
        location = self.path.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            f"LOCATION '{location}'"
        )
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE {table}")


def _text_digest(text_col: str) -> Column:
    @arrow_udf("binary")
    def hash_lowercase_text(texts: pa.Array) -> pa.Array:
        digests = [
            hashlib.sha256(text.as_buffer()).digest() for text in pc.ascii_lower(texts)
        ]
        return pa.array(digests, pa.binary())

    return hash_lowercase_text(text_or_empty(text_col))
