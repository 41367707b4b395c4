"""Read a landing area on disk as a table of delivered files for the loaders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    convert_timezone,
    lit,
    regexp_substr,
    substr,
    substring_index,
    xxhash64,
)

from ledgerlake.sources.storage import StoragePath

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_landing(spark: SparkSession, root: str) -> DataFrame:
    """List the files under ``root`` recursively. Top-level files have a null ``folder``.

    Each row has a ``location`` instead of the file content. Executors stream a file only when a
    load needs it, so unused files are never read and there is no file size limit.
    """
    files = spark.read.load(root, "binaryFile", recursiveFileLookup=True)
    return _to_landed_files(files, root)


def stream_landing(
    spark: SparkSession, root: str, batch_bytes: int = 64 << 30
) -> DataFrame:
    """Stream the files under ``root`` as they arrive.

    Spark's file source tracks files by path, so it misses in-place overwrites. If files can be
    overwritten, use the batch loader, which compares modification times.
    """
    files = spark.readStream.load(
        root,
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        recursiveFileLookup=True,
        maxBytesPerTrigger=batch_bytes,
    )
    return _to_landed_files(files, root)


def _to_landed_files(files: DataFrame, root: str) -> DataFrame:
    prefix = str(StoragePath(files.sparkSession, root)).rstrip("/") + "/"
    relative_path = substr("path", lit(len(prefix) + 1))
    local_time = col("modificationTime").cast("timestamp_ntz")
    id_columns = [
        "_metadata.file_path",
        "_metadata.file_modification_time",
        "_metadata.file_size",
    ]
    return files.select(
        xxhash64(*id_columns).alias("file_id"),
        regexp_substr(relative_path, lit(r"(?s)\A.+(?=/)")).alias("folder"),
        substring_index(relative_path, "/", -1).alias("file_name"),
        convert_timezone(None, lit("UTC"), local_time).alias("modified_at"),
        col("length").alias("size_bytes"),
        col("_metadata.file_path").alias("location"),
    )
