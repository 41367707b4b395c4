"""Spark session setup and tuning. None of these settings affect query results."""

import math
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single job compiles more classes than the default limit of 100, and later steps reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
ROWS_PER_PARTITION = 1_000_000

# A task that sorts full rows for a join, and again on write, uses about 1 KB of memory per row.
SORTED_ROWS_PER_PARTITION = 125_000

# Spark sizes partitions by compressed bytes, but account lines are many times larger in memory.
PARTITION_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
SKEW_THRESHOLD_SETTING = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
MAX_TASK_BYTES = 16 * 1024 * 1024


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master comes from ``spark-submit`` or from ``settings``."""
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("ledgerlake").config(map=conf).getOrCreate()


def get_setting_bytes(spark: SparkSession, key: str) -> int:
    """Return a size setting such as ``10MB``, ``256k`` or ``-1`` in bytes."""
    number, unit = re.match(
        r"(-?[0-9]+)([kmgtp]?)", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def tasks_sized_for(
    stored_df: DataFrame, rows_per_partition: int | None = None
) -> Iterator[None]:
    """Temporarily scale shuffle partitions to ``stored_df``'s row count and cap partition sizes.

    Spark coalesces small shuffle partitions but never splits uniformly large ones. With a fixed
    partition count, the data each task hashes or sorts grows with the table until it spills.
    """
    spark = stored_df.sparkSession
    required_partitions = math.ceil(
        stored_df.count() / (rows_per_partition or ROWS_PER_PARTITION)
    )
    num_partitions = max(int(spark.conf.get(SHUFFLE_PARTITIONS)), required_partitions)
    size_conf = {
        key: min(get_setting_bytes(spark, key), MAX_TASK_BYTES)
        for key in PARTITION_SIZE_SETTINGS
    }
    with changed_settings(spark, {SHUFFLE_PARTITIONS: num_partitions, **size_conf}):
        yield


@contextmanager
def tasks_sized_to_sort(stored_df: DataFrame) -> Iterator[None]:
    """Like ``tasks_sized_for``, but for sort tasks, which hold all of their rows in memory.

    Also caps the skew join threshold so a hot key is split once it exceeds the maximum task size.
    """
    spark = stored_df.sparkSession
    skew_conf = {
        SKEW_THRESHOLD_SETTING: min(
            get_setting_bytes(spark, SKEW_THRESHOLD_SETTING), MAX_TASK_BYTES
        )
    }
    with tasks_sized_for(stored_df, SORTED_ROWS_PER_PARTITION), changed_settings(
        spark, skew_conf
    ):
        yield
