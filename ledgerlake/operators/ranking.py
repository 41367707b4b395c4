"""Per-group ranking and totals that avoid sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from ledgerlake.frames import join_lookup
from ledgerlake.sources.scratch import materialize


def asc_nulls_last(*col_names: str) -> list[Column]:
    """Return tie-breakers for a deterministic sort: ascending by code point, nulls last."""
    return [F.asc_nulls_last(name) for name in col_names]


def sum_over_group(count_col: str, *group_cols: str) -> Column:
    """Sum ``count_col`` over the row's group. Only suitable for reports with few rows per group."""
    return F.sum(count_col).over(Window.partitionBy(*group_cols))


def get_top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit on the map side, so each task shuffles at most ``limit`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def with_row_number(
    df: DataFrame, group_col: str, order_by: Sequence[Column]
) -> DataFrame:
    """Add ``place``, a 1-based row number within each non-null group, for groups of any size.

    Rows are range-partitioned and sorted. A row's number is its position within its partition plus
    the group's row count in earlier partitions. The sorted rows are materialized first, so that a
    task retry can't move a row to another partition.
    """
    indexed = df.orderBy(group_col, *order_by).withColumns(
        {"_slice": spark_partition_id(), "_position": monotonically_increasing_id()}
    )
    sorted_rows = materialize(indexed, "sorted")
    partition_stats = sorted_rows.groupBy(group_col, "_slice").agg(
        count("*").alias("size"), F.min("_position").alias("start")
    )
    rows_before = F.sum("size").over(
        Window.partitionBy(group_col).orderBy("_slice")
    ) - col("size")
    offsets = partition_stats.select(
        group_col, "_slice", (rows_before + 1 - col("start")).alias("_shift")
    )
    return join_lookup(sorted_rows, offsets, [group_col, "_slice"]).select(
        *df.columns, (col("_position") + col("_shift")).alias("place")
    )
