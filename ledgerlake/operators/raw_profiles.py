"""Column-level profiling of string-typed raw tables, used to validate a load."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode, expr, lit, map_from_arrays

from ledgerlake.frames import union_by_name
from ledgerlake.functions.text import quoted
from ledgerlake.schemas import LINEAGE_COLUMNS, SOURCE_FILE
from ledgerlake.sources.scratch import materialize

# 2**14 HyperLogLog buckets give a standard error of 0.8% in at most 16 KB per column.
SKETCH_BITS = 14

TABLES_PER_PLAN = 64


def count_rows_by_archive(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per raw table and archive, reading only the lineage column."""
    archive = col(SOURCE_FILE).alias("archive")
    row_count = count("*").alias("row_count")
    return _union_summaries(
        df.groupBy(lit(name).alias("target_table"), archive).agg(row_count)
        for name, df in tables.items()
    )


def compute_column_completeness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, non-null values and characters per raw table, archive and source column."""

    def aggregate_completeness(name: str, df: DataFrame) -> DataFrame:
        columns = [column for column in df.columns if column not in LINEAGE_COLUMNS]
        stats_sql = ", ".join(
            f"struct(count({column}) AS filled, sum(length({column})) AS chars)"
            for column in map(quoted, columns)
        )
        return df.groupBy(col(SOURCE_FILE).alias("archive")).agg(
            lit(name).alias("target_table"),
            count("*").alias("row_count"),
            map_from_arrays(lit(columns), expr(f"array({stats_sql})")).alias("cells"),
        )

    summaries = _union_summaries(
        aggregate_completeness(name, df) for name, df in tables.items()
    )
    return summaries.select("*", explode("cells").alias("column_name", "cell")).select(
        "target_table", "archive", "column_name", "row_count", "cell.*"
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's exact null count, maximum length and approximate distinct count.

    Each table is scanned once, and only fixed-size sketches are shuffled. Values are hashed
    first because the HyperLogLog sketch would otherwise ignore empty strings.
    """

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        column_stats = [expr(f"""struct(
                    count(*) - count({column}) AS null_count,
                    max(length({column})) AS max_length,
                    hll_sketch_estimate(
                        hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {SKETCH_BITS})
                    ) AS distinct_estimate
                )""") for column in map(quoted, df.columns)]
        return df.agg(
            lit(name).alias("source_table"),
            count("*").alias("row_count"),
            map_from_arrays(lit(df.columns), array(column_stats)).alias("cells"),
        )

    profiles = union_by_name(profile_table(name, df) for name, df in tables.items())
    return profiles.select("*", explode("cells").alias("column_name", "cell")).select(
        "source_table", "column_name", "row_count", "cell.*"
    )


def _union_summaries(summaries: Iterable[DataFrame]) -> DataFrame:
    """Union summaries in materialized batches to cap plan size; the table count is unbounded."""
    batch: list[DataFrame] = []
    for summary in summaries:
        if len(batch) == TABLES_PER_PLAN:
            batch = [materialize(union_by_name(batch), "table-summaries")]
        batch.append(summary)
    return union_by_name(batch)
