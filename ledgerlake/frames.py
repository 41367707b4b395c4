"""DataFrame utilities shared by all layers."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    explode_outer,
    lit,
    octet_length,
    pmod,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from ledgerlake.session import get_setting_bytes
from ledgerlake.sources.scratch import materialize

JOIN_HASH = "_join_hash"
SALT = "_salt"
NUM_SALT_BUCKETS = 1024

# Maximum lookup size per partition for a shuffle hash join, which can't spill to disk.
MAX_HASHED_BYTES = 32 * 1024 * 1024

# Approximate size of one value in a row, excluding variable-length data.
VALUE_BYTES = 16


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows to a lookup on ``keys``, using a plan that allows skew join optimisation.

    Operators avoid windows partitioned by company or filing, because a single key may hold much of
    the table. Instead they aggregate, which combines on the map side, and join the result back.
    Spark broadcasts the lookup if it is small, and otherwise splits skewed partitions of ``rows``.
    Splitting requires a dedicated shuffle on both sides of the join, which is missing when the
    join is adjacent to an aggregation on the same keys. Adding a hash of the keys to the join keys
    forces those shuffles and provides a cheap leading sort key.
    """
    key_hash = xxhash64(*keys)
    hashed_rows = rows.withColumn(JOIN_HASH, key_hash)
    hashed_lookup = lookup.withColumn(JOIN_HASH, key_hash)
    return hashed_rows.join(hashed_lookup, [JOIN_HASH, *keys], how).drop(JOIN_HASH)


def with_join_hint(lookup: DataFrame, may_outweigh_rows: bool = False) -> DataFrame:
    """Add a join strategy hint based on the lookup's estimated in-memory size.

    This scans the lookup, so it should be materialized or cheap to compute. Spark's own estimate
    uses file size, and Parquet compresses repeated text so well that broadcasting a few megabytes
    on disk could pull gigabytes through the driver.

    A lookup above the session's broadcast threshold uses a shuffle hash join, which avoids a sort.
    If it is too large for that, or ``may_outweigh_rows`` is set, it uses a sort-merge join.
    """
    spark = lookup.sparkSession
    row_bytes = sum(
        _estimate_value_bytes(lookup[field.name], field.dataType)
        for field in lookup.schema
    )
    total_bytes = lookup.agg(F.sum(row_bytes)).first()[0] or 0
    if total_bytes <= get_setting_bytes(spark, "spark.sql.autoBroadcastJoinThreshold"):
        return broadcast(lookup)
    fits_hash_join = total_bytes <= MAX_HASHED_BYTES * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return lookup.hint(
        "shuffle_hash" if fits_hash_join and not may_outweigh_rows else "merge"
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    fixed_bytes = lit(VALUE_BYTES).cast("long")
    if isinstance(data_type, ArrayType):
        sizes = transform(
            value, lambda element: _estimate_value_bytes(element, data_type.elementType)
        )
        return coalesce(
            aggregate(sizes, fixed_bytes, lambda acc, size: acc + size), fixed_bytes
        )
    if isinstance(data_type, StringType | BinaryType):
        return coalesce(fixed_bytes + octet_length(value), fixed_bytes)
    return fixed_bytes


def join_lookup_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    key_source: DataFrame,
) -> DataFrame:
    """Like ``join_lookup``, but salt heavily skewed keys instead of relying on Spark's skew join.

    Rows are salted with a hash of ``salt_cols``. A lookup row is replicated only for the salts its
    key has in ``key_source``, a cheaper DataFrame with the same keys as ``rows``, so rare keys do
    not fan out. The salted lookup is materialized and, if small, broadcast to avoid a shuffle.
    """
    salt = pmod(F.hash(*salt_cols), lit(NUM_SALT_BUCKETS))
    salted_keys = key_source.select(*keys, salt.alias(SALT)).distinct()
    salted_lookup = materialize(salted_keys.join(lookup, [*keys]), "salted")
    hinted_lookup = with_join_hint(salted_lookup, may_outweigh_rows=True)
    return join_lookup(rows.withColumn(SALT, salt), hinted_lookup, [*keys, SALT]).drop(
        SALT
    )


def filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys occur in ``keys_df``, using a left semi join."""
    return join_lookup(rows, keys_df.select(*keys).distinct(), keys, "left_semi")


def explode_non_null(df: DataFrame, array_col: str, element_col: str) -> DataFrame:
    """Explode an expensive array column into one row per non-null element.

    For a plain ``explode``, Spark infers a filter on empty arrays and pushes it down. That
    evaluates the array a second time, ahead of any shuffle meant to distribute the work.
    """
    return df.withColumn(element_col, explode_outer(array_col)).where(
        col(element_col).isNotNull()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Convert all column names to lowercase."""
    lowercase_names = [name.lower() for name in df.columns]
    return df if lowercase_names == df.columns else df.toDF(*lowercase_names)


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns, matching case-insensitively and filling missing ones with null."""
    return df if df.schema == schema else lowercase_column_names(df).to(schema)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small local relation, which needs no Python worker and has a known size."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimiser prunes from any query plan."""
    return spark.range(0).limit(0).to(schema)
