"""Helpers for adding result columns to a DataFrame while preserving its existing columns."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that is not already in ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the id and text columns as a long ``id`` and a non-null ``text``."""
    return docs.select(col(id_col).cast("long"), text_or_empty(text_col)).toDF(
        "id", "text"
    )


def document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null join key that distinguishes rows with the same id but different text."""
    return struct(
        col(id_col).alias("id"), xxhash64(text_or_empty(text_col)).alias("variant")
    )


def with_lookup_columns(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``df`` to ``lookup`` and add columns derived from each row's match.

    ``lookup`` must be unique on its ``key`` column. ``derive_columns`` receives the other columns
    as one struct, which is null for unmatched rows. Derived columns replace those of the same
    name. As in ``frames.join_lookup``, the plan allows Spark's skew join optimisation.
    """
    key_col, hash_col, match_col = (
        unique_column_name(df, base_name) for base_name in ("key", "hash", "match")
    )
    values = struct(*(name for name in lookup.columns if name != "key"))
    left, right = (
        side.withColumn(hash_col, F.hash(key_col))
        for side in (
            df.withColumn(key_col, key),
            lookup.select(col("key").alias(key_col), values.alias(match_col)),
        )
    )
    joined = left.join(right, [hash_col, key_col], "left")
    return joined.withColumns(dict(derive_columns(col(match_col)))).drop(
        hash_col, key_col, match_col
    )
