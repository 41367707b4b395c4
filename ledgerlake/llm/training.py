"""Shared text classifier utilities: bounded training samples and corpus-wide scoring."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, octet_length, xxhash64

from ledgerlake.frames import join_lookup
from ledgerlake.llm.arrays import (
    sizes_to_offsets,
    from_list_array,
    concat_ranges,
    run_start_mask,
    to_list_array,
)
from ledgerlake.llm.columns import text_or_empty
from ledgerlake.llm.words import text_slices


@dataclass(frozen=True)
class SampleSize:
    """Upper limits on the number of distinct texts and total text bytes in a training sample."""

    rows: int = 20_000
    text_bytes: int = 24 << 20


@dataclass(frozen=True)
class Indicators:
    """A sparse binary feature matrix in CSR layout, with sorted, distinct features per text."""

    features: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, num_texts: int, row_indices: np.ndarray, features: np.ndarray
    ) -> "Indicators":
        """Build the matrix from (row index, feature) pairs. Features must be below 2 ** 31."""
        keys = np.sort(row_indices << 32 | features.astype(np.int64))
        keys = keys[run_start_mask(keys)]
        return cls(
            keys.astype(np.int32), np.searchsorted(keys, np.arange(num_texts + 1) << 32)
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def row(self, index: int) -> np.ndarray:
        """Return the features of the text at ``index``."""
        return self.features[self.bounds[index] : self.bounds[index + 1]]

    def take(self, indices: np.ndarray) -> "Indicators":
        """Select the rows at the given indices."""
        sizes = np.diff(self.bounds)[indices]
        return Indicators(
            self.features[concat_ranges(self.bounds[indices], sizes)],
            sizes_to_offsets(sizes),
        )


Featurizer = Callable[[pa.Array], Indicators]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0.0, -values))


def clean_labels(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """Return one ``label`` per ``id``, ignoring non-binary values and resolving conflicts to 1."""
    cast_labels = labels.select(
        col(id_col).alias("id"), col(label_col).cast("int").alias("label")
    )
    valid_labels = cast_labels.filter(col("id").isNotNull() & col("label").isin(0, 1))
    return valid_labels.groupBy("id").agg(F.max("label").alias("label"))


def sample_training_data(
    docs: DataFrame,
    labels: DataFrame | None,
    size: SampleSize,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Sample the distinct texts with the lowest hashes, as ``text``, ``label`` and ``draw`` (hash).

    Duplicates count once, so a heavily duplicated text can't dominate the sample. Only hashes are
    joined to the labels; at most ``size.rows`` of them are then broadcast to fetch the texts.
    Without ``labels``, every document is eligible and gets label 0.
    """
    texts = docs.select(col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    texts = texts.withColumn("draw", xxhash64("text"))
    candidates = texts.select("id", "draw", octet_length("text").alias("bytes"))
    if labels is None:
        candidates = candidates.withColumn("label", lit(0))
    else:
        candidates = join_lookup(candidates, labels, ["id"], "inner")
    lowest_hashes = (
        candidates.groupBy("draw")
        .agg(F.max("label").alias("label"), F.max("bytes").alias("bytes"))
        .filter(col("bytes") <= size.text_bytes)
        .orderBy("draw")
        .limit(size.rows)
        .toArrow()
    )
    num_sampled = np.searchsorted(
        np.cumsum(lowest_hashes["bytes"].to_numpy()), size.text_bytes, "right"
    )
    sampled_hashes = docs.sparkSession.createDataFrame(
        lowest_hashes.slice(0, num_sampled).select(["draw", "label"]),
        "draw long, label int",
    )
    return texts.drop("id").join(broadcast(sampled_hashes), "draw").distinct()


def collect_features(
    sample: DataFrame, featurize: Featurizer
) -> tuple[Indicators, np.ndarray]:
    """Collect features and labels from ``sample_training_data`` output in deterministic order."""

    @arrow_udf("array<int>")
    def extract_features(texts: pa.Array) -> pa.Array:
        matrices = (featurize(texts[chunk]) for chunk in text_slices(texts))
        return pa.concat_arrays(
            [to_list_array(matrix.features, matrix.bounds) for matrix in matrices]
        )

    table = sample.select(
        "draw", "label", extract_features("text").alias("features")
    ).toArrow()
    table = table.sort_by("draw")
    features, offsets = from_list_array(table["features"].combine_chunks())
    return Indicators(features.to_numpy(), offsets), table["label"].to_numpy()


def with_scores(
    docs: DataFrame,
    score_fn: Callable[[pa.Array], np.ndarray],
    text_col: str,
    score_col: str,
) -> DataFrame:
    """Add a column with the model's score for each full text, without a shuffle."""

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([score_fn(texts[chunk]) for chunk in text_slices(texts)])
        )

    return docs.withColumn(score_col, score_texts(text_or_empty(text_col)))
