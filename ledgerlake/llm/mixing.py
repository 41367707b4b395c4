"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Reweighting one dimension shifts the shares of the others. Iterative proportional fitting (Deming
and Stephan, 1940) rescales a contingency table of token totals along each dimension in turn,
converging to the mixture closest to the corpus that meets every target. Documents are only
aggregated into that table and joined back to it. Only built-in Spark functions are used.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    greatest,
    least,
    lit,
    lower,
    pmod,
    regexp_count,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from ledgerlake.frames import join_lookup
from ledgerlake.llm.columns import text_or_empty, with_lookup_columns
from ledgerlake.sources.scratch import materialize

_RANDOM_BITS = 53
# Cap weights to prevent overflow when a stratum can never reach its target share.
_MAX_WEIGHT = 1e9


@dataclass(frozen=True)
class MixtureTarget:
    """Target token shares for the values of one column.

    Values listed in ``shares`` get a fixed share. The others split the remainder in proportion to
    their token counts raised to ``temperature``: 1 keeps their proportions and 0 makes them
    uniform. Shares are normalized to sum to 1 over the values present in the data.
    """

    shares: Mapping[object, float] = field(default_factory=dict)
    temperature: float = 1.0

    def __post_init__(self) -> None:
        if (
            min(self.shares.values(), default=0) < 0
            or sum(self.shares.values()) > 1 + 1e-9
        ):
            raise ValueError("Shares must not be negative or sum to more than 1.")


def word_count(text_col: str) -> Column:
    """Count whitespace-separated words, as a fallback for a corpus without token counts."""
    return regexp_count(text_or_empty(text_col), lit(r"\S+")).cast("long")


def lexical_topic(text_col: str, num_topics: int = 8) -> Column:
    """Derive a proxy topic for unlabelled text by bucketing the MinHash of its long words.

    Texts with more vocabulary in common are more likely to share a topic. The topic is null if a
    text has no word of at least six letters.
    """
    terms = regexp_extract_all(col(text_col), lit(r"\p{L}{6,}+"), 0)
    min_hash = array_min(transform(terms, lambda term: F.hash(lower(term))))
    return pmod(min_hash, lit(num_topics))


def mix_to_targets(
    docs: DataFrame,
    targets: Mapping[str, MixtureTarget],
    fraction: float = 0.5,
    seed: int = 0,
    id_col: str = "doc_id",
    tokens_col: str = "n_tokens",
) -> DataFrame:
    """Add a calibrated sampling ``probability`` and a ``sampled`` flag to ``docs``.

    In expectation, the sample contains ``fraction`` of all tokens, with the per-column shares in
    ``targets``. Sampling is without replacement: a stratum with too few tokens for its share is
    included in full. It is deterministic, based on a hash of the seed, id, cell and token count.

    Null is a regular value in a target column. Null or negative token counts are treated as 0, and
    a cell without tokens has probability 0. Duplicate rows are each counted and are sampled
    together. Other columns pass through unless an output column replaces them. Empty input gives
    empty output.
    """
    cell_key = _cell_key(targets)
    rates = fit_sampling_rates(docs, targets, fraction, tokens_col).select(
        "key", "probability"
    )
    row_hash = shiftrightunsigned(
        xxhash64(lit(seed), id_col, cell_key, tokens_col), 64 - _RANDOM_BITS
    )

    def build_sampling_columns(rate: Column) -> dict[str, Column]:
        probability = rate["probability"]
        return {
            "probability": probability,
            "sampled": row_hash / 2**_RANDOM_BITS < probability,
        }

    return with_lookup_columns(docs, cell_key, rates, build_sampling_columns)


def fit_sampling_rates(
    docs: DataFrame,
    targets: Mapping[str, MixtureTarget],
    fraction: float = 0.5,
    tokens_col: str = "n_tokens",
    tolerance: float = 1e-4,
) -> DataFrame:
    """Return ``key``, ``tokens`` and ``probability`` per observed combination of target columns.

    Fitting runs, with no iteration limit, until an iteration shifts at most ``tolerance`` of the
    sample's tokens. If targets conflict, for example when a language has only one source, the last
    one takes precedence.
    """
    if not targets or not 0 < fraction <= 1:
        raise ValueError(
            "Give at least one target, and a fraction above 0 and at most 1."
        )
    if not tolerance > 0:
        raise ValueError("tolerance must be positive.")
    tokens = greatest(col(tokens_col).cast("double"), lit(0.0))
    cells = docs.groupBy(_cell_key(targets).alias("key")).agg(
        F.sum(tokens).alias("tokens")
    )
    cells = materialize(cells.withColumn("weight", lit(float(fraction))), "mixture")
    budget = fraction * (cells.agg(F.sum("tokens")).first()[0] or 0.0)
    target_marginals = [
        budget * _target_share(cells, axis, target)
        for axis, target in enumerate(targets.values())
    ]
    delta = math.inf
    while delta > tolerance * budget:
        cells = cells.withColumn("before", _expected_tokens())
        for axis, target_tokens in enumerate(target_marginals):
            cells = materialize(_rescale(cells, axis, target_tokens), "mixture")
        delta = (
            cells.agg(F.sum(F.abs(_expected_tokens() - col("before")))).first()[0]
            or 0.0
        )
    return cells.select("key", "tokens", _sampling_probability().alias("probability"))


def _cell_key(targets: Mapping[str, MixtureTarget]) -> Column:
    return struct(
        *(col(name).alias(f"axis_{axis}") for axis, name in enumerate(targets))
    )


def _stratum_key(axis: int) -> Column:
    """Return a cell's value along one axis, wrapped in a struct for null-safe joins."""
    return struct(col(f"key.axis_{axis}").alias("value")).alias("stratum")


def _sampling_probability() -> Column:
    """Cap the weight at 1 so that a cell is never oversampled."""
    return least(col("weight"), lit(1.0))


def _expected_tokens() -> Column:
    return _sampling_probability() * col("tokens")


def _compute_marginals(cells: DataFrame, axis: int) -> DataFrame:
    totals = F.sum("tokens").alias("supply"), F.sum(_expected_tokens()).alias(
        "expected"
    )
    return cells.groupBy(_stratum_key(axis)).agg(*totals)


def _target_share(cells: DataFrame, axis: int, target: MixtureTarget) -> Column:
    """Return the target share for each row of ``_compute_marginals``."""
    explicit_share = lit(None).cast("double")
    for value, share in target.shares.items():
        explicit_share = when(
            col("stratum.value").eqNullSafe(value), float(share)
        ).otherwise(explicit_share)
    has_tokens = col("supply") > 0
    fixed_share = when(
        has_tokens & explicit_share.isNotNull(), explicit_share
    ).otherwise(0.0)
    free_weight = when(
        has_tokens & explicit_share.isNull(), F.pow("supply", target.temperature)
    ).otherwise(0.0)
    fixed_total, free_total = (
        _compute_marginals(cells, axis)
        .agg(F.sum(fixed_share), F.sum(free_weight))
        .first()
    )
    remainder = max(0.0, 1.0 - sum(target.shares.values())) if free_total else 0.0
    return (fixed_share + free_weight * (remainder / (free_total or 1.0))) / (
        (fixed_total or 0.0) + remainder or 1.0
    )


def _rescale(cells: DataFrame, axis: int, target_tokens: Column) -> DataFrame:
    """Run one fitting step: scale each stratum's weights by its target-to-expected token ratio."""
    factor = coalesce(try_divide(target_tokens, "expected"), lit(0.0)).alias("factor")
    factors = _compute_marginals(cells, axis).select("stratum", factor)
    weight = least(col("weight") * col("factor"), lit(_MAX_WEIGHT))
    joined = join_lookup(cells.select("*", _stratum_key(axis)), factors, ["stratum"])
    return joined.withColumn("weight", weight).select(*cells.columns)
