"""A toxicity classifier trained by positive-unlabelled (PU) learning, with no negative examples.

Moderation yields confirmed toxic documents; all others are unlabelled, and a known fraction of
them, the class prior, is toxic too. The negative-class risk can then be estimated as the loss on
unlabelled text minus the prior-weighted loss on toxic text. A flexible model overfits by driving
this estimate below zero, which the non-negative (nnPU) estimator prevents (Kiryo et al.,
"Positive-unlabeled learning with non-negative risk estimator", 2017).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, xxhash64

from ledgerlake.frames import join_lookup
from ledgerlake.llm.arrays import (
    GOLDEN_GAMMA,
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
)
from ledgerlake.llm.columns import text_or_empty
from ledgerlake.llm.training import (
    Indicators,
    SampleSize,
    clean_labels,
    collect_features,
    sample_training_data,
    sigmoid,
    with_scores,
)
from ledgerlake.llm.words import Words, strings_from_offsets, text_bytes, text_slices
from ledgerlake.sources.scratch import materialize

# Word prefixes of these lengths are also terms, so unseen inflections of a slur are recognised.
STEM_BYTES = (4, 5, 6, 7, 8)

# Added to a stem's hash to get the hash of its repeated-stem feature.
_RECURRENCE_HASH_OFFSET = GOLDEN_GAMMA

_ALL_TEXTS_SENTINEL = -1


@dataclass(frozen=True)
class TermSelectionRule:
    """Feature selection thresholds for words and stems.

    A term must occur in at least ``min_texts`` toxic examples and at least a ``min_share`` fraction
    of them. Measured against the corpus, its estimated precision must reach ``min_precision`` and
    its G statistic must reach ``min_evidence``.
    """

    min_texts: int = 2
    min_share: float = 0.002
    min_precision: float = 0.5
    min_evidence: float = 12.0


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model on the presence of hashed words and stems."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return a toxicity score from 0 to 1 for each text."""
        indicators = term_indicators(self.terms, texts)
        return sigmoid(
            row_sums(self.weights[indicators.features], indicators.bounds) + self.bias
        )

    def score(
        self, docs: DataFrame, text_col: str = "text", score_col: str = "score"
    ) -> DataFrame:
        """Add a toxicity score from 0 to 1 to ``docs``, based only on each row's full text.

        Weights are non-negative, so padding does not hide abuse, and null and empty texts get the
        lowest score. All rows and columns are preserved, except that an existing ``score_col`` is
        overwritten. Empty input produces empty output.
        """
        return with_scores(docs, self.probabilities, text_col, score_col)


def estimate_class_prior(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> float:
    """Return the toxic fraction of distinct labelled texts, Laplace-smoothed to avoid 0 and 1.

    A text is toxic if any of its duplicates is labelled toxic. Labels with no document are ignored.
    """
    hashes = docs.select(id_col, xxhash64(text_or_empty(text_col))).toDF(
        "id", "variant"
    )
    labelled = join_lookup(
        hashes, clean_labels(labels, id_col, label_col), ["id"], "inner"
    )
    text_labels = labelled.groupBy("variant").agg(F.max("label").alias("label"))
    return text_labels.agg(
        (count_if(col("label") == 1) + 1) / (count("*") + 2)
    ).first()[0]


def fit_toxicity_model(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    sample_size: SampleSize = SampleSize(),
    rule: TermSelectionRule = TermSelectionRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a model from confirmed ``toxic_ids`` and ``prior``, the toxic fraction of distinct texts.

    Terms are selected using document frequencies over all of ``docs``. Weights are fitted on one
    sample of toxic texts and one of all texts, each capped at ``sample_size``. Null and duplicate
    ids have no effect, and duplicate texts count once throughout. With no toxic examples or no
    documents, every text scores ``prior``.
    """
    if not 0 < prior < 1:
        raise ValueError("prior must lie strictly between 0 and 1.")
    labels = toxic_ids.select(col(id_col).alias("id"), lit(1).alias("label")).distinct()
    toxic_sample = materialize(
        sample_training_data(docs, labels, sample_size, id_col, text_col),
        "toxic-examples",
    )
    terms = _select_discriminative_terms(
        toxic_sample, docs.select(text_or_empty(text_col).alias("text")), prior, rule
    )
    if not len(terms):
        return ToxicityModel(terms, np.zeros(0), float(np.log(prior / (1 - prior))))
    featurize = partial(term_indicators, terms)
    positive, _ = collect_features(toxic_sample, featurize)
    unlabelled, _ = collect_features(
        sample_training_data(docs, None, sample_size, id_col, text_col), featurize
    )
    parameters = minimize_nnpu_risk(positive, unlabelled, len(terms), prior)
    return ToxicityModel(terms, parameters[:-1], float(parameters[-1]))


def minimize_nnpu_risk(
    positive: Indicators,
    unlabelled: Indicators,
    num_features: int,
    prior: float,
    l2_penalty: float = 0.02,
    num_steps: int = 600,
    learning_rate: float = 0.1,
) -> np.ndarray:
    """Return non-negative weights followed by the bias, fitted with Adam on the sigmoid loss.

    Half a squared weight costs as much as ``l2_penalty`` false negatives. This spreads weight over
    all discriminative terms instead of overfitting to the few that explain the training examples.
    """
    parameters = np.append(np.zeros(num_features), np.log(prior / (1 - prior)))
    penalty = np.append(np.full(num_features, l2_penalty * prior / len(positive)), 0.0)
    first_moment = np.zeros(num_features + 1)
    second_moment = np.zeros(num_features + 1)
    for step in range(1, num_steps + 1):
        positive_score, positive_grad = _mean_score_and_gradient(positive, parameters)
        unlabelled_score, unlabelled_grad = _mean_score_and_gradient(
            unlabelled, parameters
        )
        negative_risk = unlabelled_score - prior * positive_score
        negative_grad = unlabelled_grad - prior * positive_grad
        # The risk is prior * (1 - positive_score) + max(0, negative_risk). When negative_risk falls
        # below zero, take a gradient ascent step on it instead of minimizing it further.
        gradient = (
            negative_grad - prior * positive_grad
            if negative_risk >= 0
            else -negative_grad
        )
        gradient = gradient + penalty * parameters
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        denominator = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12
        parameters -= learning_rate * first_moment / (1 - 0.9**step) / denominator
        np.maximum(parameters[:-1], 0.0, out=parameters[:-1])
    return parameters


def term_indicators(terms: np.ndarray, texts: pa.Array) -> Indicators:
    """Return the term hashes present in each text, as indices into ``terms``."""
    row_indices, hashes = _extract_term_occurrences(texts)
    term_indices = (
        pc.index_in(hashes, value_set=pa.array(terms, pa.int64()))
        .fill_null(-1)
        .to_numpy()
    )
    in_vocabulary = term_indices >= 0
    return Indicators.of(
        len(texts), row_indices[in_vocabulary], term_indices[in_vocabulary]
    )


def _mean_score_and_gradient(
    indicators: Indicators, parameters: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean score (the sigmoid loss against the negative label) and its gradient."""
    scores = sigmoid(
        row_sums(parameters[indicators.features], indicators.bounds) + parameters[-1]
    )
    logit_grads = scores * (1 - scores) / len(indicators)
    gradient = np.bincount(
        indicators.features,
        np.repeat(logit_grads, np.diff(indicators.bounds)),
        len(parameters),
    )
    return float(scores.mean()), np.append(gradient[:-1], logit_grads.sum())


def _extract_term_occurrences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every term, ignoring case and ASCII punctuation.

    A term is a word, a stem, or a stem repeated across distinct words of a text. The last can be
    discriminative when the stem alone is not, since non-toxic words seldom share one by chance.
    """
    byte_map = np.array(
        [b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8
    )
    data, offsets = text_bytes(pc.utf8_lower(texts))
    words = Words.of(strings_from_offsets(byte_map.take(data), offsets))
    row_indices = offsets_to_row_indices(words.bounds)
    sizes = words.stops - words.starts
    hashes = words.hashes()
    word_indices = np.flatnonzero(~_duplicate_mask(row_indices, hashes))
    occurrences = [(row_indices[word_indices], ~hashes[word_indices])]
    for stem_size in STEM_BYTES:
        word_indices = word_indices[sizes[word_indices] >= stem_size]
        starts = words.starts[word_indices]
        stem_rows = row_indices[word_indices]
        stems = words.hash_spans(starts, starts + stem_size)
        is_repeated = _duplicate_mask(stem_rows, stems)
        occurrences += [
            (stem_rows, stems),
            (stem_rows[is_repeated], stems[is_repeated] + _RECURRENCE_HASH_OFFSET),
        ]
    row_indices, hashes = map(np.concatenate, zip(*occurrences))
    return row_indices, hashes.view(np.int64)


def _duplicate_mask(row_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Flag all but one occurrence of each hash within a text."""
    keys = hashes + row_indices.astype(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(keys)
    is_duplicate = np.empty(len(keys), bool)
    is_duplicate[order] = ~run_start_mask(keys[order])
    return is_duplicate


def _select_discriminative_terms(
    toxic_sample: DataFrame, corpus: DataFrame, prior: float, rule: TermSelectionRule
) -> np.ndarray:
    num_examples = toxic_sample.count()
    frequent_terms = (
        _document_frequencies(toxic_sample.select("text"))
        .filter(col("texts") >= max(rule.min_texts, rule.min_share * num_examples))
        .toArrow()
        .sort_by("term")
    )
    terms = frequent_terms["term"].to_numpy()
    observed = frequent_terms["texts"].to_numpy()
    if not len(terms):
        return terms
    expected = num_examples * _relative_document_frequencies(corpus, terms)
    g_statistic = 2 * (observed * np.log(observed / expected) - (observed - expected))
    precision = prior * observed / expected
    is_discriminative = (precision >= rule.min_precision) & (
        g_statistic >= rule.min_evidence
    )
    terms = terms[is_discriminative & (observed > expected)]
    # Drop a selected stem's repeated-stem feature, which would dilute a single occurrence's weight.
    return terms[~np.isin(terms - _RECURRENCE_HASH_OFFSET.view(np.int64), terms)]


def _document_frequencies(texts: DataFrame) -> DataFrame:
    """Return each ``term`` with the number of ``texts`` that contain it."""

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"]):
                row_indices, hashes = _extract_term_occurrences(batch["text"][chunk])
                terms, term_indices = np.unique(hashes, return_inverse=True)
                indicators = Indicators.of(
                    chunk.stop - chunk.start, row_indices, term_indices
                )
                yield pa.record_batch(
                    {"term": terms, "texts": np.bincount(indicators.features)}
                )

    partial_counts = texts.mapInArrow(count_terms, "term long, texts long")
    return partial_counts.groupBy("term").agg(F.sum("texts").alias("texts"))


def _deduplicate_texts(corpus: DataFrame) -> DataFrame:
    """Return distinct ``text`` values, aggregating only texts whose hash occurs more than once."""
    hashed = corpus.withColumn("variant", xxhash64("text"))
    duplicate_hashes = (
        hashed.groupBy("variant").count().filter(col("count") > 1).select("variant")
    )
    duplicate_hashes = materialize(duplicate_hashes, "copied-texts")
    unique, duplicates = (
        join_lookup(hashed, duplicate_hashes, ["variant"], how)
        for how in ("anti", "semi")
    )
    return unique.select("text").union(duplicates.select("text").distinct())


def _relative_document_frequencies(corpus: DataFrame, terms: np.ndarray) -> np.ndarray:
    """Return the fraction of distinct texts containing each term, pre-aggregating in each task."""

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            counts[_ALL_TEXTS_SENTINEL] += len(batch)
            for chunk in text_slices(batch["text"]):
                indicators = term_indicators(terms, batch["text"][chunk])
                counts += np.bincount(indicators.features, minlength=len(counts))
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"place": nonzero_indices, "texts": counts[nonzero_indices]}
        )

    partial_counts = _deduplicate_texts(corpus).mapInArrow(
        count_terms, "place long, texts long"
    )
    totals = (
        partial_counts.groupBy("place").agg(F.sum("texts").alias("texts")).toArrow()
    )
    counts = np.bincount(
        totals["place"].to_numpy(), totals["texts"].to_numpy(), len(terms) + 1
    )
    return counts[:_ALL_TEXTS_SENTINEL] / counts[_ALL_TEXTS_SENTINEL]
