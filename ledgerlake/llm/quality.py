"""Quality classification using a support vector machine with naive Bayes features (NBSVM).

Each n-gram indicator is scaled by the log ratio of its counts in the two classes (Wang and Manning,
"Baselines and bigrams", 2012), and a linear hinge-loss model is fitted to the result by dual
coordinate descent (Hsieh et al., 2008). Features are n-grams of words and of word shapes. Shapes
capture all-caps text, symbol runs and repeated words, even for out-of-vocabulary words.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlake.llm.arrays import (
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
    mix64,
)
from ledgerlake.llm.training import (
    Indicators,
    SampleSize,
    clean_labels,
    collect_features,
    sample_training_data,
    sigmoid,
    with_scores,
)
from ledgerlake.llm.words import Words, ngram_hashes

FEATURE_BITS = 20
WORD_NGRAM_SIZES = (1, 2)
SHAPE_NGRAM_SIZES = (1, 2, 3)

_CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class QualityModel:
    """Log-count ratios and weights per hashed n-gram, plus Platt scaling parameters."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, indicators: Indicators) -> np.ndarray:
        """Return the signed margin of each text's L2-normalized vector of log-count ratios."""
        scaled = self.ratios[indicators.features]
        norms = np.sqrt(row_sums(scaled * scaled, indicators.bounds))
        dot_products = row_sums(
            scaled * self.weights[indicators.features], indicators.bounds
        )
        return dot_products / np.maximum(norms, 1e-12) + self.bias

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality, or 0 if it has no words."""
        indicators = ngram_indicators(texts)
        probs = sigmoid(self.slope * self.margins(indicators) + self.intercept)
        return np.where(np.diff(indicators.bounds) > 0, probs, 0.0)

    def score(
        self, docs: DataFrame, text_col: str = "text", score_col: str = "score"
    ) -> DataFrame:
        """Add a quality score from 0 to 1 to ``docs``, based only on each row's full text.

        Null and empty texts score 0. All rows and columns pass through, except that an existing
        ``score_col`` is replaced. Empty input gives empty output.
        """
        return with_scores(docs, self.probabilities, text_col, score_col)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: SampleSize = SampleSize(),
    cost: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Fit a model on up to ``sample_size`` of the documents labelled 1 (high quality) or 0 (low).

    ``cost`` is the SVM penalty (C) for margin violations. Null ids and labels are ignored, texts
    are deduplicated, and conflicting labels resolve to 1. If either class is missing, every text
    with words scores the smoothed positive rate, which is 0.5 when there are no examples.
    """
    train_docs = sample_training_data(
        docs, clean_labels(labels, id_col, label_col), sample_size, id_col, text_col
    )
    indicators, targets = collect_features(train_docs, ngram_indicators)
    signs = 2.0 * targets - 1
    # Calibrate on out-of-fold margins, because margins on the training data are overconfident.
    oof_margins = np.zeros(len(indicators))
    folds = np.arange(len(indicators)) % _CALIBRATION_FOLDS
    for fold in range(_CALIBRATION_FOLDS if 0 < targets.sum() < len(targets) else 0):
        test_indices = np.flatnonzero(folds == fold)
        model = fit_nbsvm(indicators, signs, np.flatnonzero(folds != fold), cost)
        oof_margins[test_indices] = model.margins(indicators.take(test_indices))
    slope, intercept = fit_platt_scaling(oof_margins, targets == 1)
    model = fit_nbsvm(indicators, signs, np.arange(len(indicators)), cost)
    return replace(model, slope=slope, intercept=intercept)


def ngram_indicators(texts: pa.Array) -> Indicators:
    """Extract hashed word and word-shape n-gram features from each text."""
    words = Words.of(texts)
    hashes = words.hashes()
    ngrams = [
        ngram_hashes(tokens, words.bounds, size)
        for tokens, sizes in (
            (hashes, WORD_NGRAM_SIZES),
            (_word_shapes(words, hashes), SHAPE_NGRAM_SIZES),
        )
        for size in sizes
    ]
    row_indices = np.concatenate(
        [offsets_to_row_indices(offsets) for _, offsets in ngrams]
    )
    features = np.concatenate([values for values, _ in ngrams]) >> np.uint64(
        64 - FEATURE_BITS
    )
    return Indicators.of(len(texts), row_indices, features)


def log_count_ratios(
    indicators: Indicators, signs: np.ndarray, train_indices: np.ndarray
) -> np.ndarray:
    """Return each feature's positive-to-negative log-count ratio, or 0 for unseen features.

    Smoothing splits one pseudo-count per feature in proportion to class size, so that rare
    features are not biased towards the minority class.
    """
    counts = np.zeros((2, 1 << FEATURE_BITS), np.float32)
    for i in train_indices:
        counts[int(signs[i] > 0), indicators.row(i)] += 1
    totals = counts.sum(axis=1, keepdims=True) + 1
    negative_freqs, positive_freqs = counts / totals + 1 / totals.sum()
    return np.log(positive_freqs / negative_freqs)


def fit_nbsvm(
    indicators: Indicators,
    signs: np.ndarray,
    train_indices: np.ndarray,
    cost: float,
    tolerance: float = 0.05,
    max_epochs: int = 100,
) -> QualityModel:
    """Solve the hinge-loss dual by coordinate descent until all projected gradients are small."""
    ratios = log_count_ratios(indicators, signs, train_indices)
    weights, bias = np.zeros_like(ratios), 0.0
    duals = np.zeros(len(indicators))
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_gradient = 0.0
        for i in rng.permutation(train_indices):
            features = indicators.row(i)
            values = ratios.take(features)
            values /= max(float(values @ values), 1e-24) ** 0.5
            sign, dual = float(signs[i]), float(duals[i])
            current_weights = weights.take(features)
            gradient = sign * (float(current_weights @ values) + bias) - 1
            if (gradient < 0 and dual < cost) or (gradient > 0 and dual > 0):
                max_gradient = max(max_gradient, abs(gradient))
                # The bias is the weight of a constant feature, which adds 1 to the squared norm.
                duals[i] = min(
                    max(dual - gradient / (float(values @ values) + 1), 0.0), cost
                )
                step = (float(duals[i]) - dual) * sign
                weights.put(features, current_weights + step * values)
                bias += step
        if max_gradient < tolerance:
            break
    return QualityModel(ratios, weights, bias)


def fit_platt_scaling(
    margins: np.ndarray, is_positive: np.ndarray
) -> tuple[float, float]:
    """Fit the sigmoid slope and intercept that map margins to probabilities (Platt, 1999)."""
    positives = int(is_positive.sum())
    negatives = int((~is_positive).sum())
    targets = np.where(
        is_positive, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])

    def log_loss(params: np.ndarray) -> float:
        return float(
            np.sum(np.logaddexp(0, design @ params) - targets * (design @ params))
        )

    params = np.array([0.0, np.log((positives + 1) / (negatives + 1))])
    for _ in range(100):
        probs = sigmoid(design @ params)
        hessian = (design.T * probs * (1 - probs)) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (probs - targets))
        while np.abs(step).max() > 1e-8 and log_loss(params - step) > log_loss(params):
            step /= 2
        params -= step
        if np.abs(step).max() < 1e-6:
            break
    return float(params[0]), float(params[1])


def _build_byte_classes() -> np.ndarray:
    """Map lowercase, uppercase, digit and non-ASCII bytes to one class each; keep other bytes."""
    classes = np.arange(256, dtype=np.uint64)
    for first, last in (b"az", b"AZ", b"09", b"\x80\xff"):
        classes[first : last + 1] = first
    return classes


def _word_shapes(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Hash each word's first two and last byte classes and whether it repeats the previous word."""
    classes = _build_byte_classes()
    is_run_start = np.append(run_start_mask(hashes), True)
    is_run_start[words.bounds] = True
    shapes = is_run_start[:-1].astype(np.uint64)
    for positions in (
        words.starts,
        np.minimum(words.starts + 1, words.stops - 1),
        words.stops - 1,
    ):
        shapes = shapes << np.uint64(8) | classes[words.data[positions]]
    return mix64(shapes)
