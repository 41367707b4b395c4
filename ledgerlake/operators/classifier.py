"""Classify company-defined account names into standard account groups.

The model backs off in three steps. A label seen in training gets its most frequent group. Unseen
labels are scored by multinomial naive Bayes on their words, and those with no known word fall back
to their statement's most frequent group. The model is a set of distributed count tables, so the
vocabulary has no size limit, and prediction is a join.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    log,
    log1p,
    regexp_extract_all,
    size,
    struct,
)

from ledgerlake.frames import join_lookup, explode_non_null
from ledgerlake.functions.codes import code_depth, leading_segments
from ledgerlake.functions.text import fold
from ledgerlake.operators.vocabulary import COMPANY_DEFINED_ACCOUNT
from ledgerlake.schemas import CODE, COMPANY, LABEL, STATEMENT
from ledgerlake.sources.scratch import materialize

GROUP = "account_group"
PREDICTION = "predicted_group"


def build_labelled_examples(lines: DataFrame) -> DataFrame:
    """Return each company's custom account names with their group (first two code segments)."""
    code = col(CODE)
    custom_accounts = lines.filter(
        (col("st_conta_fixa") == COMPANY_DEFINED_ACCOUNT)
        & col(LABEL).isNotNull()
        & (code_depth(code) >= 3)
    )
    group = leading_segments(code, 2).alias(GROUP)
    return custom_accounts.select(COMPANY, STATEMENT, LABEL, group).distinct()


@dataclass(frozen=True)
class AccountGroupModel:
    """A fitted classifier whose only features are a line's statement type and label."""

    label_counts: DataFrame
    word_counts: DataFrame
    smoothing: float

    @classmethod
    def fit(cls, examples: DataFrame, smoothing: float = 0.1) -> "AccountGroupModel":
        """Count labels and their words per statement type and group."""
        label_counts = examples.groupBy(STATEMENT, LABEL, GROUP).agg(
            count("*").alias("n")
        )
        label_counts = materialize(label_counts, "label-counts")
        word_counts = (
            _explode_words(label_counts)
            .groupBy(STATEMENT, "word", GROUP)
            .agg(F.sum("n").alias("n"))
        )
        return cls(label_counts, materialize(word_counts, "word-counts"), smoothing)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_group``, which is null only for statement types unseen in training."""
        label_key = [STATEMENT, LABEL]
        by_label = _select_best_group(self.label_counts, label_key, "n", "by_label")
        unseen_labels = (
            df.select(label_key).distinct().join(by_label, label_key, "left_anti")
        )
        by_words = _select_best_group(
            self._word_scores(unseen_labels), label_key, "score", "by_words"
        )
        by_statement = _select_best_group(
            self._group_sizes(), [STATEMENT], "examples", "by_statement"
        )
        candidates = join_lookup(
            join_lookup(df, by_label, label_key), by_words, label_key
        )
        return join_lookup(candidates, by_statement, [STATEMENT]).select(
            *df.columns,
            coalesce("by_label", "by_words", "by_statement").alias(PREDICTION)
        )

    def _group_sizes(self) -> DataFrame:
        return self.label_counts.groupBy(STATEMENT, GROUP).agg(
            F.sum("n").alias("examples")
        )

    def _word_scores(self, labels: DataFrame) -> DataFrame:
        """Compute unnormalized log posteriors for the groups that share a word with each label.

        Each word is first scored as unseen in the group, and a correction is added for matches.
        This equals the usual smoothed likelihood without needing a row for every word and group.
        """
        group_key = [STATEMENT, GROUP]
        vocab_sizes = self.word_counts.groupBy(STATEMENT).agg(
            count_distinct("word").alias("size")
        )
        word_totals = self.word_counts.groupBy(group_key).agg(
            F.sum("n").alias("volume")
        )
        unseen_word_prob = self.smoothing / (
            col("volume") + self.smoothing * col("size")
        )
        group_stats = join_lookup(
            word_totals.join(self._group_sizes(), group_key), vocab_sizes, [STATEMENT]
        ).select(
            *group_key,
            log("examples").alias("prior"),
            log(unseen_word_prob).alias("charge")
        )
        matches = (
            join_lookup(
                _explode_words(labels), self.word_counts, [STATEMENT, "word"], "inner"
            )
            .groupBy(*group_key, LABEL, "word_count")
            .agg(F.sum(log1p(col("n") / self.smoothing)).alias("bonus"))
        )
        score = col("prior") + col("word_count") * col("charge") + col("bonus")
        # Round so that floating-point summation order does not affect tie-breaking.
        return join_lookup(matches, group_stats, group_key).withColumn(
            "score", F.round(score, 9)
        )


def accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of correct predictions, or ``None`` if the input is empty."""
    is_correct = col(PREDICTION).eqNullSafe(col(GROUP))
    return predictions.agg(avg(is_correct.cast("double"))).first()[0]


def _explode_words(labels: DataFrame) -> DataFrame:
    words = array_distinct(regexp_extract_all(fold(col(LABEL)), lit(r"\p{L}{2,}"), 0))
    tokenized = labels.withColumn("words", words).withColumn(
        "word_count", size("words")
    )
    return explode_non_null(tokenized, "words", "word").drop("words")


def _select_best_group(
    scores: DataFrame, keys: Sequence[str], score_col: str, output_col: str
) -> DataFrame:
    return scores.groupBy(*keys).agg(
        F.min(struct(-col(score_col), GROUP))[GROUP].alias(output_col)
    )
