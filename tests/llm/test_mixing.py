"""Tests that the data mixture matches all target marginals simultaneously."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ledgerlake.frames import create_literal_df
from ledgerlake.llm import queries
from ledgerlake.llm.mixing import MixtureTarget, fit_sampling_rates, mix_to_targets
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents,
    text,
    with_conflicting_columns,
)
from tests.support import collect_as_dict, rows

INPUT_SCHEMA = "doc_id long, source string, lang string, n_tokens long"
TARGETS = {
    "source": MixtureTarget({"web": 0.4}, temperature=0),
    "lang": MixtureTarget({"en": 0.5, "de": 0.5}),
}
TOKEN_COUNTS = np.array([[9_000, 3_000], [1_000, 2_000], [2_500, 1_500]])
STRATA = [
    (source, lang) for source in ("web", "books", "news") for lang in ("en", "de")
]


def shares(df, column, weight_expr):
    totals = dict(df.groupBy(column).agg(F.sum(expr(weight_expr))).collect())
    return {value: total / sum(totals.values()) for value, total in totals.items()}


def test_sampling_rates_match_reference_raking(spark):
    table = TOKEN_COUNTS.astype(float)
    for _ in range(100):
        table *= (np.array([0.4, 0.3, 0.3]) / table.sum(axis=1))[:, None]
        table *= 0.5 / table.sum(axis=0)
    expected = table * 0.3 * TOKEN_COUNTS.sum() / TOKEN_COUNTS
    records = [
        (0, *stratum, int(tokens)) for stratum, tokens in zip(STRATA, TOKEN_COUNTS.flat)
    ]
    rates = fit_sampling_rates(
        create_literal_df(spark, records, INPUT_SCHEMA), TARGETS, 0.3, tolerance=1e-6
    )
    assert collect_as_dict(rates, "key", "probability") == pytest.approx(
        dict(zip(STRATA, expected.flat))
    )


def test_sample_matches_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    strata = rng.choices(STRATA, TOKEN_COUNTS.flatten(), k=20_000)
    corpus = [
        (doc_id, *stratum, rng.randrange(1, 200))
        for doc_id, stratum in enumerate(strata)
    ]
    docs = create_literal_df(spark, corpus, INPUT_SCHEMA)
    sample = mix_to_targets(docs, TARGETS, 0.4).filter("sampled")
    expected = {"web": 0.4, "books": 0.3, "news": 0.3}
    assert shares(sample, "source", "n_tokens") == pytest.approx(expected, abs=0.015)
    assert shares(sample, "lang", "n_tokens") == pytest.approx(
        {"en": 0.5, "de": 0.5}, abs=0.015
    )
    repartitioned_sample = mix_to_targets(docs.repartition(3), TARGETS, 0.4).filter(
        "sampled"
    )
    assert rows(repartitioned_sample, "doc_id") == rows(sample, "doc_id")


def test_source_mixture_balances_sample_data_on_all_three_columns(spark, sample_dir):
    mixed = queries.source_mixture(spark, sample_dir)
    for column in queries.BALANCED_MIXTURE:
        tempered = {
            value: share**0.7
            for value, share in shares(mixed, column, "n_tokens").items()
        }
        expected = {
            value: weight / sum(tempered.values()) for value, weight in tempered.items()
        }
        actual = shares(mixed, column, "n_tokens * probability")
        assert actual | {None: 0} == pytest.approx(expected | {None: 0}, rel=0.005)
    # Documents with a null topic have too few tokens to reach their share, so all are sampled.
    assert set(rows(mixed.filter("topic IS NULL"), "probability")) == {(1.0,)}


def test_handles_edge_case_rows(spark):
    corpus = [(1, "big", "en", 1_000), (1, "big", "en", 1_000), (None, None, None, 10)]
    corpus += [(3, "mute", "en", None), (4, "mute", "en", -5), (5, "banned", "en", 990)]
    targets = {"source": MixtureTarget({"banned": 0, "absent": 0.2}, temperature=0)}
    mixed = mix_to_targets(
        with_conflicting_columns(create_literal_df(spark, corpus, INPUT_SCHEMA)),
        targets,
    )
    probabilities = dict(rows(mixed, "source", "probability"))
    assert probabilities == pytest.approx(
        {"big": 0.375, None: 1, "mute": 0, "banned": 0}
    )
    assert len(set(rows(mixed, "source", "sampled"))) == 4
    assert_conflicting_columns_preserved(mixed)
    assert (
        mix_to_targets(create_literal_df(spark, [], INPUT_SCHEMA), targets).collect()
        == []
    )


def test_last_target_takes_precedence_on_conflict(spark):
    docs = create_literal_df(
        spark, [(1, "web", "en", 100), (2, "books", "de", 100)], INPUT_SCHEMA
    )
    assert shares(mix_to_targets(docs, TARGETS), "lang", "probability") == {
        "en": 0.5,
        "de": 0.5,
    }


def test_with_tokens_and_topic_handles_edge_case_texts(spark):
    texts = [
        None,
        " \n",
        "a few\twords",
        "Topical words",
        "words TOPICAL",
        text(0, 200_000),
    ]
    annotated = queries.with_tokens_and_topic(make_documents(spark, enumerate(texts)))
    _, token_counts, topics = zip(*rows(annotated, "doc_id", "n_tokens", "topic"))
    assert token_counts == (0, 0, 3, 2, 2, 200_000)
    assert (
        topics[:3] == (None,) * 3 and topics[3] == topics[4] and topics[5] in range(8)
    )


def test_raking_converges_for_highly_correlated_columns(spark):
    records = [
        (1, "web", "en", 1_000),
        (2, "web", "de", 1_000),
        (3, "books", "de", 1_000),
    ]
    targets = TARGETS | {"source": MixtureTarget({"web": 0.52, "books": 0.48})}
    mixed = mix_to_targets(
        create_literal_df(spark, records, INPUT_SCHEMA), targets, 0.1
    )
    for column, target in targets.items():
        assert shares(mixed, column, "probability") == pytest.approx(
            target.shares, abs=0.001
        )
