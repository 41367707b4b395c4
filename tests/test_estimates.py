"""Tests for sketches, models and graph search against exact values, brute force or held-out data."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgerlake.frames import create_literal_df
from ledgerlake.operators import peers
from ledgerlake.operators.anomalies import filing_anomaly_scores
from ledgerlake.operators.classifier import AccountGroupModel
from ledgerlake.operators.components import find_connected_components
from ledgerlake.queries import analytics, quality
from tests.support import create_df, make_curated_line, rows, run_sql


def records(query_name, data_dir) -> list[dict]:
    columns, values = run_sql(query_name, data_dir)
    return [dict(zip(columns, row)) for row in values]


def get_account_prefix(record: dict, depth: int) -> str:
    return ".".join(record["cd_conta"].split(".")[:depth])


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_raw_profile(spark, data_dir):
    profile = quality.raw_profile_approx(spark, data_dir).collect()
    tables = {row[0]: pq.read_table(f"{data_dir}/{row[0]}.parquet") for row in profile}
    assert len(tables) == 8 and len(profile) == sum(
        table.num_columns for table in tables.values()
    )
    for table, column, row_count, null_count, max_length, approx_distinct in profile:
        values = [
            value for value in tables[table][column].to_pylist() if value is not None
        ]
        assert (row_count, null_count) == (
            len(tables[table]),
            len(tables[table]) - len(values),
        )
        assert max_length == max(map(len, values), default=None)
        assert approx_distinct == pytest.approx(len(set(values)), rel=0.05)


def test_sector_quartiles(spark, data_dir):
    figures = {
        (f["cnpj_cia"], f["dt_refer"]): f for f in records("company_figures", data_dir)
    }
    groups = defaultdict(list)
    for ratios in records("financial_ratios", data_dir):
        period = figures[ratios["cnpj_cia"], ratios["dt_refer"]]
        for name in ("current_ratio", "debt_ratio", "net_margin", "return_on_equity"):
            if ratios[name] is not None:
                groups[period["setor_ativ"], period["dt_refer_ano"], name].append(
                    ratios[name]
                )

    result = analytics.sector_quartiles_approx(spark, data_dir).collect()
    assert {row[:3]: row.n for row in result} == {
        key: len(group) for key, group in groups.items()
    }
    for row in result:
        ranked_values = [*enumerate(sorted(groups[row[:3]]), start=1)]
        for probability, quartile in zip((0.25, 0.5, 0.75), row[4:]):
            candidates = [
                value
                for rank, value in ranked_values
                if abs(rank - probability * row.n) <= 1
            ]
            assert pytest.approx(quartile) in candidates


def test_connected_components_match_brute_force(spark):
    rng = random.Random(0)
    edges = [("chain", n, n + 1) for n in range(200)]
    edges += [("sparse", rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    components = {}
    for scope, *endpoints in edges:
        merged = set().union(
            *(components.get((scope, endpoint), {endpoint}) for endpoint in endpoints)
        )
        components.update({(scope, node): merged for node in merged})
    expected = [
        (*key, min(component))
        for key, component in components.items()
        if key[1] != min(component)
    ]
    edges_df = create_literal_df(spark, edges, "scope string, node int, peer int")
    assert rows(find_connected_components(edges_df, ["scope"])) == sorted(expected)


def test_classifier_is_at_least_as_accurate_as_label_lookup_baseline(spark, sample_dir):
    examples = {
        (r["cnpj_cia"], r["grupo_dfp_tratado"], r["ds_conta"], get_account_prefix(r, 2))
        for r in records("consolidate_statements", sample_dir)
        if r["st_conta_fixa"] == "N"
        and r["ds_conta"] is not None
        and r["cd_conta"].count(".") >= 2
    }
    held_out = {example for example in examples if example[0][-1] in "789"}
    group_counts = defaultdict(Counter)
    for _, statement, label, group in sorted(
        examples - held_out, key=lambda example: example[3]
    ):
        group_counts[statement, label][group] += 1
        group_counts[statement][group] += 1
    majority_groups = {
        key: counts.most_common(1)[0][0] for key, counts in group_counts.items()
    }
    baseline_correct = sum(
        group == majority_groups.get((statement, label), majority_groups.get(statement))
        for _, statement, label, group in held_out
    )
    result = analytics.account_group_classifier(spark, sample_dir).collect()
    assert sorted(row[:4] for row in result) == sorted(held_out)
    assert (
        sum(row.account_group == row.predicted_group for row in result)
        >= baseline_correct
    )


def test_classifier_falls_back_from_label_to_tokens_to_statement(spark):
    training_rows = [("BP", "Estoques de grãos", "1.01")] * 3 + [
        ("BP", "Empréstimos bancários", "2.01")
    ]
    schema = "grupo_dfp_tratado string, ds_conta string"
    model = AccountGroupModel.fit(
        create_literal_df(spark, training_rows, f"{schema}, account_group string")
    )
    expected = [
        ("BP", "", "1.01"),
        ("BP", "Empréstimos bancários", "2.01"),
        ("BP", "Novos EMPRESTIMOS 2024", "2.01"),
        ("BP", "Palavras inéditas", "1.01"),
        ("DVA", "Estoques de grãos", None),
    ]
    unlabelled_df = create_literal_df(spark, [row[:2] for row in expected], schema)
    assert rows(model.predict(unlabelled_df)) == expected


def compute_kmeans_cost(points: np.ndarray, seed: int) -> float:
    """Return the within-cluster sum of squared distances of a converged k-means++ run."""
    rng = np.random.default_rng(seed)
    centroids = points[[rng.integers(len(points))]]
    while len(centroids) < 8:
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
        centroids = np.vstack(
            [
                centroids,
                rng.choice(points, p=squared_distances / squared_distances.sum()),
            ]
        )
    for _ in range(100):
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assignments = squared_distances.argmin(axis=1)
        centroids = np.array(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    return squared_distances.min(axis=1).sum()


def test_peer_cluster_cost_is_close_to_best_of_ten_kmeans_runs(spark, sample_dir):
    result = analytics.peer_clusters(spark, sample_dir).toPandas()
    figures = records("company_figures", sample_dir)
    expected = {
        (f["cnpj_cia"], f["dt_refer"]): [
            min(2, max(-2, float((f[name] or 0) / f["total_assets"])))
            for name in ("current_assets", "current_liabilities", "equity", "revenue")
        ]
        for f in figures
        if f["validated"] and (f["total_assets"] or 0) > 0
    }
    points = result[[*peers.FEATURES]]
    assert len(result) == len(expected)
    assert np.allclose(
        points, [expected[key] for key in zip(result.cnpj_cia, result.dt_refer)]
    )
    assert set(result.cluster_id) == set(range(8))
    centroids = points.groupby(result.cluster_id).transform("mean")
    assert np.allclose(result.distance, np.linalg.norm(points - centroids, axis=1))
    centroid_distances = np.linalg.norm(
        points.to_numpy()[:, None] - np.unique(centroids, axis=0), axis=2
    )
    assert np.allclose(
        result.distance, centroid_distances.min(axis=1)
    ), "k-means has not converged"
    best_cost = min(compute_kmeans_cost(points.to_numpy(), seed) for seed in range(10))
    assert (result.distance**2).sum() <= 1.1 * best_cost


POINT_SCHEMA = ", ".join(f"{name} double" for name in peers.FEATURES)


@pytest.mark.parametrize("distinct", [0, 1, 3, 8])
def test_assigns_one_cluster_per_distinct_point_up_to_k(spark, distinct):
    points_df = create_literal_df(
        spark, [(n / 8, 0.1, 0.1, 0.1) for n in range(distinct)] * 3, POINT_SCHEMA
    )
    result = peers.assign_peer_clusters(points_df).collect()
    assert sorted(Counter(row.cluster_id for row in result).items()) == [
        (cluster, 3) for cluster in range(distinct)
    ]
    assert all(math.isclose(row.distance, 0, abs_tol=1e-12) for row in result)


def test_empty_clusters_are_filled_with_points_farthest_from_centroid(spark):
    points = [(x, 0.0, 0.0, 0.0, 2) for x in (0.0, 0.0, 0.1, 0.5, 2.0, 2.0)]
    filled_df = peers.fill_empty_clusters(
        create_literal_df(spark, points, f"{POINT_SCHEMA}, cluster_id int"), 3
    )
    assert dict(rows(filled_df, "current_share", "cluster_id")) == {
        0.0: 2,
        0.1: 2,
        0.5: 1,
        2.0: 0,
    }


def test_unusual_composition_has_highest_anomaly_score_regardless_of_scale(spark):
    def make_filing(cnpj, year, cash, fixed_assets):
        period = {"cnpj_cia": cnpj, "dt_refer": f"{year}-12-31", "setor_ativ": None}
        return [
            make_curated_line("1.01.01", cash, **period),
            make_curated_line("1.02.03.01", fixed_assets, **period),
        ]

    lines = (
        make_filing("A", 2021, 90, 10)
        + make_filing("Z", 1999, 1, 1)
        + make_filing("Y", 2021, None, None)
    )
    for cnpj, year, scale in [
        ("A", 2020, 1),
        ("B", 2020, 1),
        ("B", 2021, 1000),
        ("C", 2021, 1),
    ]:
        lines += make_filing(cnpj, year, 20 * scale, 80 * scale)
    result = filing_anomaly_scores(create_df(spark, lines)).collect()
    scores = {(row.cnpj_cia, row.dt_refer_ano): row for row in result}
    assert scores.pop(("Z", 1999)).anomaly_score is None
    assert scores.pop(("Y", 2021)).anomaly_score is None
    outlier = max(scores.values(), key=lambda row: row.anomaly_score)
    assert (outlier.cnpj_cia, outlier.dt_refer_ano, outlier.suspect_account) == (
        "A",
        2021,
        "1.01.01",
    )
    assert (outlier.history_distance, outlier.peer_distance, outlier.excess_share) == (
        0.7,
        0.7,
        0.7,
    )
    assert scores["B", 2021].history_distance == 0


def test_anomaly_distances_match_brute_force(spark, data_dir):
    weights = defaultdict(Counter)
    for r in records("labelled_lines", data_dir):
        if (
            r["is_leaf"]
            and r["vl_conta_tratado"]
            and not r["cd_conta"].startswith("3.99")
        ):
            filing = (r["cnpj_cia"], r["dt_refer"], r["versao"])
            key = (
                filing,
                r["statement"],
                r["cnpj_cia"],
                (r["setor_ativ"], r["dt_refer_ano"]),
            )
            weights[key][get_account_prefix(r, 3)] += abs(r["vl_conta_tratado"])
    shares = {
        key: {a: float(v / w.total()) for a, v in w.items()}
        for key, w in weights.items()
    }
    distances = defaultdict(list)
    for key, filing_shares in shares.items():
        for name, key_index in (("history_distance", 2), ("peer_distance", 3)):
            group = (key[1], key[key_index])
            other_shares = [
                s
                for k, s in shares.items()
                if k != key and (k[1], k[key_index]) == group
            ]
            if other_shares:
                mean = {
                    a: np.mean([s.get(a, 0) for s in other_shares])
                    for a in set(filing_shares).union(*other_shares)
                }
                distances[key[0], name].append(
                    sum(abs(filing_shares.get(a, 0) - mean[a]) for a in mean) / 2
                )

    result = analytics.filing_anomaly_scores(spark, data_dir).collect()
    lines = records("labelled_lines", data_dir)
    filings = {(r["cnpj_cia"], r["dt_refer"], r["versao"]) for r in lines}
    assert sorted(row[:3] for row in result) == sorted(filings)
    assert {row[:3] for row in result if row.statements} == {key[0] for key in shares}
    for row in result:
        for name in ("history_distance", "peer_distance"):
            expected = distances[row[:3], name]
            assert row[name] == (
                pytest.approx(np.mean(expected), abs=1e-6) if expected else None
            )
