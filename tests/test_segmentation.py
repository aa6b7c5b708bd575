"""Tests for the power transform and clustering against in-memory NumPy reference implementations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from tests import samples
from tests.support import adjusted_rand, collect_by_key
from tillmark.errors import ConvergenceError
from tillmark.models import blocks, clustering, optimise
from tillmark.models.clustering import (
    Clustering,
    fit_kmeans,
    nearest_centre,
    approx_silhouette_scores,
)
from tillmark.operators.segments import name_clusters
from tillmark.plans import segmentation
from tillmark.plans.segmentation import SEGMENT_FEATURES
from tillmark.runtime import create_local_df


def yeo_johnson(values: np.ndarray, power: float) -> np.ndarray:
    exponents = np.where(values >= 0, power, 2 - power)
    return np.sign(values) * ((1 + np.abs(values)) ** exponents - 1) / exponents


def yeo_johnson_log_likelihood(values: np.ndarray, power: float) -> float:
    mean_signed_log = np.mean(np.sign(values) * np.log1p(np.abs(values)))
    variance = yeo_johnson(values, power).var()
    # An extreme power can round all values to the same double, and zero variance makes the likelihood undefined.
    return (
        (power - 1) * mean_signed_log - np.log(variance) / 2
        if variance > 1e-24
        else -np.inf
    )


def grid_search_power(values: np.ndarray) -> float:
    """Find the maximum-likelihood power by coarse-to-fine grid search.

    Both grids are offset to avoid the singularities at 0 and 2.
    """
    coarse_power = max(
        np.arange(-19.95, 20, 0.1),
        key=lambda power: yeo_johnson_log_likelihood(values, power),
    )
    return max(
        coarse_power + np.arange(-0.09995, 0.1, 0.0001),
        key=lambda power: yeo_johnson_log_likelihood(values, power),
    )


@pytest.fixture(scope="module")
def customers() -> pd.DataFrame:
    features = pd.DataFrame(
        samples.generate_partner_tables()["partner_features"]
    ).set_index("customer_id")
    return (
        features.loc[features.cutoff_date == samples.CUTOFF, list(SEGMENT_FEATURES)]
        .dropna()
        .astype(float)
    )


@pytest.fixture(scope="module")
def points(customers) -> pd.DataFrame:
    transformed = customers.apply(
        lambda values: yeo_johnson(values, grid_search_power(values)), raw=True
    )
    return (transformed - transformed.mean()) / transformed.std(ddof=0)


def squared_distances(points, centres) -> np.ndarray:
    return ((np.asarray(points)[:, None] - np.asarray(centres)) ** 2).sum(axis=2)


def min_inertia(points: pd.DataFrame, k: int) -> float:
    inertias = []
    for seed in range(10):
        centres = points.sample(k, random_state=seed)
        for _ in range(30):
            centres = points.groupby(
                squared_distances(points, centres).argmin(axis=1)
            ).mean()
        inertias.append(squared_distances(points, centres).min(axis=1).sum())
    return min(inertias)


def silhouette(points: pd.DataFrame, labels: np.ndarray) -> float:
    is_member = labels[:, None] == np.unique(labels)
    mean_distances = (
        np.sqrt(squared_distances(points, points))
        @ is_member
        / (is_member.sum(axis=0) - is_member)
    )
    intra_cluster = mean_distances[is_member]
    nearest_cluster = np.where(is_member, np.inf, mean_distances).min(axis=1)
    return np.mean(
        (nearest_cluster - intra_cluster) / np.maximum(nearest_cluster, intra_cluster)
    )


def test_power_transform_fit_maximises_likelihood(spark, odd_data, customers):
    result = collect_by_key(
        segmentation.power_transform_fit(spark, odd_data), "feature"
    )
    for name in SEGMENT_FEATURES:
        values = customers[name].to_numpy()
        power = result[name].power_lambda
        transformed = yeo_johnson(values, power)
        assert (result[name].n_values, power) == (
            len(values),
            pytest.approx(grid_search_power(values), abs=5e-4),
        )
        assert result[name][3:] == pytest.approx(
            (
                yeo_johnson_log_likelihood(values, power),
                transformed.mean(),
                transformed.std(),
            )
        )


def test_cluster_count_scan_matches_reference_inertia_and_silhouette(
    spark, odd_data, points
):
    result = collect_by_key(segmentation.cluster_count_scan(spark, odd_data), "k")
    assert sorted(result) == list(range(2, 9))
    for k, row in result.items():
        distances = squared_distances(points, row.centres)
        assert row.inertia == pytest.approx(distances.min(axis=1).sum(), rel=1e-3)
        assert row.inertia < 1.03 * min_inertia(points, k)
        assert row.silhouette == pytest.approx(
            silhouette(points, distances.argmin(axis=1)), abs=0.01
        )


def test_sharded_kmeans_handles_fewer_distinct_points_than_clusters(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_SHARD_ROWS", 10)
    monkeypatch.setattr(blocks, "MERGE_FAN_IN", 2)
    df = create_local_df(
        spark,
        [(n, [n % 2, 5.0]) for n in range(30)],
        "customer_id bigint, point array<double>",
    )
    (model,) = fit_kmeans(df, [(0, 4)])
    assert (sorted(model.centres.tolist()), model.inertia) == ([[0, 5], [1, 5]], 0)


def test_kmeans_is_unaffected_by_blocks_missing_a_population(spark, monkeypatch):
    rows = enumerate(np.random.default_rng(0).normal(size=(200, 2)).tolist())
    df = create_local_df(spark, rows, "customer_id bigint, point array<double>")
    fit_specs = [(0, 3), (1, 2), (2, 2)]
    baseline_models = fit_kmeans(df, fit_specs, expr("int(customer_id < 12)"))
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 10)
    small_block_models = fit_kmeans(df, fit_specs, expr("int(customer_id < 12)"))
    assert [model.population for model in small_block_models] == [0, 1]
    for actual, expected in zip(small_block_models, baseline_models, strict=True):
        assert actual.centres == pytest.approx(
            expected.centres
        ) and actual.inertia == pytest.approx(expected.inertia)


def test_nearest_centre_picks_first_on_tie_with_bounded_expression_size(spark):
    centres = [[float(coordinate)] * 50 for coordinate in (9, 2, 0, *range(10, 50))]
    df = create_local_df(
        spark,
        [([1.0] * 50, centres), ([1.0], None)],
        "point array<double>, own array<array<double>>",
    )
    nearest_expr = nearest_centre(col("own"))
    assert (
        df.select(nearest_expr).collect() == [((50, 1),), (None,)]
        and len(str(nearest_expr)) < 500
    )


def test_segments_are_named_by_feature_medians(spark, odd_data, points, customers):
    result = (
        segmentation.segmentation_job(spark, odd_data)
        .toPandas()
        .set_index("customer_id")
        .loc[points.index]
    )
    distances = squared_distances(points, points.groupby(result.cluster_id).mean())
    assert (distances.argmin(axis=1) == result.cluster_id).mean() > 0.99
    assert np.allclose(
        result.squared_distance, distances.min(axis=1), rtol=0.01, atol=0.01
    )
    medians = customers.groupby(result.segment_name).median()
    assert medians.monetary_total.idxmax() == "Champions (loyal, high value)"
    assert (
        medians.tenure_days.drop(medians.monetary_total.idxmax()).idxmin()
        == "New / Developing"
    )
    assert (
        medians.monetary_total["Declining / Moderate value"]
        > medians.monetary_total["Lost / One-time buyers"]
    )


def test_name_clusters_breaks_ties_by_cluster_id():
    names = name_clusters(
        dict.fromkeys([2, 0, 1], {"monetary_total": 1.0, "tenure_days": 1.0})
    )
    assert [names[cluster_id].split()[0] for cluster_id in range(3)] == [
        "Champions",
        "New",
        "Declining",
    ]


def test_segment_stability_compares_clusters_on_distinct_half_splits(
    spark, odd_data, points
):
    result = (
        segmentation.segment_stability(spark, odd_data)
        .toPandas()
        .set_index("customer_id")
    )
    ari_by_split = {}
    for _, group in result.groupby("repeat_no"):
        half_a = group[group.half == "a"]
        half_b = group[group.half == "b"]
        assert (len(half_a), len(group)) == (
            len(points) // 2,
            len(points),
        ) and half_a.other_cluster.isna().all()
        centres = points.loc[half_a.index].groupby(half_a.own_cluster).mean()
        nearest = squared_distances(points.loc[half_b.index], centres).argmin(axis=1)
        assert (nearest == half_b.other_cluster).mean() > 0.99
        ari = ari_by_split[frozenset(half_a.index)] = adjusted_rand(
            half_b.own_cluster, half_b.other_cluster
        )
        assert np.allclose(group.adjusted_rand, ari)
    assert len(ari_by_split) == 5 and np.allclose(
        result.mean_adjusted_rand, np.mean(list(ari_by_split.values()))
    )


def test_hierarchical_clustering_agrees_with_kmeans_above_chance(
    spark, odd_data, points
):
    contingency = segmentation.cluster_method_agreement(spark, odd_data).toPandas()
    labels = contingency.loc[contingency.index.repeat(contingency.n_customers)]
    assert (len(contingency), len(labels)) == (16, len(points))
    assert np.allclose(
        contingency.adjusted_rand,
        adjusted_rand(labels.kmeans_cluster, labels.hierarchical_cluster),
    )
    assert contingency.adjusted_rand[0] > 0.3


@pytest.mark.parametrize("fitter", [optimise, clustering])
def test_segmentation_job_fails_when_fit_does_not_converge(
    spark, odd_data, monkeypatch, fitter
):
    monkeypatch.setattr(fitter, "MAX_PASSES", 1)
    with pytest.raises(ConvergenceError, match="after 1 passes"):
        segmentation.segmentation_job(spark, odd_data)


def test_silhouette_rejects_points_with_too_many_dimensions(spark):
    points_df = create_local_df(
        spark, [(1, [0.0] * 11)], "customer_id long, point array<double>"
    )
    with pytest.raises(ValueError, match="at most 10 axes"):
        approx_silhouette_scores(points_df, [Clustering(0, 2, 1, np.zeros((2, 11)))])
