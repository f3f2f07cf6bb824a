import numpy as np
import pandas as pd
import pytest

from statloom.plans.schools import geography, segments
from tests import brute_force
from tests.brute_force import squared_distances, standardized
from tests.jobs.inputs import CORE, align_to_rows, read_schools
from tests.support import assert_close

COORDINATE_COLUMNS = ["map_x", "map_y"]


def read_school_coordinates(data):
    rows = read_schools(data, COORDINATE_COLUMNS)
    return rows, rows[COORDINATE_COLUMNS].to_numpy()


def read_standardized_features(data, *extra_finite_columns):
    rows = read_schools(data, [*CORE, *extra_finite_columns])
    return rows, standardized(rows[CORE].to_numpy())


def assert_components(labels, sizes, rows, adjacency):
    roots = brute_force.connected_components(adjacency)
    assert list(labels) == list(rows.index[roots]) and list(sizes) == list(
        np.bincount(roots)[roots]
    )


def test_neighbor_components_match_graph_search(data):
    rows, points = read_school_coordinates(data)
    adjacency = np.zeros((len(rows), len(rows)), bool)
    np.put_along_axis(
        adjacency, brute_force.nearest_neighbors(points, 4)[0], True, axis=1
    )
    result = align_to_rows(data.run(geography.neighbor_components), rows)
    assert_components(
        result.component, result.component_size, rows, adjacency | adjacency.T
    )


def test_density_clusters_match_reference_dbscan(data):
    rows, points = read_school_coordinates(data)
    result = align_to_rows(data.run(geography.density_clusters), rows)
    for name, expected in zip(
        ("n_close", "role", "cluster"), brute_force.dbscan(points, 1500, 5)
    ):
        assert list(result[name]) == list(expected)


def test_single_linkage_cuts_match_graph_search(data):
    rows, points = read_school_coordinates(data)
    result = data.run(geography.single_linkage_cuts)
    for height in (500, 1000, 2000, 4000):
        cut = align_to_rows(result[result.height == height], rows)
        assert_components(
            cut.cluster,
            cut.cluster_size,
            rows,
            squared_distances(points, points) <= height**2,
        )


@pytest.mark.quality
def test_kmeans_elbow_is_consistent_and_close_to_best_restart(data):
    _, x = read_standardized_features(data)
    result = data.run(segments.kmeans_elbow)
    rng = np.random.default_rng(0)
    for k in range(1, 9):
        run = result[result.n_clusters == k]
        distances = squared_distances(x, np.stack(run.center))
        assert list(run.n_schools) == list(
            np.bincount(distances.argmin(axis=1), minlength=k)
        )
        assert_close(
            run.wcss, np.bincount(distances.argmin(axis=1), distances.min(axis=1), k)
        )
        assert_close(run.total_wcss, run.wcss.sum())
        if len(x) >= 500:
            restarts = (
                brute_force.lloyd(x, rng.choice(x, k, replace=False), 60)[1]
                for _ in range(15)
            )
            assert run.wcss.sum() <= 1.03 * min(
                squared_distances(x, centers).min(axis=1).sum() for centers in restarts
            )
    assert_close(result.center[0], 0)
    assert result.total_wcss.is_monotonic_decreasing and result.n_schools.all()


def test_poisson_clusters_match_hard_em(data):
    rows = read_schools(data, where="grade_01 > 0 and grade_02 > 0")
    total = (rows.grade_01 + rows.grade_02).to_numpy()
    was_large, is_large = None, total > total.mean()
    while not np.array_equal(was_large, is_large):
        low_rate = total[~is_large].mean() / 2
        high_rate = total[is_large].mean() / 2
        was_large = is_large
        is_large = (
            total * np.log(high_rate) - 2 * high_rate
            > total * np.log(low_rate) - 2 * low_rate
        )
    result = align_to_rows(data.run(segments.poisson_clusters), rows)
    assert list(result.cluster) == list(1 + is_large)
    assert_close(result.rate, np.where(is_large, high_rate, low_rate))


@pytest.mark.quality
def test_gaussian_mixture_converges_and_outperforms_single_gaussian(data):
    rows = read_schools(data, CORE[:2])
    x = rows[CORE[:2]].to_numpy()
    result = align_to_rows(data.run(segments.gaussian_mixture), rows)
    responsibilities = result[["p1", "p2", "p3"]].to_numpy()

    def gaussian_pdf(weights):
        centered = x - np.average(x, 0, weights)
        covariance = np.cov(x.T, aweights=weights, ddof=0)
        return np.exp(
            -(centered @ np.linalg.inv(covariance) * centered).sum(axis=1) / 2
        ) / (2 * np.pi * np.sqrt(np.linalg.det(covariance)))

    assert_close(responsibilities.sum(axis=1), 1)
    assert (
        list(result.cluster) == list(responsibilities.argmax(axis=1) + 1)
        and np.isfinite(result.log_density).all()
    )
    if len(x) >= 500:
        assert (
            result.log_density.mean()
            >= np.log(gaussian_pdf(np.ones(len(x)))).mean() + 0.1
        )
        assert_close(
            result.log_density.mean(),
            np.log(sum(w.mean() * gaussian_pdf(w) for w in responsibilities.T)).mean(),
            atol=0.01,
        )


def test_complete_linkage_clusters_are_compact_and_preserve_micro_clusters(data):
    rows, x = read_standardized_features(data)
    result = align_to_rows(data.run(segments.complete_linkage_clusters), rows)
    assert (
        set(result.cluster) == {1, 2, 3, 4, 5}
        and (result.groupby("micro_cluster").cluster.nunique() == 1).all()
    )

    def within_cluster_variance(labels):
        return np.mean(
            (
                x
                - pd.DataFrame(x)
                .groupby(labels.to_numpy())
                .transform("mean")
                .to_numpy()
            )
            ** 2
        )

    assert (
        within_cluster_variance(result.micro_cluster) < 0.15
        and within_cluster_variance(result.cluster) < 0.7
    )


def test_medoid_swap_reduces_cost_by_at_most_three_percent(data):
    rows, x = read_standardized_features(data)
    result = align_to_rows(data.run(segments.kmedoids), rows)
    distances = sum(np.abs(values[:, None] - values) for values in x.T)
    medoids = rows.index.get_indexer(sorted(set(result.medoid)))
    assert len(medoids) == 5 and list(result.medoid) == list(
        rows.index[medoids[distances[medoids].argmin(axis=0)]]
    )
    assert_close(result.distance, distances[medoids].min(axis=0))
    for dropped in range(5):
        remaining = distances[np.delete(medoids, dropped)].min(axis=0)
        assert (
            np.minimum(distances, remaining).sum(axis=1).min()
            >= 0.97 * result.distance.sum()
        )


def test_consensus_shares_are_close_to_larger_bootstrap(data):
    rows, x = read_standardized_features(data, *COORDINATE_COLUMNS)
    result = data.run(segments.consensus_clustering)
    rng = np.random.default_rng(0)
    school_indices = rows.index.get_indexer(result.school)
    neighbor_indices = rows.index.get_indexer(result.neighbor)
    nearest = brute_force.nearest_neighbors(rows[COORDINATE_COLUMNS].to_numpy(), 4)[0]
    assert sorted(zip(school_indices, neighbor_indices)) == sorted(
        (school, neighbor) for school, row in enumerate(nearest) for neighbor in row
    )
    same_cluster = []
    for _ in range(300):
        weights = rng.multinomial(len(x), np.full(len(x), 1 / len(x)))
        centers = brute_force.lloyd(
            x, rng.choice(x, 3, replace=False, p=weights / len(x)), 10, weights
        )[1]
        labels = squared_distances(x, centers).argmin(axis=1)
        same_cluster.append(labels[school_indices] == labels[neighbor_indices])
    assert_close(result.share * 50, np.round(result.share * 50))
    assert np.mean(np.abs(result.share - np.mean(same_cluster, axis=0)) <= 0.3) >= 0.99


def test_pca_matches_svd(data):
    features = list(segments.PCA_FEATURES)
    result = data.run(segments.school_pca)
    _, values, vectors = np.linalg.svd(
        standardized(read_schools(data, features)[features].to_numpy(float)),
        full_matrices=False,
    )
    variance_ratios = values**2 / np.sum(values**2)
    assert list(result.feature) == features * 8
    assert_close(result.loading, brute_force.normalize_signs(vectors.T).T.ravel())
    summary = np.column_stack(
        [
            values,
            variance_ratios,
            np.cumsum(variance_ratios),
            np.cumsum(variance_ratios) - variance_ratios < 0.9,
        ]
    )
    assert_close(
        result[["singular_value", "share", "cumulative_share", "needed_for_90"]],
        np.repeat(summary, 8, axis=0),
    )


def test_pca_imputation_matches_iterative_svd(data):
    class_sizes = (
        read_schools(data)
        .filter(like="_average_class_size")
        .where(np.isfinite)
        .dropna(how="all")
        .dropna(axis=1, how="all")
    )
    imputed = class_sizes.fillna(class_sizes.mean()).to_numpy()
    for _ in range(20):
        left, values, right = np.linalg.svd(
            imputed - imputed.mean(axis=0), full_matrices=False
        )
        imputed = np.where(
            class_sizes.isna(),
            values[0] * np.outer(left[:, 0], right[0]) + imputed.mean(axis=0),
            imputed,
        )
    result = data.run(segments.pca_impute).pivot(index="school", columns="column_name")
    assert_close(result.value[class_sizes.columns], imputed)
    assert_close(result.was_missing[class_sizes.columns], class_sizes.isna())
