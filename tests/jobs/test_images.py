import json

import numpy as np
import pandas as pd
import pytest

from statloom.plans.images import classes, components
from tests.brute_force import normalize_signs, squared_distances
from tests.jobs.inputs import align_to_rows, read_images
from tests.support import assert_close, assert_same_rows


def compute_class_centroids(data):
    rows, pixels = read_images(data, "split = 'train' and label is not null")
    return pd.DataFrame(pixels / 255).groupby(rows.label.to_numpy()).mean(), len(rows)


def assert_meets_centroid_baseline(data, result):
    centroids, n_train = compute_class_centroids(data)
    rows, pixels = read_images(data, "split = 'test'")
    result = align_to_rows(result, rows)
    has_label = rows.label.notna()
    baseline = centroids.index[
        squared_distances(pixels / 255, centroids.to_numpy()).argmin(axis=1)
    ]
    assert_close(result.label, rows.label)
    assert result.predicted.isin(centroids.index).all()
    if n_train >= 500:
        assert (result.predicted == rows.label)[has_label].mean() >= (
            rows.label == baseline
        )[has_label].mean() - 0.05


def knn_label_agreement(points, labels, queries, references):
    """Return the label agreement rate between query images and their ten nearest references, excluding self-matches."""
    queries, references = (
        np.flatnonzero(mask & ~np.isnan(labels)) for mask in (queries, references)
    )
    distances = np.where(
        queries[:, None] == references,
        np.inf,
        squared_distances(points[queries], points[references]),
    )
    return np.mean(
        labels[references[np.argpartition(distances, 10, axis=1)[:, :10]]]
        == labels[queries, None]
    )


def assert_preserves_neighborhoods(result, rows, pixels, query_groups, references):
    embedding = align_to_rows(result, rows)[["y1", "y2"]].to_numpy()
    labels = rows.label.to_numpy(float)
    assert np.isfinite(embedding).all() and len(np.unique(embedding, axis=0)) == len(
        embedding
    )
    for queries in query_groups if len(rows) >= 900 else ():
        assert knn_label_agreement(
            embedding, labels, queries, references
        ) >= 0.9 * knn_label_agreement(pixels, labels, queries, references)


def test_nearest_class_center_and_metrics_match_numpy(data):
    (centroids, _), (rows, pixels) = compute_class_centroids(data), read_images(data)
    x = pixels / 255
    nearest = squared_distances(pixels / 255, centroids.to_numpy()).argmin(axis=1)
    c = centroids.to_numpy()[nearest]
    abs_diffs = np.abs(x - c)
    dot = (x * c).sum(axis=1)
    norm_products = np.linalg.norm(x, axis=1) * np.linalg.norm(c, axis=1)
    rbf_kernel = np.exp(-0.05 * (abs_diffs**2).sum(axis=1))
    cosine = dot / np.where(norm_products > 0, norm_products, np.nan)
    distances = (abs_diffs**2).sum(axis=1), abs_diffs.sum(axis=1), abs_diffs.max(axis=1)
    expected = [
        centroids.index[nearest],
        *distances,
        (x != 0).sum(axis=1),
        cosine,
        (dot + 1) ** 2,
        rbf_kernel,
        2 - 2 * rbf_kernel,
    ]
    assert_close(
        align_to_rows(data.run(classes.nearest_class_center), rows),
        np.column_stack(expected),
    )


@pytest.mark.quality
def test_one_vs_rest_and_one_vs_one_meet_centroid_baseline(data):
    result = data.run(classes.image_multiclass)
    for method in ("one_vs_rest", "one_vs_one"):
        assert_meets_centroid_baseline(data, result[result.method == method])


@pytest.mark.quality
def test_random_forest_meets_centroid_baseline(data, tmp_path):
    result = data.run(classes.image_random_forest, output_dir=str(tmp_path))
    importances = json.loads((tmp_path / "pixel_importance.json").read_text())
    assert_meets_centroid_baseline(data, result)
    assert result.confidence.between(0, 1, "right").all() and len(importances) == 784
    assert_close(sum(importances), 1)


def test_silhouette_scores_match_pairwise_computation(data):
    rows, pixels = read_images(data, "label is not null")
    one_hot = pd.get_dummies(rows.label)
    is_member = one_hot.to_numpy()
    sizes = one_hot.sum().to_numpy()
    means = (
        squared_distances(pixels, pixels)
        @ is_member
        / 255**2
        / np.where(sizes - is_member > 0, sizes - is_member, np.nan)
    )
    intra_dist = means[is_member]
    inter_dist = np.where(is_member, np.inf, means)
    scores = np.nan_to_num(
        (inter_dist.min(axis=1) - intra_dist)
        / np.maximum(inter_dist.min(axis=1), intra_dist)
    )
    expected = [
        rows.label,
        one_hot.columns[inter_dist.argmin(axis=1)],
        intra_dist,
        inter_dist.min(axis=1),
        scores,
    ]
    assert_close(
        align_to_rows(data.run(classes.silhouette_scores), rows),
        np.column_stack(expected),
    )


def test_pca_reconstruction_matches_svd(data):
    rows, pixels = read_images(data)
    centered = (pixels - pixels.mean(axis=0)) / 255
    scores = centered @ normalize_signs(
        np.linalg.svd(centered, full_matrices=False).Vh[:20].T
    )
    explained_ss = (scores**2).sum(axis=1)
    expected = np.column_stack(
        [scores[:, :2], explained_ss, (centered**2).sum(axis=1) - explained_ss]
    )
    assert_close(
        align_to_rows(data.run(components.image_pca_reconstruction), rows), expected
    )


def test_power_iteration_matches_svd(data):
    _, pixels = read_images(data)
    result = data.run(components.image_power_components)
    _, values, vectors = np.linalg.svd(
        (pixels - pixels.mean(axis=0)) / 255, full_matrices=False
    )
    assert_close(result.loading, normalize_signs(vectors[:3].T).T.ravel(), atol=1e-6)
    assert_close(
        result[["singular_value", "share"]][::784],
        np.column_stack([values, values**2 / (values @ values)])[:3],
    )


def test_extreme_images_include_all_ties(spark, data):
    rows, pixels = read_images(data)
    distinct, index = np.unique(pixels, axis=0, return_inverse=True)
    _, values, vectors = np.linalg.svd(pixels, full_matrices=False)
    expected = []
    for component, u in enumerate(
        (distinct @ normalize_signs(vectors[:2].T) / values[:2])[index].T, start=1
    ):
        for side in ("high", "low"):
            ranks = pd.Series(u).rank(method="min", ascending=side == "low")
            for image, label, value, rank in zip(rows.index, rows.label, u, ranks):
                if rank <= 5:
                    expected.append(
                        (
                            component,
                            side,
                            image,
                            None if pd.isna(label) else int(label),
                            value,
                            int(rank),
                        )
                    )
    assert_same_rows(components.image_pca_extremes(spark, data.path), expected)


def test_sparse_pca_matches_soft_thresholding_by_bisection(data):
    (_, pixels), result = read_images(data), data.run(components.sparse_pca)
    x = (pixels - pixels.mean(axis=0)) / 255
    for component in (1, 2):
        covariance = x.T @ x / (len(x) - 1)
        v_prev = 0
        v = np.linalg.eigh(covariance)[1][:, -1]
        while np.abs(v - v_prev).sum() >= 1e-8:
            v_prev, z, threshold = v, covariance @ v, 0.0
            for step in np.abs(z).max() / 2.0 ** np.arange(1, 52):
                v = np.sign(z) * np.maximum(np.abs(z) - threshold - step, 0)
                v /= np.linalg.norm(v)
                threshold += step * (np.abs(v).sum() > 5)
        actual = result[result.component == component]
        assert list(actual.loading == 0) == list(v == 0)
        assert_close(actual.loading, normalize_signs(v[:, None])[:, 0], atol=1e-7)
        assert_close(actual.variance, v @ covariance @ v)
        x = x - np.outer(x @ v, v)


def test_nmf_error_is_close_to_truncated_svd_error(data):
    rows, pixels = read_images(data, "list_min(pixels) >= 0")
    result = data.run(components.image_nmf)
    factors = result.pivot(index=["kind", "item_id"], columns="factor", values="value")
    assert factors.shape == (len(rows) + 784, 10) and (factors.to_numpy() >= 0).all()
    error = np.linalg.norm(
        pixels / 255
        - factors.loc["image"].to_numpy() @ factors.loc["pixel"].to_numpy().T
    )
    assert error <= 1.15 * np.linalg.norm(
        np.linalg.svd(pixels / 255, compute_uv=False)[10:]
    )
