"""In-memory reference implementations used to validate the distributed algorithms."""

import math

import numpy as np


def add_intercept(x):
    return np.column_stack([np.ones(len(x)), x])


def standardized(x, reference=None):
    reference = x if reference is None else reference
    std = reference.std(axis=0, ddof=1)
    return (x - reference.mean(axis=0)) / np.where(
        np.ptp(reference, axis=0) > 0, std, np.inf
    )


def least_squares(x, y, weights=None):
    """Return the intercept and minimum-norm slopes of an optionally weighted least-squares fit."""
    weights = np.ones(len(x)) if weights is None else weights
    x_mean = np.average(x, 0, weights)
    y_mean = np.average(y, 0, weights)
    sqrt_weights = np.sqrt(weights)
    centered = np.where(np.ptp(x, axis=0) > 0, x - x_mean, 0)
    slopes = np.linalg.lstsq(
        centered * sqrt_weights[:, None], (y - y_mean) * sqrt_weights, rcond=1e-10
    )[0]
    return np.r_[y_mean - x_mean @ slopes, slopes]


def sigmoid(score):
    return np.exp(-np.logaddexp(0, -score))


def normal_cdf(score):
    return np.array([math.erfc(-value / math.sqrt(2)) / 2 for value in score])


def log_loss(y, score):
    return np.mean(np.logaddexp(0, score) - y * score)


def logistic(x, y, l2=0.0):
    design = add_intercept(x)
    coef = np.zeros(x.shape[1] + 1)
    penalty = 2 * l2 * np.diag(np.arange(len(coef)) > 0)
    for _ in range(50):
        p = sigmoid(design @ coef)
        step = np.linalg.solve(
            design.T * (p * (1 - p)) @ design + penalty,
            design.T @ (y - p) - penalty @ coef,
        )
        coef += step
        if np.abs(step).max() < 1e-11:
            break
    return coef


def lasso(x, y, penalty):
    """Minimize RSS / 2n + penalty * sum(|coef|) by proximal gradient descent and return the intercept and slopes."""
    gram = np.cov(np.column_stack([x, y]).T, ddof=0)
    coef = np.zeros(x.shape[1])
    step = 1 / np.linalg.eigvalsh(gram[:-1, :-1])[-1]
    for _ in range(20_000):
        coef = coef + step * (gram[:-1, -1] - gram[:-1, :-1] @ coef)
        coef = np.sign(coef) * np.maximum(np.abs(coef) - step * penalty, 0)
    return np.r_[y.mean() - x.mean(axis=0) @ coef, coef]


def assert_lasso_optimal(neg_gradient, slopes, penalties, tolerance):
    """Assert the lasso KKT conditions, given the negative gradient of the smooth part of the objective."""
    penalties = np.broadcast_to(penalties, slopes.shape)
    is_active = slopes != 0
    np.testing.assert_allclose(
        neg_gradient[is_active],
        penalties[is_active] * np.sign(slopes[is_active]),
        atol=tolerance,
    )
    assert np.all(np.abs(neg_gradient[~is_active]) <= penalties[~is_active] + tolerance)


def minimize_by_random_search(objective, initial_point, scales, seed=0):
    """Return the lowest value of a convex objective found by local random search with a decaying step size."""
    rng = np.random.default_rng(seed)
    best_point = initial_point
    best_value = objective(initial_point)
    for step_size in np.geomspace(1, 1e-4, 3_000):
        candidate = best_point + step_size * scales @ rng.normal(
            size=len(initial_point)
        )
        if (value := objective(candidate)) < best_value:
            best_point, best_value = candidate, value
    return best_value


def squared_distances(a, b):
    if a.shape[1] <= 8:
        return sum((a_col[:, None] - b_col) ** 2 for a_col, b_col in zip(a.T, b.T))
    return np.maximum(
        (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T, 0
    )


def nearest_neighbors(x, k):
    """Return the indices and squared distances of each row's k nearest other rows, breaking ties by lowest index."""
    distances = squared_distances(x, x)
    np.fill_diagonal(distances, np.inf)
    indices = np.argsort(distances, axis=1, kind="stable")[:, : min(k, len(x) - 1)]
    return indices, np.take_along_axis(distances, indices, axis=1)


def connected_components(adjacency):
    """Label each node with the lowest index in its component, given a symmetric boolean adjacency matrix."""
    labels = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if labels[root] < 0 else []
        while len(frontier):
            labels[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


def dbscan(x, radius, min_points):
    adjacency = squared_distances(x, x) <= radius**2
    is_core = adjacency.sum(axis=1) >= min_points
    core_labels = (
        np.unique(
            connected_components(adjacency[np.ix_(is_core, is_core)]),
            return_inverse=True,
        )[1]
        + 1
    )
    clusters = np.array(
        [min(core_labels[row], default=0) for row in adjacency[:, is_core]]
    )
    return (
        adjacency.sum(axis=1),
        np.where(is_core, "core", np.where(clusters > 0, "border", "noise")),
        clusters,
    )


def lloyd(x, centers, max_iterations, weights=None):
    """Run Lloyd's k-means algorithm and return the last cluster assignments and the final centers."""
    weights = np.ones(len(x)) if weights is None else weights
    centers = centers.copy()
    labels = None
    for _ in range(max_iterations):
        previous_labels = labels
        labels = squared_distances(x, centers).argmin(axis=1)
        for cluster in np.unique(labels[weights > 0]):
            centers[cluster] = np.average(
                x[labels == cluster], 0, weights[labels == cluster]
            )
        if np.array_equal(previous_labels, labels):
            break
    return labels, centers


def normalize_signs(vectors):
    """Flip column signs so that each column's largest-magnitude entry is positive."""
    return vectors * np.sign(
        vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])]
    )


def exact_tree(x, y, depth, categorical=()):
    """Return the fitted values of a regression tree using the best numeric or categorical split at each node."""
    best_gain, best_left_mask = 1e-9, None
    for feature, values in enumerate(x.T if depth else ()):
        if feature in categorical:
            codes = values.astype(int)
            values = (np.bincount(codes, y) / np.maximum(np.bincount(codes), 1))[codes]
        levels, level_indices = np.unique(values, return_inverse=True)
        n_left = np.cumsum(np.bincount(level_indices))[:-1]
        left_sums = np.cumsum(np.bincount(level_indices, y - y.mean()))[:-1]
        gains = left_sums**2 / (n_left * (len(y) - n_left))
        if gains.max(initial=0) > best_gain:
            best_gain = gains.max()
            best_left_mask = values <= levels[gains.argmax()]
    fitted = np.full(len(y), y.mean())
    for child_mask in (
        () if best_left_mask is None else (best_left_mask, ~best_left_mask)
    ):
        fitted[child_mask] = exact_tree(
            x[child_mask], y[child_mask], depth - 1, categorical
        )
    return fitted
