import hashlib
import json
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest

from statloom.plans.schools import (
    classification,
    curves,
    ensembles,
    exploration,
    regression,
)
from statloom.plans.schools.inputs import GRADES
from tests import brute_force
from tests.brute_force import least_squares, standardized, add_intercept
from tests.jobs.inputs import CORE, align_to_rows, read_schools, scores
from tests.support import assert_close, assert_same_rows


def assert_flags_argmin(flags, errors):
    assert list(np.flatnonzero(flags)) == [np.nanargmin(errors)]


def test_split_has_exact_sizes_and_is_unbiased(data):
    rows = data.query("from school_scores order by assessment_id").set_index(
        "assessment_id"
    )
    subsets = align_to_rows(data.run(exploration.three_way_split), rows).subset
    n = len(rows)
    assert subsets.value_counts().to_dict() == {
        "train": n * 3 // 5,
        "validation": n // 5,
        "test": n - n * 3 // 5 - n // 5,
    }
    for grouping in (rows.split, rows.subgroup_name, np.arange(n) * 4 // n):
        for _, group in subsets.groupby(grouping):
            assert abs((group == "train").mean() - 0.6) <= 3 / np.sqrt(len(group))


@pytest.mark.quality
def test_sample_has_expected_size_and_leaves_rows_unchanged(data):
    sample = data.run(exploration.fixed_size_sample).set_index("assessment_id")
    rows = data.query("from school_scores").set_index("assessment_id")
    assert sample.index.is_unique and len(sample) == min(3000, len(rows))
    pd.testing.assert_frame_equal(sample, rows.loc[sample.index, sample.columns])
    assert abs(sample.index.isin(rows.index[: len(rows) // 2]).mean() - 0.5) <= 0.05


@pytest.mark.quality
def test_bootstrap_standard_errors_match_sandwich_estimator(data):
    expected = data.query(
        """select assessment_name, count(*) as n, any_value(mean) as mean,
                  sqrt(sum((w * (y - mean)) ** 2)) / sum(w) as error
           from (select *, n_students as w, percent_proficient as y, sum(w * y) over exam / sum(w) over exam as mean
                 from school_scores where split = 'train' and isfinite(y) and w > 0
                 window exam as (partition by assessment_name)) group by assessment_name"""
    )
    merged = data.run(exploration.bootstrap_standard_errors).merge(
        expected, "outer", ["assessment_name", "n"]
    )
    assert_close(merged.estimate, merged["mean"])
    assert_close(
        merged.std_error[merged.n >= 50], merged.error[merged.n >= 50], rtol=0.3
    )


def test_ols_and_wls_coefficients_and_standard_errors(data):
    rows, x, y = scores(data, "train")
    result = data.run(regression.ols_wls_coefficients)
    for name, weights in {
        "ols": np.ones(len(y)),
        "wls": rows.n_students.fillna(0).to_numpy(float),
    }.items():
        fit = result[result.model == name]
        b = least_squares(x, y, weights)
        n = np.sum(weights > 0)
        variance = weights @ (y - add_intercept(x) @ b) ** 2 / (n - 5)
        assert list(fit.term) == ["intercept", *CORE] and set(fit.n) == {n}
        assert_close(fit.estimate, b)
        assert_close(
            fit.std_error,
            np.sqrt(
                variance
                * np.diag(
                    np.linalg.inv(add_intercept(x).T * weights @ add_intercept(x))
                )
            ),
        )


def test_diagnostics_match_hat_matrix(data):
    rows, x, y = scores(data, "train")
    result = align_to_rows(data.run(regression.ols_diagnostics), rows)
    basis = np.linalg.qr(add_intercept(x)).Q
    assert_close(result.fitted, basis @ (y @ basis))
    assert_close(result.residual, y - basis @ (y @ basis))
    assert_close(result.leverage, (basis**2).sum(axis=1))


def test_gradient_trace_matches_batch_gradient_descent(data):
    _, x, y = scores(data, "train")
    design = add_intercept(standardized(x))
    path = [np.zeros(5)]
    step = 1 / (1.03 * np.linalg.eigvalsh(design.T @ design / len(y))[-1])
    while len(path) == 1 or (
        np.abs(path[-1] - path[-2]).sum() >= 1e-6 and len(path) <= 500
    ):
        path.append(0.999 * path[-1] - step * (design @ path[-1] - y) @ design / len(y))
    expected = [
        (i, np.mean((design @ b - y) ** 2) / 2, b[0], np.linalg.norm(b[1:]))
        for i, b in enumerate(path)
    ]
    assert_close(data.run(regression.gradient_descent_trace), expected)


def test_ridge_curve_matches_separate_fits(data):
    features = [
        name
        for name in data.query("from school_covariates limit 0")
        if name.startswith("percent_")
    ]
    (_, x, y), (_, x_val, y_val) = (
        scores(data, split, features) for split in ("train", "public")
    )
    result = data.run(regression.ridge_validation_curve)
    centered = (x - x.mean(axis=0)) / 100
    assert_close(result.penalty, np.geomspace(0.01, 100, 41))
    for row in result.itertuples():
        b = np.linalg.solve(
            centered.T @ centered + row.penalty * np.eye(18), y @ centered
        )
        errors = [
            np.mean((y.mean() + (u - x.mean(axis=0)) / 100 @ b - v) ** 2)
            for u, v in ((x, y), (x_val, y_val))
        ]
        assert_close(
            [row.slope_norm, row.train_mse, row.validation_mse, row.gap],
            [np.linalg.norm(b), *errors, errors[1] - errors[0]],
        )
    assert_flags_argmin(result.is_best, result.validation_mse)


def test_polynomial_curve_matches_legendre_basis_fits(data):
    (_, x, y), (_, x_val, y_val) = (
        scores(data, split, CORE[:2]) for split in ("train", "public")
    )
    result = data.run(regression.polynomial_degree_curve)
    assert list(result.degree) == [1, 2, 3, 4, 5, 6]
    for row in result.itertuples():
        term_mask = (
            np.add.outer(range(row.degree + 1), range(row.degree + 1)).ravel()
            <= row.degree
        )
        scaled = (
            2 * (points - x.min(axis=0)) / np.ptp(x, axis=0) - 1
            for points in (x, x_val)
        )
        terms, val_terms = (
            np.polynomial.legendre.legvander2d(*points.T, [row.degree] * 2)[
                :, term_mask
            ]
            for points in scaled
        )
        b = np.linalg.lstsq(terms, y, rcond=1e-15)[0]
        assert row.n_terms == term_mask.sum()
        assert_close(
            [row.train_mse, row.validation_mse],
            [np.mean((terms @ b - y) ** 2), np.mean((val_terms @ b - y_val) ** 2)],
            rtol=1e-5,
        )
    assert_flags_argmin(result.is_best, result.validation_mse)


def test_subset_selection_matches_refitting_every_subset(spark, data):
    features = sorted(regression.SUBSET_CANDIDATES)
    rows, _, y = scores(data, "train", features)
    columns = {
        subset: rows[list(subset)].to_numpy(float)
        for size in range(1, 9)
        for subset in combinations(features, size)
    }
    rss = {
        subset: float(np.sum((y - add_intercept(x) @ least_squares(x, y)) ** 2))
        for subset, x in columns.items()
    }
    searches = {
        "best": (range(1, 9), (), lambda candidate, previous: True),
        "forward": (range(1, 9), (), set.issuperset),
        "backward": (range(8, 0, -1), features, set.issubset),
    }
    expected = []
    for method, (sizes, current, is_allowed) in searches.items():
        for size in sizes:
            current = min(
                (
                    subset
                    for subset in rss
                    if len(subset) == size and is_allowed(set(subset), current)
                ),
                key=rss.get,
            )
            expected.append((method, size, ",".join(current), rss[current]))
    assert_same_rows(regression.subset_selection(spark, data.path), expected)


def test_elastic_net_path_meets_optimality_conditions(data):
    _, x, y = scores(data, "train", regression.LASSO_FEATURES)
    x = standardized(x)
    result = data.run(regression.elastic_net_path)
    penalty_weights = {
        "lasso": (1, 0),
        "elastic_net": (0.5, 0.5),
        "weighted_lasso": (1 / np.abs(least_squares(x, y)[1:]), 0),
    }
    assert len(result) == 3 * 4 * 9 and (result.estimate == 0).any()
    for (name, penalty), fit in result.groupby(["model", "penalty"]):
        (l1, l2), b = penalty_weights[name], fit.estimate.to_numpy()[1:]
        assert_close(fit.estimate.iloc[0], y.mean())
        brute_force.assert_lasso_optimal(
            (y - x @ b) @ x / len(y) - penalty * l2 * b, b, penalty * l1, 1e-8
        )


def assign_folds(rows):
    return np.array(
        [
            int(hashlib.md5(row_id.encode()).hexdigest()[:8], 16) % 5
            for row_id in rows.index
        ]
    )


def test_lasso_cross_validation_matches_separate_fits_per_fold(data):
    rows, x, y = scores(data, "train", regression.LASSO_FEATURES)
    x = standardized(x)
    folds = assign_folds(rows)
    result = data.run(regression.lasso_cross_validation)
    for row in result[::6].itertuples():
        fits = [
            brute_force.lasso(x[folds != n], y[folds != n], row.penalty)
            for n in range(5)
        ]
        errors = [
            np.mean((add_intercept(x) @ b - y)[folds == n] ** 2)
            for n, b in enumerate(fits)
        ]
        assert_close(row.cv_mse, np.mean(errors))
        assert row.n_features == np.count_nonzero(
            brute_force.lasso(x, y, row.penalty)[1:]
        )
    assert_flags_argmin(result.is_best, result.cv_mse)


def test_group_lasso_meets_optimality_conditions(data):
    columns = [*regression.OUTCOME_FEATURES, *regression.OUTCOMES]
    x, y = np.hsplit(
        standardized(read_schools(data, columns)[columns].to_numpy(float)), [6]
    )
    result = data.run(regression.group_lasso)
    assert len(result) == 3 * 6 * 3
    for penalty, fit in result.groupby("penalty"):
        b = (
            fit.pivot(index="feature", columns="response", values="estimate")
            .loc[columns[:6], columns[6:]]
            .to_numpy()
        )
        for neg_gradient, slopes in zip(x.T @ (y - x @ b) / len(x), b):
            if slopes.any():
                assert_close(neg_gradient, penalty * slopes / np.linalg.norm(slopes))
            else:
                assert np.linalg.norm(neg_gradient) <= penalty


def test_difference_penalties_meet_optimality_conditions(data):
    rows = read_schools(data, [*GRADES, "number_of_teachers"])
    result = data.run(regression.difference_penalty_fits)
    x = rows[list(GRADES)].to_numpy(float)
    y = rows.number_of_teachers.to_numpy()
    assert len(result) == 2 * 2 * 13
    for (name, order), fit in result.groupby(["model", "diff_order"]):
        b = fit.estimate.to_numpy()
        contrasts = np.diff(np.eye(12), order, axis=0)
        neg_gradient = (y - add_intercept(x) @ b) @ add_intercept(x) / len(y)
        diffs = contrasts @ b[1:]
        dual_vars = np.linalg.lstsq(contrasts.T, neg_gradient[1:])[0]
        assert_close(neg_gradient, np.r_[0, dual_vars @ contrasts], atol=1e-7)
        expected = (
            100 * diffs
            if name == "ridge"
            else np.where(np.abs(diffs) > 1e-10, np.sign(diffs), dual_vars.clip(-1, 1))
        )
        assert_close(dual_vars, expected, atol=1e-7)


def test_permutation_importance_is_close_to_expected_value(data):
    _, x, y = scores(data, "train")
    _, x_val, y_val = scores(data, "public")
    b = least_squares(x, y)
    result = data.run(regression.permutation_importance).set_index("feature").loc[CORE]
    residual = y_val - add_intercept(x_val) @ b
    slopes = b[1:]
    expected = 2 * slopes**2 * x_val.var(axis=0) + 2 * slopes * (
        residual @ (x_val - x_val.mean(axis=0))
    ) / len(y_val)
    assert_close(result.base_mse, np.mean(residual**2))
    assert (
        np.abs(result.importance - expected)
        <= 5 * np.abs(slopes) * x_val.std(axis=0) * y_val.std() / np.sqrt(len(y_val))
    ).all()


def test_partial_effects_match_quadratic_fit(data):
    _, x, y = scores(data, "train")
    result = data.run(curves.partial_effects)
    b = least_squares(np.hstack([x, x * x]), y)
    for index, name in enumerate(CORE):
        curve = result[result.feature == name]
        grid = np.tile(np.median(x, axis=0), (21, 1))
        grid[:, index] = values = np.linspace(x[:, index].min(), x[:, index].max(), 21)
        assert_close(curve.feature_value, values)
        assert_close(curve.prediction, add_intercept(np.hstack([grid, grid**2])) @ b)
        assert_close(
            curve.contribution, b[1 + index] * values + b[5 + index] * values**2
        )


def test_local_regression_matches_separate_weighted_fits(data):
    (_, x, y), expected = scores(data, "train", CORE[:1]), []
    for point in range(0, 101, 5):
        offset = x[:, 0] - point
        bandwidth = np.sort(np.abs(offset))[len(y) * 3 // 4 - 1]
        weights = np.maximum(1 - np.abs(offset / bandwidth) ** 3, 0) ** 3
        expected.append(
            (
                point,
                bandwidth,
                least_squares(np.column_stack([offset, offset**2]), y, weights)[0],
            )
        )
    assert_close(data.run(curves.local_regression), expected)


def test_splines_match_constrained_piecewise_cubics(data):
    _, x, y = scores(data, "train", CORE[:1])
    rows, x_test, _ = scores(data, "public private", CORE[:1])
    u, u_test = ((points - x.min()) / np.ptp(x) for points in (x, x_test))
    result = align_to_rows(data.run(curves.spline_regression), rows)

    def cubic_basis(points, knots, derivative=0):
        powers = np.polynomial.polynomial.polyval(
            points[:, 0], np.polynomial.polynomial.polyder(np.eye(4), derivative)
        ).T
        return np.hstack(
            [
                powers,
                [1, 3, 6][derivative]
                * np.maximum(points - knots, 0) ** (3 - derivative),
            ]
        )

    knots = np.unique(np.quantile(u, [1 / 3, 2 / 3]))
    assert_close(
        result.cubic_fit,
        cubic_basis(u_test, knots) @ np.linalg.lstsq(cubic_basis(u, knots), y)[0],
    )
    knots = np.unique(np.quantile(u, [0.2, 0.4, 0.6, 0.8]))
    clipped = u_test.clip(0, 1)
    boundary_null_space = (
        np.linalg.svd(cubic_basis(np.array([[0.0], [1.0]]), knots, 2)).Vh[2:].T
    )
    b = (
        boundary_null_space
        @ np.linalg.lstsq(cubic_basis(u, knots) @ boundary_null_space, y)[0]
    )
    assert_close(
        result.natural_fit,
        (
            cubic_basis(clipped, knots)
            + (u_test - clipped) * cubic_basis(clipped, knots, 1)
        )
        @ b,
    )


@pytest.mark.quality
def test_additive_models_sum_effects_and_outperform_linear_models(data):
    train, x, y = scores(data, "train", CORE[:3])
    rows, x_test, y_test = scores(data, "public private", CORE[:3])
    result = data.run(curves.additive_model)
    effects = list(curves.EFFECT_NAMES.values())
    gaussian, binomial = (
        align_to_rows(result[result.family == family], rows)
        for family in ("gaussian", "binomial")
    )
    log_odds = binomial.intercept + binomial[effects].sum(axis=1)
    assert_close(gaussian.prediction, y.mean() + gaussian[effects].sum(axis=1))
    assert_close(binomial.prediction, brute_force.sigmoid(log_odds))
    for effect, values in zip(effects, x_test.T):
        assert (gaussian[effect].groupby(values).nunique() == 1).all()
    if len(train) >= 2000:
        assert np.mean((gaussian.prediction - y_test) ** 2) < np.mean(
            (add_intercept(x_test) @ least_squares(x, y) - y_test) ** 2
        )
        baseline_log_odds = add_intercept(x_test) @ brute_force.logistic(x, y >= 50)
        assert brute_force.log_loss(y_test >= 50, log_odds) < brute_force.log_loss(
            y_test >= 50, baseline_log_odds
        )


@pytest.mark.quality
def test_kernel_ridge_is_close_to_exact_solution(data):
    _, x, y = scores(data, "train")
    rows, x_test, y_test = scores(data, "public private")
    points, index, counts = np.unique(
        standardized(x), axis=0, return_inverse=True, return_counts=True
    )
    kernel, test_kernel = (
        np.exp(-0.05 * brute_force.squared_distances(a, points))
        for a in (points, standardized(x_test, x))
    )
    exact = test_kernel @ np.linalg.solve(
        kernel + np.diag(1 / counts), np.bincount(index, y) / counts
    )
    result = align_to_rows(data.run(curves.kernel_ridge), rows)
    assert_close(result.actual, y_test)
    assert np.sqrt(np.mean((result.prediction - exact) ** 2)) <= 0.03 * y.std()


def test_logistic_cross_validation_matches_separate_fits_per_fold(data):
    rows, x, y = scores(data, "train public")
    _, x_test, y_test = scores(data, "private")
    folds = assign_folds(rows)
    result = data.run(classification.logistic_cross_validation)
    (best_index,) = np.flatnonzero(result.chosen)
    assert_close(result.penalty, np.geomspace(1e-2, 1e6, 100))
    assert (
        result.cv_accuracy[best_index] == result.cv_accuracy.max()
        and result.test_accuracy.count() == 1
    )

    def fit_and_score(train_mask, penalty, x_eval, y_eval):
        return np.mean(
            (
                add_intercept(x_eval)
                @ brute_force.logistic(x[train_mask], y[train_mask] >= 50, penalty)
                > 0
            )
            == (y_eval >= 50)
        )

    for row in result.iloc[[best_index, *range(0, 100, 9)]].itertuples():
        assert_close(
            row.cv_accuracy,
            np.mean(
                [
                    fit_and_score(folds != n, row.penalty, x[folds == n], y[folds == n])
                    for n in range(5)
                ]
            ),
        )
    assert_close(
        result.test_accuracy[best_index],
        fit_and_score(folds >= 0, result.penalty[best_index], x_test, y_test),
    )


def test_linear_svm_objective_is_close_to_minimum(data):
    rows, x, y = scores(data, "train")
    result = align_to_rows(data.run(classification.linear_svm), rows)
    design = add_intercept(standardized(x))
    label = np.where(y >= 50, 1, -1)
    b = np.linalg.lstsq(design, result.score)[0]

    def objective(b):
        return np.maximum(1 - label * (design @ b), 0).sum() + b[1:] @ b[1:] / 2

    assert_close(result.score, design @ b)
    assert (result.label == label).all() and (
        result.predicted == np.where(result.score > 0, 1, -1)
    ).all()
    assert (result.is_support == (label * result.score <= 1)).all()
    assert objective(b) <= 1.001 * brute_force.minimize_by_random_search(
        objective, b, np.eye(5)
    )


@pytest.mark.quality
def test_nonlinear_classifiers_meet_logistic_baseline_on_holdout(data):
    _, x, y = scores(data, "train")
    rows, x_test, y_test = scores(data, "public private")
    result = align_to_rows(data.run(classification.nonlinear_classifiers), rows)
    baseline_accuracy = np.mean(
        (add_intercept(x_test) @ brute_force.logistic(x, y >= 50) > 0) == (y_test >= 50)
    )
    assert list(result.passed) == list(y_test >= 50) and result.notna().all(axis=None)
    for model in ("tree", "kernel_svm") if len(y) >= 2000 else ():
        assert np.mean(result[model] == result.passed) >= baseline_accuracy - 0.01


def test_poisson_and_gamma_fits_solve_score_equations(data):
    result = data.run(classification.poisson_gamma_models)
    for family, response, constraint in (
        ("poisson", "number_of_counselors", ">= 0"),
        ("gamma", "local_funding_per_pupil", "> 0"),
    ):
        rows = read_schools(
            data,
            ["percent_free_lunch", response],
            f"n_pupils > 0 and {response} {constraint}",
        )
        design = add_intercept(
            np.column_stack([np.log(rows.n_pupils), rows.percent_free_lunch])
        )
        y = rows[response].to_numpy()
        fit = result[result.family == family]
        mean = np.exp(design @ fit.estimate)
        log_ratio = np.log(np.where(y > 0, y, 1) / mean)
        residual, deviance = (
            (y - mean, y * log_ratio - y + mean)
            if family == "poisson"
            else (y / mean - 1, y / mean - 1 - log_ratio)
        )
        assert set(fit.n) == {len(y)}
        assert_close(residual @ design, 0, atol=1e-6)
        assert_close(fit.deviance, 2 * deviance.sum())


def test_gaussian_classifiers_follow_bayes_rule(data):
    rows = read_schools(data, classification.DISTRICT_FEATURES)
    result = data.run(classification.gaussian_classifiers)
    x = rows[list(classification.DISTRICT_FEATURES)].to_numpy()
    classes = {
        name: x[members]
        for name, members in rows.groupby("district_type").indices.items()
        if len(members) >= 5
    }
    class_covariances = [np.cov(members.T, ddof=0) for members in classes.values()]
    pooled = np.average(class_covariances, 0, list(map(len, classes.values())))
    for model, covariances in {
        "qda": class_covariances,
        "lda": [pooled] * len(class_covariances),
        "naive": [np.diag(np.diag(pooled))] * len(class_covariances),
    }.items():
        log_joint = []
        for members, covariance in zip(classes.values(), covariances):
            centered = x - members.mean(axis=0)
            log_joint.append(
                np.log(len(members))
                - (
                    np.log(np.linalg.det(covariance))
                    + (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
                )
                / 2
            )
        actual = align_to_rows(result[result.model == model], rows)
        assert list(actual.predicted) == [
            list(classes)[best] for best in np.argmax(log_joint, axis=0)
        ]
        assert_close(
            actual.posterior,
            np.exp(np.max(log_joint, axis=0) - np.logaddexp.reduce(log_joint)),
        )


@pytest.mark.quality
def test_regression_tree_error_is_close_to_exact_tree(data, tmp_path):
    rows = data.query(
        "from school_scores left join school_covariates using (school)"
    ).set_index("assessment_id")
    result = align_to_rows(
        data.run(ensembles.regression_tree, output_dir=str(tmp_path)), rows
    )
    codes = [
        pd.factorize(rows[name])[0] + 1 for name in ("subgroup_name", "assessment_name")
    ]
    x = np.column_stack(
        [np.nan_to_num(rows[CORE], nan=-1e9, posinf=-1e9, neginf=-1e9), *codes]
    )
    is_train = (
        (rows.split == "train") & np.isfinite(rows.percent_proficient)
    ).to_numpy()
    y = rows.percent_proficient[is_train]
    assert (
        result.leaf.nunique() <= 16
        and (result.leaf.groupby(list(x.T)).nunique() == 1).all()
    )
    assert_close(result.prediction, result.leaf.map(y.groupby(result.leaf).mean()))
    assert {
        rule["leaf"] for rule in json.loads((tmp_path / "tree_rules.json").read_text())
    } == set(result.leaf)
    if len(y) >= 2000:
        exact = brute_force.exact_tree(x[is_train], y.to_numpy(), 4, categorical=(4, 5))
        assert np.sum((y - result.prediction[is_train]) ** 2) <= 1.08 * np.sum(
            (y - exact) ** 2
        )


@pytest.mark.quality
def test_boosting_curve_is_close_to_exact_split_boosting(data):
    _, x, y = scores(data, "train")
    _, _, y_val = scores(data, "public")
    result = data.run(ensembles.boosting_curve)
    assert (
        list(result.n_trees) == list(range(51))
        and result.train_mse.is_monotonic_decreasing
    )
    assert_close(
        result.loc[0, ["train_mse", "validation_mse"]],
        [np.mean(y**2), np.mean(y_val**2)],
    )
    assert_flags_argmin(result.is_best, result.validation_mse)
    for train_mse in result.train_mse[1:] if len(y) >= 2000 else ():
        y = y - 0.1 * brute_force.exact_tree(x, y, 3)
        assert_close(train_mse, np.mean(y**2), rtol=0.06)


@pytest.mark.quality
def test_ensembles_outperform_linear_model(data, tmp_path):
    not_null_filter = "subgroup_name is not null and assessment_name is not null"
    train, x, y = scores(data, "train public", where=not_null_filter)
    rows, x_test, y_test = scores(data, "private", where=not_null_filter)
    levels = [
        (name, level)
        for name in ("subgroup_name", "assessment_name")
        for level in sorted(set(train[name]))[1:]
    ]
    design, test_design = (
        np.column_stack([u, *(split[n] == level for n, level in levels)])
        for split, u in ((train, x), (rows, x_test))
    )
    result = align_to_rows(
        data.run(ensembles.model_comparison, output_dir=str(tmp_path)), rows
    )
    rmse = {
        name: np.sqrt(np.mean((result[name].to_numpy() - y_test) ** 2))
        for name in ("linear", "forest", "boosted")
    }
    assert_close(result.linear, add_intercept(test_design) @ least_squares(design, y))
    assert_close(
        list(json.loads((tmp_path / "test_rmse.json").read_text()).values()),
        list(rmse.values()),
    )
    assert len(y) < 3000 or max(rmse["forest"], rmse["boosted"]) < rmse["linear"]


def test_model_comparison_uses_expected_boosting_hyperparameters(small):
    with patch.object(ensembles, "fit_boosted", wraps=ensembles.fit_boosted) as fit_spy:
        result = small.run(ensembles.model_comparison)
    assert fit_spy.call_args.kwargs == {"trees": 60, "rate": 0.15, "depth": 4}
    assert np.isfinite(result.boosted).all()


@pytest.mark.quality
def test_resampled_variance_matches_sandwich_estimator(data):
    _, x, y = scores(data, "train")
    rows, x_val, y_val = scores(data, "public")
    result = align_to_rows(data.run(ensembles.bias_variance_resampled), rows)
    b = least_squares(x, y)
    influence = np.linalg.pinv(add_intercept(x)) * (y - add_intercept(x) @ b)
    variance = (
        add_intercept(x_val) @ (influence @ influence.T) * add_intercept(x_val)
    ).sum(axis=1)
    assert_close(result.bias_sq, (result.mean_prediction - y_val) ** 2)
    assert_close(result.mse, result.bias_sq + result.variance)
    if len(y) >= 1000:
        assert result.variance.between(variance / 2, 2 * variance).all()
        assert (
            np.abs(result.mean_prediction - add_intercept(x_val) @ b)
            <= np.sqrt(variance)
        ).all()


@pytest.mark.quality
def test_out_of_bag_error_is_close_to_ols_training_mse(data):
    rows, x, y = scores(data, "train")
    result = align_to_rows(data.run(ensembles.bagging_out_of_bag), rows)
    assert_close(result.oob_loss, (result.oob_prediction - y) ** 2)
    assert 17.5 <= result.n_out.mean() <= 19.3
    assert (
        len(y) < 2000
        or 0.99
        <= result.oob_loss.mean()
        / np.mean((add_intercept(x) @ least_squares(x, y) - y) ** 2)
        <= 1.1
    )
