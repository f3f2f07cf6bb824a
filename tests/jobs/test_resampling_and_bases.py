"""Test the district type, kNN resampling, orthogonal feature and percent-error descent jobs against NumPy."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from statloom.models import knn
from statloom.plans import housing
from statloom.plans import schools as jobs
from statloom.plans.schools.district_types import FEATURES, STAFF_COUNTS
from tests.brute_force import squared_distances
from tests.jobs.inputs import align_to_rows, homes, read_schools, scores
from tests.support import assert_close, assert_same_rows, make_dataframe


def holdout_mask(rows):
    return np.array(
        [hashlib.md5(school.encode()).hexdigest()[0] in "0123" for school in rows.index]
    )


def test_kernel_knn_classifier(data):
    rows = read_schools(data, FEATURES)
    x = rows[list(FEATURES)].to_numpy()
    is_train = rows.district_type.notna().to_numpy() & ~holdout_mask(rows)
    z = (x - x[is_train].mean(axis=0)) / x[is_train].std(axis=0, ddof=1)
    kernel = (z @ z.T + 1) ** 2
    distances = (np.diag(kernel)[:, None] - 2 * kernel + np.diag(kernel))[~is_train][
        :, is_train
    ]
    nearest = np.argsort(distances.round(10), axis=1, kind="stable")[:, :3]
    vote_counts = map(Counter, rows.district_type.to_numpy()[is_train][nearest])
    result = align_to_rows(data.run(jobs.kernel_knn_classifier), rows[~is_train])
    assert list(zip(-result.votes, result.predicted)) == [
        min((-n, label) for label, n in counts.items()) for counts in vote_counts
    ]
    assert_close(result.kernel_distance, np.sort(distances)[:, 2])


def gini_tree(x, one_hot, x_test, depth):
    """Fit a Gini tree with exact splits and predict ``x_test``; ``one_hot`` has one column per class."""
    best = (one_hot.sum(axis=0) ** 2).sum() / len(x) + 1e-9, None, None
    for feature in range(x.shape[1] if depth and len(x) > 1 else 0):
        order = np.argsort(x[:, feature])
        values = x[order, feature]
        left = np.cumsum(one_hot[order], axis=0)[:-1]
        n = np.arange(1, len(x))
        purity = (left**2).sum(axis=1) / n + ((one_hot.sum(axis=0) - left) ** 2).sum(
            axis=1
        ) / n[::-1]
        index = (purity := purity * (values[1:] > values[:-1])).argmax()
        best = max(
            best,
            (purity[index], feature, values[index : index + 2].mean()),
            key=lambda split: split[0],
        )
    predicted = np.full(len(x_test), one_hot.sum(axis=0).argmax())
    for compare in (np.less_equal, np.greater) if best[1] is not None else ():
        train_mask, test_mask = (
            compare(rows[:, best[1]], best[2]) for rows in (x, x_test)
        )
        predicted[test_mask] = gini_tree(
            x[train_mask], one_hot[train_mask], x_test[test_mask], depth - 1
        )
    return predicted


@pytest.mark.quality
def test_out_of_bag_vote(data):
    rows = read_schools(data, FEATURES, "district_type is not null")
    result = align_to_rows(data.run(jobs.out_of_bag_vote), rows)
    assert (result.oob_votes <= result.n_out).all() and (
        result.oob_votes <= result.bagged_votes
    ).all()
    assert_close(result.oob_error, (result.oob_predicted != rows.district_type).mean())
    if len(rows) >= 500:
        x = rows[list(FEATURES)].to_numpy()
        labels = np.unique(rows.district_type, return_inverse=True)[1]
        one_hot = np.eye(labels.max() + 1)[labels]
        votes = np.zeros_like(one_hot)
        for in_bag in np.random.default_rng(0).integers(len(x), size=(100, len(x))):
            out_of_bag = np.setdiff1d(np.arange(len(x)), in_bag)
            votes[
                out_of_bag, gini_tree(x[in_bag], one_hot[in_bag], x[out_of_bag], 6)
            ] += 1
        assert (
            71 <= result.n_out.mean() <= 76
            and (result.bagged != rows.district_type).mean() < result.oob_error.max()
        )
        assert_close(
            result.oob_error, (votes.argmax(axis=1) != labels).mean(), atol=0.03
        )


def test_knn_bias_variance_matches_bootstrap_refits(data):
    rows = read_schools(data, ["map_x", "map_y", "percent_free_lunch"])
    is_test = holdout_mask(rows)
    points = rows[["map_x", "map_y"]].to_numpy()
    distances = squared_distances(points[is_test], points[~is_test])
    y = rows.percent_free_lunch.to_numpy()
    samples = np.sort(
        np.random.default_rng(0).integers(
            distances.shape[1], size=(3000, distances.shape[1])
        )
    )
    nearest = np.array(
        [
            y[~is_test][sample[np.argsort(distances[:, sample], kind="stable")[:, :10]]]
            for sample in samples
        ]
    )
    result = data.run(jobs.knn_bias_variance)
    within_tolerance = []
    for k in (1, 5, 10):
        actual = align_to_rows(result[result.n_neighbors == k], rows[is_test])
        predictions = nearest[:, :, :k].mean(axis=2)
        mean = predictions.mean(axis=0)
        variance = predictions.var(axis=0)
        within_tolerance += [
            (abs(actual.mean_prediction - mean) <= variance**0.5 / 4)
            & actual.variance.between(variance / 2, 2 * variance)
        ]
        assert_close(
            actual.mse, (actual.mean_prediction - y[is_test]) ** 2 + actual.variance
        )
    assert np.mean(within_tolerance) >= 0.95


def test_short_neighbor_lists_are_extended_to_cover_all_resamples(spark):
    rng = np.random.default_rng(0)
    df = make_dataframe(
        spark, 1, id=np.arange(30), x=rng.random((30, 2)), y=rng.random(30)
    )
    test_df = df.where("id < 5")
    train_df = df.where("id >= 5")
    assert_same_rows(
        *(
            knn.knn_bias_variance(
                test_df, train_df, "id", "y", "x", [1, 10], 50, 1, n_candidates
            )
            for n_candidates in (13, 25)
        )
    )


def test_school_record_likelihoods(data):
    valid_counts_filter = " and ".join(
        f"{name} >= 0 and {name} = floor({name})" for name in STAFF_COUNTS
    )
    rows = read_schools(
        data,
        ["attendance_rate", *STAFF_COUNTS],
        f"district_type is not null and n_pupils > 0 and {valid_counts_filter}",
    )
    result = align_to_rows(data.run(jobs.school_record_likelihoods), rows)
    for _, group in rows.groupby("district_type"):
        counts = group[list(STAFF_COUNTS)].to_numpy()
        rate = group.attendance_rate
        variance = rate.var(ddof=0) if rate.nunique() > 1 else math.nan
        normal = (
            -((rate - rate.mean()) ** 2 / variance + np.log(2 * np.pi * variance)) / 2
        )
        staff = counts.sum(axis=1)
        log_factorial = np.vectorize(lambda n: math.lgamma(n + 1))
        expected = group.n_pupils * staff.sum() / group.n_pupils.sum()
        poisson = staff * np.log(expected + 1e-300) - expected - log_factorial(staff)
        proportions = counts.sum(axis=0) / max(staff.sum(), 1) + 1e-300
        multinomial = (
            log_factorial(staff)
            - log_factorial(counts).sum(axis=1)
            + counts @ np.log(proportions)
        )
        assert_close(
            result.loc[group.index].iloc[:, 1:].T,
            [normal, poisson, multinomial, normal + poisson + multinomial],
        )


def test_orthogonal_polynomial_features(data):
    train, x, y = scores(data, "train", ["percent_free_lunch"])
    query = "from school_scores join school_covariates using (school) where isfinite(percent_free_lunch)"
    rows = data.query(query).set_index("assessment_id")
    result = data.run(jobs.orthogonal_polynomial_features)
    basis, r_factor = np.linalg.qr(np.vander((x[:, 0] - 50) / 50, 6, increasing=True))
    for degree in range(1, 6):
        actual = align_to_rows(result[result.degree == degree], rows)
        assert_close(
            actual.basis_value[train.index],
            basis[:, degree] * np.sign(r_factor[degree, degree]),
        )
        assert_close(
            actual.prediction,
            np.polynomial.Polynomial.fit(x[:, 0], y, degree)(rows.percent_free_lunch),
        )


def test_principal_component_regression(data):
    features = (
        data.query("select * exclude (map_x, map_y) from school_covariates")
        .select_dtypes("number")
        .columns
    )
    splits = [scores(data, split, ()) for split in ("train", "public", "private")]
    raw = [rows[features].replace([np.inf, -np.inf], np.nan) for rows, _, _ in splits]
    z = [
        ((x - raw[0].mean()) / raw[0].std().replace(0, np.nan)).fillna(0).to_numpy()
        for x in raw
    ]
    _, singular, components = np.linalg.svd(z[0], full_matrices=False)
    result = data.run(jobs.principal_component_regression).sort_values("n_components")
    assert len(features) == 47 and len(result) == 1 + sum(singular > 1e-3 * singular[0])
    for row in result.itertuples():
        designs = [
            np.column_stack([np.ones(len(x)), x @ components[: row.n_components].T])
            for x in z
        ]
        coefficients = np.linalg.lstsq(designs[0], splits[0][2])[0]
        train_mse, public_mse, private_mse = (
            np.mean((x @ coefficients - y) ** 2)
            for x, (_, _, y) in zip(designs, splits)
        )
        variance_ratio = sum(singular[: row.n_components] ** 2) / sum(singular**2)
        is_best = row.validation_mse == result.validation_mse.min()
        assert_close(
            row[2:],
            [
                variance_ratio,
                train_mse,
                public_mse,
                is_best,
                private_mse if is_best else np.nan,
            ],
        )


@pytest.mark.filterwarnings("ignore:Gradient descent did not converge")
def test_percent_error_descent_matches_sequential_updates(data):
    rows = homes(data, ["bld_ar", "assessed_val"], "abs(assessed_val / 100000) > 1e-6")
    result = data.run(housing.percent_error_descent, max_updates=30_000).set_index("yr")
    rows_by_year = {
        year: group for year, group in rows.groupby("yr") if group.bld_ar.nunique() >= 3
    }
    assert sorted(result.index) == sorted(rows_by_year) and result.converged.any()
    for year, group in rows_by_year.items():
        x = np.vander(group.bld_ar / 1000, 3, increasing=True) / (
            group.assessed_val.to_numpy()[:, None] / 100_000
        )
        gram = x.T @ x
        target = x.sum(axis=0)
        b = np.zeros(3)
        step = 1 / (1.03 * np.linalg.eigvalsh(gram)[-1])
        for n_updates in range(1, 30_001):
            b += (delta := step * (target - gram @ b))
            if converged := abs(delta).sum() < 1e-6:
                break
        max_coef_error = abs(b - np.linalg.lstsq(x, np.ones(len(x)))[0]).max()
        assert_close(
            result.loc[year],
            [
                len(x),
                step,
                n_updates,
                converged,
                *b,
                np.mean((1 - x @ b) ** 2),
                max_coef_error,
            ],
        )
