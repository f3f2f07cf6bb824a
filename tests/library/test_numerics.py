import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from statloom.numerics import blocks, losses, quadratic
from statloom.numerics.arrow import packed
from statloom.numerics.blocks import Blocks
from statloom.numerics.draws import sample_weighted_rows
from statloom.numerics.moments import moments, moments_by_group_to_dict
from statloom.numerics.selection import column_quantiles
from statloom.numerics.special import normal_tail
from tests.brute_force import assert_lasso_optimal
from tests.support import assert_close, make_dataframe, table

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=150
)


@st.composite
def least_squares_problems(draw):
    """Generate ``(X'X, X'y)`` for a regression that may be underdetermined or have a duplicate or constant column."""
    rng = np.random.default_rng(draw(st.integers(0, 10**6)))
    x = rng.normal(size=(draw(st.integers(2, 30)), draw(st.integers(2, 8))))
    x = x + draw(st.sampled_from([0, 5])) * x[:, :1]
    x[:, -1] = draw(st.sampled_from([1, 0])) * x[:, draw(st.sampled_from([-1, 0]))]
    return x.T @ x, x.T @ (x @ rng.normal(size=x.shape[1]) + rng.normal(size=len(x)))


@deterministic_settings
@given(least_squares_problems())
def test_pseudo_inverse_gives_minimum_norm_solution(problem):
    inverse, rank = quadratic.pseudo_inverse(problem[0])
    assert rank == np.linalg.matrix_rank(problem[0])
    assert_close(
        inverse @ problem[1], np.linalg.pinv(problem[0], 1e-12) @ problem[1], atol=1e-6
    )


@deterministic_settings
@given(least_squares_problems(), st.sampled_from([0.1, 3.0, 100.0]))
def test_lasso_is_optimal(problem, penalty):
    hessian, linear = problem
    coefs = quadratic.lasso(hessian, linear, np.full(len(linear), penalty))
    assert_lasso_optimal(linear - hessian @ coefs, coefs, penalty, 1e-6)


@deterministic_settings
@given(least_squares_problems(), st.sampled_from([0.1, 3.0, 100.0]))
def test_generalized_lasso_is_optimal(problem, penalty):
    hessian, linear = problem
    contrasts = penalty * np.diff(np.eye(len(linear)), axis=0)
    coefs = quadratic.solve_generalized_lasso(hessian, linear, contrasts)
    dual_vars = np.linalg.lstsq(contrasts.T, linear - hessian @ coefs)[0]
    assert_close(dual_vars @ contrasts, linear - hessian @ coefs, atol=1e-5)
    assert_lasso_optimal(dual_vars, np.round(np.diff(coefs), 5), 1.0, 1e-4)


@deterministic_settings
@given(least_squares_problems(), st.sampled_from([None, 1.0]))
def test_constrained_weights_are_optimal(problem, total):
    hessian, linear = problem
    weights = quadratic.solve_box_constrained(hessian, linear, 0.0, np.inf, total)
    neg_gradient = linear - hessian @ weights
    neg_gradient -= neg_gradient[weights > 0].mean() if total else 0
    assert (
        (weights >= 0).all()
        and (neg_gradient <= 1e-6).all()
        and (not total or weights.sum() == pytest.approx(1))
    )
    assert_close(neg_gradient[weights > 0], 0, atol=1e-6)


def test_normal_tail_is_accurate_for_extreme_values():
    z = np.linspace(-37, 9, 461)
    assert_close(
        normal_tail(z)[0],
        [math.log(math.erfc(-value / math.sqrt(2)) / 2) for value in z],
        1e-12,
        1e-15,
    )
    assert_close(normal_tail(np.array([-1e6]))[1], 1e6)


@pytest.mark.parametrize(
    "loss",
    [
        *(
            losses.squared,
            losses.logistic,
            losses.probit,
            losses.cauchit,
            losses.poisson,
            losses.gamma,
        ),
        *(
            losses.two_sided(0.9, 0.1, 0.5)(0.3),
            losses.hinge(0.3),
            losses.huber(1.0)(0.0),
        ),
    ],
)
def test_loss_derivatives_match_finite_differences(loss):
    score, step = np.linspace(-4.01, 4, 40), 1e-6
    y = np.arange(40) % 2 + (loss is losses.gamma) * 0.5
    backward, center, forward = (
        np.array(loss(y, score + shift)) for shift in (-step, 0, step)
    )
    assert_close((forward - backward)[:2] / (2 * step), center[1:], atol=1e-6)


@pytest.mark.parametrize("fan_in", [32, 2])
def test_moments_are_stable_with_large_offset_and_tree_aggregation(
    spark, monkeypatch, fan_in
):
    monkeypatch.setattr(blocks, "FAN_IN", fan_in)
    rng = np.random.default_rng(0)
    x = np.column_stack([rng.normal(size=(9, 2)) + 1e9, np.full(9, 0.1)])
    weights = rng.random(9)
    actual = moments(make_dataframe(spark, 12, x=x, w=weights), "x", "w")
    assert actual.n == 9 and not actual.scatter[2].any()
    assert_close(
        actual.scatter / actual.weight,
        np.cov((x - x[0]).T, aweights=weights, ddof=0),
        atol=1e-6,
    )


def test_moments_reject_nulls_and_too_many_groups(spark):
    with pytest.raises(Exception, match="equal lengths and no nulls"):
        moments(table(spark, "x double", (1.0,), (None,)), ["x"])
    with pytest.raises(Exception, match="more than 3 groups"):
        moments_by_group_to_dict(spark.range(8), ["id"], "id", max_classes=3)


def test_vector_packing_is_lossless(spark):
    x = np.array([[0, 255], [-1, 0.5], [0.1, 1e300], [-0.0, 255]])
    packed_df = make_dataframe(spark, 1, x=x).select(packed("x").alias("x"))
    assert sorted(len(row.x) for row in packed_df.distinct().collect()) == [3, 9, 17]
    assert Blocks(packed_df, x="x").fold(
        lambda block: set(map(tuple, block.x)), set.union
    ) == set(map(tuple, x))


def test_column_quantiles_are_exact_across_distributions(spark):
    rng = np.random.default_rng(0)
    probs = [0, 0.1, 0.5, 0.999, 1]
    columns = {
        "wild": rng.standard_cauchy(30_000) ** 9,
        "narrow": 1 + rng.random(30_000) * 1e-11,
        "tied": np.round(rng.normal(size=30_000)),
    }
    actual = column_quantiles(make_dataframe(spark, **columns), list(columns), probs)
    for name, values in columns.items():
        assert_close(
            actual[name],
            np.quantile(values, probs),
            rtol=1e-15 if name == "narrow" else 1e-9,
            atol=0,
        )


def test_sampling_respects_weights_and_is_independent_of_partitioning(spark):
    def sample_keys(num_partitions):
        key_blocks = Blocks(
            make_dataframe(spark, num_partitions, key=np.arange(3_000)), key="key"
        )
        return sample_weighted_rows(
            key_blocks, lambda block: [block.key % 3], 300, stream=1
        )[0].key

    assert list(sample_keys(1)) == list(sample_keys(5))
    assert_close(np.bincount(sample_keys(2) % 3), [0, 100, 200], rtol=0.25)
