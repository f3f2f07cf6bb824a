import math

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql.functions import col, expr, lit

from statloom.evaluation import classification, clusters, regression, tuning
from statloom.features.bases import orthogonalize, polynomial_terms
from statloom.features.design import Design, fit_design
from statloom.features.words import word_counts
from statloom.models import (
    bayes,
    calibration,
    descent,
    ensembles,
    glm,
    kernel,
    linear,
    penalized,
    trees,
)
from statloom.models.additive import fit_additive
from statloom.models.forests import fit_mllib
from statloom.models.knn import KnnModel
from statloom.numerics import losses
from statloom.numerics.moments import moments, moments_by_group_to_dict
from statloom.numerics.quadratic import ConvergenceWarning
from tests import brute_force
from tests.support import (
    assert_close,
    assert_same_rows,
    collect_as_pandas,
    make_dataframe,
    table,
)


@pytest.fixture(scope="module")
def sample(spark):
    """Return a DataFrame and matching ``x``, ``y`` arrays, with ``y`` linear in the first two of three features."""
    rng = np.random.default_rng(0)
    x = rng.normal(size=(400, 3))
    y = 1 + x @ [2.0, -1.0, 0.0] + rng.normal(size=400)
    return (
        make_dataframe(
            spark, id=np.arange(400), x=x, y=y, **dict(zip("abc", x.T))
        ).cache(),
        x,
        y,
    )


def collect_predictions(model, df):
    return (
        collect_as_pandas(model.transform(df)).sort_values("id").prediction.to_numpy()
    )


def test_collinear_features_give_minimum_norm_slopes_and_nan_standard_errors(sample):
    df, x, y = sample
    fit = linear.fit_least_squares(df, "y", ["a", col("a") * 1000, lit(0.1)])
    slope = brute_force.least_squares(x[:, :1], y)[1]
    assert_close(fit.model.slopes, slope * np.array([1, 1000, 0]) / (1 + 1000**2))
    assert np.isnan(fit.standard_errors()).all()
    assert_close(collect_as_pandas(fit.diagnostics(df, "y")).leverage.sum(), 2)


def test_least_squares_on_an_array_column_without_intercept(sample):
    df, x, y = sample
    fit = linear.fit_least_squares(df, "y", "x", intercept=False)
    assert_close(collect_predictions(fit, df), x @ np.linalg.lstsq(x, y)[0])
    assert_close(collect_as_pandas(fit.diagnostics(df, "y")).leverage.sum(), 3)


def test_percent_error_fit_handles_near_zero_responses_and_skips_underdetermined_groups(
    spark,
):
    x = np.arange(1.0, 41)
    y = 1e5 * (x - 3) * (x - 30) + 1e-3
    fits = linear.fit_percent_error_models(
        make_dataframe(spark, x=x, y=y, late=x > 38),
        "y",
        polynomial_terms(["x"], 2),
        "late",
    )
    ((is_late, (model, error)),) = fits.items()
    assert not is_late
    assert_close(
        [model.intercept, *model.slopes, error], [9e6, -3.3e6, 1e5, 0], rtol=1e-5
    )


def test_lasso_selects_only_informative_features(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(400, 1_000))
    stats = moments(
        make_dataframe(spark, x=x, y=3 * x[:, :5].sum(axis=1) + rng.normal(0, 2, 400)),
        linear.with_response("x", "y"),
    )
    slopes = penalized.elastic_net(
        "x", stats, 2 * math.sqrt(5 * math.log(1_000) / 400)
    ).slopes
    assert (
        list(np.flatnonzero(slopes)) == [0, 1, 2, 3, 4]
        and ((2 < slopes[:5]) & (slopes[:5] < 3)).all()
    )


@pytest.mark.parametrize(
    ("outcome", "features", "identified"),
    [
        pytest.param("a > 0", ["a", "b"], [False, True, True], id="separated"),
        pytest.param(
            "a > 1 or y > 1",
            ["double(a > 1)", "b"],
            [False, True, True],
            id="partly separated",
        ),
        pytest.param("y > 1", ["a", "-a"], [False, True, False], id="dependent"),
        pytest.param("true", ["a"], [False, False, False], id="one class"),
    ],
)
def test_logistic_fits_report_non_identifiability(
    sample, outcome, features, identified
):
    specs = {
        "plain": glm.GlmSpec(),
        "ridge": glm.GlmSpec(l2=1.0),
        "lasso": glm.GlmSpec(l1=1.0),
    }
    fits = glm.fit_glms(
        sample[0].coalesce(1), expr(outcome), list(map(expr, features)), specs
    )
    assert [fit.identified for fit in fits.values()] == identified
    assert np.isnan(fits["plain"].if_identified().model.slopes).all()


def test_svm_maximizes_margin_on_separable_classes(spark):
    df = make_dataframe(
        spark,
        1,
        x=[-9.0, -2.0, 6.0, 7.0, 30.0],
        positive=[False, False, True, True, True],
    )
    assert_close(
        list(glm.fit_svm(df, "positive", ["x"], l2=0.5).model.coefficients.values()),
        [-0.5, 0.25],
        atol=1e-3,
    )


def test_median_regression_ignores_an_outlier(spark):
    df = make_dataframe(
        spark,
        1,
        x=np.arange(9.0),
        y=np.where(np.arange(9) == 4, 100, 1 + 2 * np.arange(9.0)),
    )
    fit = glm.fit_robust(df, "y", ["x"], {"median": losses.two_sided()})["median"]
    assert_close(
        [fit.model.intercept, *fit.model.slopes, fit.loss], [1, 2, 91], atol=0.02
    )


def test_full_batch_gradient_descent_matches_moment_based_descent(sample):
    schedule = descent.DescentSchedule(step=0.3, decay=0.01, max_updates=4)
    with pytest.warns(ConvergenceWarning):
        full_batch_steps = descent.full_batch_gradient_descent(
            sample[0], "y", "x", losses.squared, schedule
        )
        moment_steps = descent.gradient_descent_from_moments(
            "x", moments(sample[0], list("abcy")), schedule
        )
    assert len(full_batch_steps) == 5
    assert_close(
        [step.loss for step in full_batch_steps], [step.loss for step in moment_steps]
    )


@pytest.mark.parametrize(
    "chosen",
    [kernel.rbf_kernel(0.5), kernel.polynomial_kernel(3)],
    ids=["radial", "polynomial"],
)
def test_kernel_ridge_is_exact_when_landmarks_span_training_data(sample, chosen):
    df, x, y = sample
    model = kernel.fit_kernel_ridge(
        df.where("id < 80"), "y", "x", chosen, penalty=0.5, seed=1
    )
    expected = chosen.between(x, x[:80]) @ np.linalg.solve(
        chosen.between(x[:80], x[:80]) + 0.5 * np.eye(80), y[:80]
    )
    assert_close(collect_predictions(model, df), expected, atol=1e-5)


def test_landmarks_are_stable_under_floating_point_noise(sample):
    baseline, perturbed = (
        kernel.fit_kernel_features(
            sample[0],
            [col(name) + noise for name in "abc"],
            kernel.rbf_kernel(0.5),
            seed=1,
        )
        for noise in (0.0, 1e-15)
    )
    assert_close(perturbed.landmarks, baseline.landmarks)


def test_additive_effects_are_centered_and_recover_nonlinear_term(sample):
    df, x, _ = sample
    model = fit_additive(df, {"gaussian": expr("y + 3 * sin(2 * c)")}, list("abc"))[
        "gaussian"
    ]
    effects = (
        collect_as_pandas(model.transform(df)).sort_values("id").filter(like="_effect")
    )
    assert_close(effects.mean(), 0)
    assert (
        np.std(effects.c_effect - 3 * np.sin(2 * x[:, 2])) < 0.3
        and np.std(effects.a_effect - 2 * x[:, 0]) < 0.2
    )


def test_orthogonal_polynomials_are_orthonormal(sample):
    terms = collect_as_pandas(
        sample[0].select(*orthogonalize(sample[0], polynomial_terms(["a", "b"], 2)))
    ).to_numpy()
    assert_close(terms.T @ terms, np.eye(5))
    assert_close(terms.sum(axis=0), 0)


def test_saved_design_encodes_new_rows_with_training_levels(spark, tmp_path):
    train_df = table(
        spark,
        "id int, x double, kind string",
        (1, 1.0, "b"),
        (2, 3.0, "a"),
        (3, 2.0, None),
    )
    fit_design(train_df, ["x"], ["kind"]).save(str(tmp_path / "design"))
    design = Design.load(spark, str(tmp_path / "design"))
    test_df = table(spark, train_df.schema, (4, 4.0, "b"), (5, None, "z"))
    assert_same_rows(test_df.select(*design.columns.values()), [(2.0, 1.0), (0.0, 0.0)])
    assert_same_rows(
        design.long(test_df, "id").where("id = 4"),
        [(4, "intercept", 1.0), (4, "x", 2.0), (4, "kind=b", 1.0)],
    )


def test_boosting_is_independent_of_residual_update_interval(sample, monkeypatch):
    df = sample[0].selectExpr(
        "id",
        "y",
        "if(a > 1, null, a) as a",
        "if(b > 1, null, string(floor(b))) as kind",
    )
    default_model = trees.fit_boosted(df, "y", ["a"], ["kind"], trees=3, depth=2)
    monkeypatch.setattr(trees, "TREES_PER_UPDATE", 1)
    eager_update_model = trees.fit_boosted(df, "y", ["a"], ["kind"], trees=3, depth=2)
    assert_close(
        collect_predictions(eager_update_model, df),
        collect_predictions(default_model, df),
    )
    assert (
        eager_update_model.rules()[-1][1].startswith("(a > ")
        and "or missing" in eager_update_model.rules()[-1][1]
    )


def test_boosting_collect_size_is_independent_of_row_count(spark, monkeypatch):
    collected = []
    to_arrow = type(spark.range(0)).toArrow

    def to_arrow_spy(df):
        collected.append(to_arrow(df))
        return collected[-1]

    monkeypatch.setattr(type(spark.range(0)), "toArrow", to_arrow_spy)
    for num_rows in (2_000, 100_000):
        df = spark.range(0, num_rows, 1, 8).selectExpr(
            "sin(id) as a", "cos(3 * id) as b", "sin(id) + id % 2 as y"
        )
        trees.fit_boosted(df, "y", ["a", "b"], trees=2, depth=2)
    assert len(collected) == 8 and [result.nbytes for result in collected[:4]] == [
        result.nbytes for result in collected[4:]
    ]


def test_generic_bagging_matches_single_pass_bagging(sample):
    df = sample[0]
    predictions = ensembles.bootstrap_predictions(
        lambda train_df: linear.fit_least_squares(train_df, "y", "x"),
        df,
        df,
        "id",
        4,
        seed=1,
    )
    generic_df = ensembles.bias_variance(predictions, "id", "y")
    single_pass_df = ensembles.fit_bagged_least_squares(
        df, "y", list("abc"), "id", 4, seed=1
    ).bias_variance(df, "y")
    assert_same_rows(generic_df, single_pass_df.select(generic_df.columns))


def test_one_nearest_neighbor_reproduces_training_labels(sample):
    df, _, y = sample
    model = KnnModel(
        df.withColumn("high", col("y") > 1), "id", "high", "x", k=1, vote=True
    )
    assert list(collect_predictions(model, df)) == list(y > 1)


def test_knn_with_polynomial_kernel(sample):
    (df, x, y), poly_kernel = sample, kernel.polynomial_kernel(2)
    features = kernel.fit_kernel_features(df, ["a", "b"], poly_kernel, seed=1).column(
        ["a", "b"]
    )
    neighbor_ids = np.argsort(
        poly_kernel.own(x[:, :2]) - 2 * poly_kernel.between(x[:, :2], x[:, :2]), axis=1
    )[:, :5]
    assert_close(
        collect_predictions(KnnModel(df, "id", "y", features, k=5), df),
        y[neighbor_ids].mean(axis=1),
    )


def test_best_split_matches_worked_example(spark):
    df = make_dataframe(
        spark, x=[1, 1.1, 1.2, 1.3, 100, 105], y=[1, 0.9, 1.1, 1.4, 500, 550]
    )
    assert_same_rows(
        trees.find_best_splits(df, "y", ["x"]),
        [("x", 50.65, 4, 2, 1.1, 525.0, 1250.14)],
    )


def test_mllib_models_preserve_labels_and_are_independent_of_partitioning(sample):
    df, _, y = sample
    labeled_df = df.withColumn("label", expr("if(y > 1, 'high', 'low')"))
    estimator = GBTClassifier(maxIter=3, maxDepth=3, subsamplingRate=0.7, seed=1)
    first_model, second_model = (
        fit_mllib(labeled_df.repartition(n), "label", "x", estimator, "id")
        for n in (1, 5)
    )
    assert_same_rows(first_model.transform(df), second_model.transform(df))
    assert (
        np.mean((collect_predictions(first_model, df) == "high") == (y > 1)) > 0.8
        and first_model.importances.argmax() == 0
    )


def test_gaussian_posterior_matches_worked_example(spark):
    stddev = math.sqrt(10)
    train_df = make_dataframe(
        spark,
        x=[55 - stddev, 55 + stddev, 65 - stddev, 65 + stddev],
        label=list("aabb"),
    )
    model = bayes.build_gaussian_classifier(
        ["x"],
        moments_by_group_to_dict(train_df, ["x"], "label"),
        "naive",
        priors={"a": 0.6, "b": 0.4},
    )
    result = model.transform(make_dataframe(spark, x=[62.0])).first()
    assert result.prediction == "b" and 1 - result.posterior == pytest.approx(
        0.168747, rel=1e-5
    )


def test_poisson_posterior_matches_worked_example(spark):
    train_df = make_dataframe(
        spark, label=["ill", "well"], **{day: [6, 3] for day in "vwxyz"}
    )
    model = bayes.fit_poisson_classifier(
        train_df, "label", list("vwxyz"), priors={"ill": 0.05, "well": 0.95}
    )
    result = model.transform(
        table(spark, "v int, w int, x int, y int, z int", (5, 4, 10, 1, 7))
    ).first()
    assert result.prediction == "ill"
    assert_close(
        [result.posterior, math.exp(result.log_likelihood)],
        [0.683637, 1.81829e-6],
        rtol=1e-5,
        atol=0,
    )


def test_prediction_is_null_when_all_classes_have_zero_likelihood(spark):
    model = bayes.fit_poisson_classifier(
        make_dataframe(spark, label=[7], x=[0]), "label", ["x"]
    )
    assert_same_rows(
        model.transform(make_dataframe(spark, x=[0, 1])),
        [(0, 7, 1.0, 0.0), (1, None, None, None)],
    )


def test_multinomial_posterior_matches_worked_example(spark):
    term_frequencies = [
        (20, 10, 80, 20, 20, 40, 10),
        (80, 100, 100, 100, 5, 12, 3),
        (2, 2, 2, 2, 1, 0, 0),
    ]
    texts = [
        "unlisted " + "".join(f"{word} " * n for word, n in zip("abcdefg", counts))
        for counts in term_frequencies
    ]
    documents_df = make_dataframe(
        spark, id=[1, 2, 3], text=texts, label=["valid", "spam", None]
    )
    counts_df = word_counts(
        documents_df,
        "id",
        "text",
        vocabulary=make_dataframe(spark, word=list("abcdefg")),
    )
    priors = {"valid": 0.1, "spam": 0.9}
    model = bayes.fit_multinomial_classifier(
        counts_df, documents_df, "id", "label", list(priors), priors=priors
    )
    result = model.score(documents_df, counts_df, "id").where("id = 3").first()
    assert (result.n_words, result.prediction) == (9, "spam")
    assert brute_force.sigmoid(np.diff(result.log_scores)) == pytest.approx(
        0.996372, rel=1e-6
    )


def test_classification_and_fairness_metrics_match_worked_example(spark):
    counts = [50, 20, 10, 1000, 25, 15, 5, 100]
    df = make_dataframe(
        spark,
        group=np.repeat(list("aaaabbbb"), counts),
        positive=np.repeat([True, False, True, False] * 2, counts),
        flagged=np.repeat([True, True, False, False] * 2, counts),
    )
    gaps = classification.fairness_metrics(df, "positive", "flagged", "group").first()
    assert_close([gaps.parity_gap, gaps.opportunity_gap], [0.211047, 0], rtol=1e-5)
    metrics = classification.classification_metrics(df, "positive", "flagged").first()
    assert_close([metrics.tpr, metrics.ppv, metrics.f1], [5 / 6, 75 / 110, 0.75])
    assert calibration.break_even_threshold(10, 2) == 5 / 6


def test_platt_scaling_converges_on_nearly_separated_scores(spark):
    score = np.r_[np.arange(200.0), 1e4]
    positive = (score >= 100) ^ np.isin(score, (99, 100))
    result = calibration.platt_scale(
        make_dataframe(spark, score=score, positive=positive), "positive", "score"
    )
    assert_same_rows(
        result, [(201, *brute_force.logistic(score[:200, None], positive[:200]))]
    )


def test_adjusted_rand_index_and_within_cluster_sum_of_squares(spark):
    df = make_dataframe(
        spark,
        a=[0, 0, 1, 2],
        b=list("xxyy"),
        one=[1] * 4,
        x=[[0.0], [2.0], [5.0], [9.0]],
    )
    assert_same_rows(clusters.adjusted_rand(df, "a", "b"), [(4, 4 / 7)])
    assert_same_rows(
        clusters.adjusted_rand(df.withColumn("same", col("one")), "one", "same"),
        [(4, None)],
    )
    assert_same_rows(
        clusters.within_cluster_sum_of_squares(df, "x", "b"),
        [("x", 2, 2.0), ("y", 2, 8.0)],
    )


def test_prediction_tables_are_compared_by_key(spark):
    left_df = table(spark, "k int, p double", (1, 1.0), (2, 2.0))
    right_df = table(spark, "k int, p double", (2, 2.5), (2, 1.0), (3, 0.0))
    assert_same_rows(
        regression.compare_predictions(left_df, left_df, "k", "p"),
        [(2, 2, 0, 0.0, True)],
    )
    assert_same_rows(
        regression.compare_predictions(left_df, right_df, "k", "p"),
        [(2, 3, 2, 1.0, False)],
    )
    scores_df = make_dataframe(spark, own=[10, 25]).select(
        regression.relative_score(col("own"), lit(25), lit(5))
    )
    assert_same_rows(scores_df, [(0.75,), (None,)])


def test_generic_cross_validation_matches_single_pass_cross_validation(sample):
    df = sample[0]
    fold = col("id") % 3
    penalties = [1000.0, 1.0]

    def fit_from_moments(stats, penalty):
        return penalized.ridge(list("abc"), stats, penalty)

    def fit_from_dataframe(train_df, penalty):
        return fit_from_moments(moments(train_df, list("abcy")), penalty)

    generic_trials, best_model = tuning.cross_validate(
        fit_from_dataframe, penalties, df, fold, 3, regression.mean_squared_error("y")
    )
    single_pass_trials = tuning.cross_validate_moments(
        fit_from_moments, penalties, df, "y", list("abc"), fold
    )
    assert_close(
        [trial[2:] for trial in generic_trials],
        [trial[2:] for trial in single_pass_trials],
    )
    assert_close(
        best_model.slopes, tuning.select_best_trial(single_pass_trials).model.slopes
    )
