import json

import numpy as np
import pandas as pd
import pytest

from statloom.plans.competition import baselines, blending, scoring, sql, uploads
from tests import brute_force
from tests.support import assert_close, assert_same_rows


def read_header(csv_dir):
    (header,) = {part.read_text().splitlines()[0] for part in csv_dir.glob("*.csv")}
    return header


def test_county_submission_writes_header_and_reports_unmatched_schools(
    awkward, tmp_path
):
    submission = awkward.run(baselines.county_mean_submission, output_dir=str(tmp_path))
    n_test_rows = len(awkward.query("from school_scores where split != 'train'"))
    assert read_header(tmp_path / "submission") == "ASSESSMENT_ID,PERCENT_PROFICIENT"
    assert (
        json.loads((tmp_path / "coverage.json").read_text())["shortfall"]
        == n_test_rows - len(submission)
        > 0
    )


def test_public_leaderboard_excludes_private_scores(small, tmp_path):
    small.run(uploads.leaderboard_grades, output_dir=str(tmp_path))
    assert read_header(tmp_path / "public_leaderboard") == "team_id,public_mse"
    assert (
        read_header(tmp_path / "final_ranking")
        == "team_id,public_mse,private_mse,baseline_mse,grade,place"
    )


def test_strict_parity_raises_only_for_mismatched_pair(small):
    pairs = {
        row.agree: (row.submission_a, row.submission_b)
        for row in small.query(sql.SUBMISSION_PARITY).itertuples()
    }
    assert list(small.run(uploads.submission_parity, must_agree=pairs[True]).agree) == [
        True
    ]
    with pytest.raises(ValueError, match="do not agree"):
        small.run(uploads.submission_parity, must_agree=pairs[False])


def test_platt_scaling_matches_per_submission_logistic_fits(spark, data):
    predictions = data.query(
        """select submission_id, split, prediction as x, percent_proficient >= 50 as y
           from submission_lines join school_scores using (assessment_id)
           where split in ('public', 'private') and isfinite(prediction) and isfinite(percent_proficient)"""
    )
    expected = []
    for submission_id, rows in predictions.groupby("submission_id"):
        train = rows[rows.split == "public"]
        test = rows[rows.split == "private"]
        fit = [None] * 3
        if (
            train.x[train.y].min() < train.x[~train.y].max()
            and train.x[train.y].max() > train.x[~train.y].min()
        ):
            coef = brute_force.logistic(train[["x"]].to_numpy(), train.y.to_numpy())
            fit = [*coef, brute_force.log_loss(test.y, coef[0] + coef[1] * test.x)]
        expected.append((submission_id, len(train), *fit))
    assert_same_rows(scoring.platt_scaling(spark, data.path), expected)


def read_stacking_data(data):
    """Return the selected submission IDs, then (predictions, targets, subgroups) for the public and private splits."""
    predictions = data.query(
        """select assessment_id, submission_id, max(if(isfinite(prediction), prediction, null)) as value
           from submission_lines where submission_id in (select submission_id from submission_lines where selected)
           and assessment_id is not null group by all"""
    ).pivot(index="assessment_id", columns="submission_id", values="value")
    labels = data.query(
        "from school_scores where isfinite(percent_proficient)"
    ).set_index("assessment_id")
    rows = labels.join(predictions.dropna(), how="inner")
    splits = (rows[rows.split == split] for split in ("public", "private"))
    return (
        list(predictions),
        *(
            (
                df[predictions.columns].to_numpy(),
                df.percent_proficient.to_numpy(),
                df.subgroup_name,
            )
            for df in splits
        ),
    )


def test_stacking_weights_satisfy_optimality_conditions(data):
    submission_ids, (x, y, _), (x_test, y_test, _) = read_stacking_data(data)
    result = data.run(blending.stacking_weights)
    for variant in ("free", "non_negative", "convex"):
        fit = result[result.variant == variant]
        weights = fit.weight.to_numpy()
        neg_gradient = (y - x @ weights) @ x / len(y)
        neg_gradient -= neg_gradient[weights != 0].mean() if variant == "convex" else 0
        assert (
            list(fit.submission_id) == submission_ids and (neg_gradient <= 1e-7).all()
        )
        assert_close(neg_gradient[weights != 0], 0, atol=1e-7)
        assert variant == "free" or (weights >= 0).all()
        assert variant != "convex" or weights.sum() == pytest.approx(1)
        assert_close(fit.public_mse, np.mean((x @ weights - y) ** 2))
        assert_close(fit.private_mse, np.mean((x_test @ weights - y_test) ** 2))


def test_fair_stacking_satisfies_optimality_conditions(data):
    _, (x, y, groups), (x_test, y_test, test_groups) = read_stacking_data(data)
    result = data.run(blending.fair_stacking)
    bias = (
        x[groups == "Low Income"].mean(axis=0)
        - x[groups == "Not Low Income"].mean(axis=0)
    ) / 100
    assert sorted(set(result.penalty)) == [0, 0.01, 0.1, 1]
    for penalty, fit in result.groupby("penalty"):
        weights = fit.weight.to_numpy()
        intercept = fit.intercept.iloc[0]
        residual = (y >= 50) - brute_force.sigmoid(intercept + x @ weights / 100)
        neg_gradient = residual @ x / 100 / len(y) - 0.002 * weights
        gap = weights @ bias
        subgradient = (
            penalty * np.sign(gap)
            if abs(gap) > 1e-9
            else np.clip(neg_gradient @ bias / (bias @ bias), -penalty, penalty)
        )
        assert_close(fit.bias, bias)
        assert_close(np.r_[residual.mean(), neg_gradient], np.r_[0, subgradient * bias])
        y_pred = pd.Series(intercept + x_test @ weights / 100 > 0, test_groups)
        assert_close(fit.accuracy, np.mean(y_pred == (y_test >= 50)))
        assert_close(
            fit.parity_gap,
            abs(y_pred["Low Income"].mean() - y_pred["Not Low Income"].mean()),
        )
