"""Tests for competition submissions, daily standings and post-competition data disclosure."""

import hashlib
import json

import numpy as np
import pandas as pd
import pytest

from statloom.plans import competition, housing
from statloom.plans.competition.sql import SUBMISSION_VALIDATION
from statloom.plans.housing.disclosure import PSEUDONYMIZED_FIELDS, depseudonymize
from statloom.plans.housing.history import AREA_CODES
from tests.jobs.inputs import CORE, align_to_rows, homes
from tests.support import assert_same_rows, table


def test_daily_standings(spark, data):
    data.check(
        competition.daily_standings(spark, data.path),
        f"""with uploads as ({SUBMISSION_VALIDATION}), scored as (
                select submission_id, avg((prediction - percent_proficient) ** 2) as mse
                from (select distinct submission_id, assessment_id, prediction from submission_lines)
                join school_scores using (assessment_id) where split = 'public' and isfinite(percent_proficient)
                group by all
            ), days as (select distinct submitted_at::date + time '23:55' as closes_at from uploads)
            select closes_at, team_id, count(*) as n_uploads, min(mse) as public_mse,
                   (rank() over (partition by closes_at order by min(mse)))::int as place
            from uploads join scored using (submission_id) join days on submitted_at <= closes_at
            where status = 'accepted' group by closes_at, team_id""",
    )


@pytest.mark.quality
def test_proficiency_forecast_outperforms_linear_baseline(data, tmp_path):
    rows = data.query(
        "from school_scores left join school_covariates using (school)"
    ).set_index("assessment_id")
    rows = rows.replace([np.inf, -np.inf], np.nan)
    y = rows.percent_proficient
    is_test = rows.split != "train"
    is_train = ~is_test & y.notna()
    result = align_to_rows(
        data.run(competition.proficiency_forecast, output_dir=str(tmp_path)),
        rows[is_test],
    )
    assert result.prediction.between(0, 100).all()
    if is_train.sum() >= 3000:
        dummies = pd.get_dummies(
            rows[["subgroup_name", "assessment_name"]], drop_first=True
        )
        x = np.column_stack(
            [
                np.ones(len(rows)),
                rows[CORE].fillna(rows[CORE][is_train].mean()),
                dummies,
            ]
        ).astype(float)
        baseline = x[is_test] @ np.linalg.lstsq(x[is_train], y[is_train])[0]
        mse_ratio = ((result.prediction - y[is_test]) ** 2).mean() / (
            (baseline - y[is_test]) ** 2
        ).mean()
        holdout_mse = json.loads((tmp_path / "held_out_mse.json").read_text())
        assert mse_ratio <= 0.8 and holdout_mse["model"] < holdout_mse["county_mean"]


def test_mapping_depseudonymizes_previous_release(spark, data, tmp_path):
    rows = homes(data, [], "yr = 2019")
    rows = rows.assign(
        acct=rows.acct.str.strip(),
        map_facet=rows.map_facet.str.strip().replace("", None),
    )
    cohort = rows[rows.acct.isin(rows.acct[np.isfinite(rows.assessed_val)])]
    expected = [
        (field, value, hashlib.sha1(f"demo-salt{value}".encode()).hexdigest(), count)
        for field, column in {"account": "acct", **AREA_CODES}.items()
        for value, count in cohort.dropna(subset=column)
        .groupby("acct")[column]
        .max()
        .value_counts()
        .items()
    ]
    housing.competition_release(spark, data.path, str(tmp_path))
    mapping_df = housing.pseudonym_mapping_release(spark, data.path, str(tmp_path))
    assert_same_rows(mapping_df, expected)
    csv_source = f"read_csv('{tmp_path}/disclosed/assessment_*/*.csv', all_varchar = true, union_by_name = true)"
    assert sorted(data.query(f"from {csv_source}").acct) == sorted(set(cohort.acct))
    with pytest.raises(ValueError, match="lacks the pseudonyms"):
        depseudonymize(
            table(
                spark,
                ", ".join(f"{name} string" for name in PSEUDONYMIZED_FIELDS.values()),
                ("unknown",),
            ),
            mapping_df,
        )
