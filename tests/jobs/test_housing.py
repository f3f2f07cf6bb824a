import hashlib
import json
import zipfile

import numpy as np
import pandas as pd
import pytest

from statloom.plans.housing import (
    details,
    forecast,
    history,
    ingest,
    market,
    release,
    sql,
    valuation,
)
from statloom.plans.housing.roll import YEARS
from tests import brute_force
from tests.jobs.inputs import align_to_rows, homes
from tests.support import Dataset, assert_close, assert_same_rows

AREAS = ["bld_ar", "land_ar"]
POSITIVE_VALUES_FILTER = "assessed_val > 0 and bld_ar > 0 and land_ar > 0"


def pseudonym(account, salt="demo-salt"):
    return hashlib.sha1((salt + account).encode()).hexdigest()


def read_parts(csv_dir):
    return pd.concat(pd.read_csv(part, dtype=str) for part in csv_dir.glob("*.csv"))


def snapshot_mtimes(root_dir):
    return {
        path: path.stat().st_mtime_ns for path in root_dir.rglob("*") if path.is_file()
    }


@pytest.fixture
def archives(small, tmp_path):
    """Return a directory with the smallest dataset as two ZIP archives per year; detail files omit the year column."""
    for year in YEARS:
        for kind, tables in {
            "accounts": ["real_acct"],
            "buildings": ingest.DETAIL_SCHEMAS,
        }.items():
            with zipfile.ZipFile(tmp_path / f"{kind}-{year}.zip", "w") as archive:
                for name in tables:
                    rows = small.query(f"from {name} where yr = {year}").drop(
                        columns=["yr"] * (kind == "buildings")
                    )
                    schema_drift_rows = rows.rename(
                        columns={"bld_ar": "BLD_AREA"} if year == YEARS[0] else {}
                    )
                    archive.writestr(
                        f"{name}.txt", schema_drift_rows.to_csv(sep="\t", index=False)
                    )
    return tmp_path


def test_unpacked_archives_reproduce_history_and_details(spark, small, archives):
    tables_dir = f"{archives}/tables"
    ingest.unpack_archives(
        spark,
        f"{archives}/accounts-{{year}}.zip",
        f"{archives}/buildings-{{year}}.zip",
        tables_dir,
    )
    small.check(history.assessment_history(spark, tables_dir), sql.ASSESSMENT_HISTORY)
    small.check(
        details.structure_attributes(spark, tables_dir), sql.STRUCTURE_ATTRIBUTES
    )
    assert details.building_details(spark, tables_dir).count() == len(
        small.query(sql.BUILDING_DETAILS)
    )


def test_ingested_appraisals_are_reused_after_archives_are_deleted(
    spark, small, archives
):
    first_run_df = ingest.ingest_archives(
        spark, f"{archives}/accounts-*.zip", str(archives)
    )
    assert first_run_df.count() == len(homes(small, []))
    for archive in archives.glob("*.zip"):
        archive.unlink()
    assert_same_rows(
        ingest.ingest_archives(spark, f"{archives}/accounts-*.zip", str(archives)),
        first_run_df,
    )


def test_release_splits_cohort_exactly_and_withholds_test_targets(data, tmp_path):
    cohort = data.query(sql.ASSESSMENT_HISTORY)
    result = align_to_rows(
        data.run(release.competition_release, output_dir=str(tmp_path)),
        cohort.set_index(cohort.acct.map(pseudonym).rename("account")),
    )
    is_train = result.subset == "train"
    assert is_train.sum() == len(cohort) * 3 // 5
    assert_close(result.target, cohort.target)
    assert_close(
        result.example, np.where(is_train, np.nan, result.target[is_train].mean())
    )
    assert list(read_parts(tmp_path / "competitors/assessment_history_train")) == list(
        cohort
    )
    withheld_columns = set(cohort) - set(
        read_parts(tmp_path / "competitors/assessment_history_test")
    )
    assert withheld_columns == {
        "target",
        "assessed_2019",
        "building_value_2019",
        "land_value_2019",
    }
    assert (
        list(read_parts(tmp_path / "host/solution"))
        == list(read_parts(tmp_path / "host/example"))
        == ["ACCOUNT", "TARGET"]
    )


def test_release_resumes_after_partial_stage_write_and_is_idempotent(
    spark, small, tmp_path
):
    # The salt is a dummy test value.
    settings = {
        "output_dir": str(tmp_path),
        "years": (2017, 2018),
        "salt": "pepper",
        "seed": 5,
    }
    partial_outputs = release.run_release(
        spark, small.path, **settings, stop_after="assessment_history"
    )
    accounts = {
        pseudonym(row.acct, "pepper")
        for row in partial_outputs["assessment_history"].collect()
    }
    assert not (tmp_path / "competitors").exists()
    (stage_dir,) = (tmp_path / "stages/assessment_history").iterdir()
    (stage_dir / "_stage.json").unlink()
    next(stage_dir.glob("*.parquet")).write_bytes(b"")
    appraisal_mtimes = snapshot_mtimes(tmp_path / "stages/appraisals")

    outputs = release.run_release(spark, small.path, **settings)
    assert snapshot_mtimes(tmp_path / "stages/appraisals") == appraisal_mtimes
    ids = {name: [row[0] for row in df.collect()] for name, df in outputs.items()}
    assert sorted(
        ids["assessment_history_train"] + ids["assessment_history_test"]
    ) == sorted(accounts)
    assert (
        set(ids["solution"])
        == set(ids["example"])
        == set(ids["assessment_history_test"])
    )
    assert set() < set(ids["building_details_2018"]) <= accounts
    assert "assessed_2018" not in outputs["assessment_history_test"].columns

    final_mtimes = snapshot_mtimes(tmp_path)
    release.run_release(spark, small.path, **settings)
    assert snapshot_mtimes(tmp_path) == final_mtimes
    with pytest.raises(ValueError, match="other settings"):
        release.run_release(spark, small.path, **settings | {"seed": 6})


def test_saved_history_is_reused_only_with_same_salt(small, tmp_path):
    first_result = small.run(history.assessment_history, output_dir=str(tmp_path))
    mtimes = snapshot_mtimes(tmp_path)
    assert small.run(history.assessment_history, output_dir=str(tmp_path)).equals(
        first_result
    )
    assert snapshot_mtimes(tmp_path) == mtimes
    new_salt_result = small.run(
        history.assessment_history, output_dir=str(tmp_path), salt="other"
    )
    assert not set(new_salt_result.region.dropna()) & set(first_result.region)


def test_details_are_pseudonymized_and_published_per_year(awkward, tmp_path):
    result = awkward.run(details.building_details, output_dir=str(tmp_path))
    for year, rows in result.groupby("year"):
        published = read_parts(tmp_path / f"competitors/building_details_{year}")
        assert list(published) == list(result)
        assert sorted(published.acct) == sorted(rows.acct)
        assert published.acct.str.fullmatch("[0-9a-f]{40}").all()


@pytest.mark.quality
def test_forecast_outperforms_mean_and_last_value_baselines(data, tmp_path):
    cohort = data.query(sql.ASSESSMENT_HISTORY).set_index("acct")
    result = align_to_rows(
        data.run(forecast.assessment_forecast, output_dir=str(tmp_path)), cohort
    )
    is_test = result.subset == "test"
    assert (~is_test).sum() == len(cohort) * 3 // 5
    assert np.isfinite(result.prediction).all()
    assert sorted(read_parts(tmp_path / "submission").ACCOUNT) == sorted(
        map(pseudonym, result.index[is_test])
    )
    abs_error = (result.prediction - cohort.target)[is_test].abs()
    train_mean = cohort.target[~is_test].mean()
    assert_close(
        json.loads((tmp_path / "test_rmse.json").read_text())["model"],
        np.sqrt(np.mean(abs_error**2)),
    )
    if len(cohort) >= 900:
        last_value = (
            cohort[[f"assessed_{year}" for year in range(2015, 2019)]]
            .ffill(axis=1)
            .iloc[:, -1]
            .fillna(train_mean)
        )
        assert (
            abs_error.mean() <= (cohort.target[is_test] - train_mean).abs().mean() / 2
        )
        assert abs_error.median() < (cohort.target - last_value)[is_test].abs().median()


def test_forecast_has_no_test_target_leakage(spark, small, tmp_path):
    before = small.run(forecast.assessment_forecast).set_index("acct")
    test_filter = f"yr = 2019 and trim(acct, ' \t') in {list(before.index[before.subset == 'test'])}"
    replacements = ", ".join(
        f"if({test_filter}, 7 * {name} + 1, {name}) as {name}"
        for name in ("assessed_val", "bld_val", "land_val")
    )
    small.duck.sql(f"select * replace ({replacements}) from real_acct").write_parquet(
        f"{tmp_path}/real_acct.parquet"
    )
    for name in ("exterior", "fixtures", "building_res"):
        small.duck.table(name).write_parquet(f"{tmp_path}/{name}.parquet")
    after = align_to_rows(
        Dataset(spark, tmp_path).run(forecast.assessment_forecast), before
    )
    assert ((after.target != before.target) == (before.subset == "test")).all()
    assert_close(after.prediction, before.prediction, rtol=1e-12)


def test_approximate_profile_is_within_error_bounds(data):
    appraisals = data.query("from real_acct")
    result = data.run(market.appraisal_approx_profile)
    assert len(result) == appraisals.yr.nunique() * len(market.MEASURES)
    for row in result.itertuples():
        column = appraisals[row.measure][appraisals.yr == row.yr]
        values = column[np.isfinite(column)]
        assert (row.n, row.n_missing, row.n_zero) == (
            len(values),
            len(column) - len(values),
            (values == 0).sum(),
        )
        assert abs(row.n_distinct - values.nunique()) <= max(2, 0.05 * values.nunique())
        for quantile, estimate in zip((0.25, 0.5, 0.75), (row.p25, row.p50, row.p75)):
            assert (values < estimate).sum() <= (quantile + 0.005) * row.n + 1
            assert (values <= estimate).sum() >= (quantile - 0.005) * row.n - 1


def test_ols_by_neighborhood_matches_reference_fits(spark, data):
    expected = []
    for code, rows in homes(data, [*AREAS, "bld_val", "land_val"]).groupby(
        "neighborhood_code", dropna=False
    ):
        for response in ("bld_val", "land_val"):
            x = rows[AREAS].to_numpy()
            y = rows[response].to_numpy()
            coef = brute_force.least_squares(x, y)
            r2 = (
                1 - np.mean((y - brute_force.add_intercept(x) @ coef) ** 2) / y.var()
                if np.ptp(y)
                else None
            )
            expected.append(
                (
                    None if pd.isna(code) else code,
                    response,
                    len(rows),
                    *coef.tolist(),
                    r2,
                )
            )
    assert_same_rows(valuation.ols_by_neighborhood(spark, data.path), expected)


def test_percent_error_regression_matches_scaled_least_squares(spark, data):
    expected = []
    for year, rows in homes(data, ["bld_ar", "assessed_val"]).groupby("yr"):
        valid_rows = rows[rows.assessed_val.abs() > 1e-6]
        design = (
            np.vander(valid_rows.bld_ar / 1000, 3, increasing=True)
            / valid_rows.assessed_val.to_numpy()[:, None]
        )
        coef = np.linalg.lstsq(design, np.ones(len(valid_rows)))[0]
        fit = (
            [*coef, np.mean((1 - design @ coef) ** 2)]
            if valid_rows.bld_ar.nunique() >= 3
            else [None] * 4
        )
        expected.append((year, len(valid_rows), len(rows) - len(valid_rows), *fit))
    assert_same_rows(valuation.percent_error_regression(spark, data.path), expected)


def test_minibatch_descent_approaches_ols_mse(data):
    log_values = np.log(
        homes(data, ["assessed_val", *AREAS], POSITIVE_VALUES_FILTER)[
            [*AREAS, "assessed_val"]
        ].to_numpy()
    )
    result = data.run(valuation.minibatch_descent)
    models = [
        *result[["intercept", "bld_slope", "land_slope"]].to_numpy(),
        brute_force.least_squares(log_values[:, :2], log_values[:, 2]),
    ]
    *epoch_mses, ols_mse = (
        np.mean(
            (brute_force.add_intercept(log_values[:, :2]) @ coef - log_values[:, 2])
            ** 2
        )
        for coef in models
    )
    assert (
        list(result.epoch) == list(range(6))
        and set(result.n) == {len(log_values)}
        and not models[0][1:].any()
    )
    assert_close(result.mse, epoch_mses)
    assert epoch_mses[-1] <= 1.03 * ols_mse


def test_robust_regression_loss_is_within_tolerance_of_minimum(data):
    rows = homes(data, ["assessed_val", *AREAS])
    design = brute_force.add_intercept(rows[AREAS].to_numpy())
    y = rows.assessed_val.to_numpy()
    losses = {
        "absolute": np.abs,
        "quantile": lambda r: np.where(r > 0, 0.9 * r, -0.1 * r),
        "huber": lambda r: np.where(
            np.abs(r) < 20000, r * r / 2, 20000 * (np.abs(r) - 10000)
        ),
        "insensitive": lambda r: np.maximum(np.abs(r) - 10000, 0),
    }
    result = data.run(valuation.robust_regression).set_index("loss")
    scales = y.std() * np.linalg.cholesky(np.linalg.inv(design.T @ design / len(y)))
    for name, loss in losses.items():
        coef = result.loc[name, ["intercept", "bld_slope", "land_slope"]].to_numpy(
            float
        )
        assert result.n[name] == len(y)
        assert_close(result.mean_loss[name], loss(y - design @ coef).mean())
        assert result.mean_loss[name] <= 1.001 * brute_force.minimize_by_random_search(
            lambda coef, loss=loss: loss(y - design @ coef).mean(), coef, scales
        )


def read_protest_data(data):
    rows = homes(
        data, ["assessed_val", *AREAS], f"{POSITIVE_VALUES_FILTER} and protested != ''"
    )
    return np.log(rows[["assessed_val", *AREAS]].to_numpy()), (
        rows.protested == "Y"
    ).to_numpy(float)


def test_protest_models_minimize_penalized_loss(data):
    x, y = read_protest_data(data)
    design = brute_force.add_intercept(x)
    fits = dict(list(data.run(valuation.protest_logistic).groupby("model")))
    for fit in fits.values():
        assert list(fit.term) == ["intercept", "assessed_val", *AREAS] and set(
            fit.n
        ) == {len(y)}
        assert_close(fit.log_loss, brute_force.log_loss(y, design @ fit.estimate))
    assert_close(fits["plain"].estimate, brute_force.logistic(x, y))
    assert_close(fits["ridge"].estimate, brute_force.logistic(x, y, l2=9))
    lasso_coef = fits["lasso"].estimate.to_numpy()
    brute_force.assert_lasso_optimal(
        (y - brute_force.sigmoid(design @ lasso_coef)) @ design,
        lasso_coef,
        np.array([0, 9, 9, 9]),
        1e-5,
    )
    p = brute_force.sigmoid(design @ fits["plain"].estimate)
    assert_close(
        fits["plain"].std_error,
        np.sqrt(np.diag(np.linalg.inv(design.T * (p * (1 - p)) @ design))),
    )
    assert fits["ridge"].std_error.isna().all() and fits["lasso"].std_error.isna().all()


def test_probit_and_cauchit_maximize_likelihood(data):
    x, y = read_protest_data(data)
    links = {
        "probit": (
            brute_force.normal_cdf,
            lambda s: np.exp(-s * s / 2) / np.sqrt(2 * np.pi),
        ),
        "cauchit": (
            lambda s: 0.5 + np.arctan(s) / np.pi,
            lambda s: 1 / (np.pi * (1 + s * s)),
        ),
    }
    result = data.run(valuation.probit_cauchit_models)
    for link, (cdf, density) in links.items():
        fit = result[result.link == link]
        score = brute_force.add_intercept(x) @ fit.estimate
        p = cdf(score)
        assert_close(fit.log_likelihood, np.log(np.where(y, p, 1 - p)).sum())
        assert_close(
            ((y - p) * density(score) / (p * (1 - p))) @ brute_force.add_intercept(x),
            0,
            atol=1e-6,
        )
