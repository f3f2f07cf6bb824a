import json

import numpy as np

from statloom.plans.weather import readings, series, sql
from tests.brute_force import add_intercept
from tests.support import assert_close, assert_same_rows


def test_malformed_responses_are_counted(spark, awkward, tmp_path):
    readings.weather_city_readings(spark, awkward.path, str(tmp_path))
    malformed_ids = awkward.query(
        "select distinct response_id from weather_responses where try(json_type(body)) is distinct from 'ARRAY'"
    )
    assert json.loads((tmp_path / "unreadable_responses.json").read_text()) == len(
        malformed_ids
    )


def test_first_principal_component_matches_svd(data):
    temperatures = data.query(sql.WEATHER_CITY_READINGS).pivot_table(
        "temperature", "reading_time", "city"
    )
    centered = (temperatures - temperatures.mean()).fillna(0).to_numpy()
    _, singular_values, components = np.linalg.svd(centered, full_matrices=False)
    loadings = components[0] * (-1 if components[0, 0] < 0 else 1)
    result = (
        data.run(readings.temperature_main_pattern)
        .set_index(["kind", "item"])
        .value.sort_index()
    )
    assert list(result["loading"].index) == list(temperatures) and list(
        result["score"].index
    ) == list(temperatures.index.strftime("%Y-%m-%dT%H:%M"))
    assert_close(result["eigenvalue", "pc1"], singular_values[0] ** 2)
    assert_close(result["loading"], loadings)
    assert_close(result["score"], centered @ loadings)


def test_forecasts_match_a_ridge_fit_per_location(spark, data):
    lags, expected = list(series.LAGS), []
    for location, rows in (
        data.query(sql.TEMPERATURE_LAG_FEATURES)
        .dropna(subset=lags)
        .groupby(["latitude", "longitude"])
    ):
        train = rows[rows.reading_time < "2024-03-01"]
        test = rows[rows.reading_time >= "2024-03-01"]
        if len(train):
            design = add_intercept(train[lags])
            coefs = np.linalg.solve(
                design.T @ design + np.diag([0, 1, 1, 1]), design.T @ train.temperature
            )
            forecasts = add_intercept(test[lags]) @ coefs, test.lag_1
            rmses = [
                (
                    np.sqrt(np.mean((forecast - test.temperature) ** 2))
                    if len(test)
                    else None
                )
                for forecast in forecasts
            ]
            expected.append((*location, len(train), *coefs, len(test), *rmses))
    assert_same_rows(series.temperature_forecast(spark, data.path), expected)
