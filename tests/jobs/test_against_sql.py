import pytest

from statloom.plans.competition import baselines, blending, scoring, uploads
from statloom.plans.competition import sql as competition_sql
from statloom.plans.documents import words
from statloom.plans.documents import sql as documents_sql
from statloom.plans.housing import details, history, market, release, valuation
from statloom.plans.housing import sql as housing_sql
from statloom.plans.schools import classification, exploration, geography, regression
from statloom.plans.schools import sql as schools_sql
from statloom.plans.weather import readings, series
from statloom.plans.weather import sql as weather_sql

REFERENCE_QUERIES = {
    history.assessment_history: housing_sql.ASSESSMENT_HISTORY,
    details.exterior_areas: housing_sql.EXTERIOR_AREAS,
    details.room_counts: housing_sql.ROOM_COUNTS,
    details.structure_attributes: housing_sql.STRUCTURE_ATTRIBUTES,
    details.building_details: housing_sql.BUILDING_DETAILS,
    release.property_release_run: housing_sql.RELEASE_SIZES,
    market.hot_neighborhoods: housing_sql.HOT_NEIGHBORHOODS,
    market.neighborhood_relative_values: housing_sql.NEIGHBORHOOD_RELATIVE_VALUES,
    market.neighborhood_top_values: housing_sql.NEIGHBORHOOD_TOP_VALUES,
    market.value_rank_bins: housing_sql.VALUE_RANK_BINS,
    market.assessment_gap_fill: housing_sql.ASSESSMENT_GAP_FILL,
    market.account_turnover: housing_sql.ACCOUNT_TURNOVER,
    market.adjusted_rand: housing_sql.ADJUSTED_RAND,
    valuation.piecewise_linear: housing_sql.PIECEWISE_LINEAR,
    valuation.best_split: housing_sql.BEST_SPLIT,
    exploration.school_profile: schools_sql.SCHOOL_PROFILE,
    exploration.score_histogram: schools_sql.SCORE_HISTOGRAM,
    exploration.score_group_summary: schools_sql.SCORE_GROUP_SUMMARY,
    exploration.subgroup_score_table: schools_sql.SUBGROUP_SCORE_TABLE,
    exploration.enrollment_long: schools_sql.ENROLLMENT_LONG,
    exploration.covariate_correlations: schools_sql.COVARIATE_CORRELATIONS,
    exploration.design_matrix: schools_sql.DESIGN_MATRIX,
    regression.shrunk_school_means: schools_sql.SHRUNK_SCHOOL_MEANS,
    classification.poisson_bayes: schools_sql.POISSON_BAYES,
    geography.nearest_schools: schools_sql.NEAREST_SCHOOLS,
    geography.schools_within_radius: schools_sql.SCHOOLS_WITHIN_RADIUS,
    geography.knn_regression: schools_sql.KNN_REGRESSION,
    geography.knn_error_curve: schools_sql.KNN_ERROR_CURVE,
    geography.knn_decision_surface: schools_sql.KNN_DECISION_SURFACE,
    baselines.state_mean_submission: competition_sql.STATE_MEAN_SUBMISSION,
    baselines.county_mean_submission: competition_sql.COUNTY_MEAN_SUBMISSION,
    uploads.submission_parity: competition_sql.SUBMISSION_PARITY,
    uploads.submission_validation: competition_sql.SUBMISSION_VALIDATION,
    uploads.upload_calendar: competition_sql.UPLOAD_CALENDAR,
    uploads.leaderboard_grades: competition_sql.LEADERBOARD_GRADES,
    scoring.subgroup_error_report: competition_sql.SUBGROUP_ERROR_REPORT,
    scoring.confusion_matrix: competition_sql.CONFUSION_MATRIX,
    scoring.classification_metrics: competition_sql.CLASSIFICATION_METRICS,
    scoring.roc_curve: competition_sql.ROC_CURVE,
    scoring.calibration_scores: competition_sql.CALIBRATION_SCORES,
    scoring.fairness_gaps: competition_sql.FAIRNESS_GAPS,
    scoring.cost_threshold: competition_sql.COST_THRESHOLD,
    blending.ensemble_vote: competition_sql.ENSEMBLE_VOTE,
    readings.weather_city_readings: weather_sql.WEATHER_CITY_READINGS,
    series.temperature_lag_features: weather_sql.TEMPERATURE_LAG_FEATURES,
    series.temperature_running_median: weather_sql.TEMPERATURE_RUNNING_MEDIAN,
    series.temperature_gap_fill: weather_sql.TEMPERATURE_GAP_FILL,
    words.bag_of_words: documents_sql.BAG_OF_WORDS,
    words.word_count_bayes: documents_sql.WORD_COUNT_BAYES,
}


@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data, job):
    data.check(job(spark, data.path), REFERENCE_QUERIES[job])
