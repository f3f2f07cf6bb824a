"""Jobs on yearly property appraisal records: ETL from raw archives to a released dataset, and valuation models."""

from statloom.plans.housing.details import (
    building_details,
    exterior_areas,
    room_counts,
    structure_attributes,
)
from statloom.plans.housing.disclosure import pseudonym_mapping_release
from statloom.plans.housing.forecast import assessment_forecast
from statloom.plans.housing.history import assessment_history
from statloom.plans.housing.market import (
    account_turnover,
    adjusted_rand,
    appraisal_approx_profile,
    assessment_gap_fill,
    hot_neighborhoods,
    neighborhood_relative_values,
    neighborhood_top_values,
    value_rank_bins,
)
from statloom.plans.housing.release import competition_release, property_release_run
from statloom.plans.housing.valuation import (
    best_split,
    minibatch_descent,
    ols_by_neighborhood,
    percent_error_descent,
    percent_error_regression,
    piecewise_linear,
    probit_cauchit_models,
    protest_logistic,
    robust_regression,
)

__all__ = [
    "account_turnover",
    "adjusted_rand",
    "appraisal_approx_profile",
    "assessment_forecast",
    "assessment_gap_fill",
    "assessment_history",
    "best_split",
    "building_details",
    "competition_release",
    "exterior_areas",
    "hot_neighborhoods",
    "minibatch_descent",
    "neighborhood_relative_values",
    "neighborhood_top_values",
    "ols_by_neighborhood",
    "percent_error_descent",
    "percent_error_regression",
    "piecewise_linear",
    "probit_cauchit_models",
    "property_release_run",
    "protest_logistic",
    "pseudonym_mapping_release",
    "robust_regression",
    "room_counts",
    "structure_attributes",
    "value_rank_bins",
]
