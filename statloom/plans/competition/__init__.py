"""Jobs for hosting and entering a competition to predict school scores."""

from statloom.plans.competition.baselines import (
    county_mean_submission,
    state_mean_submission,
)
from statloom.plans.competition.blending import (
    ensemble_vote,
    fair_stacking,
    stacking_weights,
)
from statloom.plans.competition.entry import proficiency_forecast
from statloom.plans.competition.scoring import (
    calibration_scores,
    classification_metrics,
    confusion_matrix,
    cost_threshold,
    fairness_gaps,
    platt_scaling,
    roc_curve,
    subgroup_error_report,
)
from statloom.plans.competition.uploads import (
    daily_standings,
    leaderboard_grades,
    submission_parity,
    submission_validation,
    upload_calendar,
)

__all__ = [
    "calibration_scores",
    "classification_metrics",
    "confusion_matrix",
    "cost_threshold",
    "county_mean_submission",
    "daily_standings",
    "ensemble_vote",
    "fair_stacking",
    "fairness_gaps",
    "leaderboard_grades",
    "platt_scaling",
    "proficiency_forecast",
    "roc_curve",
    "stacking_weights",
    "state_mean_submission",
    "subgroup_error_report",
    "submission_parity",
    "submission_validation",
    "upload_calendar",
]
