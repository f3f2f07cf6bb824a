"""Jobs that process a log of raw weather API responses."""

from statloom.plans.weather.readings import (
    temperature_main_pattern,
    weather_city_readings,
)
from statloom.plans.weather.series import (
    temperature_forecast,
    temperature_gap_fill,
    temperature_lag_features,
    temperature_running_median,
)

__all__ = [
    "temperature_forecast",
    "temperature_gap_fill",
    "temperature_lag_features",
    "temperature_main_pattern",
    "temperature_running_median",
    "weather_city_readings",
]
