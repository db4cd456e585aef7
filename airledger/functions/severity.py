"""Severity bands for air quality and temperature."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import log1p, when

# Inclusive upper bound of each air quality index (AQI) band, in ascending order.
AQI_BANDS = {
    "Good": 50,
    "Moderate": 100,
    "Unhealthy for Sensitive Groups": 150,
    "Unhealthy": 200,
}
HIGHEST_AQI_SEVERITY = "Hazardous"
UNKNOWN_AQI_SEVERITY = "Unknown"
AQI_SEVERITIES = (*AQI_BANDS, HIGHEST_AQI_SEVERITY, UNKNOWN_AQI_SEVERITY)

MAX_ACCEPTABLE_AQI = AQI_BANDS["Moderate"]
UNHEALTHY_AQI_THRESHOLD = AQI_BANDS["Unhealthy for Sensitive Groups"]
AQI_SCALE_MAX = 500

# Thresholds in degrees Celsius; values exactly at a threshold are normal.
HEAT_ABOVE, COLD_BELOW = 35.0, 0.0


def aqi_severity(aqi: Column, bands: Mapping[str, int] = AQI_BANDS) -> Column:
    """Return the name of the first band whose upper bound the AQI does not exceed."""
    severity = when(aqi.isNull(), UNKNOWN_AQI_SEVERITY)
    for name, upper_bound in bands.items():
        severity = severity.when(aqi <= upper_bound, name)
    return severity.otherwise(HIGHEST_AQI_SEVERITY)


def temperature_severity(temperature: Column) -> Column:
    """Classify a temperature as extreme heat, extreme cold or normal. Nulls are treated as normal."""
    return (
        when(temperature > HEAT_ABOVE, "Extreme Heat")
        .when(temperature < COLD_BELOW, "Extreme Cold")
        .otherwise("Normal")
    )


def log_aqi(aqi: Column) -> Column:
    """Clamp the AQI to its valid range and apply log1p, so multiplicative changes become additive."""
    return log1p(
        when(aqi < 0, 0).when(aqi > AQI_SCALE_MAX, AQI_SCALE_MAX).otherwise(aqi)
    )
