"""Score device-days for likely sensor faults.

Weather and pollution affect all devices at a site, so each day is scored on the residual left after
subtracting the device's baseline and that day's site-wide shift. Every signal is scaled so that a
score of about 3 is the upper limit of normal behaviour.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    hypot,
    isnull,
    lit,
    median,
    percentile_approx,
    sqrt,
    struct,
    to_json,
    try_divide,
    when,
    zeroifnull,
)

from airledger.functions.instants import utc_date
from airledger.functions.severity import AQI_SCALE_MAX, log_aqi
from airledger.operators.series import filter_timestamped
from airledger.operators.sites import get_first_site_per_device
from airledger.operators.skew import with_group_totals
from airledger.sources.scratch import checkpoint_df

FAULT_SCORE_THRESHOLD = 4.0
# In Celsius; values outside this range indicate a sentinel or a broken probe.
_PLAUSIBLE_TEMPERATURE_RANGE = (-70, 70)
# Minimum day-to-day dispersion assumed for a healthy device, per metric.
_MIN_DISPERSION = {"level": 0.15, "temperature": 2.0}
# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826
_MIN_DAYS = 4
_ANOMALY_TYPES = ("stuck", "missing", "impossible")
# Pseudo-count, in readings, used to smooth a device's baseline anomaly rate towards the fleet rate.
_FLEET_PRIOR_WEIGHT = 100


def _aggregate_device_days(readings: DataFrame) -> DataFrame:
    aqi = col("aqi")
    temperature = col("temperature").cast("double")
    has_valid_aqi = aqi.between(0, AQI_SCALE_MAX)
    has_valid_temperature = temperature.between(*_PLAUSIBLE_TEMPERATURE_RANGE)
    repeats = col("repeats")

    def weighted_mean(value: Column, is_valid: Column) -> Column:
        return try_divide(
            F.sum(when(is_valid, value * repeats)), F.sum(when(is_valid, repeats))
        )

    return (
        filter_timestamped(readings, "aqi", "temperature")
        .groupBy(
            "device_id",
            utc_date("event_timestamp").alias("event_date"),
            "aqi",
            "temperature",
        )
        .agg(count_distinct("event_timestamp").alias("repeats"))
        .groupBy("device_id", "event_date")
        .agg(
            F.sum(repeats).alias("readings"),
            weighted_mean(log_aqi(aqi), has_valid_aqi).alias("level"),
            weighted_mean(temperature, has_valid_temperature).alias("temperature"),
            F.max(
                when(aqi.isNotNull() & temperature.isNotNull(), repeats - 1).otherwise(
                    0
                )
            ).alias("stuck"),
            F.sum(
                when(aqi.isNull() | temperature.isNull(), repeats).otherwise(0)
            ).alias("missing"),
            F.sum(
                when(~has_valid_aqi | ~has_valid_temperature, repeats).otherwise(0)
            ).alias("impossible"),
        )
    )


def _compute_fleet_anomaly_rates(device_days: DataFrame) -> dict[str, float]:
    rates = (
        zeroifnull(F.sum(anomaly) / F.sum("readings")).alias(anomaly)
        for anomaly in _ANOMALY_TYPES
    )
    return device_days.agg(*rates).first().asDict()


def _binomial_z_score(count_column: str, fleet_rate: float) -> Column:
    """Return the binomial z-score of a day's anomaly count against the device's rate on other days, floored at 0."""
    device_window = Window.partitionBy("device_id")
    other_anomalies, other_readings = (
        F.sum(name).over(device_window) - col(name)
        for name in (count_column, "readings")
    )
    baseline_rate = (other_anomalies + _FLEET_PRIOR_WEIGHT * fleet_rate) / (
        other_readings + _FLEET_PRIOR_WEIGHT
    )
    expected = col("readings") * baseline_rate
    return greatest(
        (col(count_column) - expected) / sqrt(expected * (1 - baseline_rate) + 0.5),
        lit(0.0),
    )


def _with_baseline_deviations(
    device_days: DataFrame, templates: DataFrame
) -> DataFrame:
    """Add each metric's shift from the device median, and the approximate low and high median shifts per site-day."""
    device_window = Window.partitionBy("device_id")
    shifts = {
        f"{metric}_shift": col(metric) - median(metric).over(device_window)
        for metric in _MIN_DISPERSION
    }
    # Treat a device without a template as its own site.
    site_day = struct(
        "template_name", when(isnull("template_name"), col("device_id")), "event_date"
    )
    with_sites = device_days.join(
        get_first_site_per_device(templates), "device_id", "left"
    ).withColumn("site_day", to_json(site_day))
    site_medians = {
        f"site_{shift}": percentile_approx(shift, [0.499, 0.501]) for shift in shifts
    }
    with_shifts = checkpoint_df(with_sites.withColumns(shifts))
    return with_group_totals(
        with_shifts, "site_day", site_mates=count("*") - 1, **site_medians
    )


def _residual(metric: str) -> Column:
    """Return the absolute difference between a metric's shift and the site-wide shift."""
    # Use the median closer to zero, so one faulty device cannot set the shift of a two-device site.
    low, high = (col(f"site_{metric}_shift")[index] for index in range(2))
    site_shift = (
        when(col("site_mates") == 0, 0.0)
        .when(F.abs(low) < F.abs(high), low)
        .otherwise(high)
    )
    return F.abs(col(f"{metric}_shift") - site_shift)


def _residual_score(metric: str) -> Column:
    """Return a day's residual divided by the device's robust dispersion, or 0 without enough history."""
    device_window = Window.partitionBy("device_id")
    residual = col(f"{metric}_residual")
    dispersion = hypot(
        median(residual).over(device_window) * _MAD_TO_SIGMA,
        lit(_MIN_DISPERSION[metric]),
    )
    has_history = count(residual).over(device_window) >= _MIN_DAYS
    return coalesce(when(has_history, residual / dispersion), lit(0.0))


def compute_fault_scores(readings: DataFrame, templates: DataFrame) -> DataFrame:
    """Compute five fault signals per device and date.

    `fault_score` is the highest signal; `likely_fault` names it if it reaches `FAULT_SCORE_THRESHOLD`.
    """
    device_days = _with_baseline_deviations(_aggregate_device_days(readings), templates)
    signals = {
        "aqi_shift": _residual_score("level"),
        "temperature_shift": _residual_score("temperature"),
        **{
            f"{anomaly}_values": _binomial_z_score(anomaly, rate)
            for anomaly, rate in _compute_fleet_anomaly_rates(device_days).items()
        },
    }
    top_signal = greatest(
        *(
            struct(col(label).alias("score"), lit(label).alias("label"))
            for label in signals
        )
    )
    return (
        device_days.withColumns(
            {f"{metric}_residual": _residual(metric) for metric in _MIN_DISPERSION}
        )
        .withColumns(signals)
        .select(
            "device_id",
            "event_date",
            "template_name",
            "readings",
            "site_mates",
            *signals,
            top_signal["score"].alias("fault_score"),
            when(
                top_signal["score"] >= FAULT_SCORE_THRESHOLD, top_signal["label"]
            ).alias("likely_fault"),
        )
    )
