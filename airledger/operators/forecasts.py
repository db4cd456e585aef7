"""MLlib models for next-day mean AQI, next-day risk of unhealthy air, and missing-value imputation.

Pollution has a multiplicative effect on a device's baseline, so the models use log AQI ("level").
The log transform also keeps spikes and sentinel values from dominating a fit.
"""

import math
from datetime import date, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    cos,
    count,
    datediff,
    exp,
    expm1,
    expr,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    log,
    sin,
    sort_array,
    struct,
    try_divide,
    unix_date,
    unix_micros,
    when,
)

from airledger.functions.instants import (
    DAY,
    HOUR,
    timestamp_literal,
    to_micros,
    utc_date,
)
from airledger.functions.severity import (
    MAX_ACCEPTABLE_AQI,
    AQI_SCALE_MAX,
    UNHEALTHY_AQI_THRESHOLD,
    log_aqi,
)
from airledger.operators.ordering import with_bounded_window_columns
from airledger.operators.series import (
    TIME_ORDER,
    slice_by_device,
    filter_timestamped,
    filter_timestamped_aqi,
)
from airledger.operators.skew import salted_join
from airledger.sources.scratch import checkpoint_df

# Default log AQI when there is no device baseline and no adjacent reading.
_PRIOR_LEVEL = math.log1p(MAX_ACCEPTABLE_AQI / 2)
_RIDGE_PENALTY = 1e-3
_HISTORY_DAYS = 14
_ADJACENT_READINGS = 4


def _fit_linear_predictor(estimator, train_df: DataFrame, fallback: Column) -> Column:
    """Fit the estimator on `features` and `label` and return its linear predictor as a column expression.

    The estimators are regularised, so two distinct labels are enough to fit. With fewer, return `fallback`.
    """
    (has_distinct_labels,) = train_df.selectExpr("min(label) < max(label)").first()
    if not has_distinct_labels:
        return fallback
    model = estimator.fit(
        train_df.select(array_to_vector(col("features")).alias("features"), "label")
    )
    terms = (
        col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients)
    )
    return sum(terms, lit(model.intercept))


def _level_to_aqi(level: Column) -> Column:
    return least(greatest(expm1(level), lit(0.0)), lit(float(AQI_SCALE_MAX)))


def _build_next_day_features(readings: DataFrame) -> DataFrame:
    """Build targets and `features` for device-days with data on the previous day. Features use only earlier dates."""
    level = log_aqi(col("aqi"))
    device_days = (
        filter_timestamped_aqi(readings)
        .groupBy("device_id", utc_date("event_timestamp").alias("event_date"))
        .agg(
            avg("aqi").alias("actual_aqi"),
            (F.max("aqi") > UNHEALTHY_AQI_THRESHOLD).alias("was_unhealthy"),
            avg(level).alias("level"),
            F.max(level).alias("peak_level"),
            log(count("*")).alias("activity"),
        )
    )
    device_window = Window.partitionBy("device_id").orderBy(unix_date("event_date"))
    recent_window = device_window.rangeBetween(-3, -1)
    history_window = device_window.rangeBetween(-_HISTORY_DAYS, -1)
    features = array(
        lag("level").over(device_window),
        lag("peak_level").over(device_window),
        avg("level").over(recent_window),
        avg("level").over(history_window),
        avg(col("was_unhealthy").cast("double")).over(history_window),
        avg("activity").over(history_window),
    )
    has_previous_day = (
        datediff("event_date", lag("event_date").over(device_window)) == 1
    )
    return checkpoint_df(
        device_days.withColumns(
            {"features": features, "follows": has_previous_day}
        ).filter("follows")
    )


def daily_forecast(readings: DataFrame, test_from: date) -> DataFrame:
    """Train a next-day mean AQI model on dates before `test_from` and forecast the remaining dates."""
    device_days = _build_next_day_features(readings)
    is_test = col("event_date") >= test_from
    train_df = device_days.filter(~is_test).withColumn(
        "label", log_aqi(col("actual_aqi"))
    )
    predicted_level = _fit_linear_predictor(
        LinearRegression(regParam=_RIDGE_PENALTY), train_df, fallback=col("features")[0]
    )
    return device_days.filter(is_test).select(
        "device_id",
        "event_date",
        "actual_aqi",
        _level_to_aqi(predicted_level).alias("predicted_aqi"),
    )


def unhealthy_risk(readings: DataFrame, test_from: date) -> DataFrame:
    """Train on dates before `test_from` and predict the next-day probability of an unhealthy reading for the rest."""
    device_days = _build_next_day_features(readings)
    is_test = col("event_date") >= test_from
    train_df = device_days.filter(~is_test).withColumn(
        "label", col("was_unhealthy").cast("double")
    )
    peak_over_threshold = col("features")[1] - math.log1p(UNHEALTHY_AQI_THRESHOLD)
    log_odds = _fit_linear_predictor(
        LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4),
        train_df,
        fallback=peak_over_threshold,
    )
    risk = 1 / (1 + exp(-log_odds))
    return device_days.filter(is_test).select(
        "device_id", "event_date", "was_unhealthy", risk.alias("risk")
    )


def _with_adjacent_level_stats(readings: DataFrame, test_from: datetime) -> DataFrame:
    """Add log AQI statistics over the device's adjacent readings, excluding the current row.

    `middle` is their median and `near` their weighted mean. Weights decrease with distance in time
    and with deviation from the median; `evidence` is the sum of the weights. Rows before `test_from`
    ignore readings at or after it, which prevents test data from leaking into training.
    """
    offsets = [
        offset
        for offset in range(-_ADJACENT_READINGS, _ADJACENT_READINGS + 1)
        if offset
    ]
    sample = when(
        isnotnull("aqi"), struct(log_aqi(col("aqi")).alias("level"), "event_timestamp")
    )

    def is_usable_sample(adjacent: Column) -> Column:
        is_test = col("event_timestamp") >= timestamp_literal(test_from)
        return adjacent.isNotNull() & (
            is_test | (adjacent["event_timestamp"] < timestamp_literal(test_from))
        )

    def collect_adjacent_samples(window: WindowSpec) -> dict[str, Column]:
        samples = array(*(lag("sample", offset).over(window) for offset in offsets))
        return {"around": sort_array(F.filter(samples, is_usable_sample))}

    with_adjacent = with_bounded_window_columns(
        slice_by_device(readings).withColumn("sample", sample),
        ["device_id"],
        TIME_ORDER,
        collect_adjacent_samples,
        before=_ADJACENT_READINGS,
        after=_ADJACENT_READINGS,
    )
    median_sql = "(get(around, (size(around) - 1) div 2).level + get(around, size(around) div 2).level) / 2"
    hours_apart_sql = f"abs(unix_micros(other.event_timestamp) - unix_micros(event_timestamp)) / {to_micros(HOUR)}"
    weight_sql = f"1 / (pow(0.25 + {hours_apart_sql}, 2) * (1 + pow(3 * (other.level - middle), 2)))"
    return (
        with_adjacent.withColumn("middle", expr(median_sql))
        .withColumn(
            "evidence",
            expr(f"aggregate(around, 0D, (sum, other) -> sum + {weight_sql})"),
        )
        .withColumn(
            "weighted",
            expr(
                f"aggregate(around, 0D, (sum, other) -> sum + {weight_sql} * other.level)"
            ),
        )
        .select(
            *readings.columns,
            "middle",
            "evidence",
            try_divide("weighted", "evidence").alias("near"),
        )
    )


def _with_reading_features(
    readings: DataFrame, baselines: DataFrame, test_from: datetime
) -> DataFrame:
    """Add `features` from adjacent readings, relying on the device baseline and time of day when their weight is low."""
    with_stats = _with_adjacent_level_stats(readings, test_from)
    joined = salted_join(
        with_stats, baselines, "device_id", col("id"), "left", busy_in=readings
    )
    baseline = coalesce("usual_level", "middle", lit(_PRIOR_LEVEL))
    local_mean = coalesce("near", baseline)
    local_median = coalesce("middle", baseline)
    confidence = col("evidence") / (1 + col("evidence"))
    time_of_day = 2 * math.pi * unix_micros("event_timestamp") / to_micros(DAY)
    features = array(
        local_mean,
        local_median,
        baseline,
        confidence * (local_mean - baseline),
        confidence * (local_median - baseline),
        (1 - confidence) * sin(time_of_day),
        (1 - confidence) * cos(time_of_day),
    )
    return joined.select(*readings.columns, features.alias("features"))


def estimated_aqi(readings: DataFrame, test_from: datetime) -> DataFrame:
    """Train on readings before `test_from`, impute missing AQI, and estimate all test readings for evaluation."""
    timestamped = filter_timestamped(readings, "aqi")
    is_train = isnotnull("aqi") & (
        col("event_timestamp") < timestamp_literal(test_from)
    )
    baselines = (
        timestamped.filter(is_train)
        .groupBy("device_id")
        .agg(avg(log_aqi(col("aqi"))).alias("usual_level"))
    )
    features_df = checkpoint_df(
        _with_reading_features(timestamped, baselines, test_from)
    )
    train_df = features_df.filter(is_train).withColumn("label", log_aqi(col("aqi")))
    predicted_level = _fit_linear_predictor(
        LinearRegression(regParam=_RIDGE_PENALTY), train_df, fallback=col("features")[0]
    )
    return features_df.filter(~is_train).select(
        "id", "device_id", "aqi", _level_to_aqi(predicted_level).alias("estimated_aqi")
    )
