"""Per-device time series analysis: gaps, episodes, resampling, spikes and trends."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_from_unix_date,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    min_by,
    regr_intercept,
    regr_slope,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from airledger.functions.instants import (
    DAY,
    HOUR,
    MINUTE,
    floor_div,
    timestamp_literal,
    to_micros,
    micros_between,
    period_number,
)
from airledger.functions.severity import UNHEALTHY_AQI_THRESHOLD, aqi_severity
from airledger.operators.ordering import (
    aggregate_runs,
    slice_skewed_keys,
    with_bounded_window_columns,
)

TIME_ORDER = ("event_timestamp", "id")


def filter_timestamped(readings: DataFrame, *columns: str) -> DataFrame:
    """Select the id, device, timestamp and given columns of readings with a non-null timestamp."""
    return readings.filter(isnotnull("event_timestamp")).select(
        "id", "device_id", "event_timestamp", *columns
    )


def filter_timestamped_aqi(readings: DataFrame, *columns: str) -> DataFrame:
    """Return readings with a non-null timestamp and AQI."""
    return filter_timestamped(readings, "aqi", *columns).filter(isnotnull("aqi"))


def slice_by_device(readings: DataFrame) -> DataFrame:
    """Slice timestamped readings for ordered per-device processing, splitting skewed devices."""
    return slice_skewed_keys(
        readings, "device_id", TIME_ORDER, period_number("event_timestamp", HOUR)
    )


def find_reporting_gaps(
    readings: DataFrame, gap_threshold: timedelta = HOUR
) -> DataFrame:
    """Find gaps longer than `gap_threshold` between a device's consecutive readings.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last timestamps matter.
    """
    buckets = (
        filter_timestamped(readings)
        .groupBy("device_id", period_number("event_timestamp", gap_threshold))
        .agg(
            F.min("event_timestamp").alias("gap_end"),
            F.max("event_timestamp").alias("last_time"),
        )
    )
    gap_start = lag("last_time").over(
        Window.partitionBy("device_id").orderBy("gap_end")
    )
    gap_micros = micros_between("gap_start", "gap_end")
    return (
        buckets.select("device_id", gap_start.alias("gap_start"), "gap_end")
        .filter(gap_micros > to_micros(gap_threshold))
        .withColumn("gap_seconds", gap_micros / 1e6)
    )


def _run_span_columns() -> list[Column]:
    return [
        col("first.id").alias("first_id"),
        col("device_id"),
        col("first.event_timestamp").alias("started_at"),
        col("last.event_timestamp").alias("ended_at"),
        col("readings"),
    ]


def find_unhealthy_episodes(
    readings: DataFrame,
    max_gap: timedelta = 30 * MINUTE,
    aqi_threshold: int = UNHEALTHY_AQI_THRESHOLD,
) -> DataFrame:
    """Find runs of a device's readings above `aqi_threshold`, each within `max_gap` of the previous one."""

    def is_same_run(previous: Column, current: Column) -> Column:
        # Group healthy readings into runs too, to avoid creating one group per reading.
        is_unhealthy = current["aqi"] > aqi_threshold
        is_within_gap = micros_between(
            previous["event_timestamp"], current["event_timestamp"]
        ) <= to_micros(max_gap)
        return (is_unhealthy == (previous["aqi"] > aqi_threshold)) & (
            is_within_gap | ~is_unhealthy
        )

    aqi = col("aqi")
    aggs = {
        "readings": (lit(1), F.sum),
        "peak_aqi": (aqi, F.max),
        "aqi_sum": (aqi, F.sum),
    }
    return (
        aggregate_runs(
            slice_by_device(filter_timestamped_aqi(readings)),
            "device_id",
            [*TIME_ORDER, "aqi"],
            is_same_run,
            aggs,
        )
        .filter(col("peak_aqi") > aqi_threshold)
        .select(
            *_run_span_columns(),
            "peak_aqi",
            (col("aqi_sum") / col("readings")).alias("avg_aqi")
        )
    )


def find_stuck_runs(readings: DataFrame, min_timestamps: int = 5) -> DataFrame:
    """Find runs of identical AQI and temperature spanning at least `min_timestamps` distinct timestamps."""

    def is_same_run(previous: Column, current: Column) -> Column:
        return (previous["aqi"] == current["aqi"]) & (
            previous["temperature"] == current["temperature"]
        )

    sliced = slice_by_device(filter_timestamped(readings, "aqi", "temperature"))
    return (
        aggregate_runs(
            sliced,
            "device_id",
            [*TIME_ORDER, "aqi", "temperature"],
            is_same_run,
            {"readings": (lit(1), F.sum)},
        )
        .filter(
            (col("instants") >= min_timestamps)
            & isnotnull("first.aqi")
            & isnotnull("first.temperature")
        )
        .select(*_run_span_columns(), "first.aqi", "first.temperature")
    )


def compute_time_in_severity(
    readings: DataFrame, max_hold: timedelta = 15 * MINUTE
) -> DataFrame:
    """Compute the seconds spent in each severity band per device and date.

    Each reading is carried forward until the next one, for at most `max_hold`.
    """
    with_next_time = with_bounded_window_columns(
        slice_by_device(filter_timestamped(readings, "aqi")),
        ["device_id"],
        TIME_ORDER,
        lambda window: {"next_time": lead("event_timestamp").over(window)},
        after=1,
    )
    start = col("start")
    end = col("end")
    day = col("day")
    day_micros = to_micros(DAY)
    overlap_micros = least(end, (day + 1) * day_micros) - greatest(
        start, day * day_micros
    )
    return (
        with_next_time.withColumn("start", unix_micros("event_timestamp"))
        .withColumn("end", least(unix_micros("next_time"), start + to_micros(max_hold)))
        .filter(end > start)
        .withColumn(
            "day",
            explode(
                sequence(floor_div(start, day_micros), floor_div(end - 1, day_micros))
            ),
        )
        .groupBy(
            "device_id",
            date_from_unix_date(day.cast("int")).alias("event_date"),
            aqi_severity(col("aqi")).alias("aqi_severity"),
        )
        .agg((F.sum(overlap_micros) / 1e6).alias("seconds_held"))
    )


def interpolate_hourly_aqi(readings: DataFrame, max_empty_hours: int = 6) -> DataFrame:
    """Compute hourly mean AQI per device, linearly interpolating gaps of up to `max_empty_hours`."""
    hourly_means = (
        filter_timestamped_aqi(readings)
        .groupBy("device_id", period_number("event_timestamp", HOUR).alias("hour"))
        .agg(count("*").alias("readings"), avg("aqi").alias("mean"))
    )
    window = Window.partitionBy("device_id").orderBy("hour")
    hour = col("hour")
    mean = col("mean")
    step = col("step")
    steps = col("steps")
    hours_to_next = lead(hour).over(window) - hour
    segments = hourly_means.withColumns(
        {
            "steps": when(
                hours_to_next <= max_empty_hours + 1, hours_to_next
            ).otherwise(1),
            "rise": coalesce(lead(mean).over(window) - mean, lit(0.0)),
        }
    )
    return segments.withColumn("step", explode(sequence(lit(0), steps - 1))).select(
        "device_id",
        timestamp_micros((hour + step) * to_micros(HOUR)).alias("hour_start"),
        when(step == 0, col("readings")).otherwise(0).alias("readings"),
        (mean + col("rise") * step / steps).alias("hourly_aqi"),
        (step > 0).alias("is_filled"),
    )


def downsample_readings(
    readings: DataFrame, bucket_duration: timedelta = HOUR
) -> DataFrame:
    """Downsample for line charts (M4): keep the first, last, lowest and highest reading per device and time bucket."""
    reading = struct(*TIME_ORDER, "aqi")
    selected_points = array(
        F.min(reading),
        F.max(reading),
        min_by(reading, struct("aqi", *TIME_ORDER)),
        min_by(reading, struct(-col("aqi").cast("bigint"), *TIME_ORDER)),
    )
    return (
        filter_timestamped_aqi(readings)
        .groupBy("device_id", period_number("event_timestamp", bucket_duration))
        .agg(selected_points.alias("kept"))
        .select("device_id", inline(array_distinct("kept")))
        .select("id", "device_id", "event_timestamp", "aqi")
    )


def detect_spikes(
    readings: DataFrame, lookback: int = 10, factor: float = 2.0
) -> DataFrame:
    """Find readings above `factor` times the median AQI of the device's previous `lookback` readings.

    Readings without a full lookback window or a positive median are skipped.
    """
    with_history = with_bounded_window_columns(
        slice_by_device(filter_timestamped_aqi(readings)),
        ["device_id"],
        TIME_ORDER,
        lambda window: {
            "earlier": sort_array(
                collect_list("aqi").over(window.rowsBetween(-lookback, -1))
            )
        },
        before=lookback,
    )
    median = (
        get("earlier", (lookback - 1) // 2).cast("double")
        + get("earlier", lookback // 2)
    ) / 2
    baseline = col("baseline_aqi")
    return (
        with_history.filter(size("earlier") == lookback)
        .select(
            "id", "device_id", "event_timestamp", "aqi", median.alias("baseline_aqi")
        )
        .filter((baseline > 0) & (col("aqi") > factor * baseline))
    )


def fit_linear_trend(
    readings: DataFrame, since: datetime, until: datetime, min_span: timedelta = DAY
) -> DataFrame:
    """Fit a least-squares AQI trend per device over [since, until).

    The slope and intercept are null if the device's readings span less than `min_span`.
    """
    event_time = col("event_timestamp")
    elapsed_days = micros_between(timestamp_literal(since), event_time) / to_micros(DAY)
    has_min_span = micros_between(F.min(event_time), F.max(event_time)) >= to_micros(
        min_span
    )
    return (
        filter_timestamped_aqi(readings)
        .filter(
            (event_time >= timestamp_literal(since))
            & (event_time < timestamp_literal(until))
        )
        .groupBy("device_id")
        .agg(
            count("*").alias("readings"),
            when(has_min_span, regr_slope("aqi", elapsed_days)).alias("slope_per_day"),
            when(has_min_span, regr_intercept("aqi", elapsed_days)).alias("start_aqi"),
        )
    )
