"""Validate sketches against exact results, and models against held-out days and injected faults."""

import math
from datetime import timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, isnotnull, lit, when

from airledger.operators import faults, forecasts, profiles, sketches
from airledger.queries import common, estimates
from airledger.queries.common_sql import SILVER, day, timestamp_to_millis
from airledger.queries.timeline import BACKTEST_FROM
from airledger.schemas import DEVICE_TEMPLATES
from tests.building import make_df, reading, make_readings_df, utc
from tests.comparing import collect_rows, run_sql

TEST_DAY = BACKTEST_FROM.date()
DEVICE_DAYS = f"""
SELECT *, if(lag(event_date) OVER by_day = event_date - 1, lag(mean) OVER by_day, NULL) AS mean_before
FROM (SELECT device_id, {day("event_timestamp")} AS event_date, avg(aqi) AS mean, max(aqi) > 150 AS is_unhealthy
    FROM sensor_readings WHERE aqi IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY ALL)
WINDOW by_day AS (PARTITION BY device_id ORDER BY event_date)"""


@pytest.fixture(params=["sample_dir", "large_dir"])
def fleet_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def join_with_exact(
    result_df, exact_pdf: pd.DataFrame, join_keys: list[str]
) -> pd.DataFrame:
    """Join a result to the exact values, asserting that their keys match one-to-one."""
    joined_pdf = (
        result_df.toArrow()
        .to_pandas()
        .merge(exact_pdf, "outer", join_keys, indicator=True, validate="one_to_one")
    )
    assert (joined_pdf["_merge"] == "both").all()
    return joined_pdf


def assert_percentiles(groups_pdf: pd.DataFrame, quantiles: dict[str, float]) -> None:
    for _, group in groups_pdf.iterrows():
        values = group["all_values"]
        assert group["readings"] == len(values)
        assert group[list(quantiles)].is_monotonic_increasing
        for column, quantile in quantiles.items():
            assert group[column] in values
            assert (
                (values < group[column]).mean() - 0.005
                <= quantile
                <= (values <= group[column]).mean() + 0.005
            )


def test_aqi_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = "SELECT device_id, list(aqi) AS all_values FROM sensor_readings WHERE aqi NOTNULL GROUP BY ROLLUP (1)"
    exact_pdf = run_sql(sql, data_dir).to_pandas()
    groups_pdf = join_with_exact(
        estimates.approx_aqi_percentiles(spark, data_dir), exact_pdf, ["device_id"]
    )
    assert_percentiles(groups_pdf, {"p50_aqi": 0.5, "p90_aqi": 0.9, "p99_aqi": 0.99})


def test_delay_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = f"""SELECT {day("kafka_ingest_at")} AS ingest_date,
        list({timestamp_to_millis("kafka_ingest_at")} - {timestamp_to_millis("event_timestamp")}) AS all_values
    FROM ({SILVER}) WHERE op_type = 'c' AND event_timestamp NOTNULL AND kafka_ingest_at NOTNULL GROUP BY ALL"""
    exact_pdf = run_sql(sql, data_dir).to_pandas()
    groups_pdf = join_with_exact(
        estimates.approx_delay_percentiles(spark, data_dir), exact_pdf, ["ingest_date"]
    )
    assert_percentiles(
        groups_pdf, {"p50_delay_ms": 0.5, "p95_delay_ms": 0.95, "p99_delay_ms": 0.99}
    )
    assert groups_pdf["max_delay_ms"].equals(groups_pdf["all_values"].map(max))


def test_small_fleets_are_counted_exactly(spark, data_dir):
    sql = f"""WITH seen AS (SELECT device_id, {day("event_timestamp")} AS seen_on FROM sensor_readings)
    SELECT event_date, count(*) FILTER (seen_on = event_date), count(DISTINCT device_id) FILTER (seen_on = event_date),
        count(DISTINCT device_id)
    FROM (SELECT DISTINCT seen_on AS event_date FROM seen) JOIN seen ON seen_on BETWEEN event_date - 6 AND event_date
    GROUP BY ALL"""
    assert sorted(
        collect_rows(estimates.approx_active_devices(spark, data_dir))
    ) == sorted(collect_rows(run_sql(sql, data_dir)))


def test_large_fleets_are_estimated_within_five_percent(spark):
    # Each day has 100,000 devices, of which half were active the day before.
    readings_df = spark.range(900_000).selectExpr(
        "string(id - id div 100000 * 50000) AS device_id",
        "timestamp_seconds(id div 100000 * 86400) AS event_timestamp",
    )
    for index, (_, _, daily, weekly) in enumerate(
        sorted(collect_rows(sketches.active_devices(readings_df)))
    ):
        assert (daily, weekly) == pytest.approx(
            (100_000, 100_000 + 50_000 * min(index, 6)), rel=0.05
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = """CASE WHEN id % 3 = 0 THEN 'flood' WHEN id % 300 IN (1, 2, 4) THEN 'one percent'
        WHEN id % 300 IN (5, 7) THEN 'too few' ELSE string(id) END"""
    messages_df = spark.range(300_000).selectExpr(
        "0 AS kafka_partition", f"{key_expr} AS message_key"
    )
    heavy_hitters_df = sketches.find_heavy_hitters(
        messages_df.union(messages_df.withColumn("message_key", lit(None)))
    )
    counts = dict(
        collect_rows(heavy_hitters_df.select("message_key", "estimated_messages"))
    )
    assert counts == pytest.approx({"flood": 100_000, "one percent": 3_000}, abs=600)


def test_forecast_beats_mean_baseline_and_is_comparable_to_persistence(
    spark, fleet_dir
):
    daily_pdf = run_sql(DEVICE_DAYS, fleet_dir).to_pandas()
    is_test = daily_pdf["event_date"] >= TEST_DAY
    joined_pdf = join_with_exact(
        estimates.forecast_daily_aqi(spark, fleet_dir),
        daily_pdf[is_test].dropna(),
        ["device_id", "event_date"],
    )
    assert np.allclose(joined_pdf["actual_aqi"], joined_pdf["mean"])
    predictions = (
        joined_pdf["predicted_aqi"],
        daily_pdf[~is_test]["mean"].mean(),
        joined_pdf["mean_before"],
    )
    model_mae, mean_baseline_mae, persistence_mae = (
        (joined_pdf["mean"] - prediction).abs().mean() for prediction in predictions
    )
    assert model_mae <= 0.9 * mean_baseline_mae and model_mae <= 1.1 * persistence_mae


def test_unhealthy_day_risk_meets_auc_threshold(spark, fleet_dir):
    daily_pdf = run_sql(DEVICE_DAYS, fleet_dir).to_pandas()
    holdout_pdf = daily_pdf[daily_pdf["event_date"] >= TEST_DAY].dropna()
    joined_pdf = join_with_exact(
        estimates.unhealthy_day_risk(spark, fleet_dir),
        holdout_pdf,
        ["device_id", "event_date"],
    )
    assert (
        joined_pdf["was_unhealthy"].equals(joined_pdf["is_unhealthy"])
        and joined_pdf["risk"].between(0, 1).all()
    )
    positive_count = joined_pdf["is_unhealthy"].sum()
    negative_count = (~joined_pdf["is_unhealthy"]).sum()
    roc_auc = (
        joined_pdf["risk"].rank()[joined_pdf["is_unhealthy"]].mean()
        - (positive_count + 1) / 2
    ) / negative_count
    assert roc_auc >= 0.7


def test_estimated_aqi_beats_device_mean_baseline(spark, fleet_dir):
    readings_pdf = run_sql(
        "FROM sensor_readings WHERE event_timestamp NOTNULL", fleet_dir
    ).to_pandas()
    is_train = readings_pdf["aqi"].notna() & (
        readings_pdf["event_timestamp"] < BACKTEST_FROM
    )
    joined_pdf = join_with_exact(
        estimates.estimate_missing_aqi(spark, fleet_dir),
        readings_pdf[~is_train][["id"]],
        ["id"],
    )
    train_pdf = readings_pdf[is_train]
    baseline = (
        joined_pdf["device_id"]
        .map(train_pdf.groupby("device_id")["aqi"].mean())
        .fillna(train_pdf["aqi"].mean())
    )
    assert (joined_pdf["estimated_aqi"] - joined_pdf["aqi"]).abs().mean() <= 0.8 * (
        baseline - joined_pdf["aqi"]
    ).abs().mean()


@pytest.mark.parametrize("model", [forecasts.daily_forecast, forecasts.unhealthy_risk])
def test_daily_models_do_not_leak_same_day_or_future_data(spark, sample_dir, model):
    readings_df = common.readings(spark, sample_dir)
    is_test = col("event_timestamp") >= BACKTEST_FROM
    perturbed_df = readings_df.withColumn(
        "aqi", col("aqi") + when(is_test, 200).otherwise(0)
    )
    predictions = [
        {
            row[0]: row[-1]
            for row in collect_rows(
                model(df, TEST_DAY).where(col("event_date") == TEST_DAY)
            )
        }
        for df in (readings_df, perturbed_df)
    ]
    assert predictions[0] and predictions[0] == pytest.approx(predictions[1])


def test_estimated_aqi_has_no_target_leakage(spark, sample_dir):
    readings_df = common.readings(spark, sample_dir)
    holdout_df = readings_df.where(
        isnotnull("aqi") & (col("event_timestamp") >= BACKTEST_FROM)
    )
    is_selected = col("id").isin(
        *dict(collect_rows(holdout_df.groupBy("device_id").agg(F.min("id")))).values()
    )
    perturbed_df = readings_df.withColumn(
        "aqi", when(is_selected, 444).otherwise(col("aqi"))
    )
    predictions = [
        dict(
            collect_rows(
                forecasts.estimated_aqi(df, BACKTEST_FROM)
                .where(is_selected)
                .select("id", "estimated_aqi")
            )
        )
        for df in (readings_df, perturbed_df)
    ]
    assert predictions[0] and predictions[0] == pytest.approx(predictions[1])


def test_clusters_are_compact_and_devices_are_assigned_to_nearest_centroid(
    spark, fleet_dir
):
    devices_pdf = (
        estimates.device_profile_clusters(spark, fleet_dir).toArrow().to_pandas()
    )
    shares = devices_pdf[list(profiles.SHARE_COLUMNS)]
    centroids = shares.groupby(devices_pdf["cluster_no"]).mean()
    squared_distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert np.allclose(shares.sum(axis=1), 1) and list(centroids.index) == [0, 1, 2, 3]
    assert (
        squared_distances.argmin(axis=1) == devices_pdf["cluster_no"]
    ).mean() >= 0.95
    assert (
        squared_distances[devices_pdf.index, devices_pdf["cluster_no"]].sum()
        <= ((shares - shares.mean()) ** 2).to_numpy().sum() / 2
    )


def test_identical_profiles_share_a_cluster(spark):
    readings_df = make_readings_df(
        spark,
        [reading(id, device=f"d{id % 3}") for id in range(60)] + [reading(60, "rare")],
    )
    assert [
        row[-1]
        for row in collect_rows(profiles.cluster_devices_by_exposure(readings_df))
    ] == [0, 0, 0]


def test_missing_values_are_flagged_only_when_unusual_for_the_device(spark):
    start, rows = utc("2026-01-01"), []
    for hour in range(10 * 24):
        for device, is_missing in {
            "patchy": hour % 2,
            "sound": hour % 2 and hour // 24 == 6,
        }.items():
            rows.append(
                reading(
                    len(rows),
                    device,
                    start + timedelta(hours=hour),
                    None if is_missing else 40 + hour % 24,
                )
            )
    scores_df = faults.compute_fault_scores(
        make_readings_df(spark, rows), make_df(spark, [], DEVICE_TEMPLATES)
    )
    flagged_df = scores_df.where(isnotnull("likely_fault")).select(
        "device_id", F.day("event_date"), "likely_fault"
    )
    assert collect_rows(flagged_df) == [("sound", 7, "missing_values")]


def test_detects_injected_faults_and_ignores_site_wide_smog(spark):
    rng = Random(1)
    start = utc("2026-01-01")
    smog_day = 5
    injected_faults = {
        ("d0", 3): ("aqi_shift", lambda aqi, temperature: (aqi * 4, temperature)),
        ("d1", 7): (
            "temperature_shift",
            lambda aqi, temperature: (aqi, temperature + 15),
        ),
        ("d2", 8): ("stuck_values", lambda aqi, temperature: (45, 12.0)),
        ("d3", 2): ("missing_values", lambda aqi, temperature: (None, temperature)),
        ("d4", 9): ("impossible_values", lambda aqi, temperature: (aqi, -999.0)),
    }
    devices, rows = [f"d{n}" for n in range(6)], []
    for device in devices:
        for hour in range(12 * 24):
            aqi = round(
                45 * math.exp(rng.gauss(0, 0.2)) * (5 if hour // 24 == smog_day else 1)
            )
            values = aqi, rng.gauss(12, 1)
            if (device, hour // 24) in injected_faults:
                values = injected_faults[device, hour // 24][1](*values)
            rows.append(
                reading(
                    len(rows),
                    device,
                    start + timedelta(hours=hour),
                    values[0],
                    f"{values[1]:.2f}",
                )
            )
    templates_df = make_df(spark, [("site", None, None, devices)], DEVICE_TEMPLATES)
    flagged_df = faults.compute_fault_scores(
        make_readings_df(spark, rows), templates_df
    ).where(isnotnull("likely_fault"))
    detected_faults = collect_rows(
        flagged_df.select(
            "device_id", datediff("event_date", lit(start.date())), "likely_fault"
        )
    )
    assert sorted(detected_faults) == [
        (*device_day, fault) for device_day, (fault, _) in injected_faults.items()
    ]
