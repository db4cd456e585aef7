"""Test that limit checks for devices in hundreds of templates match brute-force results without an all-pairs join."""

from random import Random

import pytest
from pyspark.sql.functions import lit

from airledger.functions.geo import unit_vector
from airledger.operators import limits
from airledger.queries.catalog import QUERIES
from tests.building import (
    NOON,
    make_df,
    make_telemetry_message,
    payload,
    reading,
    write_tables,
)
from tests.comparing import (
    assert_same_rows,
    collect_rows,
    run_sql,
    get_reference_sql,
    get_tolerance,
)

INFINITY = float("inf")
DEVICES = ["everywhere", "unfenced", "never right", "local", "unlisted"]


def random_antimeridian_point(rng: Random, stddev: float) -> tuple[float, float]:
    return rng.gauss(10, stddev), rng.gauss(0, stddev) % 360 - 180


def make_metric_ranges(low: float | None, high: float | None) -> tuple:
    return (low, high, "int"), (low, high, "float")


@pytest.fixture(scope="module")
def widely_listed_dir(spark, tmp_path_factory) -> str:
    rng = Random(1)
    templates = [
        ("open", None, make_metric_ranges(None, 5.0), ["unfenced"]),
        ("own", (10.0, 180.0, 9000), None, ["local"]),
    ]
    for index in range(300):
        site = (*random_antimeridian_point(rng, 0.1), rng.choice([-5, 0, 300, 2000]))
        low = rng.randrange(0, 200, 20)
        templates.append(
            (
                f"site {index}",
                site,
                make_metric_ranges(low, low + rng.randint(0, 9)),
                DEVICES[:2],
            )
        )
        templates.append(
            (
                f"upside down {index}",
                site,
                make_metric_ranges(low, low - 1),
                ["never right"],
            )
        )
    readings, messages = [], []
    for id in range(3000):
        device = rng.choice(DEVICES)
        aqi = rng.choice([None, *range(-5, 200)])
        latitude, longitude = random_antimeridian_point(
            rng, rng.choice([0, 0.1, 0.1, 0.1, 1, 60])
        )
        readings.append(
            reading(
                id, device, NOON, aqi, f"{rng.uniform(-5, 60):.1f}", latitude, longitude
            )
        )
        messages += [
            make_telemetry_message(
                id, payload(device_id=device, latitude=latitude, longitude=longitude)
            )
        ] * rng.choice([1, 1, 2])
    tables = {
        "device_templates": templates,
        "sensor_readings": readings,
        "telemetry_messages": messages,
    }
    return write_tables(tmp_path_factory.mktemp("widely-listed"), tables)


@pytest.mark.parametrize("name", ["template_conformance", "stream_geofence_alerts"])
def test_reduced_limits_match_all_pairs_reference(spark, widely_listed_dir, name):
    expected = run_sql(get_reference_sql(name), widely_listed_dir)
    assert expected.num_rows > 1000
    assert_same_rows(
        QUERIES[name](spark, widely_listed_dir), expected, get_tolerance(name)
    )


def test_disallowed_intervals_are_complement_of_merged_ranges(spark):
    bounds_type = "struct<min_value: double, max_value: double>"
    allowed_ranges = [
        (0.0, 50.0),
        (10.0, 20.0),
        (50.0, 60.0),
        (70.0, 70.0),
        (90.0, 80.0),
        (100.0, float("nan")),
    ]
    schema = f"device_id string, metric_ranges struct<aqi: {bounds_type}, temperature: {bounds_type}>"
    intervals_df = limits.compute_disallowed_intervals(
        make_df(spark, [("a", (bounds, None)) for bounds in allowed_ranges], schema)
    )
    actual = sorted(collect_rows(intervals_df.select("metric", "above", "below")))
    assert actual == [("aqi", -INFINITY, 0), ("aqi", 60, 70), ("aqi", 70, 100)]


def test_zones_limit_candidate_geofences_per_reading(spark):
    coordinate_exprs = ("id % 30 / 100D AS latitude", "id div 30 / 100D AS longitude")
    grid_df = spark.range(900).selectExpr("'a' AS device_id", *coordinate_exprs)
    geofences_df = grid_df.select(
        "device_id", unit_vector().alias("center"), lit(300).alias("radius_meters")
    )
    zoned_df, zone_geofences_df = limits.assign_geofence_zones(
        grid_df.withColumn("position", unit_vector()), geofences_df
    )
    candidate_counts = [
        count
        for (count,) in collect_rows(
            zoned_df.join(zone_geofences_df, "zone")
            .groupBy("position")
            .count()
            .select("count")
        )
    ]
    assert (
        len(candidate_counts) == 900
        and max(candidate_counts) <= limits.MAX_DIRECT_LIMITS
    )
