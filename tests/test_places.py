"""Check geospatial operators against brute force on dense clusters, long chains, the antimeridian and the poles."""

from datetime import timedelta
from random import Random

import numpy as np
import pytest

from airledger.functions.geo import EARTH_RADIUS_M
from airledger.operators import homes, maps, proximity
from airledger.queries.catalog import QUERIES
from tests.building import NOON, reading, make_readings_df, write_tables
from tests.comparing import assert_same_rows, collect_rows, run_sql, get_reference_sql


def around(
    rng: Random, latitude: float, longitude: float, stddev: float, count: int
) -> list[tuple[float, float]]:
    """Sample normally distributed positions around a point, with `stddev` in degrees."""
    return [
        (
            min(rng.gauss(latitude, stddev), 90.0),
            (rng.gauss(longitude, stddev) + 180) % 360 - 180,
        )
        for _ in range(count)
    ]


def make_reading_per_device(
    positions: list[tuple[float, float]], aqi=lambda: 180
) -> list[tuple]:
    return [
        reading(id, f"d{id:04d}", NOON, aqi(), None, *position)
        for id, position in enumerate(positions)
    ]


@pytest.fixture(scope="module")
def crowd_dir(spark, tmp_path_factory) -> str:
    """Write skewed readings: a third of the devices at one point, with more nearby and at its radius boundary."""
    rng = Random(1)
    positions = around(rng, 10, 179.999, 0, 300) + around(rng, 10, 179.999, 0.003, 250)
    positions += around(rng, 10.0045, 179.999, 0.00005, 150) + around(
        rng, 89.999, 0, 0.002, 100
    )
    positions += around(rng, -33, 20, 0.03, 100)
    rows = make_reading_per_device(positions, aqi=lambda: rng.randint(0, 200))
    return write_tables(tmp_path_factory.mktemp("crowd"), {"sensor_readings": rows})


@pytest.mark.parametrize(
    "limit",
    [proximity.MAX_DIRECT_CANDIDATES, 256],
    ids=["whole tiles", "divided tiles"],
)
@pytest.mark.parametrize("name", ["neighbour_aqi_comparison", "discover_sites"])
def test_proximity_queries_match_brute_force_on_dense_clusters(
    spark, crowd_dir, monkeypatch, name, limit
):
    monkeypatch.setattr(proximity, "MAX_DIRECT_CANDIDATES", limit)
    assert_same_rows(
        QUERIES[name](spark, crowd_dir), run_sql(get_reference_sql(name), crowd_dir)
    )


@pytest.mark.parametrize("links_per_batch", ["10000", "50"])
def test_chain_across_tiles_and_antimeridian_forms_one_site_and_one_hotspot(
    spark, configure, links_per_batch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": links_per_batch})
    chain = [
        (0.001, (175 + (step + 0.5) / 256 + 180) % 360 - 180) for step in range(3000)
    ]
    readings_df = make_readings_df(
        spark,
        make_reading_per_device(Random(1).sample(chain, len(chain)) + [(0.1, 175.0)]),
    )
    sites_df = (
        proximity.cluster_devices_into_sites(readings_df)
        .select("site_id", "site_devices")
        .distinct()
    )
    assert dict(collect_rows(sites_df)) == {"d0000": 3000, "d3000": 1}
    hotspots_df = (
        maps.find_hotspots(readings_df)
        .select("hotspot_col", "hotspot_cells")
        .distinct()
    )
    assert dict(collect_rows(hotspots_df)) == {-180 * 256: 3000, 175 * 256: 1}


def test_daily_centers_handle_antimeridian_and_are_null_for_antipodal_points(spark):
    tomorrow = NOON + timedelta(days=1)
    fixes = [
        (NOON, 10.0, 179.9),
        (NOON, 10.0, -179.7),
        (tomorrow, 10.0, 20.0),
        (tomorrow, -10.0, -160.0),
    ]
    rows = [
        reading(id, time=time, latitude=lat, longitude=lon)
        for id, (time, lat, lon) in enumerate(fixes)
    ]
    centers = dict(
        collect_rows(
            maps.compute_daily_centers(make_readings_df(spark, rows)).select(
                "event_date", "center_longitude"
            )
        )
    )
    assert centers == {NOON.date(): pytest.approx(-179.9), tomorrow.date(): None}


def vectors(positions) -> np.ndarray:
    lat, lon = np.radians(positions).T
    return np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=-1
    )


def mean_distances(points: np.ndarray, fixes: np.ndarray) -> np.ndarray:
    diff_norms, sum_norms = (
        np.linalg.norm(points[:, None] + sign * fixes, axis=2) for sign in (-1, 1)
    )
    return 2 * EARTH_RADIUS_M * np.arctan2(diff_norms, sum_norms).mean(axis=1)


def estimate_min_mean_distance(fixes: np.ndarray) -> float:
    """Estimate the minimum mean distance by random search from the best fix, with a decaying step size."""
    rng = np.random.default_rng(1)
    candidates = fixes
    step_size = 2.0
    for _ in range(100):
        best = candidates[mean_distances(candidates, fixes).argmin()]
        candidates = np.vstack([best, best + step_size * rng.normal(size=(40, 3))])
        candidates = candidates / np.linalg.norm(candidates, axis=1, keepdims=True)
        step_size = step_size * 0.8
    return mean_distances(candidates, fixes).min()


@pytest.mark.parametrize("fixes_per_block", [homes.FIXES_PER_BLOCK, 32])
def test_home_positions_match_brute_force_accuracy(spark, monkeypatch, fixes_per_block):
    monkeypatch.setattr(homes, "FIXES_PER_BLOCK", fixes_per_block)
    rng = Random(1)
    fixes = {
        "once": [(5.0, 5.0)],
        "still": around(rng, 51.5, 0, 0, 100),
        "strays": around(rng, 51.5, 0, 1e-4, 200) + around(rng, 0, 90, 20, 10),
        "date line": around(rng, -16.8, 180, 1e-4, 100),
        "pole": around(rng, 90, 0, 1e-3, 100),
        "moved": around(rng, 48, 11, 1e-4, 101) + around(rng, 48.2, 11.3, 1e-4, 100),
        "commutes": [(48 + step / 1000, 11.0) for step in range(150)],
        "opposite": [(10.0, 20.0), (-10.0, -160.0)],
        "everywhere": [
            (rng.uniform(-80, 80), rng.uniform(-180, 180)) for _ in range(200)
        ],
    }
    device_positions = [
        (device, position)
        for device, positions in fixes.items()
        for position in [*positions, (0.0, 0.0)]
    ]
    rows = [
        reading(id, device, None, None, None, *position)
        for id, (device, position) in enumerate(device_positions)
    ]
    actual = collect_rows(homes.estimate_home_positions(make_readings_df(spark, rows)))
    assert {row[0]: row[1] for row in actual} == {
        device: len(positions) for device, positions in fixes.items()
    }
    for device, _, *home, distance in actual:
        assert distance == pytest.approx(
            mean_distances(vectors([home]), vectors(fixes[device]))[0], abs=0.01
        )
        assert (
            distance <= estimate_min_mean_distance(vectors(fixes[device])) * 1.001 + 0.1
        ), device
