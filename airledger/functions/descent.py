"""One step of the search for a geometric median on the sphere, in numpy, for use inside tasks.

`measure` adds up what some fixes say about a few trial points, and `advance` turns such sums into
the next trials. The sums of several blocks of fixes add up to those of all of them. Points are unit
vectors, distances are angles, and a direction on the ground is a complex number: east + i north.
"""

import sys

import numpy as np
from pyspark import cloudpickle

# Tasks receive this module with their code, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The mean distance may exceed the least possible by this share plus this angle, which is about 9 cm.
RELATIVE_TOLERANCE = 0.0009
ABSOLUTE_TOLERANCE = 1.4e-8
# No place is farther than this angle from the nearest of so many lattice points.
LATTICE_POINTS, LATTICE_REACH = 400, 0.14
SCALAR_SUMS = ("fixes", "distance", "hits", "hit_distance", "weight", "nearness")
VECTOR_SUMS = ("pull", "twist", "to_nearest")
SUM_COLUMNS = (
    *SCALAR_SUMS,
    *(f"{name}_{axis}" for name in VECTOR_SUMS for axis in ("east", "north")),
)

# Newton steps as (damping, stretch). Strong damping is safe; weak damping crosses the flat valley
# between two places at which a device has stood.
_DAMPINGS, _STRETCHES = np.array(
    [(0.25, 1), (0.03, 1), (0.001, 1), (1e-5, 0.25), (1e-5, 1), (1e-5, 4), (1e-5, 16)]
).T


def _convergence_tolerance(mean_distance: float) -> float:
    return RELATIVE_TOLERANCE * mean_distance + ABSOLUTE_TOLERANCE


def _tangent_basis(points: np.ndarray) -> np.ndarray:
    """For each point, the vector east plus i times the vector north."""
    x, y, z = points.T
    around = np.arctan2(y, x)
    cos, sin = np.cos(around), np.sin(around)
    return np.stack(
        [-sin - 1j * z * cos, cos - 1j * z * sin, 1j * np.hypot(x, y)], axis=-1
    )


def _normalize_vectors(points: np.ndarray) -> np.ndarray:
    return points / np.linalg.norm(points, axis=-1, keepdims=True)


def measure(fixes: np.ndarray, trials: np.ndarray, best_so_far: float) -> np.ndarray:
    """A row of SUM_COLUMNS per trial. Fixes within a small part of the tolerance count as hits on the trial."""
    bearings = _tangent_basis(trials) @ fixes.T
    aside = np.abs(bearings) + 1e-30
    distances = np.arctan2(aside, trials @ fixes.T)
    is_hit = (
        distances
        <= _convergence_tolerance(best_so_far if np.isfinite(best_so_far) else 0) / 4
    )
    directions = bearings * (~is_hit / aside)
    weights = ~is_hit / distances
    nearness = np.square(np.square(weights))
    plain = [
        np.ones_like(distances),
        distances,
        is_hit,
        distances * is_hit,
        weights,
        nearness,
    ]
    directed = [
        directions,
        directions * directions * weights,
        directions * (distances * nearness),
    ]
    sums, directed_sums = (
        np.stack([term.sum(axis=1) for term in terms], axis=1)
        for terms in (plain, directed)
    )
    return np.hstack([sums, directed_sums.view(float)])


def advance_median_search(
    trials: np.ndarray, sums: np.ndarray, best_so_far: float
) -> tuple[np.ndarray, float, bool]:
    """The best trial followed by the next ones around it, its mean distance, and whether the search is over.

    Hits resist a pull in any direction. The median lies within twice the mean distance, so the pull
    that is left bounds what could still be gained.
    """
    best = np.argmin(sums[:, SCALAR_SUMS.index("distance")])
    point = trials[best]
    means = sums[best] / sums[best, SCALAR_SUMS.index("fixes")]
    _, distance, hits, hit_distance, weight, nearness = means[: len(SCALAR_SUMS)]
    pull, twist, to_nearest = means[len(SCALAR_SUMS) :].view(complex)
    slope = max(abs(pull) - hits, 0)
    is_proven = slope == 0 or 2 * (
        hit_distance + slope * distance
    ) <= _convergence_tolerance(distance)
    if is_proven or distance >= best_so_far:
        return point[None], distance, True
    curvature = weight * (0.5 + _DAMPINGS)
    newton = (
        _STRETCHES
        * (curvature * pull + twist / 2 * pull.conjugate())
        / (curvature**2 - abs(twist / 2) ** 2)
    )
    # Weiszfeld's step always descends. The last step goes to the nearest fix, where a median often lies.
    steps = np.append(
        np.append(newton, pull / weight) * slope / abs(pull), to_nearest / nearness
    )
    moved = point + np.outer(steps.conjugate(), _tangent_basis(point)).real
    return np.vstack([point, _normalize_vectors(moved)]), distance, False


def _fibonacci_lattice() -> np.ndarray:
    """Points that cover the globe evenly, along a spiral that turns by the golden angle."""
    steps = np.arange(LATTICE_POINTS)
    z = 1 - (2 * steps + 1) / LATTICE_POINTS
    around = steps * np.pi * (3 - np.sqrt(5))
    return np.stack(
        [np.sqrt(1 - z * z) * np.cos(around), np.sqrt(1 - z * z) * np.sin(around), z],
        axis=1,
    )


def cells(points: np.ndarray) -> np.ndarray:
    """The number of the lattice point that is nearest to each point."""
    return (points @ _fibonacci_lattice().T).argmax(axis=-1)


def find_geometric_medians(fixes: np.ndarray) -> list[tuple[np.ndarray, float]]:
    """The local medians of some fixes with their mean distances, best first.

    Distance on a sphere is convex only up to a quarter circle, so one search is enough only for fixes that lie close
    together. Otherwise the lattice is measured. A cell is ruled out if even its whole reach cannot make up for its
    mean distance. Searches start amid the fixes of each other cell, and at the best other cell of each of 26 regions.
    """
    found = [_find_local_median(fixes, _nearest_to_coordinate_median(fixes))]
    point, distance = found[0]
    if (fixes @ point).min() < np.cos(np.pi / 4):
        lattice = _fibonacci_lattice()
        cell_of_fix = cells(fixes)
        means = np.arccos(np.clip(lattice @ fixes.T, -1, 1)).mean(axis=1)
        possible = np.argsort(means)[
            : np.count_nonzero(means - LATTICE_REACH < distance)
        ]
        best_of_region = np.unique(
            np.rint(lattice[possible]) @ [9, 3, 1], return_index=True
        )[1]
        starts = [
            _nearest_to_coordinate_median(fixes[cell_of_fix == cell])
            for cell in np.intersect1d(possible, cell_of_fix)
        ]
        found += [
            _find_local_median(fixes, start)
            for start in (*starts, *lattice[possible[best_of_region]])
        ]
    return sorted(found, key=lambda median: median[1])


def _nearest_to_coordinate_median(fixes: np.ndarray) -> np.ndarray:
    """The fix that is nearest to the medians of the coordinates."""
    return fixes[np.square(fixes - np.median(fixes, axis=0)).sum(axis=1).argmin()]


def _find_local_median(
    fixes: np.ndarray, start: np.ndarray
) -> tuple[np.ndarray, float]:
    trials = start[None]
    distance = np.inf
    is_over = False
    while not is_over:
        trials, distance, is_over = advance_median_search(
            trials, measure(fixes, trials, distance), distance
        )
    return trials[0], distance
