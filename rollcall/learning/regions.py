"""Cluster stored accounts into geographic regions using k-means on the unit sphere.

Each iteration of Lloyd's algorithm scans all accounts, and a cold start needs dozens. The initial centres are therefore
fitted to a coarse global grid with a fixed number of cells, and the full scans only refine them.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, struct

from rollcall.functions.conversions import parse_degrees
from rollcall.operators.persons import stored_accounts
from rollcall.runtime import checkpoint, collect_control

N_REGIONS = 12

# At most 181 x 361 cells, regardless of the number of accounts.
_GRID_DEGREES = 1
# Every centre converges to within a tenth of a degree of its cluster mean.
_CONVERGENCE_TOLERANCE = np.radians(0.08)
_MAX_ITERATIONS = 500
_AXES = ("x", "y", "z")


def assign_regions(documents: DataFrame, n_regions: int = N_REGIONS) -> DataFrame:
    """Assign each account with valid coordinates to the nearest of `n_regions` centres and add that centre's location.

    Regions are never empty, so there are fewer than `n_regions` only if there are fewer distinct points.
    """
    points = checkpoint(_account_points(documents))
    centres = _refine_centres(
        points, _init_centres_from_grid(points, n_regions), n_regions
    )
    latitudes = np.degrees(
        np.arctan2(centres[:, 2], np.hypot(centres[:, 0], centres[:, 1]))
    )
    longitudes = np.degrees(np.arctan2(centres[:, 1], centres[:, 0]))
    assignments = _with_nearest(points, centres).select(
        "uuid", "latitude", "longitude", "region_id"
    )
    return assignments.withColumns(
        {
            "centre_latitude": lit(latitudes.tolist())[col("region_id")],
            "centre_longitude": lit(longitudes.tolist())[col("region_id")],
        }
    )


def _account_points(documents: DataFrame) -> DataFrame:
    """Convert account coordinates to unit vectors. Each pole and each date line point has one canonical vector."""
    accounts = stored_accounts(documents, ["latitude", "longitude"])
    coordinates = accounts.select(
        "uuid",
        parse_degrees("latitude", 90).alias("latitude"),
        parse_degrees("longitude", 180).alias("longitude"),
    )
    longitude_radians = "radians(CASE WHEN abs(latitude) = 90 THEN 0 WHEN longitude = -180 THEN 180 ELSE longitude END)"
    return coordinates.dropna().selectExpr(
        "*",
        f"cos(radians(latitude)) * cos({longitude_radians}) AS x",
        f"cos(radians(latitude)) * sin({longitude_radians}) AS y",
        "sin(radians(latitude)) AS z",
    )


def _with_nearest(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the nearest centre's `region_id` and squared chord distance (`gap`), which is monotonic in arc length."""

    def squared_distance_sql(centre: list[float]) -> str:
        deltas = [
            f"({axis} - ({value!r}D))"
            for axis, value in zip(_AXES, centre, strict=True)
        ]
        return " + ".join(f"{delta} * {delta}" for delta in deltas)

    distances = points.selectExpr(
        "*", f"array({', '.join(map(squared_distance_sql, centres.tolist()))}) AS gaps"
    )
    return distances.selectExpr(
        "*", "array_min(gaps) AS gap", "int(array_position(gaps, gap) - 1) AS region_id"
    )


def _normalize_vectors(vectors: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length. Near-zero vectors have no direction and are replaced by `fallback`."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.where(norms > 1e-9, vectors / np.maximum(norms, 1e-9), fallback)


def _init_centres_from_grid(points: DataFrame, n_regions: int) -> np.ndarray:
    """Initialize centres by running weighted k-means++ and Lloyd's algorithm on the vector sums of the grid cells."""
    cells = points.groupBy(
        *(floor(col(name) / _GRID_DEGREES) for name in ("latitude", "longitude"))
    ).sum(*_AXES)
    cell_sums = np.array(
        [row[2:] for row in sorted(collect_control(cells))] or [(1.0, 0.0, 0.0)]
    )
    weights = np.linalg.norm(cell_sums, axis=1)
    cell_vectors = cell_sums / weights[:, None]

    rng = np.random.default_rng(0)
    centres = []
    distances = np.full(len(cell_vectors), 4.0)
    while len(centres) < n_regions and (sampling_weights := weights * distances).any():
        candidates = cell_vectors[
            rng.choice(
                len(cell_vectors), size=8, p=sampling_weights / sampling_weights.sum()
            )
        ]
        candidate_distances = np.minimum(
            distances, np.square(cell_vectors - candidates[:, None]).sum(axis=2)
        )
        best_index = (candidate_distances @ weights).argmin()
        centres.append(candidates[best_index])
        distances = candidate_distances[best_index]

    centres = np.array(centres)
    for _ in range(_MAX_ITERATIONS):
        cluster_sums = np.zeros_like(centres)
        np.add.at(cluster_sums, (cell_vectors @ centres.T).argmax(axis=1), cell_sums)
        new_centres = _normalize_vectors(cluster_sums, centres)
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres
    return centres


def _refine_centres(
    points: DataFrame, centres: np.ndarray, n_regions: int
) -> np.ndarray:
    """Run Lloyd's algorithm on all accounts until the centres converge, reseeding missing regions where possible."""
    for _ in range(_MAX_ITERATIONS):
        assignments = _with_nearest(points, centres)
        regions = sorted(collect_control(assignments.groupBy("region_id").sum(*_AXES)))
        if not regions:
            return centres
        active_centres = centres[[row.region_id for row in regions]]
        means = _normalize_vectors(
            np.array([row[1:] for row in regions]), active_centres
        )
        n_missing = n_regions - len(regions)
        new_seeds = _outermost_points(assignments)[:n_missing] if n_missing else []
        if (
            not new_seeds
            and np.linalg.norm(means - active_centres, axis=1).max()
            <= _CONVERGENCE_TOLERANCE
        ):
            return active_centres
        centres = np.vstack([means, *new_seeds])
    raise RuntimeError(f"the regions did not settle in {_MAX_ITERATIONS} passes")


def _outermost_points(assignments: DataFrame) -> list[tuple[float, float, float]]:
    """Return candidate centres: the outermost point of each region with multiple distinct points, farthest first."""
    point = struct(*_AXES)
    extents = assignments.groupBy("region_id").agg(
        (F.min(point) != F.max(point)).alias("has_several"),
        F.max(struct("gap", *_AXES)).alias("outermost"),
    )
    candidates = collect_control(extents.where("has_several").select("outermost.*"))
    return [row[1:] for row in sorted(candidates, reverse=True)]
