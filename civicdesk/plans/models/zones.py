"""Cluster requests into compact demand zones using k-means on unprojected coordinates."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicdesk.functions.requests import has_valid_coordinates
from civicdesk.operators.aggregates import count_by
from civicdesk.schema import COORDINATES, KEY
from civicdesk.storage.scratch import materialize

Point = tuple[float, float]

# Convergence tolerance: the maximum distance from a centre to its zone's mean (about 100 metres).
_TOLERANCE_DEGREES = 0.001
_MAX_REFINEMENT_ITERATIONS = 500

# Grid resolution for the initial fit, in cells per standard deviation of the points.
_CELLS_PER_STDDEV = 50


def find_centres(requests: DataFrame, zones: int, seed: int = 0) -> list[Point]:
    """Return the centres of ``zones`` non-empty zones, or one per point if there are fewer points.

    Requests with identical coordinates are aggregated into one weighted point. Most iterations run
    on a coarse grid of these points; only the final refinement uses the points themselves.
    """
    points_df = materialize(
        count_by(requests.filter(has_valid_coordinates()), COORDINATES, "weight")
    )
    sample_points = sorted(
        tuple(row) for row in points_df.select(*COORDINATES).take(zones + 1)
    )
    if len(sample_points) <= zones:
        return sample_points
    stddev = math.hypot(*points_df.agg(*map(F.stddev_pop, COORDINATES)).first())
    cell_size = F.lit(max(stddev / _CELLS_PER_STDDEV, 1e-9))
    grid_df = points_df.groupBy(
        *[F.floor(F.col(name) / cell_size) for name in COORDINATES]
    ).agg(
        array_to_vector(_weighted_centroid()).alias("features"),
        F.sum("weight").alias("weight"),
    )
    kmeans = KMeans(k=zones, weightCol="weight", seed=seed, maxIter=100, solver="row")
    model = kmeans.setTol(_TOLERANCE_DEGREES / 4).fit(grid_df)
    return refine_centres(
        points_df, [tuple(centre.tolist()) for centre in model.clusterCenters()], zones
    )


def refine_centres(
    points_df: DataFrame, centres: Sequence[Point], zones: int
) -> list[Point]:
    """Run k-means iterations until all centres converge and no zone is empty.

    MLlib guarantees neither. An empty zone is reseeded at the point farthest from its assigned
    centre.
    """
    for _ in range(_MAX_REFINEMENT_ITERATIONS):
        zone_stats = (
            points_df.withColumn("nearest", _nearest_centre(centres))
            .groupBy("nearest.zone")
            .agg(
                _weighted_centroid().alias("mean"),
                F.max(F.struct("nearest.distance", *COORDINATES)).alias("farthest"),
                F.count("*").alias("points"),
            )
            .collect()
        )
        max_shift = max(math.dist(row.mean, centres[row.zone]) for row in zone_stats)
        if len(zone_stats) == zones and max_shift <= _TOLERANCE_DEGREES:
            return list(centres)
        farthest_points = sorted(
            (row.farthest for row in zone_stats if row.points > 1), reverse=True
        )
        means = sorted(tuple(row.mean) for row in zone_stats)
        centres = (
            means + [(point.latitude, point.longitude) for point in farthest_points]
        )[:zones]
    raise RuntimeError(
        f"{zones} zones did not settle in {_MAX_REFINEMENT_ITERATIONS} steps."
    )


def assign_zones(requests: DataFrame, centres: Sequence[Point]) -> DataFrame:
    """Assign each request with valid coordinates to its nearest centre."""
    assigned_df = requests.filter(has_valid_coordinates()).withColumn(
        "zone", _nearest_centre(centres)["zone"]
    )
    with_centre_df = assigned_df.withColumn(
        "centre", F.get(centre_array(centres), "zone")
    )
    return with_centre_df.select(KEY, *COORDINATES, "centre.*")


def centre_array(centres: Sequence[Point]) -> Column:
    """Build an array literal of (``zone``, ``centre_latitude``, ``centre_longitude``) structs."""
    entries = [
        F.struct(F.lit(zone), F.lit(lat), F.lit(lon))
        for zone, (lat, lon) in enumerate(centres)
    ]
    return F.array(*entries).cast(
        "array<struct<zone: int, centre_latitude: double, centre_longitude: double>>"
    )


def _weighted_centroid() -> Column:
    weight = F.col("weight")
    return F.array(
        *[F.sum(F.col(name) * weight) / F.sum(weight) for name in COORDINATES]
    )


def _nearest_centre(centres: Sequence[Point]) -> Column:
    def build_candidate(zone: int, centre: Point) -> Column:
        dlat = F.col("latitude") - centre[0]
        dlon = F.col("longitude") - centre[1]
        return F.struct(dlat * dlat + dlon * dlon, F.lit(zone))

    candidates = F.array(
        *[build_candidate(zone, centre) for zone, centre in enumerate(centres)]
    )
    return F.array_min(candidates.cast("array<struct<distance: double, zone: int>>"))
