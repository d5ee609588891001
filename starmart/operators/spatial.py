"""Great-circle radius join, implemented as an equi-join on grid cells.

Points are projected onto the 3D unit sphere and bucketed into cubic cells, so the poles and the
date line need no special handling. The cell width equals the search sphere's diameter, so each
search probes only eight cells.
"""

import math
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    asin,
    col,
    cos,
    explode,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    xxhash64,
)

EARTH_RADIUS_KM = 6371.0
COORDINATES = ("latitude", "longitude")

_AXES = "xyz"
# Keeps a neighbour at exactly the radius inside the probed cells despite rounding errors.
_CELL_MARGIN = 1.000001


def _project_to_unit_sphere(points: DataFrame, prefix: str) -> DataFrame:
    latitude, longitude = map(radians, COORDINATES)
    coords = (
        cos(latitude) * cos(longitude),
        cos(latitude) * sin(longitude),
        sin(latitude),
    )
    cartesian_columns = {prefix + axis: coord for axis, coord in zip(_AXES, coords)}
    return (
        points.dropna(subset=COORDINATES)
        .withColumns(cartesian_columns)
        .drop(*COORDINATES)
    )


def join_within_radius(
    centres: DataFrame, points: DataFrame, radius_km: float
) -> DataFrame:
    """Join each centre to the points at most ``radius_km`` away, adding ``distance_km``.

    Both sides have ``latitude`` and ``longitude``; their remaining columns are returned and must
    have distinct names. Rows with null coordinates are dropped. Deduplicate coincident points
    first, since they produce a quadratic number of pairs.
    """
    if radius_km <= 0:
        raise ValueError("radius_km must be positive")
    max_chord = (
        2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2) * _CELL_MARGIN
    )
    cell_width = 2 * max_chord

    min_indices = [floor((col(f"_a{axis}") - max_chord) / cell_width) for axis in _AXES]
    cell_hashes = [
        xxhash64(*cell) for cell in product(*[(i, i + 1) for i in min_indices])
    ]
    num_partitions = centres.sparkSession.sparkContext.defaultParallelism
    probes = _project_to_unit_sphere(
        centres.repartition(num_partitions, *centres.columns), "_a"
    ).withColumn("_cube", explode(array(*cell_hashes)))
    targets = _project_to_unit_sphere(points, "_b").withColumn(
        "_cube", xxhash64(*[floor(col(f"_b{axis}") / cell_width) for axis in _AXES])
    )

    deltas = [col(f"_a{axis}") - col(f"_b{axis}") for axis in _AXES]
    chord = sqrt(sum(delta * delta for delta in deltas))
    distance = 2 * EARTH_RADIUS_KM * asin(least(chord / 2, lit(1.0)))
    output_columns = [
        name for name in centres.columns + points.columns if name not in COORDINATES
    ]
    return (
        probes.join(targets, "_cube")
        .filter((chord <= max_chord) & (distance <= radius_km))
        .select(*output_columns, distance.alias("distance_km"))
    )
