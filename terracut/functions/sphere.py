"""Spherical distance functions. Like the planar formulas, they take and return SQL expression strings."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

EARTH_RADIUS_M = 6371008.8
AXES = ("x", "y", "z")

# Rounding tolerance for chord distances. They are only used to prune candidates; the
# great-circle distance determines the final result.
MARGIN_M = 1e-6


def distance_m(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """Return SQL for the haversine great-circle distance, which is exactly 0 for equal coordinates."""
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2) "
        f"+ cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    return f"({2 * EARTH_RADIUS_M}D * asin(sqrt(least(1D, greatest(0D, {haversine})))))"


def arc_to_chord_m(arc_m: float) -> float:
    """Convert a great-circle distance to its chord length (the straight-line distance through the sphere)."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / EARTH_RADIUS_M, math.pi) / 2)


def chord_distance_sql(a: Sequence[str], b: Sequence[str]) -> str:
    """Return SQL for the Euclidean distance between two points given as ``x``, ``y`` and ``z``."""
    return (
        "sqrt("
        + " + ".join(f"pow({coord_a} - {coord_b}, 2)" for coord_a, coord_b in zip(a, b))
        + ")"
    )


def xyz(lon: str, lat: str) -> dict[str, str]:
    """Return SQL for Earth-centred ``x``, ``y`` and ``z`` in metres, avoiding antimeridian and pole edge cases."""
    return {
        "x": f"{EARTH_RADIUS_M}D * cos(radians({lat})) * cos(radians({lon}))",
        "y": f"{EARTH_RADIUS_M}D * cos(radians({lat})) * sin(radians({lon}))",
        "z": f"{EARTH_RADIUS_M}D * sin(radians({lat}))",
    }


def with_xyz(points: DataFrame) -> DataFrame:
    """Add Cartesian ``x``, ``y`` and ``z`` columns computed from ``lon`` and ``lat``."""
    return points.withColumns(
        {axis: expr(coord_sql) for axis, coord_sql in xyz("lon", "lat").items()}
    )
