"""Pairs of points within a great-circle distance, found with an equi-join on grid cells.

Each point is mapped to its position on the unit sphere, and space is cut into cubes
whose side is the chord length of the search radius.  Two points closer than the radius
have a chord shorter than that side, so their cubes differ by at most one step along each
axis.  Left rows are therefore expanded to their 27 neighbouring cubes and equi-joined
with the right rows' own cube: Spark shuffles (or broadcasts) on a cell key, never forms
a Cartesian product, and the candidate count grows with local density only.  The exact
distance of every candidate pair is then computed.  The cube test holds everywhere on the
sphere, poles and the date line included.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tundra.functions.geo import EARTH_RADIUS_KM, great_circle_km

_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def cell_side(max_km: float, radius_km: float = EARTH_RADIUS_KM) -> float:
    """Cube side on the unit sphere for a search radius (with a small safety margin)."""
    angle = min(max_km / radius_km, math.pi)
    chord = 2.0 * math.sin(angle / 2.0)
    return chord * (1.0 + 1e-9) + 1e-12


def _unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    la, lo = F.radians(lat), F.radians(lon)
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)


def _cells(lat: Column, lon: Column, side: float) -> list[Column]:
    return [F.floor(c / F.lit(side)).cast("long") for c in _unit_vector(lat, lon)]


def proximity_pairs(left: DataFrame, right: DataFrame, left_lat: str, left_lon: str,
                    right_lat: str, right_lon: str, max_km: float,
                    radius_km: float = EARTH_RADIUS_KM, distance_col: str = "distance_km",
                    strict: bool = True) -> DataFrame:
    """Every (left, right) row pair closer than ``max_km`` (``<=`` when not ``strict``).

    Column names of ``left`` and ``right`` must not overlap.  The result holds all
    columns of both sides and ``distance_col``.
    """
    pairs = neighbourhood_pairs(left, right, left_lat, left_lon, right_lat, right_lon,
                                max_km, radius_km, distance_col)
    keep = F.col(distance_col) < max_km if strict else F.col(distance_col) <= max_km
    return pairs.where(keep)


def neighbourhood_pairs(left: DataFrame, right: DataFrame, left_lat: str, left_lon: str,
                        right_lat: str, right_lon: str, reach_km: float,
                        radius_km: float = EARTH_RADIUS_KM,
                        distance_col: str = "distance_km", also: tuple[str, ...] = ()) -> DataFrame:
    """Candidate pairs that include every pair closer than ``reach_km``, with distances.

    ``also`` names columns of both sides that must be equal as well, such as a date.

    Unlike :func:`proximity_pairs` no distance filter is applied: pairs farther than
    ``reach_km`` may remain.  Useful when the caller's weights are exactly zero beyond
    ``reach_km``, so extra pairs change nothing and need no filtering.
    """
    side = cell_side(reach_km, radius_km)
    lx, ly, lz = _cells(F.col(left_lat), F.col(left_lon), side)
    offsets = F.array(*[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz"))
                        for a, b, c in _OFFSETS])
    probe = (
        left.withColumn("_off", F.explode(offsets))
        .withColumn("_cx", lx + F.col("_off.dx"))
        .withColumn("_cy", ly + F.col("_off.dy"))
        .withColumn("_cz", lz + F.col("_off.dz"))
        .drop("_off")
    )
    rx, ry, rz = _cells(F.col(right_lat), F.col(right_lon), side)
    build = right.withColumn("_cx", rx).withColumn("_cy", ry).withColumn("_cz", rz)
    pairs = probe.join(build, ["_cx", "_cy", "_cz", *also], "inner").drop("_cx", "_cy", "_cz")
    return pairs.withColumn(
        distance_col, great_circle_km(left_lat, left_lon, right_lat, right_lon, radius_km))
