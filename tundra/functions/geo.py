"""Great-circle distance and Gaussian kernels as native column expressions, and distances between
two sets of points as matrices."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius in km used by every distance in the station jobs.
EARTH_RADIUS_KM = 6367.0

# exp(-x) is exactly 0.0 in IEEE double precision for x >= 746, so a Gaussian weight
# exp(-(d/h)^2) vanishes once d >= h * sqrt(746).
GAUSSIAN_ZERO_SQUARED = 746.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def great_circle_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km between two points given in degrees.

    The square root is clamped at 1 before ``asin`` (rounding can push it above 1 for
    antipodal points); a NULL coordinate gives a NULL distance.
    """
    lat1, lon1, lat2, lon2 = (_col(c) for c in (lat1, lon1, lat2, lon2))
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(dlon / 2), 2
    )
    root = F.sqrt(a)
    return F.lit(radius_km) * 2 * F.asin(F.when(root > 1, F.lit(1.0)).otherwise(root))


def point_distance_km(lat_col, lon_col, latitude: float, longitude: float,
                      swap_axes: bool = False, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Distance from a fixed point to the coordinates in two columns.

    With ``swap_axes`` the latitude is used as longitude and the reverse, for both the
    point and the column values (the legacy distance of the standard forecast presets);
    the default uses the coordinates as such.
    """
    lat_col, lon_col = _col(lat_col), _col(lon_col)
    if swap_axes:
        return great_circle_km(F.lit(longitude), F.lit(latitude), lon_col, lat_col, radius_km)
    return great_circle_km(F.lit(latitude), F.lit(longitude), lat_col, lon_col, radius_km)


def gaussian(x, width: float) -> Column:
    """Gaussian weight ``exp(-(x / width)^2)`` (no one-half factor, no normaliser).

    The square is a multiplication: the same correctly rounded value as ``pow(r, 2)``
    at a fraction of its cost, which matters in per-reading kernels.
    """
    r = _col(x) / F.lit(float(width))
    return F.exp(-(r * r))


def gaussian_support_km(width: float) -> float:
    """Distance beyond which ``gaussian(d, width)`` is exactly zero in double precision."""
    return width * math.sqrt(GAUSSIAN_ZERO_SQUARED)


def unit_vectors(latitude, longitude) -> np.ndarray:
    """Positions on the unit sphere, one row of three coordinates per point given in degrees."""
    lat, lon = np.radians(latitude), np.radians(longitude)
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)


def squared_chords(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared straight-line distance on the unit sphere of every point of ``a`` to every one of ``b``."""
    return sum(np.square(a[:, None, k] - b[None, :, k]) for k in range(3))


def squared_chord_of(km: float, radius_km: float = EARTH_RADIUS_KM) -> float:
    """The squared straight-line distance on the unit sphere of two points ``km`` apart."""
    return (2 * math.sin(min(km / radius_km, math.pi) / 2)) ** 2


def chord_km(squared: np.ndarray, radius_km: float = EARTH_RADIUS_KM) -> np.ndarray:
    """Great-circle distance in km for squared straight-line distances on the unit sphere."""
    return 2 * radius_km * np.arcsin(np.minimum(np.sqrt(squared) / 2, 1.0))
