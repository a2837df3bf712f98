"""Great-circle geometry as column expressions.

Distances are haversine distances on a sphere of radius 6,371,008.8 m (the
mean Earth radius).  For the spatial join, points are also mapped to 3-D
coordinates in metres; a chord is never longer than its arc, so two points
within ``r`` metres along the sphere lie within ``r`` of each other in 3-D,
which lets a cubic grid find every candidate pair with an equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_008.8
# Extra reach of the grid beyond the radius, so rounding never loses a pair.
GRID_SLACK_M = 0.001


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_rad(phi1, lam1, cos_phi1, phi2, lam2, cos_phi2) -> Column:
    """Haversine distance in metres from latitudes/longitudes in radians."""
    a = (F.pow(F.sin((phi2 - phi1) / 2.0), 2)
         + cos_phi1 * cos_phi2 * F.pow(F.sin((lam2 - lam1) / 2.0), 2))
    return 2.0 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def haversine_m(lat1, lon1, lat2, lon2) -> Column:
    """Haversine distance in metres between two points given in degrees."""
    p1, l1, p2, l2 = (F.radians(_col(c)) for c in (lat1, lon1, lat2, lon2))
    return haversine_rad(p1, l1, F.cos(p1), p2, l2, F.cos(p2))


def xyz(lat, lon) -> tuple[Column, Column, Column]:
    """3-D coordinates in metres of a point on the sphere."""
    phi, lam = F.radians(_col(lat)), F.radians(_col(lon))
    return (EARTH_RADIUS_M * F.cos(phi) * F.cos(lam),
            EARTH_RADIUS_M * F.cos(phi) * F.sin(lam),
            EARTH_RADIUS_M * F.sin(phi))


def cell_edge(radius_m: float) -> float:
    """Edge of the cubic grid cell used for a search radius."""
    return 2.0 * (radius_m + GRID_SLACK_M)


def home_cell(lat, lon, radius_m: float) -> list[Column]:
    """The one grid cell that holds a point (three BIGINT keys)."""
    edge = cell_edge(radius_m)
    return [F.floor(c / edge) for c in xyz(lat, lon)]


def reach_cells(lat, lon, radius_m: float) -> Column:
    """The eight grid cells a radius around a point can touch, as an array of
    structs ``(cx, cy, cz)``: per axis ``floor((c - r) / edge) + {0, 1}``."""
    edge = cell_edge(radius_m)
    r = radius_m + GRID_SLACK_M
    lows = [F.floor((c - r) / edge) for c in xyz(lat, lon)]
    return F.array(*[
        F.struct((lows[0] + i).alias("cx"), (lows[1] + j).alias("cy"), (lows[2] + k).alias("cz"))
        for i in (0, 1) for j in (0, 1) for k in (0, 1)
    ])
