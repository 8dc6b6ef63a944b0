"""Geodesy as column expressions, and the grid cells behind radius joins."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used for great-circle distances, metres.
EARTH_RADIUS_M = 6371008.8
# WGS-84 ellipsoid: semi-major axis (m) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_E2 = WGS84_F * (2 - WGS84_F)


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres on a sphere."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def geodesic_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Ellipsoidal (WGS-84) distance for street-length segments.

    Uses the local tangent-plane form at the mean latitude: meridional radius
    M and prime-vertical radius N scale the latitude and longitude differences.
    For segments of a few hundred metres it agrees with Vincenty's iterative
    solution to well under a micrometre, without iteration in the plan.
    """
    phi = F.radians((lat1 + lat2) / 2)
    w = F.lit(1.0) - F.lit(WGS84_E2) * F.pow(F.sin(phi), 2)
    m = F.lit(WGS84_A * (1 - WGS84_E2)) / F.pow(w, 1.5)
    n = F.lit(WGS84_A) / F.sqrt(w)
    dphi = F.radians(lat2) - F.radians(lat1)
    dlmb = F.radians(lon2) - F.radians(lon1)
    # Wrap the longitude difference into [-pi, pi].
    dlmb = F.when(dlmb > math.pi, dlmb - 2 * math.pi).when(dlmb < -math.pi, dlmb + 2 * math.pi).otherwise(dlmb)
    return F.hypot(m * dphi, n * F.cos(phi) * dlmb)


def planar_m(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    return F.hypot(x2 - x1, y2 - y1)


class SphereGrid:
    """Latitude/longitude cells for an exact radius join on a sphere.

    Cells are ``cell_deg`` wide in both directions, where ``cell_deg`` is the
    radius as an angle. A probe point falls in exactly one cell; a target is
    exploded into every cell its radius disc can touch, using the exact
    longitude half-width ``asin(sin(d) / cos(lat))`` at the target's latitude
    and wrapping at +-180 degrees. The equi-join on the cell then finds every
    pair within the radius exactly once, and a distance filter removes the
    pairs that only share a cell.
    """

    def __init__(self, radius_m: float, earth_radius_m: float = EARTH_RADIUS_M):
        self.radius_m = radius_m
        self.delta = radius_m / earth_radius_m  # angular radius, radians
        # A little slack keeps points exactly on the radius inside the cover.
        self.cell_deg = math.degrees(self.delta) * 1.0001
        self.n_lon = max(1, int(math.floor(360.0 / self.cell_deg)))
        self.lon_deg = 360.0 / self.n_lon

    def lat_cell(self, lat: Column) -> Column:
        return F.floor((lat + F.lit(90.0)) / F.lit(self.cell_deg))

    def lon_cell(self, lon: Column) -> Column:
        return F.pmod(F.floor((lon + F.lit(180.0)) / F.lit(self.lon_deg)), F.lit(self.n_lon))

    def probe_cell(self, lat: Column, lon: Column) -> Column:
        return F.struct(self.lat_cell(lat).alias("cy"), self.lon_cell(lon).alias("cx"))

    def cover_cells(self, lat: Column, lon: Column) -> Column:
        """Array of every cell within the radius of (lat, lon), without repeats."""
        d = math.degrees(self.delta) * 1.0001
        ratio = F.sin(F.lit(self.delta * 1.0001)) / F.cos(F.radians(lat))
        half_lon = F.when((F.abs(lat) + d >= 90.0) | (ratio >= 1.0), F.lit(180.0)) \
            .otherwise(F.degrees(F.asin(F.least(F.lit(1.0), ratio))))
        y0 = self.lat_cell(F.greatest(lat - d, F.lit(-90.0)))
        y1 = self.lat_cell(F.least(lat + d, F.lit(90.0)))
        x0 = F.floor((lon - half_lon + F.lit(180.0)) / F.lit(self.lon_deg))
        x1 = F.floor((lon + half_lon + F.lit(180.0)) / F.lit(self.lon_deg))
        x1 = F.least(x1, x0 + F.lit(self.n_lon - 1))
        ys = F.sequence(y0, y1)
        xs = F.transform(F.sequence(x0, x1), lambda x: F.pmod(x, F.lit(self.n_lon)))
        cells = F.flatten(F.transform(ys, lambda y: F.transform(
            xs, lambda x: F.struct(y.alias("cy"), x.alias("cx")))))
        return F.array_distinct(cells)


class PlaneGrid:
    """Square cells of side ``radius`` for an exact planar radius join."""

    def __init__(self, radius: float):
        self.radius = radius

    def probe_cell(self, x: Column, y: Column) -> Column:
        return F.struct(F.floor(y / self.radius).alias("cy"), F.floor(x / self.radius).alias("cx"))

    def cover_cells(self, x: Column, y: Column) -> Column:
        cx, cy = F.floor(x / self.radius), F.floor(y / self.radius)
        offsets = F.array(F.lit(-1), F.lit(0), F.lit(1))
        return F.flatten(F.transform(offsets, lambda dy: F.transform(
            offsets, lambda dx: F.struct((cy + dy).alias("cy"), (cx + dx).alias("cx")))))
