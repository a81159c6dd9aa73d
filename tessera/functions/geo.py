"""Map projections used by the tile grids, as Column expressions.

Sinusoidal (the coarse global grid on a sphere) and the inverse transverse
Mercator of WGS84 UTM zones (Krüger series to fourth order in n, accurate to
well below a millimetre inside a zone).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sinusoidal grid: sphere radius, tile side, and the x and y of the grid's upper-left corner.
SIN_RADIUS = 6371007.181
SIN_TILE = 1111950.5197665554
SIN_X0 = -20015109.355798
SIN_Y0 = 10007554.677899
SIN_CELLS = {"500m": 2400, "1km": 1200}

# WGS84 ellipsoid and UTM constants.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0

_N = WGS84_F / (2 - WGS84_F)
_A_RECT = WGS84_A / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
_BETA = (
    _N / 2 - 2 * _N**2 / 3 + 37 * _N**3 / 96 - _N**4 / 360,
    _N**2 / 48 + _N**3 / 15 - 437 * _N**4 / 1440,
    17 * _N**3 / 480 - 37 * _N**4 / 840,
    4397 * _N**4 / 161280,
)
_DELTA = (
    2 * _N - 2 * _N**2 / 3 - 2 * _N**3 + 116 * _N**4 / 45,
    7 * _N**2 / 3 - 8 * _N**3 / 5 - 227 * _N**4 / 45,
    56 * _N**3 / 15 - 136 * _N**4 / 35,
    4279 * _N**4 / 630,
)


def utm_zone(epsg: Column) -> Column:
    return epsg - 32600


def utm_to_latlon(x: Column, y: Column, zone: Column) -> tuple[Column, Column]:
    """(lat, lon) in degrees of northern-hemisphere UTM easting/northing."""
    xi = y / (UTM_K0 * _A_RECT)
    eta = (x - UTM_FALSE_EASTING) / (UTM_K0 * _A_RECT)
    xi_p, eta_p = xi, eta
    for j, b in enumerate(_BETA, start=1):
        xi_p = xi_p - b * F.sin(2 * j * xi) * F.cosh(2 * j * eta)
        eta_p = eta_p - b * F.cos(2 * j * xi) * F.sinh(2 * j * eta)
    chi = F.asin(F.sin(xi_p) / F.cosh(eta_p))
    lat = chi
    for j, d in enumerate(_DELTA, start=1):
        lat = lat + d * F.sin(2 * j * chi)
    lon0 = (zone - 1) * 6 - 180 + 3
    lon = F.degrees(F.atan2(F.sinh(eta_p), F.cos(xi_p))) + lon0
    return F.degrees(lat), lon


def utm_to_latlon_py(x: float, y: float, zone: int) -> tuple[float, float]:
    """The same inverse in plain Python."""
    xi = y / (UTM_K0 * _A_RECT)
    eta = (x - UTM_FALSE_EASTING) / (UTM_K0 * _A_RECT)
    xi_p = xi - sum(b * math.sin(2 * j * xi) * math.cosh(2 * j * eta) for j, b in enumerate(_BETA, 1))
    eta_p = eta - sum(b * math.cos(2 * j * xi) * math.sinh(2 * j * eta) for j, b in enumerate(_BETA, 1))
    chi = math.asin(math.sin(xi_p) / math.cosh(eta_p))
    lat = chi + sum(d * math.sin(2 * j * chi) for j, d in enumerate(_DELTA, 1))
    lon = math.degrees(math.atan2(math.sinh(eta_p), math.cos(xi_p))) + (zone - 1) * 6 - 180 + 3
    return math.degrees(lat), lon


def latlon_to_sinusoidal(lat_deg: Column, lon_deg: Column) -> tuple[Column, Column]:
    lat = F.radians(lat_deg)
    return F.lit(SIN_RADIUS) * F.radians(lon_deg) * F.cos(lat), F.lit(SIN_RADIUS) * lat


def sinusoidal_tile_hv(x: Column, y: Column) -> tuple[Column, Column]:
    """Tile h and v of sinusoidal x, y; the far edges (h = 36, v = 18) fold back in."""
    h = F.floor((x - SIN_X0) / SIN_TILE).cast("int")
    v = F.floor((F.lit(SIN_Y0) - y) / SIN_TILE).cast("int")
    return F.when(h == 36, 35).otherwise(h), F.when(v == 18, 17).otherwise(v)


def tile_name(h: Column, v: Column) -> Column:
    return F.format_string("h%02dv%02d", h, v)


def tile_h(tile: Column) -> Column:
    return F.substring(tile, 2, 2).try_cast("int")


def tile_v(tile: Column) -> Column:
    return F.substring(tile, 5, 2).try_cast("int")


def sinusoidal_cell_size(grid: Column) -> Column:
    return F.lit(SIN_TILE) / F.when(grid == "500m", 2400).otherwise(1200)


def sinusoidal_cell_centre(tile: Column, grid: Column, row: Column, col: Column) -> tuple[Column, Column]:
    """Sinusoidal x, y of a coarse cell centre."""
    size = sinusoidal_cell_size(grid)
    x = F.lit(SIN_X0) + tile_h(tile) * SIN_TILE + (col + 0.5) * size
    y = F.lit(SIN_Y0) - tile_v(tile) * SIN_TILE - (row + 0.5) * size
    return x, y
