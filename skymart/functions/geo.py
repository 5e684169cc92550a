"""Geographic expressions: area tests, grid cells and great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used for great-circle distances, in metres.
EARTH_RADIUS_M = 6371000.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_area(lat: Column | str, lon: Column | str, lat_min: float, lat_max: float,
            lon_min: float, lon_max: float) -> Column:
    """True when the point lies in the box, edges included; null when a coordinate is null."""
    return _col(lat).between(F.lit(lat_min), F.lit(lat_max)) & _col(lon).between(
        F.lit(lon_min), F.lit(lon_max)
    )


def cell_floor(x: Column | str, cell_degrees: float) -> Column:
    """South or west edge of the grid cell holding ``x``, as a double.

    A point on a cell's north or east edge belongs to the next cell.
    """
    c = F.lit(float(cell_degrees))
    return (F.floor(_col(x) / c) * c).cast("double")


def haversine_m(lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def place_and_time_key(lon: Column | str, lat: Column | str, seconds: Column | str,
                       cell_degrees: float = 0.25, cell_seconds: int = 21_600, bits: int = 18) -> Column:
    """A number that is close for rows close in place and time (a Z-order curve).

    The binary digits of the longitude, latitude and time cells take turns, so that a range of
    keys is compact in all three. Missing values count as 0.
    """
    cells = [F.floor((_col(lon) + 180) / cell_degrees), F.floor((_col(lat) + 90) / cell_degrees), F.floor(_col(seconds) / cell_seconds)]
    whole = [F.greatest(F.coalesce(c.cast("long"), F.lit(0)), F.lit(0)) for c in cells]
    key = F.lit(0).cast("long")
    for bit in range(bits):
        for place, cell in enumerate(whole):
            key = key.bitwiseOR(F.shiftleft(F.shiftright(cell, bit).bitwiseAND(F.lit(1).cast("long")), 3 * bit + place))
    return key
