"""WGS 84 geographic coordinates to UTM north, as JVM-side column expressions.

The transverse Mercator projection follows Krueger's series to sixth order in the third
flattening, as given by Karney (2011); within a UTM zone it is accurate to a few nanometres.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS 84 ellipsoid: semi-major axis (m) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
# UTM: central scale factor, false easting and false northing (north zones) in metres.
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING = 0.0

GEOGRAPHIC_EPSG = 4326
UTM_NORTH_BASE = 32600  # EPSG 326zz is WGS 84 / UTM zone zz north


def _series():
    n = WGS84_F / (2 - WGS84_F)
    n2, n3, n4, n5, n6 = n ** 2, n ** 3, n ** 4, n ** 5, n ** 6
    rectifying = WGS84_A / (1 + n) * (1 + n2 / 4 + n4 / 64 + n6 / 256)
    alpha = [
        n / 2 - 2 * n2 / 3 + 5 * n3 / 16 + 41 * n4 / 180 - 127 * n5 / 288 + 7891 * n6 / 37800,
        13 * n2 / 48 - 3 * n3 / 5 + 557 * n4 / 1440 + 281 * n5 / 630 - 1983433 * n6 / 1935360,
        61 * n3 / 240 - 103 * n4 / 140 + 15061 * n5 / 26880 + 167603 * n6 / 181440,
        49561 * n4 / 161280 - 179 * n5 / 168 + 6601661 * n6 / 7257600,
        34729 * n5 / 80640 - 3418889 * n6 / 1995840,
        212378941 * n6 / 319334400,
    ]
    ecc = math.sqrt(WGS84_F * (2 - WGS84_F))
    return rectifying, alpha, ecc


_RECTIFYING, _ALPHA, _ECC = _series()


def utm_zone_of_epsg(epsg: Column) -> Column:
    """Zone number of an EPSG 326zz code, NULL for any other code."""
    return F.when((epsg > UTM_NORTH_BASE) & (epsg <= UTM_NORTH_BASE + 60), epsg - UTM_NORTH_BASE)


def utm_forward(lon_deg: Column, lat_deg: Column, zone: Column) -> tuple[Column, Column]:
    """(easting, northing) in metres of a WGS 84 position in UTM zone ``zone`` north."""
    phi = F.radians(lat_deg)
    lam = F.radians(lon_deg - (zone * 6 - 183))
    sin_phi = F.sin(phi)
    # conformal latitude through tau' = sinh(atanh(sin phi) - e * atanh(e sin phi))
    t = F.sinh(F.atanh(sin_phi) - F.lit(_ECC) * F.atanh(F.lit(_ECC) * sin_phi))
    xi_p = F.atan2(t, F.cos(lam))
    eta_p = F.atanh(F.sin(lam) / F.sqrt(1 + t * t))
    xi, eta = xi_p, eta_p
    for j, a in enumerate(_ALPHA, start=1):
        xi = xi + F.lit(a) * F.sin(2 * j * xi_p) * F.cosh(2 * j * eta_p)
        eta = eta + F.lit(a) * F.cos(2 * j * xi_p) * F.sinh(2 * j * eta_p)
    easting = F.lit(UTM_FALSE_EASTING) + F.lit(UTM_K0 * _RECTIFYING) * eta
    northing = F.lit(UTM_FALSE_NORTHING) + F.lit(UTM_K0 * _RECTIFYING) * xi
    return easting, northing
