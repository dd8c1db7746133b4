"""Solar position as native Spark column expressions.

The sun's apparent place follows the low-precision series of Meeus,
*Astronomical Algorithms* (ch. 25 and 12), with nutation in longitude and
obliquity from the main lunar-node term, a topocentric parallax correction and
the atmospheric refraction model of Reda and Andreas (2004) at 1010 mbar and
10 °C.  Agreement with their full algorithm is about 0.01 degree for present
dates.  Everything runs inside whole-stage code generation: no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from heliotel.functions.times import utc_wall_to_epoch_micros

# Difference between terrestrial and universal time in seconds, for the mid 2020s.
DELTA_T_SECONDS = 69.2
# Elevation below which no refraction is applied: minus the sun's radius and the
# refraction at the horizon (0.26667 + 0.5667 degrees).
REFRACTION_LIMIT = -0.83337


def _rad(x: Column) -> Column:
    return F.radians(x)


def _deg(x: Column) -> Column:
    return F.degrees(x)


def sun_position(utc_wall: Column, latitude: Column, longitude: Column) -> Column:
    """Struct ``(elevation, azimuth)`` in degrees for a UTC wall-clock time and a site.

    ``elevation`` is the topocentric apparent elevation with refraction;
    ``azimuth`` is measured clockwise from north into [0, 360).  Longitude is
    east positive.
    """
    jd = F.lit(2440587.5) + utc_wall_to_epoch_micros(utc_wall) / F.lit(86400.0e6)
    jde = jd + F.lit(DELTA_T_SECONDS / 86400.0)
    t = (jde - F.lit(2451545.0)) / F.lit(36525.0)
    tu = (jd - F.lit(2451545.0)) / F.lit(36525.0)

    l0 = F.pmod(F.lit(280.46646) + t * (F.lit(36000.76983) + t * F.lit(0.0003032)), F.lit(360.0))
    m = F.lit(357.52911) + t * (F.lit(35999.05029) - t * F.lit(0.0001537))
    mr = _rad(m)
    ecc = F.lit(0.016708634) - t * (F.lit(0.000042037) + t * F.lit(0.0000001267))
    center = ((F.lit(1.914602) - t * (F.lit(0.004817) + t * F.lit(0.000014))) * F.sin(mr)
              + (F.lit(0.019993) - t * F.lit(0.000101)) * F.sin(mr * 2)
              + F.lit(0.000289) * F.sin(mr * 3))
    # Pull of Venus, Jupiter and the Moon on the Earth, and a slow term; angles count from 1900.
    t1900 = t + F.lit(1.0)
    turn = lambda start, rate: _rad(F.pmod(F.lit(start) + t1900 * F.lit(rate), F.lit(360.0)))
    pull = (F.lit(0.00134) * F.cos(turn(153.23, 22518.7541)) + F.lit(0.00154) * F.cos(turn(216.57, 45037.5082))
            + F.lit(0.00200) * F.cos(turn(312.69, 32964.3577)) + F.lit(0.00179) * F.sin(turn(350.74, 445267.1142))
            + F.lit(0.00178) * F.sin(turn(231.19, 20.20)))
    true_long = l0 + center + pull
    anomaly = _rad(m + center)
    radius = F.lit(1.000001018) * (F.lit(1.0) - ecc * ecc) / (F.lit(1.0) + ecc * F.cos(anomaly))
    omega = _rad(F.lit(125.04452) - t * F.lit(1934.136261))
    nutation_long = F.lit(-0.00478) * F.sin(omega)
    apparent_long = _rad(true_long - F.lit(0.00569) + nutation_long)
    mean_obliquity = (F.lit(23.0) + (F.lit(26.0) + (F.lit(21.448)
                      - t * (F.lit(46.815) + t * (F.lit(0.00059) - t * F.lit(0.001813)))) / 60.0) / 60.0)
    obliquity = _rad(mean_obliquity + F.lit(0.00256) * F.cos(omega))

    right_asc = F.atan2(F.cos(obliquity) * F.sin(apparent_long), F.cos(apparent_long))
    decl = F.asin(F.sin(obliquity) * F.sin(apparent_long))

    gmst = (F.lit(280.46061837) + F.lit(360.98564736629) * (jd - F.lit(2451545.0))
            + tu * tu * (F.lit(0.000387933) - tu / F.lit(38710000.0)))
    gast = gmst + nutation_long * F.cos(obliquity)
    hour_angle = _rad(F.pmod(gast + longitude - _deg(right_asc), F.lit(360.0)))

    lat = _rad(latitude)
    sin_el = F.sin(lat) * F.sin(decl) + F.cos(lat) * F.cos(decl) * F.cos(hour_angle)
    geo_el = _deg(F.asin(F.least(F.greatest(sin_el, F.lit(-1.0)), F.lit(1.0))))
    parallax = F.lit(8.794 / 3600.0) / radius
    el0 = geo_el - parallax * F.cos(_rad(geo_el))
    refraction = F.when(
        el0 >= F.lit(REFRACTION_LIMIT),
        F.lit(1.02) / (F.lit(60.0) * F.tan(_rad(el0 + F.lit(10.3) / (el0 + F.lit(5.11))))),
    ).otherwise(F.lit(0.0))
    azimuth = F.pmod(
        _deg(F.atan2(F.sin(hour_angle), F.cos(hour_angle) * F.sin(lat) - F.tan(decl) * F.cos(lat)))
        + F.lit(180.0),
        F.lit(360.0),
    )
    return F.struct((el0 + refraction).alias("elevation"), azimuth.alias("azimuth"))
