"""Solar zenith angle as Column expressions."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RAD = math.pi / 180.0


def declination(doy: Column) -> Column:
    """Solar declination in radians from day of year (Spencer's Fourier series)."""
    g = F.lit(2 * math.pi) * (doy - 1) / 365.0
    return (
        F.lit(0.006918) - 0.399912 * F.cos(g) + 0.070257 * F.sin(g)
        - 0.006758 * F.cos(2 * g) + 0.000907 * F.sin(2 * g)
        - 0.002697 * F.cos(3 * g) + 0.00148 * F.sin(3 * g)
    )


def zenith_at_solar_hour(lat_rad: Column, doy: Column, hour) -> Column:
    """Solar zenith in degrees at a local solar hour, for latitude in radians."""
    dec = declination(doy)
    hour_angle = (F.lit(15.0) * hour - 180.0) * RAD
    cos_z = F.sin(lat_rad) * F.sin(dec) + F.cos(lat_rad) * F.cos(dec) * F.cos(hour_angle)
    return F.degrees(F.acos(F.greatest(F.least(cos_z, F.lit(1.0)), F.lit(-1.0))))


def epoch_seconds(ts_ntz: Column) -> Column:
    """Seconds since 1970-01-01 of a UTC wall-clock timestamp, zone independent."""
    day = F.unix_date(F.to_date(ts_ntz)).cast("double")
    secs = F.hour(ts_ntz) * 3600 + F.minute(ts_ntz) * 60 + F.date_part(F.lit("SECOND"), ts_ntz).cast("double")
    return day * 86400.0 + secs


# NOAA solar calculator: polynomials in Julian centuries since 2000-01-01 12:00 UTC, lowest power first
MEAN_LONGITUDE = (280.46646, 36000.76983, 0.0003032)  # degrees
MEAN_ANOMALY = (357.52911, 35999.05029, -0.0001537)  # degrees
ECCENTRICITY = (0.016708634, -0.000042037, -0.0000001267)
OBLIQUITY_SECONDS = (21.448, -46.815, -0.00059, 0.001813)  # on top of 23 degrees 26 minutes
ASCENDING_NODE = (125.04, -1934.136)  # degrees
EQUATION_OF_CENTRE = ((1.914602, -0.004817, -0.000014), (0.019993, -0.000101), (0.000289,))  # by multiple of the anomaly
SECONDS_TO_2000 = 946728000
CENTURY_SECONDS = 36525 * 86400


def _polynomial(x: Column, coefficients: tuple[float, ...]) -> Column:
    return reduce(lambda total, c: total * x + c, reversed(coefficients), F.lit(0.0))


def with_sun(times: DataFrame, seconds: str) -> DataFrame:
    """Add the sun's ``declination`` (radians) and ``noon_shift`` (minutes) at Unix times.

    ``noon_shift`` is the equation of time, by which a sundial is ahead of the clock.  Each
    step is a column of its own, so later steps read values instead of repeating expressions.
    """
    century = (F.col(seconds) - SECONDS_TO_2000) / CENTURY_SECONDS
    steps = times.withColumn("_t", century).withColumns({
        "_longitude": F.radians(_polynomial(F.col("_t"), MEAN_LONGITUDE)),
        "_anomaly": F.radians(_polynomial(F.col("_t"), MEAN_ANOMALY)),
        "_node": F.radians(_polynomial(F.col("_t"), ASCENDING_NODE)),
        "_e": _polynomial(F.col("_t"), ECCENTRICITY),
    })
    centre = sum(_polynomial(F.col("_t"), c) * F.sin(F.col("_anomaly") * k)
                 for k, c in enumerate(EQUATION_OF_CENTRE, start=1))
    steps = steps.withColumns({
        "_apparent": F.col("_longitude") + F.radians(centre - 0.00569 - 0.00478 * F.sin("_node")),
        "_tilt": F.radians(23 + 26 / 60 + _polynomial(F.col("_t"), OBLIQUITY_SECONDS) / 3600 + 0.00256 * F.cos("_node")),
    }).withColumn("_y", F.tan(F.col("_tilt") / 2) ** 2)
    y, e, longitude, anomaly = (F.col(name) for name in ("_y", "_e", "_longitude", "_anomaly"))
    angle = (y * F.sin(2 * longitude) - 2 * e * F.sin(anomaly) * (1 - 2 * y * F.cos(2 * longitude))
             - y ** 2 * F.sin(4 * longitude) / 2 - 5 * e ** 2 * F.sin(2 * anomaly) / 4)
    found = steps.withColumns({
        "declination": F.asin(F.sin("_tilt") * F.sin("_apparent")),
        "noon_shift": F.degrees(angle) * 4,
    })
    return found.select(*times.columns, "declination", "noon_shift")


def zenith_under_sun(seconds: Column, lat: Column, lon: Column) -> Column:
    """Solar zenith in degrees at a place in degrees, for rows of :func:`with_sun`."""
    minutes = F.pmod(seconds, F.lit(86400.0)) / 60 + F.col("noon_shift")
    from_noon = F.radians(minutes / 4 - 180 + lon)
    height = (F.sin("declination") * F.sin(F.radians(lat))
              + F.cos("declination") * F.cos(F.radians(lat)) * F.cos(from_noon))
    return F.degrees(F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), height))))
