"""Column expressions used across the jobs.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius (IUGG), in km, for great-circle distances.
EARTH_RADIUS_KM = 6371.0088

# A decimal number: optional sign, digits with optional fraction (or a bare
# fraction), optional exponent.
_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# A decimal integer with optional sign.
_INTEGER = r"[+-]?[0-9]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_hex(c: Column | str = "hex") -> Column:
    """Keep a transponder code only when it is exactly six characters long."""
    c = _col(c)
    return F.when(F.length(c) == 6, c)


def point(lat: Column | str, lon: Column | str) -> Column:
    """A (lat, lon) struct of doubles."""
    return F.struct(_col(lat).cast("double").alias("lat"), _col(lon).cast("double").alias("lon"))


def zero_point() -> Column:
    """The (0, 0) point that stands for an airport that could not be found."""
    return F.struct(F.lit(0.0).alias("lat"), F.lit(0.0).alias("lon"))


def position_present(c: Column | str = "position") -> Column:
    """True when the point and both of its coordinates are non-null.

    NaN and out-of-range values still count as present.
    """
    c = _col(c)
    return c.getField("lat").isNotNull() & c.getField("lon").isNotNull()


def point_is_valid(c: Column | str) -> Column:
    """True when latitude lies in -90..90 and longitude in -180..180, neither NaN."""
    c = _col(c)
    lat, lon = c.getField("lat"), c.getField("lon")
    ok = (
        lat.isNotNull() & lon.isNotNull()
        & ~F.isnan(lat) & ~F.isnan(lon)
        & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    )
    return F.coalesce(ok, F.lit(False))


def flight_type(dep_country: Column | str, arr_country: Column | str) -> Column:
    """Domestic / International / Unknown from the two airports' countries.

    Unknown when either country is missing, null or empty; never null.
    """
    dep, arr = _col(dep_country), _col(arr_country)
    known = dep.isNotNull() & arr.isNotNull() & (dep != "") & (arr != "")
    return (
        F.when(~F.coalesce(known, F.lit(False)), F.lit("Unknown"))
        .when(dep == arr, F.lit("Domestic"))
        .otherwise(F.lit("International"))
    )


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius ``EARTH_RADIUS_KM``."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def decimal_text(c: Column | str, finite: bool = False) -> Column:
    """Parse text as a decimal number after trimming white space; null when it is not one.

    Accepts a sign, a fraction and an exponent (``1.2e4``); rejects thousands
    separators, words and ``N/A``. With ``finite`` the value must also be finite.
    """
    c = _col(c)
    body = F.regexp_extract(c, rf"^\s*({_DECIMAL})\s*$", 1)
    value = F.when(body != "", body.try_cast("double"))
    if finite:
        value = F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)
    return value


def integer_text(c: Column | str, kind: str = "int") -> Column:
    """Parse text as a decimal integer in the range of ``kind`` after trimming white space; else null."""
    c = _col(c)
    body = F.regexp_extract(c, rf"^\s*({_INTEGER})\s*$", 1)
    return F.when(body != "", body.try_cast(kind))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since the epoch of a timestamp, rounded down."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(1_000_000)).cast("bigint")


def utc_day(ts: Column | str) -> Column:
    """Days since the epoch of a timestamp in UTC, whatever the session's time zone."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")


def same_values(left: list[Column], right: list[Column]) -> Column:
    """True when every pair is equal, null equal to null and NaN equal to NaN."""
    return F.struct(*[c.alias(f"c{i}") for i, c in enumerate(left)]).eqNullSafe(
        F.struct(*[c.alias(f"c{i}") for i, c in enumerate(right)])
    )
