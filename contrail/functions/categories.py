"""Report enrichment: speed, altitude, region, time and quality columns.

Two cleaning profiles exist.  ``pipeline`` is the one the scheduled cleaning
job runs; ``console`` is the hand-run script, which lacks the ``UNKNOWN``
branches and the ``INVALID_SPEED`` flag, so nulls fall through to the last
class.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PIPELINE = "pipeline"
CONSOLE = "console"
PROFILES = (PIPELINE, CONSOLE)

# Speed class upper bounds in m/s; a bound belongs to the next class up.
SPEED_CLASSES = [(50.0, "SLOW"), (200.0, "NORMAL"), (350.0, "FAST")]
SPEED_TOP = "VERY_FAST"

# Altitude zone upper bounds in metres; a bound belongs to the next zone up.
ALTITUDE_ZONES = [(3000.0, "LOW"), (9000.0, "MEDIUM"), (12000.0, "HIGH")]
ALTITUDE_TOP = "VERY_HIGH"

# World region boxes, bounds inclusive, in match order (earlier boxes win
# overlaps): (name, lon_min, lon_max, lat_min, lat_max).
REGION_BOXES = [
    ("NORTH_AMERICA", -130.0, -60.0, 10.0, 70.0),
    ("EUROPE", -15.0, 45.0, 35.0, 70.0),
    ("ASIA", 60.0, 150.0, -10.0, 55.0),
    ("SOUTH_AMERICA", -80.0, -35.0, -55.0, 15.0),
    ("AFRICA", -20.0, 55.0, -35.0, 35.0),
    ("OCEANIA", 110.0, 180.0, -50.0, -10.0),
]
REGION_OTHER = "OTHER"

# Congestion level by report count: strictly above the bound gives the level.
CONGESTION_LEVELS = [(500, "VERY_HIGH"), (200, "HIGH"), (50, "MEDIUM")]
CONGESTION_BOTTOM = "LOW"


def _check_profile(profile: str) -> None:
    if profile not in PROFILES:
        raise ValueError(f"unknown cleaning profile {profile!r}; expected one of {PROFILES}")


def _ladder(value: Column, bounds: list[tuple[float, str]], top: str, expr=None):
    for bound, label in bounds:
        expr = F.when(value < F.lit(bound), F.lit(label)) if expr is None else expr.when(value < F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(top))


def speed_category(velocity: Column | str = "velocity", profile: str = PIPELINE) -> Column:
    """Speed class of a ground speed in m/s; negative speeds are ``SLOW``."""
    _check_profile(profile)
    v = F.col(velocity) if isinstance(velocity, str) else velocity
    start = F.when(v.isNull(), F.lit("UNKNOWN")) if profile == PIPELINE else None
    return _ladder(v, SPEED_CLASSES, SPEED_TOP, start)


def altitude_zone(
    on_ground: Column | str = "on_ground",
    baro_altitude: Column | str = "baro_altitude",
    profile: str = PIPELINE,
) -> Column:
    """Altitude zone; aircraft reporting ``on_ground`` true are ``GROUND``."""
    _check_profile(profile)
    g = F.col(on_ground) if isinstance(on_ground, str) else on_ground
    a = F.col(baro_altitude) if isinstance(baro_altitude, str) else baro_altitude
    start = F.when(g, F.lit("GROUND"))
    if profile == PIPELINE:
        start = start.when(a.isNull(), F.lit("UNKNOWN"))
    return _ladder(a, ALTITUDE_ZONES, ALTITUDE_TOP, start)


def geographic_region(longitude: Column | str = "longitude", latitude: Column | str = "latitude") -> Column:
    """First region box holding the position, else ``OTHER`` (nulls included)."""
    lon = F.col(longitude) if isinstance(longitude, str) else longitude
    lat = F.col(latitude) if isinstance(latitude, str) else latitude
    expr = None
    for name, lon_lo, lon_hi, lat_lo, lat_hi in REGION_BOXES:
        cond = lon.between(lon_lo, lon_hi) & lat.between(lat_lo, lat_hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(REGION_OTHER))


def hour_of_day(ts: Column | str = "time_position") -> Column:
    """UTC hour 0-23 of a timestamp, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.pmod(F.floor(F.unix_seconds(t) / F.lit(3600)), F.lit(24)).cast("bigint")


def day_of_week(ts: Column | str = "time_position") -> Column:
    """UTC day of week, 1 (Sunday) to 7 (Saturday).

    Computed from epoch days so it does not depend on the session time zone;
    1970-01-01 was a Thursday (day 5).
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    return (F.pmod(F.floor(F.unix_seconds(t) / F.lit(86400)) + F.lit(4), F.lit(7)) + F.lit(1)).cast("bigint")


def quality_flag(profile: str = PIPELINE) -> Column:
    """First data-quality problem of a raw report, else ``VALID``.

    ``''`` is not null.  A null velocity is ``VALID``.
    """
    _check_profile(profile)
    expr = F.when(F.col("icao24").isNull() | F.col("origin_country").isNull(), F.lit("INVALID")).when(
        F.col("longitude").isNull() & F.col("latitude").isNull(), F.lit("NO_POSITION")
    )
    if profile == PIPELINE:
        expr = expr.when(F.col("velocity") < F.lit(0.0), F.lit("INVALID_SPEED"))
    return expr.otherwise(F.lit("VALID"))


def congestion_level(count: Column | str) -> Column:
    """Congestion level of a report count."""
    c = F.col(count) if isinstance(count, str) else count
    expr = None
    for bound, label in CONGESTION_LEVELS:
        expr = F.when(c > F.lit(bound), F.lit(label)) if expr is None else expr.when(c > F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(CONGESTION_BOTTOM))
