"""Unit conversion and report rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_TO_KMH = 3.6


def kmh(avg_ms: Column) -> Column:
    """Speed in km/h to one place, from m/s; rounded half away from zero."""
    return F.round(avg_ms * F.lit(MS_TO_KMH), 1)


def rounded(value: Column, places: int) -> Column:
    """Round half away from zero; a zero result is ``0.0``, never ``-0.0``."""
    r = F.round(value, places)
    return F.when(r == F.lit(0.0), F.lit(0.0)).otherwise(r)
