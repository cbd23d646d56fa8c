"""Cleaning: the validity filter and the enrichment of raw reports.

``clean_flights`` is one filter and one projection over the raw table: no
shuffle, and the filter's range predicates reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions import categories as cat
from contrail.schemas import CLEANED_COLUMNS, FEATURES, RAW_COLUMNS


def validity_condition() -> Column:
    """Non-null id and country ('' passes) and a position inside the valid range."""
    return (
        F.col("icao24").isNotNull()
        & F.col("origin_country").isNotNull()
        & F.col("longitude").between(-180.0, 180.0)
        & F.col("latitude").between(-90.0, 90.0)
    )


def validity_filter(raw: DataFrame) -> DataFrame:
    """Raw rows that pass the validity filter, unchanged; repeats kept."""
    return raw.where(validity_condition())


def enrich(raw: DataFrame, profile: str = cat.PIPELINE, now: dt.datetime | Column | None = None) -> DataFrame:
    """Add the seven derived columns to raw rows, without filtering.

    ``now`` is the run time stamped into ``processed_at``; by default the
    query's ``current_timestamp()``, one value for every row.
    """
    if now is None:
        processed = F.current_timestamp()
    elif isinstance(now, Column):
        processed = now
    else:
        processed = F.lit(now).cast("timestamp")
    return raw.select(
        *[F.col(c) for c in RAW_COLUMNS],
        cat.speed_category("velocity", profile).alias("speed_category"),
        cat.altitude_zone("on_ground", "baro_altitude", profile).alias("altitude_zone"),
        cat.geographic_region("longitude", "latitude").alias("geographic_region"),
        cat.hour_of_day("time_position").alias("hour_of_day"),
        cat.day_of_week("time_position").alias("day_of_week"),
        cat.quality_flag(profile).alias("data_quality_flag"),
        processed.alias("processed_at"),
    )


def clean_flights(raw: DataFrame, profile: str = cat.PIPELINE, now: dt.datetime | Column | None = None) -> DataFrame:
    """Validity filter, then enrichment: the cleaned report table."""
    return enrich(validity_filter(raw), profile, now)


def airborne_valid(cleaned: DataFrame) -> DataFrame:
    """Airborne reports flagged ``VALID``; a null ``on_ground`` fails."""
    return cleaned.where((F.col("on_ground") == F.lit(False)) & (F.col("data_quality_flag") == F.lit("VALID")))


def feature_rows(cleaned: DataFrame) -> DataFrame:
    """Airborne valid reports whose three model features are present and not NaN."""
    cond = None
    for f in FEATURES:
        c = F.col(f).isNotNull() & ~F.isnan(F.col(f))
        cond = c if cond is None else cond & c
    return airborne_valid(cleaned).where(cond)


def cleaned_columns(df: DataFrame) -> DataFrame:
    """Project to the cleaned table's columns, in table order."""
    return df.select(*CLEANED_COLUMNS)
