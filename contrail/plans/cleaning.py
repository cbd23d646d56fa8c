"""Per-column classification and cleaning queries over ``flights_raw``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.functions import categories as cat
from contrail.operators import cleaning, dedup
from contrail.session import configure
from contrail.sources.tables import read_raw


def raw_reports(spark: SparkSession, root: str) -> DataFrame:
    """``flights_raw`` under the declared schema, with the session set to UTC."""
    configure(spark)
    return read_raw(spark, root)


def validity_filter(spark: SparkSession, root: str) -> DataFrame:
    """Raw reports with an id, a country and a position in range."""
    return cleaning.validity_filter(raw_reports(spark, root))


def speed_category(spark: SparkSession, root: str) -> DataFrame:
    """Every raw report's speed and its speed class."""
    return raw_reports(spark, root).select("velocity", cat.speed_category("velocity").alias("speed_category"))


def altitude_zone(spark: SparkSession, root: str) -> DataFrame:
    """Every raw report's ground flag, altitude and altitude zone."""
    return raw_reports(spark, root).select(
        "on_ground", "baro_altitude", cat.altitude_zone("on_ground", "baro_altitude").alias("altitude_zone")
    )


def geographic_region(spark: SparkSession, root: str) -> DataFrame:
    """Every raw report's position and world region."""
    return raw_reports(spark, root).select(
        "longitude", "latitude", cat.geographic_region("longitude", "latitude").alias("geographic_region")
    )


def time_features(spark: SparkSession, root: str) -> DataFrame:
    """Every raw report's position time with its UTC hour and day of week."""
    return raw_reports(spark, root).select(
        "time_position",
        cat.hour_of_day("time_position").alias("hour_of_day"),
        cat.day_of_week("time_position").alias("day_of_week"),
    )


def quality_flag(spark: SparkSession, root: str) -> DataFrame:
    """Every raw report flagged valid or by its first problem."""
    return raw_reports(spark, root).select(
        "icao24", "origin_country", "longitude", "latitude", "velocity", cat.quality_flag().alias("data_quality_flag")
    )


def clean_flights(spark: SparkSession, root: str) -> DataFrame:
    """Pipeline-profile cleaning of all raw reports."""
    return cleaning.clean_flights(raw_reports(spark, root), cat.PIPELINE)


def clean_flights_console(spark: SparkSession, root: str) -> DataFrame:
    """Console-profile cleaning of all raw reports."""
    return cleaning.clean_flights(raw_reports(spark, root), cat.CONSOLE)


def merge_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned reports refreshed from the newest version of their key."""
    return dedup.merge_refresh(clean_flights(spark, root))


def latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned reports, one per (icao24, time_position)."""
    return dedup.latest_per_key(clean_flights(spark, root))


def airborne_valid(spark: SparkSession, root: str) -> DataFrame:
    """Merged reports of airborne aircraft flagged ``VALID``."""
    return cleaning.airborne_valid(merge_refresh(spark, root))


def feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """Airborne valid reports with all three model features."""
    return cleaning.feature_rows(merge_refresh(spark, root))

