"""Congestion analyses and chart data over the merged cleaned reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import airspace, analytics, flights, tracks
from contrail.plans.cleaning import airborne_valid, clean_flights, latest_per_key, merge_refresh, raw_reports
from contrail.session import run_folder


def top_countries(spark: SparkSession, root: str) -> DataFrame:
    """The ten registration countries with the most airborne valid reports."""
    return analytics.top_countries(airborne_valid(spark, root))


def approx_top_countries(spark: SparkSession, root: str) -> DataFrame:
    """``top_countries`` with distinct aircraft counted by sketch."""
    return analytics.top_countries(airborne_valid(spark, root), approx=True)


def hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Airborne traffic by UTC hour of day."""
    return analytics.hourly_traffic(airborne_valid(spark, root))


def region_altitude(spark: SparkSession, root: str) -> DataFrame:
    """Airborne traffic by region and altitude zone."""
    return analytics.region_altitude(airborne_valid(spark, root))


def route_congestion(spark: SparkSession, root: str) -> DataFrame:
    """The twenty busiest (country, region) pairs."""
    return analytics.route_congestion(airborne_valid(spark, root))


def speed_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Speed ranges by altitude zone and speed category."""
    return analytics.speed_distribution(airborne_valid(spark, root))


def region_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Reports and distinct aircraft per region."""
    return analytics.region_traffic(airborne_valid(spark, root))


def approx_region_aircraft(spark: SparkSession, root: str) -> DataFrame:
    """Reports and sketch-counted distinct aircraft per region."""
    return analytics.region_traffic(airborne_valid(spark, root), approx=True)


def congestion_by_region_hour(spark: SparkSession, root: str) -> DataFrame:
    """Reports, aircraft, speed and congestion per region and hour."""
    return analytics.congestion_by_region_hour(airborne_valid(spark, root))


def active_flights(spark: SparkSession, root: str) -> DataFrame:
    """Each airborne aircraft's latest valid report."""
    return analytics.active_flights(merge_refresh(spark, root))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Feed health per ingestion source and quality flag."""
    return analytics.quality_report(raw_reports(spark, root))


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated data in ``flights_raw``."""
    return analytics.duplicate_report(raw_reports(spark, root))


def emergency_squawks(spark: SparkSession, root: str) -> DataFrame:
    """Airborne aircraft that set an emergency transponder code."""
    return analytics.emergency_squawks(airborne_valid(spark, root))


def ingestion_lag(spark: SparkSession, root: str) -> DataFrame:
    """Feed freshness per ingestion source and load day."""
    return analytics.ingestion_lag(raw_reports(spark, root))


def traffic_grid(spark: SparkSession, root: str) -> DataFrame:
    """Reports and aircraft per one-degree cell and UTC hour (a heat map)."""
    return analytics.traffic_grid(airborne_valid(spark, root))


def flight_legs(spark: SparkSession, root: str) -> DataFrame:
    """Every aircraft's flights, with start, end, regions and distance flown."""
    return flights.flight_legs(latest_per_key(spark, root))


def route_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Flights and aircraft per start region, end region and departure hour."""
    return flights.route_traffic(flight_legs(spark, root))


def close_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Airborne aircraft that came closer to each other than the usual separation."""
    return flights.close_encounters(latest_per_key(spark, root))


def positions_on_the_hour(spark: SparkSession, root: str) -> DataFrame:
    """Where every flying aircraft was at each full hour."""
    return airspace.positions_on_the_hour(latest_per_key(spark, root))


def congestion_areas(spark: SparkSession, root: str) -> DataFrame:
    """Areas of the sky with much more traffic than usual."""
    return airspace.congestion_areas(airborne_valid(spark, root))


def aircraft_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Distinct aircraft per region over every run of days, from stored daily summaries."""
    stored = f"{run_folder(spark, 'aircraft_by_period')}/daily_aircraft"
    airspace.daily_aircraft(airborne_valid(spark, root)).write.partitionBy("day").parquet(stored)
    return airspace.aircraft_by_period(spark.read.parquet(stored))


def aircraft_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Tracks of single aircraft, told apart where several share an address."""
    return tracks.aircraft_tracks(clean_flights(spark, root), run_folder(spark, "aircraft_tracks"))
