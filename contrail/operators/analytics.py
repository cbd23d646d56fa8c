"""Congestion analytics over airborne valid reports.

Every query is scan -> partial aggregate -> exchange -> final aggregate, with a
top-k (``TakeOrderedAndProject``) where the report is limited.  Counts count
rows, repeats included; distinct aircraft are counted exactly as stored, so
``''`` and ``000000`` are one aircraft each.  Speeds are averaged in m/s and
converted to km/h after averaging.

Exact distinct counts plan as a two-level aggregate keyed first on
``(group, icao24)``, which is pre-aggregated on the map side, so a country
holding a third of all rows is spread over its aircraft before the shuffle.
The ``approx_*`` variants use HyperLogLog++ sketches instead, one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.categories import congestion_level, quality_flag
from contrail.functions.numeric import kmh
from contrail.operators.cleaning import validity_condition
from contrail.operators.dedup import latest_per_aircraft
from contrail.schemas import RAW_COLUMNS

TOP_COUNTRIES_LIMIT = 10
ROUTE_LIMIT = 20
# Relative standard deviation of the distinct-aircraft sketch: 1 % keeps each
# estimate well inside 5 % of the exact count.
APPROX_RSD = 0.01


def _avg_speed_kmh() -> Column:
    return kmh(F.avg("velocity")).alias("avg_speed_kmh")


def _avg_altitude_m() -> Column:
    return F.round(F.avg("baro_altitude"), 0).alias("avg_altitude_m")


def _rows(name: str) -> Column:
    return F.count(F.lit(1)).alias(name)


def top_countries(airborne: DataFrame, limit: int = TOP_COUNTRIES_LIMIT, approx: bool = False) -> DataFrame:
    """The registration countries with the most reports."""
    distinct = (
        F.approx_count_distinct("icao24", APPROX_RSD) if approx else F.count_distinct("icao24")
    ).alias("unique_aircraft")
    return (
        airborne.groupBy("origin_country")
        .agg(_rows("total_flights"), distinct, _avg_speed_kmh(), _avg_altitude_m())
        .orderBy(F.col("total_flights").desc(), F.col("origin_country").asc())
        .limit(limit)
    )


def hourly_traffic(airborne: DataFrame) -> DataFrame:
    """Reports, countries, speed and altitude by UTC hour of day."""
    return (
        airborne.where(F.col("hour_of_day").isNotNull())
        .groupBy("hour_of_day")
        .agg(
            _rows("total_flights"),
            F.count_distinct("origin_country").alias("countries_represented"),
            _avg_speed_kmh(),
            _avg_altitude_m(),
        )
        .orderBy("hour_of_day")
    )


def region_altitude(airborne: DataFrame) -> DataFrame:
    """Reports, aircraft and speed by region and altitude zone."""
    return (
        airborne.groupBy("geographic_region", "altitude_zone")
        .agg(_rows("flight_count"), F.count_distinct("icao24").alias("unique_aircraft"), _avg_speed_kmh())
        .orderBy(F.col("geographic_region"), F.col("flight_count").desc(), F.col("altitude_zone"))
    )


def route_congestion(airborne: DataFrame, limit: int = ROUTE_LIMIT) -> DataFrame:
    """The busiest (country, region) pairs, with a congestion level."""
    return (
        airborne.groupBy("origin_country", "geographic_region")
        .agg(_rows("flight_count"), _avg_speed_kmh(), _avg_altitude_m())
        .withColumn("congestion_level", congestion_level("flight_count"))
        .orderBy(F.col("flight_count").desc(), F.col("origin_country"), F.col("geographic_region"))
        .limit(limit)
    )


def speed_distribution(airborne: DataFrame) -> DataFrame:
    """Speed range in km/h by altitude zone and speed category.

    Categories were set before the merge, so a category's speeds may lie
    outside its thresholds.
    """
    return (
        airborne.where(F.col("velocity").isNotNull())
        .groupBy("altitude_zone", "speed_category")
        .agg(
            _rows("flight_count"),
            kmh(F.min("velocity")).alias("min_speed_kmh"),
            kmh(F.max("velocity")).alias("max_speed_kmh"),
            _avg_speed_kmh(),
        )
        .orderBy(F.col("altitude_zone"), F.col("flight_count").desc(), F.col("speed_category"))
    )


def region_traffic(airborne: DataFrame, approx: bool = False) -> DataFrame:
    """Reports and distinct aircraft per world region."""
    distinct = (
        F.approx_count_distinct("icao24", APPROX_RSD) if approx else F.count_distinct("icao24")
    ).alias("unique_aircraft")
    return airborne.groupBy("geographic_region").agg(_rows("flight_count"), distinct).orderBy("geographic_region")


def congestion_by_region_hour(airborne: DataFrame) -> DataFrame:
    """Reports, aircraft, speed and congestion level per region and UTC hour."""
    return (
        airborne.where(F.col("hour_of_day").isNotNull())
        .groupBy("geographic_region", "hour_of_day")
        .agg(_rows("flight_count"), F.count_distinct("icao24").alias("unique_aircraft"), _avg_speed_kmh())
        .withColumn("congestion_level", congestion_level("flight_count"))
        .orderBy("geographic_region", "hour_of_day")
    )


def quality_report(raw: DataFrame) -> DataFrame:
    """Raw reports per ingestion source and quality flag, and how many pass the filter."""
    return (
        raw.groupBy("ingestion_source", quality_flag().alias("data_quality_flag"))
        .agg(_rows("row_count"), F.count_if(F.coalesce(validity_condition(), F.lit(False))).alias("kept_rows"))
        .orderBy("ingestion_source", "data_quality_flag")
    )


def duplicate_report(raw: DataFrame) -> DataFrame:
    """One row measuring repeated data in a raw table.

    Three chained aggregates, each pre-aggregated before its shuffle: whole
    rows (identical copies), then (key, callsign, velocity, altitude)
    versions, then keys.  Nulls compare equal throughout, as grouping does.
    """
    rows = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    versions = rows.groupBy("icao24", "time_position", "callsign", "velocity", "baro_altitude").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct_rows")
    )
    keys = versions.groupBy("icao24", "time_position").agg(
        F.sum("n").alias("n"), F.sum("distinct_rows").alias("distinct_rows"), F.count(F.lit(1)).alias("versions")
    )
    keyed = F.col("icao24").isNotNull() & F.col("time_position").isNotNull()
    out = keys.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.col("n") - F.col("distinct_rows")), F.lit(0)).cast("bigint").alias("identical_surplus"),
        F.coalesce(F.sum(F.when(keyed, F.col("n"))), F.lit(0)).cast("bigint").alias("keyed_rows"),
        F.count_if(keyed).alias("distinct_keys"),
        F.count_if(keyed & (F.col("versions") > 1)).alias("conflicting_keys"),
    )
    return out.select(
        "total_rows",
        "identical_surplus",
        "keyed_rows",
        "distinct_keys",
        (F.col("keyed_rows") - F.col("distinct_keys")).alias("key_surplus"),
        "conflicting_keys",
    )


ACTIVE_FLIGHT_COLUMNS = [
    "icao24",
    "callsign",
    "time_position",
    "longitude",
    "latitude",
    "baro_altitude",
    "velocity",
    "true_track",
]


def active_flights(merged: DataFrame) -> DataFrame:
    """Each aircraft's latest valid report, kept if it is airborne: a live map.

    One partial-then-final aggregate per aircraft; the address ``000000``,
    shared by many aircraft, is reduced on the map side.
    """
    valid = merged.where((F.col("data_quality_flag") == F.lit("VALID")) & F.col("time_position").isNotNull())
    latest = latest_per_aircraft(valid)
    return latest.where(F.col("on_ground") == F.lit(False)).select(*ACTIVE_FLIGHT_COLUMNS)


# Transponder codes that signal an emergency, with their meaning.
EMERGENCY_SQUAWKS = {"7500": "HIJACK", "7600": "RADIO_FAILURE", "7700": "EMERGENCY"}


def emergency_squawks(airborne: DataFrame) -> DataFrame:
    """Aircraft that set an emergency transponder code, one row per aircraft and code.

    Columns: the code and its meaning, how many reports carried it, the first
    and last position time with it, and the callsign and position of the
    latest such report (ties broken as in ``latest_per_aircraft``).
    """
    codes = list(EMERGENCY_SQUAWKS)
    meaning = None
    for code, label in EMERGENCY_SQUAWKS.items():
        cond = F.col("squawk") == F.lit(code)
        meaning = F.when(cond, F.lit(label)) if meaning is None else meaning.when(cond, F.lit(label))
    flagged = airborne.where(F.col("squawk").isin(codes))
    latest = F.max(
        F.struct(
            F.col("time_position"),
            F.col("ingestion_timestamp"),
            F.col("last_contact"),
            F.col("callsign"),
            F.col("longitude"),
            F.col("latitude"),
        )
    )
    return (
        flagged.groupBy("icao24", "squawk")
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.min("time_position").alias("first_seen"),
            F.max("time_position").alias("last_seen"),
            latest.alias("_latest"),
        )
        .select(
            "icao24",
            "squawk",
            meaning.alias("meaning"),
            "reports",
            "first_seen",
            "last_seen",
            F.col("_latest.callsign").alias("callsign"),
            F.col("_latest.longitude").alias("longitude"),
            F.col("_latest.latitude").alias("latitude"),
        )
    )


# A report landing more than this many seconds after its last contact is late.
LATE_AFTER_SECONDS = 3600


def ingestion_lag(raw: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Feed freshness per ingestion source and UTC load day.

    Lag is ``ingestion_timestamp - last_contact`` in seconds; rows without a
    last contact count as reports but not in the lag figures.
    """
    lag = (F.unix_micros("ingestion_timestamp") - F.unix_micros("last_contact")) / F.lit(1_000_000)
    load_day = F.date_from_unix_date(F.floor(F.unix_seconds("ingestion_timestamp") / F.lit(86400)).cast("int"))
    return (
        raw.withColumn("_lag", lag)
        .groupBy("ingestion_source", load_day.alias("load_day"))
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.count_if(F.col("_lag") > F.lit(late_after)).alias("late_reports"),
            F.round(F.avg("_lag"), 1).alias("avg_lag_s"),
            F.max("_lag").alias("max_lag_s"),
        )
    )


# Heat-map cell size in degrees of latitude and longitude.
GRID_DEGREES = 1


def traffic_grid(airborne: DataFrame, degrees: int = GRID_DEGREES) -> DataFrame:
    """Reports and distinct aircraft per latitude/longitude cell and UTC hour.

    A cell is named by its south-west corner, ``floor(value / degrees) * degrees``.
    Rows without an hour are left out.  The distinct count pre-aggregates on
    (cell, hour, aircraft), so a crowded cell is reduced before its shuffle.
    """
    def cell(c: str) -> Column:
        return (F.floor(F.col(c) / F.lit(degrees)) * F.lit(degrees)).cast("bigint")

    return (
        airborne.where(F.col("hour_of_day").isNotNull())
        .groupBy(cell("latitude").alias("lat_cell"), cell("longitude").alias("lon_cell"), "hour_of_day")
        .agg(F.count(F.lit(1)).alias("flight_count"), F.count_distinct("icao24").alias("unique_aircraft"))
    )
