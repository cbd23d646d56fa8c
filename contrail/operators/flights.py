"""Flights and encounters: what aircraft did, worked out from their single reports.

All functions take cleaned reports with one row per aircraft and position time
(``dedup.latest_per_key``).  An address sent by many aircraft can hold a large
part of all reports, so no step gathers an aircraft's whole history in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.categories import congestion_level, hour_of_day

EARTH_RADIUS_KM = 6371.0
# A flight ends when the aircraft is not heard of for longer than this.
LONGEST_GAP_S = 30 * 60

# Usual separation of aircraft: 5 nautical miles, 1000 feet.
NEAR_KM = 9.26
NEAR_ALTITUDE_M = 304.8
NEAR_S = 15
# Blocks of space and time in which encounters are looked for, as multiples of the distances above.
BLOCK = 4


def great_circle_km(a: Column, b: Column) -> Column:
    """Distance of two positions, given as structs with ``longitude`` and ``latitude``; null if one is missing."""
    half_lat = F.sin(F.radians(b["latitude"] - a["latitude"]) / 2)
    half_lon = F.sin(F.radians(b["longitude"] - a["longitude"]) / 2)
    part = half_lat * half_lat + F.cos(F.radians(a["latitude"])) * F.cos(F.radians(b["latitude"])) * half_lon * half_lon
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.when(part > 1, 1.0).otherwise(part)))


def _seconds(time: Column) -> Column:
    return F.unix_micros(time) / F.lit(1e6)


def chunk_of(time: Column) -> Column:
    """Number of the half-hour chunk that a time lies in."""
    return F.floor(_seconds(time) / LONGEST_GAP_S)


def flight_legs(latest: DataFrame) -> DataFrame:
    """One row per flight: consecutive airborne reports with no gap above 30 minutes.

    Reports are first joined into pieces within half-hour chunks of each
    aircraft's history.  A report on the ground ends a piece; a gap cannot,
    as a chunk is no longer than the longest gap.  Only pieces that reach the
    edge of their chunk, at most two for each chunk, are then joined along the
    aircraft's history.
    """
    reports = latest.where(
        (F.col("data_quality_flag") == "VALID") & F.col("time_position").isNotNull() & F.col("on_ground").isNotNull()
    ).select(
        "icao24",
        "on_ground",
        chunk_of(F.col("time_position")).alias("chunk"),
        F.struct("time_position", "longitude", "latitude", "geographic_region").alias("at"),
        F.when(F.col("callsign") != "", F.struct("time_position", "callsign")).alias("named"),
    )
    chunk = Window.partitionBy("icao24", "chunk")
    in_order = chunk.orderBy("at.time_position")
    landings = F.sum(F.col("on_ground").cast("int"))
    before = F.lag(F.when(~F.col("on_ground"), F.col("at"))).over(in_order)
    pieces = (
        reports.withColumn("piece", landings.over(in_order))
        .withColumn("last_piece", landings.over(chunk))
        .withColumn("step_km", F.coalesce(great_circle_km(before, F.col("at")), F.lit(0.0)))
        .where(~F.col("on_ground"))
        .groupBy("icao24", "chunk", "piece", "last_piece")
        .agg(
            F.min("at").alias("first"),
            F.max("at").alias("last"),
            F.min("named").alias("named"),
            F.count("*").alias("reports"),
            F.sum("step_km").alias("km"),
        )
        .withColumn("from_edge", F.col("piece") == 0)
        .withColumn("to_edge", F.col("piece") == F.col("last_piece"))
        # Pieces inside a chunk are whole flights and stay apart from the aircraft's history.
        .withColumn("inside", F.when(~F.col("from_edge") & ~F.col("to_edge"), F.col("chunk")))
    )
    history = Window.partitionBy("icao24", "inside").orderBy("first.time_position")
    earlier = F.lag(F.when(F.col("to_edge"), F.col("last"))).over(history)
    gap = _seconds(F.col("first.time_position")) - _seconds(F.col("earlier.time_position"))
    return (
        pieces.withColumn("earlier", earlier)
        .withColumn("goes_on", F.coalesce(F.col("from_edge") & (gap <= LONGEST_GAP_S), F.lit(False)))
        .withColumn("flight", F.sum((~F.col("goes_on")).cast("int")).over(history))
        .withColumn("km", F.col("km") + F.when(F.col("goes_on"), great_circle_km(F.col("earlier"), F.col("first"))).otherwise(0.0))
        .groupBy("icao24", "inside", "flight")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.min("named").alias("named"),
            F.sum("reports").alias("report_count"),
            F.sum("km").alias("distance_km"),
        )
        .select(
            "icao24",
            F.col("first.time_position").alias("start_time"),
            F.col("last.time_position").alias("end_time"),
            F.coalesce("named.callsign", F.lit("")).alias("callsign"),
            F.col("first.geographic_region").alias("start_region"),
            F.col("last.geographic_region").alias("end_region"),
            "report_count",
            "distance_km",
        )
    )


def route_traffic(flights: DataFrame) -> DataFrame:
    """Flights and aircraft per start region, end region and UTC departure hour."""
    return (
        flights.groupBy("start_region", "end_region", hour_of_day("start_time").alias("start_hour"))
        .agg(F.count("*").alias("flight_count"), F.count_distinct("icao24").alias("unique_aircraft"))
        .withColumn("congestion_level", congestion_level("flight_count"))
    )


def _blocks(value: Column, near: float) -> Column:
    """Every block that holds a value within ``near`` of this one."""
    size = F.lit(near * BLOCK)
    return F.sequence(F.floor((value - F.lit(near)) / size), F.floor((value + F.lit(near)) / size))


def close_encounters(latest: DataFrame) -> DataFrame:
    """Pairs of reports of different airborne aircraft closer than the usual separation.

    Positions are points in space, so that blocks have no seam at the 180th
    meridian or the poles; two points are never farther apart through the
    globe than along its surface.  A report lies in one block and is compared
    with the reports in reach of that block, so each pair is met once.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    airborne = latest.where(
        ~F.col("on_ground")
        & (F.col("data_quality_flag") == "VALID")
        & F.col("time_position").isNotNull()
        & F.col("baro_altitude").isNotNull()
    ).select(
        "icao24",
        F.col("time_position").alias("time"),
        F.col("baro_altitude").alias("altitude"),
        F.struct("longitude", "latitude").alias("at"),
        (F.cos(lat) * F.cos(lon) * EARTH_RADIUS_KM).alias("x"),
        (F.cos(lat) * F.sin(lon) * EARTH_RADIUS_KM).alias("y"),
        (F.sin(lat) * EARTH_RADIUS_KM).alias("z"),
        _seconds(F.col("time_position")).alias("t"),
    )
    # A little more than the limits, so that rounding cannot part a pair.
    reach = {"x": NEAR_KM + 0.01, "y": NEAR_KM + 0.01, "z": NEAR_KM + 0.01, "t": NEAR_S + 0.01, "altitude": NEAR_ALTITUDE_M + 0.01}
    left, right = airborne, airborne
    for name, near in reach.items():
        left = left.withColumn(f"block_{name}", F.floor(F.col(name) / F.lit(near * BLOCK)))
        right = right.withColumn(f"block_{name}", F.explode(_blocks(F.col(name), near)))
    blocks = [f"block_{name}" for name in reach]
    kept = ["icao24", "time", "altitude", "at", "t"]
    left = left.select(*blocks, *[F.col(c).alias(f"{c}_a") for c in kept])
    right = right.select(*blocks, *[F.col(c).alias(f"{c}_b") for c in kept])
    return (
        left.join(right, blocks)
        .where((F.col("icao24_a") < F.col("icao24_b")) & (F.abs(F.col("t_a") - F.col("t_b")) <= NEAR_S))
        .withColumn("altitude_gap_m", F.abs(F.col("altitude_a") - F.col("altitude_b")))
        .where(F.col("altitude_gap_m") < NEAR_ALTITUDE_M)
        .withColumn("distance_km", great_circle_km(F.col("at_a"), F.col("at_b")))
        .where(F.col("distance_km") < NEAR_KM)
        .select("icao24_a", "time_a", "icao24_b", "time_b", "distance_km", "altitude_gap_m")
    )
