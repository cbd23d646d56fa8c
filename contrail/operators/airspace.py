"""The sky as a whole: where aircraft are at an instant, and where it is crowded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.flights import LONGEST_GAP_S

HOUR_S = 3600
# A busy cell has at least so many times the reports of the mean cell.
BUSY = 3
# Sketches of this size (log2 of registers) are within 2 % in all but one of several hundred counts.
SKETCH_SIZE = 14


def positions_on_the_hour(latest: DataFrame) -> DataFrame:
    """Where every flying aircraft was at each full hour, between its reports too.

    Takes one row per aircraft and position time.  Two reports around an hour
    count only if they are at most 30 minutes apart, so each report matters to
    its nearest hour alone, and the two next to the hour are found by one
    aggregate, without sorting an aircraft's history.
    """
    t = F.unix_micros("time_position") / F.lit(1e6)
    hour = F.floor((t + F.lit(HOUR_S / 2)) / F.lit(HOUR_S)) * F.lit(HOUR_S)
    report = F.struct("t", "on_ground", "longitude", "latitude", "baro_altitude")
    around = (
        latest.where((F.col("data_quality_flag") == "VALID") & F.col("time_position").isNotNull() & F.col("on_ground").isNotNull())
        .withColumns({"t": t, "hour": hour})
        .groupBy("icao24", "hour")
        .agg(
            F.max(F.when(F.col("t") < F.col("hour"), report)).alias("before"),
            F.max(F.when(F.col("t") == F.col("hour"), report)).alias("exact"),
            F.min(F.when(F.col("t") > F.col("hour"), report)).alias("after"),
        )
    )
    known = F.col("exact").isNotNull() & ~F.col("exact.on_ground")
    between = (
        F.col("exact").isNull()
        & ~F.col("before.on_ground")
        & ~F.col("after.on_ground")
        & (F.col("after.t") - F.col("before.t") <= F.lit(LONGEST_GAP_S))
    )
    # An exact report is its own neighbour on both sides.
    ends = around.where(known | between).select(
        "icao24", "hour", F.coalesce("exact", "before").alias("before"), F.coalesce("exact", "after").alias("after")
    )
    share = F.coalesce(F.try_divide(F.col("hour") - F.col("before.t"), F.col("after.t") - F.col("before.t")), F.lit(0.0))
    climbed = F.col("before.baro_altitude") + (F.col("after.baro_altitude") - F.col("before.baro_altitude")) * share
    places = _on_the_way(ends.withColumn("share", share).withColumn("baro_altitude", climbed))
    return places.select(F.timestamp_seconds("hour").alias("hour"), "icao24", "longitude", "latitude", "baro_altitude")


def _on_the_way(ends: DataFrame) -> DataFrame:
    """Add the place after a ``share`` of the shorter great circle from ``before`` to ``after``."""
    points = {}
    for end in ("before", "after"):
        lat, lon = F.radians(f"{end}.latitude"), F.radians(f"{end}.longitude")
        points |= {f"{end}_x": F.cos(lat) * F.cos(lon), f"{end}_y": F.cos(lat) * F.sin(lon), f"{end}_z": F.sin(lat)}
    chord = F.sqrt(sum((F.col(f"before_{i}") - F.col(f"after_{i}")) * (F.col(f"before_{i}") - F.col(f"after_{i}")) for i in "xyz"))
    angle, share = F.col("angle"), F.col("share")
    # Very close points: the straight line is as good and divides by nothing.
    near = angle < 1e-9
    weights = {
        "of_before": F.when(near, 1 - share).otherwise(F.try_divide(F.sin((1 - share) * angle), F.sin(angle))),
        "of_after": F.when(near, share).otherwise(F.try_divide(F.sin(share * angle), F.sin(angle))),
    }
    reached = {i: F.col(f"before_{i}") * F.col("of_before") + F.col(f"after_{i}") * F.col("of_after") for i in "xyz"}
    same = F.col("share") == 0  # at a report itself its own numbers stay as they are
    return (
        ends.withColumns(points)
        .withColumn("angle", 2 * F.asin(F.least(chord / 2, F.lit(1.0))))
        .withColumns(weights)
        .withColumns(reached)
        .withColumns(
            {
                "longitude": F.when(same, F.col("before.longitude")).otherwise(F.degrees(F.atan2("y", "x"))),
                "latitude": F.when(same, F.col("before.latitude")).otherwise(
                    F.degrees(F.atan2(F.col("z"), F.sqrt(F.col("x") * F.col("x") + F.col("y") * F.col("y"))))
                ),
            }
        )
    )


def _touching(cells: dict[tuple[int, int], int]) -> list[list[tuple[int, int]]]:
    """Groups of cells joined by sides or corners, also across the 180th meridian."""
    left, groups = set(cells), []
    while left:
        group = [left.pop()]
        for lon, lat in group:
            around = {((lon + 180 + i) % 360 - 180, lat + j) for i in (-1, 0, 1) for j in (-1, 0, 1)} & left
            left -= around
            group += around
        groups.append(group)
    return groups


def congestion_areas(airborne: DataFrame) -> DataFrame:
    """Areas of the sky with much more traffic than usual: touching busy cells of one degree.

    There are at most 360 times 180 cells, so their counts are few, however
    many reports there are; areas are joined up from them and sent to all tasks.
    """
    spark = airborne.sparkSession
    longitude, latitude = F.floor("longitude"), F.floor("latitude")
    placed = airborne.select(
        F.when(longitude == 180, -180).otherwise(longitude).cast("long").alias("cell_longitude"),
        F.when(latitude == 90, 89).otherwise(latitude).cast("long").alias("cell_latitude"),
        "icao24",
        "hour_of_day",
    )
    cells = {(row[0], row[1]): row[2] for row in placed.groupBy("cell_longitude", "cell_latitude").count().collect()}
    total = sum(cells.values())
    busy = {cell: count for cell, count in cells.items() if count * len(cells) >= BUSY * total}
    rows = []
    for group in _touching(busy):
        peak = min(group, key=lambda cell: (-busy[cell], cell))
        rows += [(*cell, *peak, len(group)) for cell in group]
    schema = "cell_longitude long, cell_latitude long, peak_longitude long, peak_latitude long, cell_count long"
    inside = placed.join(F.broadcast(spark.createDataFrame(rows, schema)), ["cell_longitude", "cell_latitude"])
    area = ["peak_longitude", "peak_latitude"]
    hours = inside.groupBy(*area, "hour_of_day").count().where(F.col("hour_of_day").isNotNull())
    peaks = hours.groupBy(*area).agg(F.max(F.struct("count", (-F.col("hour_of_day")).alias("earlier"))).alias("peak"))
    return (
        inside.groupBy(*area, "cell_count")
        .agg(F.count("*").alias("flight_count"), F.count_distinct("icao24").alias("unique_aircraft"))
        .join(peaks, area, "left")
        .select(*area, "cell_count", "flight_count", "unique_aircraft", (-F.col("peak.earlier")).cast("long").alias("peak_hour"))
    )


def daily_aircraft(airborne: DataFrame) -> DataFrame:
    """One summary per UTC day and region: reports, and a sketch of the aircraft that sent them."""
    return (
        airborne.where(F.col("time_position").isNotNull())
        .groupBy(F.to_date("time_position").alias("day"), "geographic_region")
        .agg(
            F.count("*").alias("flight_count"),
            # Sketches skip empty text; the first letter makes an empty address count as one aircraft.
            F.hll_sketch_agg(F.concat(F.lit("a"), "icao24"), SKETCH_SIZE).alias("aircraft"),
        )
    )


def aircraft_by_period(summaries: DataFrame) -> DataFrame:
    """Reports and distinct aircraft per region over every run of days, from daily summaries alone.

    A period's sketch is the last one's joined with one more day, so the work
    grows with the number of periods and not with their length.
    """
    days = sorted(row[0] for row in summaries.select("day").distinct().collect())
    listed = F.array(*[F.lit(day) for day in days]) if days else F.array().cast("array<date>")
    periods = (
        summaries.select("geographic_region")
        .distinct()
        .select("geographic_region", F.explode(listed).alias("first_day"))
        .select("*", F.explode(F.filter(listed, lambda day: day >= F.col("first_day"))).alias("last_day"))
    )
    same = periods["geographic_region"].eqNullSafe(summaries["geographic_region"]) & (periods["last_day"] == summaries["day"])
    so_far = Window.partitionBy(periods["geographic_region"], "first_day").orderBy("last_day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        periods.join(summaries, same, "left")
        .select(
            "first_day",
            "last_day",
            periods["geographic_region"],
            F.sum("flight_count").over(so_far).alias("flight_count"),
            F.hll_sketch_estimate(F.hll_union_agg("aircraft").over(so_far)).alias("unique_aircraft"),
        )
        .where(F.col("flight_count") > 0)
    )
