"""Flights and close encounters kept current while messages arrive.

The reports of every micro-batch are added to a stored log, by the hour that
they report on.  Where an aircraft has reported an instant more than once, the
report published first counts.  What a batch touches is then worked out again
from the log and replaces what was stored: the flights that come within half an
hour of a new report, and the encounters in the ten minutes around it.  Late
reports so extend, join or split flights that were already written, and a
redelivered message changes nothing.

A batch that breaks off leaves the stored tables as they were and is repeated
from the checkpoint.  One stream feeds one set of tables.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from contrail.functions.categories import geographic_region, quality_flag
from contrail.operators.cleaning import validity_filter
from contrail.operators.flights import LONGEST_GAP_S, NEAR_S, chunk_of, close_encounters, flight_legs
from contrail.session import stream_start
from contrail.sources import messages as M
from contrail.sources.parts import PartTable
from contrail.sources.tables import folder_names

KEY = ["icao24", "time_position"]
# What decides which of several reports of one instant counts: the smallest of these, in this order.
PUBLISHED = ["publish_time", "message_number", "message_id", "flight_index"]
DETAILS = ["on_ground", "callsign", "longitude", "latitude", "baro_altitude", "geographic_region"]
LOG_SCHEMA = (
    "icao24 string, time_position timestamp, publish_time timestamp, message_number decimal(38,0), message_id string, "
    "flight_index int, on_ground boolean, callsign string, longitude double, latitude double, baro_altitude double, "
    "geographic_region string"
)
FLIGHTS_SCHEMA = (
    "icao24 string, start_time timestamp, end_time timestamp, callsign string, start_region string, end_region string, "
    "report_count bigint, distance_km double, is_open boolean"
)
ENCOUNTERS_SCHEMA = (
    "icao24_a string, time_a timestamp, icao24_b string, time_b timestamp, distance_km double, altitude_gap_m double, "
    "alert_time timestamp"
)
HOUR, BATCH = "report_hour", "batch"
SLOT_S = 600  # encounters are stored, and worked out again, in slots of ten minutes


@dataclass(frozen=True)
class LiveTables:
    """Where one stream keeps its reports, flights and encounters."""

    reports: str
    flights: PartTable
    encounters: PartTable
    checkpoint: str

    @classmethod
    def under(cls, folder: str) -> "LiveTables":
        return cls(
            reports=f"{folder}/live_reports",
            flights=PartTable(f"{folder}/live_flights", f"{folder}/live_flights_versions", "start_day"),
            encounters=PartTable(f"{folder}/live_encounters", f"{folder}/live_encounters_versions", "slot"),
            checkpoint=f"{folder}/_checkpoint",
        )


def _hour(time: Column) -> Column:
    return F.date_format(time, "yyyyMMddHH")


def _slot(time: Column) -> Column:
    start = F.floor(F.unix_seconds(time) / SLOT_S) * SLOT_S
    return F.date_format(F.timestamp_seconds(start), "yyyyMMddHHmm")


def _later(time: Column, seconds: int) -> Column:
    return time + F.expr(f"interval {seconds} seconds")


def counted_reports(messages: DataFrame) -> DataFrame:
    """Valid reports with a time, of envelope and flat messages alike, and when they were published."""
    classified = M.classify(messages)
    flat = M.flat_rows(classified).where(~M.flat_lacks_required()).withColumn("flight_index", F.lit(0))
    rows = M.envelope_rows(classified, F.current_timestamp()).unionByName(flat)
    valid = validity_filter(rows).where(
        F.col("time_position").isNotNull() & F.col("on_ground").isNotNull() & (quality_flag() == F.lit("VALID"))
    )
    return valid.withColumns(
        {
            "message_number": F.col("message_id").try_cast("decimal(38,0)"),
            "callsign": F.coalesce("callsign", F.lit("")),
            "geographic_region": geographic_region("longitude", "latitude"),
        }
    ).select(*KEY, *PUBLISHED, *DETAILS)


def read_reports(spark: SparkSession, tables: LiveTables, hours: set[str]) -> DataFrame:
    """The logged reports of some hours, the first published of each aircraft and instant."""
    stored = {f"{HOUR}={hour}" for hour in hours} & set(folder_names(spark, tables.reports))
    if not stored:
        return spark.createDataFrame([], LOG_SCHEMA)
    rows = spark.read.schema(LOG_SCHEMA).option("basePath", tables.reports).parquet(*[f"{tables.reports}/{name}" for name in sorted(stored)])
    first = rows.groupBy(*KEY).agg(F.min(F.struct(*PUBLISHED, *DETAILS)).alias("first"))
    return first.select(*KEY, "first.*").withColumn("data_quality_flag", F.lit("VALID"))


def _texts(rows: DataFrame) -> set[str]:
    """The distinct values of a one-column table of hours, days or slots."""
    return {row[0] for row in rows.distinct().collect()}


def update_flights(spark: SparkSession, new: DataFrame, step: str, tables: LiveTables) -> None:
    """Work out again the flights near new reports, and which flights are still open."""
    schema = StructType.fromDDL(FLIGHTS_SCHEMA)
    stored = tables.flights.read(spark, schema)
    touched = new.select("icao24", chunk_of(F.col("time_position")).alias("chunk")).distinct()

    def chunks(flights: DataFrame, around: int) -> DataFrame:
        span = F.sequence(chunk_of(F.col("start_time")) - around, chunk_of(F.col("end_time")) + around)
        return flights.withColumn("chunk", F.explode(span))

    time = new.agg(F.min("time_position"), F.max("time_position")).first()
    near = (_later(F.col("end_time"), 2 * LONGEST_GAP_S) >= F.lit(time[0])) & (
        F.col("start_time") <= _later(F.lit(time[1]), 2 * LONGEST_GAP_S)
    )
    affected = chunks(stored.where(near), 1).join(touched, ["icao24", "chunk"], "left_semi")
    affected = affected.select("icao24", "start_time", "end_time").distinct().persist()
    region = touched.unionByName(chunks(affected, 0).select("icao24", "chunk")).distinct().persist()
    hours = _texts(region.select(_hour(F.timestamp_seconds(F.col("chunk") * LONGEST_GAP_S))))
    reports = read_reports(spark, tables, hours).withColumn("chunk", chunk_of(F.col("time_position")))
    flights = flight_legs(reports.join(region, ["icao24", "chunk"], "left_semi").drop("chunk"))
    # The first and last half hour of an affected flight can hold a part of a flight that stays as it is.
    others = stored.join(affected, ["icao24", "start_time"], "left_anti")
    flights = flights.join(others, ["icao24", "start_time"], "left_anti").join(others, ["icao24", "end_time"], "left_anti").persist()

    day = F.date_format("start_time", "yyyyMMdd")
    days = _texts(flights.select(day).union(affected.select(day)).union(stored.where("is_open").select(day)))
    kept = tables.flights.read(spark, schema, days).join(affected, ["icao24", "start_time"], "left_anti").drop("is_open")
    newest = max(folder_names(spark, tables.reports)).removeprefix(f"{HOUR}=")
    clock = read_reports(spark, tables, {newest}).agg(F.max("time_position")).first()[0]
    recent = _texts(spark.range(2).select(_hour(_later(F.lit(clock), -LONGEST_GAP_S) + F.col("id") * F.expr("interval 30 minutes"))))
    latest = read_reports(spark, tables, recent).groupBy("icao24").agg(F.max("time_position").alias("latest"))
    in_time = _later(F.col("end_time"), LONGEST_GAP_S) >= F.lit(clock)
    rows = kept.unionByName(flights.select(*kept.columns)).join(latest, "icao24", "left")
    rows = rows.withColumn("is_open", F.coalesce(in_time & (F.col("latest") == F.col("end_time")), F.lit(False)))
    tables.flights.write(rows.select(*schema.fieldNames(), day.alias(tables.flights.part)).hint("rebalance", tables.flights.part), step)
    tables.flights.commit(spark, step, days)
    for cached in (affected, region, flights):
        cached.unpersist()


def update_encounters(spark: SparkSession, new: DataFrame, step: str, tables: LiveTables) -> None:
    """Work out again the encounters in the slots that new reports touch."""
    time, reach = F.col("time_position"), NEAR_S
    # An encounter lies in the slot of its later report.
    slots = _texts(new.select(F.explode(F.array(_slot(time), _slot(_later(time, reach))))))
    hours = _texts(new.select(F.explode(F.array(*[_hour(_later(time, s)) for s in (-SLOT_S - reach, 0, SLOT_S + reach)]))))
    reports = read_reports(spark, tables, hours).where(_slot(time).isin(slots) | _slot(_later(time, reach)).isin(slots)).persist()
    pairs = close_encounters(reports).withColumn(tables.encounters.part, _slot(F.greatest("time_a", "time_b")))
    pairs = pairs.where(F.col(tables.encounters.part).isin(slots))
    for side in "ab":
        published = reports.select(
            F.col("icao24").alias(f"icao24_{side}"), time.alias(f"time_{side}"), F.col("publish_time").alias(f"published_{side}")
        )
        pairs = pairs.join(published, [f"icao24_{side}", f"time_{side}"])
    pairs = pairs.withColumn("alert_time", F.greatest("published_a", "published_b"))
    columns = StructType.fromDDL(ENCOUNTERS_SCHEMA).fieldNames()
    tables.encounters.write(pairs.select(*columns, tables.encounters.part).hint("rebalance", tables.encounters.part), step)
    tables.encounters.commit(spark, step, slots)
    reports.unpersist()


def _write_batch(batch: DataFrame, batch_id: int, tables: LiveTables, update: Callable, kept: PartTable) -> None:
    spark, step = batch.sparkSession, f"{batch_id:012d}"
    done = kept.last_step(spark)
    if done is not None and done >= step:
        return
    new = counted_reports(batch).persist()
    try:
        if new.isEmpty():
            return
        # A repeated batch holds the same messages, so it replaces just the files of its failed attempt.
        parts = new.withColumns({HOUR: _hour(F.col("time_position")), BATCH: F.lit(step)}).hint("rebalance", HOUR)
        parts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(HOUR, BATCH).parquet(tables.reports)
        update(spark, new, step, tables)
    finally:
        new.unpersist()


def _start(messages: DataFrame, tables: LiveTables, update: Callable, kept: PartTable, trigger: dict | None) -> StreamingQuery:
    writer = (
        messages.writeStream.foreachBatch(lambda batch, batch_id: _write_batch(batch, batch_id, tables, update, kept))
        .option("checkpointLocation", tables.checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    with stream_start(messages.sparkSession):
        return writer.start()


def start_live_flights(messages: DataFrame, tables: LiveTables, trigger: dict | None = None) -> StreamingQuery:
    """Open, extend and close flights as reports arrive; ``read_flights`` reads them at any time."""
    return _start(messages, tables, update_flights, tables.flights, trigger)


def start_live_encounters(messages: DataFrame, tables: LiveTables, trigger: dict | None = None) -> StreamingQuery:
    """Store an alert as soon as both reports of a close encounter have arrived."""
    return _start(messages, tables, update_encounters, tables.encounters, trigger)


def read_flights(spark: SparkSession, tables: LiveTables) -> DataFrame:
    """All flights so far.  Open ones were heard of in the last half hour of the feed and have not landed."""
    return tables.flights.read(spark, StructType.fromDDL(FLIGHTS_SCHEMA))


def read_encounters(spark: SparkSession, tables: LiveTables) -> DataFrame:
    """All alerts so far; ``alert_time`` is when the later of the two reports was published."""
    return tables.encounters.read(spark, StructType.fromDDL(ENCOUNTERS_SCHEMA))
